"""Diagnostic tables behind charts and reports: histograms, bands, profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _edge(i: Column, lo: float, hi: float, n: int) -> Column:
    """Edge ``i`` of ``n`` equal bins on ``[lo, hi]``: ``lo + i * step``, the last edge exactly ``hi``."""
    step = (hi - lo) / n
    return F.when(i >= n, F.lit(hi)).otherwise(i.cast("double") * step + lo)


def bin_index(value: Column, lo: float, hi: float, n: int) -> Column:
    """1-based bin of ``value`` in ``n`` equal bins closed on the left (the last also on the right).

    NULL outside ``[lo, hi]``. The estimate ``floor((v - lo) * n / (hi - lo))``
    is corrected against the exact edges so values on an edge land in the
    bin that starts there.
    """
    raw = F.floor((value - lo) * (n / (hi - lo))).cast("int")
    raw = F.least(raw, F.lit(n - 1))
    down = F.when(value < _edge(raw, lo, hi, n), raw - 1).otherwise(raw)
    up = F.when((value >= _edge(down + 1, lo, hi, n)) & (down != n - 1), down + 1).otherwise(down)
    return F.when((value >= lo) & (value <= hi), up + 1)


def histogram_counts(values: DataFrame, domain: DataFrame, layouts) -> DataFrame:
    """Count ``(group_id, kind, value)`` rows into bins; every bin of every domain group appears.

    ``layouts`` is a sequence of ``(kind, lo, hi, n)``.
    """
    binned = None
    for kind, lo, hi, n in layouts:
        b = bin_index(F.col("value"), lo, hi, n)
        expr = F.when(F.col("kind") == kind, b)
        binned = expr if binned is None else F.coalesce(binned, expr)
    counts = (values.select("group_id", "kind", binned.alias("bin"))
              .filter(F.col("bin").isNotNull())
              .groupBy("group_id", "kind", "bin").agg(F.count("*").alias("count")))
    specs = F.array(*[F.struct(F.lit(k).alias("kind"), F.lit(float(lo)).alias("lo"),
                               F.lit(float(hi)).alias("hi"), F.lit(n).alias("n"))
                      for k, lo, hi, n in layouts])
    bins = (domain.select("group_id").distinct()
            .select("group_id", F.inline(specs))
            .select("group_id", "kind", "lo", "hi", "n", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("bin")))
    step = (F.col("hi") - F.col("lo")) / F.col("n")
    lower = F.col("lo") + (F.col("bin") - 1).cast("double") * step
    upper = F.when(F.col("bin") == F.col("n"), F.col("hi")).otherwise(F.col("lo") + F.col("bin").cast("double") * step)
    return (bins.join(counts, ["group_id", "kind", "bin"], "left")
            .select("group_id", "kind", F.col("bin").cast("int").alias("bin"), lower.alias("lower"),
                    upper.alias("upper"), F.coalesce("count", F.lit(0).cast("bigint")).alias("count")))
