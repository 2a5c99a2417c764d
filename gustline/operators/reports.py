"""Nested run records written as JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def run_record(group_metrics: DataFrame, overall: DataFrame, settings: dict,
               keys: list[str] | None = None) -> DataFrame:
    """One nested record per run key: totals, a per-group metrics array and settings.

    The per-group array holds one small struct per metering group, so its size
    is bounded by the fleet, not by the data.
    """
    keys = keys or []
    metric_cols = [c for c in group_metrics.columns if c not in keys]
    per_group = group_metrics.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(*metric_cols))).alias("groups"))
    totals = overall.select(*keys, F.struct(*[c for c in overall.columns if c not in keys]).alias("totals"))
    setting_struct = F.struct(*[F.lit(v).alias(k) for k, v in settings.items()]).alias("settings")
    if not keys:
        totals = totals.withColumn("_run", F.lit(1))
        per_group = per_group.withColumn("_run", F.lit(1))
    joined = totals.join(per_group, keys or ["_run"], "left")
    return joined.select(*keys, "totals", "groups", setting_struct)


def write_run_summary(group_metrics: DataFrame, overall: DataFrame, settings: dict, path: str) -> None:
    """Write the run record as JSON lines (one record per run key)."""
    run_record(group_metrics, overall, settings).write.json(path)
