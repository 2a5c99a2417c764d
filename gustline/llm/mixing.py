"""Mixes sources to target weights by repeating or leaving out whole documents.

A source that needs 1.3 times its words takes each document once and 0.3 of it again. These fractions are rounded
in pairs: one document passes its fraction, weighed by size, to another until one of the two is whole, in a random
direction that keeps both expectations. So a source's total never moves. What remains of each bucket of documents is
paired with the remains of other buckets, level by level, until one document of a source is left and is rounded.
Long documents come first, so that it tends to be a short one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.llm.tables import saved

BUCKETS = 4096
#: Buckets whose remains meet on the next level of the tree.
FAN_IN = 64


def word_count(text: str) -> Column:
    """Number of runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def targets(sizes: DataFrame, share: float, most: float, cycle: Sequence[float]) -> DataFrame:
    """Add ``target`` to a table of (source, source_size), one row a source.

    Sources weigh as ``cycle`` says, in code point order with null last. Together they get ``share`` of all sizes, none
    more than ``most`` times its own; what a source can't take goes to the others by weight.
    """
    place = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(cycle)
    rows = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, cycle))), (place + 1).cast("int")))
    rows = rows.withColumn("most", F.col("source_size") * most).withColumn("filled_at", F.col("most") / F.col("weight"))
    every, order = Window.partitionBy(), Window.orderBy("filled_at", F.col("source").asc_nulls_last())
    wanted = F.sum("source_size").over(every) * share
    # Sources fill up in the order of their room by weight; one is full if all can rise to its level.
    lower = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    upper = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("wanted", wanted).withColumn("full", lower + F.col("filled_at") * upper <= F.col("wanted"))
    left = F.col("wanted") - F.sum(F.when(F.col("full"), F.col("most")).otherwise(0.0)).over(every)
    weights = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(every)
    target = F.when(F.col("full"), F.col("most")).otherwise(left * F.col("weight") / F.nullif(weights, F.lit(0.0)))
    return rows.select("source", "source_size", target.alias("target"))


def _draw(a: int, b: int) -> float:
    """A number from 0 to 1 that the two keys alone decide, so that a task run again draws the same."""
    return np.random.Philox(key=[a & (1 << 64) - 1, b & (1 << 64) - 1]).random_raw() / 2.0**64


def _settle(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pair the fractions of each (source, bucket), which come one after another; ``part`` stays open for one of each."""
    group, held = object(), None
    for frame in frames:
        done = []
        for source, bucket, key, size, part in zip(frame["source"], frame["bucket"], frame["key"], frame["size"], frame["part"]):
            if (source, bucket) != group:
                if held:
                    done.append((*group, *held))
                group, held = (source, bucket), None
            if size == 0 or part < 1e-9 or part > 1 - 1e-9:
                done.append((source, bucket, key, size, float(round(part))))
            elif not held:
                held = (key, size, part)
            else:
                key0, size0, part0 = held
                up, down = min((1 - part0) * size0, part * size), min(part0 * size0, (1 - part) * size)
                moved = up if _draw(key0, key) * (up + down) < down else -down
                pair = [(key0, size0, part0 + moved / size0), (key, size, part - moved / size)]
                pair.sort(key=lambda x: min(x[2], 1 - x[2]))
                done.append((source, bucket, *pair[0][:2], float(round(pair[0][2]))))
                held = pair[1]
        yield pd.DataFrame(done, columns=frame.columns)
    if held:
        yield pd.DataFrame([(*group, *held)], columns=["source", "bucket", "key", "size", "part"])


def mixed(docs: DataFrame, size: Column, share: float = 1.5, most: float = 2.0, cycle: Sequence[float] = (5, 2, 1),
          source_col: str = "source", seed: int = 29) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``, how often the mix takes the row.

    The sizes that a source's copies add up to differ from its target by half a document at most. Null is a source of
    its own. Equal rows share their copies evenly. Rows of size 0 count for nothing and keep the whole part of their
    source's rate. Input columns with the names of the new ones are replaced.
    """
    rows = docs.select(F.struct("*").alias("row"), size.cast("long").alias("size"), F.col(source_col).cast("string").alias("source"))
    rows = rows.withColumn("key", F.xxhash64(F.lit(seed), "row"))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    goals = saved(targets(sizes, share, most, cycle).withColumnRenamed("source", "goal_source"), "mix-targets")
    equal = rows.groupBy("source", "key", "size").agg(F.count("*").alias("times"))
    rate = F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0))
    wanted = equal.join(goals, F.col("source").eqNullSafe(F.col("goal_source"))).withColumn("wanted", F.col("times") * rate)
    open_rows = wanted.select("source", F.pmod("key", F.lit(BUCKETS)).alias("bucket"), "key", "size", (F.col("wanted") % 1).alias("part"))

    settled, buckets = [], BUCKETS
    while True:
        dealt = open_rows.repartition("source", "bucket").sortWithinPartitions("source", "bucket", F.desc("size"), "key")
        level = saved(dealt.mapInPandas(_settle, open_rows.schema), "mix-level")
        whole = F.col("part").isin(0.0, 1.0)
        settled.append(level.filter(whole).select("key", "size", "part"))
        rest = level.filter(~whole)
        if buckets == 1:
            settled.append(rest.select("key", "size", F.round("part").alias("part")))
            break
        buckets = -(-buckets // FAN_IN)
        open_rows = rest.withColumn("bucket", F.floor(F.col("bucket") / FAN_IN))

    extra = settled[0]
    for level in settled[1:]:
        extra = extra.union(level)
    extra = extra.withColumnsRenamed({"key": "extra_key", "size": "extra_size"})
    rows = rows.join(extra, (F.col("key") == F.col("extra_key")) & (F.col("size") == F.col("extra_size")))
    rows = rows.join(goals, F.col("source").eqNullSafe(F.col("goal_source")))
    # Equal rows: the copies of all of them, dealt evenly.
    same = Window.partitionBy("key", "size")
    rows = rows.withColumns({"times": F.count("*").over(same), "nth": F.row_number().over(same.orderBy("key"))})
    total = F.floor(F.col("times") * rate) + F.col("part").cast("long")
    share_of = lambda n: F.floor(total * n / F.col("times"))
    added = ["size", "source_size", "target", "copies"]
    return rows.withColumn("copies", (share_of(F.col("nth")) - share_of(F.col("nth") - 1)).cast("int")).select(
        *(F.col(f"row.`{c}`") for c in docs.columns if c not in added), *added)
