"""Deals documents into shards that all hold the same mixture of sources.

Rows are shuffled by a seeded hash and ranked within their source. Sorted by rank over source size, all sources are
spread evenly from 0 to 1, so any cut of that order into equal parts gives every part the same mixture.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts into which a ranking is split, so that no task sorts a whole source. Counts of the parts are summed to place them.
PARTS = 8192


def _ranked(rows: DataFrame, group: list[str], part: Column, order: list[str], rank: str, total: str) -> DataFrame:
    """Add each row's rank from 0 within ``group`` and the size of its group. ``part`` must grow with ``order``.

    Group columns hold no null, so that one shuffle by group and part serves both the join and the ranking.
    """
    keys = [*group, "part"]
    rows = rows.withColumn("part", part)
    before = Window.partitionBy(*group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    places = rows.groupBy(*keys).agg(F.count("*").alias("n")).select(
        *keys, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"), F.sum("n").over(Window.partitionBy(*group)).alias(total))
    if not group:
        places = F.broadcast(places)  # PARTS rows at most
    within = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.join(places, keys).withColumn(rank, F.col("before") + within - 1).drop("part", "before")


def into_shards(docs: DataFrame, shards: int, source_col: str = "source", seed: int = 17) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, the row's place in its shard, gapless from 0.

    Shard sizes differ by one row at most. Null is a source of its own, repeated rows are dealt like any others, and
    an empty table stays empty. Input columns named ``shard`` or ``slot`` are replaced.
    """
    rows = docs.select(F.struct("*").alias("row")).select(
        "row", F.coalesce(F.concat(F.lit("="), F.col(f"row.{source_col}").cast("string")), F.lit("")).alias("source"), F.xxhash64(F.lit(seed), "row").alias("shuffled"))
    rows = _ranked(rows, ["source"], F.shiftrightunsigned("shuffled", 51).bitwiseXOR(F.lit(PARTS // 2)), ["shuffled"], "rank", "source_rows")
    rows = rows.withColumn("place", (F.col("rank") + 0.5) / F.col("source_rows"))
    # One group of all rows: its parts are placed by PARTS counts, never by the rows themselves.
    rows = _ranked(rows, [], F.floor(F.col("place") * PARTS), ["place", "source", "shuffled"], "position", "rows")
    rows = rows.withColumn("shard", F.expr(f"cast(position * {shards} div rows as int)"))
    first = F.expr(f"(shard * rows + {shards - 1}) div {shards}")
    kept = [F.col(f"row.`{c}`") for c in docs.columns if c not in ("shard", "slot")]
    return rows.select(*kept, "shard", (F.col("position") - first).alias("slot"))
