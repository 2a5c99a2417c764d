"""A keyed table maintained by streaming micro-batches with upsert semantics.

Each micro-batch writes its changed rows to a folder of its own, named for the
batches it holds. After eight batches the next one first merges their folders
into one, after 64 those of all 64, and so on. A reader needs at most eight
folders of each size, so its cost grows with the logarithm of the number of
batches. A merge covers only batches that the stream has finished: the one
that Spark may repeat after a stop is never part of it.

Nothing is replaced or removed. A repeated batch writes a second folder with
the same rows, of which readers take one, and folders without the marker that
Spark leaves after a whole write are ignored. Folders that a larger one covers
can be deleted by hand once no reader uses them.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BATCH = "batch_id"
_FOLDER = re.compile(r"/((\d{12})-(\d{12})-[0-9a-f]{32})(?=[,}])")


class UpsertTable:
    """Rows of ``schema`` (DDL) keyed by ``keys``; the row from the highest batch id wins. ``fan_in`` folders are merged into one."""

    def __init__(self, path: str, keys: list[str], schema: str, fan_in: int = 8):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.fan_in = fan_in
        self.schema = f"{schema}, {BATCH} bigint"

    def upsert(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write one micro-batch of changed rows and return them as written. Repeating a batch changes nothing."""
        spark = rows.sparkSession
        self._merge(spark, batch_id)
        return self._write(rows.withColumn(BATCH, F.lit(batch_id).cast("bigint")), batch_id, batch_id + 1).drop(BATCH)

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The latest version of each key, of all batches or of those before one."""
        return self._latest(spark, [name for name, _ in self.folders(spark, before)]).drop(BATCH)

    def folders(self, spark: SparkSession, before: int | None = None) -> list[tuple[str, int]]:
        """The fewest folders that hold all batches (below ``before``), newest first, each with its first batch."""
        jvm = spark.sparkContext._jvm
        hadoop = jvm.org.apache.hadoop.fs
        table = hadoop.Path(self.path)
        fs = table.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(table):
            return []
        # One string for the whole listing: a call for each entry would be slow.
        listing = jvm.org.apache.commons.lang3.ArrayUtils.toString(hadoop.FileUtil.stat2Paths(fs.listStatus(table)))
        spans = [(int(end), int(first), name) for name, first, end in _FOLDER.findall(listing)]
        chosen, reached = [], before
        for end, first, name in sorted(spans, key=lambda span: (-span[0], span[1], span[2])):
            if (reached is None or end <= reached) and fs.exists(hadoop.Path(f"{self.path}/{name}/_SUCCESS")):
                chosen.append((name, first))
                reached = first
        return chosen

    def _merge(self, spark: SparkSession, batch_id: int) -> None:
        """Merge the largest whole span of batches that ends last before this one, unless that is done."""
        end = batch_id - batch_id % self.fan_in
        size = 1
        while end and end % (size * self.fan_in) == 0:
            size *= self.fan_in
        names = [name for name, first in self.folders(spark, end) if first >= end - size] if end else []
        if len(names) > 1:
            self._write(self._latest(spark, names), end - size, end)

    def _write(self, rows: DataFrame, first: int, end: int) -> DataFrame:
        folder = f"{self.path}/{first:012d}-{end:012d}-{uuid.uuid4().hex}"
        rows.write.parquet(folder)
        return rows.sparkSession.read.schema(self.schema).parquet(folder)

    def _latest(self, spark: SparkSession, names: list[str]) -> DataFrame:
        if not names:
            return spark.createDataFrame([], self.schema)
        versions = spark.read.schema(self.schema).parquet(*[f"{self.path}/{name}" for name in names])
        latest = Window.partitionBy(*self.keys).orderBy(F.col(BATCH).desc())
        return versions.withColumn("_rank", F.row_number().over(latest)).filter("_rank = 1").drop("_rank")
