"""Spark session settings and the shared checkpoint folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: zoneless local time is kept as TIMESTAMP_NTZ,
# session time zone is pinned so date parts never shift, and AQE is on so
# shuffle partition counts and join strategies adapt to the data at run time.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


LOCAL_DRIVER_MEMORY = "8g"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "gustline", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library expects."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    if master.startswith("local"):  # a cluster's own setting fits its data
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
        # In local mode the driver JVM is also every executor; its default 1 GB heap is too small for 8 tasks.
        conf["spark.driver.memory"] = LOCAL_DRIVER_MEMORY
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def tasks_for(rows: DataFrame, each: int) -> int:
    """Tasks for a shuffle of ``rows`` that get some ``each`` of them, and no fewer than there are cores.

    Spark merges shuffle partitions by their compressed bytes. Hourly rows compress so well that a task could get many millions.
    """
    return max(rows.sparkSession.sparkContext.defaultParallelism, rows.count() // each + 1)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    On a cluster this is ``spark.checkpoint.dir`` as configured for the
    session. Only when it is unset (local runs and tests) a fresh folder is
    created and registered, so that lineage can still be cut.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="gustline-ckpt-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder
