"""Streaming jobs: hourly telemetry energy and meter-driven settlement metrics.

Each job reads its fact table as a file stream, keeps its result in an upsert
table, and returns the current rows once every available file is processed
(``availableNow``). State and checkpoints live under the session's shared
checkpoint folder, keyed by the input folder, so a rerun resumes where the
last one stopped instead of recounting.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.operators import settlement as st
from gustline.operators.telemetry import turbine_dimension
from gustline.plans.common import DEFAULT_ITERATION, DEFAULT_SEED
from gustline.plans.labels import CLEANED_READINGS_SQL
from gustline.plans.scoring import METRICS_SELECT, SCORED_SQL
from gustline.session import checkpoint_dir
from gustline.sources.tables import Tables, table_path
from gustline.streaming.meters import HOUR_KEY, updated_actuals
from gustline.streaming.telemetry import append_readings, touched_hours_energy
from gustline.streaming.upsert import UpsertTable


def _state_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{checkpoint_dir(spark).rstrip('/')}/streams/{job}/{digest}"


def _file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None) -> DataFrame:
    """A Parquet file stream over a table folder; a table stored as one file streams its folder, filtered by name."""
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isFile():
        return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())
    return reader.parquet(path)


def _run(rows: DataFrame, handler, checkpoint: str) -> None:
    query = rows.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def scada_hourly_stream(spark: SparkSession, data_dir: str, source: str | None = None,
                        state_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly cleaned energy per group from telemetry read as a stream; late rows update their own hour.

    ``source`` is the folder of telemetry files to stream (default: the
    ``turbine_scada`` table of ``data_dir``); the turbine dimension comes from
    ``data_dir``.
    """
    t = Tables(spark, data_dir)
    source = source or table_path(data_dir, "turbine_scada")
    base = state_dir or _state_dir(spark, "scada_hourly", source)
    turbines = turbine_dimension(t.wind_turbines, t.turbine_models)
    table = UpsertTable(f"{base}/hours", ["group_id", "kst_dtm"],
                        "group_id bigint, kst_dtm timestamp_ntz, energy_kwh double, readings bigint, valid_readings bigint")

    def recompute(rows: DataFrame, batch_id: int) -> None:
        append_readings(rows, f"{base}/readings")
        hours = touched_hours_energy(rows, f"{base}/readings", turbines)
        if hours is not None:
            table.upsert(hours, batch_id)

    _run(_file_stream(spark, source, max_files_per_trigger), recompute, f"{base}/progress")
    return table.read(spark)


def meter_stream_scoring(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                         iteration: int = DEFAULT_ITERATION, source: str | None = None,
                         state_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-group settlement metrics of one forecast version, re-scored as meter readings stream in.

    Every micro-batch upserts the hours it has readings of, then re-scores
    the groups it touched over all their forecast hours and upserts those
    groups' metrics.
    """
    t = Tables(spark, data_dir)
    source = source or table_path(data_dir, "meter_readings")
    base = state_dir or _state_dir(spark, f"meter_scoring_{seed}_{iteration}", source)
    actuals = UpsertTable(f"{base}/hours", HOUR_KEY, "group_id bigint, forecast_kst_dtm timestamp_ntz, actual double")
    metrics = UpsertTable(f"{base}/scores", ["group_id"],
                          "group_id bigint, evaluated_rows bigint, nmae double, ficr double, score double")
    forecasts = st.version_forecasts(t.group_forecasts, seed, iteration)
    groups = t.metering_groups

    def rescore(rows: DataFrame, batch_id: int) -> None:
        session = rows.sparkSession
        changed = actuals.upsert(updated_actuals(rows, actuals.read(session, before=batch_id)), batch_id)
        touched = changed.select("group_id").distinct()
        current = actuals.read(session).join(touched, "group_id", "left_semi")
        scored = st.scored_hours(forecasts.join(touched, "group_id", "left_semi"), current, groups)
        m = st.complete_groups(st.group_metrics(scored, ["group_id"]), touched, ["group_id"])
        metrics.upsert(m.select("group_id", "evaluated_rows", "nmae", "ficr", "score"), batch_id)

    _run(_file_stream(spark, source, max_files_per_trigger), rescore, f"{base}/progress")
    return metrics.read(spark)


# Reference SQL (DuckDB, tables registered as views under their names).
SCADA_HOURLY_STREAM_SQL = f"""
SELECT group_id, kst_hour AS kst_dtm, sum(energy_kwh) AS energy_kwh, count(*) AS readings,
       count(energy_kwh) AS valid_readings
FROM ({CLEANED_READINGS_SQL}) GROUP BY ALL
"""

METER_STREAM_SCORING_SQL = f"""
WITH s AS ({SCORED_SQL}),
m AS (SELECT group_id, {METRICS_SELECT} FROM s WHERE seed = 42 AND iteration = 600 GROUP BY group_id)
SELECT g.group_id, coalesce(m.evaluated_rows, 0) AS evaluated_rows, m.nmae, m.ficr,
       0.5 * m.one_minus_nmae + 0.5 * m.ficr AS score
FROM (SELECT DISTINCT group_id FROM meter_readings) g LEFT JOIN m USING (group_id)
"""

STREAM_SQL = {
    "scada_hourly_stream": SCADA_HOURLY_STREAM_SQL,
    "meter_stream_scoring": METER_STREAM_SCORING_SQL,
}
