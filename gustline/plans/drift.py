"""Weather drift: each cell's forecast measures in the delivery period against the training period."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.expressions import finite_sql
from gustline.functions.weather import measure_columns
from gustline.plans.common import DELIVERY_START, ts_lit
from gustline.plans.weather import WEATHER_INGEST_SQL
from gustline.sources.tables import WEATHER_SOURCES, Tables
from gustline.sources.weather import resolve_weather

COORDINATES = ["latitude", "longitude"]
DRIFT_FIELDS = ("grid_id bigint, measure string, month int, training_values bigint, delivery_values bigint, training_mean double, "
                "delivery_mean double, standard_shift double, outside_values bigint")


def _finite_statistics(x: np.ndarray) -> tuple[np.ndarray, ...]:
    """Count, mean, least and greatest of the known values in each column; without any, the last three are missing."""
    known = ~np.isnan(x)
    n = known.sum(0)
    mean = np.divide(np.where(known, x, 0.0).sum(0), n, out=np.full(x.shape[1], np.nan), where=n > 0)
    return n, mean, np.fmin.reduce(x, 0, initial=np.nan), np.fmax.reduce(x, 0, initial=np.nan)


def measure_drift(weather: DataFrame, delivery_start: str = DELIVERY_START) -> DataFrame:
    """Per cell, measure and calendar month: counts and means of both periods, the shift, and values out of range.

    ``weather`` holds one row per hour and cell. Coordinates count as measures,
    so a moved cell shows. A task takes one cell after the other: its hours, some
    2 MB a year, give the training range and all months together.
    """
    measures = [*measure_columns(weather), *COORDINATES]

    def of_cell(rows: pa.Table) -> pa.Table:
        x = pc.list_flatten(rows["values"].combine_chunks()).to_numpy(zero_copy_only=False).reshape(-1, len(measures))
        month, training = rows["month"].to_numpy(), rows["training"].to_numpy()
        n, mean, lo, hi = _finite_statistics(x[training])
        deviation = np.sqrt(np.nansum((x[training] - mean) ** 2, 0) / np.maximum(n, 1))
        varies, parts = hi > lo, []
        for m in np.unique(month):
            before, after = x[(month == m) & training], x[(month == m) & ~training]
            (n_before, mean_before, *_), (n_after, mean_after, *_) = _finite_statistics(before), _finite_statistics(after)
            shift = np.divide(mean_after - mean_before, deviation, out=np.full(len(measures), np.nan), where=varies)
            outside = pa.array(((after < lo) | (after > hi)).sum(0), mask=n == 0)
            numbers = [pa.array(c, from_pandas=True) for c in (n_before, n_after, mean_before, mean_after, shift)]
            found = pa.table([pa.repeat(rows["grid_id"][0], len(measures)), pa.array(measures), pa.repeat(pa.scalar(int(m), pa.int32()), len(measures)),
                              *numbers, outside], names=[c.split()[0] for c in DRIFT_FIELDS.split(", ")])
            parts.append(found.filter(pa.array(n_before + n_after > 0)))
        return pa.concat_tables(parts)

    values = F.array(*[F.coalesce(F.expr(finite_sql(m)).cast("double"), F.lit(float("nan"))) for m in measures]).alias("values")
    hour = F.col("forecast_kst_dtm")
    return weather.select("grid_id", F.month(hour).alias("month"), (hour < ts_lit(delivery_start)).alias("training"), values).groupBy(
        "grid_id").applyInArrow(of_cell, DRIFT_FIELDS)


def measure_drift_report(spark: SparkSession, data_dir: str, delivery_start: str = DELIVERY_START) -> DataFrame:
    """``measure_drift`` of both forecast sources, to spot grid or model changes of the weather provider."""
    t = Tables(spark, data_dir)
    parts = [measure_drift(resolve_weather(t.weather(source), "grid_id")[0], delivery_start).select(F.lit(source).alias("source"), "*")
             for source in WEATHER_SOURCES]
    return parts[0].unionByName(parts[1])


# Reference SQL (DuckDB, tables registered as views under their names).

_SOURCE_DRIFT_SQL = f"""
WITH long AS (
  UNPIVOT (SELECT * EXCLUDE (data_available_kst_dtm) FROM ({WEATHER_INGEST_SQL}))
  ON COLUMNS(* EXCLUDE (forecast_kst_dtm, grid_id)) INTO NAME measure VALUE value),
v AS (SELECT *, forecast_kst_dtm < TIMESTAMP '2025-01-01 01:00:00' AS training FROM long WHERE isfinite(value)),
r AS (SELECT grid_id, measure, min(value) AS lo, max(value) AS hi, stddev_pop(value) AS sd FROM v WHERE training GROUP BY ALL),
m AS (SELECT grid_id, measure, month(forecast_kst_dtm)::INTEGER AS month, lo, hi, sd,
             count(*) FILTER (WHERE training) AS training_values, count(*) FILTER (WHERE NOT training) AS delivery_values,
             avg(value) FILTER (WHERE training) AS training_mean, avg(value) FILTER (WHERE NOT training) AS delivery_mean,
             count(*) FILTER (WHERE NOT training AND (value < lo OR value > hi)) AS outside
      FROM v LEFT JOIN r USING (grid_id, measure) GROUP BY ALL)
SELECT 'ldaps' AS source, grid_id, measure, month, training_values, delivery_values, training_mean, delivery_mean,
       CASE WHEN hi > lo THEN (delivery_mean - training_mean) / sd END AS standard_shift,
       CASE WHEN lo IS NOT NULL THEN outside END AS outside_values
FROM m
"""

MEASURE_DRIFT_REPORT_SQL = f"""
SELECT * FROM ({_SOURCE_DRIFT_SQL}) UNION ALL SELECT * FROM ({_SOURCE_DRIFT_SQL.replace("ldaps", "gfs")})
"""

DRIFT_SQL = {"measure_drift_report": MEASURE_DRIFT_REPORT_SQL}
