"""Ingest of a gridded weather forecast table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gustline.functions.expressions import finite_sql, quote
from gustline.functions.weather import measure_columns

KEY = ["forecast_kst_dtm", "grid_id"]


def resolve_weather(raw: DataFrame, by: str = "forecast_kst_dtm") -> tuple[DataFrame, DataFrame]:
    """One row per (hour, cell), and the conflicting keys set aside.

    Exact repeated rows count once. Of differing rows for a key the one
    available last wins; if several share that time the key is quarantined.
    The table is hash-partitioned once on ``by``, the hour or ``grid_id``: de-duplication, the
    per-key window and whatever later groups by that column run on the same partitioning.
    Returns ``(clean, quarantine)``.
    """
    w = Window.partitionBy(*KEY)
    rows = raw.repartition(by).distinct()
    latest = F.max("data_available_kst_dtm").over(w)
    rows = rows.withColumn("_latest", latest).filter(F.col("data_available_kst_dtm") == F.col("_latest"))
    rows = rows.withColumn("_n", F.count("*").over(w)).drop("_latest")
    clean = rows.filter("_n = 1").drop("_n")
    measures = measure_columns(raw)
    clean = clean.selectExpr(*[f"{finite_sql(c)} AS {quote(c)}" if c in measures else quote(c) for c in raw.columns])
    return clean, rows.filter("_n > 1").drop("_n")


def late_rows(raw: DataFrame) -> DataFrame:
    """Rows whose issue became available only at or after the hour it forecasts."""
    return raw.filter(F.col("data_available_kst_dtm") >= F.col("forecast_kst_dtm"))
