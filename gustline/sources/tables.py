"""Reading the input tables of a data folder.

Each table is one Parquet dataset named ``<folder>/<table>.parquet``. Reads are
lazy: column pruning and filters written later reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Main time column of each fact table.
TIME_COLUMN = {
    "ldaps_forecasts": "forecast_kst_dtm",
    "gfs_forecasts": "forecast_kst_dtm",
    "turbine_scada": "kst_dtm",
    "meter_readings": "kst_dtm",
    "forecast_template": "forecast_kst_dtm",
    "group_forecasts": "forecast_kst_dtm",
}

# The two gridded forecast sources and their tables.
WEATHER_SOURCES = {"ldaps": "ldaps_forecasts", "gfs": "gfs_forecasts"}

# Columns of a forecast table that are keys or coordinates, not measures.
WEATHER_KEY_COLUMNS = ("forecast_kst_dtm", "data_available_kst_dtm", "grid_id",
                       "latitude", "longitude")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily read one input table."""
    return spark.read.parquet(table_path(data_dir, name))


class Tables:
    """Attribute access to the tables of one data folder: ``Tables(spark, d).meter_readings``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)

    def weather(self, source: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, WEATHER_SOURCES[source])
