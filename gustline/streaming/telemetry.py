"""Hourly cleaned telemetry energy per metering group, kept current from a stream of raw readings.

Readings may arrive however late and still count, and repeated ones count
once. So each micro-batch is appended to a table of readings by day, and the
hours it touches are computed anew from there. The stream itself keeps no
state, and a batch reads only the days that it has readings of.

Every row of the table is a reading that did arrive, and repeats count once:
a batch that is appended again after a stop does no harm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.functions.expressions import hour_end_label
from gustline.operators.telemetry import SCADA_COLUMNS, hourly_energy

#: Folder of readings without a time.
NO_DAY = "none"


def append_readings(readings: DataFrame, path: str) -> None:
    """Add readings to the table at ``path``, in a folder for each day. A day holds all readings of its hours."""
    day = F.coalesce(F.date_format(hour_end_label("kst_dtm"), "yyyy-MM-dd"), F.lit(NO_DAY))
    (readings.select(*SCADA_COLUMNS, day.alias("day")).hint("rebalance", F.col("day"))
     .write.mode("append").partitionBy("day").parquet(path))


def touched_hours_energy(readings: DataFrame, path: str, turbines: DataFrame) -> DataFrame | None:
    """Energy, readings and valid readings per group in every hour that ``readings`` has rows of, from all readings at ``path``.

    The distinct hours pass through the driver: 8,760 for each year that the batch touches. None if there are no readings.
    """
    spark = readings.sparkSession
    hours = [row[0] for row in readings.select(hour_end_label("kst_dtm")).distinct().collect()]
    if not hours:
        return None
    days = sorted({f"{hour:%Y-%m-%d}" if hour else NO_DAY for hour in hours})
    stored = spark.read.schema(readings.select(*SCADA_COLUMNS).schema).parquet(*[f"{path}/day={day}" for day in days])
    touched = spark.createDataFrame([(hour,) for hour in hours], "touched timestamp_ntz")
    again = stored.join(F.broadcast(touched), hour_end_label("kst_dtm").eqNullSafe(F.col("touched")), "left_semi")
    return hourly_energy(again, turbines)
