"""Settlement metrics per group kept current from a stream of meter readings.

A table keeps one actual per (group, hour): the largest non-null finite
reading, which repeats and late rows cannot change twice. Each micro-batch
upserts the hours it has readings of and then re-scores only the groups it
touched against the static forecast version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.functions.expressions import finite

HOUR_KEY = ["group_id", "forecast_kst_dtm"]


def updated_actuals(meters: DataFrame, known: DataFrame) -> DataFrame:
    """Actual of every (group, hour) in ``meters``, given the ``known`` actuals of earlier readings."""
    new = (meters.select("group_id", F.col("kst_dtm").alias("forecast_kst_dtm"), finite("energy_kwh").alias("v"))
           .groupBy(*HOUR_KEY).agg(F.max("v").alias("new")))
    return new.join(known, HOUR_KEY, "left").select(*HOUR_KEY, F.greatest("new", "actual").alias("actual"))
