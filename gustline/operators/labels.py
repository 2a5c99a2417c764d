"""Hourly labels per metering group: meter actuals repaired with telemetry energy.

``filled`` is the metered value where there is one, else the telemetry energy
of the group's turbines for that hour. Normalised values divide by the group's
hourly capacity; an hour is eligible for settlement from 10% of capacity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.functions.expressions import ELIGIBLE_SHARE, clip, eligible, finite
from gustline.operators.telemetry import hourly_spine

LABEL_COLUMNS = ["group_id", "kst_dtm", "actual", "telemetry_kwh", "filled", "filled_from_telemetry",
                 "actual_norm", "filled_norm", "actual_eligible", "filled_eligible"]


def meter_hours(meter_readings: DataFrame) -> DataFrame:
    """Per (group, hour): the largest non-null value and the number of rows (repeats included)."""
    return (meter_readings.repartition("group_id", "kst_dtm")
            .groupBy("group_id", "kst_dtm")
            .agg(F.max(finite("energy_kwh")).alias("energy_kwh"), F.count("*").alias("copies")))


def repaired_labels(meters: DataFrame, hourly_energy: DataFrame, metering_groups: DataFrame) -> DataFrame:
    """The label table on each group's hourly grid from its first to last meter hour."""
    groups = metering_groups.select("group_id", "capacity_kwh").distinct()
    span = meters.groupBy("group_id").agg(F.min("kst_dtm").alias("first"), F.max("kst_dtm").alias("last"))
    grid = hourly_spine(span.join(groups.select("group_id"), "group_id"))
    tele = hourly_energy.select("group_id", "kst_dtm", F.col("energy_kwh").alias("telemetry_kwh"))
    out = (grid.join(meters.select("group_id", "kst_dtm", F.col("energy_kwh").alias("actual")),
                     ["group_id", "kst_dtm"], "left")
           .join(tele, ["group_id", "kst_dtm"], "left")
           .join(groups, "group_id"))
    filled = F.coalesce("actual", "telemetry_kwh")
    cap = F.col("capacity_kwh")
    return out.select(
        "group_id", "kst_dtm", "actual", "telemetry_kwh", filled.alias("filled"),
        (F.col("actual").isNull() & F.col("telemetry_kwh").isNotNull()).cast("int").alias("filled_from_telemetry"),
        (F.col("actual") / cap).alias("actual_norm"), (filled / cap).alias("filled_norm"),
        eligible("actual", cap).alias("actual_eligible"), eligible(filled, cap).alias("filled_eligible"),
        "capacity_kwh")


def holdout_roles(labels: DataFrame, cut: Column) -> DataFrame:
    """Labelled hours split at ``cut``: 'train' before it, 'valid' from it on; truth = filled."""
    rows = labels.filter(F.col("filled").isNotNull())
    role = F.when(F.col("kst_dtm") < cut, F.lit("train")).otherwise(F.lit("valid"))
    return rows.select("group_id", "kst_dtm", role.alias("role"), F.col("filled").alias("truth"),
                       "capacity_kwh")


def fold_roles(labels: DataFrame, years) -> DataFrame:
    """Walk-forward roles for each fold year Y.

    Validation: ``[Y-01-01 01:00, (Y+1)-01-01 01:00)`` with a metered actual
    (truth = actual). Training: earlier hours with a filled label (truth =
    filled). Each label row is expanded over the (few) fold years.
    """
    folds = F.array(*[F.struct(F.lit(f"valid_{y}").alias("fold"),
                               F.lit(f"{y}-01-01 01:00:00").cast("timestamp_ntz").alias("start"),
                               F.lit(f"{y + 1}-01-01 01:00:00").cast("timestamp_ntz").alias("end"))
                      for y in years])
    rows = labels.select("group_id", "kst_dtm", "actual", "filled", "capacity_kwh", F.inline(folds))
    ts = F.col("kst_dtm")
    is_valid = (ts >= F.col("start")) & (ts < F.col("end")) & F.col("actual").isNotNull()
    is_train = (ts < F.col("start")) & F.col("filled").isNotNull()
    role = F.when(is_valid, F.lit("valid")).when(is_train, F.lit("train"))
    truth = F.when(is_valid, F.col("actual")).when(is_train, F.col("filled"))
    return (rows.select("fold", "group_id", "kst_dtm", role.alias("role"), truth.alias("truth"), "capacity_kwh")
            .filter(F.col("role").isNotNull()))


def sample_weight(filled="filled", capacity="capacity_kwh", share: float = ELIGIBLE_SHARE,
                  low_weight: float = 0.30) -> Column:
    """``1 + clip(filled / capacity, 0, 1)`` for productive hours, ``low_weight`` otherwise."""
    f = F.col(filled)
    cap = F.col(capacity)
    return F.when(f >= cap * share, 1.0 + clip(f / cap, 0.0, 1.0)).otherwise(F.lit(low_weight))
