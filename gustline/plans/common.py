"""Parameter handling shared by the jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Start of the holdout period: the first hour of 2024 (hours are labelled at their end).
DEFAULT_CUT = "2024-01-01 01:00:00"
# Start of the delivery year.
DELIVERY_START = "2025-01-01 01:00:00"
DEFAULT_SEED = 42
DEFAULT_ITERATION = 600


def ts_lit(value: str | dt.datetime) -> Column:
    """A zoneless timestamp literal."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    return F.lit(value).cast("timestamp_ntz")


def require_group(metering_groups: DataFrame, group_id: int) -> int:
    """Fail when the group is not a known metering group (a one-row lookup in a dimension)."""
    found = metering_groups.filter(F.col("group_id") == group_id).limit(1).count()
    if not found:
        raise ValueError(f"unknown metering group {group_id}")
    return group_id


def default_tuned_group(metering_groups: DataFrame) -> int:
    """The group with the largest capacity, lowest id on ties (one row from a dimension)."""
    row = metering_groups.orderBy(F.desc("capacity_kwh"), "group_id").select("group_id").first()
    if row is None:
        raise ValueError("no metering groups")
    return int(row[0])
