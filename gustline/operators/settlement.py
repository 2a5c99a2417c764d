"""Settlement scoring of hourly forecasts against meter actuals.

A forecast hour is settled when the metered actual is at least 10% of the
group's capacity. Its normalised error ``e = |forecast - actual| / capacity``
earns a price per kWh by tier (4 within 6%, 3 within 8%, else 0). Per group:

* ``nmae``  mean ``e`` over settled hours,
* ``ficr``  earned share: ``sum(actual * price) / sum(actual * 4)``,
* ``score`` ``0.5 * (1 - nmae) + 0.5 * ficr``.

The fleet score averages ``nmae`` and ``ficr`` over groups with equal weight;
rows are never pooled across groups.

Partitioning: forecasts and actuals are both hash-partitioned on
``(group_id, forecast_kst_dtm)`` before their de-duplicating aggregates, so the
aggregates and the join between them share one shuffle per input table.
Metrics are then a partial/final aggregate per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gustline.functions.expressions import (
    TOP_PRICE,
    clip,
    eligible,
    finite,
    normalised_error,
    settlement_price,
)
from gustline.session import tasks_for

HOUR_KEY = ["group_id", "forecast_kst_dtm"]
#: Forecasts that a task sorts.
FORECASTS_OF_TASK = 1_000_000
VERSION_KEY = ["seed", "iteration"]


def forecast_versions(group_forecasts: DataFrame) -> DataFrame:
    """One prediction per (group, hour, seed, iteration).

    NaN and infinities become NULL; exact repeated rows count once; differing
    values for the same key are averaged. Nearly every row has a key of its own,
    so rows are sorted: hash tables of all keys would take many times the room.
    A task sorts some ``FORECASTS_OF_TASK``, however many there are.
    """
    keys = HOUR_KEY + VERSION_KEY
    tasks = tasks_for(group_forecasts, FORECASTS_OF_TASK)
    rows = (group_forecasts
            .select(*keys, finite("prediction_kwh").alias("prediction_kwh"))
            .repartition(tasks, *HOUR_KEY))
    same_key = Window.partitionBy(*keys)
    by_value = same_key.orderBy("prediction_kwh")
    value = F.col("prediction_kwh")
    rows = rows.withColumns({"_n": F.row_number().over(by_value), "_repeats": value.eqNullSafe(F.lag(value).over(by_value))})
    mean = F.avg(F.when(~F.col("_repeats"), value)).over(same_key)
    return rows.withColumn("prediction_kwh", mean).filter("_n = 1").select(*keys, "prediction_kwh")


def select_version(forecasts: DataFrame, seed: int, iteration: int) -> DataFrame:
    """Forecasts of one (seed, iteration), keyed by (group, hour)."""
    return (forecasts
            .filter((F.col("seed") == seed) & (F.col("iteration") == iteration))
            .select(*HOUR_KEY, "prediction_kwh"))


def version_forecasts(group_forecasts: DataFrame, seed: int, iteration: int) -> DataFrame:
    """``forecast_versions`` of a single version; the filter reaches the Parquet scan."""
    picked = group_forecasts.filter((F.col("seed") == seed) & (F.col("iteration") == iteration))
    return select_version(forecast_versions(picked), seed, iteration)


def meter_actuals(meter_readings: DataFrame) -> DataFrame:
    """One metered actual per (group, hour): the largest non-null finite value.

    Exact repeats do not change a maximum, so no separate de-duplication is needed.
    """
    return (meter_readings
            .select("group_id", F.col("kst_dtm").alias("forecast_kst_dtm"),
                    finite("energy_kwh").alias("actual"))
            .repartition(*HOUR_KEY)
            .groupBy(*HOUR_KEY)
            .agg(F.max("actual").alias("actual")))


def with_capacity(df: DataFrame, metering_groups: DataFrame) -> DataFrame:
    """Attach ``capacity_kwh``; the group dimension is small and is broadcast by size."""
    return df.join(metering_groups.select("group_id", "capacity_kwh"), "group_id")


def scored_hours(forecasts: DataFrame, actuals: DataFrame, metering_groups: DataFrame,
                 forecast_col: str = "prediction_kwh") -> DataFrame:
    """Forecast rows with their actual (NULL when unmetered), capacity and settlement columns."""
    joined = forecasts.join(actuals, HOUR_KEY, "left")
    joined = with_capacity(joined, metering_groups)
    return add_settlement_columns(joined, forecast_col)


def add_settlement_columns(df: DataFrame, forecast_col: str = "prediction_kwh",
                           actual_col: str = "actual") -> DataFrame:
    """Add ``eligible``, ``e`` and ``price``; ``e``/``price`` are NULL on unsettled rows."""
    ok = eligible(actual_col, "capacity_kwh") & F.col(forecast_col).isNotNull()
    e = normalised_error(forecast_col, actual_col, "capacity_kwh")
    return (df
            .withColumn("eligible", ok)
            .withColumn("e", F.when(ok, e))
            .withColumn("price", F.when(ok, settlement_price(e))))


def settlement_rows(scored: DataFrame, forecast_col: str = "prediction_kwh") -> DataFrame:
    """Eligible hours only, with ``e`` and ``price``."""
    return (scored.filter("eligible")
            .select(*HOUR_KEY, "actual", F.col(forecast_col).alias("forecast"), "e", "price"))


def metric_aggregates(prefix: str = "", with_bias: bool = False, forecast_col: str = "prediction_kwh",
                      actual_col: str = "actual") -> list[Column]:
    """Aggregates over rows carrying ``eligible``, ``e`` and ``price``.

    Unsettled rows contribute nothing, so a key with no settled row keeps count 0
    and NULL metrics instead of disappearing.
    """
    ok = F.col("eligible")
    a = F.col(actual_col)
    aggs = [
        F.count_if(ok).alias(f"{prefix}evaluated_rows"),
        F.avg("e").alias(f"{prefix}nmae"),
        (F.sum(F.when(ok, a * F.col("price"))) / F.sum(F.when(ok, a * TOP_PRICE))).alias(f"{prefix}ficr"),
        F.avg(F.when(ok, (F.col("e") <= 0.06).cast("double"))).alias(f"{prefix}within_6pct"),
        F.avg(F.when(ok, (F.col("e") <= 0.08).cast("double"))).alias(f"{prefix}within_8pct"),
    ]
    if with_bias:
        diff = F.col(forecast_col) - a
        aggs += [
            F.avg(F.when(ok, diff / F.col("capacity_kwh"))).alias(f"{prefix}signed_bias"),
            F.avg(F.when(ok, F.abs(diff))).alias(f"{prefix}mae_kwh"),
        ]
    return aggs


def group_metrics(scored: DataFrame, keys: list[str], with_bias: bool = False,
                  forecast_col: str = "prediction_kwh") -> DataFrame:
    """Settlement metrics per key, plus ``one_minus_nmae`` and ``score``."""
    out = scored.groupBy(*keys).agg(*metric_aggregates(with_bias=with_bias, forecast_col=forecast_col))
    return add_score(out)


def add_score(metrics: DataFrame, nmae: str = "nmae", ficr: str = "ficr") -> DataFrame:
    return (metrics
            .withColumn("one_minus_nmae", 1.0 - F.col(nmae))
            .withColumn("score", 0.5 * (1.0 - F.col(nmae)) + 0.5 * F.col(ficr)))


def complete_groups(metrics: DataFrame, domain: DataFrame, keys: list[str]) -> DataFrame:
    """Right-join metrics onto a key domain so keys without any row get count 0 and NULL metrics."""
    out = domain.select(*keys).distinct().join(metrics, keys, "left")
    return out.withColumn("evaluated_rows", F.coalesce("evaluated_rows", F.lit(0).cast("bigint")))


def fleet_score(metrics: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Unweighted mean over groups: ``0.5 * (1 - mean nmae) + 0.5 * mean ficr``.

    NULL when any group has no settled hour, because the mean would then
    silently shift to the remaining groups.
    """
    keys = keys or []
    complete = F.count_if(F.col("nmae").isNull() | F.col("ficr").isNull()) == 0
    out = metrics.groupBy(*keys).agg(
        F.count("*").alias("groups"),
        F.when(complete, 1.0 - F.avg("nmae")).alias("one_minus_nmae"),
        F.when(complete, F.avg("ficr")).alias("ficr"),
    )
    return out.withColumn("score", 0.5 * F.col("one_minus_nmae") + 0.5 * F.col("ficr"))


def calibrate(forecast, scale, bias, capacity="capacity_kwh") -> Column:
    """``min(max(forecast * scale + bias, 0), capacity)``, NULL kept."""
    f = F.col(forecast) if isinstance(forecast, str) else forecast
    return clip(f * scale + bias, 0.0, F.col(capacity) if isinstance(capacity, str) else capacity)


def clip_to_capacity(forecast, capacity="capacity_kwh") -> Column:
    f = F.col(forecast) if isinstance(forecast, str) else forecast
    return clip(f, 0.0, F.col(capacity) if isinstance(capacity, str) else capacity)
