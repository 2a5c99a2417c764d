"""Scoring jobs: settlement metrics of forecast versions against meter actuals."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.operators import settlement as st
from gustline.plans.common import (
    DEFAULT_CUT,
    DEFAULT_ITERATION,
    DEFAULT_SEED,
    require_group,
    ts_lit,
)
from gustline.sources.tables import Tables

METRIC_COLUMNS = ["evaluated_rows", "nmae", "one_minus_nmae", "ficr", "within_6pct", "within_8pct", "score"]


def scored_version(t: Tables, seed: int = DEFAULT_SEED, iteration: int = DEFAULT_ITERATION,
                   cut: str | None = None) -> DataFrame:
    """Forecast hours of one version with actual, capacity, eligibility, ``e`` and price."""
    forecasts = t.group_forecasts
    meters = t.meter_readings
    if cut is not None:
        forecasts = forecasts.filter(F.col("forecast_kst_dtm") >= ts_lit(cut))
        meters = meters.filter(F.col("kst_dtm") >= ts_lit(cut))
    fc = st.version_forecasts(forecasts, seed, iteration)
    return st.scored_hours(fc, st.meter_actuals(meters), t.metering_groups)


def scored_all_versions(t: Tables, cut: str | None = None) -> DataFrame:
    forecasts = t.group_forecasts
    meters = t.meter_readings
    if cut is not None:
        forecasts = forecasts.filter(F.col("forecast_kst_dtm") >= ts_lit(cut))
        meters = meters.filter(F.col("kst_dtm") >= ts_lit(cut))
    return st.scored_hours(st.forecast_versions(forecasts), st.meter_actuals(meters), t.metering_groups)


def forecast_scoring_run(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                         iteration: int = DEFAULT_ITERATION, cut: str = DEFAULT_CUT,
                         out_dir: str | None = None) -> DataFrame:
    """Per-group settlement metrics of one forecast version over the holdout hours.

    With ``out_dir`` the job also computes the fleet score (failing when a group
    has no settled hour) and writes a JSON run summary record there.
    """
    t = Tables(spark, data_dir)
    metrics = st.group_metrics(scored_version(t, seed, iteration, cut), ["group_id"])
    metrics = st.complete_groups(metrics, t.metering_groups, ["group_id"])
    result = metrics.select("group_id", *METRIC_COLUMNS)
    if out_dir is not None:
        from gustline.operators.reports import write_run_summary
        result = result.cache()
        overall = require_fleet_score(result)
        write_run_summary(result, overall, {"seed": seed, "iteration": iteration, "cut": cut},
                          f"{out_dir.rstrip('/')}/run_summary")
    return result


def require_fleet_score(metrics: DataFrame) -> DataFrame:
    """The one-row fleet score; raises when any group has no settled hour."""
    overall = st.fleet_score(metrics)
    row = overall.first()
    if row is None or row["score"] is None:
        raise ValueError("fleet score undefined: a group has no eligible hour")
    return overall


def settlement_rows(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                    iteration: int = DEFAULT_ITERATION) -> DataFrame:
    """Eligible hours of one version (all hours) with normalised error and price."""
    t = Tables(spark, data_dir)
    return st.settlement_rows(scored_version(t, seed, iteration))


def group_settlement_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settlement metrics per (group, seed, iteration) over all hours."""
    t = Tables(spark, data_dir)
    metrics = st.group_metrics(scored_all_versions(t), ["group_id", "seed", "iteration"])
    return metrics.select("group_id", "seed", "iteration", "evaluated_rows", "nmae", "one_minus_nmae",
                          "ficr", "within_6pct", "within_8pct")


def overall_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleet score per forecast version: unweighted mean over groups."""
    return st.fleet_score(group_settlement_metrics(spark, data_dir), ["seed", "iteration"]).select(
        "seed", "iteration", "groups", "one_minus_nmae", "ficr", "score")


def bias_metrics(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                 iteration: int = DEFAULT_ITERATION) -> DataFrame:
    """Per-group settlement metrics with signed bias and MAE in kWh, all hours."""
    t = Tables(spark, data_dir)
    metrics = st.group_metrics(scored_version(t, seed, iteration), ["group_id"], with_bias=True)
    metrics = st.complete_groups(metrics, t.metering_groups, ["group_id"])
    return metrics.select("group_id", "evaluated_rows", "nmae", "ficr", "within_6pct", "within_8pct",
                          "signed_bias", "mae_kwh")


def _before_after(t: Tables, group_id: int, scale: float, bias: float, seed: int, iteration: int,
                  cut: str) -> DataFrame:
    """Eligible rows of one group at hours >= cut, once per version ('before', 'after')."""
    rows = scored_version(t, seed, iteration, cut).filter((F.col("group_id") == group_id) & F.col("eligible"))
    after = st.calibrate("prediction_kwh", scale, bias)
    versions = F.array(
        F.struct(F.lit("before").alias("version"), F.col("prediction_kwh").alias("forecast")),
        F.struct(F.lit("after").alias("version"), after.alias("forecast")),
    )
    out = rows.select("forecast_kst_dtm", "actual", "capacity_kwh", F.inline(versions))
    return st.add_settlement_columns(out, "forecast")


def monthly_metrics(spark: SparkSession, data_dir: str, group_id: int | None = None, scale: float = 1.0,
                    bias: float = 0.0, seed: int = DEFAULT_SEED, iteration: int = DEFAULT_ITERATION,
                    cut: str = DEFAULT_CUT) -> DataFrame:
    """Settlement and bias metrics by calendar month, before and after a correction of one group."""
    t = Tables(spark, data_dir)
    group_id = _tuned_group(t, group_id)
    rows = _before_after(t, group_id, scale, bias, seed, iteration, cut)
    rows = rows.withColumn("month", F.month("forecast_kst_dtm"))
    out = rows.groupBy("month", "version").agg(*st.metric_aggregates(with_bias=True, forecast_col="forecast"))
    return out.select("month", "version", "evaluated_rows", "nmae", "ficr", "within_6pct", "within_8pct",
                      "signed_bias", "mae_kwh")


def tolerance_bands(spark: SparkSession, data_dir: str, group_id: int | None = None, scale: float = 1.0,
                    bias: float = 0.0, seed: int = DEFAULT_SEED, iteration: int = DEFAULT_ITERATION,
                    cut: str = DEFAULT_CUT) -> DataFrame:
    """Eligible (actual, forecast) pairs of one group before and after a correction, with 6%/8% bands."""
    t = Tables(spark, data_dir)
    group_id = _tuned_group(t, group_id)
    rows = _before_after(t, group_id, scale, bias, seed, iteration, cut)
    cap = F.col("capacity_kwh")
    a = F.col("actual")
    return rows.select("forecast_kst_dtm", "version", "actual", "forecast",
                       (a - 0.06 * cap).alias("lo6"), (a + 0.06 * cap).alias("hi6"),
                       (a - 0.08 * cap).alias("lo8"), (a + 0.08 * cap).alias("hi8"))


def _tuned_group(t: Tables, group_id: int | None) -> int:
    from gustline.plans.common import default_tuned_group
    if group_id is None:
        return default_tuned_group(t.metering_groups)
    return require_group(t.metering_groups, group_id)


def daily_means(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                iteration: int = DEFAULT_ITERATION) -> DataFrame:
    """Per group and calendar day, mean actual and mean forecast; days without data are NULL rows."""
    t = Tables(spark, data_dir)
    rows = scored_version(t, seed, iteration).withColumn("day", F.to_date("forecast_kst_dtm"))
    daily = rows.groupBy("group_id", "day").agg(F.avg("actual").alias("mean_actual"),
                                                F.avg("prediction_kwh").alias("mean_forecast"))
    spans = daily.groupBy("group_id").agg(F.min("day").alias("d0"), F.max("day").alias("d1"))
    days = spans.select("group_id", F.explode(F.sequence("d0", "d1", F.expr("INTERVAL 1 DAY"))).alias("day"))
    return days.join(daily, ["group_id", "day"], "left").select("group_id", "day", "mean_actual", "mean_forecast")


def hourly_error_profile(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                         iteration: int = DEFAULT_ITERATION, cut: str = DEFAULT_CUT) -> DataFrame:
    """Settlement metrics and signed bias per group and hour of day over the holdout.

    A forecast that is systematically high at night or low at the afternoon
    peak shows up here before it shows up in the yearly score; the hour is
    taken from the stamp itself (the hour ending at that time).
    """
    t = Tables(spark, data_dir)
    rows = scored_version(t, seed, iteration, cut).withColumn("hour", F.hour("forecast_kst_dtm"))
    out = rows.groupBy("group_id", "hour").agg(*st.metric_aggregates(with_bias=True))
    return out.select("group_id", "hour", "evaluated_rows", "nmae", "ficr", "within_6pct", "within_8pct",
                      "signed_bias", "mae_kwh")


# Histogram layout: (kind, lower edge, upper edge, bins).
HISTOGRAM_BINS = (("signed", -0.35, 0.35, 79), ("absolute", 0.0, 0.35, 69))


def error_histogram(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                    iteration: int = DEFAULT_ITERATION) -> DataFrame:
    """Counts of normalised signed and absolute errors of settled hours in equal bins, zeros included."""
    from gustline.operators.diagnostics import histogram_counts
    t = Tables(spark, data_dir)
    rows = scored_version(t, seed, iteration).filter("eligible")
    d = (F.col("prediction_kwh") - F.col("actual")) / F.col("capacity_kwh")
    values = rows.select("group_id", F.inline(F.array(
        F.struct(F.lit("signed").alias("kind"), d.alias("value")),
        F.struct(F.lit("absolute").alias("kind"), F.abs(d).alias("value")))))
    return histogram_counts(values, t.metering_groups.select("group_id"), HISTOGRAM_BINS)


# Reference SQL (DuckDB, tables registered as views under their names).
FORECAST_VERSION_SQL = """
SELECT group_id, forecast_kst_dtm, seed, iteration, avg(p) AS prediction_kwh
FROM (SELECT DISTINCT group_id, forecast_kst_dtm, seed, iteration,
             CASE WHEN isfinite(prediction_kwh) THEN prediction_kwh END AS p
      FROM group_forecasts)
GROUP BY ALL
"""

METER_ACTUAL_SQL = """
SELECT group_id, kst_dtm AS forecast_kst_dtm, max(CASE WHEN isfinite(energy_kwh) THEN energy_kwh END) AS actual
FROM meter_readings GROUP BY ALL
"""

SCORED_SQL = f"""
WITH f AS ({FORECAST_VERSION_SQL}), a AS ({METER_ACTUAL_SQL}),
j AS (
  SELECT f.*, a.actual, g.capacity_kwh,
         coalesce(f.prediction_kwh IS NOT NULL AND a.actual >= g.capacity_kwh * 0.10, false) AS eligible
  FROM f LEFT JOIN a USING (group_id, forecast_kst_dtm) JOIN metering_groups g USING (group_id))
SELECT *, CASE WHEN eligible THEN abs(prediction_kwh - actual) / capacity_kwh END AS e,
       CASE WHEN eligible THEN CASE WHEN abs(prediction_kwh - actual) / capacity_kwh <= 0.06 THEN 4
            WHEN abs(prediction_kwh - actual) / capacity_kwh <= 0.08 THEN 3 ELSE 0 END END AS price
FROM j
"""

METRICS_SELECT = """
count(*) FILTER (WHERE eligible) AS evaluated_rows,
avg(e) AS nmae,
1 - avg(e) AS one_minus_nmae,
sum(CASE WHEN eligible THEN actual * price END) / sum(CASE WHEN eligible THEN actual * 4 END) AS ficr,
avg(CASE WHEN eligible THEN (e <= 0.06)::DOUBLE END) AS within_6pct,
avg(CASE WHEN eligible THEN (e <= 0.08)::DOUBLE END) AS within_8pct
"""

FORECAST_SCORING_RUN_SQL = f"""
WITH s AS ({SCORED_SQL}),
m AS (SELECT group_id, {METRICS_SELECT} FROM s
      WHERE seed = 42 AND iteration = 600 AND forecast_kst_dtm >= TIMESTAMP '2024-01-01 01:00:00' GROUP BY group_id)
SELECT g.group_id, coalesce(m.evaluated_rows, 0) AS evaluated_rows, m.nmae, m.one_minus_nmae, m.ficr,
       m.within_6pct, m.within_8pct, 0.5 * m.one_minus_nmae + 0.5 * m.ficr AS score
FROM metering_groups g LEFT JOIN m USING (group_id)
"""

SETTLEMENT_ROWS_SQL = f"""
WITH s AS ({SCORED_SQL})
SELECT group_id, forecast_kst_dtm, actual, prediction_kwh AS forecast, e, price::INTEGER AS price
FROM s WHERE seed = 42 AND iteration = 600 AND eligible
"""

GROUP_SETTLEMENT_METRICS_SQL = f"""
WITH s AS ({SCORED_SQL})
SELECT group_id, seed, iteration, {METRICS_SELECT} FROM s GROUP BY group_id, seed, iteration
"""

OVERALL_SCORE_SQL = f"""
WITH m AS ({GROUP_SETTLEMENT_METRICS_SQL}),
o AS (SELECT seed, iteration, count(*) AS groups,
             CASE WHEN count(*) FILTER (WHERE nmae IS NULL OR ficr IS NULL) = 0 THEN 1 - avg(nmae) END AS one_minus_nmae,
             CASE WHEN count(*) FILTER (WHERE nmae IS NULL OR ficr IS NULL) = 0 THEN avg(ficr) END AS ficr
      FROM m GROUP BY seed, iteration)
SELECT *, 0.5 * one_minus_nmae + 0.5 * ficr AS score FROM o
"""

BIAS_METRICS_SQL = f"""
WITH s AS ({SCORED_SQL}),
m AS (SELECT group_id, {METRICS_SELECT},
             avg(CASE WHEN eligible THEN (prediction_kwh - actual) / capacity_kwh END) AS signed_bias,
             avg(CASE WHEN eligible THEN abs(prediction_kwh - actual) END) AS mae_kwh
      FROM s WHERE seed = 42 AND iteration = 600 GROUP BY group_id)
SELECT g.group_id, coalesce(m.evaluated_rows, 0) AS evaluated_rows, m.nmae, m.ficr, m.within_6pct,
       m.within_8pct, m.signed_bias, m.mae_kwh
FROM metering_groups g LEFT JOIN m USING (group_id)
"""

DAILY_MEANS_SQL = f"""
WITH s AS ({SCORED_SQL}),
d AS (SELECT group_id, forecast_kst_dtm::DATE AS day, avg(actual) AS mean_actual, avg(prediction_kwh) AS mean_forecast
      FROM s WHERE seed = 42 AND iteration = 600 GROUP BY ALL),
r AS (SELECT group_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM d GROUP BY group_id)
SELECT r.group_id, r.day, d.mean_actual, d.mean_forecast FROM r LEFT JOIN d USING (group_id, day)
"""

HOURLY_ERROR_PROFILE_SQL = f"""
WITH s AS ({SCORED_SQL})
SELECT group_id, hour(forecast_kst_dtm)::INTEGER AS hour, {METRICS_SELECT},
       avg(CASE WHEN eligible THEN (prediction_kwh - actual) / capacity_kwh END) AS signed_bias,
       avg(CASE WHEN eligible THEN abs(prediction_kwh - actual) END) AS mae_kwh
FROM s WHERE seed = 42 AND iteration = 600 AND forecast_kst_dtm >= TIMESTAMP '2024-01-01 01:00:00'
GROUP BY ALL
"""

SCORING_SQL = {
    "forecast_scoring_run": FORECAST_SCORING_RUN_SQL,
    "settlement_rows": SETTLEMENT_ROWS_SQL,
    "group_settlement_metrics": GROUP_SETTLEMENT_METRICS_SQL,
    "overall_score": OVERALL_SCORE_SQL,
    "bias_metrics": BIAS_METRICS_SQL,
    "daily_means": DAILY_MEANS_SQL,
    "hourly_error_profile": HOURLY_ERROR_PROFILE_SQL,
}
