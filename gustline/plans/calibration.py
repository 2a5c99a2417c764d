"""Calibration jobs: apply, search and report scale-and-bias corrections of one group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.operators import calibration as cal
from gustline.operators import settlement as st
from gustline.plans.common import (
    DEFAULT_CUT,
    DEFAULT_ITERATION,
    DEFAULT_SEED,
    default_tuned_group,
    require_group,
)
from gustline.plans.scoring import SCORED_SQL, scored_version
from gustline.sources.tables import Tables

# The correction applied when none is given: the published best global
# calibration (scale 1.195, bias 200 kWh).
DEFAULT_SCALE = 1.195
DEFAULT_BIAS = 200.0
TOP_K = 30


def _group(t: Tables, group_id: int | None) -> int:
    if group_id is None:
        return default_tuned_group(t.metering_groups)
    return require_group(t.metering_groups, group_id)


def apply_calibration(spark: SparkSession, data_dir: str, group_id: int | None = None,
                      scale: float = DEFAULT_SCALE, bias: float = DEFAULT_BIAS, seed: int = DEFAULT_SEED,
                      iteration: int = DEFAULT_ITERATION) -> DataFrame:
    """One version's forecasts with one group calibrated and clipped; other groups unchanged."""
    t = Tables(spark, data_dir)
    group_id = _group(t, group_id)
    fc = st.with_capacity(st.version_forecasts(t.group_forecasts, seed, iteration), t.metering_groups)
    value = F.when(F.col("group_id") == group_id, st.calibrate("prediction_kwh", scale, bias)).otherwise(
        F.col("prediction_kwh"))
    return fc.select("group_id", "forecast_kst_dtm", value.alias("prediction_kwh"))


def default_monthly_params(spark: SparkSession) -> DataFrame:
    """Parameters used when none are given: the default correction in every month."""
    return spark.range(1, 13).select(F.col("id").cast("int").alias("month"),
                                     F.lit(DEFAULT_SCALE).alias("scale"), F.lit(DEFAULT_BIAS).alias("bias"))


def apply_monthly_calibration(spark: SparkSession, data_dir: str, group_id: int | None = None,
                              params: DataFrame | None = None, seed: int = DEFAULT_SEED,
                              iteration: int = DEFAULT_ITERATION) -> DataFrame:
    """Per-month corrections of one group; months without parameters and other groups unchanged."""
    t = Tables(spark, data_dir)
    group_id = _group(t, group_id)
    params = params if params is not None else default_monthly_params(spark)
    cal.require_unique_params(params, ["month"])
    params = params.select(F.lit(group_id).cast("bigint").alias("group_id"), "month", "scale", "bias")
    fc = st.with_capacity(st.version_forecasts(t.group_forecasts, seed, iteration), t.metering_groups)
    return cal.apply_monthly(fc, params).select("group_id", "forecast_kst_dtm", "prediction_kwh")


def _sweep_inputs(t: Tables, group_id: int, seed: int, iteration: int, cut: str):
    scored = scored_version(t, seed, iteration, cut)
    metrics = st.complete_groups(st.group_metrics(scored, ["group_id"]), t.metering_groups, ["group_id"])
    settled = scored.filter((F.col("group_id") == group_id) & F.col("eligible"))
    return settled, metrics


def calibration_sweep(spark: SparkSession, data_dir: str, group_id: int | None = None,
                      seed: int = DEFAULT_SEED, iteration: int = DEFAULT_ITERATION, cut: str = DEFAULT_CUT,
                      grid: cal.Grid = cal.GLOBAL_GRID) -> DataFrame:
    """Fleet score and the tuned group's metrics for every (scale, bias) candidate."""
    t = Tables(spark, data_dir)
    group_id = _group(t, group_id)
    settled, metrics = _sweep_inputs(t, group_id, seed, iteration, cut)
    return cal.global_sweep(settled, metrics, group_id, grid)


def top_calibrations(spark: SparkSession, data_dir: str, k: int = TOP_K, **kwargs) -> DataFrame:
    """The ``k`` best candidates of the global sweep, ranked from 1."""
    sweep = calibration_sweep(spark, data_dir, **kwargs)
    return cal.top_candidates(sweep, k).select("rank", "scale", "bias", "score", "one_minus_nmae", "ficr")


def score_surface(spark: SparkSession, data_dir: str, grid: cal.Grid = cal.GLOBAL_GRID, **kwargs) -> DataFrame:
    """The global sweep as a matrix: one row per scale, one score column per bias."""
    sweep = calibration_sweep(spark, data_dir, grid=grid, **kwargs)
    biases = grid.bias_values()
    wide = sweep.groupBy("scale").pivot("bias", biases).agg(F.first("score"))
    return wide.select("scale", *[F.col(f"`{c}`").alias(f"bias_{b:g}") for c, b in
                                  zip(wide.columns[1:], biases)])


def global_calibration_tuning(spark: SparkSession, data_dir: str, group_id: int | None = None,
                              seed: int = DEFAULT_SEED, iteration: int = DEFAULT_ITERATION,
                              cut: str = DEFAULT_CUT, grid: cal.Grid = cal.GLOBAL_GRID,
                              out_dir: str | None = None) -> DataFrame:
    """The best (scale, bias) for one group with the fleet score it reaches.

    With ``out_dir`` the full sweep, the top 30 and the chosen parameters are written as Parquet.
    """
    t = Tables(spark, data_dir)
    group_id = _group(t, group_id)
    sweep = calibration_sweep(spark, data_dir, group_id=group_id, seed=seed, iteration=iteration, cut=cut,
                              grid=grid)
    if out_dir is not None:
        base = out_dir.rstrip("/")
        sweep = sweep.cache()
        sweep.write.parquet(f"{base}/calibration_sweep")
        cal.top_candidates(sweep, TOP_K).write.parquet(f"{base}/top_calibrations")
    best = cal.top_candidates(sweep, 1).select(
        F.lit(group_id).cast("bigint").alias("group_id"), "scale", "bias", "score", "one_minus_nmae", "ficr",
        "g_nmae", "g_ficr")
    if out_dir is not None:
        best.write.parquet(f"{out_dir.rstrip('/')}/calibration_parameters")
    return best


def monthly_calibration_sweep(spark: SparkSession, data_dir: str, group_id: int | None = None,
                              seed: int = DEFAULT_SEED, iteration: int = DEFAULT_ITERATION,
                              cut: str = DEFAULT_CUT, grid: cal.Grid = cal.MONTHLY_GRID) -> DataFrame:
    """Every (month, scale, bias) candidate of one group, scored as if only that month changed."""
    t = Tables(spark, data_dir)
    group_id = _group(t, group_id)
    settled, metrics = _sweep_inputs(t, group_id, seed, iteration, cut)
    return cal.monthly_sweep(settled, metrics, group_id, grid)


def best_monthly_calibration(spark: SparkSession, data_dir: str, **kwargs) -> DataFrame:
    """The chosen candidate per month with its metrics."""
    sweep = monthly_calibration_sweep(spark, data_dir, **kwargs)
    best = cal.best_per_key(sweep, ["month"], "score_if_only_this_month_changed")
    return best.select("month", "scale", "bias", "score_if_only_this_month_changed", "g_nmae", "g_ficr",
                       "month_nmae", "month_ficr")


def monthly_calibration_tuning(spark: SparkSession, data_dir: str, group_id: int | None = None,
                               seed: int = DEFAULT_SEED, iteration: int = DEFAULT_ITERATION,
                               cut: str = DEFAULT_CUT, grid: cal.Grid = cal.MONTHLY_GRID,
                               out_dir: str | None = None) -> DataFrame:
    """One (scale, bias) per calendar month of one group; with ``out_dir`` writes sweep and parameters."""
    t = Tables(spark, data_dir)
    group_id = _group(t, group_id)
    sweep = monthly_calibration_sweep(spark, data_dir, group_id=group_id, seed=seed, iteration=iteration,
                                      cut=cut, grid=grid)
    if out_dir is not None:
        sweep = sweep.cache()
        sweep.write.parquet(f"{out_dir.rstrip('/')}/monthly_calibration_sweep")
    best = cal.best_per_key(sweep, ["month"], "score_if_only_this_month_changed").select(
        F.lit(group_id).cast("bigint").alias("group_id"), "month", "scale", "bias",
        "score_if_only_this_month_changed", "month_nmae", "month_ficr")
    if out_dir is not None:
        best.write.parquet(f"{out_dir.rstrip('/')}/monthly_calibration_parameters")
    return best


def calibration_delta(spark: SparkSession, data_dir: str, group_id: int | None = None, scale: float = 1.0,
                      bias: float = 0.0, params: DataFrame | None = None, seed: int = DEFAULT_SEED,
                      iteration: int = DEFAULT_ITERATION, cut: str = DEFAULT_CUT) -> DataFrame:
    """Fleet score, accuracy and earned share, and the group's own nmae/ficr, before and after a correction.

    The correction is one ``(scale, bias)`` or, when ``params`` is given, a
    ``(month, scale, bias)`` table; 'after' is clipped to [0, capacity].
    """
    t = Tables(spark, data_dir)
    group_id = _group(t, group_id)
    scored = scored_version(t, seed, iteration, cut)
    if params is None:
        after_fc = F.when(F.col("group_id") == group_id, st.calibrate("prediction_kwh", scale, bias)).otherwise(
            F.col("prediction_kwh"))
        after = scored.withColumn("prediction_kwh", after_fc)
    else:
        cal.require_unique_params(params, ["month"])
        p = params.select(F.lit(group_id).cast("bigint").alias("group_id"), "month", "scale", "bias")
        after = cal.apply_monthly(scored, p)
        after = after.withColumn("prediction_kwh", F.when(
            F.col("group_id") == group_id, st.clip_to_capacity("prediction_kwh")).otherwise(F.col("prediction_kwh")))
    after = st.add_settlement_columns(after.drop("eligible", "e", "price"))
    both = (scored.withColumn("version", F.lit("before"))
            .unionByName(after.withColumn("version", F.lit("after"))))
    metrics = st.complete_groups(st.group_metrics(both, ["version", "group_id"]),
                                 t.metering_groups.select("group_id").withColumn(
                                     "version", F.explode(F.array(F.lit("before"), F.lit("after")))),
                                 ["version", "group_id"])
    fleet = st.fleet_score(metrics, ["version"])
    own = metrics.filter(F.col("group_id") == group_id).select(
        "version", F.col("nmae").alias("g_nmae"), F.col("ficr").alias("g_ficr"))
    per_version = fleet.join(own, "version", "left")
    names = ["score", "one_minus_nmae", "ficr", "g_nmae", "g_ficr"]
    long = per_version.select("version", F.inline(F.array(*[
        F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias("value")) for n in names])))
    wide = long.groupBy("metric").pivot("version", ["before", "after"]).agg(F.first("value"))
    return wide.select("metric", "before", "after", (F.col("after") - F.col("before")).alias("delta"))


# Reference SQL (DuckDB) for applying the default correction to the default group.
APPLY_CALIBRATION_SQL = """
WITH f AS (
  SELECT group_id, forecast_kst_dtm, avg(p) AS prediction_kwh
  FROM (SELECT DISTINCT group_id, forecast_kst_dtm, seed, iteration,
               CASE WHEN isfinite(prediction_kwh) THEN prediction_kwh END AS p
        FROM group_forecasts WHERE seed = 42 AND iteration = 600)
  GROUP BY ALL),
g AS (SELECT group_id FROM metering_groups ORDER BY capacity_kwh DESC, group_id LIMIT 1)
SELECT f.group_id, f.forecast_kst_dtm,
       CASE WHEN f.group_id = (SELECT group_id FROM g) AND f.prediction_kwh IS NOT NULL
            THEN least(greatest(f.prediction_kwh * 1.195 + 200.0, 0.0), m.capacity_kwh)
            WHEN f.group_id = (SELECT group_id FROM g) THEN NULL
            ELSE f.prediction_kwh END AS prediction_kwh
FROM f JOIN metering_groups m USING (group_id)
"""

_SWEEP_BASE_SQL = f"""
WITH v AS (SELECT * FROM ({SCORED_SQL}) WHERE seed = 42 AND iteration = 600
           AND forecast_kst_dtm >= TIMESTAMP '2024-01-01 01:00:00'),
tuned AS (SELECT group_id AS gid FROM metering_groups ORDER BY capacity_kwh DESC, group_id LIMIT 1),
m AS (SELECT group_id, avg(e) AS nmae,
             sum(CASE WHEN eligible THEN actual * price END) / sum(CASE WHEN eligible THEN actual * 4 END) AS ficr
      FROM v GROUP BY group_id),
fleet AS (SELECT count(*) AS n,
                 sum(m.nmae) FILTER (WHERE g.group_id <> (SELECT gid FROM tuned)) AS other_nmae,
                 sum(m.ficr) FILTER (WHERE g.group_id <> (SELECT gid FROM tuned)) AS other_ficr,
                 count(*) FILTER (WHERE g.group_id <> (SELECT gid FROM tuned)
                                  AND (m.nmae IS NULL OR m.ficr IS NULL)) AS incomplete
          FROM metering_groups g LEFT JOIN m USING (group_id)),
r AS (SELECT prediction_kwh AS f, actual, capacity_kwh AS cap FROM v
      WHERE eligible AND group_id = (SELECT gid FROM tuned)),
grid AS (SELECT round(0.85 + i * 0.005, 6)::DOUBLE AS scale, round(-2000 + j * 50.0, 6)::DOUBLE AS bias
         FROM range(71) a(i), range(81) b(j)),
c AS (SELECT scale, bias, actual, cap, least(greatest(f * scale + bias, 0), cap) AS p FROM r, grid),
k AS (SELECT scale, bias, avg(abs(p - actual) / cap) AS g_nmae,
             sum(actual * CASE WHEN abs(p - actual) / cap <= 0.06 THEN 4
                               WHEN abs(p - actual) / cap <= 0.08 THEN 3 ELSE 0 END) / sum(actual * 4) AS g_ficr,
             avg((abs(p - actual) / cap <= 0.06)::DOUBLE) AS g_within_6pct,
             avg((abs(p - actual) / cap <= 0.08)::DOUBLE) AS g_within_8pct,
             avg((p - actual) / cap) AS g_signed_bias, avg(abs(p - actual)) AS g_mae_kwh
      FROM c GROUP BY scale, bias),
sweep AS (
  SELECT scale, bias,
         CASE WHEN incomplete = 0 THEN 0.5 * (1 - (coalesce(other_nmae, 0) + g_nmae) / n)
                                       + 0.5 * ((coalesce(other_ficr, 0) + g_ficr) / n) END AS score,
         CASE WHEN incomplete = 0 THEN 1 - (coalesce(other_nmae, 0) + g_nmae) / n END AS one_minus_nmae,
         CASE WHEN incomplete = 0 THEN (coalesce(other_ficr, 0) + g_ficr) / n END AS ficr,
         g_nmae, g_ficr, g_within_6pct, g_within_8pct, g_signed_bias, g_mae_kwh
  FROM k, fleet)
"""

CALIBRATION_SWEEP_SQL = _SWEEP_BASE_SQL + "SELECT * FROM sweep"

TOP_CALIBRATIONS_SQL = _SWEEP_BASE_SQL + """
SELECT (row_number() OVER (ORDER BY round(score, 12) DESC NULLS LAST, scale, bias))::INTEGER AS rank,
       scale, bias, score, one_minus_nmae, ficr
FROM sweep QUALIFY rank <= 30
"""

GLOBAL_CALIBRATION_TUNING_SQL = _SWEEP_BASE_SQL + """
SELECT (SELECT gid FROM tuned) AS group_id, scale, bias, score, one_minus_nmae, ficr, g_nmae, g_ficr
FROM sweep ORDER BY round(score, 12) DESC NULLS LAST, scale, bias LIMIT 1
"""

CALIBRATION_SQL = {
    "apply_calibration": APPLY_CALIBRATION_SQL,
    "calibration_sweep": CALIBRATION_SWEEP_SQL,
    "top_calibrations": TOP_CALIBRATIONS_SQL,
    "global_calibration_tuning": GLOBAL_CALIBRATION_TUNING_SQL,
}
