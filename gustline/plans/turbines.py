"""Turbine health jobs: a log of downtime, and monthly energy against the fleet's own power curves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gustline.functions.expressions import finite, seconds_between
from gustline.operators import telemetry as tm
from gustline.plans.labels import CLEANED_READINGS_SQL
from gustline.sources.tables import Tables

SLOT_SECONDS = 600
WIND_BIN_MS = 0.5


def turbine_downtime_log(spark: SparkSession, data_dir: str, margin_ms: float = 1.0) -> DataFrame:
    """Every stretch of 10-minute slots in which a turbine sent no valid energy or stood still in usable wind.

    Slots run from the first to the last stamp of all telemetry. Wind is
    usable from the model's cut-in speed plus ``margin_ms`` on. Only slots
    with an energy are sorted; stretches without one are the gaps between
    them, so a silent turbine costs one row, not one row per slot.
    """
    t = Tables(spark, data_dir)
    span = F.broadcast(t.turbine_scada.agg(F.min("kst_dtm").alias("start"), F.max("kst_dtm").alias("end")))
    cut_in = t.wind_turbines.join(t.turbine_models, "model_id", "left").select("turbine_id", "cut_in_ms").distinct()
    turbines = tm.turbine_dimension(t.wind_turbines, t.turbine_models).join(cut_in, "turbine_id")
    readings = tm.matched_readings(t.turbine_scada, turbines).crossJoin(span).select(
        "turbine_id", "cut_in_ms", seconds_between("start", "kst_dtm").alias("at"), tm.clean_columns()[1],
        finite("ws").alias("ws"))
    # A running slot after the last one closes every turbine's last stretch.
    closing = cut_in.crossJoin(span).select(
        "turbine_id", "cut_in_ms", ((F.floor(seconds_between("start", "end") / SLOT_SECONDS) + 1) * SLOT_SECONDS).alias("at"),
        F.lit(0.0).alias("energy_kwh"), F.lit(None).cast("double").alias("ws"))
    rows = readings.filter(F.col("energy_kwh").isNotNull() | F.col("ws").isNotNull()).union(closing)
    rows = rows.filter(F.col("at") % SLOT_SECONDS == 0).withColumn("slot", (F.col("at") / SLOT_SECONDS).cast("long"))
    slots = rows.repartition("turbine_id").groupBy("turbine_id", "slot", "cut_in_ms").agg(
        F.max("energy_kwh").alias("energy_kwh"), F.max("ws").alias("ws")).filter("energy_kwh is not null")

    order = Window.partitionBy("turbine_id").orderBy("slot")
    still = F.coalesce((F.col("energy_kwh") == 0) & (F.col("ws") >= F.col("cut_in_ms") + margin_ms), F.lit(False))
    slots = slots.withColumn("still", still).withColumn("before", F.coalesce(F.lag("slot").over(order), F.lit(-1)))
    # The slot less the standstill slots so far stays the same just as long as a standstill lasts.
    slots = slots.withColumn("run", F.col("slot") - F.sum(F.col("still").cast("long")).over(order))

    def stretch(state: str, run: str, first: F.Column, last: F.Column) -> F.Column:
        return F.struct(F.lit(state).alias("state"), F.col(run).alias("run"), first.alias("first"), last.alias("last"))

    gap = F.when(F.col("slot") - F.col("before") > 1, stretch("no_data", "slot", F.col("before") + 1, F.col("slot") - 1))
    stop = F.when(F.col("still"), stretch("standstill", "run", F.col("slot"), F.col("slot")))
    found = slots.select("turbine_id", F.inline(F.array_compact(F.array(gap, stop))))
    found = found.groupBy("turbine_id", "state", "run").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    return found.crossJoin(span).select(
        "turbine_id", F.expr("start + make_dt_interval(0, 0, cast(first * 10 as int))").alias("first_slot"),
        F.expr("start + make_dt_interval(0, 0, cast(last * 10 as int))").alias("last_slot"), "state",
        (F.col("last") - F.col("first") + 1).alias("slots"))


def turbine_performance_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each turbine's monthly energy against what its model's power curve gives for the same winds.

    The curve is the mean energy per model and wind bin over the whole fleet.
    Telemetry is aggregated once per turbine, month and bin; curve and
    expectation come from those sums. With ``out_dir`` the curves are written.
    """
    t = Tables(spark, data_dir)
    readings = tm.cleaned_readings(t.turbine_scada, tm.turbine_dimension(t.wind_turbines, t.turbine_models))
    readings = readings.withColumn("ws", finite("ws")).filter("energy_kwh is not null and ws >= 0")
    sums = readings.groupBy(
        "turbine_id", F.year("kst_dtm").alias("year"), F.month("kst_dtm").alias("month"),
        F.floor(F.col("ws") / WIND_BIN_MS).alias("bin")).agg(F.count("*").alias("n"), F.sum("energy_kwh").alias("kwh"))
    sums = sums.join(t.wind_turbines.select("turbine_id", "model_id").distinct(), "turbine_id")
    curve = sums.groupBy(F.col("model_id").alias("curve_model"), F.col("bin").alias("curve_bin")).agg(
        (F.sum("kwh") / F.sum("n")).alias("mean_kwh"), F.sum("n").alias("readings"))
    if out_dir is not None:
        curve.select(F.col("curve_model").alias("model_id"), (F.col("curve_bin") * WIND_BIN_MS).alias("from_ms"), "mean_kwh",
                     "readings").write.parquet(f"{out_dir.rstrip('/')}/power_curves")
    fits = F.col("model_id").eqNullSafe(F.col("curve_model")) & (F.col("bin") == F.col("curve_bin"))
    out = sums.join(curve.drop("readings"), fits).groupBy("turbine_id", "year", "month").agg(
        F.sum("n").alias("readings"), F.sum("kwh").alias("energy_kwh"), F.sum(F.col("n") * F.col("mean_kwh")).alias("expected_kwh"))
    return out.withColumn("performance", F.col("energy_kwh") / F.nullif("expected_kwh", F.lit(0.0)))


# Reference SQL (DuckDB, tables registered as views under their names).

TURBINE_DOWNTIME_LOG_SQL = f"""
WITH span AS (SELECT min(kst_dtm) AS a, max(kst_dtm) AS b FROM turbine_scada),
tb AS (SELECT DISTINCT turbine_id, cut_in_ms FROM wind_turbines LEFT JOIN turbine_models USING (model_id)),
slots AS (SELECT turbine_id, cut_in_ms, unnest(generate_series(a, b, INTERVAL 10 MINUTE)) AS kst_dtm FROM tb, span),
r AS (SELECT turbine_id, kst_dtm, max(energy_kwh) AS e, max(CASE WHEN isfinite(ws) THEN ws END) AS w
      FROM ({CLEANED_READINGS_SQL}) GROUP BY ALL),
s AS (SELECT turbine_id, kst_dtm, CASE WHEN e IS NULL THEN 'no_data' WHEN e = 0 AND w >= cut_in_ms + 1 THEN 'standstill'
             ELSE 'running' END AS state FROM slots LEFT JOIN r USING (turbine_id, kst_dtm)),
i AS (SELECT *, row_number() OVER (PARTITION BY turbine_id ORDER BY kst_dtm)
                - row_number() OVER (PARTITION BY turbine_id, state ORDER BY kst_dtm) AS island FROM s)
SELECT turbine_id, min(kst_dtm) AS first_slot, max(kst_dtm) AS last_slot, state, count(*) AS slots
FROM i WHERE state <> 'running' GROUP BY turbine_id, state, island
"""

TURBINE_PERFORMANCE_REPORT_SQL = f"""
WITH r AS (SELECT turbine_id, model_id, kst_dtm, energy_kwh, floor(ws / 0.5) AS bin
           FROM ({CLEANED_READINGS_SQL}) JOIN (SELECT DISTINCT turbine_id, model_id FROM wind_turbines) USING (turbine_id)
           WHERE energy_kwh IS NOT NULL AND isfinite(ws) AND ws >= 0),
c AS (SELECT model_id, bin, avg(energy_kwh) AS curve FROM r GROUP BY ALL)
SELECT turbine_id, year(kst_dtm)::INTEGER AS year, month(kst_dtm)::INTEGER AS month, count(*) AS readings,
       sum(energy_kwh) AS energy_kwh, sum(curve) AS expected_kwh, sum(energy_kwh) / nullif(sum(curve), 0) AS performance
FROM r JOIN c ON r.bin = c.bin AND r.model_id IS NOT DISTINCT FROM c.model_id GROUP BY 1, 2, 3
"""

TURBINE_SQL = {
    "turbine_downtime_log": TURBINE_DOWNTIME_LOG_SQL,
    "turbine_performance_report": TURBINE_PERFORMANCE_REPORT_SQL,
}
