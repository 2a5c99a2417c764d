"""Forecast skill jobs: errors by weather lead, skill over persistence, and how calibration holds up month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gustline.functions.expressions import TOP_PRICE, normalised_error, seconds_between, settlement_price
from gustline.operators import calibration as cal
from gustline.operators import settlement as st
from gustline.plans.common import DEFAULT_CUT, DEFAULT_ITERATION, DEFAULT_SEED, ts_lit
from gustline.plans.scoring import METER_ACTUAL_SQL, SCORED_SQL, scored_version
from gustline.sources.tables import WEATHER_SOURCES, Tables


def weather_complete(t: Tables) -> DataFrame:
    """Per (group, hour): when the last of the group's cells, of both sources, first had a forecast for the hour."""
    parts = []
    for source in WEATHER_SOURCES:
        first = t.weather(source).groupBy("grid_id", "forecast_kst_dtm").agg(F.min("data_available_kst_dtm").alias("available"))
        parts.append(first.join(t.group_cells.filter(F.col("source") == source).select("group_id", "grid_id"), "grid_id"))
    return parts[0].unionByName(parts[1]).groupBy(*st.HOUR_KEY).agg(F.max("available").alias("complete"))


def group_error_by_lead(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, iteration: int = DEFAULT_ITERATION,
                        cut: str = DEFAULT_CUT) -> DataFrame:
    """Settlement metrics per group, hour of day and weather lead, to see whether late issues cost accuracy.

    An hour's lead is ``late`` when it is below the usual one: issues come at
    13:00 for the hours from 01:00 of the next day on.
    """
    t = Tables(spark, data_dir)
    scored = scored_version(t, seed, iteration, cut).filter("eligible").join(weather_complete(t), st.HOUR_KEY, "left")
    hour = F.hour("forecast_kst_dtm")
    rows = scored.withColumns({
        "hour_of_day": hour,
        "lead_hours": F.floor(seconds_between("complete", "forecast_kst_dtm") / 3600).cast("int"),
        "usual": F.when(hour == 0, 35).otherwise(hour + 11)})
    rows = rows.withColumn("late", F.col("lead_hours") < F.col("usual"))
    return st.group_metrics(rows, ["group_id", "hour_of_day", "lead_hours", "late"]).drop("one_minus_nmae")


def with_persistence(actuals: DataFrame) -> DataFrame:
    """Add ``baseline``: the last value at the same time of day that is known when the hour's forecast is issued.

    The forecast of a day, 01:00 to the next 00:00, is issued at 13:00 the day
    before. So hours up to 13:00 look back one day or more, later ones two.
    """
    stamp = F.col("forecast_kst_dtm")
    rows = actuals.withColumns({"day": F.unix_date(stamp.cast("date")), "time": F.date_format(stamp, "HH:mm:ss.SSSSSS")})
    earlier = Window.partitionBy("group_id", "time").orderBy("day")

    def last_known(days: int) -> F.Column:
        return F.last("actual", ignorenulls=True).over(earlier.rangeBetween(Window.unboundedPreceding, -days))

    next_day = F.col("time").between("01:00:00.000000", "13:00:00.000000")
    return rows.withColumn("baseline", F.when(next_day, last_known(1)).otherwise(last_known(2))).drop("day", "time")


def persistence_skill_report(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, iteration: int = DEFAULT_ITERATION,
                             cut: str = DEFAULT_CUT) -> DataFrame:
    """Per group, the forecast's error and earned share beside those of repeating the last known meter value."""
    t = Tables(spark, data_dir)
    forecasts = st.version_forecasts(t.group_forecasts.filter(F.col("forecast_kst_dtm") >= ts_lit(cut)), seed, iteration)
    rows = st.scored_hours(forecasts, with_persistence(st.meter_actuals(t.meter_readings)), t.metering_groups)
    rows = rows.filter("eligible and baseline is not null").withColumn(
        "baseline_e", normalised_error("baseline", "actual", "capacity_kwh"))

    def earned(price: F.Column) -> F.Column:
        return F.sum(F.col("actual") * price) / F.sum(F.col("actual") * TOP_PRICE)

    metrics = rows.groupBy("group_id").agg(
        F.count("*").alias("evaluated_rows"), F.avg("e").alias("nmae"), earned(F.col("price")).alias("ficr"),
        F.avg("baseline_e").alias("baseline_nmae"), earned(settlement_price("baseline_e")).alias("baseline_ficr"))
    out = st.complete_groups(metrics, t.metering_groups, ["group_id"])
    return out.withColumn("skill", 1.0 - F.col("nmae") / F.nullif("baseline_nmae", F.lit(0.0)))


def calibration_forward_test(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, iteration: int = DEFAULT_ITERATION,
                             cut: str = DEFAULT_CUT, grid: cal.Grid = cal.GLOBAL_GRID, out_dir: str | None = None) -> DataFrame:
    """Each group's months scored with the scale and bias that were best on its earlier months.

    Candidates are summed within each group and month, where its few hundred
    rows already lie together; running totals over months then give every
    candidate's history. With ``out_dir`` the chosen parameters are written.
    """
    keys = ["group_id", "year", "month"]
    stamp = F.col("forecast_kst_dtm")
    rows = scored_version(Tables(spark, data_dir), seed, iteration, cut).filter("eligible").select(
        "group_id", F.year(stamp).alias("year"), F.month(stamp).alias("month"), "prediction_kwh", "actual", "capacity_kwh")
    rows = rows.repartition(4 * max(spark.sparkContext.defaultParallelism, 1), *keys)  # work per row counts here, not bytes
    sums = cal.grid_sums(rows, keys, grid)

    def score(n, e, earned, most) -> F.Column:
        return 0.5 * (1.0 - e / n) + 0.5 * earned / most

    parts = ["n", "sum_e", "earned", "max_earned"]
    earlier = Window.partitionBy("group_id", "scale", "bias").orderBy("year", "month").rowsBetween(Window.unboundedPreceding, -1)
    past = [F.sum(c).over(earlier) for c in parts]
    tested = sums.select(*keys, "scale", "bias", past[0].alias("history_rows"), F.col("n").alias("evaluated_rows"),
                         score(*past).alias("history_score"), score(*map(F.col, parts)).alias("score_after"))
    chosen = cal.best_per_key(tested.filter("history_rows is not null"), keys, "history_score")
    before = cal.baseline_sums(rows, keys).select(*keys, score(*map(F.col, parts)).alias("score_before"))
    out = chosen.join(before, keys).select(*keys, "history_rows", "evaluated_rows", "scale", "bias", "score_before", "score_after",
                                           (F.col("score_after") - F.col("score_before")).alias("gain"))
    if out_dir is not None:
        out.select(*keys, "scale", "bias").write.parquet(f"{out_dir.rstrip('/')}/calibration_parameters")
    return out


# Reference SQL (DuckDB, tables registered as views under their names).

_FIRST_AVAILABLE_SQL = """
SELECT c.group_id, w.grid_id, w.forecast_kst_dtm, min(w.data_available_kst_dtm) AS available
FROM {source}_forecasts w JOIN group_cells c ON c.grid_id = w.grid_id AND c.source = '{source}' GROUP BY ALL
"""

GROUP_ERROR_BY_LEAD_SQL = f"""
WITH s AS ({SCORED_SQL}),
w AS (SELECT group_id, forecast_kst_dtm, max(available) AS complete FROM (
        {_FIRST_AVAILABLE_SQL.format(source="ldaps")} UNION ALL {_FIRST_AVAILABLE_SQL.format(source="gfs")}) GROUP BY ALL),
r AS (SELECT s.*, hour(forecast_kst_dtm)::INTEGER AS hour_of_day,
             floor(epoch(forecast_kst_dtm - complete) / 3600)::INTEGER AS lead_hours
      FROM s LEFT JOIN w USING (group_id, forecast_kst_dtm)
      WHERE eligible AND seed = 42 AND iteration = 600 AND forecast_kst_dtm >= TIMESTAMP '2024-01-01 01:00:00')
SELECT group_id, hour_of_day, lead_hours, lead_hours < CASE hour_of_day WHEN 0 THEN 35 ELSE hour_of_day + 11 END AS late,
       count(*) AS evaluated_rows, avg(e) AS nmae, sum(actual * price) / sum(actual * 4) AS ficr,
       avg((e <= 0.06)::INTEGER) AS within_6pct, avg((e <= 0.08)::INTEGER) AS within_8pct,
       0.5 * (1 - avg(e)) + 0.5 * sum(actual * price) / sum(actual * 4) AS score
FROM r GROUP BY ALL
"""

PERSISTENCE_SKILL_REPORT_SQL = f"""
WITH s AS (SELECT *, date_trunc('day', forecast_kst_dtm - INTERVAL 1 HOUR) - INTERVAL 11 HOUR AS issued FROM ({SCORED_SQL})
           WHERE eligible AND seed = 42 AND iteration = 600 AND forecast_kst_dtm >= TIMESTAMP '2024-01-01 01:00:00'),
a AS (SELECT * FROM ({METER_ACTUAL_SQL}) WHERE actual IS NOT NULL),
b AS (SELECT s.group_id, s.forecast_kst_dtm, s.actual, s.e, s.price, s.capacity_kwh, max_by(a.actual, a.forecast_kst_dtm) AS baseline
      FROM s JOIN a ON a.group_id = s.group_id AND a.forecast_kst_dtm <= s.issued
                   AND a.forecast_kst_dtm::TIME = s.forecast_kst_dtm::TIME GROUP BY ALL),
p AS (SELECT *, abs(baseline - actual) / capacity_kwh AS be FROM b),
m AS (SELECT group_id, count(*) AS n, avg(e) AS nmae, sum(actual * price) / sum(actual * 4) AS ficr, avg(be) AS baseline_nmae,
             sum(actual * CASE WHEN be <= 0.06 THEN 4 WHEN be <= 0.08 THEN 3 ELSE 0 END) / sum(actual * 4) AS baseline_ficr
      FROM p GROUP BY group_id)
SELECT g.group_id, coalesce(n, 0) AS evaluated_rows, nmae, ficr, baseline_nmae, baseline_ficr,
       1 - nmae / nullif(baseline_nmae, 0) AS skill
FROM (SELECT DISTINCT group_id FROM metering_groups) g LEFT JOIN m USING (group_id)
"""

SKILL_SQL = {
    "group_error_by_lead": GROUP_ERROR_BY_LEAD_SQL,
    "persistence_skill_report": PERSISTENCE_SKILL_REPORT_SQL,
}
