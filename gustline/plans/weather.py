"""Weather jobs: ingest, per-row features, nearby-cell statistics, feature store and profiles."""

from __future__ import annotations

import hashlib
import uuid
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.calendar import calendar_parts, cyclic_parts
from gustline.functions.expressions import finite
from gustline.functions import weather as wx
from gustline.functions.weather import WIND_PAIRS, measure_columns, wind_vector
from gustline.operators import features as ft
from gustline.plans.common import DEFAULT_CUT, ts_lit
from gustline.sources.tables import TIME_COLUMN, WEATHER_SOURCES, Tables
from gustline.sources.weather import late_rows, resolve_weather


def _cells(t: Tables, source: str) -> DataFrame:
    return t.group_cells.filter(F.col("source") == source).select("group_id", "grid_id").distinct()


def weather_ingest(spark: SparkSession, data_dir: str, source: str = "ldaps",
                   out_dir: str | None = None) -> DataFrame:
    """One row per (hour, cell) with every column; conflicting keys are quarantined.

    With ``out_dir`` the clean table, the quarantined rows and the rows that
    became available only at or after their hour are written.
    """
    raw = Tables(spark, data_dir).weather(source)
    clean, quarantine = resolve_weather(raw)
    if out_dir is not None:
        base = f"{out_dir.rstrip('/')}/{source}"
        clean.write.parquet(f"{base}/clean")
        quarantine.write.parquet(f"{base}/quarantine")
        late_rows(raw).write.parquet(f"{base}/late")
    return clean


def air_density(spark: SparkSession, data_dir: str, source: str = "ldaps") -> DataFrame:
    """Air density proxy per forecast row (repeats stay)."""
    raw = Tables(spark, data_dir).weather(source)
    dens = wx.air_density(raw)
    dens = dens if dens is not None else F.lit(None).cast("double")
    return raw.select("forecast_kst_dtm", "grid_id", dens.alias("air_density"))


def wind_vector_features(spark: SparkSession, data_dir: str, source: str = "ldaps") -> DataFrame:
    """Speed, its powers and unit components per forecast row and wind pair."""
    raw = Tables(spark, data_dir).weather(source)
    pairs = []
    for u, v, name in WIND_PAIRS[source]:
        if u in raw.columns and v in raw.columns:
            c = wind_vector(u, v)
            pairs.append(F.struct(F.lit(name).alias("pair"), c["speed"].alias("speed"),
                                  c["speed2"].alias("speed_sq"), c["speed3"].alias("speed_cube"),
                                  c["u_unit"].alias("u_unit"), c["v_unit"].alias("v_unit")))
    return raw.select("forecast_kst_dtm", "grid_id", F.inline(F.array(*pairs)))


def forecast_lead(spark: SparkSession, data_dir: str, source: str = "ldaps") -> DataFrame:
    """Per forecast hour: lead from earliest availability and the hour of day it became available."""
    lead = ft.forecast_lead(Tables(spark, data_dir).weather(source))
    return lead


def nearby_grid_stats(spark: SparkSession, data_dir: str, source: str = "ldaps") -> DataFrame:
    """Per group, hour and measure: mean, sample std, min and max over the group's nearby cells."""
    t = Tables(spark, data_dir)
    clean, _ = resolve_weather(t.weather(source))
    measures = measure_columns(clean)
    return ft.named_measure(ft.nearby_stats_long(clean, _cells(t, source), measures), measures)


def grid_pivot(spark: SparkSession, data_dir: str, source: str = "ldaps") -> DataFrame:
    """One wide row per forecast hour with a column per (cell, measure).

    The cell list is the distinct grid ids of the table: bounded by the grid,
    not by the number of hours.
    """
    clean, _ = resolve_weather(Tables(spark, data_dir).weather(source))
    cells = sorted(r[0] for r in clean.select("grid_id").distinct().collect())
    return ft.grid_pivot(clean, source, cells, measure_columns(clean))


def measure_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric measure columns of each source with their count of finite values."""
    t = Tables(spark, data_dir)
    parts = []
    for source, table in WEATHER_SOURCES.items():
        raw = t.weather(source)
        measures = measure_columns(raw)
        counts = raw.agg(*[F.count(finite(m)).alias(m) for m in measures])
        rows = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"`{m}`").alias("non_null_rows"))
                         for m in measures])
        parts.append(counts.select(F.lit(source).alias("source"), F.inline(rows)))
    return parts[0].unionByName(parts[1])


def impute_median(spark: SparkSession, data_dir: str, source: str = "ldaps", cut: str = DEFAULT_CUT) -> DataFrame:
    """Missing measures replaced by the cell's training-period median (training hours only)."""
    raw = Tables(spark, data_dir).weather(source)
    measures = measure_columns(raw)
    stats = ft.training_statistics(raw, measures, ts_lit(cut)).select("grid_id", "measure", "median")
    long = ft.long_measures(raw, measures, ["forecast_kst_dtm", "grid_id"])
    out = long.join(stats, ["grid_id", "measure"], "left")
    value = F.coalesce("value", "median")
    imputed = F.when(F.col("value").isNull(), 1).otherwise(0)
    return out.select("forecast_kst_dtm", "grid_id", "measure", value.alias("value"), imputed.alias("imputed"))


def impute_median_approx(spark: SparkSession, data_dir: str, source: str = "ldaps",
                         cut: str = DEFAULT_CUT) -> DataFrame:
    """Approximate training-period median per (cell, measure), for very long histories."""
    raw = Tables(spark, data_dir).weather(source)
    stats = ft.training_statistics(raw, measure_columns(raw), ts_lit(cut), exact=False)
    return stats.filter("n > 0").select("grid_id", "measure", F.col("median").alias("median_value"), "n")


def standardize_measures(spark: SparkSession, data_dir: str, source: str = "ldaps",
                         cut: str = DEFAULT_CUT) -> DataFrame:
    """Measures standardised per cell with training-period mean and population deviation (0 -> 1)."""
    raw = Tables(spark, data_dir).weather(source)
    measures = measure_columns(raw)
    stats = ft.training_statistics(raw, measures, ts_lit(cut), median=False).filter("n > 0")
    long = ft.long_measures(raw, measures, ["forecast_kst_dtm", "grid_id"])
    out = long.join(stats.select("grid_id", "measure", "mean", "std"), ["grid_id", "measure"], "left")
    dev = F.when(F.col("std") == 0, F.lit(1.0)).otherwise(F.col("std"))
    return out.select("forecast_kst_dtm", "grid_id", "measure", ((F.col("value") - F.col("mean")) / dev).alias("z"))


def forecast_issue_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source and forecast day: availability times and delivered cell-hours, flagging late issues."""
    t = Tables(spark, data_dir)
    parts = []
    for source in WEATHER_SOURCES:
        raw = t.weather(source).select("forecast_kst_dtm", "grid_id", "data_available_kst_dtm")
        day = F.to_date(F.col("forecast_kst_dtm") - F.expr("INTERVAL 1 HOUR"))
        per = raw.groupBy(F.lit(source).alias("source"), day.alias("forecast_day")).agg(
            F.count_distinct("forecast_kst_dtm", "grid_id").alias("cell_hours"),
            F.count_distinct("grid_id").alias("cells"),
            F.min("data_available_kst_dtm").alias("first_available"),
            F.max("data_available_kst_dtm").alias("last_available"))
        due = F.to_timestamp_ntz(F.concat(F.date_sub("forecast_day", 1).cast("string"), F.lit(" 13:00:00")))
        parts.append(per.withColumn("late", F.col("last_available") > due))
    return parts[0].unionByName(parts[1])


PROFILED_TABLES = ("ldaps_forecasts", "gfs_forecasts", "turbine_scada", "meter_readings", "forecast_template",
                   "group_forecasts")


def table_profile(spark: SparkSession, data_dir: str, tables=PROFILED_TABLES) -> DataFrame:
    """Row and column counts and the first and last time of each input table."""
    t = Tables(spark, data_dir)
    parts = []
    for name in tables:
        df = getattr(t, name)
        ts = TIME_COLUMN[name]
        parts.append(df.agg(F.lit(name).alias("table_name"), F.count("*").alias("rows"),
                            F.lit(len(df.columns)).alias("columns"), F.min(ts).alias("first_ts"),
                            F.max(ts).alias("last_ts")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _template_hours(t: Tables) -> DataFrame:
    return t.forecast_template.select("forecast_kst_dtm").distinct()


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar parts of every delivery hour (Monday = 0, weekend flag)."""
    hours = _template_hours(Tables(spark, data_dir))
    return hours.select("forecast_kst_dtm", *[c.alias(n) for n, c in calendar_parts("forecast_kst_dtm").items()])


def cyclic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sine and cosine encodings of month, hour, weekday and day of year of every delivery hour."""
    hours = _template_hours(Tables(spark, data_dir))
    return hours.select("forecast_kst_dtm", *[c.alias(n) for n, c in cyclic_parts("forecast_kst_dtm").items()])


def weather_with_cells(t: Tables, days: list[date] | None = None) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Each source's clean forecasts, optionally of some days only, and the cells of each group."""
    sources = {}
    for source in WEATHER_SOURCES:
        raw = t.weather(source)
        if days:
            # The range reaches the scan; the days within it are matched after that.
            hour, after = F.col("forecast_kst_dtm"), max(days) + timedelta(days=1)
            listed = t.spark.createDataFrame([(day,) for day in days], "listed date")
            raw = (raw.filter((hour >= ts_lit(f"{min(days)} 00:00:00")) & (hour < ts_lit(f"{after} 00:00:00")))
                   .join(F.broadcast(listed), F.to_date(hour) == F.col("listed"), "left_semi"))
        sources[source] = (resolve_weather(raw)[0], _cells(t, source))
    return sources


def build_features(t: Tables, days: list[date] | None = None) -> DataFrame:
    """The hourly feature table per (group, hour) from both sources, optionally for some days only."""
    return ft.feature_table(weather_with_cells(t, days))


def weather_feature_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hourly features per metering group; with ``out_dir`` written as a Parquet store partitioned by year."""
    features = build_features(Tables(spark, data_dir))
    if out_dir is not None:
        (features.withColumn("feature_year", F.year("forecast_kst_dtm")).write
         .partitionBy("feature_year").parquet(f"{out_dir.rstrip('/')}/features"))
    return features


def plant_blocks(t: Tables, features: DataFrame) -> tuple[DataFrame, dict[str, DataFrame], dict[str, list[str]]]:
    """The layout of plant features, each source's rows with derived measures, and the names of a block's features by kind."""
    weather = {source: ft.with_derived(resolve_weather(t.weather(source))[0], source) for source in WEATHER_SOURCES}
    names = {"near": [c for c in features.columns if "_near_" in c], **{source: measure_columns(rows) for source, rows in weather.items()}}
    return ft.plant_layout(t.metering_groups, t.group_cells.filter(F.col("source").isin(*WEATHER_SOURCES)).distinct()), weather, names


def feature_set_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature names of each named set per group, with their position in the set.

    The sets ``near``, ``physical`` and ``linear`` are the same for every group that has cells in both sources. ``all`` goes on with the
    cells and the other groups of the group's plant.
    """
    t = Tables(spark, data_dir)
    features = build_features(t)
    columns = [c for c in features.columns if c not in ("group_id", "forecast_kst_dtm")]
    entries = [(name, i + 1, col) for name in ft.FEATURE_SETS for i, col in enumerate(ft.feature_set(columns, name))]
    arr = F.array(*[F.struct(F.lit(s).alias("feature_set"), F.lit(i).alias("position"), F.lit(c).alias("feature"))
                    for s, i, c in entries])
    groups = _cells(t, "ldaps").select("group_id").intersect(_cells(t, "gfs").select("group_id"))
    layout, _, names = plant_blocks(t, features)
    of_plant = ft.plant_feature_names(layout, names).join(groups, "group_id").select("group_id", F.posexplode("names").alias("position", "feature"))
    return groups.select("group_id", F.inline(arr)).union(
        of_plant.select("group_id", F.lit("all"), F.col("position") + len(columns) + 1, "feature"))


def feature_store_resume(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Build the feature store one year at a time, and in each year only the days that are not finished.

    The store lists its finished days with the state of their input: row counts
    and checksums of both forecast tables on that day, and of the group cells.
    A day that is not listed with its present state, because a run stopped or
    hours arrived late, is built anew. Each build has a folder of its own, and
    every day is read from one build only, so nothing is replaced or doubled.
    Forecasts without an hour are left out. Without ``store`` the store lives
    under the session's checkpoint folder, one for each data folder.
    """
    from gustline.session import checkpoint_dir
    t = Tables(spark, data_dir)
    store = store or f"{checkpoint_dir(spark).rstrip('/')}/feature_store/{hashlib.sha256(data_dir.encode()).hexdigest()[:16]}"
    # One row for each day reaches the driver.
    days = {row["feature_day"]: (row["input_state"], row["build"]) for row in _with_builds(_day_states(t), store).collect()}
    for year in sorted({day.year for day, (_, build) in days.items() if build is None}):
        missing = sorted(day for day, (_, build) in days.items() if build is None and day.year == year)
        build = f"{year}-{uuid.uuid4().hex}"
        build_features(t, missing).withColumn("feature_year", F.lit(year)).write.parquet(f"{store}/features/build={build}")
        finished = [(day, days[day][0], build) for day in missing]
        spark.createDataFrame(finished, FINISHED_DAYS).coalesce(1).write.mode("append").parquet(f"{store}/days")
        days.update({day: (state, build) for day, state, _ in finished})
    if not days:
        return build_features(t).withColumn("feature_year", F.lit(None).cast("int")).limit(0)
    builds = sorted({build for _, build in days.values()})
    rows = spark.read.option("basePath", f"{store}/features").parquet(*[f"{store}/features/build={build}" for build in builds])
    current = spark.createDataFrame([(day, build) for day, (_, build) in days.items()], "feature_day date, build string")
    return (rows.withColumn("feature_day", F.to_date("forecast_kst_dtm"))
            .join(F.broadcast(current), ["feature_day", "build"], "left_semi").drop("feature_day", "build"))


FINISHED_DAYS = "feature_day date, input_state string, build string"


def _day_states(t: Tables) -> DataFrame:
    """``input_state`` of each day: it changes with any forecast row of the day and with the groups' cells."""
    parts = []
    for source in WEATHER_SOURCES:
        rows = t.weather(source).filter(F.col("forecast_kst_dtm").isNotNull())
        per_day = _fingerprint(rows.withColumn("feature_day", F.to_date("forecast_kst_dtm")), "feature_day")
        parts.append(per_day.select("feature_day", F.concat(F.lit(source), "state").alias("state")))
    cells = _fingerprint(t.group_cells).first()["state"]
    states = F.concat_ws(" ", F.lit(cells), F.sort_array(F.collect_list("state")))
    return parts[0].union(parts[1]).groupBy("feature_day").agg(F.sha2(states, 256).alias("input_state"))


def _with_builds(states: DataFrame, store: str) -> DataFrame:
    """Days with the build that holds them in their present state, or null."""
    spark = states.sparkSession
    listed = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{store}/days")
    if not listed.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(listed):
        return states.withColumn("build", F.lit(None).cast("string"))
    finished = spark.read.schema(FINISHED_DAYS).parquet(f"{store}/days")
    return states.join(finished.groupBy("feature_day", "input_state").agg(F.min("build").alias("build")), ["feature_day", "input_state"], "left")


def _fingerprint(rows: DataFrame, *keys: str) -> DataFrame:
    """``state`` of each key's rows: their number and two checksums that don't depend on their order."""
    row = F.xxhash64(*rows.columns)
    return rows.groupBy(*keys).agg(F.concat_ws("-", F.count("*"), F.bit_xor(row), F.sum(F.shiftrightunsigned(row, 32))).alias("state"))


# Reference SQL (DuckDB, tables registered as views under their names). The
# measure columns are whatever numeric columns the table has besides its keys.
_KEYS = "forecast_kst_dtm, data_available_kst_dtm, grid_id, latitude, longitude"
_FINITE_MEASURES = f"CASE WHEN isfinite(COLUMNS(* EXCLUDE ({_KEYS}))) THEN COLUMNS(* EXCLUDE ({_KEYS})) END"

WEATHER_INGEST_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM ldaps_forecasts),
m AS (SELECT *, max(data_available_kst_dtm) OVER (PARTITION BY forecast_kst_dtm, grid_id) AS _mx FROM d),
l AS (SELECT * EXCLUDE (_mx), count(*) OVER (PARTITION BY forecast_kst_dtm, grid_id) AS _n
      FROM m WHERE data_available_kst_dtm = _mx)
SELECT {_KEYS},
       CASE WHEN isfinite(COLUMNS(* EXCLUDE ({_KEYS}, _n))) THEN COLUMNS(* EXCLUDE ({_KEYS}, _n)) END
FROM l WHERE _n = 1
"""

NEARBY_GRID_STATS_SQL = f"""
WITH long AS (
  UNPIVOT (SELECT forecast_kst_dtm, grid_id, COLUMNS(* EXCLUDE ({_KEYS})) FROM ({WEATHER_INGEST_SQL}))
  ON COLUMNS(* EXCLUDE (forecast_kst_dtm, grid_id)) INTO NAME measure VALUE value),
cells AS (SELECT DISTINCT group_id, grid_id FROM group_cells WHERE source = 'ldaps'),
hours AS (SELECT DISTINCT c.group_id, w.forecast_kst_dtm FROM ({WEATHER_INGEST_SQL}) w JOIN cells c USING (grid_id)),
measures AS (SELECT DISTINCT measure FROM (
  UNPIVOT (SELECT COLUMNS(* EXCLUDE ({_KEYS})) FROM ldaps_forecasts LIMIT 1)
  ON COLUMNS(*) INTO NAME measure VALUE value) UNION SELECT DISTINCT measure FROM long),
s AS (SELECT c.group_id, l.forecast_kst_dtm, l.measure, avg(l.value) AS mean, stddev_samp(l.value) AS std,
             min(l.value) AS min, max(l.value) AS max
      FROM long l JOIN cells c USING (grid_id) WHERE isfinite(l.value) GROUP BY ALL)
SELECT h.group_id, h.forecast_kst_dtm, m.measure, coalesce(s.mean, 0) AS mean, coalesce(s.std, 0) AS std,
       coalesce(s.min, 0) AS min, coalesce(s.max, 0) AS max
FROM hours h CROSS JOIN measures m LEFT JOIN s USING (group_id, forecast_kst_dtm, measure)
"""

FORECAST_LEAD_SQL = """
SELECT forecast_kst_dtm, date_diff('second', min(data_available_kst_dtm), forecast_kst_dtm) / 3600.0 AS lead_hours,
       hour(min(data_available_kst_dtm))::INTEGER AS available_hour
FROM ldaps_forecasts GROUP BY forecast_kst_dtm
"""

MEASURE_CATALOG_SQL = f"""
SELECT 'ldaps' AS source, measure, count(CASE WHEN isfinite(value) THEN 1 END) AS non_null_rows
FROM (UNPIVOT (SELECT COLUMNS(* EXCLUDE ({_KEYS})) FROM ldaps_forecasts)
      ON COLUMNS(*) INTO NAME measure VALUE value) GROUP BY measure
UNION ALL
SELECT 'gfs' AS source, measure, count(CASE WHEN isfinite(value) THEN 1 END) AS non_null_rows
FROM (UNPIVOT (SELECT COLUMNS(* EXCLUDE ({_KEYS})) FROM gfs_forecasts)
      ON COLUMNS(*) INTO NAME measure VALUE value) GROUP BY measure
"""

_TEMPLATE_HOURS = "(SELECT DISTINCT forecast_kst_dtm FROM forecast_template)"

CALENDAR_FEATURES_SQL = f"""
SELECT forecast_kst_dtm, year(forecast_kst_dtm)::INTEGER AS year, month(forecast_kst_dtm)::INTEGER AS month,
       day(forecast_kst_dtm)::INTEGER AS day, hour(forecast_kst_dtm)::INTEGER AS hour,
       (isodow(forecast_kst_dtm) - 1)::INTEGER AS dayofweek, dayofyear(forecast_kst_dtm)::INTEGER AS dayofyear,
       CASE WHEN isodow(forecast_kst_dtm) >= 6 THEN 1 ELSE 0 END AS is_weekend
FROM {_TEMPLATE_HOURS}
"""

CYCLIC_FEATURES_SQL = f"""
SELECT forecast_kst_dtm,
       sin(2 * pi() * month(forecast_kst_dtm) / 12) AS month_sin, cos(2 * pi() * month(forecast_kst_dtm) / 12) AS month_cos,
       sin(2 * pi() * hour(forecast_kst_dtm) / 24) AS hour_sin, cos(2 * pi() * hour(forecast_kst_dtm) / 24) AS hour_cos,
       sin(2 * pi() * (isodow(forecast_kst_dtm) - 1) / 7) AS dayofweek_sin,
       cos(2 * pi() * (isodow(forecast_kst_dtm) - 1) / 7) AS dayofweek_cos,
       sin(2 * pi() * dayofyear(forecast_kst_dtm) / 366) AS dayofyear_sin,
       cos(2 * pi() * dayofyear(forecast_kst_dtm) / 366) AS dayofyear_cos
FROM {_TEMPLATE_HOURS}
"""

AIR_DENSITY_SQL = """
SELECT forecast_kst_dtm, grid_id,
       CASE WHEN isfinite(surface_0_sp) AND isfinite(heightAboveGround_2_t) AND heightAboveGround_2_t <> 0
            THEN surface_0_sp / heightAboveGround_2_t END AS air_density
FROM ldaps_forecasts
"""

_PAIRS_SQL = ", ".join(
    f"('{name}', CASE WHEN isfinite({u}) THEN {u} END, CASE WHEN isfinite({v}) THEN {v} END)"
    for u, v, name in WIND_PAIRS["ldaps"])

WIND_VECTOR_FEATURES_SQL = f"""
WITH p AS (
  SELECT forecast_kst_dtm, grid_id, unnest([{_PAIRS_SQL}]) AS t FROM ldaps_forecasts),
s AS (SELECT forecast_kst_dtm, grid_id, t[1] AS pair, sqrt(t[2] * t[2] + t[3] * t[3]) AS speed,
             t[2] AS u, t[3] AS v FROM p)
SELECT forecast_kst_dtm, grid_id, pair, speed, speed * speed AS speed_sq, speed * speed * speed AS speed_cube,
       CASE WHEN speed > 0 THEN u / speed ELSE 0 END AS u_unit,
       CASE WHEN speed > 0 THEN v / speed ELSE 0 END AS v_unit
FROM s
"""

_LONG_RAW = f"""(SELECT forecast_kst_dtm, grid_id, measure, CASE WHEN isfinite(value) THEN value END AS value
  FROM (UNPIVOT (SELECT forecast_kst_dtm, grid_id, coalesce(COLUMNS(* EXCLUDE ({_KEYS})), 'NaN'::DOUBLE)
                 FROM ldaps_forecasts)
        ON COLUMNS(* EXCLUDE (forecast_kst_dtm, grid_id)) INTO NAME measure VALUE value))"""

IMPUTE_MEDIAN_SQL = f"""
WITH l AS {_LONG_RAW},
m AS (SELECT grid_id, measure, median(value) AS med FROM l
      WHERE forecast_kst_dtm < TIMESTAMP '2024-01-01 01:00:00' AND value IS NOT NULL GROUP BY ALL)
SELECT l.forecast_kst_dtm, l.grid_id, l.measure, coalesce(l.value, m.med) AS value,
       CASE WHEN l.value IS NULL THEN 1 ELSE 0 END AS imputed
FROM l LEFT JOIN m USING (grid_id, measure)
"""

STANDARDIZE_MEASURES_SQL = f"""
WITH l AS {_LONG_RAW},
m AS (SELECT grid_id, measure, avg(value) AS mu, stddev_pop(value) AS sd FROM l
      WHERE forecast_kst_dtm < TIMESTAMP '2024-01-01 01:00:00' AND value IS NOT NULL GROUP BY ALL)
SELECT l.forecast_kst_dtm, l.grid_id, l.measure,
       (l.value - m.mu) / CASE WHEN m.sd = 0 THEN 1 ELSE m.sd END AS z
FROM l LEFT JOIN m USING (grid_id, measure)
"""

IMPUTE_MEDIAN_COUNTS_SQL = f"""
SELECT grid_id, measure, count(*) AS n FROM {_LONG_RAW}
WHERE forecast_kst_dtm < TIMESTAMP '2024-01-01 01:00:00' AND value IS NOT NULL GROUP BY ALL
"""

FORECAST_ISSUE_LATENCY_SQL = """
WITH w AS (SELECT 'ldaps' AS source, forecast_kst_dtm, grid_id, data_available_kst_dtm FROM ldaps_forecasts
           UNION ALL
           SELECT 'gfs', forecast_kst_dtm, grid_id, data_available_kst_dtm FROM gfs_forecasts),
d AS (SELECT source, CAST(forecast_kst_dtm - INTERVAL 1 HOUR AS DATE) AS forecast_day,
             count(DISTINCT (forecast_kst_dtm, grid_id)) AS cell_hours, count(DISTINCT grid_id) AS cells,
             min(data_available_kst_dtm) AS first_available, max(data_available_kst_dtm) AS last_available
      FROM w GROUP BY ALL)
SELECT *, last_available > CAST(forecast_day - INTERVAL 1 DAY AS TIMESTAMP) + INTERVAL 13 HOUR AS late FROM d
"""

TABLE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows, "
    f"(SELECT count(*) FROM information_schema.columns WHERE table_name = '{name}')::INTEGER AS columns, "
    f"min({TIME_COLUMN[name]}) AS first_ts, max({TIME_COLUMN[name]}) AS last_ts FROM {name}"
    for name in PROFILED_TABLES)

WEATHER_SQL = {
    "weather_ingest": WEATHER_INGEST_SQL,
    "nearby_grid_stats": NEARBY_GRID_STATS_SQL,
    "forecast_lead": FORECAST_LEAD_SQL,
    "measure_catalog": MEASURE_CATALOG_SQL,
    "calendar_features": CALENDAR_FEATURES_SQL,
    "cyclic_features": CYCLIC_FEATURES_SQL,
    "air_density": AIR_DENSITY_SQL,
    "wind_vector_features": WIND_VECTOR_FEATURES_SQL,
    "impute_median": IMPUTE_MEDIAN_SQL,
    "standardize_measures": STANDARDIZE_MEASURES_SQL,
    "forecast_issue_latency": FORECAST_ISSUE_LATENCY_SQL,
    "table_profile": TABLE_PROFILE_SQL,
}
