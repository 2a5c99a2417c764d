"""Label and telemetry jobs: ingest, hourly energy, repaired labels, splits and quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gustline.operators import backtest as bt
from gustline.operators import labels as lb
from gustline.operators import settlement as st
from gustline.operators import telemetry as tm
from gustline.plans.common import DEFAULT_CUT, ts_lit
from gustline.sources.tables import Tables

DEFAULT_SEEDS = (42, 2026, 3407)
# Tree budget used for a group without a recommendation.
DEFAULT_BUDGET = 581
EARLY_STOP_PATIENCE = 80


def _turbines(t: Tables) -> DataFrame:
    return tm.turbine_dimension(t.wind_turbines, t.turbine_models)


def meter_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per (group, hour) of known groups: largest value, copies, and whether before metering began.

    With ``out_dir`` the cleaned table is written partitioned by year and rows
    of unknown groups are written to a quarantine folder.
    """
    t = Tables(spark, data_dir)
    groups = t.metering_groups.select("group_id", "metered_from").dropDuplicates(["group_id"])
    readings = t.meter_readings
    out = lb.meter_hours(readings.join(groups.select("group_id"), "group_id", "left_semi")).join(groups, "group_id")
    out = out.select("group_id", "kst_dtm", "energy_kwh", "copies",
                     (F.col("kst_dtm") < F.col("metered_from")).alias("before_metering"))
    if out_dir is not None:
        base = out_dir.rstrip("/")
        readings.join(groups.select("group_id"), "group_id", "left_anti").write.parquet(
            f"{base}/meter_quarantine")
        out.withColumn("year", F.year("kst_dtm")).write.partitionBy("year").parquet(
            f"{base}/meter_hours")
    return out


def scada_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct matched telemetry rows with raw and cleaned energy and an issue per rejected reading.

    With ``out_dir`` the long table is written partitioned by month and rows of
    unknown turbines go to a quarantine folder.
    """
    t = Tables(spark, data_dir)
    turbines = _turbines(t)
    out = tm.cleaned_readings(t.turbine_scada, turbines)
    if out_dir is not None:
        base = out_dir.rstrip("/")
        t.turbine_scada.join(turbines.select("plant_id", "turbine_code"), ["plant_id", "turbine_code"],
                             "left_anti").write.parquet(f"{base}/scada_quarantine")
        (out.withColumn("month", F.date_format("kst_dtm", "yyyy-MM")).write
         .partitionBy("month").parquet(f"{base}/scada_long"))
    return out


def _hourly(t: Tables) -> DataFrame:
    return tm.hourly_energy(t.turbine_scada, _turbines(t))


def hourly_group_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly cleaned telemetry energy per group, empty hours inside the series as NULL rows."""
    return tm.densified_hourly_energy(_hourly(Tables(spark, data_dir)))


def labels_table(t: Tables) -> DataFrame:
    """The repaired label table with ``capacity_kwh`` kept for downstream use."""
    return lb.repaired_labels(lb.meter_hours(t.meter_readings), _hourly(t), t.metering_groups)


def label_repair_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Repaired hourly labels per group; with ``out_dir`` written partitioned by year."""
    out = labels_table(Tables(spark, data_dir)).select(*lb.LABEL_COLUMNS)
    if out_dir is not None:
        out.withColumn("year", F.year("kst_dtm")).write.partitionBy("year").parquet(
            f"{out_dir.rstrip('/')}/labels")
    return out


def holdout_split(spark: SparkSession, data_dir: str, cut: str = DEFAULT_CUT) -> DataFrame:
    """Labelled group hours as 'train' (before the cut) or 'valid' (from it on)."""
    return lb.holdout_roles(labels_table(Tables(spark, data_dir)), ts_lit(cut)).drop("capacity_kwh")


def walk_forward_folds(spark: SparkSession, data_dir: str, years=bt.FOLD_YEARS) -> DataFrame:
    """Train and validation hours of each expanding yearly fold."""
    return lb.fold_roles(labels_table(Tables(spark, data_dir)), years).drop("capacity_kwh")


def sample_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training weight per labelled group hour."""
    labels = labels_table(Tables(spark, data_dir)).filter(F.col("filled").isNotNull())
    return labels.select("group_id", "kst_dtm", lb.sample_weight().alias("weight"))


def fold_coverage(spark: SparkSession, data_dir: str, years=bt.FOLD_YEARS) -> DataFrame:
    """Dry run of the backtest: train and validation counts per fold and group, and whether it runs."""
    t = Tables(spark, data_dir)
    roles = lb.fold_roles(labels_table(t), years)
    counts = roles.groupBy("fold", "group_id").agg(
        F.count_if(F.col("role") == "train").alias("train_rows"),
        F.count_if(F.col("role") == "valid").alias("official_valid_rows"))
    folds = F.array(*[F.lit(f"valid_{y}") for y in years])
    domain = t.metering_groups.select("group_id").distinct().select(F.explode(folds).alias("fold"), "group_id")
    out = domain.join(counts, ["fold", "group_id"], "left").fillna(0, ["train_rows", "official_valid_rows"])
    reason = (F.when(F.col("train_rows") == 0, F.lit("no train labels"))
              .when(F.col("official_valid_rows") == 0, F.lit("no official validation labels")))
    return out.select("fold", "group_id", "train_rows", "official_valid_rows",
                      ((F.col("train_rows") > 0) & (F.col("official_valid_rows") > 0)).alias("will_run"),
                      reason.alias("reason"))


def training_coverage(spark: SparkSession, data_dir: str, seeds=DEFAULT_SEEDS, budgets: DataFrame | None = None,
                      cap: int | None = None) -> DataFrame:
    """Dry run of the final fits: labelled rows and tree budget per group and seed."""
    t = Tables(spark, data_dir)
    labelled = labels_table(t).filter(F.col("filled").isNotNull()).groupBy("group_id").agg(
        F.count("*").alias("labelled_rows"))
    groups = t.metering_groups.select("group_id").distinct()
    out = groups.join(labelled, "group_id", "left").fillna(0, ["labelled_rows"])
    if budgets is not None:
        out = out.join(budgets.select("group_id", F.col("iteration").alias("_it")), "group_id", "left")
    else:
        out = out.withColumn("_it", F.lit(None).cast("int"))
    it = F.coalesce(F.col("_it"), F.lit(DEFAULT_BUDGET))
    if cap is not None:
        it = F.least(it, F.lit(cap))
    seeds_col = F.explode(F.array(*[F.lit(s).cast("bigint") for s in seeds])).alias("seed")
    return out.select("group_id", seeds_col, "labelled_rows", it.cast("int").alias("n_trees"))


def attach_actuals(spark: SparkSession, data_dir: str, cut: str = DEFAULT_CUT, strict: bool = False) -> DataFrame:
    """Holdout forecasts with their truth (meter, else telemetry) and whether a label row exists.

    ``strict`` fails the job when a forecast has no label row.
    """
    t = Tables(spark, data_dir)
    labels = labels_table(t)
    last = labels.groupBy("group_id").agg(F.max("kst_dtm").alias("_last"))
    fc = st.forecast_versions(t.group_forecasts.filter(F.col("forecast_kst_dtm") >= ts_lit(cut)))
    fc = fc.join(last, "group_id").filter(F.col("forecast_kst_dtm") <= F.col("_last"))
    lab = labels.select("group_id", F.col("kst_dtm").alias("forecast_kst_dtm"),
                        F.coalesce("actual", "telemetry_kwh").alias("truth"), F.lit(True).alias("_has"))
    out = fc.join(lab, st.HOUR_KEY, "left")
    has = F.coalesce("_has", F.lit(False))
    if strict:
        has = F.when(has, has).otherwise(F.raise_error(F.lit("a forecast hour has no label row")).cast("boolean"))
    return out.select("group_id", "forecast_kst_dtm", "seed", "iteration", "prediction_kwh", "truth",
                      has.alias("has_label"))


def holdout_summary(spark: SparkSession, data_dir: str, cut: str = DEFAULT_CUT) -> DataFrame:
    """Per group and version: train/valid label counts and MAE of clipped forecasts over valid hours."""
    t = Tables(spark, data_dir)
    roles = lb.holdout_roles(labels_table(t), ts_lit(cut))
    counts = roles.groupBy("group_id").agg(F.count_if(F.col("role") == "train").alias("train_rows"),
                                          F.count_if(F.col("role") == "valid").alias("valid_rows"))
    valid = roles.filter(F.col("role") == "valid").select(
        "group_id", F.col("kst_dtm").alias("forecast_kst_dtm"), "truth")
    fc = st.with_capacity(st.forecast_versions(t.group_forecasts), t.metering_groups)
    scored = fc.join(valid, st.HOUR_KEY, "left")
    err = F.when(F.col("truth").isNotNull(), F.abs(st.clip_to_capacity("prediction_kwh") - F.col("truth")))
    mae = scored.groupBy("group_id", "seed", "iteration").agg(F.avg(err).alias("mae_kwh"))
    out = mae.join(counts, "group_id", "left").fillna(0, ["train_rows", "valid_rows"])
    return out.select("group_id", "seed", "iteration", "train_rows", "valid_rows", "mae_kwh")


def validation_losses(t: Tables, cut: str = DEFAULT_CUT) -> DataFrame:
    """Loss per (group, seed, iteration): mean |forecast - truth| / capacity over valid hours, unclipped."""
    roles = lb.holdout_roles(labels_table(t), ts_lit(cut)).filter(F.col("role") == "valid")
    valid = roles.select("group_id", F.col("kst_dtm").alias("forecast_kst_dtm"), "truth", "capacity_kwh")
    fc = st.forecast_versions(t.group_forecasts.filter(F.col("forecast_kst_dtm") >= ts_lit(cut)))
    joined = fc.filter(F.col("prediction_kwh").isNotNull()).join(valid, st.HOUR_KEY)
    return joined.groupBy("group_id", "seed", "iteration").agg(
        F.avg(F.abs(F.col("prediction_kwh") - F.col("truth")) / F.col("capacity_kwh")).alias("loss"))


def early_stop(losses: DataFrame, keys: list[str], patience: int, step_col: str = "iteration") -> DataFrame:
    """Best step before ``patience`` consecutive curve points without a strictly lower loss.

    Walking steps in order, the best so far is the lowest loss (earliest on
    ties). The curve stops at the first point ``patience`` points after the
    best; without a stop the best at the end is taken.
    """
    w = Window.partitionBy(*keys).orderBy(step_col)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    curve = (losses.filter(F.col("loss").isNotNull())
             .withColumn("_pos", F.row_number().over(w))
             .withColumn("_best", F.min(F.struct(F.col("loss"), F.col("_pos"), F.col(step_col))).over(running)))
    stop = (F.col("_pos") - F.col("_best._pos")) >= patience
    per_key = curve.groupBy(*keys).agg(
        F.min(F.when(stop, F.col("_pos"))).alias("_stop"),
        F.max_by(F.col("_best"), F.col("_pos")).alias("_end"))
    at_stop = curve.join(per_key, keys).filter(F.col("_pos") == F.col("_stop")).select(*keys, F.col("_best").alias("_s"))
    out = per_key.join(at_stop, keys, "left")
    chosen = F.coalesce(F.col("_s"), F.col("_end"))
    return out.select(*keys, chosen[step_col].cast("int").alias(f"best_{step_col}"), chosen["loss"].alias("best_loss"))


def early_stop_iteration(spark: SparkSession, data_dir: str, patience: int = EARLY_STOP_PATIENCE,
                         cut: str = DEFAULT_CUT) -> DataFrame:
    """Best tree count per (group, seed) from the validation loss curve of the candidate forecasts."""
    losses = validation_losses(Tables(spark, data_dir), cut)
    return early_stop(losses, ["group_id", "seed"], patience)


def scada_meter_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metered versus telemetry energy per group and month, with hours seen by only one side."""
    t = Tables(spark, data_dir)
    groups = t.metering_groups.select("group_id").distinct()
    meter = lb.meter_hours(t.meter_readings.join(groups, "group_id", "left_semi")).select(
        "group_id", "kst_dtm", F.col("energy_kwh").alias("m"))
    tele = _hourly(t).select("group_id", "kst_dtm", F.col("energy_kwh").alias("s"))
    hours = meter.join(tele, ["group_id", "kst_dtm"], "full").filter(F.col("m").isNotNull() | F.col("s").isNotNull())
    both = F.col("m").isNotNull() & F.col("s").isNotNull()
    out = hours.groupBy("group_id", F.year("kst_dtm").alias("year"), F.month("kst_dtm").alias("month")).agg(
        F.count_if(both).alias("both_hours"),
        F.sum(F.when(both, F.col("m"))).alias("meter_kwh"),
        F.sum(F.when(both, F.col("s"))).alias("telemetry_kwh"),
        F.count_if(F.col("m").isNotNull() & F.col("s").isNull()).alias("meter_only_hours"),
        F.count_if(F.col("m").isNull() & F.col("s").isNotNull()).alias("telemetry_only_hours"))
    ratio = F.when(F.col("telemetry_kwh") != 0, F.col("meter_kwh") / F.col("telemetry_kwh"))
    return out.select("group_id", "year", "month", "both_hours", "meter_kwh", "telemetry_kwh", ratio.alias("ratio"),
                      "meter_only_hours", "telemetry_only_hours")


SLOT_SECONDS = 600


def expected_slots_by_month(t0, t1) -> list[tuple[int, int, int]]:
    """(year, month, count) of the 10-minute stamps ``t0, t0 + 10 min, ... <= t1`` in each calendar month."""
    import datetime as dt

    out = []
    year, month = t0.year, t0.month
    while (year, month) <= (t1.year, t1.month):
        nxt = (year + (month == 12), month % 12 + 1)
        a = max(dt.datetime(year, month, 1), t0)
        b = min(dt.datetime(*nxt, 1) - dt.timedelta(microseconds=1), t1)
        first = -(-(a - t0) // dt.timedelta(seconds=SLOT_SECONDS))
        last = (b - t0) // dt.timedelta(seconds=SLOT_SECONDS)
        out.append((year, month, max(last - first + 1, 0)))
        year, month = nxt
    return out


def turbine_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly share of expected 10-minute slots per turbine that carry a valid reading.

    The expected slots run from the table's first to its last stamp; the span
    is a two-value aggregate, and the month list derived from it is bounded by
    the calendar, so it is expanded on the turbine dimension as a literal.
    """
    t = Tables(spark, data_dir)
    turbines = _turbines(t)
    span = t.turbine_scada.agg(F.min("kst_dtm").alias("t0"), F.max("kst_dtm").alias("t1")).first()
    months = expected_slots_by_month(span["t0"], span["t1"]) if span["t0"] is not None else []
    month_array = F.array(*[F.struct(F.lit(y).alias("year"), F.lit(m).alias("month"),
                                     F.lit(n).cast("bigint").alias("expected_slots")) for y, m, n in months])
    domain = turbines.select("turbine_id").distinct().select("turbine_id", F.inline(month_array))
    per = tm.monthly_slots(t.turbine_scada, turbines, len(months))
    out = domain.join(per, ["turbine_id", "year", "month"], "left").fillna(0, ["valid_slots", "issues"])
    return out.select("turbine_id", "year", "month", "expected_slots", "valid_slots",
                      (F.col("valid_slots") / F.col("expected_slots")).alias("availability"), "issues")


def scada_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plant and month: rows, repeats, unknown turbines and rejected readings by reason."""
    t = Tables(spark, data_dir)
    turbines = _turbines(t)
    distinct_rows = t.turbine_scada.select(*tm.SCADA_COLUMNS).groupBy(*tm.SCADA_COLUMNS).agg(
        F.count("*").alias("copies"))
    rows = distinct_rows.join(turbines, ["plant_id", "turbine_code"], "left")
    raw, _, issue = tm.clean_columns()
    matched = F.col("turbine_id").isNotNull()
    return rows.groupBy("plant_id", F.year("kst_dtm").alias("year"), F.month("kst_dtm").alias("month")).agg(
        F.sum("copies").alias("rows"),
        F.sum(F.col("copies") - 1).alias("repeated"),
        F.count_if(~matched).alias("unknown_turbine"),
        F.count_if(matched & (issue == "unparsed")).alias("unparsed"),
        F.count_if(matched & (issue == "negative")).alias("negative"),
        F.count_if(matched & (issue == "over_rated")).alias("over_rated"))


# Reference SQL (DuckDB, tables registered as views under their names).
CLEANED_READINGS_SQL = """
WITH t AS (SELECT w.turbine_id, w.plant_id, w.turbine_code, w.group_id, m.rated_kw10m
           FROM wind_turbines w LEFT JOIN turbine_models m USING (model_id)),
r AS (SELECT DISTINCT s.kst_dtm, s.plant_id, s.turbine_code, s.power_kw10m, s.ws, s.wd,
             t.group_id, t.turbine_id, t.rated_kw10m
      FROM turbine_scada s JOIN t USING (plant_id, turbine_code)),
c AS (SELECT *, CASE WHEN regexp_full_match(trim(power_kw10m), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                     THEN trim(power_kw10m)::DOUBLE END AS raw_kwh FROM r)
SELECT *, CASE WHEN raw_kwh IS NOT NULL THEN least(greatest(raw_kwh, 0.0), rated_kw10m) END AS energy_kwh,
       CASE WHEN raw_kwh IS NULL THEN 'unparsed' WHEN raw_kwh < 0 THEN 'negative'
            WHEN raw_kwh > rated_kw10m THEN 'over_rated' END AS issue,
       CASE WHEN date_trunc('hour', kst_dtm) = kst_dtm THEN kst_dtm
            ELSE date_trunc('hour', kst_dtm) + INTERVAL 1 HOUR END AS kst_hour
FROM c
"""

SCADA_INGEST_SQL = f"""
SELECT turbine_id, group_id, kst_dtm, raw_kwh, energy_kwh, issue, ws, wd FROM ({CLEANED_READINGS_SQL})
"""

HOURLY_ENERGY_SQL = f"""
SELECT group_id, kst_hour AS kst_dtm, sum(energy_kwh) AS energy_kwh, count(energy_kwh) AS valid_readings
FROM ({CLEANED_READINGS_SQL}) GROUP BY ALL
"""

HOURLY_GROUP_ENERGY_SQL = f"""
WITH h AS ({HOURLY_ENERGY_SQL}),
g AS (SELECT group_id, unnest(generate_series(min(kst_dtm), max(kst_dtm), INTERVAL 1 HOUR)) AS kst_dtm
      FROM h GROUP BY group_id)
SELECT g.group_id, g.kst_dtm, h.energy_kwh, coalesce(h.valid_readings, 0) AS valid_readings
FROM g LEFT JOIN h USING (group_id, kst_dtm)
"""

METER_HOURS_SQL = """
SELECT group_id, kst_dtm, max(CASE WHEN isfinite(energy_kwh) THEN energy_kwh END) AS energy_kwh, count(*) AS copies
FROM meter_readings GROUP BY ALL
"""

METER_INGEST_SQL = f"""
SELECT m.group_id, m.kst_dtm, m.energy_kwh, m.copies, m.kst_dtm < g.metered_from AS before_metering
FROM ({METER_HOURS_SQL}) m JOIN (SELECT DISTINCT ON (group_id) group_id, metered_from FROM metering_groups) g
USING (group_id)
"""

LABELS_SQL = f"""
WITH m AS ({METER_HOURS_SQL}), h AS ({HOURLY_ENERGY_SQL}),
gr AS (SELECT DISTINCT group_id, capacity_kwh FROM metering_groups),
sp AS (SELECT group_id, unnest(generate_series(min(kst_dtm), max(kst_dtm), INTERVAL 1 HOUR)) AS kst_dtm
       FROM m WHERE group_id IN (SELECT group_id FROM gr) GROUP BY group_id),
j AS (SELECT sp.group_id, sp.kst_dtm, m.energy_kwh AS actual, h.energy_kwh AS telemetry_kwh, gr.capacity_kwh
      FROM sp LEFT JOIN m USING (group_id, kst_dtm) LEFT JOIN h USING (group_id, kst_dtm) JOIN gr USING (group_id))
SELECT group_id, kst_dtm, actual, telemetry_kwh, coalesce(actual, telemetry_kwh) AS filled,
       (actual IS NULL AND telemetry_kwh IS NOT NULL)::INTEGER AS filled_from_telemetry,
       actual / capacity_kwh AS actual_norm, coalesce(actual, telemetry_kwh) / capacity_kwh AS filled_norm,
       coalesce(actual >= capacity_kwh * 0.10, false) AS actual_eligible,
       coalesce(coalesce(actual, telemetry_kwh) >= capacity_kwh * 0.10, false) AS filled_eligible,
       capacity_kwh
FROM j
"""

LABEL_REPAIR_BUILD_SQL = f"""
SELECT * EXCLUDE (capacity_kwh) FROM ({LABELS_SQL})
"""

HOLDOUT_SPLIT_SQL = f"""
SELECT group_id, kst_dtm,
       CASE WHEN kst_dtm < TIMESTAMP '2024-01-01 01:00:00' THEN 'train' ELSE 'valid' END AS role, filled AS truth
FROM ({LABELS_SQL}) WHERE filled IS NOT NULL
"""

WALK_FORWARD_FOLDS_SQL = f"""
WITH l AS ({LABELS_SQL}),
f AS (SELECT * FROM (VALUES ('valid_2023', TIMESTAMP '2023-01-01 01:00:00', TIMESTAMP '2024-01-01 01:00:00'),
                            ('valid_2024', TIMESTAMP '2024-01-01 01:00:00', TIMESTAMP '2025-01-01 01:00:00'))
              AS t(fold, start_ts, end_ts))
SELECT f.fold, l.group_id, l.kst_dtm, 'valid' AS role, l.actual AS truth FROM l, f
WHERE l.kst_dtm >= f.start_ts AND l.kst_dtm < f.end_ts AND l.actual IS NOT NULL
UNION ALL
SELECT f.fold, l.group_id, l.kst_dtm, 'train', l.filled FROM l, f
WHERE l.kst_dtm < f.start_ts AND l.filled IS NOT NULL
"""

SAMPLE_WEIGHTS_SQL = f"""
SELECT group_id, kst_dtm,
       CASE WHEN filled >= 0.10 * capacity_kwh THEN 1 + least(greatest(filled / capacity_kwh, 0.0), 1.0) ELSE 0.30 END
         AS weight
FROM ({LABELS_SQL}) WHERE filled IS NOT NULL
"""

FOLD_COVERAGE_SQL = f"""
WITH w AS ({WALK_FORWARD_FOLDS_SQL}),
d AS (SELECT fold, group_id FROM (SELECT DISTINCT group_id FROM metering_groups),
      (VALUES ('valid_2023'), ('valid_2024')) AS t(fold)),
c AS (SELECT d.fold, d.group_id, count(*) FILTER (WHERE role = 'train') AS train_rows,
             count(*) FILTER (WHERE role = 'valid') AS official_valid_rows
      FROM d LEFT JOIN w USING (fold, group_id) GROUP BY ALL)
SELECT *, train_rows > 0 AND official_valid_rows > 0 AS will_run,
       CASE WHEN train_rows = 0 THEN 'no train labels'
            WHEN official_valid_rows = 0 THEN 'no official validation labels' END AS reason
FROM c
"""

HOLDOUT_SUMMARY_SQL = f"""
WITH l AS ({LABELS_SQL}),
r AS (SELECT group_id, kst_dtm AS forecast_kst_dtm, filled AS truth,
             kst_dtm >= TIMESTAMP '2024-01-01 01:00:00' AS is_valid FROM l WHERE filled IS NOT NULL),
n AS (SELECT group_id, count(*) FILTER (WHERE NOT is_valid) AS train_rows,
             count(*) FILTER (WHERE is_valid) AS valid_rows FROM r GROUP BY group_id),
f AS (SELECT group_id, forecast_kst_dtm, seed, iteration, avg(p) AS p
      FROM (SELECT DISTINCT group_id, forecast_kst_dtm, seed, iteration,
                   CASE WHEN isfinite(prediction_kwh) THEN prediction_kwh END AS p FROM group_forecasts)
      GROUP BY ALL),
e AS (SELECT f.group_id, f.seed, f.iteration,
             avg(abs(CASE WHEN f.p IS NOT NULL THEN least(greatest(f.p, 0.0), g.capacity_kwh) END - r.truth)) AS mae_kwh
      FROM f JOIN metering_groups g USING (group_id)
      LEFT JOIN (SELECT * FROM r WHERE is_valid) r USING (group_id, forecast_kst_dtm)
      GROUP BY ALL)
SELECT e.group_id, e.seed, e.iteration, coalesce(n.train_rows, 0) AS train_rows,
       coalesce(n.valid_rows, 0) AS valid_rows, e.mae_kwh
FROM e LEFT JOIN n USING (group_id)
"""

SCADA_QUALITY_REPORT_SQL = """
WITH t AS (SELECT w.turbine_id, w.plant_id, w.turbine_code, m.rated_kw10m
           FROM wind_turbines w LEFT JOIN turbine_models m USING (model_id)),
d AS (SELECT kst_dtm, plant_id, turbine_code, power_kw10m, ws, wd, count(*) AS copies
      FROM turbine_scada GROUP BY ALL),
c AS (SELECT d.*, t.turbine_id, t.rated_kw10m,
             CASE WHEN regexp_full_match(trim(power_kw10m), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                  THEN trim(power_kw10m)::DOUBLE END AS raw_kwh
      FROM d LEFT JOIN t USING (plant_id, turbine_code))
SELECT plant_id, year(kst_dtm) AS year, month(kst_dtm) AS month, sum(copies)::BIGINT AS rows,
       sum(copies - 1)::BIGINT AS repeated, count(*) FILTER (WHERE turbine_id IS NULL) AS unknown_turbine,
       count(*) FILTER (WHERE turbine_id IS NOT NULL AND raw_kwh IS NULL) AS unparsed,
       count(*) FILTER (WHERE turbine_id IS NOT NULL AND raw_kwh < 0) AS negative,
       count(*) FILTER (WHERE turbine_id IS NOT NULL AND raw_kwh > rated_kw10m) AS over_rated
FROM c GROUP BY ALL
"""

SCADA_METER_RECONCILIATION_SQL = f"""
WITH m AS (SELECT group_id, kst_dtm, energy_kwh AS m FROM ({METER_HOURS_SQL})
           WHERE group_id IN (SELECT group_id FROM metering_groups)),
s AS (SELECT group_id, kst_dtm, energy_kwh AS s FROM ({HOURLY_ENERGY_SQL})),
h AS (SELECT * FROM m FULL JOIN s USING (group_id, kst_dtm) WHERE m IS NOT NULL OR s IS NOT NULL),
a AS (SELECT group_id, year(kst_dtm) AS year, month(kst_dtm) AS month,
             count(*) FILTER (WHERE m IS NOT NULL AND s IS NOT NULL) AS both_hours,
             sum(CASE WHEN m IS NOT NULL AND s IS NOT NULL THEN m END) AS meter_kwh,
             sum(CASE WHEN m IS NOT NULL AND s IS NOT NULL THEN s END) AS telemetry_kwh,
             count(*) FILTER (WHERE m IS NOT NULL AND s IS NULL) AS meter_only_hours,
             count(*) FILTER (WHERE m IS NULL AND s IS NOT NULL) AS telemetry_only_hours
      FROM h GROUP BY ALL)
SELECT group_id, year, month, both_hours, meter_kwh, telemetry_kwh,
       CASE WHEN telemetry_kwh <> 0 THEN meter_kwh / telemetry_kwh END AS ratio, meter_only_hours, telemetry_only_hours
FROM a
"""

LABELS_QUERY_SQL = {
    "scada_ingest": SCADA_INGEST_SQL,
    "hourly_group_energy": HOURLY_GROUP_ENERGY_SQL,
    "meter_ingest": METER_INGEST_SQL,
    "label_repair_build": LABEL_REPAIR_BUILD_SQL,
    "holdout_split": HOLDOUT_SPLIT_SQL,
    "walk_forward_folds": WALK_FORWARD_FOLDS_SQL,
    "sample_weights": SAMPLE_WEIGHTS_SQL,
    "fold_coverage": FOLD_COVERAGE_SQL,
    "holdout_summary": HOLDOUT_SUMMARY_SQL,
    "scada_quality_report": SCADA_QUALITY_REPORT_SQL,
    "scada_meter_reconciliation": SCADA_METER_RECONCILIATION_SQL,
}
