"""Turbine telemetry: text readings to cleaned 10-minute energy, and hourly group energy.

A reading ``power_kw10m`` is the energy (kWh) of the 10 minutes ending at its
stamp, delivered as text. It is trimmed and read as a decimal number (anything
else is *unparsed*), then clipped to ``[0, rated_kw10m]`` of the turbine's
model. Exact repeated rows count once. Hour ``H`` collects the stamps in
``(H - 1h, H]`` and sums them: partial hours are not scaled up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gustline.functions.expressions import clip, hour_end_label, parse_decimal
from gustline.session import tasks_for

SCADA_COLUMNS = ["kst_dtm", "plant_id", "turbine_code", "power_kw10m", "ws", "wd"]
#: Turbines times months whose readings (4,464 at most, without repeats) a task sorts.
TURBINE_MONTHS = 200
#: Readings among which a task looks for repeated ones.
READINGS_OF_TASK = 1_000_000


def turbine_dimension(wind_turbines: DataFrame, turbine_models: DataFrame) -> DataFrame:
    """Turbines with their group and rated 10-minute energy (a small dimension)."""
    models = turbine_models.select("model_id", "rated_kw10m")
    return (wind_turbines.select("turbine_id", "plant_id", "turbine_code", "group_id", "model_id")
            .join(models, "model_id", "left").drop("model_id"))


def clean_columns(rated="rated_kw10m") -> list:
    raw = parse_decimal("power_kw10m")
    r = F.col(rated)
    issue = (F.when(raw.isNull(), F.lit("unparsed"))
             .when(raw < 0, F.lit("negative"))
             .when(raw > r, F.lit("over_rated")))
    return [raw.alias("raw_kwh"), clip(raw, 0.0, r).alias("energy_kwh"), issue.alias("issue")]


def matched_readings(turbine_scada: DataFrame, turbines: DataFrame) -> DataFrame:
    """Readings whose ``(plant_id, turbine_code)`` names a known turbine (exact, case-sensitive)."""
    return turbine_scada.select(*SCADA_COLUMNS).join(turbines, ["plant_id", "turbine_code"])


def cleaned_readings(turbine_scada: DataFrame, turbines: DataFrame) -> DataFrame:
    """One row per distinct matched reading with raw and cleaned energy and an issue label."""
    rows = matched_readings(turbine_scada, turbines).distinct()
    return rows.select("turbine_id", "group_id", "kst_dtm", *clean_columns(), "ws", "wd")


def monthly_slots(turbine_scada: DataFrame, turbines: DataFrame, months: int) -> DataFrame:
    """Per (turbine, year, month): stamps with a valid reading, and distinct readings with an issue.

    Readings are shuffled once, by turbine and month, and sorted there, so that repeated ones lie together. Only those with an
    issue, which are few, are told apart by more than their stamp. ``months`` is the number of months that the readings span: a task
    gets some ``TURBINE_MONTHS``, however large the fleet or long the history.
    """
    tasks = turbines.count() * months // TURBINE_MONTHS + 1
    month = {"year": F.year("kst_dtm"), "month": F.month("kst_dtm")}
    rows = matched_readings(turbine_scada, turbines)
    _, energy, issue = clean_columns()
    rows = rows.select("turbine_id", *[c.alias(name) for name, c in month.items()], "kst_dtm", energy.isNotNull().alias("counts"),
                       F.when(issue.isNotNull(), F.struct(*[c for c in rows.columns if c not in ("turbine_id", "kst_dtm")])).alias("rejected"))
    stamp = Window.partitionBy("turbine_id", *month, "kst_dtm")
    in_order, rejected = stamp.orderBy("rejected"), F.col("rejected")
    rows = rows.repartition(tasks, "turbine_id", *month).withColumns({
        "n": F.row_number().over(in_order), "issue": rejected.isNotNull() & ~rejected.eqNullSafe(F.lag(rejected).over(in_order))})
    rows = rows.withColumn("valid", F.max("counts").over(stamp))
    return rows.groupBy("turbine_id", *month).agg(F.count_if((F.col("n") == 1) & F.col("valid")).alias("valid_slots"),
                                                  F.count_if("issue").alias("issues"))


def hourly_energy(turbine_scada: DataFrame, turbines: DataFrame) -> DataFrame:
    """Per (group, hour H) with at least one reading: cleaned energy sum, readings, valid readings.

    Readings are hash-partitioned on (group_id, hour) once; the de-duplication
    and the hourly sum both run on that partitioning, so the raw table is
    shuffled a single time. A task gets some ``READINGS_OF_TASK``, however many there are.
    """
    rows = (matched_readings(turbine_scada, turbines)
            .withColumn("kst_hour", hour_end_label("kst_dtm"))
            .drop("plant_id", "turbine_code")  # turbine_id says the same
            .repartition(tasks_for(turbine_scada, READINGS_OF_TASK), "group_id", "kst_hour")
            .distinct())
    energy = clean_columns()[1]
    return rows.groupBy("group_id", "kst_hour").agg(
        F.sum(energy).alias("energy_kwh"),
        F.count("*").alias("readings"),
        F.count(energy).alias("valid_readings"),
    ).withColumnRenamed("kst_hour", "kst_dtm")


def hourly_spine(keys_with_span: DataFrame, key: str = "group_id") -> DataFrame:
    """Every hour from ``first`` to ``last`` per key."""
    return keys_with_span.select(key, F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 HOUR"))).alias("kst_dtm"))


def densified_hourly_energy(hourly: DataFrame) -> DataFrame:
    """Hourly energy with empty hours between a group's first and last hour as NULL rows."""
    span = hourly.groupBy("group_id").agg(F.min("kst_dtm").alias("first"), F.max("kst_dtm").alias("last"))
    out = hourly_spine(span).join(hourly, ["group_id", "kst_dtm"], "left")
    return out.select("group_id", "kst_dtm", "energy_kwh",
                      F.coalesce("valid_readings", F.lit(0).cast("bigint")).alias("valid_readings"))
