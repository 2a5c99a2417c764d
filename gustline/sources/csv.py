"""CSV exchange formats: gridded forecasts, wide meter labels, wide vendor telemetry, wide deliveries.

Files are UTF-8 with a byte-order mark and a header; times are written
``YYYY-MM-DD HH:MM:SS`` in zoneless local time. Readers build the schema from
the header line (no inference pass over the data), bind columns by name, and
return the long tables the jobs use: groups and turbines become row keys.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampNTZType

from gustline.sources.tables import WEATHER_KEY_COLUMNS

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
BOM = "\ufeff"
# Telemetry column names: ``<turbine>_power_kw10m``, ``<turbine>_ws``, ``<turbine>_wd``.
POWER_COLUMN = re.compile(r"^(?P<turbine>.+)_power_kw10m$")


def _reader(spark: SparkSession):
    return (spark.read.option("header", True).option("enforceSchema", False)
            .option("timestampNTZFormat", TIME_FORMAT).option("encoding", "UTF-8"))


def header(spark: SparkSession, path: str) -> list[str]:
    """Column names of a CSV file or folder, with a leading byte-order mark removed."""
    names = spark.read.option("header", True).csv(path).columns
    return [n.lstrip(BOM) for n in names]


def read_weather_csv(spark: SparkSession, path: str) -> DataFrame:
    """A gridded forecast CSV: two timestamps, integer grid id, coordinates and numeric measures."""
    fields = []
    for name in header(spark, path):
        if name in ("forecast_kst_dtm", "data_available_kst_dtm"):
            fields.append(StructField(name, TimestampNTZType()))
        elif name == "grid_id":
            fields.append(StructField(name, LongType()))
        else:
            fields.append(StructField(name, DoubleType()))
    return _reader(spark).schema(StructType(fields)).csv(path)


#: Types of the columns of saved deliveries and of correction parameters. Other columns stay text.
SAVED_TYPES = {"row_no": LongType(), "forecast_id": StringType(), "forecast_kst_dtm": TimestampNTZType(), "group_id": LongType(),
               "prediction_kwh": DoubleType(), "scale": DoubleType(), "bias": DoubleType()}


def read_saved_csv(spark: SparkSession, path: str) -> DataFrame:
    """A saved delivery or parameter table; columns are found by name, empty values are null."""
    fields = [StructField(name, SAVED_TYPES.get(name, StringType())) for name in header(spark, path)]
    return _reader(spark).schema(StructType(fields)).csv(path)


def read_meter_csv(spark: SparkSession, path: str, metering_groups: DataFrame,
                   time_column: str = "kst_dtm") -> DataFrame:
    """Wide hourly meter labels (one column per group code) as ``(kst_dtm, group_id, energy_kwh)`` rows.

    Blank cells stay as NULL rows; a column that names no known group code is an error.
    """
    names = header(spark, path)
    codes = [n for n in names if n != time_column]
    known = {r["group_code"] for r in metering_groups.filter(F.col("group_code").isin(codes))
             .select("group_code").collect()}
    unknown = sorted(set(codes) - known)
    if unknown:
        raise ValueError(f"meter columns name unknown groups: {unknown}")
    schema = StructType([StructField(n, TimestampNTZType() if n == time_column else DoubleType()) for n in names])
    wide = _reader(spark).schema(schema).csv(path)
    long = wide.unpivot([time_column], codes, "group_code", "energy_kwh")
    return long.join(metering_groups.select("group_code", "group_id"), "group_code").select(
        F.col(time_column).alias("kst_dtm"), "group_id", "energy_kwh")


def read_scada_csv(spark: SparkSession, path: str, plant_id: int, time_column: str = "kst_dtm") -> DataFrame:
    """Wide vendor telemetry as raw long rows ``(kst_dtm, plant_id, turbine_code, power_kw10m, ws, wd)``.

    Power stays text, exactly as delivered, so the cleaning rules see blanks and
    words; wind speed and direction are read leniently as numbers.
    """
    names = header(spark, path)
    turbines = [m.group("turbine") for m in (POWER_COLUMN.match(n) for n in names) if m]
    schema = StructType([StructField(n, TimestampNTZType() if n == time_column else StringType()) for n in names])
    wide = _reader(spark).schema(schema).csv(path)

    def number(name: str):
        return F.col(f"`{name}`").try_cast("double") if name in names else F.lit(None).cast("double")

    rows = F.array(*[F.struct(F.lit(t).alias("turbine_code"), F.col(f"`{t}_power_kw10m`").alias("power_kw10m"),
                              number(f"{t}_ws").alias("ws"), number(f"{t}_wd").alias("wd")) for t in turbines])
    return wide.select(F.col(time_column).alias("kst_dtm"), F.lit(plant_id).cast("bigint").alias("plant_id"),
                       F.inline(rows)).select("kst_dtm", "plant_id", "turbine_code", "power_kw10m", "ws", "wd")


def wide_delivery(delivery: DataFrame, metering_groups: DataFrame, value: str = "prediction_kwh") -> DataFrame:
    """One row per hour with a column per group code, ordered by hour.

    The column list comes from the group dimension, so the width is the
    number of groups, never the number of rows.
    """
    codes = sorted(r[0] for r in metering_groups.select("group_code").distinct().collect())
    keyed = delivery.join(metering_groups.select("group_id", "group_code"), "group_id")
    wide = keyed.groupBy("forecast_kst_dtm").pivot("group_code", codes).agg(F.first(value))
    return wide.orderBy("forecast_kst_dtm").select("forecast_kst_dtm", *[F.col(f"`{c}`") for c in codes])


def write_wide_csv(df: DataFrame, path: str) -> None:
    """Write rows as CSV with a byte-order mark before the header and second-precision times.

    Part files follow the DataFrame's order; the mark is put on the first
    header name so that it lands at the start of the first file.
    """
    cols = []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, TimestampNTZType):
            c = F.date_format(c, TIME_FORMAT)
        cols.append(c.alias(BOM + f.name if i == 0 else f.name))
    df.select(*cols).write.option("header", True).csv(path)


def narrow_types(df: DataFrame, keep: tuple[str, ...] = WEATHER_KEY_COLUMNS) -> DataFrame:
    """Storage types: doubles to float, integers to the smallest signed type holding their range.

    Ranges come from one ``min``/``max`` aggregate over the table. Columns in
    ``keep`` are left as they are.
    """
    ints = [f.name for f in df.schema.fields
            if f.name not in keep and f.dataType.simpleString() in ("bigint", "int", "smallint")]
    bounds = df.agg(*[F.min(f"`{c}`").alias(f"lo_{i}") for i, c in enumerate(ints)],
                    *[F.max(f"`{c}`").alias(f"hi_{i}") for i, c in enumerate(ints)]).first() if ints else None
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if f.name in keep:
            cols.append(c)
        elif isinstance(f.dataType, DoubleType):
            cols.append(c.cast("float").alias(f.name))
        elif f.name in ints:
            i = ints.index(f.name)
            lo, hi = bounds[f"lo_{i}"], bounds[f"hi_{i}"]
            target = "bigint"
            for name, lim in (("tinyint", 2 ** 7), ("smallint", 2 ** 15), ("int", 2 ** 31)):
                if lo is not None and -lim <= lo and hi < lim:
                    target = name
                    break
            cols.append(c.cast(target).alias(f.name))
        else:
            cols.append(c)
    return df.select(*cols)
