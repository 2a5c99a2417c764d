"""Rewrites the large tables with the narrowest number types that hold their values."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.expressions import finite, quote
from gustline.session import checkpoint_dir
from gustline.sources.tables import read_table

LARGE_TABLES = ("ldaps_forecasts", "gfs_forecasts", "turbine_scada", "meter_readings", "group_forecasts", "forecast_template")
#: Bits of each whole-number type, without the sign.
WHOLE_TYPES = {"tinyint": 7, "smallint": 15, "int": 31, "bigint": 63}
FLOAT_MAX = 3.4028234663852886e38


def narrowest_types(table: DataFrame) -> list[tuple[str, str, str, int, float | None]]:
    """(column, old type, new type, non-null values, largest rounding error) of every numeric column.

    One pass over the table; a single row of counts and ranges reaches the driver.
    """
    types = {f.name: f.dataType.simpleString() for f in table.schema.fields}
    types = {c: kind for c, kind in types.items() if kind in WHOLE_TYPES or kind in ("float", "double")}
    if not types:
        return []

    def facts(c: str, kind: str) -> Column:
        value = F.col(quote(c))
        if kind in WHOLE_TYPES:
            return F.struct(F.count(value).alias("n"), F.min(value).alias("lo"), F.max(value).alias("hi"))
        value = finite(value)
        error = F.when(F.abs(value) <= FLOAT_MAX, F.abs(value - value.cast("float").cast("double")))
        return F.struct(F.count(F.col(quote(c))).alias("n"), F.max(F.abs(value)).alias("largest"), F.max(error).alias("error"))

    row = table.agg(*[facts(c, kind).alias(f"c{i}") for i, (c, kind) in enumerate(types.items())]).first()
    out = []
    for (c, old), found in zip(types.items(), row):
        if old in WHOLE_TYPES:
            fits = [new for new, bits in WHOLE_TYPES.items() if not found["n"] or -1 << bits <= found["lo"] and found["hi"] < 1 << bits]
            out.append((c, old, fits[0], found["n"], 0.0 if found["n"] else None))
        elif found["largest"] is not None and found["largest"] > FLOAT_MAX:
            out.append((c, old, "double", found["n"], 0.0))
        else:
            out.append((c, old, "float", found["n"], found["error"]))
    return out


def narrow_storage_rewrite(spark: SparkSession, data_dir: str, out_dir: str | None = None, tables=LARGE_TABLES) -> DataFrame:
    """Write each table with its new types and report type and rounding error per numeric column.

    All rows and other columns stay as they are. Tables go to ``out_dir``, or
    to a new folder under the session's checkpoint folder; existing ones are
    never replaced.
    """
    base = out_dir or f"{checkpoint_dir(spark).rstrip('/')}/narrow-{uuid.uuid4().hex}"
    report = []
    for name in tables:
        table = read_table(spark, data_dir, name)
        columns = narrowest_types(table)
        table.withColumns({c: F.col(quote(c)).cast(new) for c, _, new, _, _ in columns}).write.parquet(f"{base.rstrip('/')}/{name}.parquet")
        report += [(name, *column) for column in columns]
    return spark.createDataFrame(report, "table_name string, column_name string, old_type string, new_type string, "
                                         "non_null_values bigint, max_error double")
