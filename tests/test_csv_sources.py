import csv
import glob
import os

import pytest
from pyspark.sql import functions as F

from gustline.sources import csv as cs
from tests.conftest import rows_of_spark, sf_dir


def _write_csv(path, header, rows):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8-sig", newline="") as fh:
        w = csv.writer(fh)
        w.writerow(header)
        w.writerows(rows)


def _fmt(v):
    if v is None:
        return ""
    if hasattr(v, "strftime"):
        return v.strftime("%Y-%m-%d %H:%M:%S")
    return repr(v) if isinstance(v, float) else str(v)


def test_weather_csv_round_trip(spark, scratch):
    src = spark.read.parquet(f"{sf_dir('sf0.001')}/ldaps_forecasts.parquet").limit(300)
    rows = src.collect()
    path = os.path.join(scratch, "ldaps.csv")
    _write_csv(path, src.columns, [[_fmt(v) for v in r] for r in rows])
    got = cs.read_weather_csv(spark, path)
    assert got.columns == src.columns
    assert got.schema == src.schema
    assert rows_of_spark(got) == rows_of_spark(src)


def test_meter_csv_unpivots_wide_labels(spark, scratch):
    groups = spark.read.parquet(f"{sf_dir('sf0.001')}/metering_groups.parquet")
    codes = [r["group_code"] for r in groups.orderBy("group_id").collect()][:3]
    path = os.path.join(scratch, "labels.csv")
    _write_csv(path, ["kst_dtm"] + codes, [["2024-01-01 01:00:00", "10.5", "", "-0.2"],
                                           ["2024-01-01 02:00:00", "11", "7", ""]])
    got = {(r["kst_dtm"].hour, r["group_id"]): r["energy_kwh"] for r in cs.read_meter_csv(spark, path, groups).collect()}
    ids = {r["group_code"]: r["group_id"] for r in groups.collect()}
    assert got[(1, ids[codes[0]])] == 10.5 and got[(1, ids[codes[1]])] is None and got[(1, ids[codes[2]])] == -0.2
    assert len(got) == 6
    _write_csv(path, ["kst_dtm", "no_such_group"], [["2024-01-01 01:00:00", "1"]])
    with pytest.raises(ValueError):
        cs.read_meter_csv(spark, path, groups)


def test_scada_csv_keeps_power_as_text(spark, scratch):
    path = os.path.join(scratch, "vendor.csv")
    # made-up readings for the test, including words and blanks as loggers deliver them
    _write_csv(path, ["kst_dtm", "v_wtg01_power_kw10m", "v_wtg01_ws", "v_wtg01_wd", "v_wtg02_power_kw10m",
                      "v_wtg02_ws", "v_wtg02_wd"],
               [["2024-01-01 00:10:00", " 12.5 ", "7.1", "180", "ERR", "", "x"],
                ["2024-01-01 00:20:00", "", "6.0", "175", "-1", "5.5", "170"]])
    got = {(r["kst_dtm"].minute, r["turbine_code"]): (r["power_kw10m"], r["ws"], r["wd"])
           for r in cs.read_scada_csv(spark, path, plant_id=7).collect()}
    assert got[(10, "v_wtg01")] == (" 12.5 ", 7.1, 180.0)
    assert got[(10, "v_wtg02")] == ("ERR", None, None)
    assert got[(20, "v_wtg01")][0] in (None, "")
    assert len(got) == 4


def test_wide_delivery_csv_has_bom_and_hour_order(spark, scratch):
    groups = spark.createDataFrame([(1, "g_a"), (2, "g_b")], "group_id long, group_code string")
    delivery = spark.createDataFrame([(2, "2025-01-01 02:00:00", 5.0), (1, "2025-01-01 01:00:00", 1.5),
                                      (2, "2025-01-01 01:00:00", 2.5), (1, "2025-01-01 02:00:00", 3.0)],
                                     "group_id long, t string, prediction_kwh double").select(
        "group_id", F.col("t").cast("timestamp_ntz").alias("forecast_kst_dtm"), "prediction_kwh")
    cs.write_wide_csv(cs.wide_delivery(delivery, groups), os.path.join(scratch, "wide"))
    files = sorted(glob.glob(os.path.join(scratch, "wide", "part-*.csv")))
    text = "".join(open(f, encoding="utf-8").read() for f in files[:1])
    assert text.startswith("\ufeffforecast_kst_dtm,g_a,g_b")
    body = [line for f in files for line in open(f, encoding="utf-8-sig").read().splitlines()[1:]]
    assert body == ["2025-01-01 01:00:00,1.5,2.5", "2025-01-01 02:00:00,3.0,5.0"]


def test_narrow_types(spark):
    df = spark.createDataFrame([(1, 100, 70000, 1.5, 3)], "grid_id long, a long, b long, x double, c int")
    out = cs.narrow_types(df)
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["bigint", "tinyint", "int", "float", "tinyint"]
    assert out.first()["b"] == 70000
