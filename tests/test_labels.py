import datetime as dt

import pytest
from pyspark.sql import functions as F

from gustline.operators import labels as lb
from gustline.operators import telemetry as tm
from gustline.plans import labels
from tests.conftest import assert_same, duck, sf_dir


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(labels.LABELS_QUERY_SQL))
def test_matches_sql(spark, name, sf):
    d = sf_dir(sf)
    df = getattr(labels, name)(spark, d)
    assert_same(df, duck(d), labels.LABELS_QUERY_SQL[name])


def _ts(s):
    return dt.datetime.strptime(s, "%Y-%m-%d %H:%M")


def test_hour_boundaries_and_cleaning(spark):
    scada = spark.createDataFrame([
        (_ts("2024-01-01 00:00"), 1, "T1", "10", None, None),
        (_ts("2024-01-01 00:10"), 1, "T1", "700", None, None),
        (_ts("2024-01-01 00:20"), 1, "T1", "-5", None, None),
        (_ts("2024-01-01 00:30"), 1, "T1", "bad", None, None),
        (_ts("2024-01-01 01:00"), 1, "T1", " 100 ", None, None),
        (_ts("2024-01-01 01:00"), 1, "T1", " 100 ", None, None),
        (_ts("2024-01-01 02:10"), 1, "T1", None, None, None),
        (_ts("2024-01-01 03:10"), 1, "T1", "50", None, None),
        (_ts("2024-01-01 03:10"), 1, "t1", "50", None, None),
    ], "kst_dtm timestamp_ntz, plant_id long, turbine_code string, power_kw10m string, ws double, wd double")
    turbines = spark.createDataFrame([(7, 1, "T1", 9, 600.0)],
                                     "turbine_id long, plant_id long, turbine_code string, group_id long, "
                                     "rated_kw10m double")
    hourly = tm.densified_hourly_energy(tm.hourly_energy(scada, turbines))
    got = {r["kst_dtm"].strftime("%H:%M"): r["energy_kwh"] for r in hourly.collect()}
    assert got == {"00:00": 10.0, "01:00": 700.0, "02:00": None, "03:00": None, "04:00": 50.0}


def test_backfill_flags(spark):
    meters = spark.createDataFrame([(1, _ts("2024-01-01 01:00"), 0.0), (1, _ts("2024-01-01 02:00"), None),
                                    (1, _ts("2024-01-01 03:00"), None)],
                                   "group_id long, kst_dtm timestamp_ntz, energy_kwh double")
    hourly = spark.createDataFrame([(1, _ts("2024-01-01 01:00"), 9.0), (1, _ts("2024-01-01 02:00"), 9.0)],
                                   "group_id long, kst_dtm timestamp_ntz, energy_kwh double")
    groups = spark.createDataFrame([(1, 100.0)], "group_id long, capacity_kwh double")
    out = lb.repaired_labels(lb.meter_hours(meters), hourly, groups).orderBy("kst_dtm").collect()
    assert [(r["filled"], r["filled_from_telemetry"]) for r in out] == [(0.0, 0), (9.0, 1), (None, 0)]
    assert [r["filled_eligible"] for r in out] == [False, False, False]


def test_sample_weight_example(spark):
    df = spark.createDataFrame([(2159.0,), (2160.0,), (21600.0,), (30000.0,)], "filled double")
    got = [r[0] for r in df.withColumn("capacity_kwh", F.lit(21600.0)).select(lb.sample_weight()).collect()]
    assert got == pytest.approx([0.3, 1.1, 2.0, 2.0])


def test_early_stop_example(spark):
    losses = spark.createDataFrame([(1, i + 1, v) for i, v in enumerate([5.0, 4.0, 4.0, 6.0, 1.0])],
                                   "group_id long, iteration int, loss double")
    r = labels.early_stop(losses, ["group_id"], 2).first()
    assert (r["best_iteration"], r["best_loss"]) == (2, 4.0)
    r = labels.early_stop(losses, ["group_id"], 10).first()
    assert (r["best_iteration"], r["best_loss"]) == (5, 1.0)


def test_expected_slots():
    months = labels.expected_slots_by_month(_ts("2024-01-31 23:50"), _ts("2024-02-01 00:20"))
    assert months == [(2024, 1, 1), (2024, 2, 3)]


def test_training_coverage_budgets(spark):
    d = sf_dir("sf0.001")
    budgets = spark.createDataFrame([(1000002000, 700)], "group_id long, iteration int")
    rows = labels.training_coverage(spark, d, budgets=budgets, cap=650).collect()
    assert len(rows) == 8 * 3
    assert {r["n_trees"] for r in rows if r["group_id"] == 1000002000} == {650}
    assert {r["n_trees"] for r in rows if r["group_id"] != 1000002000} == {581}


def test_slots_of_a_month_count_repeats_once_and_are_dealt_by_turbines_and_months(spark, monkeypatch):
    rows = [("2024-01-01 00:10", "10"), ("2024-01-01 00:10", "10"), ("2024-01-01 00:10", "bad"), ("2024-01-01 00:20", "-5"), ("2024-01-01 00:20", "-5"),
            ("2024-01-01 00:20", "-6"), ("2024-01-01 00:30", "bad"), ("2024-02-01 00:00", None)]
    scada = spark.createDataFrame([(_ts(at), 1, "T1", power, float("nan"), None) for at, power in rows],
                                  "kst_dtm timestamp_ntz, plant_id long, turbine_code string, power_kw10m string, ws double, wd double")
    turbines = spark.createDataFrame([(7, 1, "T1", 9, 600.0)], "turbine_id long, plant_id long, turbine_code string, group_id long, rated_kw10m double")
    monkeypatch.setattr(tm, "TURBINE_MONTHS", 1)
    slots = tm.monthly_slots(scada, turbines, 2)
    assert sorted(map(tuple, slots.collect())) == [(7, 2024, 1, 2, 4), (7, 2024, 2, 0, 1)]
    assert slots.rdd.getNumPartitions() == 3


def test_tasks_take_a_fixed_number_of_readings(spark, monkeypatch):
    scada = spark.createDataFrame([(_ts("2024-01-01 01:00"), 1, f"T{i}", "1.0", 1.0, 1.0) for i in range(100)],
                                  "kst_dtm timestamp_ntz, plant_id long, turbine_code string, power_kw10m string, ws double, wd double")
    turbines = spark.createDataFrame([(i, 1, f"T{i}", i, 5.0) for i in range(100)],
                                     "turbine_id long, plant_id long, turbine_code string, group_id long, rated_kw10m double")
    monkeypatch.setattr(tm, "READINGS_OF_TASK", 4)
    hourly = tm.hourly_energy(scada, turbines)
    assert hourly.rdd.getNumPartitions() == 26
    assert hourly.count() == 100
