import glob
import math
import os

import pytest
from pyspark.sql import functions as F

from gustline.operators import features as ft
from gustline.plans import weather
from tests.conftest import assert_same, duck, rows_of_spark, sf_dir


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(weather.WEATHER_SQL))
def test_matches_sql(spark, name, sf):
    d = sf_dir(sf)
    assert_same(getattr(weather, name)(spark, d), duck(d), weather.WEATHER_SQL[name])


def test_approximate_median_rank(spark):
    d = sf_dir("sf0.01")
    approx = {(r["grid_id"], r["measure"]): (r["median_value"], r["n"])
              for r in weather.impute_median_approx(spark, d).collect()}
    con = duck(d)
    counts = {(g, m): n for g, m, n in con.sql(weather.IMPUTE_MEDIAN_COUNTS_SQL).fetchall()}
    assert {k: v[1] for k, v in approx.items()} == counts
    values = con.sql(f"SELECT grid_id, measure, value FROM {weather._LONG_RAW} "
                     "WHERE forecast_kst_dtm < TIMESTAMP '2024-01-01 01:00:00' AND value IS NOT NULL").fetchall()
    by_key = {}
    for g, m, v in values:
        by_key.setdefault((g, m), []).append(v)
    for key, vs in by_key.items():
        med, n = approx[key]
        below = sum(v <= med for v in vs) / n
        above = sum(v >= med for v in vs) / n
        assert below >= 0.49 and above >= 0.49, (key, below, above)


def test_nearby_stats_on_a_shared_cell_set(spark):
    rows = spark.createDataFrame([
        ("2024-01-01 01:00:00", 1, 1.0, float("nan")),
        ("2024-01-01 01:00:00", 2, 3.0, 5.0),
        ("2024-01-01 01:00:00", 3, 10.0, None),
        ("2024-01-01 02:00:00", 3, 7.0, 1.0),
    ], "t string, grid_id long, a double, b double").select(
        F.col("t").cast("timestamp_ntz").alias("forecast_kst_dtm"), "grid_id", "a", "b")
    # groups 10 and 11 share cells {1, 2}; group 12 has cells {2, 3}
    cells = spark.createDataFrame([(10, 1), (10, 2), (11, 2), (11, 1), (12, 2), (12, 3)], "group_id long, grid_id long")
    got = {(r["group_id"], r["forecast_kst_dtm"].hour, r["measure"]): (r["mean"], r["std"], r["min"], r["max"])
           for r in ft.named_measure(ft.nearby_stats_long(rows, cells, ["a", "b"]), ["a", "b"]).collect()}
    assert got[(10, 1, "a")] == (2.0, math.sqrt(2.0), 1.0, 3.0)
    assert got[(11, 1, "a")] == got[(10, 1, "a")]
    assert got[(10, 1, "b")] == (5.0, 0.0, 5.0, 5.0)
    assert got[(12, 2, "b")] == (1.0, 0.0, 1.0, 1.0)
    assert (10, 2, "a") not in got
    wide = {(r["group_id"], r["forecast_kst_dtm"].hour): r for r in ft.nearby_stats(rows, cells, ["a", "b"], "x_").collect()}
    assert wide[(12, 1)]["x_a_mean"] == 6.5 and wide[(12, 1)]["x_b_std"] == 0.0
    assert set(wide) == {(10, 1), (11, 1), (12, 1), (12, 2)}


def test_features_stay_where_they_are_made(spark):
    made = weather.build_features(weather.Tables(spark, sf_dir("sf0.001")))
    after, _, before = made._jdf.queryExecution().executedPlan().toString().partition("FlatMapGroupsInArrow")
    assert "Exchange" not in after
    assert before.count("Exchange hashpartitioning(forecast_kst_dtm") == 2  # once for each source's rows


def test_nearby_statistics_shuffle_only_weather_rows(spark):
    plan = weather.nearby_grid_stats(spark, sf_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan.partition("FlatMapGroupsInArrow")[0]
    assert plan.count("Exchange hashpartitioning(forecast_kst_dtm") == 1


def test_feature_sets_follow_the_name_rules(spark):
    cols = [c for c in weather.build_features(weather.Tables(spark, sf_dir("sf0.001"))).columns
            if c not in ("group_id", "forecast_kst_dtm")]
    near = ft.feature_set(cols, "near")
    assert len(near) == len(cols)
    assert set(ft.feature_set(cols, "linear")) < set(ft.feature_set(cols, "physical")) | set(ft.feature_set(cols, "linear"))
    assert "year" not in ft.feature_set(cols, "linear") and "year" in ft.feature_set(cols, "physical")
    assert all(k in near for k in ("ldaps_lead_hours", "gfs_available_hour", "dayofweek_sin", "is_weekend"))


def test_feature_store_resumes_without_duplicates(spark, scratch):
    d = sf_dir("sf0.001")
    store = f"{scratch}/store"
    full = weather.build_features(weather.Tables(spark, d))
    first = rows_of_spark(weather.feature_store_resume(spark, d, store=store).drop("feature_year"), full.columns)
    assert first == rows_of_spark(full)
    builds = sorted(os.listdir(f"{store}/features"))
    assert rows_of_spark(weather.feature_store_resume(spark, d, store=store), full.columns) == first
    assert sorted(os.listdir(f"{store}/features")) == builds
    # a stop after the last year's features were written, but before its days were listed: only that year is built again
    lists = sorted(glob.glob(f"{store}/days/part-*.parquet"), key=os.path.getmtime)
    assert len(lists) == len(builds)
    os.rename(lists[-1], f"{scratch}/unlisted")
    assert rows_of_spark(weather.feature_store_resume(spark, d, store=store), full.columns) == first
    again = set(os.listdir(f"{store}/features")) - set(builds)
    assert [name[:10] for name in again] == [builds[-1][:10]]


def test_feature_store_keeps_folders_apart_and_takes_late_hours(spark, scratch):
    small, large = sf_dir("sf0.001"), sf_dir("sf0.01")
    rows = {d: weather.feature_store_resume(spark, d).count() for d in (small, large)}
    assert rows == {d: weather.build_features(weather.Tables(spark, d)).count() for d in (small, large)}

    late = f"{scratch}/late"
    os.makedirs(late)
    for name in os.listdir(small):
        os.symlink(f"{small}/{name}", f"{late}/{name}")
    forecasts = spark.read.parquet(f"{small}/ldaps_forecasts.parquet")
    last = forecasts.agg({"forecast_kst_dtm": "max"}).first()[0]
    os.unlink(f"{late}/ldaps_forecasts.parquet")
    early = forecasts.filter(forecasts["forecast_kst_dtm"] < last)
    early.write.parquet(f"{late}/ldaps_forecasts.parquet")
    store = f"{scratch}/store"
    before = weather.feature_store_resume(spark, late, store).count()
    builds = set(os.listdir(f"{store}/features"))
    forecasts.filter(forecasts["forecast_kst_dtm"] == last).write.mode("append").parquet(f"{late}/ldaps_forecasts.parquet")
    spark.catalog.refreshByPath(f"{late}/ldaps_forecasts.parquet")
    assert before < weather.feature_store_resume(spark, late, store).count() == rows[small]
    added = [f"{store}/features/{name}" for name in set(os.listdir(f"{store}/features")) - builds]
    assert [r[0] for r in spark.read.parquet(*added).select(F.to_date("forecast_kst_dtm")).distinct().collect()] == [last.date()]


def test_grid_pivot_lays_out_one_hour_at_a_time(spark):
    rows = spark.createDataFrame([("2024-01-01 01:00:00", 9, 1.0, None), ("2024-01-01 01:00:00", 2, float("nan"), 4.0), ("2024-01-01 02:00:00", 9, 5.0, 6.0)],
                                 "t string, grid_id long, a double, b double").withColumn("forecast_kst_dtm", F.col("t").cast("timestamp_ntz")).drop("t")
    wide = ft.grid_pivot(rows, "x", [2, 9], ["a", "b"])
    assert wide.columns == ["forecast_kst_dtm", "x_g2_a", "x_g2_b", "x_g9_a", "x_g9_b"]
    assert {tuple(r)[1:] for r in wide.collect()} == {(None, 4.0, 1.0, None), (None, None, 5.0, 6.0)}
    assert "Aggregate" not in wide._jdf.queryExecution().executedPlan().toString()  # a hash table would hold the wide rows of all hours
