import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from gustline.operators import features
from gustline.plans.labels import early_stop, labels_table
from gustline.sources.tables import Tables


def test_early_stop_rule(spark):
    losses = spark.createDataFrame([(1, i + 1, v) for i, v in enumerate([5.0, 4.0, 4.0, 6.0, 1.0])] +
                                   [(2, i + 1, v) for i, v in enumerate([3.0, 2.0, 1.0])],
                                   "group_id long, iteration int, loss double")
    got = {r["group_id"]: (r["best_iteration"], r["best_loss"]) for r in early_stop(losses, ["group_id"], 2).collect()}
    assert got == {1: (2, 4.0), 2: (3, 1.0)}


def _few_features(t):
    """A feature table with one weather column and no hour divisible by seven."""
    hours = t.meter_readings.select("group_id", F.col("kst_dtm").alias("forecast_kst_dtm")).union(
        t.forecast_template.select("group_id", "forecast_kst_dtm")).distinct()
    return hours.filter(F.hour("forecast_kst_dtm") % 7 != 0).select("*", F.hour("forecast_kst_dtm").cast("double").alias("ldaps_near_speed_mean"))


def _hours_of(t):
    """Template hours of each group that has a label to learn from."""
    hours = {r["group_id"]: r["count"] for r in t.forecast_template.groupBy("group_id").count().collect()}
    labelled = {r[0] for r in labels_table(t).filter("filled is not null").select("group_id").distinct().collect()}
    return {g: n for g, n in hours.items() if g in labelled}


def test_plant_features_hold_other_groups_and_single_cells(spark):
    groups = spark.createDataFrame([(1, 7), (2, 7), (3, 8)], "group_id long, plant_id long")
    cells = spark.createDataFrame([(1, "gfs", 5), (2, "gfs", 5), (1, "ldaps", 9), (2, "ldaps", 4), (3, "ldaps", 4)], "group_id long, source string, grid_id long")
    at = dt.datetime(2024, 1, 1)
    near = spark.createDataFrame([(1, at, 0.1), (2, at, 0.2), (3, at, 0.3)], "group_id long, forecast_kst_dtm timestamp_ntz, n double")
    weather = {"gfs": spark.createDataFrame([(5, at, 50.0, float("nan"))], "grid_id long, forecast_kst_dtm timestamp_ntz, a double, b double"),
               "ldaps": spark.createDataFrame([(4, at, 40.0), (6, at, 60.0)], "grid_id long, forecast_kst_dtm timestamp_ntz, c double")}
    names = {"near": ["n"], "gfs": ["a", "b"], "ldaps": ["c"]}
    layout = features.plant_layout(groups, cells)
    named = {r["group_id"]: r["names"] for r in features.plant_feature_names(layout, names).collect()}
    values = {r["group_id"]: r["plant_features"] for r in features.plant_features(layout, near, weather, names).collect()}
    assert {g: dict(zip(named[g], values[g], strict=True)) for g in named} == {
        1: {"gfs_g5_a": 50.0, "gfs_g5_b": None, "group2_n": 0.2, "ldaps_g4_c": 40.0, "ldaps_g9_c": None},
        2: {"gfs_g5_a": 50.0, "gfs_g5_b": None, "group1_n": 0.1, "ldaps_g4_c": 40.0, "ldaps_g9_c": None}, 3: {"ldaps_g4_c": 40.0}}
