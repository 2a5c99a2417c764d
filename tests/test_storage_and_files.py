"""Narrow storage, weather drift, run records and recalibration of saved deliveries."""

import glob
import json

import pytest

from gustline.plans import drift, storage
from gustline.sources.csv import write_wide_csv
from tests.conftest import assert_same, duck, sf_dir


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_drift_matches_sql(spark, sf):
    assert_same(drift.measure_drift_report(spark, sf_dir(sf)), duck(sf_dir(sf)), drift.MEASURE_DRIFT_REPORT_SQL, digits=6)


def test_drift_makes_no_row_for_each_value(spark):
    plan = drift.measure_drift_report(spark, sf_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "Generate" not in plan
    assert plan.count("Exchange hashpartitioning") == 2  # each source's rows once, by cell


def test_narrow_types_keep_all_values(spark, scratch):
    rows = [(1, -128, 70000, 0.1, 1e300, None, None, "a"), (2, 127, None, float("nan"), 1.0, None, None, None), (2, 127, None, float("inf"), 1.0, None, None, None)]
    table = spark.createDataFrame(rows, "id long, small long, wide long, near double, huge double, none long, blank double, text string")
    table.write.parquet(f"{scratch}/in/t.parquet")
    report = {r["column_name"]: r[3:] for r in storage.narrow_storage_rewrite(spark, f"{scratch}/in", f"{scratch}/out", ["t"]).collect()}
    assert report == {
        "id": ("tinyint", 3, 0.0), "small": ("tinyint", 3, 0.0), "wide": ("int", 1, 0.0), "near": ("float", 3, pytest.approx(1.49e-9, rel=0.01)),
        "huge": ("double", 3, 0.0), "none": ("tinyint", 0, None), "blank": ("float", 0, None)}
    stored = spark.read.parquet(f"{scratch}/out/t.parquet")
    assert dict(stored.dtypes) == {**{c: r[0] for c, r in report.items()}, "text": "string"}
    assert sorted(str(tuple(r)) for r in stored.drop("near").collect()) == sorted(str(tuple(r)) for r in table.drop("near").collect())
    assert stored.filter("isnan(near)").count() == 1 == stored.filter("near = double('inf')").count()
