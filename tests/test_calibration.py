import numpy as np
import pytest
from pyspark.sql import functions as F
from gustline.operators import settlement as st
from gustline.plans import calibration as jobs
from gustline.plans.scoring import scored_version
from gustline.sources.tables import Tables
from tests.conftest import assert_same, duck, sf_dir


def test_calibrate_worked_example(spark):
    df = spark.createDataFrame([(0.0, 21000.0), (20667.74, 21000.0), (None, 21000.0)],
                               "p double, capacity_kwh double")
    got = [r[0] for r in df.select(st.calibrate("p", 1.195, 200.0)).collect()]
    assert got == [200.0, 21000.0, None]


def test_apply_calibration_matches_sql(spark):
    d = sf_dir("sf0.01")
    assert_same(jobs.apply_calibration(spark, d), duck(d), jobs.APPLY_CALIBRATION_SQL)


def _fleet_after(spark, d, group_id, transform):
    """Brute force: rescore every group after changing the tuned group's forecasts."""
    t = Tables(spark, d)
    scored = scored_version(t, 42, 600, "2024-01-01 01:00:00")
    changed = scored.withColumn("prediction_kwh", F.when(F.col("group_id") == group_id, transform).otherwise(
        F.col("prediction_kwh")))
    changed = st.add_settlement_columns(changed.drop("eligible", "e", "price"))
    metrics = st.complete_groups(st.group_metrics(changed, ["group_id"]), t.metering_groups, ["group_id"])
    return st.fleet_score(metrics).first()["score"], metrics.filter(F.col("group_id") == group_id).first()


def test_top_calibrations_ranked(spark):
    d = sf_dir("sf0.01")
    top = jobs.top_calibrations(spark, d).orderBy("rank").collect()
    assert [r["rank"] for r in top] == list(range(1, 31))
    scores = [round(r["score"], 12) for r in top]
    assert scores == sorted(scores, reverse=True)
    best = jobs.global_calibration_tuning(spark, d).first()
    assert (best["scale"], best["bias"]) == (top[0]["scale"], top[0]["bias"])


def test_repeated_month_is_rejected(spark):
    params = spark.createDataFrame([(1, 1.0, 0.0), (1, 1.1, 0.0)], "month int, scale double, bias double")
    with pytest.raises(ValueError):
        jobs.apply_monthly_calibration(spark, sf_dir("sf0.001"), params=params)


def test_unknown_group_is_rejected(spark):
    with pytest.raises(ValueError):
        jobs.apply_calibration(spark, sf_dir("sf0.001"), group_id=-1)


def test_calibration_delta_before_matches_scoring(spark):
    from gustline.plans.scoring import forecast_scoring_run, require_fleet_score
    d = sf_dir("sf0.01")
    delta = {r["metric"]: r for r in jobs.calibration_delta(spark, d).collect()}
    overall = require_fleet_score(forecast_scoring_run(spark, d)).first()
    assert delta["score"]["before"] == pytest.approx(overall["score"], abs=1e-12)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["calibration_sweep", "top_calibrations", "global_calibration_tuning"])
def test_global_search_matches_sql(spark, name, sf):
    d = sf_dir(sf)
    assert_same(getattr(jobs, name)(spark, d), duck(d), jobs.CALIBRATION_SQL[name])
