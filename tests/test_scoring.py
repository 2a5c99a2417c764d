import datetime as dt

import pytest

from gustline.operators import settlement as st
from gustline.plans import scoring
from tests.conftest import assert_same, duck, sf_dir


@pytest.mark.parametrize("name", sorted(scoring.SCORING_SQL))
def test_scoring_matches_sql(spark, name):
    d = sf_dir("sf0.01")
    df = getattr(scoring, name)(spark, d)
    assert_same(df, duck(d), scoring.SCORING_SQL[name])


@pytest.mark.parametrize("name", sorted(scoring.SCORING_SQL))
def test_scoring_matches_sql_on_odd_rows(spark, name):
    d = sf_dir("odd")
    df = getattr(scoring, name)(spark, d)
    assert_same(df, duck(d), scoring.SCORING_SQL[name])


def test_forecast_versions_average_distinct_values_without_hash_tables(spark, capsys):
    hour = dt.datetime(2024, 1, 1, 1)
    rows = [(1, 42, 5.0), (1, 42, 5.0), (1, 42, 8.0), (1, 42, None), (1, 7, float("nan")), (1, 7, float("inf")), (None, 42, 3.0), (None, 42, 3.0)]
    forecasts = spark.createDataFrame([(group, hour, seed, 300, value) for group, seed, value in rows],
                                      "group_id long, forecast_kst_dtm timestamp_ntz, seed long, iteration int, prediction_kwh double")
    found = st.forecast_versions(forecasts)
    assert {(r["group_id"], r["seed"], r["prediction_kwh"]) for r in found.collect()} == {(1, 42, 6.5), (1, 7, None), (None, 42, 3.0)}
    assert found.count() == 3
    found.explain()
    assert "HashAggregate" not in capsys.readouterr().out


def test_tasks_take_a_fixed_number_of_forecasts(spark, monkeypatch):
    forecasts = spark.createDataFrame([(group, dt.datetime(2024, 1, 1, 1), 42, 300, 1.0) for group in range(100)],
                                      "group_id long, forecast_kst_dtm timestamp_ntz, seed long, iteration int, prediction_kwh double")
    monkeypatch.setattr(st, "FORECASTS_OF_TASK", 4)
    assert st.forecast_versions(forecasts).rdd.getNumPartitions() == 26
