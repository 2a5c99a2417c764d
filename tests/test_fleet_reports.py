"""Turbine and skill reports against reference SQL, and the forward test against a plain search."""

import pytest
from pyspark.sql import functions as F
from gustline.plans import skill, turbines
from gustline.sources.tables import Tables
from tests.conftest import assert_same, duck, sf_dir

REPORTS = {**{n: (turbines, s) for n, s in turbines.TURBINE_SQL.items()}, **{n: (skill, s) for n, s in skill.SKILL_SQL.items()}}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_matches_sql(spark, name, sf):
    module, sql = REPORTS[name]
    assert_same(getattr(module, name)(spark, sf_dir(sf)), duck(sf_dir(sf)), sql)


def test_power_curves_are_written(spark, scratch):
    report = turbines.turbine_performance_report(spark, sf_dir("sf0.001"), out_dir=scratch)
    curves = spark.read.parquet(f"{scratch}/power_curves")
    assert curves.agg(F.sum("readings")).first() == report.agg(F.sum("readings")).first()
    total = report.agg(F.sum("energy_kwh"), F.sum("expected_kwh")).first()
    assert total[0] == pytest.approx(total[1])
