import os

import pytest
from pyspark.sql import functions as F

from gustline.plans import streams
from gustline.streaming.telemetry import append_readings, touched_hours_energy
from gustline.streaming.upsert import UpsertTable
from tests.conftest import assert_same, duck, rows_of_spark, sf_dir


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(streams.STREAM_SQL))
def test_matches_sql(spark, name, sf, scratch):
    d = sf_dir(sf)
    df = getattr(streams, name)(spark, d, state_dir=os.path.join(scratch, "state"))
    assert_same(df, duck(d), streams.STREAM_SQL[name])


def _split(spark, table, out, parts):
    """Write a table as several files, newest stamps first, so older hours arrive late; repeat some rows."""
    df = spark.read.parquet(table)
    ts = "kst_dtm"
    bounds = df.agg(F.min(ts).alias("a"), F.max(ts).alias("b")).first()
    span = (bounds["b"] - bounds["a"]) / parts
    for i in range(parts):
        hi = bounds["b"] - span * i
        lo = bounds["b"] - span * (i + 1)
        piece = df.filter((F.col(ts) > lo) & (F.col(ts) <= hi)) if i < parts - 1 else df.filter(F.col(ts) <= hi)
        piece.coalesce(1).write.mode("overwrite").parquet(os.path.join(out, f"stage{i}"))
    repeat = df.sample(fraction=0.05, seed=3)
    repeat.coalesce(1).write.mode("overwrite").parquet(os.path.join(out, "repeats"))


def _stage(src, dst, name):
    os.makedirs(dst, exist_ok=True)
    for f in os.listdir(os.path.join(src, name)):
        if f.endswith(".parquet"):
            os.link(os.path.join(src, name, f), os.path.join(dst, f"{name}-{f}"))


@pytest.mark.parametrize("name,table", [("scada_hourly_stream", "turbine_scada"),
                                        ("meter_stream_scoring", "meter_readings")])
def test_late_rows_and_resume_after_stop(spark, scratch, name, table):
    d = sf_dir("sf0.01")
    pieces, feed = os.path.join(scratch, "pieces"), os.path.join(scratch, "feed")
    _split(spark, f"{d}/{table}.parquet", pieces, 3)
    job = getattr(streams, name)
    state = os.path.join(scratch, "state")
    _stage(pieces, feed, "stage0")
    _stage(pieces, feed, "repeats")
    first = job(spark, d, source=feed, state_dir=state, max_files_per_trigger=1)
    assert first.count() > 0
    _stage(pieces, feed, "stage1")
    _stage(pieces, feed, "stage2")
    resumed = job(spark, d, source=feed, state_dir=state, max_files_per_trigger=1)
    assert_same(resumed, duck(d), streams.STREAM_SQL[name])
    again = job(spark, d, source=feed, state_dir=state)
    assert rows_of_spark(again) == rows_of_spark(resumed)


def test_upsert_table_merges_batches_and_takes_repeated_ones_once(spark, scratch):
    table = UpsertTable(f"{scratch}/table", ["k"], "k bigint, v bigint", fan_in=3)
    assert table.read(spark).count() == 0 and table.folders(spark) == []
    expected, most = {}, 0
    for batch in range(14):
        if batch != 6:  # a batch without rows writes nothing
            changed = {k: 100 * batch + k for k in {batch % 5, batch}}
            before = dict(expected)
            expected.update(changed)
            for _ in range(2 if batch in (3, 9, 13) else 1):  # a stop after the write makes the stream repeat the batch
                rows = table.upsert(spark.createDataFrame(list(changed.items()), "k bigint, v bigint").coalesce(1), batch)
            assert dict(rows.collect()) == changed
            if batch in (3, 9, 13):
                assert dict(table.read(spark, before=batch).collect()) == before
        most = max(most, len(table.folders(spark)))
    assert dict(table.read(spark).collect()) == expected
    assert most <= 6 and [first for _, first in table.folders(spark)] == [13, 12, 9, 0]
    # a write that stopped halfway leaves no marker: its folder is not read
    newest = table.folders(spark)[0][0]
    for name in os.listdir(table.path):
        if name.startswith(newest[:25]):
            os.rename(f"{table.path}/{name}/_SUCCESS", f"{table.path}/{name}/_stopped")
    assert dict(table.read(spark).collect()) == before


def test_late_reading_changes_its_own_hour_only(spark, scratch):
    turbines = spark.createDataFrame([(1, "A", 7, 500.0), (1, "a", 8, 500.0)], "plant_id long, turbine_code string, group_id long, rated_kw10m double")

    def arrive(*rows):
        readings = spark.createDataFrame([(time, 1, code, power, None, None) for time, code, power in rows],
                                         "time string, plant_id long, turbine_code string, power_kw10m string, ws double, wd double")
        readings = readings.withColumn("kst_dtm", F.col("time").cast("timestamp_ntz")).drop("time")
        append_readings(readings, f"{scratch}/readings")
        hours = touched_hours_energy(readings, f"{scratch}/readings", turbines)
        return hours and {(r[0], str(r[1])[5:13]): tuple(r)[2:] for r in hours.collect()}

    first = [("2024-05-01 23:50:00", "A", "10"), ("2024-05-02 00:00:00", "A", "20"), ("2024-05-02 00:10:00", "a", "ERR"), (None, "A", "1")]
    assert arrive(*first) == {(7, "05-02 00"): (30.0, 2, 2), (8, "05-02 01"): (None, 1, 0), (7, ""): (1.0, 1, 1)}
    assert arrive(*first[:1]) == {(7, "05-02 00"): (30.0, 2, 2)}
    assert arrive(("2024-05-01 23:20:00", "A", "900"), ("2024-05-01 23:20:00", "B", "5")) == {(7, "05-02 00"): (530.0, 3, 3)}
    assert arrive() is None
