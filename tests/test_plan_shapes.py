"""Physical plans: one pass, pushed filters, no Python, no needless shuffles."""

import os

import pytest

from datecull.operators.reports import purge_report
from datecull.plans import play_jobs as J


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_purge_range_is_one_filtered_scan(spark, folder):
    p = plan(J.album_purge_range(spark, folder))
    assert "Exchange" not in p and "PythonUDF" not in p and "BatchEvalPython" not in p
    assert "PushedFilters: [Or(IsNull(date_time)" in p


def test_match_pushes_range(spark, folder):
    for df in (J.album_match_range(spark, folder), J.track_purge_report(spark, folder)):
        assert "GreaterThanOrEqual(date_time" in plan(df)


def test_report_reads_only_the_date_column(spark, folder):
    p = plan(J.album_purge_report(spark, folder))
    assert "ReadSchema: struct<date_time:date>" in p
    assert "BroadcastHashJoin" in p or "BroadcastExchange" in p


def test_day_set_join_is_broadcast(spark, folder):
    p = plan(J.replay_deleted_days(spark, folder))
    assert "BroadcastHashJoin" in p and "LeftAnti" in p


def test_partitioned_purge_prunes_partitions(spark, tmp_path_factory):
    import uuid
    from datecull.sinks.tables import partition_by_day
    album = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "album_play_day.parquet"))
    table = f"pruned_{uuid.uuid4().hex[:8]}"
    partition_by_day(spark, album, table, "date_time")
    p = plan(purge_report(spark.table(table), "date_time", "2016-07-11", "2017-05-01"))
    assert "PartitionFilters: [isnotnull(date_time" in p


def test_no_python_anywhere(spark, folder):
    for job in (J.play_date_profile, J.plays_exact_vs_day_gap, J.track_date_anomalies, J.late_plays_after_purge,
                J.validate_purge_requests, J.plays_purge_by_arrival):
        p = plan(job(spark, folder))
        assert "Python" not in p, job.__name__


def test_day_set_readers_prune_to_the_set_span(spark, folder):
    p = plan(J.late_plays_after_purge(spark, folder))
    assert "PushedFilters: [IsNotNull(date_time), GreaterThanOrEqual(date_time" in p
    p = plan(J.rollup_purge_residue(spark, folder))
    assert "GreaterThanOrEqual(date_time" in p


def test_day_set_match_prunes(spark, folder):
    from pyspark.sql import functions as F
    from datecull.operators.selection import DaySetSelection
    album = spark.read.parquet(os.path.join(folder, "album_play_day.parquet"))
    days = spark.createDataFrame([("2016-11-11",), ("2016-11-13",)], "day string").select(
        F.col("day").cast("date").alias("day"))
    p = plan(DaySetSelection("date_time", days).matched(album))
    assert "GreaterThanOrEqual(date_time,2016-11-11)" in p and "LessThan(date_time,2016-11-14)" in p
