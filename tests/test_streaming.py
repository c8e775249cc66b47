"""Streaming purge: restarts from the checkpoint lose nothing and repeat nothing."""

from datetime import datetime

from datecull.streaming.purge_stream import read_stream_report, stream_purge_filter, stream_purge_report
from datecull.workspace import new_work_dir

SCHEMA = "play_id bigint, date_time timestamp_ntz, tags array<string>"


def batches(spark):
    first = [(1, datetime(2016, 7, 10, 23, 59, 59, 999999), ["a"]), (2, datetime(2016, 7, 11), None),
             (3, None, []), (3, None, [])]
    second = [(4, datetime(2017, 5, 1), ["ｘ"]), (5, datetime(2016, 9, 1, 12), ["late"]),
              (1, datetime(2016, 7, 10, 23, 59, 59, 999999), ["a"])]
    return spark.createDataFrame(first, SCHEMA), spark.createDataFrame(second, SCHEMA)


def test_filter_survives_restart(spark):
    first, second = batches(spark)
    source, sink, ckpt = (new_work_dir(spark, x) for x in ("src", "sink", "ckpt"))
    first.write.mode("append").parquet(source)
    stream_purge_filter(spark, source, first.schema, "date_time", "2016-07-11", "2017-05-01", sink, ckpt)
    assert spark.read.parquet(sink).count() == 3
    stream_purge_filter(spark, source, first.schema, "date_time", "2016-07-11", "2017-05-01", sink, ckpt)
    assert spark.read.parquet(sink).count() == 3
    second.write.mode("append").parquet(source)
    stream_purge_filter(spark, source, first.schema, "date_time", "2016-07-11", "2017-05-01", sink, ckpt)
    got = sorted(r["play_id"] for r in spark.read.parquet(sink).collect())
    assert got == [1, 1, 3, 3, 4]


def test_report_survives_restart(spark):
    first, second = batches(spark)
    source, sink, ckpt = (new_work_dir(spark, x) for x in ("src", "sink", "ckpt"))
    first.write.mode("append").parquet(source)
    stream_purge_report(spark, source, first.schema, "date_time", "2016-07-11", "2017-05-01", sink, ckpt)
    second.write.mode("append").parquet(source)
    second.write.mode("append").parquet(source)
    stream_purge_report(spark, source, first.schema, "date_time", "2016-07-11", "2017-05-01", sink, ckpt)
    stream_purge_report(spark, source, first.schema, "date_time", "2016-07-11", "2017-05-01", sink, ckpt)
    got = {str(r["day"]): r["rows_matched"] for r in read_stream_report(spark, sink).collect()}
    assert got == {"2016-07-11": 1, "2016-09-01": 2}
    fresh, smaller = new_work_dir(spark, "ckpt"), new_work_dir(spark, "src")
    first.write.parquet(smaller)
    stream_purge_report(spark, smaller, first.schema, "date_time", "2016-07-11", "2017-05-01", sink, fresh)
    assert [(str(r[0]), r[1]) for r in read_stream_report(spark, sink).collect()] == [("2016-07-11", 1)]


def test_report_keeps_a_task_for_each_partition_of_its_state(spark):
    sc = spark.sparkContext

    def newest_stage():
        group = new_work_dir(spark, "mark")
        sc.setJobGroup(group, "")
        sc.parallelize([1], 1).count()
        sc.setLocalProperty("spark.jobGroup.id", None)
        tracker = sc.statusTracker()
        return max(s for job in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(job).stageIds)

    first, _ = batches(spark)
    source, sink, ckpt = (new_work_dir(spark, x) for x in ("src", "sink", "ckpt"))
    first.coalesce(1).write.parquet(source)
    before = newest_stage()
    stream_purge_report(spark, source, first.schema, "date_time", "2016-07-11", "2017-05-01", sink, ckpt)
    stages = [sc.statusTracker().getStageInfo(s) for s in range(before + 1, newest_stage())]
    assert int(spark.conf.get("spark.sql.shuffle.partitions")) in [s.numTasks for s in stages if s]


def test_running_filter_picks_up_new_files(spark):
    from datecull.streaming.purge_stream import start_purge_filter
    first, second = batches(spark)
    source, sink, ckpt = (new_work_dir(spark, x) for x in ("src", "sink", "ckpt"))
    first.write.mode("append").parquet(source)
    query = start_purge_filter(spark, source, first.schema, "date_time", "2016-07-11", "2017-05-01", sink, ckpt,
                               interval="1 second")
    try:
        query.processAllAvailable()
        second.write.mode("append").parquet(source)
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(r["play_id"] for r in spark.read.parquet(sink).collect()) == [1, 1, 3, 3, 4]


def test_guard_follows_the_growing_trail(spark):
    from datecull.streaming.purge_guard import read_guarded, start_purge_guard

    def plays(*rows):
        return spark.createDataFrame(rows, "play_id bigint, date_time timestamp_ntz, logged_at timestamp, tags array<string>")

    def log(day, predicate, logged_at):
        spark.createDataFrame([("r", "plays", day, predicate, 1, "deleted", logged_at)] * 2,
                              "run_id string, table_name string, day date, predicate string, rows_matched bigint, "
                              "status string, logged_at timestamp").write.mode("append").parquet(trail)

    source, trail, sink, held, ckpt = (new_work_dir(spark, x) for x in ("src", "trail", "sink", "held", "ckpt"))
    noon, midnight = datetime(2016, 7, 11, 12), datetime(2016, 7, 11)
    first = plays((1, noon, datetime(2017, 1, 1), ["a"]), (2, midnight, datetime(2017, 1, 1), None), (3, None, datetime(2017, 1, 1), []))
    schema = first.schema

    def run():
        start_purge_guard(spark, source, schema, "plays", trail, sink, held, ckpt).awaitTermination()
        return [sorted(r.play_id for r in read_guarded(spark, f, schema).collect()) for f in (sink, held)]

    assert read_guarded(spark, sink, schema).count() == 0
    first.write.mode("append").parquet(source)
    assert run() == [[1, 2, 3], []]
    log(midnight.date(), "date_time = '2016-07-11'", datetime(2017, 2, 1))
    plays((4, noon, datetime(2017, 2, 2), ["a"]), (5, midnight, datetime(2017, 2, 2), None), (5, midnight, datetime(2017, 2, 2), None),
          (6, midnight, datetime(2017, 2, 1), None)).write.mode("append").parquet(source)
    assert run() == [[1, 2, 3, 4, 6], [5, 5]]
    log(midnight.date(), "CAST(date_time AS DATE) = '2016-07-11'", datetime(2017, 3, 1))
    plays((7, noon, datetime(2017, 3, 2), ["a"]), (8, None, datetime(2017, 3, 2), None)).write.mode("append").parquet(source)
    assert run() == [[1, 2, 3, 4, 6, 8], [5, 5, 7]] == run()
