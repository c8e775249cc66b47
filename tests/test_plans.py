"""Audited purge jobs: ordering of audit rows, failures, reruns, resumes, chunks and batches."""

import uuid
from datetime import date, datetime

import pytest
from datecull.plans.requests_batch import run_requests
from datecull.workspace import new_work_dir

ROWS = [(1, date(2016, 7, 10)), (2, date(2016, 7, 11)), (3, date(2016, 7, 11)), (4, date(2016, 7, 13)),
        (5, None), (6, date(2017, 5, 1)), (7, date(2016, 8, 2)), (8, date(2017, 4, 30))]


def fresh_table(spark, rows=ROWS, schema="id bigint, date_time date", partition_by=None):
    name = f"album_{uuid.uuid4().hex[:8]}"
    writer = spark.createDataFrame(rows, schema).write
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.saveAsTable(name)
    return name


def ids(df):
    return sorted(r["id"] for r in df.collect())


def test_request_batch(spark):
    album = fresh_table(spark)
    plays = fresh_table(spark, [(1, datetime(2016, 7, 11)), (2, datetime(2016, 7, 11, 9)), (3, None),
                                (4, datetime(2016, 7, 12))], "id bigint, date_time timestamp_ntz")
    track = fresh_table(spark, [(1, "2016-07-11"), (2, "2016-7-11"), (3, "2016-07-11"), (4, None)],
                        "id bigint, date_time string")
    untouched = fresh_table(spark)
    audit = new_work_dir(spark, "audit")
    # Made-up purge requests, some deliberately malformed.
    requests = spark.createDataFrame([
        (1, "ALBUM_PLAY_DAY", "date_time", "2016-07-11", "2016-07-12", None),
        (2, "plays", "DATE_TIME", "2016-07-11", "2016-07-12", "exact"),
        (3, "plays", "date_time", "2016-07-11", "2016-07-12", "Day"),
        (4, "track_play_day", "date_time", "2016-07-11", "2016-07-12", None),
        (5, "track_play_day", "date_time", "2016-07-11", "2016-07-12", None),
        (6, " plays", "date_time", "2016-07-11", "2016-07-12", None),
        (7, "plays", "ts", "2016-07-11", "2016-07-12", None),
        (8, "plays", "date_time", "yesterday", "2016-07-12", None),
        (9, "plays", "date_time", "2016-07-11", "2017-02-30", None),
        (10, "plays", "date_time", "2016-07-11", "2016-07-12", "fuzzy"),
        (11, "album_play_day", "date_time", "2016-08-01", "2016-07-01", None),
    ], "request_id bigint, table_name string, date_col string, start_day string, end_day string, match_mode string")
    out = {r["request_id"]: r for r in run_requests(
        spark, requests, {"album_play_day": album, "plays": plays, "track_play_day": track}, audit).collect()}
    assert [out[i]["rows_matched"] for i in range(1, 6)] == [2, 1, 2, 2, 2]
    assert [out[i]["reason"] for i in range(6, 11)] == [
        "unknown_table", "unknown_column", "bad_start", "bad_end", "bad_match"]
    assert all(out[i]["ran"] for i in (1, 2, 3, 4, 5, 11)) and out[11]["rows_matched"] == 0
    assert all(out[i]["rows_matched"] is None for i in range(6, 11))
    assert ids(spark.table(album)) == [1, 4, 5, 6, 7, 8]
    assert ids(spark.table(plays)) == [3, 4]
    assert ids(spark.table(track)) == [2, 4]
    assert ids(spark.table(untouched)) == [1, 2, 3, 4, 5, 6, 7, 8]
