"""Audit trail readers on a small trail built here (made-up runs, days and times)."""

from datetime import date, datetime

import pytest

from datecull.operators import audit as A

SCHEMA = ("run_id string, table_name string, day date, predicate string, rows_matched bigint, "
          "status string, logged_at timestamp")
D1, D2, D3 = date(2016, 7, 11), date(2016, 7, 12), date(2016, 7, 13)


def t(minute):
    return datetime(2017, 5, 1, 10, minute)


def ex(d):
    return f"date_time = '{d.isoformat()}'"


def whole(d):
    return f"CAST(date_time AS DATE) = '{d.isoformat()}'"


@pytest.fixture(scope="module")
def trail(spark):
    rows = [
        # a finished run, with one retried append repeated exactly
        ("done", "plays", D1, ex(D1), 5, "started", t(0)),
        ("done", "plays", D1, ex(D1), 5, "deleted", t(2)),
        ("done", "plays", D1, ex(D1), 5, "deleted", t(2)),
        ("done", "plays", None, None, 5, "finished", t(3)),
        # an interrupted run: D1 deleted, D2 and D3 not; rows out of time order
        ("stop", "album_play_day", D3, ex(D3), 7, "started", t(12)),
        ("stop", "album_play_day", D1, ex(D1), 1, "deleted", t(13)),
        ("stop", "album_play_day", D1, ex(D1), 1, "started", t(10)),
        ("stop", "album_play_day", D2, ex(D2), 0, "started", t(11)),
        # a failed run
        ("fail", "plays", D2, whole(D2), 3, "started", t(20)),
        ("fail", "plays", D2, None, None, "failed", t(21)),
        # an empty-range run
        ("empty", "plays", None, None, 0, "finished", t(30)),
        # a later whole-day deletion of D1 and a drifted predicate
        ("again", "plays", D1, whole(D1), 9, "started", t(40)),
        ("again", "plays", D1, whole(D1), 9, "deleted", t(41)),
        ("again", "plays", None, None, 9, "finished", t(42)),
        ("drift", "plays", D3, "date_time = '2016-07-11'", 1, "started", t(50)),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def by(df, *keys):
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r for r in df.collect()}


def test_run_summary(trail):
    runs = by(A.run_summary(trail), "run_id")
    assert runs["done"]["outcome"] == "finished" and runs["done"]["rows_deleted"] == 5
    assert runs["stop"]["outcome"] == "interrupted"
    assert (runs["stop"]["planned_days"], runs["stop"]["deleted_days"]) == (3, 1)
    assert (runs["stop"]["first_day"], runs["stop"]["last_day"]) == (D1, D3)
    assert runs["stop"]["started_at"] == t(10) and runs["stop"]["ended_at"] == t(13)
    assert runs["fail"]["outcome"] == "failed" and runs["fail"]["rows_deleted"] == 0
    assert runs["empty"]["first_day"] is None and runs["empty"]["planned_days"] == 0


def test_day_status(trail):
    days = by(A.day_status(trail), "run_id", "day")
    assert days[("stop", D1)]["status"] == "deleted" and days[("stop", D1)]["deleted_at"] == t(13)
    assert days[("stop", D2)]["status"] == "started" and days[("stop", D2)]["deleted_at"] is None
    assert days[("fail", D2)]["status"] == "failed" and days[("fail", D2)]["rows_matched"] == 3
    assert ("done", None) not in days


def test_unfinished_runs(trail):
    runs = by(A.unfinished_runs(trail), "run_id")
    assert set(runs) == {"stop", "fail", "drift"}
    assert (runs["stop"]["remaining_days"], runs["stop"]["resume_day"]) == (2, D2)
    assert runs["fail"]["outcome"] == "failed" and runs["fail"]["resume_day"] == D2


def test_remaining_days(trail):
    assert sorted(r["day"] for r in A.remaining_days(trail, "stop").collect()) == [D2, D3]


def test_coverage(trail):
    cov = by(A.purged_day_coverage(trail), "table_name", "day")
    assert set(cov) == {("plays", D1), ("album_play_day", D1)}
    assert cov[("plays", D1)]["runs"] == 2 and cov[("plays", D1)]["whole_day"] is True
    assert cov[("plays", D1)]["first_deleted_at"] == t(2)
    assert cov[("album_play_day", D1)]["whole_day"] is False


def test_late_rows(spark, trail):
    plays = spark.createDataFrame([
        (1, datetime(2016, 7, 11), datetime(2017, 5, 1, 10, 1)),      # before any deletion
        (2, datetime(2016, 7, 11), datetime(2017, 5, 1, 10, 5)),      # after the exact deletion at t(2)
        (3, datetime(2016, 7, 11, 8), datetime(2017, 5, 1, 10, 5)),   # not midnight: only the whole-day one covers it
        (4, datetime(2016, 7, 11, 8), datetime(2017, 5, 1, 10, 45)),  # after the whole-day deletion at t(41)
        (5, None, datetime(2017, 5, 1, 11, 0)),
        (6, datetime(2016, 7, 12), datetime(2017, 5, 1, 11, 0)),      # D2 was never deleted
    ], "play_id bigint, date_time timestamp_ntz, logged_at timestamp")
    late = by(A.late_rows_after_purge(plays, trail, "plays"), "play_id")
    assert set(late) == {2, 4}
    assert late[2]["deleted_at"] == t(2) and late[4]["deleted_at"] == t(41)


def test_predicate_drift(trail):
    drift = A.predicate_drift(trail).collect()
    assert [(r["run_id"], r["day"]) for r in drift] == [("drift", D3)]
    assert drift[0]["expected_exact"] == ex(D3)
