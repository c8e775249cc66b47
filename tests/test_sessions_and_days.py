"""Session purges, day ledgers, merged requests, suspect days and superseded loads, on small made-up rows."""

import random
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from datecull.functions.bounds import DayRange
from datecull.operators.purge import purge_range
from datecull.operators.reports import purge_report
from datecull.operators.requests import merge_requests
from datecull.operators.selection import RangeSelection
from datecull.operators.sessions import purge_sessions
from datecull.operators.suspects import suspect_days
from datecull.operators.versions import drop_superseded_rows, superseded_rows
from datecull.sinks.ledger import DayLedger
from datecull.workspace import new_run_id, new_work_dir

START, END = datetime(2016, 7, 11), datetime(2016, 7, 14)
HALF_HOUR = timedelta(minutes=30)


def brute_sessions(rows):
    """The ids left after removing every session that lies in the range."""
    by_user, kept = defaultdict(list), []
    for row in rows:
        (kept if row[2] is None else by_user[row[1]]).append(row)
    for own in by_user.values():
        session = []
        for row in [*sorted(own, key=lambda r: r[2]), None]:
            if session and (row is None or row[2] - session[-1][2] > HALF_HOUR):
                if not all(START <= r[2] < END for r in session):
                    kept += session
                session = []
            session.append(row)
    return sorted(r[0] for r in kept)


@pytest.mark.parametrize("seed", range(3))
def test_sessions_stay_whole(spark, seed):
    draw, rows = random.Random(seed), []
    for user in [None, *range(25)]:
        now = START - timedelta(hours=draw.choice([1, 3, 80]))
        for _ in range(draw.choice([2, 40, 400])):
            # Pauses at and right beside the limit; some chains last for days.
            now += draw.choice([HALF_HOUR, HALF_HOUR, timedelta(minutes=29), timedelta(0), HALF_HOUR + timedelta(
                microseconds=draw.choice([0, 0, 0, 1])), timedelta(hours=draw.choice([0, 0, 0, 0, 9]))])
            rows.append((len(rows), user, now))
        rows.append((len(rows), user, None))
    rows += [(len(rows), 99, START), (len(rows) + 1, 99, END), (len(rows) + 2, 98, END - timedelta(microseconds=1)),
             (len(rows) + 3, 97, END - timedelta(hours=1)), (len(rows) + 4, 97, START - timedelta(hours=1))]
    frame = spark.createDataFrame(rows + rows[-3:], "id long, user_id long, at timestamp_ntz")
    left = purge_sessions(frame, "user_id", "at", "2016-07-11", "2016-07-14")
    assert left.columns == frame.columns
    assert sorted(r.id for r in left.collect()) == brute_sessions(rows + rows[-3:])
    again = purge_sessions(left, "user_id", "at", "2016-07-11", "2016-07-14")
    assert again.exceptAll(left).count() == left.exceptAll(again).count() == 0
    assert purge_range(frame, "at", "2016-07-11", "2016-07-14", "day").exceptAll(left).count() == 0
    assert purge_sessions(frame, "user_id", "at", "2016-07-14", "2016-07-14").count() == len(rows) + 3


def test_sessions_need_times(spark):
    frame = spark.createDataFrame([(1, date(2016, 7, 11))], "user_id long, at date")
    with pytest.raises(TypeError):
        purge_sessions(frame, "user_id", "at", "2016-07-11", "2016-07-12")


def days(*numbers):
    return [(date(2016, 7, n) if n else None,) for n in numbers]


def test_ledger_counts_each_load_and_purge_once(spark):
    ledger = DayLedger(spark, new_work_dir(spark, "ledger"), "date_time")
    selection = RangeSelection("date_time", DayRange.of("2016-07-11", "2016-07-14"))
    assert ledger.read().count() == 0 and not ledger.has("a")
    first, later = (spark.createDataFrame(d, "date_time date") for d in (days(10, 11, 11, 12, None), days(11, 20)))
    assert [ledger.add_load("a", first), ledger.add_load("a", first), ledger.add_load("none", first.limit(0))] == [True, False, True]
    assert [ledger.add_purge("p", selection), ledger.add_purge("p", selection)] == [True, False]
    assert ledger.add_purge("q", selection) and ledger.has("none") and ledger.has("q")
    ledger.add_load("b", later)
    found = {r.day and r.day.day: tuple(r)[1:] for r in ledger.read().collect()}
    assert found == {10: (1, 0, 1), 11: (3, 2, 1), 12: (1, 1, 0), None: (1, 0, 1), 20: (1, 0, 1)}
    assert [r.rows_matched for r in ledger.report(selection).orderBy("day").collect()] == [1, 0, 0]


def test_ledger_reads_only_new_files(spark):
    folder, ledger = new_work_dir(spark, "grows"), DayLedger(spark, new_work_dir(spark, "ledger"), "date_time")
    selection = RangeSelection("date_time", DayRange.of("2016-07-10", "2016-07-16"))
    for part in (days(10, 11, 11), days(11, 12, None)):
        spark.createDataFrame(part, "date_time date").coalesce(1).write.mode("append").parquet(folder)
        assert ledger.add_new_files(folder) == 1
        assert ledger.add_new_files(folder) == 0
        want = purge_report(spark.read.parquet(folder), "date_time", "2016-07-10", "2016-07-16")
        assert sorted(ledger.report(selection).collect()) == sorted(want.collect())


def test_merged_requests_cover_the_same_days(spark):
    draw, rows, covered = random.Random(5), [], defaultdict(set)
    for i in range(300):
        start = date(2016, 1, 1) + timedelta(days=draw.randint(0, 900))
        end = start + timedelta(days=draw.choice([-1, 0, 1, 2, 5, 9]))
        table, mode = draw.choice(["plays", "PLAYS", "album_play_day"]), draw.choice(["exact", "day", None])
        rows.append((i, table, "date_time", start.isoformat(), end.isoformat(), mode))
        covered[table.lower(), mode or "exact"] |= {start + timedelta(days=d) for d in range((end - start).days)}
    # A request over thousands of years, made up like the others.
    rows.append((900, "track_play_day", "date_time", "0001-01-01", "9999-12-31", None))
    schema = "request_id long, table_name string, date_col string, start_day string, end_day string, match_mode string"
    frame = spark.createDataFrame(rows + [(901, "other", "date_time", "2016-01-01", "2016-01-02", None)], schema)
    merged = merge_requests(frame).collect()
    assert sum(r.target_table == "track_play_day" for r in merged) == 1
    ranges = defaultdict(list)
    for r in merged:
        ranges[r.target_table, r.mode].append((r.start_date, r.end_date))
    for key, own in covered.items():
        listed = [s + timedelta(days=d) for s, e in ranges[key] for d in range((e - s).days)]
        assert len(listed) == len(set(listed)) and set(listed) == own
        assert all(a[1] < b[0] for a, b in zip(sorted(ranges[key]), sorted(ranges[key])[1:]))
    ids = [i for r in merged for i in r.request_ids]
    assert sorted(ids) == sorted(i for i, _, _, s, e, _ in rows if s < e)


def test_suspect_days_are_named(spark):
    first, rows = date(2016, 6, 1), []
    usual = {date(2016, 7, 12): 0, date(2016, 7, 13): 100, date(2016, 7, 14): 2}
    for n in range(120):
        day = first + timedelta(days=n)
        rows += [(day, i) for i in range(usual.get(day, 10))]
        if day == date(2016, 7, 15):
            rows += [(day, i) for i in range(5)]
    frame = spark.createDataFrame(rows + [(None, 1)] * 50, "date_time date, user_id long")
    purged = spark.createDataFrame([(date(2016, 7, 20),), (date(2016, 7, 20),), (None,)], "day date")
    found = suspect_days(frame, "date_time", "2016-07-11", "2016-08-01", ["user_id"], purged).collect()
    assert {(r.day.day, r.rows, r.usual_rows, r.finding) for r in found} == {
        (12, 0, 10.0, "missing"), (13, 100, 10.0, "heavy"), (14, 2, 10.0, "light"), (15, 15, 10.0, "doubled"),
        (20, 10, 10.0, "purged")} and len(found) == 5
    nothing = suspect_days(frame.limit(0), "date_time", "2016-07-11", "2016-07-13", ["user_id"], purged.limit(0))
    assert [r.finding for r in nothing.collect()] == ["missing"] * 2


def test_superseded_loads_go(spark):
    day, at = date(2016, 7, 11), datetime(2016, 8, 1)
    rows = [(1, 7, day, at), (2, 7, day, at), (3, 7, day, at - timedelta(days=1)), (4, 7, None, at), (5, 7, None, at),
            (6, 8, day, at), (7, 9, day, at), (8, 9, day, at + timedelta(days=1))]
    frame = spark.createDataFrame(rows, "id long, user_id long, date_time date, created_at timestamp_ntz")
    gone = superseded_rows(frame, "id", ["user_id", "date_time"], ["created_at"])
    assert sorted(r.id for r in gone.collect()) == [1, 3, 7]
    name = new_run_id().replace("-", "_")
    frame.repartitionById(8, F.col("id").cast("int") - 1).write.saveAsTable(name)
    done = drop_superseded_rows(spark, name, "id", ["user_id", "date_time"], ["created_at"])
    assert (done.rows_removed, done.files_replaced) == (3, 3)
    assert sorted(r.id for r in spark.table(name).collect()) == [2, 4, 5, 6, 8]
    assert drop_superseded_rows(spark, name, "id", ["user_id", "date_time"], ["created_at"]).files_replaced == 0
