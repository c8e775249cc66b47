"""Laws of purging, checked on generated frames and on the album rollup."""

import os
from datetime import date, datetime, timedelta, timezone
from zoneinfo import ZoneInfo

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from datecull.operators.purge import day_series, delete_day, delete_days, match_range, purge_range
from datecull.operators.reports import purge_report


def multiset(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def album(spark):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "album_play_day.parquet"))


def test_survivors_plus_matches_is_input(album):
    kept = purge_range(album, "date_time", "2016-07-11", "2017-05-01")
    gone = match_range(album, "date_time", "2016-07-11", "2017-05-01")
    assert kept.count() + gone.count() == album.count()
    assert kept.join(gone, "id").count() == 0


def test_idempotent(album):
    once = purge_range(album, "date_time", "2016-07-11", "2017-05-01")
    twice = purge_range(once, "date_time", "2016-07-11", "2017-05-01")
    assert once.count() == twice.count()
    assert once.exceptAll(twice).count() == 0


def test_consecutive_ranges_compose(album):
    split = purge_range(purge_range(album, "date_time", "2016-07-11", "2016-11-11"),
                        "date_time", "2016-11-11", "2017-05-01")
    whole = purge_range(album, "date_time", "2016-07-11", "2017-05-01")
    assert split.exceptAll(whole).count() == 0 and whole.exceptAll(split).count() == 0


def test_range_equals_day_set_and_day_by_day(spark, album):
    start, end = "2016-11-08", "2016-11-14"
    by_range = purge_range(album, "date_time", start, end)
    by_set = delete_days(album, "date_time", day_series(spark, start, end))
    stepwise = album
    for i in range(6):
        stepwise = delete_day(stepwise, "date_time", date(2016, 11, 8) + timedelta(days=i))
    assert multiset(by_range) == multiset(by_set) == multiset(stepwise)


def test_report_sums_to_removed(album):
    report = purge_report(album, "date_time", "2016-07-11", "2017-05-01")
    assert report.count() == 294
    total = report.groupBy().sum("rows_matched").first()[0]
    assert total == album.count() - purge_range(album, "date_time", "2016-07-11", "2017-05-01").count()


days = st.one_of(st.none(), st.dates(min_value=date(2016, 6, 1), max_value=date(2016, 9, 1)))


@settings(max_examples=15, deadline=None)
@given(values=st.lists(days, max_size=25),
       a=st.dates(min_value=date(2016, 6, 1), max_value=date(2016, 9, 1)),
       n=st.integers(min_value=-3, max_value=60))
def test_matches_brute_force(spark, values, a, n):
    b = a + timedelta(days=n)
    rows = [(i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "id int, date_time date")
    kept = sorted(r["id"] for r in purge_range(df, "date_time", a, b).collect())
    expected = sorted(i for i, v in rows if v is None or not (a <= v < b))
    assert kept == expected
    report = {r["day"]: r["rows_matched"] for r in purge_report(df, "date_time", a, b).collect()}
    assert len(report) == max(0, n)
    for d, count in report.items():
        assert count == sum(1 for _, v in rows if v == d)


def _strict_iso(text):
    import re
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text, re.ASCII):
        return None
    try:
        return date.fromisoformat(text)
    except ValueError:
        return None


texts = st.one_of(
    st.none(),
    st.dates(min_value=date(2016, 6, 1), max_value=date(2016, 9, 1)).map(lambda d: d.isoformat()),
    st.dates(min_value=date(2016, 6, 1), max_value=date(2016, 9, 1)).map(lambda d: f"{d.year}-{d.month}-{d.day}"),
    st.dates(min_value=date(2016, 6, 1), max_value=date(2016, 9, 1)).map(lambda d: d.isoformat() + " "),
    st.from_regex(r"2016-0[6-9]-[0-3][0-9]", fullmatch=True),
    st.text(max_size=12),
)


@settings(max_examples=15, deadline=None)
@given(values=st.lists(texts, max_size=25),
       a=st.dates(min_value=date(2016, 6, 1), max_value=date(2016, 9, 1)),
       n=st.integers(min_value=0, max_value=60))
def test_text_matches_brute_force(spark, values, a, n):
    b = a + timedelta(days=n)
    rows = list(enumerate(values))
    df = spark.createDataFrame(rows, "id int, date_time string")
    kept = sorted(r["id"] for r in purge_range(df, "date_time", a, b).collect())
    expected = sorted(i for i, v in rows if _strict_iso(v) is None or not (a <= _strict_iso(v) < b))
    assert kept == expected


stamps = st.one_of(
    st.none(),
    st.datetimes(min_value=datetime(2016, 6, 1), max_value=datetime(2016, 9, 1)),
    st.dates(min_value=date(2016, 6, 1), max_value=date(2016, 9, 1)).map(
        lambda d: datetime(d.year, d.month, d.day)),
)


@settings(max_examples=15, deadline=None)
@given(values=st.lists(stamps, max_size=25),
       a=st.dates(min_value=date(2016, 6, 1), max_value=date(2016, 9, 1)),
       n=st.integers(min_value=0, max_value=60),
       match=st.sampled_from(["exact", "day"]))
def test_timestamps_match_brute_force(spark, values, a, n, match):
    b = a + timedelta(days=n)
    rows = list(enumerate(values))
    df = spark.createDataFrame(rows, "id int, date_time timestamp_ntz")
    kept = sorted(r["id"] for r in purge_range(df, "date_time", a, b, match).collect())

    def removed(v):
        if v is None or not (a <= v.date() < b):
            return False
        return match == "day" or v == datetime(v.year, v.month, v.day)

    assert kept == sorted(i for i, v in rows if not removed(v))


zones = st.sampled_from(["Asia/Shanghai", "America/Sao_Paulo", "Europe/London", "America/New_York", "UTC"])
instants = st.one_of(
    st.none(),
    st.datetimes(min_value=datetime(2016, 1, 1), max_value=datetime(2017, 12, 31),
                 timezones=st.just(timezone.utc)),
)


@settings(max_examples=20, deadline=None)
@given(values=st.lists(instants, max_size=30), zone=zones,
       a=st.dates(min_value=date(2016, 1, 1), max_value=date(2017, 12, 1)),
       n=st.integers(min_value=0, max_value=120), match=st.sampled_from(["exact", "day"]),
       midnights=st.lists(st.dates(min_value=date(2016, 1, 1), max_value=date(2017, 12, 31)), max_size=5))
def test_instants_match_brute_force(spark, values, zone, a, n, match, midnights):
    tz = ZoneInfo(zone)
    # include local midnights, the values an exact match is about
    values = values + [datetime(d.year, d.month, d.day, tzinfo=tz).astimezone(timezone.utc) for d in midnights]
    b = a + timedelta(days=n)
    rows = list(enumerate(values))
    df = spark.createDataFrame(rows, "id int, t timestamp")
    kept = sorted(r["id"] for r in purge_range(df, "t", a, b, match, zone).collect())

    def removed(v):
        if v is None:
            return False
        local = v.astimezone(tz)
        if not (a <= local.date() < b):
            return False
        return match == "day" or (local.hour, local.minute, local.second, local.microsecond) == (0, 0, 0, 0)

    assert kept == sorted(i for i, v in rows if not removed(v))


@settings(max_examples=15, deadline=None)
@given(values=st.lists(stamps, max_size=25),
       chosen=st.lists(st.tuples(st.dates(min_value=date(2016, 6, 1), max_value=date(2016, 9, 1)), st.booleans()),
                       max_size=8))
def test_day_set_with_mixed_modes_matches_brute_force(spark, values, chosen):
    from datecull.operators.selection import DaySetSelection
    rows = list(enumerate(values))
    df = spark.createDataFrame(rows, "id int, date_time timestamp_ntz")
    days = spark.createDataFrame(chosen, "day date, whole_day boolean")
    selection = DaySetSelection("date_time", days)
    whole = {d for d, w in chosen if w}
    exact = {d for d, w in chosen if not w}

    def removed(v):
        if v is None:
            return False
        return v.date() in whole or (v.date() in exact and v == datetime(v.year, v.month, v.day))

    want_kept = sorted(i for i, v in rows if not removed(v))
    assert sorted(r["id"] for r in selection.survivors(df).collect()) == want_kept
    assert sorted(r["id"] for r in selection.matched(df).collect()) == sorted(i for i, v in rows if removed(v))
    total, hit = selection.count_matched(df)
    assert (total, hit) == (len(rows), len(rows) - len(want_kept))
