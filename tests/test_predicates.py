"""Edge cases of the typed day match, on small frames built here."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from datecull.functions.dates import DayMatcher, column_kind, iso_day
from datecull.operators.purge import delete_day, match_day, match_range, purge_range

START, END = "2016-07-11", "2017-05-01"


def ids(df):
    return sorted(r["id"] for r in df.collect())


@pytest.fixture(scope="module")
def dates(spark):
    rows = [(1, date(2016, 7, 10)), (2, date(2016, 7, 11)), (3, date(2016, 7, 11)), (4, date(2016, 12, 31)),
            (5, date(2017, 1, 1)), (6, date(2017, 4, 30)), (7, date(2017, 5, 1)), (8, None),
            (9, date(2017, 5, 2)), (9, date(2017, 5, 2))]
    return spark.createDataFrame(rows, "id int, date_time date")


@pytest.fixture(scope="module")
def stamps(spark):
    rows = [(1, datetime(2016, 7, 10, 23, 59, 59, 999999)), (2, datetime(2016, 7, 11)),
            (3, datetime(2016, 7, 11, 0, 0, 0, 1)), (4, datetime(2016, 10, 16)),
            (5, datetime(2017, 4, 30, 23, 59, 59, 999999)), (6, datetime(2017, 5, 1)), (7, None)]
    return spark.createDataFrame(rows, "id int, date_time timestamp_ntz")


@pytest.fixture(scope="module")
def texts(spark):
    # Deliberately malformed date texts, made up for the test.
    rows = [(1, "2016-07-11"), (2, "2016-7-12"), (3, "2016-07-11 10:00:00"), (4, "2016-08-xx"),
            (5, "2017-02-30"), (6, ""), (7, None), (8, "2017-05-01"), (9, "2016-07-11 "),
            (10, " 2016-07-11"), (11, "2016/07/11"), (12, "20160711"), (13, "２０１６-０７-１１"),
            (14, "​2016-07-11"), (15, "0000-00-00"), (16, "NULL"), (17, "2016-12-31"),
            (18, "2016-07-11\n")]
    return spark.createDataFrame(rows, "id int, date_time string")


def test_dates(dates):
    assert ids(purge_range(dates, "date_time", START, END)) == [1, 7, 8, 9, 9]
    assert ids(match_range(dates, "date_time", START, END)) == [2, 3, 4, 5, 6]


def test_timestamps_exact(stamps):
    assert ids(purge_range(stamps, "date_time", START, END, "exact")) == [1, 3, 5, 6, 7]


def test_timestamps_whole_day(stamps):
    assert ids(purge_range(stamps, "date_time", START, END, "day")) == [1, 6, 7]


def test_timestamps_ignore_session_zone(spark, stamps):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        assert ids(purge_range(stamps, "date_time", START, END, "exact")) == [1, 3, 5, 6, 7]
        assert ids(purge_range(stamps, "date_time", START, END, "day")) == [1, 6, 7]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_text_matches_only_strict_iso(texts):
    assert ids(match_range(texts, "date_time", START, END)) == [1, 17]
    kept = ids(purge_range(texts, "date_time", START, END))
    assert kept == [i for i in range(2, 19) if i != 17]


def test_iso_day_parses_only_real_days(spark, texts):
    got = {r["id"]: r["d"] for r in texts.select("id", iso_day(texts.date_time).alias("d")).collect()}
    assert got[1] == date(2016, 7, 11) and got[17] == date(2016, 12, 31)
    assert all(v is None for k, v in got.items() if k not in (1, 8, 17))


def test_instants_take_days_in_given_zone(spark):
    spark_rows = [(1, datetime(2016, 7, 10, 15, 59, 59)), (2, datetime(2016, 7, 10, 16, 0, 0)),
                  (3, datetime(2017, 4, 30, 15, 59, 59)), (4, datetime(2017, 4, 30, 16, 0, 0)), (5, None)]
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    try:
        df = spark.createDataFrame(spark_rows, "id int, t timestamp")
        assert ids(purge_range(df, "t", START, END, "day", "Asia/Shanghai")) == [1, 4, 5]
        assert ids(purge_range(df, "t", START, END, "day", "UTC")) == [1, 2, 5]
        exact = spark.createDataFrame([(1, datetime(2016, 7, 10, 16, 0)), (2, datetime(2016, 7, 11, 0, 0))],
                                      "id int, t timestamp")
        assert ids(match_range(exact, "t", START, END, "exact", "Asia/Shanghai")) == [1]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_single_day(dates):
    assert ids(match_day(dates, "date_time", "2016-07-11")) == [2, 3]
    assert ids(delete_day(dates, "date_time", "2016-07-11")) == [1, 4, 5, 6, 7, 8, 9, 9]
    assert ids(delete_day(dates, "date_time", "2015-01-01")) == ids(dates)


def test_unsupported_and_missing_columns(spark):
    df = spark.createDataFrame([(1, 20160711)], "id int, date_time int")
    with pytest.raises(TypeError):
        column_kind(df, "date_time")
    with pytest.raises(TypeError):
        purge_range(df, "date_time", START, END)
    with pytest.raises(ValueError):
        purge_range(df, "no_such_column", START, END)


def test_invalid_bounds_fail_before_reading(dates):
    for bad in ("junk", "yesterday", "2017-02-30"):
        with pytest.raises(ValueError):
            purge_range(dates, "date_time", bad, END)


def test_other_columns_pass_through(spark):
    schema = ("id int, date_time date, amount decimal(12,3), tags array<string>, "
              "props map<string,int>, info struct<a:string,b:double>")
    rows = [(1, date(2016, 1, 1), Decimal("1.500"), ["x", "ｙ"], {"k": 1}, ("a", 2.5)),
            (2, date(2016, 8, 1), Decimal("2.000"), [], {}, None),
            (3, None, None, None, None, ("b", None))]
    df = spark.createDataFrame(rows, schema)
    out = purge_range(df, "date_time", START, END)
    assert out.schema == df.schema
    assert sorted(out.collect()) == sorted(r for r in df.collect() if r["id"] != 2)


def test_every_row_matches_gives_empty_with_schema(spark):
    df = spark.createDataFrame([(1, date(2016, 8, 1))], "id int, date_time date")
    out = purge_range(df, "date_time", START, END)
    assert out.count() == 0 and out.schema == df.schema


def test_empty_range_keeps_everything(dates):
    assert ids(purge_range(dates, "date_time", END, START)) == ids(dates)
    assert ids(purge_range(dates, "date_time", START, START)) == ids(dates)


def test_day_key_modes(spark, stamps):
    exact = DayMatcher.for_column(stamps, "date_time", "exact")
    whole = DayMatcher.for_column(stamps, "date_time", "day")
    got = {r["id"]: (r["e"], r["w"]) for r in stamps.select(
        "id", exact.day_key().alias("e"), whole.day_key().alias("w")).collect()}
    assert got[2] == (date(2016, 7, 11), date(2016, 7, 11))
    assert got[3] == (None, date(2016, 7, 11))
    assert got[7] == (None, None)


def test_day_series_is_empty_for_reversed_ranges(spark):
    from datecull.operators.purge import day_series
    assert day_series(spark, "2017-05-01", "2016-07-11").count() == 0
    assert day_series(spark, "2016-07-11", "2016-07-11").count() == 0
    assert [r["day"] for r in day_series(spark, "2016-02-28", "2016-03-01").collect()] == [
        date(2016, 2, 28), date(2016, 2, 29)]


def test_day_scalars_ignore_the_session_zone(spark):
    from datecull.functions.dates import day_scalars
    days = spark.createDataFrame([(date(2016, 7, 11),), (date(1969, 12, 31),)], "day date")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("UTC", "America/Sao_Paulo", "Asia/Shanghai"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(sorted(tuple(r) for r in day_scalars(days, "2017-01-01").collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert results[0] == results[1] == results[2]
    got = {r[0]: r for r in results[0]}
    assert got[date(2016, 7, 11)][1:] == (1468195200, True, date(2016, 7, 12), "2016-07-11", "date_time = '2016-07-11'")
    assert got[date(1969, 12, 31)][1] == -86400
