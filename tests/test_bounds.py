from datetime import date, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st

from datecull.functions.bounds import DEFAULT_RANGE, DayRange, check_match, parse_day


@pytest.mark.parametrize("bad", ["junk", "yesterday", "2017-02-30", "11/07/2016", "", None, "2016-7-11",
                                 "2016-07-11 ", " 2016-07-11", "２０１６-０７-１１", "0000-00-00", 20160711])
def test_bad_bounds_raise(bad):
    with pytest.raises(ValueError):
        parse_day(bad)


def test_timestamps_are_not_days():
    from datetime import datetime
    with pytest.raises(ValueError):
        parse_day(datetime(2016, 7, 11))


def test_good_bounds():
    assert parse_day("2016-02-29") == date(2016, 2, 29)
    assert parse_day(date(2017, 5, 1)) == date(2017, 5, 1)


def test_default_range_has_294_days():
    assert DEFAULT_RANGE.n_days == 294
    assert DEFAULT_RANGE.days()[-1] == date(2017, 4, 30)


def test_empty_and_reversed_ranges():
    assert DayRange.of("2017-05-01", "2017-05-01").n_days == 0
    assert DayRange.of("2017-05-02", "2017-05-01").is_empty
    assert DayRange.of("2017-05-02", "2017-05-01").days() == []


def test_leap_day_range():
    assert DayRange.of("2016-02-28", "2016-03-01").days() == [date(2016, 2, 28), date(2016, 2, 29)]


def test_month_chunks_of_default_range():
    chunks = DEFAULT_RANGE.month_chunks()
    assert len(chunks) == 10
    assert (chunks[0].start, chunks[0].end) == (date(2016, 7, 11), date(2016, 8, 1))
    assert (chunks[-1].start, chunks[-1].end) == (date(2017, 4, 1), date(2017, 5, 1))
    assert sum(c.n_days for c in chunks) == 294
    assert all(a.end == b.start for a, b in zip(chunks, chunks[1:]))


def test_match_modes():
    assert check_match("day") == "day"
    with pytest.raises(ValueError):
        check_match("DAY")


@given(a=st.dates(min_value=date(1999, 1, 1), max_value=date(2030, 1, 1)), n=st.integers(min_value=-5, max_value=800))
def test_chunks_cover_the_range(a, n):
    rng = DayRange(a, a + timedelta(days=n))
    for chunks, same_period in (
        (rng.month_chunks(), lambda d, e: (d.year, d.month) == (e.year, e.month)),
        (rng.week_chunks(), lambda d, e: d.isocalendar()[:2] == e.isocalendar()[:2]),
    ):
        assert sum(c.n_days for c in chunks) == rng.n_days
        assert all(not c.is_empty for c in chunks)
        assert all(x.end == y.start for x, y in zip(chunks, chunks[1:]))
        if chunks:
            assert chunks[0].start == rng.start and chunks[-1].end == rng.end
        assert all(same_period(c.start, c.end - timedelta(days=1)) for c in chunks)
