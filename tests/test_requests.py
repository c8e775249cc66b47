"""Request validation against a plain Python reading of the same rules."""

import re
from datetime import date

from hypothesis import given, settings
from hypothesis import strategies as st

from datecull.operators.requests import validate_requests

KNOWN = ("album_play_day", "plays", "track_play_day")


def strict_day(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text, re.ASCII):
        return None
    try:
        return date.fromisoformat(text)
    except ValueError:
        return None


def expected(row):
    _, table, col, start, end, mode = row
    if table is None or table.lower() not in KNOWN:
        return "unknown_table", None
    if col is None or col.lower() != "date_time":
        return "unknown_column", None
    s, e = strict_day(start), strict_day(end)
    if s is None:
        return "bad_start", None
    if e is None:
        return "bad_end", None
    if mode is not None and mode.lower() not in ("exact", "day"):
        return "bad_match", None
    return None, (table.lower(), s, e, (mode or "exact").lower(), max(0, (e - s).days))


# Made-up request fields: real names and days mixed with typos, spaces and junk.
names = st.sampled_from(["album_play_day", "PLAYS", "Track_Play_Day", " plays", "album_play_days", "", None])
cols = st.sampled_from(["date_time", "DATE_TIME", "ts", " date_time", None])
days = st.one_of(
    st.dates(min_value=date(2015, 1, 1), max_value=date(2018, 12, 31)).map(lambda d: d.isoformat()),
    st.sampled_from(["junk", "yesterday", "2017-02-30", "11/07/2016", "", "0000-00-00", "2016-7-11",
                     "2016-07-11 ", "２０１６-０７-１１", None]),
)
modes = st.sampled_from([None, "exact", "day", "Day", "EXACT", "fuzzy", " day", ""])


@settings(max_examples=10, deadline=None)
@given(rows=st.lists(st.tuples(names, cols, days, days, modes), min_size=1, max_size=30))
def test_validation_matches_plain_rules(spark, rows):
    rows = [(i, *r) for i, r in enumerate(rows)]
    schema = "request_id bigint, table_name string, date_col string, start_day string, end_day string, match_mode string"
    got = {r["request_id"]: r for r in validate_requests(spark.createDataFrame(rows, schema)).collect()}
    for row in rows:
        reason, normal = expected(row)
        out = got[row[0]]
        assert out["reason"] == reason and out["valid"] == (reason is None)
        if normal is None:
            assert (out["target_table"], out["start_date"], out["mode"], out["n_days"]) == (None, None, None, None)
        else:
            assert (out["target_table"], out["start_date"], out["end_date"], out["mode"], out["n_days"]) == normal
