"""Purge bounds: strict parsing of calendar days and half-open day ranges.

Bounds are validated in Python before any plan is built, so that a bad bound
never reaches a table.  Only a real calendar date written exactly as
``YYYY-MM-DD`` in ASCII digits (or a ``datetime.date``) is accepted: words such
as ``'yesterday'``, other layouts and impossible dates are rejected.
"""

from __future__ import annotations

import calendar
import re
from dataclasses import dataclass
from datetime import date, datetime, timedelta

_ISO_DAY = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", re.ASCII)

MATCH_MODES = ("exact", "day")


def parse_day(value: object, what: str = "day") -> date:
    """Return ``value`` as a ``date``; raise ``ValueError`` unless it is a real ISO day."""
    if isinstance(value, datetime):
        raise ValueError(f"{what} must be a calendar day, not a timestamp: {value!r}")
    if isinstance(value, date):
        return value
    if not isinstance(value, str) or not _ISO_DAY.fullmatch(value):
        raise ValueError(f"{what} is not a day in YYYY-MM-DD form: {value!r}")
    try:
        return date.fromisoformat(value)
    except ValueError as exc:
        raise ValueError(f"{what} is not a real calendar date: {value!r}") from exc


def check_match(match: str) -> str:
    """Validate a match mode: ``'exact'`` (equality with the day) or ``'day'`` (any time on it)."""
    if match not in MATCH_MODES:
        raise ValueError(f"match must be one of {MATCH_MODES}, got {match!r}")
    return match


@dataclass(frozen=True)
class DayRange:
    """The half-open range of days ``[start, end)``; empty when ``start >= end``."""

    start: date
    end: date

    @classmethod
    def of(cls, start: object, end: object) -> DayRange:
        return cls(parse_day(start, "start"), parse_day(end, "end"))

    @property
    def n_days(self) -> int:
        return max(0, (self.end - self.start).days)

    @property
    def is_empty(self) -> bool:
        return self.n_days == 0

    def days(self) -> list[date]:
        """The days of the range, in order (for metadata work such as partition specs)."""
        return [self.start + timedelta(days=i) for i in range(self.n_days)]

    def month_chunks(self) -> list[DayRange]:
        """Cut the range at month starts into consecutive sub-ranges."""
        chunks = []
        cursor = self.start
        while cursor < self.end:
            last = calendar.monthrange(cursor.year, cursor.month)[1]
            month_end = date(cursor.year, cursor.month, last) + timedelta(days=1)
            chunk_end = min(month_end, self.end)
            chunks.append(DayRange(cursor, chunk_end))
            cursor = chunk_end
        return chunks

    def week_chunks(self) -> list[DayRange]:
        """Cut the range at Mondays (ISO week starts) into consecutive sub-ranges."""
        chunks = []
        cursor = self.start
        while cursor < self.end:
            next_monday = cursor + timedelta(days=7 - cursor.weekday())
            chunk_end = min(next_monday, self.end)
            chunks.append(DayRange(cursor, chunk_end))
            cursor = chunk_end
        return chunks

    def __str__(self) -> str:
        return f"[{self.start.isoformat()}, {self.end.isoformat()})"


# The default retention window of the play tables: from 2016-07-11 (inclusive)
# up to 2017-05-01 (exclusive), 294 days.
DEFAULT_RANGE = DayRange(date(2016, 7, 11), date(2017, 5, 1))
