"""Typed day predicates: which rows a purge of a day or a range removes.

A purge compares a date column with calendar days.  What "equal to day ``d``"
means depends on the column's type:

=================  ==========================================================
column type        rows that belong to day ``d``
=================  ==========================================================
date               the value ``d``
timestamp_ntz      ``exact``: exactly ``d 00:00:00``; ``day``: any time on ``d``
timestamp          as above, with days taken in a time zone (the session's
                   unless one is given)
string             the 10-character text ``YYYY-MM-DD`` of ``d``, nothing else
=================  ==========================================================

NULL never belongs to a day.  Every helper here returns a Spark ``Column``;
all work stays inside the JVM (no Python UDFs), and the range part of each
predicate is written so that Parquet can push it down.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import datetime, time, timedelta, timezone, tzinfo
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from datecull.functions.bounds import DayRange, check_match, parse_day

DATE = "date"
TIMESTAMP_NTZ = "timestamp_ntz"
TIMESTAMP = "timestamp"
STRING = "string"

_MICROS_PER_DAY = 86_400_000_000
_OFFSET = re.compile(r"(?:UTC|GMT)?([+-])(\d{1,2})(?::?(\d{2}))?")


def zone_of(name: str) -> tzinfo:
    """A region zone (``Asia/Shanghai``) or a fixed offset (``+08:00``, ``UTC+8``) as accepted by Spark."""
    try:
        return ZoneInfo(name)
    except (ZoneInfoNotFoundError, ValueError):
        pass
    m = _OFFSET.fullmatch(name.strip())
    if not m:
        raise ValueError(f"unknown time zone {name!r}")
    sign = 1 if m.group(1) == "+" else -1
    return timezone(sign * timedelta(hours=int(m.group(2)), minutes=int(m.group(3) or 0)))
_ISO_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def column_kind(df: DataFrame, date_col: str) -> str:
    """Return the kind of ``date_col``; ``ValueError`` if missing, ``TypeError`` if unsupported.

    Only the schema is consulted, so this fails before any data is read.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    if date_col not in fields:
        raise ValueError(f"date column {date_col!r} not found; columns are {sorted(fields)}")
    dtype = fields[date_col]
    if isinstance(dtype, T.DateType):
        return DATE
    if isinstance(dtype, T.TimestampNTZType):
        return TIMESTAMP_NTZ
    if isinstance(dtype, T.TimestampType):
        return TIMESTAMP
    if isinstance(dtype, T.StringType):
        return STRING
    raise TypeError(
        f"date column {date_col!r} has type {dtype.simpleString()}; "
        "expected date, timestamp, timestamp_ntz or string"
    )


def iso_text_shape(c: Column) -> Column:
    """True when text is exactly four ASCII digits, '-', two digits, '-', two digits."""
    return (F.length(c) == 10) & c.rlike(_ISO_SHAPE)


def iso_day(c: Column) -> Column:
    """The date named by text in strict ``YYYY-MM-DD`` form, else NULL.

    No trimming or folding: spaces, times of day, other separators, unpadded
    parts, non-ASCII digits and impossible dates all give NULL.
    """
    parsed = F.try_to_date(c, "yyyy-MM-dd")
    round_trip = F.date_format(parsed, "yyyy-MM-dd") == c
    return F.when(iso_text_shape(c) & round_trip, parsed)


# Full-width forms of the ASCII characters that a date can hold, and their plain forms.
_FULL_WIDTH, _PLAIN = "０１２３４５６７８９－／：\u3000", "0123456789-/: "

_TRIM = r"(?U)^[\s\p{Cf}]+|[\s\p{Cf}]+$"
_TIME_OF_DAY = r"( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"
_SPELLED_DAY = (
    rf"^([0-9]{{4}})(?:-([0-9]{{1,2}})-([0-9]{{1,2}})|/([0-9]{{1,2}})/([0-9]{{1,2}})|([0-9]{{2}})([0-9]{{2}})){_TIME_OF_DAY}\z")


def spelled_day(c: Column) -> Column:
    """The date named by text in any usual spelling, else NULL.

    Takes ``Y-M-D``, ``Y/M/D`` (month and day of one or two digits) and ``YYYYMMDD``, each
    with or without a time of day, which is ignored.  Full-width characters count as their
    ASCII forms; white space and invisible format characters at either end are ignored.
    Dates that aren't in the calendar give NULL.  Strict ISO text keeps its :func:`iso_day`.
    """
    plain = F.regexp_replace(F.translate(c, _FULL_WIDTH, _PLAIN), _TRIM, "")
    year, *parts = (F.regexp_extract(plain, _SPELLED_DAY, i) for i in range(1, 8))
    # Only one of the three spellings fills its month and day.
    month, day = F.concat(*parts[0::2]), F.concat(*parts[1::2])
    return iso_day(F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0")))


def day_text(day: Column) -> Column:
    """A date formatted as ``YYYY-MM-DD``."""
    return F.date_format(day, "yyyy-MM-dd")


def epoch_seconds(day: Column) -> Column:
    """Seconds from 1970-01-01 UTC to the start of ``day`` (independent of the session zone)."""
    return F.unix_date(day).cast("long") * F.lit(86_400)


def next_day(day: Column) -> Column:
    """The following calendar day."""
    return F.date_add(day, 1)


def predicate_text(date_col: str, day: Column, match: str = "exact") -> Column:
    """The delete predicate recorded in the audit trail for ``day``.

    ``date_time = 'D'`` for an exact match, ``CAST(date_time AS DATE) = 'D'``
    for a whole-day match.
    """
    check_match(match)
    template = "%s = '%s'" if match == "exact" else "CAST(%s AS DATE) = '%s'"
    return F.format_string(template, F.lit(date_col), day_text(day))


def day_scalars(days: DataFrame, cutoff, date_col: str = "date_time", day_col: str = "day") -> DataFrame:
    """The per-day values a purge works with, for a frame of days.

    ``epoch_s`` (start of the day in seconds since 1970-01-01 UTC),
    ``before_cutoff`` (strictly before ``cutoff``), ``next_day``, ``day_text``
    (``YYYY-MM-DD``) and ``predicate`` (the exact delete predicate on
    ``date_col``).
    """
    d = F.col(day_col)
    return days.select(
        d.alias("day"),
        epoch_seconds(d).alias("epoch_s"),
        (d < F.lit(parse_day(cutoff, "cutoff"))).alias("before_cutoff"),
        next_day(d).alias("next_day"),
        day_text(d).alias("day_text"),
        predicate_text(date_col, d, "exact").alias("predicate"),
    )


@dataclass(frozen=True)
class DayMatcher:
    """Builds the day key and range predicates for one date column.

    ``match`` is ``'exact'`` (the value equals the day: midnight for
    timestamps) or ``'day'`` (any time on the day).  Dates and text are
    matched by equality either way.  ``time_zone`` only applies to
    ``timestamp`` (instant) columns.
    """

    date_col: str
    kind: str
    match: str = "exact"
    time_zone: str = "UTC"

    @classmethod
    def for_column(
        cls, df: DataFrame, date_col: str, match: str = "exact", time_zone: str | None = None
    ) -> DayMatcher:
        kind = column_kind(df, date_col)
        check_match(match)
        if time_zone is None:
            time_zone = df.sparkSession.conf.get("spark.sql.session.timeZone") or "UTC"
        if kind == TIMESTAMP:
            zone_of(time_zone)
        return cls(date_col, kind, match, time_zone)

    @property
    def col(self) -> Column:
        return F.col(self.date_col)

    def _local_micros(self) -> Column:
        # Wall-clock microseconds of the instant in ``time_zone``, counted as if UTC.
        return F.unix_micros(F.from_utc_timestamp(self.col, self.time_zone))

    def _is_midnight(self) -> Column:
        c = self.col
        if self.kind == TIMESTAMP_NTZ:
            return c == c.cast("date").cast("timestamp_ntz")
        return F.pmod(self._local_micros(), F.lit(_MICROS_PER_DAY)) == 0

    def _calendar_day(self) -> Column:
        c = self.col
        if self.kind == DATE:
            return c
        if self.kind == TIMESTAMP_NTZ:
            return c.cast("date")
        if self.kind == TIMESTAMP:
            m = self._local_micros()
            whole_days = (m - F.pmod(m, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)
            return F.date_from_unix_date(whole_days.cast("int"))
        return iso_day(c)

    def day_key(self) -> Column:
        """The day a value belongs to under this match mode, or NULL if none."""
        day = self._calendar_day()
        if self.kind in (TIMESTAMP_NTZ, TIMESTAMP) and self.match == "exact":
            return F.when(self._is_midnight(), day)
        return day

    def exact_key(self) -> Column:
        """The day a value equals exactly (midnight for timestamps), or NULL."""
        return DayMatcher(self.date_col, self.kind, "exact", self.time_zone).day_key()

    def _instant(self, d) -> datetime:
        local = datetime.combine(d, time(0), tzinfo=zone_of(self.time_zone))
        return local.astimezone(timezone.utc)

    def _micros_literal(self, moment: datetime) -> Column:
        epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
        micros = (moment - epoch) // timedelta(microseconds=1)
        return F.timestamp_micros(F.lit(micros))

    def range_hit(self, rng: DayRange) -> Column:
        """True for rows a purge of ``rng`` removes; NULL only where the column is NULL.

        The first conjuncts are plain comparisons with literals so that the
        scan can skip row groups; the rest pins down the exact semantics.
        """
        c = self.col
        if rng.is_empty:
            return F.when(c.isNotNull(), F.lit(False))
        start, end = rng.start, rng.end
        if self.kind == DATE:
            return (c >= F.lit(start)) & (c < F.lit(end))
        if self.kind == TIMESTAMP_NTZ:
            hit = (c >= F.lit(start).cast("timestamp_ntz")) & (c < F.lit(end).cast("timestamp_ntz"))
            return hit & self._is_midnight() if self.match == "exact" else hit
        if self.kind == TIMESTAMP:
            # Offsets never exceed a day, so this window safely prunes row groups.
            lo = self._micros_literal(self._instant(start) - timedelta(days=1))
            hi = self._micros_literal(self._instant(end) + timedelta(days=1))
            day = self._calendar_day()
            hit = (c >= lo) & (c < hi) & (day >= F.lit(start)) & (day < F.lit(end))
            return hit & self._is_midnight() if self.match == "exact" else hit
        # Text: strict ISO days sort like dates, so the text range prunes too.
        pre = (c >= F.lit(start.isoformat())) & (c < F.lit(end.isoformat()))
        return pre & iso_day(c).isNotNull()

    def day_hit(self, day) -> Column:
        """True for rows that deleting the single ``day`` removes."""
        d = parse_day(day)
        return self.range_hit(DayRange(d, d + timedelta(days=1)))

    def survivors(self, rng: DayRange) -> Column:
        """Rows a purge of ``rng`` keeps: NULL dates and every non-matching value."""
        return self.col.isNull() | ~self.range_hit(rng)
