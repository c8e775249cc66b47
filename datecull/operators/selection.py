"""Which days a purge removes: a half-open range, or an explicit set of days.

A selection turns a table into the rows it keeps, the rows it removes and a
per-day report, so that every sink and every plan shares one predicate
builder: the report and the deletion can never drift apart.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from datecull.functions.bounds import DayRange, check_match
from datecull.functions.dates import DayMatcher
from datecull.operators.joins import broadcast_if_bounded, day_set_stats
from datecull.operators.purge import range_days

_SEL_DAY = "__sel_day"
_SEL_WHOLE = "__sel_whole"


class DaySelection(ABC):
    """The days a purge removes from one date column, and how values match them."""

    date_col: str
    time_zone: str | None

    def matcher(self, df: DataFrame, match: str = "exact") -> DayMatcher:
        return DayMatcher.for_column(df, self.date_col, match, self.time_zone)

    @abstractmethod
    def survivors(self, df: DataFrame) -> DataFrame:
        """Rows kept: NULL dates and every value not on a selected day."""

    @abstractmethod
    def matched(self, df: DataFrame) -> DataFrame:
        """Rows removed."""

    @abstractmethod
    def days(self, spark: SparkSession) -> DataFrame:
        """The selected days as ``day: date`` (one row per day)."""

    @abstractmethod
    def report(self, df: DataFrame) -> DataFrame:
        """``(day, rows_matched)`` for every selected day, 0 for empty days.

        A day set also gives ``whole_day``, the way each day is matched.
        """

    @abstractmethod
    def count_matched(self, df: DataFrame) -> tuple[int, int]:
        """``(rows, rows matched)`` of ``df``, counted in one pass."""

    @abstractmethod
    def select_days(self, days: DataFrame, day_col: str = "day") -> DataFrame:
        """Keep the rows of a frame of dates whose date is selected (e.g. partition values)."""

    @property
    @abstractmethod
    def match(self) -> str:
        """``exact`` or ``day``; for mixed sets, the mode written in audit predicates."""


@dataclass(frozen=True)
class RangeSelection(DaySelection):
    """Every day of ``[start, end)``; one filter, pushed to the scan."""

    date_col: str
    rng: DayRange
    mode: str = "exact"
    time_zone: str | None = None

    def __post_init__(self):
        check_match(self.mode)

    @property
    def match(self) -> str:
        return self.mode

    def survivors(self, df):
        return df.where(self.matcher(df, self.mode).survivors(self.rng))

    def matched(self, df):
        return df.where(self.matcher(df, self.mode).range_hit(self.rng))

    def hit(self, df) -> Column:
        return self.matcher(df, self.mode).range_hit(self.rng)

    def count_matched(self, df):
        row = df.agg(F.count(F.lit(1)), F.count_if(self.hit(df))).first()
        return int(row[0]), int(row[1])

    def days(self, spark):
        return range_days(spark, self.rng)

    def report(self, df):
        m = self.matcher(df, self.mode)
        counts = (
            df.where(m.range_hit(self.rng))
            .groupBy(m.day_key().alias("day"))
            .agg(F.count(F.lit(1)).alias("rows_matched"))
        )
        days = range_days(df.sparkSession, self.rng)
        joined = days.join(broadcast_if_bounded(counts, self.rng.n_days), "day", "left")
        return joined.select("day", F.coalesce("rows_matched", F.lit(0)).cast("long").alias("rows_matched"))

    def select_days(self, days, day_col="day"):
        c = F.col(day_col)
        return days.where((c >= F.lit(self.rng.start)) & (c < F.lit(self.rng.end)))


class DaySetSelection(DaySelection):
    """An explicit set of days, each matched exactly or as a whole day.

    ``day_frame`` has a date column ``day`` and optionally a boolean
    ``whole_day``; a day listed both ways is matched as a whole day.  The set
    is de-duplicated, counted once, and broadcast when within the limit (it
    holds at most one row per calendar day), so the table is never shuffled.
    """

    def __init__(self, date_col: str, day_frame: DataFrame, match: str = "exact", time_zone: str | None = None):
        check_match(match)
        self.date_col = date_col
        self.time_zone = time_zone
        self._match = match
        whole = F.col("whole_day") if "whole_day" in day_frame.columns else F.lit(match == "day")
        self._days = (
            day_frame.where(F.col("day").isNotNull())
            .groupBy(F.col("day").cast("date").alias(_SEL_DAY))
            .agg(F.coalesce(F.bool_or(whole), F.lit(False)).alias(_SEL_WHOLE))
        )
        self._n_days: int | None = None
        self._span: DayRange | None = None

    @property
    def match(self) -> str:
        return self._match

    def _day_set(self) -> DataFrame:
        if self._n_days is None:
            self._n_days, first, last = day_set_stats(self._days, _SEL_DAY)
            if first is not None:
                self._span = DayRange(first, last + timedelta(days=1))
        return broadcast_if_bounded(self._days, self._n_days)

    def _prune(self, df: DataFrame) -> DataFrame:
        """Keep only rows within the day set's first and last day (pushed to the scan)."""
        self._day_set()
        if self._span is None:
            return df.where(F.lit(False))
        return df.where(self.matcher(df, "day").range_hit(self._span))

    def _condition(self, df: DataFrame, days: DataFrame) -> Column:
        m = self.matcher(df, "day")
        return (m.day_key() == days[_SEL_DAY]) & (days[_SEL_WHOLE] | m.exact_key().isNotNull())

    def survivors(self, df):
        days = self._day_set()
        return df.join(days, self._condition(df, days), "left_anti")

    def matched(self, df):
        days = self._day_set()
        pruned = self._prune(df)
        return pruned.join(days, self._condition(pruned, days), "left_semi")

    def days(self, spark):
        return self._days.select(F.col(_SEL_DAY).alias("day"))

    def is_empty(self) -> bool:
        self._day_set()
        return self._n_days == 0

    def count_matched(self, df):
        days = self._day_set().withColumn("__sel_hit", F.lit(True))
        joined = df.join(days, self._condition(df, days), "left")
        row = joined.agg(F.count(F.lit(1)), F.count_if(F.col("__sel_hit").isNotNull())).first()
        return int(row[0]), int(row[1])

    def report(self, df):
        m = self.matcher(df, "day")
        counts = (
            self.matched(df)
            .groupBy(m.day_key().alias(_SEL_DAY))
            .agg(F.count(F.lit(1)).alias("rows_matched"))
        )
        days = self._day_set()
        n = self._n_days or 0
        joined = days.join(broadcast_if_bounded(counts, n), _SEL_DAY, "left")
        return joined.select(
            F.col(_SEL_DAY).alias("day"),
            F.coalesce("rows_matched", F.lit(0)).cast("long").alias("rows_matched"),
            F.col(_SEL_WHOLE).alias("whole_day"),
        )

    def select_days(self, days, day_col="day"):
        day_set = self._day_set()
        return days.join(day_set, days[day_col] == day_set[_SEL_DAY], "left_semi")
