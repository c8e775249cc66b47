"""Set-based purges: the rows a purge removes and the rows it keeps.

A purge over many days is one filter over one scan, never one job per day.
All operators return lazy DataFrames with every input column unchanged;
duplicates are neither added nor removed.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from datecull.functions.bounds import DayRange
from datecull.functions.dates import DayMatcher
from datecull.operators.joins import broadcast_if_small

_DAY = "__datecull_day"


def day_series(spark: SparkSession, start: date | str, end: date | str) -> DataFrame:
    """One row per day of ``[start, end)`` in column ``day``; empty when ``start >= end``."""
    rng = DayRange.of(start, end)
    return range_days(spark, rng)


def range_days(spark: SparkSession, rng: DayRange) -> DataFrame:
    """The days of ``rng`` as a DataFrame ``day: date``."""
    n = rng.n_days
    slices = max(1, min(64, n // 100_000 + 1))
    return spark.range(0, n, 1, slices).select(
        F.date_add(F.lit(rng.start), F.col("id").cast("int")).alias("day")
    )


def match_day(df: DataFrame, date_col: str, day, match: str = "exact", time_zone: str | None = None) -> DataFrame:
    """The rows deleting the single ``day`` would remove."""
    m = DayMatcher.for_column(df, date_col, match, time_zone)
    return df.where(m.day_hit(day))


def delete_day(df: DataFrame, date_col: str, day, match: str = "exact", time_zone: str | None = None) -> DataFrame:
    """The rows left after deleting ``day``: NULL dates and every other value are kept."""
    m = DayMatcher.for_column(df, date_col, match, time_zone)
    return df.where(m.col.isNull() | ~m.day_hit(day))


def match_range(
    df: DataFrame, date_col: str, start, end, match: str = "exact", time_zone: str | None = None
) -> DataFrame:
    """The rows a purge of ``[start, end)`` removes; NULL dates never appear."""
    rng = DayRange.of(start, end)
    m = DayMatcher.for_column(df, date_col, match, time_zone)
    return df.where(m.range_hit(rng))


def purge_range(
    df: DataFrame, date_col: str, start, end, match: str = "exact", time_zone: str | None = None
) -> DataFrame:
    """The rows left after deleting every day of ``[start, end)``.

    Kept: NULL dates, rows before ``start`` (a purge never reaches them), rows
    on or after ``end`` and, for ``exact`` timestamps, rows not at midnight.
    This is one narrow filter: no shuffle, and the range part is pushed to
    the Parquet scan.
    """
    rng = DayRange.of(start, end)
    m = DayMatcher.for_column(df, date_col, match, time_zone)
    return df.where(m.survivors(rng))


def delete_days(
    df: DataFrame,
    date_col: str,
    days: DataFrame,
    match: str = "exact",
    time_zone: str | None = None,
    day_col: str = "day",
) -> DataFrame:
    """Remove the rows of every day listed in ``days`` (a DataFrame of dates).

    The day set is de-duplicated and, when it is within the broadcast limit
    (it holds at most one row per calendar day), joined as a broadcast anti
    join so the large side is never shuffled.  NULL dates are kept.
    """
    m = DayMatcher.for_column(df, date_col, match, time_zone)
    day_set = days.select(F.col(day_col).cast("date").alias(_DAY)).where(F.col(_DAY).isNotNull()).distinct()
    day_set = broadcast_if_small(day_set)
    return df.join(day_set, m.day_key() == day_set[_DAY], "left_anti")
