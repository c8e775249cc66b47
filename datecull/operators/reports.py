"""Dry runs and profiles: how many rows a purge would touch, per day and per table.

Every report aggregates with Spark's partial (map-side) aggregation, so a hot
day holding a third of the table costs no more than any other: each task
sends at most one partial count per day across the shuffle.  Results are
bounded by the number of days, never by the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from datecull.functions.bounds import DayRange
from datecull.functions.dates import STRING, DayMatcher, iso_text_shape
from datecull.operators.joins import broadcast_if_bounded
from datecull.operators.purge import range_days


def _with_all_days(counts: DataFrame, rng: DayRange, spark, fill: dict[str, int]) -> DataFrame:
    """Left-join per-day results onto every day of ``rng``, filling empty days."""
    days = range_days(spark, rng)
    # At most one row per day of the range: the bound is known before running.
    joined = days.join(broadcast_if_bounded(counts, rng.n_days), "day", "left")
    return joined.select(
        "day", *[F.coalesce(F.col(name), F.lit(value).cast("long")).alias(name) for name, value in fill.items()]
    )


def purge_report(
    df: DataFrame, date_col: str, start, end, match: str = "exact", time_zone: str | None = None
) -> DataFrame:
    """``(day, rows_matched)`` for every day of ``[start, end)``, empty days as 0.

    Reads only the date column; the range filter is pushed to the scan.
    """
    rng = DayRange.of(start, end)
    m = DayMatcher.for_column(df, date_col, match, time_zone)
    counts = df.where(m.range_hit(rng)).groupBy(m.day_key().alias("day")).agg(F.count(F.lit(1)).alias("rows_matched"))
    return _with_all_days(counts, rng, df.sparkSession, {"rows_matched": 0})


def approx_purge_report(
    df: DataFrame, date_col: str, start, end, match: str = "exact", time_zone: str | None = None
) -> DataFrame:
    """``(day, rows_estimated)`` for sizing a purge before the dry run.

    Any estimate that must stay within a few percent on every single day has
    to look at every row of the date column, which is exactly what the
    counting plan does (one column, pruned row groups, partial counts).  So
    the estimate is the exact partial count, returned as a double.
    """
    report = purge_report(df, date_col, start, end, match, time_zone)
    return report.select("day", F.col("rows_matched").cast("double").alias("rows_estimated"))


def exact_vs_day_gap(df: DataFrame, date_col: str, start, end, time_zone: str | None = None) -> DataFrame:
    """Per day of the range: rows an exact purge removes, rows a whole-day purge removes, and the gap."""
    rng = DayRange.of(start, end)
    whole = DayMatcher.for_column(df, date_col, "day", time_zone)
    counts = (
        df.where(whole.range_hit(rng))
        .groupBy(whole.day_key().alias("day"))
        .agg(
            F.count_if(whole.exact_key().isNotNull()).alias("exact_rows"),
            F.count(F.lit(1)).alias("day_rows"),
        )
    )
    out = _with_all_days(counts, rng, df.sparkSession, {"exact_rows": 0, "day_rows": 0})
    return out.withColumn("gap", F.col("day_rows") - F.col("exact_rows"))


def rows_per_day(df: DataFrame, date_col: str, loaded_col: str = "created_at") -> DataFrame:
    """Rows and first/last load time per distinct date value (NULL dates as one row)."""
    return df.groupBy(F.col(date_col).alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(loaded_col).alias("first_loaded"),
        F.max(loaded_col).alias("last_loaded"),
    )


def purge_reconcile(df: DataFrame, date_col: str, start, end, match: str = "exact", time_zone: str | None = None) -> DataFrame:
    """One row reconciling a purge: rows before, removed and after, and why kept rows stay.

    ``before_start`` and ``from_end`` count rows whose day lies before the
    range or at/after its end.  With an exact timestamp match, rows inside the
    range but off midnight are also kept; they are counted in ``rows_after``
    only.  One scan, one single-row aggregate.
    """
    rng = DayRange.of(start, end)
    m = DayMatcher.for_column(df, date_col, match, time_zone)
    day = DayMatcher(m.date_col, m.kind, "day", m.time_zone).day_key()
    hit = m.range_hit(rng)
    return df.agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if(hit).alias("rows_removed"),
        F.count_if(~F.coalesce(hit, F.lit(False))).alias("rows_after"),
        F.count_if(m.col.isNull()).alias("null_dates"),
        F.count_if(day < F.lit(rng.start)).alias("before_start"),
        F.count_if(day >= F.lit(rng.end)).alias("from_end"),
    )


def date_column_profile(
    df: DataFrame, table_name: str, date_col: str, start, end, time_zone: str | None = None
) -> DataFrame:
    """One row describing a table's purge column.

    ``no_day`` counts non-NULL values that name no day (only text can);
    ``min_day``/``max_day``/``distinct_days`` are over values with a day;
    ``in_default_range`` counts rows an exact purge of ``[start, end)`` removes.
    """
    rng = DayRange.of(start, end)
    exact = DayMatcher.for_column(df, date_col, "exact", time_zone)
    day = DayMatcher(exact.date_col, exact.kind, "day", exact.time_zone).day_key()
    c = exact.col
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(c.isNull()).alias("null_values"),
        F.count_if(c.isNotNull() & day.isNull()).alias("no_day"),
        F.min(day).alias("min_day"),
        F.max(day).alias("max_day"),
        F.count_distinct(day).alias("distinct_days"),
        F.count_if(exact.range_hit(rng)).alias("in_default_range"),
    ).select(F.lit(table_name).alias("table_name"), "*")


def text_date_anomalies(df: DataFrame, date_col: str) -> DataFrame:
    """Rows whose date text is not NULL and not a strict ISO calendar date, with a reason.

    ``empty`` for '', ``bad_calendar`` for the right shape naming no real
    date, ``not_iso`` for anything else.  An exact purge never matches them.
    """
    m = DayMatcher.for_column(df, date_col)
    if m.kind != STRING:
        raise TypeError(f"{date_col!r} is not a text column")
    c = m.col
    reason = (
        F.when(c == "", "empty")
        .when(iso_text_shape(c), "bad_calendar")
        .otherwise("not_iso")
    )
    return df.where(c.isNotNull() & m.day_key().isNull()).withColumn("reason", reason)
