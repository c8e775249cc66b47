"""Join helpers that broadcast only inputs with a checked size bound."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A day set is at most one row per calendar day; one million rows of a date
# (or a date and a few flags) stays far below executor memory.
BROADCAST_ROW_LIMIT = 1_000_000


def broadcast_if_bounded(df: DataFrame, row_bound: int, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when ``row_bound`` (a proven maximum) is within ``limit``.

    Beyond the limit the frame is returned unmarked and Spark plans a
    shuffle join (with AQE free to re-plan it at run time).
    """
    return F.broadcast(df) if row_bound <= limit else df


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Count a small derived frame and broadcast it only when it is within ``limit`` rows.

    Meant for frames derived from small control tables (audit trails,
    requests), where one extra count is cheap.
    """
    return broadcast_if_bounded(df, df.count(), limit)


def day_set_stats(days: DataFrame, day_col: str) -> tuple[int, date | None, date | None]:
    """Row count and first/last day of a small frame of days, in one aggregate."""
    row = days.agg(F.count(F.lit(1)), F.min(day_col), F.max(day_col)).first()
    return int(row[0]), row[1], row[2]
