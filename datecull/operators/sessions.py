"""Purging events by whole listening sessions, so that no session is cut in two at a bound of the range.

A session is a longest possible chain of one user's events in which each follows the one
before within a given pause.  Only sessions that reach over a bound differ from a plain purge,
so the table itself is never sorted or shuffled: one pass finds, for each user, where the
session that reaches into the range ends and where the one that reaches out of it begins.
Those few users are joined to the table by a filter.

One user may hold any share of the events.  Events are compared within a user's day first,
and only one row for each user and day is carried on.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from datecull.functions.bounds import DayRange
from datecull.functions.dates import TIMESTAMP_NTZ, column_kind
from datecull.operators.joins import broadcast_if_small

PAUSE = timedelta(minutes=30)


def sessions_over_bounds(
    df: DataFrame, user_col: str, time_col: str, rng: DayRange, pause: timedelta = PAUSE
) -> DataFrame:
    """``session_user, stays_before, stays_after`` for users with a session that reaches over a bound of ``rng``.

    Their events in the range before ``stays_before``, or after ``stays_after``, belong to such a session.
    """
    wait = F.make_dt_interval(secs=F.lit(pause.total_seconds()))
    start, end = (F.lit(d).cast("timestamp_ntz") for d in (rng.start, rng.end))
    user, time = F.col("session_user"), F.col("time")
    # Beyond the bounds, only events within the pause can continue a session.
    near = df.select(F.col(user_col).alias("session_user"), F.col(time_col).alias("time")).where(
        (time >= start - wait) & (time < end + wait)).withColumn("day", time.cast("date"))
    inside = (time >= start) & (time < end)
    in_day = Window.partitionBy("session_user", "day").orderBy("time")
    steps = near.withColumn("before", F.lag("time").over(in_day)).withColumn("after", F.lead("time").over(in_day))
    days = steps.groupBy("session_user", "day").agg(
        F.min("time").alias("first"), F.max("time").alias("last"),
        F.min(F.when(inside & (time > F.col("before") + wait), time)).alias("begins"),
        F.max(F.when(inside & (F.col("after") > time + wait), time)).alias("ends"))
    by_day = Window.partitionBy("session_user").orderBy("day")
    earlier, later = F.lag("last").over(by_day), F.lead("first").over(by_day)
    first, last = F.col("first"), F.col("last")
    opens = (first >= start) & (first < end) & (earlier.isNull() | (first > earlier + wait))
    closes = (last >= start) & (last < end) & (later.isNull() | (later > last + wait))
    bounds = days.select(
        "session_user", "day", "first", "last",
        F.when(opens, first).otherwise(F.col("begins")).alias("begins"),
        F.when(closes, last).otherwise(F.col("ends")).alias("ends"))
    users = bounds.groupBy("session_user").agg(
        # Without a session that begins or ends in the range, all events there belong to one that reaches over a bound.
        F.coalesce(F.min("begins"), end).alias("stays_before"), F.coalesce(F.max("ends"), start).alias("stays_after"),
        F.min(F.when(last >= start, F.greatest(first, start))).alias("from"),
        F.max(F.when(first < end, F.least(last, end))).alias("to"))
    return users.where((F.col("from") < F.col("stays_before")) | (F.col("to") > F.col("stays_after"))).drop("from", "to")


def purge_sessions(
    df: DataFrame, user_col: str, time_col: str, start, end, pause: timedelta = PAUSE
) -> DataFrame:
    """The rows left after removing every session that lies in ``[start, end)`` as a whole.

    ``time_col`` is a timestamp without time zone.  Sessions with any event outside the
    range stay whole, as do rows without a time.  A null user is a user like any other.
    All columns and repeated rows are kept as they are.
    """
    if column_kind(df, time_col) != TIMESTAMP_NTZ:
        raise TypeError(f"sessions need a timestamp without time zone, not {df.schema[time_col].dataType.simpleString()}")
    rng = DayRange.of(start, end)
    if rng.is_empty:
        return df
    over = broadcast_if_small(sessions_over_bounds(df, user_col, time_col, rng, pause))
    time = F.col(time_col)
    first, last = (F.lit(d).cast("timestamp_ntz") for d in (rng.start, rng.end))
    in_range = (time >= first) & (time < last)
    # A user has at most one row there, so the join neither adds nor repeats rows.
    joined = df.join(over, df[user_col].eqNullSafe(over["session_user"]) & in_range, "left")
    stays = (time < F.col("stays_before")) | (time > F.col("stays_after"))
    return joined.where(time.isNull() | ~in_range | F.coalesce(stays, F.lit(False))).select(*[df[c] for c in df.columns])
