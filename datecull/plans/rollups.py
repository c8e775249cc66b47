"""Putting days back into a purged rollup: rebuilt from the raw events, or restored from an archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from datecull.functions.bounds import DayRange
from datecull.operators.selection import RangeSelection
from datecull.sinks.tables import staged_swap
from datecull.workspace import new_work_dir


def album_days(plays: DataFrame, start, end) -> DataFrame:
    """Plays and seconds of each user, album and day of ``[start, end)``.

    A play that was logged repeatedly counts once, with its longest duration.
    """
    selection = RangeSelection("date_time", DayRange.of(start, end), "day")
    day = selection.matcher(plays, "day").day_key()
    once = selection.matched(plays).groupBy("user_id", "album_id", day.alias("date_time"), "play_id").agg(
        F.max(F.coalesce("secs", F.lit(0))).alias("secs"))
    return once.groupBy("user_id", "album_id", "date_time").agg(
        F.count("play_id").cast("int").alias("play_cnt"), F.sum("secs").cast("long").alias("play_secs"))


def rebuild_album_days(spark: SparkSession, table: str, plays: DataFrame, start, end) -> None:
    """Replace the rows of ``[start, end)`` in the managed, unpartitioned ``table`` by those of :func:`album_days`.

    The rebuilt rows are stored before the table changes, so a failed rebuild leaves it as
    it was.  Columns that the events can't fill are null in them.
    """
    path = new_work_dir(spark, "rebuilt")
    album_days(plays, start, end).write.parquet(path)
    staged_swap(spark, table, RangeSelection("date_time", DayRange.of(start, end)), added=spark.read.parquet(path))


def restore_days(spark: SparkSession, archive: DataFrame, table: str, key_col: str, date_col: str, start, end) -> None:
    """Append the archived rows of ``[start, end)`` whose key ``table`` doesn't hold.

    Rows reloaded since the purge stay as they are, and restoring again adds nothing.
    Null keys equal each other.
    """
    there = spark.table(table).select(F.col(key_col).alias("__held_key"))
    wanted = RangeSelection(date_col, DayRange.of(start, end), "day").matched(archive)
    missing = wanted.join(there, F.col(key_col).eqNullSafe(F.col("__held_key")), "left_anti")
    missing.select(*spark.table(table).columns).write.insertInto(table)
