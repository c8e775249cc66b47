"""Checking purge requests as people and services typed them.

Each request is judged on its own by column expressions only (no Python per
row).  Checks run in a fixed order and the first failure is the reason:

1. ``unknown_table``: not one of the known tables, ignoring letter case only
2. ``unknown_column``: not the table's date column, ignoring case
3. ``bad_start`` / ``bad_end``: not a real day in strict ``YYYY-MM-DD`` form
4. ``bad_match``: a match mode other than ``exact`` or ``day`` (NULL means exact)
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from datecull.functions.dates import iso_day

# Purgeable tables and their date columns.
PLAY_TABLES = {"album_play_day": "date_time", "plays": "date_time", "track_play_day": "date_time"}


def _in(c: Column, values) -> Column:
    return F.coalesce(c.isin(list(values)), F.lit(False))


def validate_requests(requests: DataFrame, tables: Mapping[str, str] = PLAY_TABLES) -> DataFrame:
    """Verdict, first failing reason and normal form of every request.

    Output columns: ``request_id, valid, reason, target_table, start_date,
    end_date, mode, n_days`` where the last five are NULL for invalid requests
    and ``n_days`` is the number of days of ``[start, end)`` (0 when
    ``start >= end``, which is still valid).
    """
    table = F.lower(F.col("table_name"))
    known_table = _in(table, tables.keys())
    expected_col = F.lit(None).cast("string")
    for name, col_name in tables.items():
        expected_col = F.when(table == name, F.lit(col_name)).otherwise(expected_col)
    known_col = F.coalesce(F.lower(F.col("date_col")) == F.lower(expected_col), F.lit(False))
    start = iso_day(F.col("start_day"))
    end = iso_day(F.col("end_day"))
    mode_raw = F.col("match_mode")
    good_mode = mode_raw.isNull() | _in(F.lower(mode_raw), ("exact", "day"))
    reason = (
        F.when(~known_table, "unknown_table")
        .when(~known_col, "unknown_column")
        .when(start.isNull(), "bad_start")
        .when(end.isNull(), "bad_end")
        .when(~good_mode, "bad_match")
    )
    checked = requests.select(
        "request_id", reason.alias("reason"), table.alias("__table"), start.alias("__start"), end.alias("__end"),
        F.coalesce(F.lower(mode_raw), F.lit("exact")).alias("__mode"),
    )
    valid = F.col("reason").isNull()

    def if_valid(c: Column) -> Column:
        return F.when(valid, c)

    return checked.select(
        "request_id",
        valid.alias("valid"),
        "reason",
        if_valid(F.col("__table")).alias("target_table"),
        if_valid(F.col("__start")).alias("start_date"),
        if_valid(F.col("__end")).alias("end_date"),
        if_valid(F.col("__mode")).alias("mode"),
        if_valid(F.greatest(F.datediff("__end", "__start"), F.lit(0))).cast("int").alias("n_days"),
    )


def merge_requests(requests: DataFrame, tables: Mapping[str, str] = PLAY_TABLES) -> DataFrame:
    """The fewest day ranges that cover all valid requests, for each table and match mode.

    A sweep over the ranges in order of their starts: a range that begins after all
    earlier ones have ended opens a new run, any other joins the run before it.  A request
    is one row however many days it covers.  Returns ``target_table, mode, start_date,
    end_date, request_ids``; requests that are invalid or cover no day take no part.
    """
    valid = validate_requests(requests, tables).where("valid AND start_date < end_date")
    by_start = Window.partitionBy("target_table", "mode").orderBy("start_date", "end_date", "request_id")
    reached = F.max("end_date").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    opens = (reached.isNull() | (F.col("start_date") > reached)).cast("int")
    runs = valid.withColumn("opens", opens).withColumn("run", F.sum("opens").over(by_start))
    return runs.groupBy("target_table", "mode", "run").agg(
        F.min("start_date").alias("start_date"), F.max("end_date").alias("end_date"),
        F.sort_array(F.collect_list("request_id")).alias("request_ids")).drop("run")
