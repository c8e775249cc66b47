"""Running a batch of purge requests: validate, count, purge each table once, audit.

Requests are a small control table.  Each valid request is expanded into its
days (``[start_date, end_date)``, one row per day, generated by Spark); the
tables are counted once per day they are asked about, and each request's
count is summed from those day counts, so it reflects the tables as given,
before any request ran.  Then every named table is rewritten once without the
rows any valid request matched, whatever order the requests came in.
"""

from __future__ import annotations

import threading
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from datecull.functions.dates import DayMatcher, predicate_text
from datecull.functions.bounds import DayRange
from datecull.operators.joins import broadcast_if_bounded, day_set_stats
from datecull.operators.requests import PLAY_TABLES, validate_requests
from datecull.operators.selection import DaySetSelection
from datecull.sinks.audit import AuditTrail
from datecull.sinks.tables import replace_table
from datecull.workspace import new_run_id, new_work_dir


def request_days(validated: DataFrame) -> DataFrame:
    """``(request_id, target_table, mode, day)`` for every day of every valid request."""
    valid = validated.where(F.col("valid") & (F.col("n_days") > 0))
    return valid.select(
        "request_id",
        "target_table",
        "mode",
        F.explode(F.sequence(F.lit(0), F.col("n_days") - 1)).alias("__offset"),
        "start_date",
    ).select("request_id", "target_table", "mode", F.date_add("start_date", F.col("__offset")).alias("day"))


def day_counts(table: DataFrame, date_col: str, days: DataFrame, time_zone: str | None = None) -> DataFrame:
    """``(day, day_rows, exact_rows)`` for the requested days of one table.

    ``day_rows`` counts values on the day (any time), ``exact_rows`` values
    equal to it (midnight for timestamps); for dates and text they agree.
    Only rows between the first and last requested day are read (a range
    filter the scan applies), then semi-joined to the small set of days.
    """
    m = DayMatcher.for_column(table, date_col, "day", time_zone)
    wanted = days.select(F.col("day").alias("__want")).distinct()
    n_days, first, last = day_set_stats(wanted, "__want")
    wanted = broadcast_if_bounded(wanted, n_days)
    if first is None:
        table = table.where(F.lit(False))
    else:
        table = table.where(m.range_hit(DayRange(first, last + timedelta(days=1))))
    keyed = table.select(m.day_key().alias("__day"), m.exact_key().isNotNull().alias("__exact"))
    return (
        keyed.join(wanted, keyed["__day"] == wanted["__want"], "left_semi")
        .groupBy(F.col("__day").alias("day"))
        .agg(F.count(F.lit(1)).alias("day_rows"), F.count_if("__exact").alias("exact_rows"))
    )


def run_requests(
    spark: SparkSession,
    requests: DataFrame,
    tables: Mapping[str, str],
    audit_path: str,
    date_cols: Mapping[str, str] = PLAY_TABLES,
    time_zone: str | None = None,
    max_parallel_tables: int = 4,
) -> DataFrame:
    """Validate and run every purge request; return ``(request_id, ran, reason, rows_matched)``.

    ``tables`` maps each request table name to the managed table to purge.
    Each valid request is an audited run (``started`` rows per day with its
    own count, stored before any table changes, then ``deleted`` and
    ``finished``).  Tables no valid request names are not touched.  Up to
    ``max_parallel_tables`` tables are rewritten at the same time.  Each
    table's ``deleted`` and ``finished`` rows are written as soon as it is done.
    If a rewrite fails, its requests get ``failed`` rows, the other tables are
    still purged, and the error is raised.

    The checked requests are stored once and every step reads that copy, so a
    request submitted meanwhile waits for the next batch.
    """
    checked = new_work_dir(spark, "requests")
    validate_requests(requests, date_cols).write.parquet(checked)
    validated = spark.read.parquet(checked)
    stage = validated.where(F.col("valid"))
    batch = new_run_id()
    run_of = F.concat(F.lit(batch + "-"), F.col("request_id").cast("string"))
    days = request_days(stage)
    trail = AuditTrail(spark, audit_path)

    targets = [r["target_table"] for r in stage.where(F.col("n_days") > 0).select("target_table").distinct().collect()]
    planned = []
    for name in targets:
        frame = spark.table(tables[name])
        col_name = date_cols[name]
        wanted = days.where(F.col("target_table") == name)
        counts = day_counts(frame, col_name, wanted, time_zone)
        per_day = wanted.join(counts, "day", "left").select(
            run_of.alias("run_id"),
            F.lit(name).alias("table_name"),
            "day",
            F.when(F.col("mode") == "day", predicate_text(col_name, F.col("day"), "day"))
            .otherwise(predicate_text(col_name, F.col("day"), "exact"))
            .alias("predicate"),
            F.coalesce(
                F.when(F.col("mode") == "day", F.col("day_rows")).otherwise(F.col("exact_rows")), F.lit(0)
            ).cast("long").alias("rows_matched"),
            F.lit("started").alias("status"),
            F.current_timestamp().alias("logged_at"),
        )
        planned.append(per_day)
    if planned:
        started_rows = planned[0]
        for more in planned[1:]:
            started_rows = started_rows.unionByName(more)
        trail.append(started_rows)

    started = trail.read().where(F.col("run_id").startswith(batch + "-") & (F.col("status") == "started"))

    appending = threading.Lock()  # appends to one folder must not overlap

    def log(rows: DataFrame, status: str) -> DataFrame:
        return rows.select(
            "run_id", "table_name", F.lit(None).cast("date").alias("day"), F.lit(None).cast("string").alias("predicate"),
            F.col("rows_matched").cast("long").alias("rows_matched"), F.lit(status).alias("status"),
            F.current_timestamp().alias("logged_at"))

    runs = stage.select(run_of.alias("run_id"), F.col("target_table").alias("table_name"), "n_days")

    def purge_table(name: str) -> None:
        wanted = days.where(F.col("target_table") == name).select(
            "day", (F.col("mode") == "day").alias("whole_day")
        )
        selection = DaySetSelection(date_cols[name], wanted, "exact", time_zone)
        own = runs.where((F.col("table_name") == name) & (F.col("n_days") > 0))
        try:
            replace_table(spark, tables[name], selection)
        except Exception:
            with appending:
                trail.append(log(own.withColumn("rows_matched", F.lit(None)), "failed"))
            raise
        done = started.where(F.col("table_name") == name)
        deleted = done.withColumn("status", F.lit("deleted")).withColumn("logged_at", F.current_timestamp())
        sums = done.groupBy("run_id").agg(F.sum("rows_matched").alias("rows_matched"))
        with appending:
            trail.append(deleted.unionByName(log(own.join(sums, "run_id"), "finished")))

    trail.append(log(runs.where(F.col("n_days") <= 0).withColumn("rows_matched", F.lit(0)), "finished"))
    # Tables are independent: their rewrites run as concurrent Spark jobs.
    if targets:
        with ThreadPoolExecutor(max_workers=min(len(targets), max_parallel_tables)) as pool:
            list(pool.map(purge_table, targets))

    totals = (
        trail.read()
        .where(F.col("run_id").startswith(batch + "-") & (F.col("status") == "finished"))
        .select(F.col("run_id"), F.col("rows_matched"))
    )
    return validated.select(
        "request_id", F.col("valid").alias("ran"), "reason", run_of.alias("run_id")
    ).join(totals, "run_id", "left").select(
        "request_id", "ran", "reason", F.when(F.col("ran"), F.col("rows_matched")).alias("rows_matched")
    )
