"""Reading the purge audit trail: runs, day states, resumption plans and coverage.

The trail is append-only and retried appends repeat rows exactly, so every
reader first collapses exact repeats.  Rows are judged by their status, never
by their position in the table or by ``logged_at`` order.  The trail is a
small control table; these are ordinary grouped aggregations over it.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from datecull.functions.dates import DayMatcher, predicate_text
from datecull.functions.bounds import DayRange
from datecull.operators.joins import broadcast_if_bounded, broadcast_if_small, day_set_stats

STARTED, DELETED, FAILED, FINISHED = "started", "deleted", "failed", "finished"
# Predicate prefix that marks a whole-day deletion in the trail.
WHOLE_DAY_PREFIX = "CAST(date_time AS DATE)"


def distinct_audit(audit: DataFrame) -> DataFrame:
    """The trail with exact repeated rows collapsed."""
    return audit.dropDuplicates()


def _is(status: str):
    return F.col("status") == status


def run_summary(audit: DataFrame) -> DataFrame:
    """One row per run: table, planned and deleted days, rows deleted, outcome, time span.

    ``outcome`` is ``finished`` if the run logged a finished row, else
    ``failed`` if it logged a failure, else ``interrupted``.
    """
    a = distinct_audit(audit)
    started_day = F.when(_is(STARTED), F.col("day"))
    deleted_day = F.when(_is(DELETED), F.col("day"))
    return a.groupBy("run_id").agg(
        F.min("table_name").alias("table_name"),
        F.min(started_day).alias("first_day"),
        F.max(started_day).alias("last_day"),
        F.count_distinct(started_day).alias("planned_days"),
        F.count_distinct(deleted_day).alias("deleted_days"),
        F.coalesce(F.sum(F.when(_is(DELETED), F.col("rows_matched"))), F.lit(0)).cast("long").alias("rows_deleted"),
        F.when(F.bool_or(_is(FINISHED)), "finished")
        .when(F.bool_or(_is(FAILED)), "failed")
        .otherwise("interrupted")
        .alias("outcome"),
        F.min("logged_at").alias("started_at"),
        F.max("logged_at").alias("ended_at"),
    )


def _run_day_flags(audit: DataFrame) -> DataFrame:
    """Per (run, non-NULL day): which statuses were logged and when."""
    a = distinct_audit(audit).where(F.col("day").isNotNull())
    return a.groupBy("run_id", "day").agg(
        F.min("table_name").alias("table_name"),
        F.bool_or(_is(STARTED)).alias("has_started"),
        F.bool_or(_is(DELETED)).alias("has_deleted"),
        F.bool_or(_is(FAILED)).alias("has_failed"),
        F.min_by(F.when(_is(STARTED), F.col("rows_matched")), F.when(_is(STARTED), F.col("logged_at"))).alias(
            "rows_matched"
        ),
        F.min(F.when(_is(STARTED), F.col("logged_at"))).alias("started_at"),
        F.min(F.when(_is(DELETED), F.col("logged_at"))).alias("deleted_at"),
    )


def day_status(audit: DataFrame) -> DataFrame:
    """Final state of every (run, day): deleted, else failed, else started."""
    flags = _run_day_flags(audit)
    status = F.when(F.col("has_deleted"), DELETED).when(F.col("has_failed"), FAILED).otherwise(STARTED)
    return flags.select(
        "run_id", "day", "table_name", status.alias("status"), "rows_matched", "started_at", "deleted_at"
    )


def unfinished_runs(audit: DataFrame) -> DataFrame:
    """Runs without a finished row, with the days left to delete and where to resume.

    A day deleted by another run still counts as remaining for this run.
    """
    a = distinct_audit(audit)
    per_run = a.groupBy("run_id").agg(
        F.min("table_name").alias("table_name"),
        F.bool_or(_is(FINISHED)).alias("finished"),
        F.bool_or(_is(FAILED)).alias("failed"),
    )
    flags = _run_day_flags(a)
    remaining = F.col("has_started") & ~F.col("has_deleted")
    per_day = flags.groupBy("run_id").agg(
        F.min(F.when(F.col("has_started"), F.col("day"))).alias("first_day"),
        F.max(F.when(F.col("has_started"), F.col("day"))).alias("last_day"),
        F.count_if(F.col("has_deleted")).alias("deleted_days"),
        F.count_if(remaining).alias("remaining_days"),
        F.min(F.when(remaining, F.col("day"))).alias("resume_day"),
    )
    open_runs = per_run.where(~F.col("finished"))
    return open_runs.join(per_day, "run_id", "left").select(
        "run_id",
        "table_name",
        F.when(F.col("failed"), FAILED).otherwise("interrupted").alias("outcome"),
        "first_day",
        "last_day",
        F.coalesce("deleted_days", F.lit(0)).cast("long").alias("deleted_days"),
        F.coalesce("remaining_days", F.lit(0)).cast("long").alias("remaining_days"),
        "resume_day",
    )


def remaining_days(audit: DataFrame, run_id: str) -> DataFrame:
    """The started days of ``run_id`` that it has not deleted: ``day: date, whole_day: boolean``.

    ``whole_day`` repeats the match of the run's started row for the day: a
    predicate ``CAST(date_time AS DATE) = 'D'`` was a whole-day deletion.
    """
    run = audit.where(F.col("run_id") == run_id)
    flags = _run_day_flags(run)
    modes = (
        distinct_audit(run)
        .where(_is(STARTED) & F.col("day").isNotNull())
        .groupBy("day")
        .agg(F.coalesce(F.bool_or(F.col("predicate").startswith(WHOLE_DAY_PREFIX)), F.lit(False)).alias("whole_day"))
    )
    left = flags.where(F.col("has_started") & ~F.col("has_deleted")).select("day")
    return left.join(modes, "day", "left").select("day", F.coalesce("whole_day", F.lit(False)).alias("whole_day"))


def deleted_days(audit: DataFrame, table_name: str) -> DataFrame:
    """Distinct days some run recorded as deleted for ``table_name``."""
    return (
        audit.where((F.col("table_name") == table_name) & _is(DELETED) & F.col("day").isNotNull())
        .select("day")
        .distinct()
    )


def predicate_drift(audit: DataFrame, date_col: str = "date_time") -> DataFrame:
    """Started and deleted audit rows whose predicate is neither canonical form for their day.

    A run must log the predicate it executes; any other text (a different
    day, a raw unnormalised bound, another column) means the log and the
    deletion drifted apart.  Adds ``expected_exact`` and ``expected_whole_day``.
    """
    a = distinct_audit(audit).where(F.col("day").isNotNull() & F.col("status").isin(STARTED, DELETED))
    exact = predicate_text(date_col, F.col("day"), "exact")
    whole = predicate_text(date_col, F.col("day"), "day")
    drifted = F.col("predicate").isNull() | ~F.col("predicate").isin(exact, whole)
    return a.where(drifted).select("*", exact.alias("expected_exact"), whole.alias("expected_whole_day"))


def purged_day_coverage(audit: DataFrame) -> DataFrame:
    """Every (table, day) some run deleted: first deletion time, number of runs, whole-day flag."""
    a = distinct_audit(audit).where(_is(DELETED) & F.col("day").isNotNull())
    return a.groupBy("table_name", "day").agg(
        F.min("logged_at").alias("first_deleted_at"),
        F.count_distinct("run_id").alias("runs"),
        F.coalesce(F.bool_or(F.col("predicate").startswith(WHOLE_DAY_PREFIX)), F.lit(False)).alias("whole_day"),
    )


def _deletion_times(audit: DataFrame, table_name: str, date_col: str) -> DataFrame:
    """When each day of a table was first deleted: as a whole, and by an exact match."""
    return (
        audit.where((F.col("table_name") == table_name) & _is(DELETED) & F.col("day").isNotNull())
        .groupBy(F.col("day").alias("__del_day"))
        .agg(
            F.min(F.when(F.col("predicate").startswith(WHOLE_DAY_PREFIX), F.col("logged_at"))).alias("__whole_at"),
            F.min(F.when(F.col("predicate") == predicate_text(date_col, F.col("day"), "exact"), F.col("logged_at")))
            .alias("__exact_at"),
        )
    )


def mark_late_rows(
    rows: DataFrame, audit: DataFrame, table_name: str, late_col: str, date_col: str = "date_time",
    arrival_col: str = "logged_at", arrival_zone: str = "UTC",
) -> DataFrame:
    """``rows`` with a boolean ``late_col``: whether a deletion that covers the row was logged before it arrived.

    The same rule as :func:`late_rows_after_purge`, for callers that need the other rows too.
    """
    m = DayMatcher.for_column(rows, date_col, "day")
    deletions = broadcast_if_small(_deletion_times(audit, table_name, date_col))
    exact_at = F.when(m.exact_key().isNotNull(), F.col("__exact_at"))
    late = _as_instant(rows, arrival_col, arrival_zone) > F.least(F.col("__whole_at"), exact_at)
    joined = rows.join(deletions, m.day_key() == deletions["__del_day"], "left")
    return joined.select(*[rows[c] for c in rows.columns], F.coalesce(late, F.lit(False)).alias(late_col))


def late_rows_after_purge(
    rows: DataFrame,
    audit: DataFrame,
    table_name: str,
    date_col: str = "date_time",
    arrival_col: str = "logged_at",
    id_col: str = "play_id",
    arrival_zone: str = "UTC",
) -> DataFrame:
    """Rows that arrived after their day had been purged (which brought the day back).

    A whole-day deletion of day D covers every row on D; an exact deletion
    covers only rows stamped exactly at D's midnight.  ``deleted_at`` is the
    earliest deletion covering the row.  The per-day deletion times are a
    small table (one row per deleted day) joined by broadcast after a size
    check; the large side is never shuffled, and only rows between the first
    and last deleted day are read (a range filter the scan applies).  An
    arrival column without a
    time zone is read as wall-clock time in ``arrival_zone``.
    """
    m = DayMatcher.for_column(rows, date_col, "day")
    deletions = _deletion_times(audit, table_name, date_col)
    n_days, first, last = day_set_stats(deletions, "__del_day")
    deletions = broadcast_if_bounded(deletions, n_days)
    if first is None:
        rows = rows.where(F.lit(False))
    else:
        rows = rows.where(m.range_hit(DayRange(first, last + timedelta(days=1))))
    joined = rows.join(deletions, m.day_key() == deletions["__del_day"], "inner")
    exact_at = F.when(m.exact_key().isNotNull(), F.col("__exact_at"))
    deleted_at = F.least(F.col("__whole_at"), exact_at)
    arrived = _as_instant(rows, arrival_col, arrival_zone)
    return (
        joined.select(F.col(id_col), F.col(date_col), F.col(arrival_col), deleted_at.alias("deleted_at"),
                      arrived.alias("__arrived"))
        .where(F.col("deleted_at").isNotNull() & (F.col("__arrived") > F.col("deleted_at")))
        .drop("__arrived")
    )


def _as_instant(rows: DataFrame, col_name: str, zone: str):
    """An instant for a timestamp column; wall-clock values are read in ``zone``."""
    if isinstance(rows.schema[col_name].dataType, T.TimestampType):
        return F.col(col_name)
    c = F.col(col_name)
    return F.make_timestamp(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c),
        F.date_part(F.lit("SECOND"), c), F.lit(zone),
    )


def purge_residue(audit: DataFrame, tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """For each (table, day) some run deleted, the rows that still match the day now.

    ``tables`` maps a table name to ``(frame, date_col)``.  Rows are matched
    exactly (dates by equality, text only in strict ISO form).  Each table is
    semi-joined to its small set of deleted days before counting, so only
    matching rows reach the aggregation.
    """
    parts = []
    for name, (frame, date_col) in tables.items():
        m = DayMatcher.for_column(frame, date_col, "exact")
        days = deleted_days(audit, name).withColumnRenamed("day", "__res_day")
        n_days, first, last = day_set_stats(days, "__res_day")
        days_b = broadcast_if_bounded(days, n_days)
        if first is None:
            frame = frame.where(F.lit(False))
        else:
            frame = frame.where(m.range_hit(DayRange(first, last + timedelta(days=1))))
        keyed = frame.select(m.day_key().alias("__key"))
        counts = (
            keyed.join(days_b, keyed["__key"] == days_b["__res_day"], "left_semi")
            .groupBy(F.col("__key").alias("__res_day"))
            .agg(F.count(F.lit(1)).alias("rows_remaining"))
        )
        parts.append(
            days.join(broadcast_if_bounded(counts, n_days), "__res_day", "left").select(
                F.lit(name).alias("table_name"),
                F.col("__res_day").alias("day"),
                F.coalesce("rows_remaining", F.lit(0)).cast("long").alias("rows_remaining"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

