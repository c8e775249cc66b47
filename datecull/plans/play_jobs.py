"""Ready-made read-only jobs over a folder of the play tables stored as Parquet.

The folder holds ``<name>.parquet`` for the daily album rollup
(``album_play_day``, date column ``date_time: date``), the raw play events
(``plays``, ``date_time: timestamp_ntz``, ``logged_at: timestamp``), the
partner track rollup (``track_play_day``, ``date_time`` as text), the purge
requests and the purge audit trail, plus ``orders`` for the flagship example.

Each job takes ``(spark, folder)`` plus optional parameters, returns a lazy
DataFrame and never writes.  Defaults are the standard retention
window of the play tables, ``[2016-07-11, 2017-05-01)``.  Next to several jobs is a DuckDB SQL
statement over the same tables (registered as views under their names) that
states the expected result; the tests compare the two.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from datecull.functions.bounds import DEFAULT_RANGE
from datecull.functions.dates import day_scalars, predicate_text
from datecull.operators import audit as audit_ops
from datecull.operators import purge as purge_ops
from datecull.operators import reports
from datecull.operators.checks import purge_wipeout
from datecull.operators.impact import day_sketches, estimate_erased, request_impact
from datecull.operators.requests import PLAY_TABLES, merge_requests, validate_requests
from datecull.operators.sessions import purge_sessions
from datecull.operators.suspects import suspect_days
from datecull.sources.tables import scan_table

START = DEFAULT_RANGE.start.isoformat()
END = DEFAULT_RANGE.end.isoformat()
# The same retention window moved back twenty years, to overlap the orders data.
ORDERS_START, ORDERS_END = "1996-07-11", "1997-05-01"
# A campaign day that holds several times the usual rows.
CAMPAIGN_DAY = "2016-11-11"
# Zone in which arrival instants are cut into days (UTC+8, no daylight saving).
ARRIVAL_ZONE = "Asia/Shanghai"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


# ---------------------------------------------------------------- purges

ORDERS_SURVIVORS_SQL = """
SELECT * FROM orders
WHERE o_orderdate IS NULL
   OR NOT (o_orderdate >= TIMESTAMP '1996-07-11' AND o_orderdate < TIMESTAMP '1997-05-01'
           AND o_orderdate = CAST(CAST(o_orderdate AS DATE) AS TIMESTAMP))
"""


def entry_orders_purge(spark: SparkSession, folder: str) -> DataFrame:
    """Orders left after an exact purge of ``[1996-07-11, 1997-05-01)`` on ``o_orderdate``."""
    orders = read_table(spark, folder, "orders")
    return purge_ops.purge_range(orders, "o_orderdate", ORDERS_START, ORDERS_END, "exact")


PLAYS_AS_STORED_SQL = "SELECT * FROM plays"


def scan_plays(spark: SparkSession, folder: str) -> DataFrame:
    """The plays table bound as a purge target by folder, unchanged."""
    return scan_table(spark, path=f"{folder.rstrip('/')}/plays.parquet", date_col="date_time")


CAMPAIGN_DAY_ROWS_SQL = "SELECT * FROM album_play_day WHERE date_time = DATE '2016-11-11'"


def match_campaign_day(spark: SparkSession, folder: str, day: str = CAMPAIGN_DAY) -> DataFrame:
    """Album rollup rows that deleting one day (the campaign day by default) removes."""
    return purge_ops.match_day(read_table(spark, folder, "album_play_day"), "date_time", day)


WITHOUT_CAMPAIGN_DAY_SQL = "SELECT * FROM album_play_day WHERE date_time IS DISTINCT FROM DATE '2016-11-11'"


def delete_campaign_day(spark: SparkSession, folder: str, day: str = CAMPAIGN_DAY) -> DataFrame:
    """Album rollup after deleting one day (the campaign day by default)."""
    return purge_ops.delete_day(read_table(spark, folder, "album_play_day"), "date_time", day)


ALBUM_MATCHED_SQL = """
SELECT * FROM album_play_day
WHERE date_time >= DATE '2016-07-11' AND date_time < DATE '2017-05-01'
"""


def album_match_range(spark: SparkSession, folder: str, start: str = START, end: str = END) -> DataFrame:
    """Album rollup rows a purge of the range removes, for review or archiving."""
    return purge_ops.match_range(read_table(spark, folder, "album_play_day"), "date_time", start, end)


ALBUM_SURVIVORS_SQL = """
SELECT * FROM album_play_day
WHERE date_time IS NULL OR date_time < DATE '2016-07-11' OR date_time >= DATE '2017-05-01'
"""


def album_purge_range(spark: SparkSession, folder: str, start: str = START, end: str = END) -> DataFrame:
    """Album rollup after deleting every day of the range."""
    return purge_ops.purge_range(read_table(spark, folder, "album_play_day"), "date_time", start, end)


PLAYS_WHOLE_DAY_SURVIVORS_SQL = """
SELECT * FROM plays
WHERE date_time IS NULL OR date_time < TIMESTAMP '2016-07-11' OR date_time >= TIMESTAMP '2017-05-01'
"""


def plays_purge_whole_day(spark: SparkSession, folder: str, start: str = START, end: str = END) -> DataFrame:
    """Play events after deleting every event on a day of the range, at any time of day."""
    return purge_ops.purge_range(read_table(spark, folder, "plays"), "date_time", start, end, "day")


PLAYS_EXACT_SURVIVORS_SQL = """
SELECT * FROM plays
WHERE date_time IS NULL
   OR NOT (date_time >= TIMESTAMP '2016-07-11' AND date_time < TIMESTAMP '2017-05-01'
           AND date_time = CAST(CAST(date_time AS DATE) AS TIMESTAMP))
"""


def plays_purge_exact(spark: SparkSession, folder: str, start: str = START, end: str = END) -> DataFrame:
    """Play events after an exact purge: only events stamped exactly at midnight go."""
    return purge_ops.purge_range(read_table(spark, folder, "plays"), "date_time", start, end, "exact")


PLAYS_ARRIVAL_SURVIVORS_SQL = """
SELECT * FROM plays
WHERE logged_at IS NULL
   OR logged_at < TIMESTAMPTZ '2016-07-10 16:00:00+00'
   OR logged_at >= TIMESTAMPTZ '2017-04-30 16:00:00+00'
"""


def plays_purge_by_arrival(
    spark: SparkSession, folder: str, start: str = START, end: str = END, time_zone: str = ARRIVAL_ZONE
) -> DataFrame:
    """Play events after deleting the range by arrival day, days cut in ``time_zone``."""
    return purge_ops.purge_range(read_table(spark, folder, "plays"), "logged_at", start, end, "day", time_zone)


_ISO_DAYS_OF_RANGE = (
    "(SELECT strftime(DATE '2016-07-11' + CAST(i AS INTEGER), '%Y-%m-%d') FROM range(294) t(i))"
)

TRACK_SURVIVORS_SQL = f"""
SELECT * FROM track_play_day
WHERE date_time IS NULL OR date_time NOT IN {_ISO_DAYS_OF_RANGE}
"""


def track_purge_range(spark: SparkSession, folder: str, start: str = START, end: str = END) -> DataFrame:
    """Track rollup after deleting the range, matching the date text exactly."""
    return purge_ops.purge_range(read_table(spark, folder, "track_play_day"), "date_time", start, end)


ALBUM_WITHOUT_DELETED_DAYS_SQL = """
SELECT * FROM album_play_day
WHERE date_time IS NULL OR date_time NOT IN (
    SELECT day FROM purge_audit
    WHERE table_name = 'album_play_day' AND status = 'deleted' AND day IS NOT NULL)
"""


def replay_deleted_days(spark: SparkSession, folder: str) -> DataFrame:
    """Album rollup without every day an earlier run recorded as deleted for it."""
    album = read_table(spark, folder, "album_play_day")
    days = audit_ops.deleted_days(read_table(spark, folder, "purge_audit"), "album_play_day")
    return purge_ops.delete_days(album, "date_time", days)


# ---------------------------------------------------------------- reports

_DAYS = "(SELECT DATE '2016-07-11' + CAST(i AS INTEGER) AS day FROM range(294) t(i))"

ALBUM_REPORT_SQL = f"""
SELECT d.day, count(a.date_time) AS rows_matched
FROM {_DAYS} d LEFT JOIN album_play_day a ON a.date_time = d.day
GROUP BY d.day
"""


def album_purge_report(spark: SparkSession, folder: str, start: str = START, end: str = END) -> DataFrame:
    """Dry-run rows per day of the range in the album rollup, empty days as 0."""
    return reports.purge_report(read_table(spark, folder, "album_play_day"), "date_time", start, end)


ALBUM_REPORT_ESTIMATE_SQL = f"""
SELECT d.day, CAST(count(a.date_time) AS DOUBLE) AS rows_estimated
FROM {_DAYS} d LEFT JOIN album_play_day a ON a.date_time = d.day
GROUP BY d.day
"""


def album_approx_report(spark: SparkSession, folder: str, start: str = START, end: str = END) -> DataFrame:
    """Quick per-day size estimate of a purge of the album rollup."""
    return reports.approx_purge_report(read_table(spark, folder, "album_play_day"), "date_time", start, end)


TRACK_REPORT_SQL = f"""
SELECT d.day, count(t.date_time) AS rows_matched
FROM {_DAYS} d LEFT JOIN track_play_day t ON t.date_time = strftime(d.day, '%Y-%m-%d')
GROUP BY d.day
"""


def track_purge_report(spark: SparkSession, folder: str, start: str = START, end: str = END) -> DataFrame:
    """Dry-run rows per day of the range in the track rollup, matching text exactly."""
    return reports.purge_report(read_table(spark, folder, "track_play_day"), "date_time", start, end)


PLAYS_GAP_SQL = f"""
SELECT d.day,
       count(p.date_time) FILTER (WHERE p.date_time = CAST(d.day AS TIMESTAMP)) AS exact_rows,
       count(p.date_time) AS day_rows,
       count(p.date_time) - count(p.date_time) FILTER (WHERE p.date_time = CAST(d.day AS TIMESTAMP)) AS gap
FROM {_DAYS} d LEFT JOIN plays p ON CAST(p.date_time AS DATE) = d.day
GROUP BY d.day
"""


def plays_exact_vs_day_gap(spark: SparkSession, folder: str, start: str = START, end: str = END) -> DataFrame:
    """Per day: play events an exact purge removes versus a whole-day purge."""
    return reports.exact_vs_day_gap(read_table(spark, folder, "plays"), "date_time", start, end)


ALBUM_ROWS_PER_DAY_SQL = """
SELECT date_time AS day, count(*) AS rows, min(created_at) AS first_loaded, max(created_at) AS last_loaded
FROM album_play_day GROUP BY date_time
"""


def album_rows_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and load times per day over the album rollup's whole span."""
    return reports.rows_per_day(read_table(spark, folder, "album_play_day"), "date_time", "created_at")


ALBUM_RECONCILE_SQL = """
SELECT count(*) AS rows_before,
       count(*) FILTER (WHERE date_time >= DATE '2016-07-11' AND date_time < DATE '2017-05-01') AS rows_removed,
       count(*) FILTER (WHERE date_time IS NULL OR date_time < DATE '2016-07-11'
                        OR date_time >= DATE '2017-05-01') AS rows_after,
       count(*) FILTER (WHERE date_time IS NULL) AS null_dates,
       count(*) FILTER (WHERE date_time < DATE '2016-07-11') AS before_start,
       count(*) FILTER (WHERE date_time >= DATE '2017-05-01') AS from_end
FROM album_play_day
"""


def album_purge_reconcile(spark: SparkSession, folder: str, start: str = START, end: str = END) -> DataFrame:
    """Row counts of a purge of the album rollup: before, removed, after and why kept."""
    return reports.purge_reconcile(read_table(spark, folder, "album_play_day"), "date_time", start, end)


_ISO_TEXT_DAY = (
    "CASE WHEN length(date_time) = 10 AND regexp_full_match(date_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "AND strftime(try_strptime(date_time, '%Y-%m-%d'), '%Y-%m-%d') = date_time "
    "THEN CAST(try_strptime(date_time, '%Y-%m-%d') AS DATE) END"
)

PLAY_DATE_PROFILE_SQL = f"""
SELECT 'album_play_day' AS table_name, count(*) AS rows, count(*) - count(date_time) AS null_values,
       0::BIGINT AS no_day, min(date_time) AS min_day, max(date_time) AS max_day,
       count(DISTINCT date_time) AS distinct_days,
       count(*) FILTER (WHERE date_time >= DATE '2016-07-11' AND date_time < DATE '2017-05-01') AS in_default_range
FROM album_play_day
UNION ALL
SELECT 'plays', count(*), count(*) - count(date_time), 0::BIGINT,
       min(CAST(date_time AS DATE)), max(CAST(date_time AS DATE)), count(DISTINCT CAST(date_time AS DATE)),
       count(*) FILTER (WHERE date_time >= TIMESTAMP '2016-07-11' AND date_time < TIMESTAMP '2017-05-01'
                        AND date_time = CAST(CAST(date_time AS DATE) AS TIMESTAMP))
FROM plays
UNION ALL
SELECT 'track_play_day', count(*), count(*) - count(date_time),
       count(*) FILTER (WHERE date_time IS NOT NULL AND iso IS NULL),
       min(iso), max(iso), count(DISTINCT iso),
       count(*) FILTER (WHERE iso >= DATE '2016-07-11' AND iso < DATE '2017-05-01')
FROM (SELECT date_time, {_ISO_TEXT_DAY} AS iso FROM track_play_day)
"""


def play_date_profile(spark: SparkSession, folder: str, start: str = START, end: str = END) -> DataFrame:
    """Profile of the purge column of each play table (one row per table)."""
    parts = [
        reports.date_column_profile(read_table(spark, folder, name), name, col_name, start, end)
        for name, col_name in PLAY_TABLES.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


TRACK_DATE_ANOMALIES_SQL = f"""
SELECT *, CASE WHEN date_time = '' THEN 'empty'
               WHEN length(date_time) = 10 AND regexp_full_match(date_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                    THEN 'bad_calendar'
               ELSE 'not_iso' END AS reason
FROM track_play_day
WHERE date_time IS NOT NULL AND ({_ISO_TEXT_DAY}) IS NULL
"""


def track_date_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Track rollup rows whose date text no exact purge could ever match, with a reason."""
    return reports.text_date_anomalies(read_table(spark, folder, "track_play_day"), "date_time")


_DRY_RUN_PART = """
SELECT '{table}' AS table_name, d.day, 'date_time = ''' || strftime(d.day, '%Y-%m-%d') || '''' AS predicate,
       count(x.date_time) AS rows_matched
FROM {days} d LEFT JOIN {table} x ON {cond}
GROUP BY d.day
"""

PLAY_TABLES_DRY_RUN_SQL = " UNION ALL ".join(
    _DRY_RUN_PART.format(table=t, days=_DAYS, cond=c)
    for t, c in [
        ("album_play_day", "x.date_time = d.day"),
        ("plays", "x.date_time = CAST(d.day AS TIMESTAMP)"),
        ("track_play_day", "x.date_time = strftime(d.day, '%Y-%m-%d')"),
    ]
)


def play_tables_dry_run(spark: SparkSession, folder: str, start: str = START, end: str = END) -> DataFrame:
    """Rows an exact purge of the range would remove, per play table and day; writes nothing."""
    parts = []
    for name, col_name in PLAY_TABLES.items():
        report = reports.purge_report(read_table(spark, folder, name), col_name, start, end, "exact")
        parts.append(
            report.select(
                F.lit(name).alias("table_name"),
                "day",
                predicate_text(col_name, F.col("day"), "exact").alias("predicate"),
                "rows_matched",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


ALBUM_DAY_SCALARS_SQL = """
SELECT day, CAST(epoch(day) AS BIGINT) AS epoch_s, day < DATE '2017-05-01' AS before_cutoff,
       day + 1 AS next_day, strftime(day, '%Y-%m-%d') AS day_text,
       'date_time = ''' || strftime(day, '%Y-%m-%d') || '''' AS predicate
FROM (SELECT DISTINCT date_time AS day FROM album_play_day WHERE date_time IS NOT NULL)
"""


def album_day_scalars(spark: SparkSession, folder: str, cutoff: str = END) -> DataFrame:
    """Per distinct day of the album rollup: epoch seconds, cutoff test, next day, text and predicate."""
    album = read_table(spark, folder, "album_play_day")
    days = album.where(F.col("date_time").isNotNull()).select(F.col("date_time").alias("day")).distinct()
    return day_scalars(days, cutoff)


# ---------------------------------------------------------------- audit trail

AUDIT_PREDICATE_DRIFT_SQL = """
SELECT *, 'date_time = ''' || strftime(day, '%Y-%m-%d') || '''' AS expected_exact,
       'CAST(date_time AS DATE) = ''' || strftime(day, '%Y-%m-%d') || '''' AS expected_whole_day
FROM (SELECT DISTINCT * FROM purge_audit WHERE day IS NOT NULL AND status IN ('started', 'deleted'))
WHERE predicate IS NULL
   OR predicate NOT IN ('date_time = ''' || strftime(day, '%Y-%m-%d') || '''',
                        'CAST(date_time AS DATE) = ''' || strftime(day, '%Y-%m-%d') || '''')
"""


def audit_predicate_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Audit rows whose logged predicate does not match the day they claim to have purged."""
    return audit_ops.predicate_drift(read_table(spark, folder, "purge_audit"))


AUDIT_RUN_SUMMARY_SQL = """
WITH a AS (SELECT DISTINCT * FROM purge_audit)
SELECT run_id, min(table_name) AS table_name,
       min(day) FILTER (WHERE status = 'started') AS first_day,
       max(day) FILTER (WHERE status = 'started') AS last_day,
       count(DISTINCT day) FILTER (WHERE status = 'started') AS planned_days,
       count(DISTINCT day) FILTER (WHERE status = 'deleted') AS deleted_days,
       coalesce(sum(rows_matched) FILTER (WHERE status = 'deleted'), 0)::BIGINT AS rows_deleted,
       CASE WHEN bool_or(status = 'finished') THEN 'finished'
            WHEN bool_or(status = 'failed') THEN 'failed' ELSE 'interrupted' END AS outcome,
       min(logged_at) AS started_at, max(logged_at) AS ended_at
FROM a GROUP BY run_id
"""


def audit_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One summary row per purge run in the audit trail."""
    return audit_ops.run_summary(read_table(spark, folder, "purge_audit"))


AUDIT_DAY_STATUS_SQL = """
WITH a AS (SELECT DISTINCT * FROM purge_audit WHERE day IS NOT NULL)
SELECT run_id, day, min(table_name) AS table_name,
       CASE WHEN bool_or(status = 'deleted') THEN 'deleted'
            WHEN bool_or(status = 'failed') THEN 'failed' ELSE 'started' END AS status,
       arg_min(rows_matched, logged_at) FILTER (WHERE status = 'started') AS rows_matched,
       min(logged_at) FILTER (WHERE status = 'started') AS started_at,
       min(logged_at) FILTER (WHERE status = 'deleted') AS deleted_at
FROM a GROUP BY run_id, day
"""


def audit_day_status(spark: SparkSession, folder: str) -> DataFrame:
    """Final state of every day of every run."""
    return audit_ops.day_status(read_table(spark, folder, "purge_audit"))


INTERRUPTED_RUNS_SQL = """
WITH a AS (SELECT DISTINCT * FROM purge_audit),
runs AS (
  SELECT run_id, min(table_name) AS table_name, bool_or(status = 'finished') AS fin,
         bool_or(status = 'failed') AS failed
  FROM a GROUP BY run_id),
days AS (
  SELECT run_id, day, bool_or(status = 'started') AS s, bool_or(status = 'deleted') AS d
  FROM a WHERE day IS NOT NULL GROUP BY run_id, day)
SELECT r.run_id, r.table_name, CASE WHEN r.failed THEN 'failed' ELSE 'interrupted' END AS outcome,
       min(x.day) FILTER (WHERE x.s) AS first_day, max(x.day) FILTER (WHERE x.s) AS last_day,
       count(*) FILTER (WHERE x.d) AS deleted_days,
       count(*) FILTER (WHERE x.s AND NOT x.d) AS remaining_days,
       min(x.day) FILTER (WHERE x.s AND NOT x.d) AS resume_day
FROM runs r LEFT JOIN days x ON x.run_id = r.run_id
WHERE NOT r.fin
GROUP BY r.run_id, r.table_name, r.failed
"""


def interrupted_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs that never finished, with the day each must resume from."""
    return audit_ops.unfinished_runs(read_table(spark, folder, "purge_audit"))


PURGED_DAY_COVERAGE_SQL = """
WITH a AS (SELECT DISTINCT * FROM purge_audit WHERE status = 'deleted' AND day IS NOT NULL)
SELECT table_name, day, min(logged_at) AS first_deleted_at, count(DISTINCT run_id) AS runs,
       coalesce(bool_or(starts_with(predicate, 'CAST(date_time AS DATE)')), false) AS whole_day
FROM a GROUP BY table_name, day
"""


def purged_day_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Every table and day some run deleted, with first deletion time and run count."""
    return audit_ops.purged_day_coverage(read_table(spark, folder, "purge_audit"))


LATE_PLAYS_SQL = """
WITH del AS (
  SELECT day,
         min(logged_at) FILTER (WHERE starts_with(predicate, 'CAST(date_time AS DATE)')) AS whole_at,
         min(logged_at) FILTER (WHERE NOT starts_with(predicate, 'CAST(date_time AS DATE)')) AS exact_at
  FROM purge_audit WHERE table_name = 'plays' AND status = 'deleted' AND day IS NOT NULL GROUP BY day),
j AS (
  SELECT p.play_id, p.date_time, p.logged_at,
         CASE WHEN p.date_time = CAST(CAST(p.date_time AS DATE) AS TIMESTAMP)
              THEN least(d.whole_at, d.exact_at) ELSE d.whole_at END AS deleted_at
  FROM plays p JOIN del d ON CAST(p.date_time AS DATE) = d.day)
SELECT * FROM j WHERE deleted_at IS NOT NULL AND logged_at > deleted_at
"""


def late_plays_after_purge(spark: SparkSession, folder: str) -> DataFrame:
    """Play events that arrived after their day had been purged."""
    plays = read_table(spark, folder, "plays")
    return audit_ops.late_rows_after_purge(plays, read_table(spark, folder, "purge_audit"), "plays")


LATE_ALBUM_LOADS_SQL = """
WITH del AS (
  SELECT day, min(logged_at) AS deleted_at
  FROM purge_audit WHERE table_name = 'album_play_day' AND status = 'deleted' AND day IS NOT NULL GROUP BY day)
SELECT a.id, a.date_time, a.created_at, d.deleted_at
FROM album_play_day a JOIN del d ON a.date_time = d.day
WHERE timezone('UTC', a.created_at) > d.deleted_at
"""


def late_album_loads_after_purge(spark: SparkSession, folder: str) -> DataFrame:
    """Album rollup rows loaded (created_at, read as UTC) after their day had been purged."""
    album = read_table(spark, folder, "album_play_day")
    return audit_ops.late_rows_after_purge(
        album, read_table(spark, folder, "purge_audit"), "album_play_day",
        date_col="date_time", arrival_col="created_at", id_col="id", arrival_zone="UTC",
    )


PURGE_RESIDUE_SQL = f"""
WITH del AS (SELECT DISTINCT table_name, day FROM purge_audit
             WHERE status = 'deleted' AND day IS NOT NULL
               AND table_name IN ('album_play_day', 'track_play_day'))
SELECT del.table_name, del.day,
       CASE del.table_name
         WHEN 'album_play_day' THEN (SELECT count(*) FROM album_play_day a WHERE a.date_time = del.day)
         ELSE (SELECT count(*) FROM track_play_day t WHERE t.date_time = strftime(del.day, '%Y-%m-%d'))
       END AS rows_remaining
FROM del
"""


def rollup_purge_residue(spark: SparkSession, folder: str) -> DataFrame:
    """Rows still matching each rollup day an earlier run deleted."""
    tables = {
        "album_play_day": (read_table(spark, folder, "album_play_day"), "date_time"),
        "track_play_day": (read_table(spark, folder, "track_play_day"), "date_time"),
    }
    return audit_ops.purge_residue(read_table(spark, folder, "purge_audit"), tables)


# ---------------------------------------------------------------- requests

VALIDATE_REQUESTS_SQL = """
WITH r AS (
  SELECT *,
    CASE WHEN length(start_day) = 10 AND regexp_full_match(start_day, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
          AND strftime(try_strptime(start_day, '%Y-%m-%d'), '%Y-%m-%d') = start_day
         THEN CAST(try_strptime(start_day, '%Y-%m-%d') AS DATE) END AS s,
    CASE WHEN length(end_day) = 10 AND regexp_full_match(end_day, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
          AND strftime(try_strptime(end_day, '%Y-%m-%d'), '%Y-%m-%d') = end_day
         THEN CAST(try_strptime(end_day, '%Y-%m-%d') AS DATE) END AS e
  FROM purge_requests),
v AS (
  SELECT *,
    CASE WHEN coalesce(lower(table_name) NOT IN ('album_play_day', 'plays', 'track_play_day'), true)
           THEN 'unknown_table'
         WHEN coalesce(lower(date_col) <> 'date_time', true) THEN 'unknown_column'
         WHEN s IS NULL THEN 'bad_start'
         WHEN e IS NULL THEN 'bad_end'
         WHEN match_mode IS NOT NULL AND lower(match_mode) NOT IN ('exact', 'day') THEN 'bad_match'
    END AS reason
  FROM r)
SELECT request_id, reason IS NULL AS valid, reason,
       CASE WHEN reason IS NULL THEN lower(table_name) END AS target_table,
       CASE WHEN reason IS NULL THEN s END AS start_date,
       CASE WHEN reason IS NULL THEN e END AS end_date,
       CASE WHEN reason IS NULL THEN coalesce(lower(match_mode), 'exact') END AS mode,
       CASE WHEN reason IS NULL THEN greatest(e - s, 0)::INTEGER END AS n_days
FROM v
"""


def validate_purge_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict, first failing reason and normal form of every purge request."""
    return validate_requests(read_table(spark, folder, "purge_requests"))




ALBUM_WIPEOUT_SQL = """
WITH e AS (
  SELECT 'user' AS kind, user_id AS entity_id, date_time, play_cnt FROM album_play_day
  UNION ALL SELECT 'album', album_id, date_time, play_cnt FROM album_play_day)
SELECT kind, entity_id, count(*) AS rows_lost, CAST(sum(play_cnt) AS BIGINT) AS plays_lost,
  min(date_time) AS first_day, max(date_time) AS last_day
FROM e WHERE entity_id IS NOT NULL GROUP BY kind, entity_id
HAVING bool_and(coalesce(date_time >= DATE '2016-07-11' AND date_time < DATE '2017-05-01', false))
"""


def album_wipeout(spark: SparkSession, folder: str, start: str = START, end: str = END) -> DataFrame:
    """Users and albums whose entire history a purge of the album rollup would erase."""
    albums = read_table(spark, folder, "album_play_day")
    return purge_wipeout(albums, "date_time", start, end, {"user": "user_id", "album": "album_id"})


PLAYS_SESSION_SURVIVORS_SQL = """
WITH o AS (
  SELECT *, date_time IS NULL AS undated,
    CASE WHEN date_time <= lag(date_time) OVER w + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
  FROM plays WINDOW w AS (PARTITION BY user_id, date_time IS NULL ORDER BY date_time)),
s AS (SELECT *, sum(opens) OVER (PARTITION BY user_id, undated ORDER BY date_time) AS session FROM o),
r AS (
  SELECT *, bool_and(coalesce(date_time >= TIMESTAMP '2016-07-11' AND date_time < TIMESTAMP '2017-05-01', false))
    OVER (PARTITION BY user_id, undated, session) AS gone FROM s)
SELECT play_id, user_id, album_id, track_id, date_time, logged_at, secs, client, tags FROM r WHERE NOT gone
"""


def plays_purge_sessions(spark: SparkSession, folder: str, start=START, end=END) -> DataFrame:
    """Play events left after a purge of ``[start, end)`` that takes only whole listening sessions."""
    return purge_sessions(read_table(spark, folder, "plays"), "user_id", "date_time", start, end)


MERGED_REQUESTS_SQL = f"""
WITH checked AS ({VALIDATE_REQUESTS_SQL}),
v AS (SELECT * FROM checked WHERE valid AND start_date < end_date),
o AS (
  SELECT *, CASE WHEN start_date <= max(end_date) OVER (
      PARTITION BY target_table, mode ORDER BY start_date, request_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    THEN 0 ELSE 1 END AS opens FROM v),
r AS (SELECT *, sum(opens) OVER (PARTITION BY target_table, mode ORDER BY start_date, request_id) AS run FROM o)
SELECT target_table, mode, min(start_date) AS start_date, max(end_date) AS end_date,
  list(request_id ORDER BY request_id) AS request_ids
FROM r GROUP BY target_table, mode, run
"""


def merged_purge_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The fewest day ranges that all valid purge requests add up to, with the requests behind each."""
    return merge_requests(read_table(spark, folder, "purge_requests")).select(
        "target_table", "mode", "start_date", "end_date", "request_ids")


ALBUM_SUSPECT_DAYS_SQL = """
WITH n AS (SELECT date_time AS day, count(*) AS rows FROM album_play_day WHERE date_time IS NOT NULL GROUP BY 1),
d AS (SELECT CAST(unnest(generate_series(DATE '2016-07-11', DATE '2017-04-30', INTERVAL 1 DAY)) AS DATE) AS day),
u AS (
  SELECT d.day, median(coalesce(n.rows, 0)) AS usual_rows
  FROM d CROSS JOIN (VALUES (-28), (-21), (-14), (-7), (7), (14), (21), (28)) w(shift)
  LEFT JOIN n ON n.day = d.day + w.shift GROUP BY d.day),
t AS (
  SELECT day, sum(c) FILTER (c > 1) AS repeated
  FROM (SELECT date_time AS day, count(*) AS c FROM album_play_day GROUP BY date_time, user_id, album_id) GROUP BY day),
f AS (
  SELECT d.day, coalesce(n.rows, 0) AS rows, u.usual_rows,
    CASE WHEN d.day IN (SELECT day FROM purge_audit WHERE status = 'deleted' AND table_name = 'album_play_day') THEN 'purged'
         WHEN n.rows IS NULL THEN 'missing'
         WHEN 2 * t.repeated >= n.rows THEN 'doubled'
         WHEN n.rows > 3 * u.usual_rows THEN 'heavy'
         WHEN 3 * n.rows < u.usual_rows THEN 'light' END AS finding
  FROM d LEFT JOIN n USING (day) LEFT JOIN t USING (day) JOIN u USING (day))
SELECT * FROM f WHERE finding IS NOT NULL
"""


def album_suspect_days(spark: SparkSession, folder: str, start=START, end=END) -> DataFrame:
    """Days of the album rollup to look at before they are purged or rebuilt."""
    purged = audit_ops.purged_day_coverage(read_table(spark, folder, "purge_audit")).where("table_name = 'album_play_day'")
    return suspect_days(read_table(spark, folder, "album_play_day"), "date_time", start, end, ("user_id", "album_id"), purged)


ALBUM_REQUEST_IMPACT_SQL = f"""
WITH checked AS ({VALIDATE_REQUESTS_SQL}),
r AS (SELECT * FROM checked WHERE valid AND target_table = 'album_play_day'),
s AS (SELECT DISTINCT start_date, end_date FROM r),
u AS (
  SELECT s.start_date, s.end_date, user_id, count(*) FILTER (date_time >= s.start_date AND date_time < s.end_date) AS gone, count(*) AS n
  FROM s CROSS JOIN album_play_day GROUP BY ALL),
a AS (
  SELECT s.start_date, s.end_date, album_id, count(*) FILTER (date_time >= s.start_date AND date_time < s.end_date) AS gone, count(*) AS n
  FROM s CROSS JOIN album_play_day GROUP BY ALL),
us AS (SELECT start_date, end_date, count(*) FILTER (gone > 0) AS t, count(*) FILTER (gone = n) AS e FROM u GROUP BY ALL),
al AS (SELECT start_date, end_date, count(*) FILTER (gone > 0) AS t, count(*) FILTER (gone = n) AS e FROM a GROUP BY ALL)
SELECT request_id, us.t AS users_touched, us.e AS users_erased, al.t AS albums_touched, al.e AS albums_erased
FROM r JOIN us USING (start_date, end_date) JOIN al USING (start_date, end_date)
"""

ENTITIES = {"users": "user_id", "albums": "album_id"}


def album_request_impact(spark: SparkSession, folder: str) -> DataFrame:
    """How many users and albums each valid request on the album rollup would touch, and erase completely."""
    requests = validate_requests(read_table(spark, folder, "purge_requests")).where("valid AND target_table = 'album_play_day'")
    return request_impact(read_table(spark, folder, "album_play_day"), "date_time", requests, ENTITIES)


def album_erasure_estimate(spark: SparkSession, folder: str, start=START, end=END) -> DataFrame:
    """About how many users and albums a purge of the album rollup would touch and erase, from sketches of its days."""
    album = read_table(spark, folder, "album_play_day")
    found = [estimate_erased(day_sketches(album, "date_time", column), start, end).select(F.lit(kind).alias("kind"), "*")
             for kind, column in ENTITIES.items()]
    return found[0].unionByName(found[1])
