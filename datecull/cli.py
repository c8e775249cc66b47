"""Command line for scheduled purges: ``python -m datecull.cli <command> ...``.

Commands (all take ``--table`` and ``--date-col``; bounds are ``YYYY-MM-DD``,
start inclusive, end exclusive):

* ``report``  print the per-day dry run; changes nothing
* ``purge``   audited purge of a managed table (``--chunk month`` for one run per month,
  ``--before DAY`` instead of ``--start``/``--end`` for every day before a cutoff)
* ``resume``  finish an interrupted run from the audit trail (``--run-id``)
* ``copy``    write a cleaned copy of a Parquet folder (``--path``, ``--dest``; ``--audit`` to log it)
* ``requests`` validate and run a table of purge requests (``--requests``, ``--map name=table``)

Run it with ``spark-submit`` (or plain ``python`` for a local session); the
session's own settings (checkpoint folder, shuffle partitions) are used.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from datecull.operators.reports import purge_report
from datecull.plans.requests_batch import run_requests
from datecull.plans.retention import chunked_purge, purge_before, resume_purge, run_purge, run_purge_copy
from datecull.sinks.files import sink_rewrite
from datecull.sources.tables import scan_table


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="datecull", description="Purge date ranges from tables.")
    sub = parser.add_subparsers(dest="command", required=True)

    def common(p, bounds=True, table=True, required=True):
        if table:
            p.add_argument("--table", required=True, help="catalog table name")
        p.add_argument("--date-col", default="date_time")
        p.add_argument("--match", choices=["exact", "day"], default="exact")
        p.add_argument("--time-zone", default=None, help="zone for timestamp (instant) columns")
        if bounds:
            p.add_argument("--start", required=required)
            p.add_argument("--end", required=required)

    common(sub.add_parser("report", help="per-day dry run"))
    purge = sub.add_parser("purge", help="audited purge of a managed table")
    common(purge, required=False)
    purge.add_argument("--before", default=None, help="purge every day before this one (instead of --start/--end)")
    purge.add_argument("--audit", required=True, help="audit trail folder")
    purge.add_argument("--chunk", choices=["none", "month", "week"], default="none")
    resume = sub.add_parser("resume", help="finish an interrupted run")
    common(resume, bounds=False)
    resume.add_argument("--audit", required=True)
    resume.add_argument("--run-id", required=True)
    copy = sub.add_parser("copy", help="cleaned copy of a Parquet folder")
    common(copy, table=False)
    copy.add_argument("--path", required=True)
    copy.add_argument("--dest", required=True)
    copy.add_argument("--audit", default=None, help="audit trail folder (optional)")
    batch = sub.add_parser("requests", help="run a table of purge requests")
    common(batch, bounds=False, table=False)
    batch.add_argument("--requests", required=True, help="catalog table of purge requests")
    batch.add_argument("--map", action="append", required=True, metavar="NAME=TABLE",
                       help="request table name and the catalog table it purges (repeatable)")
    batch.add_argument("--audit", required=True)
    return parser


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = _parser()
    args = parser.parse_args(argv)
    if args.command == "purge":
        has_range = args.start is not None and args.end is not None
        no_range = args.start is None and args.end is None
        if not (has_range and args.before is None or no_range and args.before is not None):
            parser.error("purge takes either --start and --end, or --before")
    # A batch purge needs no web UI.
    spark = spark or SparkSession.builder.appName("datecull").config("spark.ui.enabled", "false").getOrCreate()
    if args.command == "report":
        df = scan_table(spark, table=args.table, date_col=args.date_col)
        report = purge_report(df, args.date_col, args.start, args.end, args.match, args.time_zone)
        for row in report.orderBy("day").toLocalIterator():
            print(f"{row['day'].isoformat()}\t{row['rows_matched']}")
    elif args.command == "purge" and args.before is not None:
        result = purge_before(spark, args.table, args.date_col, args.before, args.audit, args.match, args.time_zone)
        print(f"{result.run_id}\t{result.table}\t{result.method}\t{result.remaining}")
    elif args.command == "purge":
        if args.chunk == "none":
            results = run_purge(
                spark, args.table, args.date_col, args.start, args.end, args.audit, args.match, args.time_zone
            )
        else:
            results = chunked_purge(
                spark, args.table, args.date_col, args.start, args.end, args.audit, args.match, args.time_zone,
                period=args.chunk,
            )
        for result in results if isinstance(results, list) else [results]:
            print(f"{result.run_id}\t{result.table}\t{result.method}\t{result.remaining}")
    elif args.command == "resume":
        result = resume_purge(spark, args.table, args.date_col, args.audit, args.run_id, args.match, args.time_zone)
        print(f"{result.run_id}\t{result.table}\t{result.method}")
    elif args.command == "copy":
        if args.audit:
            result = run_purge_copy(
                spark, args.path, args.dest, args.date_col, args.start, args.end, args.audit, args.match, args.time_zone
            )
            print(f"{result.run_id}\t{args.dest}\t{spark.read.parquet(args.dest).count()}")
        else:
            out = sink_rewrite(
                spark, args.path, args.date_col, args.start, args.end, args.dest, args.match, args.time_zone
            )
            print(f"{args.dest}\t{out.count()}")
    else:
        tables = dict(item.split("=", 1) for item in args.map)
        date_cols = {name: args.date_col for name in tables}
        result = run_requests(spark, spark.table(args.requests), tables, args.audit, date_cols, args.time_zone)
        for row in result.orderBy("request_id").toLocalIterator():
            print(f"{row['request_id']}\t{row['ran']}\t{row['reason'] or ''}\t{row['rows_matched']}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
