"""datecull: purge date ranges from large tables with Spark.

The most used entry points:

* ``purge_range`` / ``match_range`` / ``delete_days``: the rows a purge keeps or removes
* ``purge_report``: per-day dry run, empty days included
* ``run_purge``: an audited, permanent purge of a managed table
* ``sink_rewrite``: a cleaned copy of a Parquet folder
"""

from datecull.functions.bounds import DayRange, parse_day
from datecull.operators.purge import day_series, delete_day, delete_days, match_day, match_range, purge_range
from datecull.operators.reports import purge_report

__all__ = [
    "DayRange",
    "day_series",
    "delete_day",
    "delete_days",
    "match_day",
    "match_range",
    "parse_day",
    "purge_range",
    "purge_report",
]
