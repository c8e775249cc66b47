"""Converting a text date column to real dates.

An exact purge matches strict ``YYYY-MM-DD`` text only, so rows in other spellings outlive it.
After this conversion every row that names a day is purged with its day, and the date column can
prune files and partitions.  Rows that name no day are kept apart, for someone to look at.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from datecull.functions.dates import STRING, column_kind, spelled_day
from datecull.sinks.tables import ConcurrentChangeError, quote_table


class Conversion(NamedTuple):
    converted: int
    quarantined: int


def convert_text_dates(spark: SparkSession, df: DataFrame, date_col: str, table: str, quarantine: str) -> Conversion:
    """Write ``df`` to the new table ``table`` with ``date_col`` as a date, and all other rows to ``quarantine``.

    :func:`~datecull.functions.dates.spelled_day` says which text names a day.  Other columns,
    repeated rows and quarantined texts stay as they are, and so does the source.  Null dates are
    quarantined.  The rows of both tables must add up to those of ``df``; otherwise, as after any
    other error, the tables written here are dropped again.  Both tables must be new.
    """
    if column_kind(df, date_col) != STRING:
        raise TypeError(f"{date_col!r} is not a text column")
    for name in (table, quarantine):
        if spark.catalog.tableExists(name):
            raise ValueError(f"table {name} exists already")
    day, written = spelled_day(F.col(date_col)), []
    parts = ((quarantine, df.where(day.isNull())), (table, df.where(day.isNotNull()).withColumn(date_col, day)))
    try:
        for name, rows in parts:
            rows.write.format("parquet").saveAsTable(name)
            written.append(name)
        left, converted = (spark.table(name).count() for name in written)
        if left + converted != df.count():
            raise ConcurrentChangeError(f"the source of {table} changed while it was being converted")
    except BaseException:
        for name in written:
            spark.sql(f"DROP TABLE IF EXISTS {quote_table(name)}")
        raise
    return Conversion(converted, left)
