"""Binding the purge target: a catalog table or a Parquet folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from datecull.functions.dates import column_kind


def scan_table(
    spark: SparkSession,
    table: str | None = None,
    path: str | None = None,
    date_col: str = "date_time",
) -> DataFrame:
    """Return the target table unchanged after checking its date column.

    Exactly one of ``table`` (a catalog name) or ``path`` (a Parquet folder)
    must be given; the one named is the one read.  The date column must exist
    and be a date, timestamp, timestamp_ntz or string; otherwise ``ValueError``
    or ``TypeError`` is raised from the schema alone, before rows are read.
    """
    if (table is None) == (path is None):
        raise ValueError("give exactly one of table or path")
    df = spark.table(table) if table is not None else spark.read.parquet(path)
    column_kind(df, date_col)
    return df
