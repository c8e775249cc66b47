"""Comparing two versions of a table by checksums of their days.

:func:`day_digests` boils a table down to one small row a day.  Stored beside a table, these rows
stand in for it in later comparisons: with a copy, a restored backup, or the table itself after a
purge.  Only days whose digests differ are then read in full.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from datecull.functions.bounds import DayRange
from datecull.functions.dates import DayMatcher
from datecull.operators.checks import purge_errors
from datecull.operators.selection import RangeSelection


def _value_hash(value: Column, kind: T.DataType) -> Column:
    """A 64-bit hash in which a null differs from every value, at any depth."""
    if isinstance(kind, T.StructType):
        value_hash = F.xxhash64(*[_value_hash(value[f.name], f.dataType) for f in kind.fields])
    elif isinstance(kind, T.ArrayType):
        value_hash = F.xxhash64(F.transform(value, lambda item: _value_hash(item, kind.elementType)))
    else:
        value_hash = F.xxhash64(value)
    return F.when(value.isNotNull(), F.xxhash64(F.lit(True), value_hash)).otherwise(F.lit(0))


def _day(df: DataFrame, date_col: str) -> Column:
    return DayMatcher.for_column(df, date_col, "day").day_key()


def day_digests(df: DataFrame, date_col: str) -> DataFrame:
    """``day, rows, checksum`` of every day of ``df``; rows on no day come under the null day.

    The checksum adds up a hash of each whole row, so neither the order of rows nor the files
    matter, while repeated rows do.  Columns are taken by name order.  Map columns can't be compared.
    """
    row = F.xxhash64(*[_value_hash(F.col(f"`{f.name}`"), f.dataType) for f in sorted(df.schema.fields, key=lambda f: f.name)])
    return df.select(_day(df, date_col).alias("day"), row.cast("decimal(28,0)").alias("row")).groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("row").alias("checksum"))


def month_digests(digests: DataFrame) -> DataFrame:
    """``month, rows, checksum``: the digests of days added up, to compare long histories at a glance."""
    return digests.groupBy(F.trunc("day", "month").cast("date").alias("month")).agg(
        F.sum("rows").alias("rows"), F.sum("checksum").cast("decimal(38,0)").alias("checksum"))


def changed_days(old: DataFrame, new: DataFrame) -> DataFrame:
    """``day, rows_old, rows_new`` of the days whose digests differ or that only one side has."""
    def side(digests: DataFrame, name: str, sign: int) -> DataFrame:
        return digests.select("day", *[F.when(F.lit(name == x), F.col("rows")).otherwise(0).alias(x) for x in ("rows_old", "rows_new")],
                              (F.col("checksum") * sign).cast("decimal(38,0)").alias("checksum"))

    return side(old, "rows_old", 1).unionByName(side(new, "rows_new", -1)).groupBy("day").agg(
        F.sum("rows_old").alias("rows_old"), F.sum("rows_new").alias("rows_new"), F.sum("checksum").alias("gap")
    ).where("rows_old <> rows_new OR gap <> 0").drop("gap")


def changed_rows(old: DataFrame, new: DataFrame, key_col: str, date_col: str, old_digests: DataFrame | None = None) -> DataFrame:
    """Rows ``lost``, ``changed`` or ``added`` from ``old`` to ``new``, as ``key_col, date_col, finding``.

    Both tables have the same columns and a unique ``key_col``.  Rows are compared only on days
    whose digests differ; with stored ``old_digests``, nothing else is read of ``old`` where files
    or partitions follow the date.  A row that moved to another day has changed.
    To check a purge, take the rows that it should have kept as ``old``.
    """
    days = changed_days(day_digests(old, date_col) if old_digests is None else old_digests, day_digests(new, date_col))
    found = [r["day"] for r in days.select("day").collect()]
    dated = [d for d in found if d is not None]

    def affected(df: DataFrame) -> DataFrame:
        day = _day(df, date_col)
        chosen = day.isNull() if None in found else F.lit(False)
        if dated:
            # The range lets the scan skip files for every type of date column.
            span = RangeSelection(date_col, DayRange(min(dated), max(dated) + timedelta(days=1)), "day")
            chosen = chosen | (span.hit(df) & day.isin(dated))
        return df.where(chosen)

    # An empty range: no row was meant to go.
    return purge_errors(affected(old), affected(new), key_col, date_col, "2000-01-01", "2000-01-01")
