"""Keeping monthly totals of the days that a purge deletes.

Deleting old daily rows also deletes a listener's history.  :class:`MonthlyTotals` stores what is
left worth knowing, one row for each key and month, and :func:`condense_and_purge` deletes the
daily rows only once that is stored.

Each stored entry carries its days as a bit mask.  A day of a key that is in the mask is never
counted again, so a rerun after a stop at any point, a rerun on the purged table and a day that is
loaded again later all leave the totals right, without a record of how far a run came.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from datecull.functions.bounds import DayRange
from datecull.operators.selection import DaySelection, RangeSelection
from datecull.plans.retention import PurgeResult, run_purge


class MonthlyTotals:
    """Stored totals of ``sums`` for each combination of ``key_cols`` and calendar month.

    Rows with equal keys and day are loads of one fact, of which only the greatest by
    ``order_cols`` counts; the last of these columns should be unique.  ``sums`` maps a name to
    the whole number that a row adds to it; null adds nothing.  One job may write at a time.
    """

    def __init__(self, spark: SparkSession, path: str, key_cols: Sequence[str], order_cols: Sequence[str], sums: Mapping[str, Column]):
        self.spark, self.path, self.sums = spark, path, dict(sums)
        self.key_cols, self.order_cols = list(key_cols), list(order_cols)

    def _stored(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return None
            raise

    def _facts(self, df: DataFrame, selection: DaySelection) -> DataFrame:
        """``key, day, sums`` of the last load of every selected fact."""
        day = selection.matcher(df, "day").day_key()
        added = F.struct(*[F.coalesce(c.cast("long"), F.lit(0)).alias(name) for name, c in self.sums.items()])
        rows = selection.matched(df).select(
            F.struct(*self.key_cols).alias("key"), day.alias("day"), F.struct(F.struct(*self.order_cols), added.alias("sums")).alias("load"))
        return rows.groupBy("key", "day").agg(F.max("load")["sums"].alias("sums"))

    def add(self, df: DataFrame, selection: DaySelection) -> None:
        """Add the facts of the selected days that aren't in the totals yet."""
        facts = self._facts(df, selection).withColumn("month", F.trunc("day", "month").cast("date"))
        bit = F.call_function("shiftleft", F.lit(1), F.dayofmonth("day") - 1)
        stored = self._stored()
        if stored is not None:
            known = stored.groupBy(F.struct(*self.key_cols).alias("its_key"), F.col("month").alias("its_month")).agg(
                F.bit_or("day_bits").alias("known"))
            counted = (F.col("key") == F.col("its_key")) & (F.col("month") == F.col("its_month")) & (F.col("known").bitwiseAND(bit) != 0)
            facts = facts.join(known, counted, "left_anti")
        facts.groupBy("key", "month").agg(
            F.bit_or(bit).alias("day_bits"), *[F.sum(f"sums.{name}").alias(name) for name in self.sums]
        ).select("key.*", "month", "day_bits", *self.sums).write.mode("append").parquet(self.path)

    def read(self) -> DataFrame:
        """Keys, ``month`` (its first day), ``days`` and the sums, one row for each key and month with facts."""
        stored = self._stored()
        if stored is None:
            raise ValueError(f"no totals are stored in {self.path}")
        return stored.groupBy(*self.key_cols, "month").agg(
            F.bit_count(F.bit_or("day_bits")).cast("long").alias("days"), *[F.sum(name).alias(name) for name in self.sums])


def condense_and_purge(
    spark: SparkSession,
    table: str,
    totals: MonthlyTotals,
    date_col: str,
    start,
    end,
    audit_path: str,
    match: str = "exact",
    time_zone: str | None = None,
    logged_name: str | None = None,
    by_file: bool = False,
) -> PurgeResult:
    """Store the monthly totals of ``[start, end)``, then purge these days from ``table`` with :func:`run_purge`.

    If storing fails, the table is left as it is.  Loads into the range must pause meanwhile, as a
    row that arrives between the two steps would be deleted without being counted.
    """
    selection = RangeSelection(date_col, DayRange.of(start, end), match, time_zone)
    totals.add(spark.table(table), selection)
    return run_purge(spark, table, date_col, start, end, audit_path, match, time_zone, logged_name=logged_name, by_file=by_file)
