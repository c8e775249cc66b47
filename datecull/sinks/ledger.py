"""A stored ledger of rows per day, kept current by loads and purges.

Planning a purge needs the rows of each day, and counting them reads the date column of the
whole table.  The ledger stores these counts: every load adds those of its own rows, every
purge those it removed, and a reader sums up one small row for each load and day.

Entries are only ever appended, each under the id of its load or purge, in one file.  An id that
is there already is skipped, so a repeated job changes nothing.  For tables that only grow,
:meth:`DayLedger.add_new_files` takes each data file as a load and reads only files that
were not counted yet.  One job may write to a ledger at a time.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from datecull.functions.dates import DayMatcher
from datecull.operators.joins import broadcast_if_bounded
from datecull.operators.selection import DaySelection

ENTRIES = "source string, purged boolean, day date, rows bigint"


class DayLedger:
    """Rows loaded, purged and left for each day of one table's date column.

    ``match`` says which values belong to a day, as for purges.  Values that belong to
    none, nulls included, are counted under the null day.
    """

    def __init__(self, spark: SparkSession, path: str, date_col: str, match: str = "exact", time_zone: str | None = None):
        self.spark, self.path, self.date_col, self.match, self.time_zone = spark, path, date_col, match, time_zone

    def entries(self) -> DataFrame:
        """``source, purged, day, rows`` as appended; a source without rows has one entry of 0 rows."""
        try:
            self.spark.read.parquet(self.path).schema
        except AnalysisException:
            return self.spark.createDataFrame([], ENTRIES)
        return self.spark.read.schema(ENTRIES).parquet(self.path)

    def has(self, source: str) -> bool:
        """Whether the load or purge of this id is in the ledger."""
        return not self.entries().where(F.col("source") == source).isEmpty()

    def _append(self, counts: DataFrame) -> None:
        # A single file appears at once or not at all.
        counts.select("source", "purged", "day", F.col("rows").cast("long")).coalesce(1).write.mode("append").parquet(self.path)

    def _counted(self, rows: DataFrame, *keys) -> DataFrame:
        day = DayMatcher.for_column(rows, self.date_col, self.match, self.time_zone).day_key()
        return rows.select(*keys, day.alias("day")).groupBy("source", "day").agg(F.count(F.lit(1)).alias("rows")).withColumn(
            "purged", F.lit(False))

    def _nothing(self, source: str, purged: bool) -> DataFrame:
        return self.spark.createDataFrame([(source, purged, None, 0)], ENTRIES)

    def add_load(self, load: str, rows: DataFrame) -> bool:
        """Count the rows of one load; False if the ledger has it already.  Only ``rows`` are read."""
        if self.has(load):
            return False
        self._append(self._counted(rows, F.lit(load).alias("source")).unionByName(self._nothing(load, False)))
        return True

    def add_new_files(self, folder: str) -> int:
        """Count the data files of a growing Parquet folder that were not counted yet; the number of such files."""
        table = self.spark.read.parquet(folder)
        paths = {unquote(path).rsplit("/", 1)[-1]: path for path in table.inputFiles()}
        known = {row["source"] for row in self.entries().where(~F.col("purged")).select("source").distinct().toLocalIterator()
                 if row["source"] in paths}
        new = [path for name, path in paths.items() if name not in known]
        if new:
            rows = self.spark.read.schema(table.schema).parquet(*new)
            self._append(self._counted(rows, F.col("_metadata.file_name").alias("source")))
        return len(new)

    def add_purge(self, purge: str, selection: DaySelection) -> bool:
        """Record that all rows of the selected days were removed; False if the ledger has this purge already.

        The counts are taken from the ledger, so the table isn't read.
        """
        if self.has(purge):
            return False
        gone = selection.select_days(self.read().where("day IS NOT NULL AND rows_now > 0"))
        self._append(gone.select(F.lit(purge).alias("source"), F.lit(True).alias("purged"), "day", F.col("rows_now").alias("rows"))
                     .unionByName(self._nothing(purge, True)))
        return True

    def read(self) -> DataFrame:
        """``day, rows_loaded, rows_purged, rows_now`` for every day that ever had rows."""
        purged = F.when(F.col("purged"), F.col("rows")).otherwise(0)
        sums = self.entries().where("rows > 0").groupBy("day").agg(
            F.sum(F.col("rows") - purged).alias("rows_loaded"), F.sum(purged).alias("rows_purged"))
        return sums.withColumn("rows_now", F.col("rows_loaded") - F.col("rows_purged"))

    def report(self, selection: DaySelection) -> DataFrame:
        """``day, rows_matched`` for every selected day, as a dry run over the table would count them."""
        days, now = selection.days(self.spark), self.read().select(F.col("day").alias("its_day"), "rows_now")
        return days.join(broadcast_if_bounded(now, now.count()), F.col("day") == F.col("its_day"), "left").select(
            "day", F.coalesce("rows_now", F.lit(0)).alias("rows_matched"))
