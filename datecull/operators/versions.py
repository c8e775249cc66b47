"""Rows that a later load of the same fact has replaced."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from datecull.operators.joins import broadcast_if_bounded
from datecull.sinks.by_file import FilePurge, purge_by_file
from datecull.workspace import new_work_dir


def superseded_rows(df: DataFrame, id_col: str, fact_cols: Sequence[str], order_cols: Sequence[str]) -> DataFrame:
    """``id_col`` of every row of ``df`` that isn't the last load of its fact.

    Rows with equal ``fact_cols`` are loads of one fact; the last one is the greatest by
    ``order_cols``, then by the unique ``id_col``.  Rows with a null in ``fact_cols`` stand
    for no fact.  Only facts loaded more than once are joined back to the table; each is
    one row, however often it was loaded.
    """
    whole = df.where(reduce(and_, [F.col(c).isNotNull() for c in fact_cols]))
    last = whole.groupBy(*fact_cols).agg(
        F.count(F.lit(1)).alias("loads"), F.max(F.struct(*order_cols, id_col))[id_col].alias("last_id")).where("loads > 1")
    path = new_work_dir(df.sparkSession, "facts")
    last.drop("loads").write.parquet(path)
    last = df.sparkSession.read.schema(last.drop("loads").schema).parquet(path)
    return whole.join(broadcast_if_bounded(last, last.count()), list(fact_cols)).where(
        F.col(id_col) != F.col("last_id")).select(id_col)


class ListedRows:
    """A selection of rows by their unique key, for purges by file."""

    def __init__(self, id_col: str, ids: DataFrame) -> None:
        path = new_work_dir(ids.sparkSession, "rows")
        ids.select(id_col).write.parquet(path)
        self.id_col = id_col
        stored = ids.sparkSession.read.schema(ids.select(id_col).schema).parquet(path)
        self.ids = broadcast_if_bounded(stored, stored.count())

    def matched(self, df: DataFrame) -> DataFrame:
        return df.join(self.ids, self.id_col, "left_semi")

    def survivors(self, df: DataFrame) -> DataFrame:
        return df.join(self.ids, self.id_col, "left_anti")


def drop_superseded_rows(
    spark: SparkSession, table: str, id_col: str, fact_cols: Sequence[str], order_cols: Sequence[str]
) -> FilePurge:
    """Delete the superseded rows of a managed, unpartitioned table; only files that hold any are replaced.

    The table stays as it is if writing fails; a rerun changes nothing.
    """
    return purge_by_file(spark, table, ListedRows(id_col, superseded_rows(spark.table(table), id_col, fact_cols, order_cols)))
