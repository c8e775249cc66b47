"""Purging a stream of incoming rows with Structured Streaming.

``stream_purge_filter`` delivers every row that is not on a purged day to a
Parquet folder.  The file sink records committed batches in its own log and
the checkpoint records consumed input files, so a stopped stream restarts
where it left off with no loss and no repeats.  There is no watermark: a row
is never dropped for arriving late.

``stream_purge_report`` keeps a running per-day count of the rows a purge
removes.  Its state holds one count per day of the purge range, so it stays
bounded however long the stream runs, and late rows count whenever they
arrive.  Each micro-batch writes the complete current counts to its own
epoch folder (idempotent on replay); readers take the newest one.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from datecull.functions.bounds import DayRange
from datecull.operators.selection import RangeSelection


def _source(spark: SparkSession, source_dir: str, schema: StructType, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(source_dir)


def start_purge_filter(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    date_col: str,
    start,
    end,
    sink_dir: str,
    checkpoint_dir: str,
    match: str = "day",
    time_zone: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Start the purge filter and return the running query.

    With ``interval`` (for example ``'1 minute'``) the query keeps running and
    picks up new files every interval until stopped; without it, it processes
    the files present now and stops.
    """
    selection = RangeSelection(date_col, DayRange.of(start, end), match, time_zone)
    kept = selection.survivors(_source(spark, source_dir, schema, files_per_batch))
    writer = (
        kept.writeStream.format("parquet")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    writer = writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)
    return writer.start()


def stream_purge_filter(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    date_col: str,
    start,
    end,
    sink_dir: str,
    checkpoint_dir: str,
    match: str = "day",
    time_zone: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Process every file now in ``source_dir`` and stop; rerun to pick up new files."""
    start_purge_filter(
        spark, source_dir, schema, date_col, start, end, sink_dir, checkpoint_dir, match, time_zone, files_per_batch
    ).awaitTermination()


def _newest_epoch(spark: SparkSession, sink_dir: str) -> int:
    """The largest epoch with stored counts, or -1."""
    try:
        newest = spark.read.parquet(sink_dir).agg(F.max("epoch")).first()[0]
    except AnalysisException:
        return -1
    return -1 if newest is None else int(newest)


def stream_purge_report(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    date_col: str,
    start,
    end,
    sink_dir: str,
    checkpoint_dir: str,
    match: str = "day",
    time_zone: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Update the per-day counts of purged rows with every file now in ``source_dir``.

    With a new ``checkpoint_dir`` the counts start afresh and replace the earlier ones.
    """
    selection = RangeSelection(date_col, DayRange.of(start, end), match, time_zone)
    stream = _source(spark, source_dir, schema, files_per_batch)
    m = selection.matcher(stream, match)
    counts = (
        selection.matched(stream)
        .groupBy(m.day_key().alias("day"))
        .agg(F.count(F.lit(1)).alias("rows_matched"))
    )
    base = sink_dir.rstrip("/")
    first = _newest_epoch(spark, base) + 1  # a new checkpoint numbers its batches from 0 again

    def write_epoch(batch: DataFrame, epoch_id: int) -> None:
        # The exchange keeps one task for each partition of the state; only the finished counts meet in one file.
        batch.repartition(1).write.mode("overwrite").parquet(f"{base}/epoch={first + epoch_id:012d}")

    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(write_epoch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_stream_report(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The newest committed ``(day, rows_matched)`` counts written by :func:`stream_purge_report`.

    Each epoch folder is a partition ``epoch=N``; folders whose write never
    committed hold no data files and are not listed.  The counts are at most
    one row per day of the range per epoch.
    """
    try:
        epochs = spark.read.parquet(sink_dir)
    except AnalysisException:
        return spark.createDataFrame([], "day date, rows_matched bigint")
    latest = epochs.agg(F.max("epoch")).first()[0]
    return epochs.where(F.col("epoch") == F.lit(latest)).select("day", "rows_matched")
