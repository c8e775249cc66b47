"""A stream that keeps purged days purged while the audit trail grows.

Rows of purged days go on arriving, late or replayed, and would bring the days back.  The guard
reads the audit trail again for every micro-batch and holds back each row that a deletion
logged before the row's arrival covers.  All other rows are delivered.  Held rows are stored
apart, unchanged, so that nothing is lost.

Each batch writes folders of its own, named by the stream's checkpoint and the batch's number.
A batch that is run again after a stop writes them again, so no row is lost or repeated.
Readers use :func:`read_guarded`.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from datecull.operators.audit import mark_late_rows
from datecull.sinks.audit import AuditTrail

BATCH = "guard_batch"
_LATE = "guard_late"


def start_purge_guard(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    table_name: str,
    audit_path: str,
    sink_dir: str,
    held_dir: str,
    checkpoint_dir: str,
    date_col: str = "date_time",
    arrival_col: str = "logged_at",
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Start delivering the rows of ``source_dir`` that no logged deletion covers, and return the running query.

    ``table_name`` is the table's name in the trail.  With ``interval`` the query runs until
    it is stopped; without, it takes the files present now.  A restart names the same
    folders; with a new checkpoint, all files are delivered once more beside what is there.
    """
    trail = AuditTrail(spark, audit_path)
    stream = hashlib.md5(checkpoint_dir.rstrip("/").encode()).hexdigest()[:12]

    def deliver(batch: DataFrame, number: int) -> None:
        marked = mark_late_rows(batch, trail.read(), table_name, _LATE, date_col, arrival_col).persist()
        try:
            for late, folder in ((False, sink_dir), (True, held_dir)):
                marked.where(F.col(_LATE) == late).drop(_LATE).write.mode("overwrite").parquet(
                    f"{folder.rstrip('/')}/{BATCH}={stream}-{number}")
        finally:
            marked.unpersist()

    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    writer = reader.parquet(source_dir).writeStream.foreachBatch(deliver).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)).start()


def read_guarded(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """All rows that a guard delivered to, or held in, ``folder``."""
    try:
        spark.read.parquet(folder).schema
    except AnalysisException:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder).select(*schema.names)
