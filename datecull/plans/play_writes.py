"""Writing jobs over a folder of the play tables that need no catalog table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from datecull.plans.play_jobs import END, START
from datecull.functions.bounds import DayRange
from datecull.operators.selection import RangeSelection
from datecull.sinks.files import archive_matches, sink_rewrite
from datecull.workspace import new_work_dir

ALBUM_CLEAN_COPY_SQL = """
SELECT * FROM album_play_day
WHERE date_time IS NULL OR date_time < DATE '2016-07-11' OR date_time >= DATE '2017-05-01'
"""


def album_clean_copy(
    spark: SparkSession, folder: str, dest: str | None = None, start: str = START, end: str = END
) -> DataFrame:
    """Write the album rollup without the range to a new folder and return the copy read back.

    ``dest`` defaults to a fresh folder under the session's shared work
    folder.  The source folder is never modified.
    """
    source = f"{folder.rstrip('/')}/album_play_day.parquet"
    dest = dest or new_work_dir(spark, "album-clean-copy")
    return sink_rewrite(spark, source, "date_time", start, end, dest)


ALBUM_ARCHIVE_SQL = """
SELECT * FROM album_play_day
WHERE date_time >= DATE '2016-07-11' AND date_time < DATE '2017-05-01'
"""


def album_archive(
    spark: SparkSession, folder: str, dest: str | None = None, start: str = START, end: str = END
) -> DataFrame:
    """Archive the album rollup rows a purge of the range removes, verified per day, and return the archive."""
    source = f"{folder.rstrip('/')}/album_play_day.parquet"
    dest = dest or new_work_dir(spark, "album-archive")
    selection = RangeSelection("date_time", DayRange.of(start, end))
    return archive_matches(spark, source, selection, dest)
