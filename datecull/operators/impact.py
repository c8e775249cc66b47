"""What purges would do to users and albums, one figure for each request or range.

Exact figures compare each entity's rows in a range with all its rows.  For ranges that are not
known beforehand, mergeable sketches of each day's entities are stored once, and any range is
answered from them without the table.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from datecull.functions.bounds import DayRange
from datecull.operators.joins import broadcast_if_small

#: Base-2 logarithm of the entities that a sketch keeps; 14 gives an error of about 1 % on large sets.
SKETCH_SIZE = 14


def request_impact(df: DataFrame, date_col: str, requests: DataFrame, entities: Mapping[str, str]) -> DataFrame:
    """``request_id`` and, for each kind of entity, ``<kind>_touched`` and ``<kind>_erased``.

    ``requests`` has ``request_id, start_date, end_date``; each is judged alone.  An entity is
    touched if the range holds any of its rows, and erased if it has no row elsewhere.  Null
    dates are never removed, and null ids are no entity.

    No request looks at the entities themselves.  An entity is touched exactly if one of its
    days lies in the range and its day before that doesn't, and erased exactly if its first and its
    last day lie there.  So the table is read once, to count entities by such pairs of days, and
    these counts grow with the calendar, not with the table.
    """
    ranges = requests.select("start_date", "end_date").distinct()
    figures = requests.select("request_id", "start_date", "end_date")
    start, end, day = F.col("start_date"), F.col("end_date"), F.col("day")
    for kind, id_col in entities.items():
        days = df.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("entity"), F.col(date_col).alias("day")).distinct()
        before = F.lag("day").over(Window.partitionBy("entity").orderBy("day"))
        steps = days.where(day.isNotNull()).withColumn("before", before).groupBy("day", "before").agg(F.count(F.lit(1)).alias("n"))
        spans = days.groupBy("entity").agg(
            F.min("day").alias("first"), F.max("day").alias("last"), F.bool_or(day.isNull()).alias("undated")).where(
            "NOT undated").groupBy("first", "last").agg(F.count(F.lit(1)).alias("n"))
        enters = (day >= start) & (day < end) & (F.col("before").isNull() | (F.col("before") < start))
        within = (F.col("first") >= start) & (F.col("last") < end)
        for what, pairs, hit in (("touched", steps, enters), ("erased", spans, within)):
            counted = pairs.join(broadcast_if_small(ranges), hit).groupBy("start_date", "end_date").agg(
                F.sum("n").alias(f"{kind}_{what}"))
            figures = figures.join(counted, ["start_date", "end_date"], "left")
    return figures.select("request_id", *[
        F.coalesce(f"{kind}_{what}", F.lit(0)).alias(f"{kind}_{what}") for kind in entities for what in ("touched", "erased")])


def day_sketches(df: DataFrame, date_col: str, id_col: str, size: int = SKETCH_SIZE) -> DataFrame:
    """``day, entities``: a mergeable sketch of the ids that each day holds, to be stored; rows without a date have a null day."""
    return df.groupBy(F.col(date_col).alias("day")).agg(F.theta_sketch_agg(id_col, size).alias("entities"))


def estimate_erased(sketches: DataFrame, start: date | str, end: date | str, size: int = SKETCH_SIZE) -> DataFrame:
    """``touched, erased``: about how many entities a purge of ``[start, end)`` would touch and erase.

    Reads one small row for each day, as stored from :func:`day_sketches`.
    """
    rng = DayRange.of(start, end)
    inside = F.coalesce((F.col("day") >= F.lit(rng.start)) & (F.col("day") < F.lit(rng.end)), F.lit(False))

    def merged(which: Column) -> Column:
        return F.theta_union_agg(F.when(which, F.col("entities")), size)

    both = sketches.agg(merged(inside).alias("gone"), merged(~inside).alias("left"))
    return both.select(F.theta_sketch_estimate("gone").alias("touched"), F.theta_sketch_estimate(
        F.theta_difference("gone", "left")).alias("erased"))
