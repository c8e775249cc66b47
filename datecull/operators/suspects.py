"""Days that look wrong before a purge or a rebuild: purged, missing, loaded twice, too heavy or too light."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from datecull.functions.bounds import DayRange
from datecull.operators.joins import broadcast_if_bounded
from datecull.operators.purge import range_days

WEEKS = 4
HEAVY = 3


def suspect_days(df: DataFrame, date_col: str, start, end, fact_cols: Sequence[str], purged: DataFrame) -> DataFrame:
    """``day, rows, usual_rows, finding`` for the days of ``[start, end)`` with a finding.

    ``usual_rows`` is the median of the same weekday in the four weeks before and the four
    after.  The first finding that applies counts: ``purged`` (the day is in ``purged``),
    ``missing`` (no rows), ``doubled`` (at least half of the rows share their ``fact_cols``
    with another row of the day), ``heavy`` and ``light`` (three times the usual rows, or a
    third of them, is exceeded or not reached).

    ``date_col`` is a date.  The table is read once, for the range and four weeks around it,
    and counted before it is shuffled; all that follows has a row for each day.
    """
    rng = DayRange.of(start, end)
    around = timedelta(weeks=WEEKS)
    day = F.col(date_col)
    facts = df.where((day >= F.lit(rng.start - around)) & (day < F.lit(rng.end + around))).groupBy(
        day.alias("day"), *fact_cols).agg(F.count(F.lit(1)).alias("n"))
    counts = facts.groupBy("day").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)).alias("repeated"))
    offsets = [7 * week for week in range(-WEEKS, WEEKS + 1)]
    spread = counts.select("day", "rows", "repeated", F.explode(F.array(*map(F.lit, offsets))).alias("offset"))
    own = F.col("offset") == 0
    seen = spread.groupBy(F.date_add("day", F.col("offset")).alias("seen_day")).agg(
        F.sum(F.when(own, F.col("rows"))).alias("rows"), F.sum(F.when(own, F.col("repeated"))).alias("repeated"),
        F.collect_list(F.when(~own, F.col("rows"))).alias("others"))
    bound = rng.n_days + 4 * around.days
    days = range_days(df.sparkSession, rng).join(broadcast_if_bounded(seen, bound), F.col("day") == F.col("seen_day"), "left")
    # Weeks without rows count as 0.
    others = F.coalesce("others", F.array().cast("array<bigint>"))
    padded = F.sort_array(F.concat(others, F.array_repeat(F.lit(0).cast("long"), 2 * WEEKS - F.size(others))))
    gone = purged.select(F.col("day").alias("gone_day")).where("gone_day IS NOT NULL").distinct()
    listed = days.join(gone, F.col("day") == F.col("gone_day"), "left").select(
        "day", F.coalesce("rows", F.lit(0)).alias("rows"), "repeated", F.col("gone_day").isNotNull().alias("gone"),
        ((padded[WEEKS - 1] + padded[WEEKS]) / 2).cast("double").alias("usual_rows"))
    rows, usual = F.col("rows"), F.col("usual_rows")
    finding = (F.when(F.col("gone"), "purged").when(rows == 0, "missing").when(2 * F.col("repeated") >= rows, "doubled")
               .when(rows > HEAVY * usual, "heavy").when(HEAVY * rows < usual, "light"))
    return listed.select("day", "rows", "usual_rows", finding.alias("finding")).where("finding IS NOT NULL")
