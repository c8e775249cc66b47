"""The clustered layout keeps all rows and touches few files; impact figures agree with a count by hand."""

import random
import uuid
from collections import defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from datecull.operators.impact import day_sketches, estimate_erased, request_impact
from datecull.sinks.clustering import files_touched, write_clustered


def test_clustered_files_serve_both_columns(spark):
    name, start = f"curve_{uuid.uuid4().hex[:8]}", date(2016, 1, 1)
    frame = spark.range(20_000).select(
        "id", F.date_add(F.lit(start), F.pmod(F.xxhash64("id"), F.lit(365)).cast("int")).alias("day"),
        # One user holds a tenth of the rows.
        F.when(F.col("id") % 10 == 0, 7).otherwise(F.pmod(F.xxhash64("id", F.lit(1)), F.lit(900))).cast("long").alias("user"))
    frame = frame.unionByName(spark.range(50).select("id", F.lit(None).cast("date").alias("day"), F.lit(None).cast("long").alias("user")))
    write_clustered(frame, name, "day", "user", 64)
    stored = spark.table(name)
    assert stored.exceptAll(frame).count() == frame.exceptAll(stored).count() == 0
    probes = {f"week {w}": ("day", start + timedelta(weeks=w), start + timedelta(weeks=w + 1)) for w in (0, 20, 51)}
    probes |= {f"user {u}": ("user", u, u + 1) for u in (0, 7, 450, 899)}
    for row in files_touched(stored, probes).collect():
        column, low, high = probes[row.probe]
        assert row.rows_matched == frame.where((F.col(column) >= F.lit(low)) & (F.col(column) < F.lit(high))).count()
        assert 0 < row.files_touched <= row.files_total / 3 and row.files_total >= 60
    with pytest.raises(TypeError):
        write_clustered(frame.withColumn("day", F.lit("x")), "never", "day", "user", 4)


def test_impact_of_requests(spark):
    draw, first = random.Random(3), date(2016, 1, 1)
    rows = [(draw.choice([None, *range(40)]), None if draw.random() < 0.02 else first + timedelta(days=draw.randint(0, 60)))
            for _ in range(150)]
    requests = [(i, first + timedelta(days=draw.randint(-5, 50)), draw.randint(-3, 60)) for i in range(40)]
    requests = [(i, s, s + timedelta(days=n)) for i, s, n in requests] + [(90, date(1, 1, 1), date(9999, 1, 1))]
    requests.append((91, *requests[0][1:]))
    frame = spark.createDataFrame(rows, "user_id long, day date")
    own = defaultdict(list)
    for user, day in rows:
        if user is not None:
            own[user].append(day)
    want = {}
    for i, start, end in requests:
        hit = {u: [d is not None and start <= d < end for d in days] for u, days in own.items()}
        want[i] = (sum(map(any, hit.values())), sum(map(all, hit.values())))
    asked = spark.createDataFrame(requests, "request_id long, start_date date, end_date date")
    found = request_impact(frame, "day", asked, {"users": "user_id"}).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == want and len(found) == len(want)
    assert request_impact(frame.limit(0), "day", asked, {"users": "user_id"}).where("users_touched = 0").count() == len(want)


def test_estimates_from_daily_sketches(spark):
    # Every third user has plays in the range alone; the sketches are smaller than the sets.
    frame = spark.range(60_000).select(
        "id", F.explode(F.when(F.col("id") % 3 == 0, F.array(F.lit(date(2016, 7, 12)), F.lit(date(2016, 7, 13)))).otherwise(
            F.array(F.lit(date(2016, 7, 12)), F.lit(date(2016, 8, 1))))).alias("day"))
    frame = frame.unionByName(spark.range(0, 300, 3).select("id", F.lit(None).cast("date").alias("day")))
    row = estimate_erased(day_sketches(frame, "day", "id"), "2016-07-11", "2016-07-20").first()
    assert row.touched == pytest.approx(60_000, rel=0.03) and row.erased == pytest.approx(19_900, rel=0.06)
    empty = estimate_erased(day_sketches(frame.limit(0), "day", "id"), "2016-07-11", "2016-07-20").first()
    assert tuple(empty) == (0, 0)
