"""Monthly totals that outlive a purge, and comparing tables by digests of their days, on small made-up rows."""

import random
from collections import defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from datecull.functions.bounds import DayRange
from datecull.operators.digests import changed_days, changed_rows, day_digests, month_digests
from datecull.operators.selection import RangeSelection
from datecull.plans.condense import MonthlyTotals, condense_and_purge
from datecull.workspace import new_run_id, new_work_dir

SCHEMA = "id long, user_id long, day date, loaded int, plays int"
START, END = date(2016, 7, 11), date(2016, 9, 2)


def loads(seed, n, first_id=0):
    draw = random.Random(seed)
    return [(first_id + i, draw.choice([None, 1, 1, 1, 2, 3]), draw.choice([None, *(date(2016, 7, 1) + timedelta(days=d) for d in range(80))]),
             draw.randint(1, 4), draw.choice([None, 0, 5, 7])) for i in range(n)]


def brute_totals(rows):
    last = {}
    for row in sorted(rows, key=lambda r: (r[3], r[0])):
        if row[2] and START <= row[2] < END:
            last[row[1], row[2]] = row[4] or 0
    months = defaultdict(list)
    for (user, day), plays in last.items():
        months[user, day.replace(day=1)].append(plays)
    return {(user, month, len(plays), sum(plays)) for (user, month), plays in months.items()}


def new_table(spark, rows):
    table = f"plays_{new_run_id().replace('-', '_')}"
    spark.createDataFrame(rows, SCHEMA).write.saveAsTable(table)
    return table


def new_totals(spark, plays=None):
    return MonthlyTotals(spark, new_work_dir(spark, "totals"), ["user_id"], ["loaded", "id"], {
        "plays": F.col("plays") if plays is None else plays})


def purge(spark, table, totals):
    return condense_and_purge(spark, table, totals, "day", START, END, new_work_dir(spark, "audit"))


def test_totals_outlive_the_rows(spark):
    rows = loads(1, 700)
    table, totals = new_table(spark, rows), new_totals(spark)
    # A run that was stopped after some entries were stored, and before any row was deleted.
    totals.add(spark.table(table).where("user_id = 1"), RangeSelection("day", DayRange(START, END)))
    assert purge(spark, table, totals).remaining == 0
    want = brute_totals(rows)
    assert len(want) == 10 and set(map(tuple, totals.read().collect())) == want
    assert spark.table(table).count() == sum(not (r[2] and START <= r[2] < END) for r in rows)
    purge(spark, table, totals)
    assert set(map(tuple, totals.read().collect())) == want


def test_a_day_counts_once_however_often_it_is_loaded(spark):
    rows = [(1, 1, date(2016, 8, 31), 1, 5), (2, 1, date(2016, 8, 1), 1, 7)]
    table, totals = new_table(spark, rows), new_totals(spark)
    purge(spark, table, totals)
    late = [(3, 1, date(2016, 8, 31), 2, 100), (4, 1, date(2016, 8, 2), 2, 1), (5, None, date(2016, 8, 2), 2, 3), (6, 1, date(2016, 7, 31), 2, 9)]
    spark.createDataFrame(late, SCHEMA).write.insertInto(table)
    purge(spark, table, totals)
    assert set(map(tuple, totals.read().collect())) == {
        (1, date(2016, 8, 1), 3, 13), (None, date(2016, 8, 1), 1, 3), (1, date(2016, 7, 1), 1, 9)}


def test_nothing_is_deleted_if_totals_cannot_be_stored(spark):
    table = new_table(spark, loads(2, 50))
    broken = new_totals(spark, F.when(F.col("id") >= 0, F.raise_error(F.lit("disk full")).cast("int")))
    with pytest.raises(Exception, match="disk full"):
        purge(spark, table, broken)
    assert spark.table(table).count() == 50
    with pytest.raises(ValueError, match="no totals"):
        new_totals(spark).read()


def test_totals_of_an_empty_table(spark):
    table, totals = new_table(spark, []), new_totals(spark)
    purge(spark, table, totals)
    assert totals.read().count() == 0


NESTED = "id long, day date, name string, other string, tags array<string>, client struct<os:string,app:string>"


def brute_changes(old, new):
    old, new = {r[0]: r for r in old}, {r[0]: r for r in new}
    found = set()
    for key in old.keys() | new.keys():
        a, b = old.get(key), new.get(key)
        if a != b:
            found.add((key, (a or b)[1], "added" if a is None else "lost" if b is None else "changed"))
    return found


def test_changes_are_found_by_digest(spark):
    draw = random.Random(3)
    days = [None, *(date(2016, 1, 1) + timedelta(days=d) for d in range(300))]

    def row(i):
        name = draw.choice([None, "", "a"])
        return i, draw.choice(days), name, draw.choice([None, "a"]), draw.choice([None, [], [None], [None, "a"], ["a", None]]), draw.choice(
            [None, (None, None), ("a", None), (None, "a")])

    old = [row(i) for i in range(900)]
    new = [r for r in old if r[0] % 97] + [row(i) for i in range(900, 905)]
    # Values that only change places, nulls that become empty, and rows that change their day.
    new = [(r[0], r[1], r[3], r[2], *r[4:]) if r[0] % 101 == 1 else r for r in new]
    new = [(*r[:4], r[4][::-1] if r[4] else [], r[5] and r[5][::-1]) if r[0] % 103 == 2 else r for r in new]
    new = [(r[0], draw.choice(days), *r[2:]) if r[0] % 107 == 3 else r for r in new]
    before, after = spark.createDataFrame(old, NESTED), spark.createDataFrame(new, NESTED).repartition(5)
    want = brute_changes(old, new)
    assert {kind for *_, kind in want} == {"lost", "changed", "added"}
    assert set(map(tuple, changed_rows(before, after, "id", "day").collect())) == want
    assert set(map(tuple, changed_rows(before, after, "id", "day", day_digests(before, "day")).collect())) == want
    differing = {r["day"] for r in changed_days(day_digests(before, "day"), day_digests(after, "day")).collect()}
    by_id = [{r[0]: r for r in rows} for rows in (old, new)]
    assert differing == {rows[key][1] for key, *_ in want for rows in by_id if key in rows}


def test_equal_tables_have_equal_digests(spark):
    rows = [(i, date(2016, 1 + i % 3, 1 + i % 28), "a", None, ["x"], None) for i in range(200)]
    one, other = spark.createDataFrame(rows, NESTED), spark.createDataFrame(rows[::-1], NESTED).repartition(3)
    assert changed_rows(one, other, "id", "day").count() == 0
    months = month_digests(day_digests(one, "day"))
    assert months.exceptAll(month_digests(day_digests(other, "day"))).count() == 0 and months.count() == 3
    # Repeated rows don't cancel out.
    twice = one.unionByName(one.where("id = 4")).unionByName(one.where("id = 4"))
    assert changed_days(day_digests(one, "day"), day_digests(twice, "day")).count() == 1
    nothing = one.where("false")
    assert changed_rows(nothing, nothing, "id", "day").count() == 0
    assert changed_rows(nothing, one, "id", "day").count() == 200


def test_only_changed_days_are_read(spark):
    path = new_work_dir(spark, "old")
    spark.range(100).select("id", F.date_add(F.lit(date(2016, 1, 1)), (F.col("id") % 10).cast("int")).alias("day")).write.partitionBy("day").parquet(path)
    old = spark.read.parquet(path)
    changes = changed_rows(old, old.where("id <> 13"), "id", "day", day_digests(old, "day"))
    assert [tuple(r) for r in changes.collect()] == [(13, date(2016, 1, 4), "lost")]
    plan = changes._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan and "2016-01-04" in plan
