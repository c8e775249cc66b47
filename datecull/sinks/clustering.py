"""A file layout that serves purges by day and erasures by user alike.

Rows are placed along a space-filling curve over both columns: each column is cut into ranges
that hold about equally many rows, and the bits of the two range numbers are interleaved.
Neighbours on that curve are close in both columns, so each file, which holds one stretch of it,
covers few days and few users.  Parquet's file statistics then rule most files out, whichever
of the two a job filters by.  Sorting by one column alone would serve only that one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Ranges of each column are numbered with so many bits.
BITS = 6
ACCURACY = 10_000


def _range_number(value: Column, bounds: list[int]) -> Column:
    """How many of the sorted ``bounds`` lie below ``value``, by bisection; 0 for null."""
    known = F.array(*[F.lit(b).cast("long") for b in bounds]) if bounds else F.array().cast("array<bigint>")
    steps = F.array(*[F.lit(1 << bit) for bit in reversed(range(BITS))])
    return F.aggregate(steps, F.lit(0), lambda number, step: F.when(
        F.get(known, number + step - 1) < value, number + step).otherwise(number))


def _interleaved(a: Column, b: Column) -> Column:
    """The bits of two range numbers in turn."""
    spread = F.array(*[F.lit(sum((n >> bit & 1) << 2 * bit for bit in range(BITS))) for n in range(1 << BITS)])
    return 2 * F.get(spread, a) + F.get(spread, b)


def _ordinal(df: DataFrame, name: str) -> Column:
    """A date or whole number as a number of the same order."""
    kind = df.schema[name].dataType.typeName()
    if kind == "date":
        return F.unix_date(name).cast("long")
    if kind in ("long", "integer", "short", "byte"):
        return F.col(name).cast("long")
    raise TypeError(f"{name} must be a date or a whole number, not {kind}")


def clustered(df: DataFrame, first: str, second: str, files: int) -> DataFrame:
    """``df`` dealt into ``files`` parts along the curve over both columns, each part sorted by it.

    The ranges come from one pass over the two columns.  Nulls are placed first.  All rows
    and columns stay as they are.
    """
    values = [_ordinal(df, c) for c in (first, second)]
    share = [i / (1 << BITS) for i in range(1, 1 << BITS)]
    found = df.agg(*[F.percentile_approx(v, share, ACCURACY).alias(f"b{i}") for i, v in enumerate(values)]).first()
    numbers = [_range_number(v, sorted(set(found[i] or []))) for i, v in enumerate(values)]
    key = _interleaved(*numbers)
    return df.repartitionByRange(files, key, *values).sortWithinPartitions(key, *values)


def write_clustered(df: DataFrame, table: str, first: str, second: str, files: int) -> None:
    """Write ``df`` as a new managed table of about ``files`` data files in this layout."""
    clustered(df, first, second, files).write.format("parquet").mode("errorifexists").saveAsTable(table)


def files_touched(df: DataFrame, probes: dict[str, tuple[str, object, object]]) -> DataFrame:
    """``probe, rows_matched, files_total, files_touched`` for ranges of a table read from files.

    Each probe is a column with its smallest value and the value it stays below.  A file is
    touched unless its own smallest and largest value rule a match out, as a scan would decide.
    """
    name = F.col("_metadata.file_name").alias("file")
    columns = sorted({column for column, _, _ in probes.values()})
    ends = df.select(name, *columns)
    matched = {probe: (F.col(c) >= F.lit(low)) & (F.col(c) < F.lit(high)) for probe, (c, low, high) in probes.items()}
    by_file = ends.groupBy("file").agg(
        *[F.min(c).alias(f"least_{c}") for c in columns], *[F.max(c).alias(f"most_{c}") for c in columns],
        *[F.count_if(hit).alias(f"rows_{probe}") for probe, hit in matched.items()])
    touched = {probe: (F.col(f"most_{c}") >= F.lit(low)) & (F.col(f"least_{c}") < F.lit(high)) for probe, (c, low, high) in probes.items()}
    found = by_file.agg(F.count(F.lit(1)).alias("n"), *[F.coalesce(F.sum(f"rows_{p}"), F.lit(0)).alias(f"rows_{p}") for p in probes],
                        *[F.count_if(hit).alias(f"files_{p}") for p, hit in touched.items()])
    return found.select(F.explode(F.array(*[
        F.struct(F.lit(p).alias("probe"), F.col(f"rows_{p}").alias("rows_matched"), F.col("n").alias("files_total"),
                 F.col(f"files_{p}").alias("files_touched")) for p in probes])).alias("p")).select("p.*")
