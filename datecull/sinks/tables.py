"""Making a purge permanent in a managed catalog table.

Spark has no ``DELETE`` for Parquet tables, so each table layout gets the
cheapest safe rewrite:

* partitioned by the date column, alone or with others: drop the selected day partitions (no data
  is rewritten; other partitions are untouched);
* partitioned by other columns: rewrite only the partitions that hold
  matched rows (dynamic partition overwrite), then drop those left empty,
  which an overwrite alone would keep with their old rows;
* unpartitioned: write a staged table, check its row count, swap it in with
  two renames and drop the old table only after the swap.

External tables are refused: dropping their partitions leaves the files,
which a repair would bring back.  Partition lists are catalog metadata (one
entry per partition), never table rows.
"""

from __future__ import annotations

import threading
import uuid
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from datecull.functions.dates import DATE, STRING, column_kind, iso_day
from datecull.operators.joins import broadcast_if_bounded
from datecull.operators.selection import DaySelection

# Partition specs per ALTER TABLE ... DROP statement.
DROP_BATCH = 200

# Dynamic partition overwrite is a session setting (the writer option is ignored by
# insertInto), so overwrites from several threads of one session take turns.
_DYNAMIC_OVERWRITE = threading.Lock()


def quote_table(name: str) -> str:
    """Quote a possibly qualified table name part by part."""
    return ".".join(f"`{part.strip('`')}`" for part in name.split("."))


@dataclass(frozen=True)
class TableLayout:
    name: str
    managed: bool
    partition_cols: tuple[str, ...]
    provider: str
    num_buckets: int = 0
    bucket_cols: tuple[str, ...] = ()
    sort_cols: tuple[str, ...] = ()


def _column_list(text: str | None) -> tuple[str, ...]:
    # DESCRIBE shows column lists as "[`a`, `b`]".
    if not text:
        return ()
    return tuple(part.strip().strip("`") for part in text.strip("[]").split(",") if part.strip())


def table_layout(spark: SparkSession, table: str) -> TableLayout:
    """Managed or external, partition columns, storage format and bucketing of a catalog table."""
    info = spark.catalog.getTable(table)
    parts = tuple(c.name for c in spark.catalog.listColumns(table) if c.isPartition)
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {quote_table(table)}")
    details = {
        r["col_name"]: r["data_type"]
        for r in described.where(F.col("col_name").isin("Provider", "Num Buckets", "Bucket Columns", "Sort Columns"))
        .select("col_name", "data_type")
        .collect()
    }
    return TableLayout(
        table,
        (info.tableType or "").upper() == "MANAGED",
        parts,
        (details.get("Provider") or "parquet").lower(),
        int(details.get("Num Buckets") or 0),
        _column_list(details.get("Bucket Columns")),
        _column_list(details.get("Sort Columns")),
    )


def _table_columns(spark: SparkSession, table: str) -> list[str]:
    return spark.table(table).columns


def partition_by_day(spark: SparkSession, df: DataFrame, table: str, date_col: str) -> DataFrame:
    """Write ``df`` as a new managed table partitioned by ``date_col`` and return it read back.

    Rows are rebalanced on the date before the write, so each day lands in a
    few files while adaptive execution splits an oversized day across tasks
    instead of funnelling it through one.  NULL dates get their own partition.
    The returned frame keeps the input's column order.
    """
    column_kind(df, date_col)
    columns = df.columns
    df.hint("rebalance", date_col).write.format("parquet").partitionBy(date_col).saveAsTable(table)
    return spark.table(table).select(*columns)


#: How the catalog writes a NULL partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _partition_specs(spark: SparkSession, table: str, partition_cols: tuple[str, ...]) -> DataFrame:
    """Existing partitions of ``table``, one text column per partition column."""
    parts = F.split(F.col("partition"), "/")
    values = [F.url_decode(F.regexp_replace(F.get(parts, F.lit(i)), "^[^=]*=", "")) for i in range(len(partition_cols))]
    return spark.sql(f"SHOW PARTITIONS {quote_table(table)}").select(
        *[F.when(v != NULL_PARTITION, v).alias(c) for c, v in zip(partition_cols, values)])


def selected_partitions(spark: SparkSession, table: str, date_col: str, selection: DaySelection) -> list[dict]:
    """The existing partitions of ``table`` whose day ``selection`` selects, as column values in text form.

    The table must be managed and partitioned by ``date_col`` (a date, or text
    in ``YYYY-MM-DD`` form), alone or with other columns.
    """
    layout = table_layout(spark, table)
    if not layout.managed:
        raise ValueError(f"{table} is not a managed table; dropping its partitions would leave the files")
    if date_col not in layout.partition_cols:
        raise ValueError(f"{table} is partitioned by {layout.partition_cols}, not by {date_col!r}")
    kind = column_kind(spark.table(table), date_col)
    if kind not in (DATE, STRING):
        raise TypeError(f"day partitions need a date or text column, {date_col!r} is {kind}")
    value = F.col(date_col)
    day = F.try_to_date(value, "yyyy-MM-dd") if kind == DATE else iso_day(value)
    existing = _partition_specs(spark, table, layout.partition_cols).withColumn("__part_day", day)
    chosen = selection.select_days(existing.where(F.col("__part_day").isNotNull()), "__part_day")
    return [row.asDict() for row in chosen.select(*layout.partition_cols).collect()]


def drop_day_partitions(spark: SparkSession, table: str, date_col: str, selection: DaySelection) -> list[str]:
    """Drop every existing partition of ``table`` whose day ``selection`` selects.

    For the tables that :func:`selected_partitions` takes.  Selected days
    without a partition are skipped; partitions with a NULL date are never
    dropped.  Returns the dropped days.
    """
    specs = selected_partitions(spark, table, date_col, selection)
    drop_partitions(spark, table, specs)
    return sorted({spec[date_col] for spec in specs})


def drop_partitions(spark: SparkSession, table: str, specs: list[dict]) -> None:
    """Drop the partitions with these column values (text, or None for NULL)."""
    for i in range(0, len(specs), DROP_BATCH):
        parts = []
        for spec in specs[i : i + DROP_BATCH]:
            inner = ", ".join(
                f"`{k}` = '{str(v).replace(chr(39), chr(39) * 2)}'" if v is not None else f"`{k}` = NULL"
                for k, v in spec.items()
            )
            parts.append(f"PARTITION ({inner})")
        spark.sql(f"ALTER TABLE {quote_table(table)} DROP IF EXISTS {', '.join(parts)}")


def _namespace_and_name(table: str) -> tuple[str | None, str]:
    parts = [p.strip("`") for p in table.split(".")]
    return (".".join(parts[:-1]) or None), parts[-1]


#: Table properties that mark the helper tables of a swap: the table it is for, the
#: swap's tag, and whether the marked table is the new copy or the old original.
SWAP_TARGET, SWAP_TAG, SWAP_ROLE = "datecull.swap.target", "datecull.swap.tag", "datecull.swap.role"


def full_name(spark: SparkSession, table: str) -> str:
    """``table`` with its database, in lower case, whether or not it exists."""
    namespace, name = _namespace_and_name(table)
    namespace = (namespace or spark.catalog.currentDatabase()).replace("`", "")
    return f"{namespace.removeprefix('spark_catalog.')}.{name}".lower()


def _properties(spark: SparkSession, table: str) -> dict[str, str]:
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {quote_table(table)}").collect()}


def _text(value: str) -> str:
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def _set_properties(spark: SparkSession, table: str, properties: dict[str, str]) -> None:
    if properties:
        listed = ", ".join(f"{_text(k)} = {_text(v)}" for k, v in properties.items())
        spark.sql(f"ALTER TABLE {quote_table(table)} SET TBLPROPERTIES ({listed})")


def _mark(spark: SparkSession, table: str, target: str, tag: str, role: str) -> None:
    _set_properties(spark, table, {SWAP_TARGET: full_name(spark, target), SWAP_TAG: tag, SWAP_ROLE: role})


def _unmark(spark: SparkSession, table: str) -> None:
    keys = ", ".join(map(_text, (SWAP_TARGET, SWAP_TAG, SWAP_ROLE)))
    spark.sql(f"ALTER TABLE {quote_table(table)} UNSET TBLPROPERTIES IF EXISTS ({keys})")


def _swap_tables(spark: SparkSession, table: str) -> dict[str, dict[str, str]]:
    """Tables that carry the mark of a swap of ``table``, by role and tag.

    Names only narrow the search; a table without the mark is never listed.
    """
    namespace, name = _namespace_and_name(table)
    listed = spark.catalog.listTables(namespace) if namespace else spark.catalog.listTables()
    found: dict[str, dict[str, str]] = {"staged": {}, "retired": {}}
    for other in listed:
        if other.isTemporary or not other.name.lower().startswith(f"{name}__".lower()):
            continue
        qualified = f"{namespace}.{other.name}" if namespace else other.name
        marks = _properties(spark, qualified)
        role, tag = marks.get(SWAP_ROLE), marks.get(SWAP_TAG)
        if marks.get(SWAP_TARGET) == full_name(spark, table) and role in found and other.name.lower().endswith(f"__{role}_{tag}"):
            found[role][tag] = qualified
    return found


class InterruptedSwapError(RuntimeError):
    """A stopped swap left tables that only their owner can tell apart; none was changed."""


def recover_staged_swap(spark: SparkSession, table: str) -> None:
    """Finish or undo a staged swap that stopped part-way, so that a rerun starts clean.

    Only tables marked by a swap of ``table`` are touched:

    * the original was renamed away but its staged copy never took its name:
      rename the original back (the purge then simply runs again);
    * the swap completed but the old table was not dropped: drop it, if the
      present table carries the mark of the same swap;
    * staged copies whose original is in place are dropped.

    If the table exists again without that mark, someone created it between
    the two renames: :class:`InterruptedSwapError` is raised and nothing is dropped.
    """
    found = _swap_tables(spark, table)
    staged, retired = found["staged"], found["retired"]
    if not spark.catalog.tableExists(table):
        away = [tag for tag in retired if tag in staged]
        if len(away) == 1:
            spark.sql(f"ALTER TABLE {quote_table(retired.pop(away[0]))} RENAME TO {quote_table(table)}")
            _unmark(spark, table)
        elif retired:
            raise InterruptedSwapError(f"{table} is missing and may be any of {sorted(retired.values())}")
        else:
            return
    done = _properties(spark, table).get(SWAP_TAG)
    unsure = [name for tag, name in retired.items() if tag != done]
    if unsure:
        raise InterruptedSwapError(
            f"{table} was created again while a swap had renamed it to {unsure}; merge or remove those tables first")
    for old in (*retired.values(), *staged.values()):
        spark.sql(f"DROP TABLE {quote_table(old)}")
    if done:
        _unmark(spark, table)


class ConcurrentChangeError(RuntimeError):
    """Rows were added to or removed from a table while a purge was staging its copy."""


def staged_swap(
    spark: SparkSession,
    table: str,
    selection: DaySelection,
    layout: TableLayout | None = None,
    attempts: int = 3,
    added: DataFrame | None = None,
) -> int:
    """Replace an unpartitioned managed table by its survivors via a staged copy.

    ``added`` holds stored rows that take the place of the removed ones; columns that it
    lacks are null in them.

    1. count input rows and matched rows in one pass;
    2. write the survivors to a staging table next to the original, with the
       same format and bucketing;
    3. check the staged count equals input minus matched, and recount the
       original just before the swap: rows appended while the job ran make
       either check fail, and the job stops without losing them;
    4. rename the original away, rename the staged table in, then drop the old.

    If staging fails the original is untouched.  A swap interrupted between
    its steps is repaired by :func:`recover_staged_swap`, which runs first.
    Returns the rows removed; without any, nothing is written.  A copy invalidated by concurrent writes is
    dropped and staged again, up to ``attempts`` times in all.  Writers must
    pause for the two renames, which are not one atomic step.
    """
    recover_staged_swap(spark, table)
    layout = layout or table_layout(spark, table)
    if not layout.managed or layout.partition_cols:
        raise ValueError(f"{table} must be a managed, unpartitioned table for a staged swap")
    for attempt in range(1, attempts + 1):
        try:
            return _stage_and_swap(spark, table, selection, layout, added)
        except ConcurrentChangeError:
            if attempt == attempts:
                raise
            spark.catalog.refreshTable(table)
    raise ValueError("attempts must be at least 1")


def _copy_description(spark: SparkSession, table: str, copy: str) -> None:
    """Give ``copy`` the comment and the owner's properties of ``table``."""
    comment = spark.catalog.getTable(table).description
    if comment:
        spark.sql(f"COMMENT ON TABLE {quote_table(copy)} IS {_text(comment)}")
    own = ("spark.", "transient_", "datecull.swap.", "option.")
    _set_properties(spark, copy, {
        k: v for k, v in _properties(spark, table).items() if not k.startswith(own) and k not in ("comment", "owner")})


def _stage_and_swap(
    spark: SparkSession, table: str, selection: DaySelection, layout: TableLayout, added: DataFrame | None = None
) -> int:
    source = spark.table(table)
    n_in, n_matched = selection.count_matched(source)
    if not n_matched and added is None:
        return 0
    tag = uuid.uuid4().hex[:10]
    staged, retired = f"{table}__staged_{tag}", f"{table}__retired_{tag}"
    kept, n_added = selection.survivors(source), 0
    if added is not None:
        kept, n_added = kept.unionByName(added, allowMissingColumns=True).select(*source.columns), added.count()
    writer = kept.write.format(layout.provider).mode("errorifexists")
    if layout.num_buckets:
        writer = writer.bucketBy(layout.num_buckets, *layout.bucket_cols)
        if layout.sort_cols:
            writer = writer.sortBy(*layout.sort_cols)
    writer.saveAsTable(staged)
    _copy_description(spark, table, staged)
    _mark(spark, staged, table, tag, "staged")
    n_staged = spark.table(staged).count()
    spark.catalog.refreshTable(table)
    n_now = spark.table(table).count()
    if n_staged != n_in - n_matched + n_added or n_now != n_in:
        spark.sql(f"DROP TABLE IF EXISTS {quote_table(staged)}")
        raise ConcurrentChangeError(
            f"staged copy of {table} has {n_staged} rows, expected {n_in} - {n_matched} + {n_added}, and the table "
            f"now has {n_now} rows (was {n_in}); table left unchanged"
        )
    _mark(spark, table, table, tag, "retired")
    spark.sql(f"ALTER TABLE {quote_table(table)} RENAME TO {quote_table(retired)}")
    try:
        spark.sql(f"ALTER TABLE {quote_table(staged)} RENAME TO {quote_table(table)}")
    except Exception:
        spark.sql(f"ALTER TABLE {quote_table(retired)} RENAME TO {quote_table(table)}")
        _unmark(spark, table)
        raise
    spark.sql(f"DROP TABLE {quote_table(retired)}")
    _unmark(spark, table)
    spark.catalog.refreshTable(table)
    return n_matched


def _same_partition(left: DataFrame, right: DataFrame, cols: tuple[str, ...]) -> Column:
    return reduce(and_, (left[c].eqNullSafe(right[c]) for c in cols))


def _only_partitions(df: DataFrame, specs: list[Row], cols: tuple[str, ...]) -> DataFrame:
    """``df`` without partitions that ``specs`` can't name, as literals that prune the scan."""
    for c in cols:
        values = {row[c] for row in specs}
        known = F.col(c).isin([v for v in values if v is not None])
        df = df.where(known | F.col(c).isNull() if None in values else known)
    return df


def overwrite_matched_partitions(
    spark: SparkSession, table: str, selection: DaySelection, layout: TableLayout | None = None, attempts: int = 3
) -> list[dict]:
    """Rewrite only the partitions of ``table`` that hold matched rows.

    The matched partitions are counted once and listed (one entry for each
    partition).  Their survivors are staged in a managed staging table (Spark
    refuses to overwrite a table from a plan that reads it), written back with
    dynamic partition overwrite, and partitions left with no survivors are
    dropped explicitly.  Partitions without matches are never touched.

    Just before the write-back the partitions are counted again.  Rows that
    arrived since are kept: the copy is dropped and staged anew, up to
    ``attempts`` times, then :class:`ConcurrentChangeError` is raised and the
    table is as it was.  Writers must pause only for the write-back itself.
    Returns the partition specs that were dropped.
    """
    layout = layout or table_layout(spark, table)
    if not layout.managed or not layout.partition_cols:
        raise ValueError(f"{table} must be a managed, partitioned table")
    if selection.date_col in layout.partition_cols:
        raise ValueError(f"{table} is partitioned by the date column; drop its day partitions instead")
    for _ in range(attempts):
        emptied = _rewrite_partitions(spark, table, selection, layout)
        spark.catalog.refreshTable(table)
        if emptied is not None:
            return emptied
    raise ConcurrentChangeError(f"rows kept arriving in the partitions of {table} being purged; table left unchanged")


def _rewrite_partitions(
    spark: SparkSession, table: str, selection: DaySelection, layout: TableLayout
) -> list[dict] | None:
    """One attempt: the partitions dropped, or None if the table changed meanwhile."""
    cols = layout.partition_cols
    columns = _table_columns(spark, table)
    matches = selection.matched(spark.table(table)).groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).collect()
    if not matches:
        return []
    touched = spark.createDataFrame(
        [tuple(row[c] for c in cols) for row in matches], spark.table(table).select(*cols).schema)
    touched = broadcast_if_bounded(touched, len(matches))

    def rows_there() -> DataFrame:
        rows = _only_partitions(spark.table(table), matches, cols)
        return rows.join(touched, _same_partition(rows, touched, cols), "left_semi")

    stage = f"{table}__stage_{uuid.uuid4().hex[:10]}"
    selection.survivors(rows_there()).select(*columns).write.format(layout.provider).mode("errorifexists").saveAsTable(stage)
    staged = spark.table(stage).select(*columns)
    left = staged.select(*cols).distinct()
    emptied = [row.asDict() for row in touched.join(left, _same_partition(touched, left, cols), "left_anti").collect()]
    spark.catalog.refreshTable(table)
    if rows_there().count() != staged.count() + sum(row["n"] for row in matches):
        spark.sql(f"DROP TABLE {quote_table(stage)}")
        return None
    with _DYNAMIC_OVERWRITE:
        previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        try:
            staged.hint("rebalance", *cols).write.insertInto(table, overwrite=True)
        finally:
            spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    drop_partitions(spark, table, emptied)
    spark.sql(f"DROP TABLE {quote_table(stage)}")
    return emptied


def replace_table(spark: SparkSession, table: str, selection: DaySelection) -> str:
    """Make ``selection``'s purge of ``table`` permanent with the method its layout allows.

    Returns the method used: ``drop_partitions``, ``overwrite_partitions`` or
    ``staged_swap``.
    """
    layout = table_layout(spark, table)
    if not layout.managed:
        raise ValueError(
            f"{table} is not managed; write a cleaned copy to a new location instead (sink_rewrite)"
        )
    if selection.date_col in layout.partition_cols:
        drop_day_partitions(spark, table, selection.date_col, selection)
        return "drop_partitions"
    if layout.partition_cols:
        overwrite_matched_partitions(spark, table, selection, layout)
        return "overwrite_partitions"
    staged_swap(spark, table, selection, layout)
    return "staged_swap"
