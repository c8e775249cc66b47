"""Mixing sources to target weights by systematic sampling.

Within a source, every document expects the same number of copies.  The documents
stand in a row, their expected copies are summed up from the left, one random offset
is added, and a document is emitted once for each whole number that its share of
the sum crosses.  The row is ordered by size inside random blocks, so copies spread
evenly over short and long documents and the words taken stay close to the target.  Of
a few random offsets, each source gets the one that comes closest, which matters where few
documents hold many words.

A source may hold any share of the rows: its documents are dealt into blocks, only the
blocks' row counts are summed up in one place, and each block is ranked by itself.

Defined results for odd input: a null text has size 0; null sources form one source,
which comes last.  A source without words has target 0 and is never taken.  Repeated
rows are separate documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from datecull.llm.components import _stored
from datecull.llm.text import spare_name, words

#: Documents in a block, on average.
BLOCK_DOCUMENTS = 20_000
WEIGHTS = (5.0, 2.0, 1.0)
TOTAL_SHARE = 1.5
MOST_COPIES = 2.0
#: Expected copies are summed as whole multiples of 2**-24, so sums don't depend on their order.
UNIT = 1 << 24
#: Most rows of the plan, one for each block of a source, that are sent to every executor.
MOST_SENT_BLOCKS = 20_000
#: Offsets that are tried for each source.
OFFSETS = 16


def targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = TOTAL_SHARE,
            most: float = MOST_COPIES) -> DataFrame:
    """``source, source_size, target`` from one row ``source, source_size`` for each source.

    Sources in code-point order, null last, weigh ``weights``, repeating.  They share
    ``share`` times all words by weight, but none gets over ``most`` times its own; what it
    leaves goes to the others by weight.  Sorted by words for each unit of weight, the
    sources that reach their limit come first, so one running sum finds the common rate.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.get(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights)).cast("int"))
    rated = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(float(most)))
    everything = Window.partitionBy()
    up_to = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    left = F.sum("source_size").over(everything) * F.lit(float(share)) - (F.sum("limit").over(up_to) - F.col("limit"))
    weights_left = F.sum("weight").over(everything) - F.sum("weight").over(up_to) + F.col("weight")
    rated = rated.withColumn("rate", left / weights_left)
    free = F.col("rate") * F.col("weight") <= F.col("limit")
    rate = F.max(F.when(free, F.struct(-F.col("limit") / F.col("weight"), "rate"))).over(everything)["rate"]
    return rated.select("source", "source_size", F.least(
        "limit", F.coalesce(rate * F.col("weight"), F.col("limit"))).alias("target"))


def _copies(offset: Column) -> Column:
    """How many whole numbers a document's share crosses, from its row number in the source and the copies of ``each``."""
    up_to = (F.col("before") + F.col("rank")) * F.col("each") + offset
    return F.floor(up_to / UNIT) - F.floor((up_to - F.col("each")) / UNIT)


def _ranked(rows: DataFrame, plan: DataFrame) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("source", "block").orderBy("size", "key"))
    return rows.withColumn("rank", rank).join(
        F.broadcast(plan) if plan.count() <= MOST_SENT_BLOCKS else plan,
        F.col("source").eqNullSafe(F.col("its_source")) & (F.col("block") == F.col("its_block")))


def mix_sources(
    docs: DataFrame, source_col: str = "source", size: Column | None = None, key_cols: Sequence[str] = ("doc_id",),
    weights: Sequence[float] = WEIGHTS, share: float = TOTAL_SHARE, most: float = MOST_COPIES, seed: int = 0,
    name: str = "mix",
) -> DataFrame:
    """``docs`` with a struct column ``name``: ``size, source_size, target, copies``.

    ``size`` defaults to the number of words in ``text``.  ``key_cols`` tell documents
    apart; they and ``seed`` decide the draw, so reruns agree.
    """
    if name.lower() in {c.lower() for c in docs.columns}:
        raise ValueError(f"the column to be added exists already: {name}")
    size = F.size(words(F.col("text"))) if size is None else size
    blocks = docs.count() // BLOCK_DOCUMENTS + 1
    key = F.xxhash64(F.lit(seed), *key_cols)
    row = docs.select(F.struct("*").alias("doc"), F.col(source_col).alias("source"),
                      F.coalesce(size, F.lit(0)).cast("long").alias("size"), key.alias("key"))
    row = row.withColumn("block", F.pmod("key", F.lit(blocks)))
    sizes = _stored(row.drop("doc"))
    counted = sizes.groupBy("source", "block").agg(F.count("*").alias("n"), F.sum("size").alias("words"))
    before = F.sum("n").over(Window.partitionBy("source").orderBy("block")) - F.col("n")
    sources = targets(counted.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most)
    plan = _stored(counted.withColumn("before", before).alias("c").join(
        sources.alias("s"), F.col("c.source").eqNullSafe(F.col("s.source"))).select(
        F.col("c.source").alias("its_source"), F.col("c.block").alias("its_block"), "before", "source_size", "target",
        F.round(F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0) * UNIT)
        .cast("long").alias("each"),
        F.pmod(F.xxhash64(F.lit(seed), F.lit("offset"), "c.source"), F.lit(UNIT)).alias("offset")))
    tried = [F.pmod(F.col("offset") + F.lit(i * UNIT // OFFSETS), F.lit(UNIT)) for i in range(OFFSETS)]
    taken = _ranked(sizes, plan).groupBy("its_source").agg(
        F.first("target").alias("goal"), F.first("offset").alias("offset"),
        *[F.sum(_copies(offset) * F.col("size")).alias(f"words_{i}") for i, offset in enumerate(tried)])
    best = taken.select(F.col("its_source").alias("best_source"), F.array_min(F.array(*[
        F.struct(F.abs(F.col(f"words_{i}") - F.col("goal")), offset.alias("offset"))
        for i, offset in enumerate(tried)]))["offset"].alias("best_offset"))
    plan = _stored(plan.join(best, F.col("its_source").eqNullSafe(F.col("best_source"))))
    return _ranked(row, plan).select("doc.*", F.struct(
        "size", "source_size", "target", _copies(F.col("best_offset")).cast("int").alias("copies")).alias(name))


def draw_mix(docs: DataFrame, key_cols: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The mixed corpus: every row of ``docs`` as often as it was drawn, columns unchanged."""
    name = spare_name(docs, "mix")
    drawn = mix_sources(docs, key_cols=key_cols, name=name).where(F.col(name)["copies"] > 0)
    return drawn.withColumn(name, F.explode(F.array_repeat(F.lit(0), F.col(name)["copies"]))).drop(name)
