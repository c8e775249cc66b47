"""Collapse logged chat snapshots, then render what is left for training.

Chat services often log the whole conversation again after every turn.  A rolling hash
of each conversation's first turns shows which conversations are the beginning of a
longer one.  An anti-join drops those, and of equal conversations the one with the
smallest id stays.

The hash of a beginning is the bitwise exclusive or of its turns' hashes, twice 64 bits.
It can be summed up in pieces, so one conversation may hold any share of the turns: each
stretch of turn numbers is summed by itself and only its total is carried on.

Defined results for odd input: repeated rows count once.  Different turns with the same
number belong together.  Null turn numbers come first; null roles and texts are equal
to each other and render as ``user`` and as nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Turn numbers in one stretch of a conversation.
STRETCH = 1024
FIRST = -(1 << 62)
HASHES = ("x", "y")


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id`` of the conversations that begin no longer one, one for each different conversation.

    ``turns`` has ``conv_id, turn, role, text``.
    """
    hashed = turns.select("conv_id", F.coalesce("turn", F.lit(FIRST)).alias("turn"), *[
        F.xxhash64(F.lit(seed), "turn", F.col("role").isNull(), "role", F.col("text").isNull(), "text").alias(seed)
        for seed in HASHES]).distinct().withColumn("stretch", F.floor(F.col("turn") / STRETCH))
    within = Window.partitionBy("conv_id", "stretch").orderBy("turn")
    earlier = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = hashed.groupBy("conv_id", "stretch").agg(
        F.max("turn").alias("last"), *[F.bit_xor(h).alias(h) for h in HASHES])
    whole = stretches.groupBy("conv_id").agg(F.max("last").alias("turn"), *[F.bit_xor(h).alias(h) for h in HASHES])
    carried = stretches.select(
        F.col("conv_id").alias("its_conv"), F.col("stretch").alias("its_stretch"),
        F.max("last").over(Window.partitionBy("conv_id")).alias("end"),
        *[F.coalesce(F.bit_xor(h).over(earlier), F.lit(0)).alias(f"before_{h}") for h in HASHES])
    beginnings = hashed.select("conv_id", "stretch", "turn", *[F.bit_xor(h).over(within).alias(h) for h in HASHES]).join(
        carried, F.col("conv_id").eqNullSafe(F.col("its_conv")) & (F.col("stretch") == F.col("its_stretch")))
    beginnings = beginnings.where("turn < end").select(
        "turn", *[F.col(h).bitwiseXOR(F.col(f"before_{h}")).alias(h) for h in HASHES]).distinct()
    different = whole.groupBy("turn", *HASHES).agg(F.min("conv_id").alias("conv_id"))
    return different.join(beginnings, ["turn", *HASHES], "left_anti").select("conv_id")


def render_turn(role: Column, text: Column) -> Column:
    """One turn between ``<|im_start|>`` and ``<|im_end|>``; such marks inside it are broken up."""
    def plain(value: Column) -> Column:
        return F.regexp_replace(value, r"<\|(im_start|im_end)\|>", "<| $1 |>")

    return F.concat(F.lit("<|im_start|>"), plain(F.coalesce(role, F.lit("user"))), F.lit("\n"),
                    plain(F.coalesce(text, F.lit(""))), F.lit("<|im_end|>\n"))


def render_maximal(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, rendered`` for every turn of the maximal conversations.

    A conversation's training text is its rendered turns in order.  They stay in rows of
    their own, as a conversation has no size limit.
    """
    kept = maximal_conversations(turns).withColumnRenamed("conv_id", "kept_id")
    whole = turns.select("conv_id", "turn", "role", "text").distinct()
    return whole.join(kept, F.col("conv_id").eqNullSafe(F.col("kept_id")), "left_semi").select(
        "conv_id", "turn", "role", render_turn(F.col("role"), F.col("text")).alias("rendered"))
