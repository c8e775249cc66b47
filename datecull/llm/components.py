"""Connected components of a graph held in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from datecull.workspace import new_work_dir


def _stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared work folder and read back, which cuts its lineage."""
    path = new_work_dir(df.sparkSession, "links")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component`` for every linked node; ``component`` is the smallest node reachable.

    Each round hangs the larger neighbours of every node, then the smaller ones, onto
    its smallest neighbour.  The number of rounds grows with the logarithm of the
    longest path.  Links stay in tables: the most that reaches the driver is a count and
    a checksum.  A node with very many links is aggregated before the shuffle, or joined to
    one row.  Both sides of such a join are stored first: Spark splits a skewed key only if
    nothing but a shuffle lies below the join.
    """
    edges = _stored(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v").distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = _stored(both.groupBy("u").agg(F.least("u", F.min("v")).alias("m")))
        edges = _stored(edges.select(F.col("v").alias("u"), F.col("u").alias("w")).join(least, "u").select(
            F.col("w").alias("u"), F.col("m").alias("v")).distinct())
        least = _stored(edges.groupBy("u").agg(F.min("v").alias("m")))
        edges = _stored(edges.join(least, "u").select(F.explode(F.array(
            F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
            .select("e.*").where("u <> v").distinct())
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        state = now
