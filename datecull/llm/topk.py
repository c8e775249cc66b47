"""Exact top-k search by inner product: tiles of queries times shards of vectors.

Queries and candidates are dealt into blocks.  Each pair of blocks is one tile: a
matrix product gives all its scores, and a partial selection keeps every query's
best ``k``.  These short lists are merged in a tree, a few shards at a time, so no
task sees more than a few lists of a query.

Components are whole numbers: ``floor(scale * x)``.  Scores are exact while they fit
into 64 bits.  Defined results for odd input: vectors that are null, or hold a null or
non-finite component, take no part.  Vectors of different lengths are compared as if the
shorter one ended in zeros.  Ties go to the smaller id.  A null id takes no part.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Components of all queries in a block: all vectors are copied once for each block.
QUERY_NUMBERS = 4_194_304
SHARD = 16_384
FAN_IN = 16
SCALE = 1024


def _numbers(n: int) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), dtype="int64")
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


def _tile_scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact whole-number products; floating point is used where it can't round."""
    largest = [int(max(-m.min(initial=0), m.max(initial=0))) for m in (queries, vectors)]
    if largest[0] * largest[1] * queries.shape[1] < 1 << 53:
        return (queries.astype("float64") @ vectors.T.astype("float64")).astype("int64")
    return queries @ vectors.T


def best_of_tile(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    """``query_id, vec_id, score`` of each query's best ``k`` vectors of this tile, without itself."""
    if queries.empty or vectors.empty:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
    vectors = vectors.sort_values("id")
    width = max(queries["v"].map(len).max(), vectors["v"].map(len).max())
    right, ids, found = _matrix(vectors["v"], width), vectors["id"].to_numpy(), []
    for at in range(0, len(queries), 256):
        part = queries.iloc[at:at + 256]
        asking, scores = part["id"].to_numpy(), _tile_scores(_matrix(part["v"], width), right)
        take = ids != asking[:, None]
        if len(ids) > k:
            scores[~take] = np.iinfo("int64").min
            least = np.partition(scores, len(ids) - k, axis=1)[:, len(ids) - k, None]
            above, ties = scores > least, scores == least
            take &= above | ties & (np.cumsum(ties, axis=1) <= k - above.sum(axis=1, keepdims=True))
        query, vector = np.nonzero(take)
        found.append(pd.DataFrame({"query_id": asking[query], "vec_id": ids[vector], "score": scores[query, vector]}))
    return pd.concat(found, ignore_index=True)


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = SCALE, id_col: str = "vec_id",
          vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the best ``k`` other rows for every row where ``is_query`` holds."""
    v = F.col(vector_col)
    sound = v.isNotNull() & F.col(id_col).isNotNull() & F.forall(
        v, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    whole = vectors.where(sound).select(
        F.col(id_col).alias("id"), F.coalesce(is_query, F.lit(False)).alias("asks"),
        F.transform(v, lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("v"))
    n, numbers = whole.agg(F.count("*"), F.sum(F.when(F.col("asks"), F.size("v")))).first()
    query_blocks, shards = (numbers or 0) // QUERY_NUMBERS + 1, n // SHARD + 1
    own = F.xxhash64("id")
    queries = whole.where("asks").select(
        "id", "v", F.pmod(own, F.lit(query_blocks)).alias("q"),
        F.explode(_numbers(shards)).alias("s"))
    # Other names than on the query side, or Spark takes one side's columns for the other's.
    candidates = whole.select(
        F.col("id").alias("vec_id"), F.col("v").alias("vector"), F.explode(_numbers(query_blocks)).alias("vec_q"),
        F.pmod(own, F.lit(shards)).alias("vec_s"))

    def tile(key: tuple, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        right = right.rename(columns={"vec_id": "id", "vector": "v"})
        return best_of_tile(left, right, k).assign(shard=key[1])

    lists = queries.groupBy("q", "s").cogroup(candidates.groupBy("vec_q", "vec_s")).applyInPandas(
        tile, "query_id long, vec_id long, score long, shard long")
    while True:
        shards = -(-shards // FAN_IN)
        lists = lists.withColumn("shard", F.floor(F.col("shard") / FAN_IN))
        order = Window.partitionBy("query_id", "shard").orderBy(F.desc("score"), "vec_id")
        lists = lists.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        if shards == 1:
            return lists.select("query_id", "rank", "vec_id", "score")
