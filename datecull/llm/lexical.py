"""Ranked lexical search by NRA: postings are read in order of impact, never looked up by document.

An index of the terms that the queries use is built with Spark: one row for each document and
term.  Documents are dealt into shards by a hash, so the postings of a frequent term are spread
over all of them.  In a shard, each term's list stands in order of impact, and the lists of a
query are read from the top, side by side.  What was read of a document is its lower score; the
next impacts of the lists in which it was not met yet could still be added, which is its upper
score.  Reading goes on until no other document can enter the best ``k`` and the scores of all
that are left are final.  The best of each shard are then merged.

Scores are whole numbers, so they don't depend on the order of reading.

Defined results for odd input: null texts hold no terms.  Documents without any term count
nowhere.  Rows that share an id count as one text.  A query that repeats a term uses it once; one
without known terms has no results.  Equal scores go to the smaller id.  Texts may be of any length.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from datecull.llm.components import _stored

#: Characters between terms: ASCII other than letters and digits.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Postings in a shard, on average, and queries that are answered together.
SHARD_POSTINGS = 1_000_000
QUERY_BLOCK = 8192
#: Postings of each list in the first read; every further read is four times as long.
FIRST_READ = 256
#: Most distinct query terms that are sent to every executor; more are joined by a shuffle.
MOST_SENT_TERMS = 200_000


def terms(text: Column) -> Column:
    """The terms of a text in order, A to Z in lower case; none for null."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), BETWEEN), "")


def impacts(weight: np.ndarray | int, tf: np.ndarray, length: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
    """What a term adds to the scores of documents of ``length`` terms that hold it ``tf`` times."""
    norm = 50 + 50 * length * n_docs // n_terms
    return weight * (1_000_000_000 * tf // (1000 * tf + 20 * norm))


def nra(lists: list[tuple[np.ndarray, np.ndarray]], n_docs: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The best ``k`` documents and their scores, from one pair ``documents, impacts`` for each term.

    Documents are numbers below ``n_docs``.  Each list holds a document once and is in
    order of falling impact.  Equal scores go to the smaller document.
    """
    low = np.zeros(n_docs, "int64")
    unmet = np.ones((len(lists), n_docs), bool)
    known = np.zeros(n_docs, bool)  # still able to be among the best
    closed, at, step = False, 0, FIRST_READ
    while True:
        ahead = np.zeros(len(lists), "int64")
        for i, (docs, adds) in enumerate(lists):
            read, more = docs[at:at + step], adds[at:at + step]
            if closed:
                mine = known[read]
                read, more = read[mine], more[mine]
            else:
                known[read] = True
            low[read] += more
            unmet[i, read] = False
            if at + step < len(adds):
                ahead[i] = adds[at + step]
        left = np.flatnonzero(known)
        open_ = ahead @ unmet[:, left]
        bar = np.partition(low[left], len(left) - k)[len(left) - k] if len(left) > k else 0
        able = low[left] + open_ >= bar
        # A document that was never met could still get all impacts ahead.
        closed = closed or ahead.sum() < bar
        if closed:
            known[left[~able]] = False
        if not ahead.any() or closed and not open_[able].any():
            final = left[able & (low[left] > 0)]
            best = final[np.lexsort((final, -low[final]))[:k]]
            return best, low[best]
        at, step = at + step, step * 4


def _search_shard(k: int, n_docs: int, n_terms: int):
    """The best documents of one shard for one block of queries."""
    def run(key: tuple, postings: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"item": [], "doc": [], "score": []}, dtype="int64")]
        if not postings.empty and not queries.empty:
            whole = postings["term"] < 0
            docs = postings.loc[whole, ["doc", "tf"]].sort_values("doc")
            ids, length = docs["doc"].to_numpy(), docs["tf"].to_numpy()
            doc = np.searchsorted(ids, postings.loc[~whole, "doc"].to_numpy())
            term, tf = (postings.loc[~whole, c].to_numpy() for c in ("term", "tf"))
            adds = impacts(1, tf, length[doc], n_docs, n_terms)
            order = np.lexsort((doc, -adds, term))
            term, doc, adds = term[order], doc[order], adds[order]
            starts = np.searchsorted(term, queries["term"].to_numpy(), side="left")
            ends = np.searchsorted(term, queries["term"].to_numpy(), side="right")
            lists = queries.assign(start=starts, end=ends).query("start < end and weight > 0")
            for item, own in lists.groupby("item"):
                read = [(doc[a:b], w * adds[a:b]) for a, b, w in own[["start", "end", "weight"]].to_numpy()]
                best, scores = nra(read, len(ids), k)
                found.append(pd.DataFrame({"item": item, "doc": ids[best], "score": scores}))
        return pd.concat(found, ignore_index=True)

    return run


def _postings(docs: DataFrame, used: DataFrame, n_used: int, id_col: str, text_col: str) -> DataFrame:
    """``doc, term, tf`` for the terms in ``used``, and each document's number of terms under the term -1."""
    # The empty term stands for the document as a whole.
    found = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("doc"), terms(F.col(text_col)).alias("all"))
    words = found.where(F.size("all") > 0).select(
        "doc", F.size("all").alias("n"), F.explode(F.array_append("all", F.lit(""))).alias("word"))
    known = F.broadcast(used) if n_used <= MOST_SENT_TERMS else used
    return words.join(known, "word").groupBy("doc", "term").agg(
        F.sum(F.when(F.col("term") < 0, F.col("n")).otherwise(1)).cast("long").alias("tf"))


def ranked_search(docs: DataFrame, queries: DataFrame, k: int = 50, id_col: str = "doc_id", text_col: str = "text",
                  query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """``query_id, rank, id_col, score``: the best ``k`` documents with a score above 0 for each query.

    A term in ``df`` of ``N`` documents weighs ``floor(1000 ln((2N+2) / (2df+1)))``.
    """
    spark = docs.sparkSession
    asked = _stored(queries.where(F.col(query_id).isNotNull()).select(
        F.col(query_id).alias("item"), F.explode(terms(F.col(query_text))).alias("word")).distinct())
    used = _stored(asked.select("word").distinct().withColumn("term", F.monotonically_increasing_id()).unionByName(
        spark.range(1).select(F.lit("").alias("word"), F.lit(-1).cast("long").alias("term"))))
    postings = _stored(_postings(docs, used, used.count(), id_col, text_col))
    n_docs, n_terms, n_rows = postings.agg(
        F.count_if(F.col("term") < 0), F.sum(F.when(F.col("term") < 0, F.col("tf"))), F.count(F.lit(1))).first()
    weight = F.floor(1000 * F.log((F.lit(2.0 * n_docs + 2)) / (2 * F.col("df") + 1))).cast("long")
    weights = postings.where("term >= 0").groupBy("term").agg(F.count(F.lit(1)).alias("df")).select(
        "term", weight.alias("weight"))
    blocks = asked.select("item").distinct().count() // QUERY_BLOCK + 1
    shards = n_rows // SHARD_POSTINGS + 1
    block = F.pmod(F.xxhash64("item"), F.lit(blocks))
    weighted = _stored(asked.join(used, "word").join(weights, "term").select(block.alias("block"), "item", "term", "weight"))
    # Each block of queries gets only the lists that it reads, and the documents' lengths.
    read = weighted.select("block", "term").distinct().unionByName(
        weighted.select("block", F.lit(-1).cast("long").alias("term")).distinct())
    lists = postings.join(read, "term").select(
        "block", F.pmod(F.xxhash64("doc"), F.lit(shards)).alias("shard"), "doc", "term", "tf")
    own = weighted.select(
        F.col("block").alias("its_block"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))
        .alias("its_shard"), "item", "term", "weight")
    best = lists.groupBy("block", "shard").cogroup(own.groupBy("its_block", "its_shard")).applyInPandas(
        _search_shard(k, n_docs, n_terms or 1), "item long, doc long, score long")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select(
        F.col("item").alias(query_id), "rank", F.col("doc").alias(id_col), "score")
