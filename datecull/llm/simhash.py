"""SimHash near-duplicates, compared bit plane by bit plane.

Fingerprints that differ in at most ``radius`` of 64 bits agree on at least
``blocks - radius`` of ``blocks`` bit ranges.  Every choice of that many ranges is
one table of buckets, so all close fingerprints meet in some bucket and none is
missed.  Within a bucket, the fingerprints are stored as vertical bit planes: one
machine word holds one bit of 64 fingerprints, and carry-save counters add up 64
distances at once.  Words in which every distance has passed the radius are abandoned.

Equal fingerprints are merged before comparing, so groups of exact copies cost one
row.  Crowded buckets are cut into chunks that meet pairwise in tasks of bounded
size.  More ``blocks`` make smaller buckets but more tables; their number follows from that of
the fingerprints, so that buckets don't grow with the corpus.  The result is the same.

Defined results for odd input: texts that are null or without words have
fingerprint 0 and are linked like any others.  Rows with a null id take part, and a
component without any id has a null one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from datecull.llm.components import _stored, components

BITS = 64
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
#: Fingerprints of a bucket that one task compares with each other or another such chunk.
CHUNK = 8192
#: Fingerprints compared at once; small buckets share a tile.
TILE = 512
SEED = 42
UPPER_TO_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
BLANKS = str.maketrans("\t\n\x0b\x0c\r", "     ")
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles: each bit is 1 if set in over half of their XXH64 hashes."""
    from xxhash import xxh64_intdigest

    found = [w for w in (text or "").translate(UPPER_TO_LOWER).translate(BLANKS).split(" ") if w]
    if not found:
        return 0
    n = min(shingle_words, len(found))
    shingles = map(" ".join, zip(*(found[i:] for i in range(n))))
    hashes = np.array([xxh64_intdigest(s, SEED) for s in shingles], dtype="<u8")
    ones = np.zeros(BITS, dtype="int64")
    for at in range(0, len(hashes), 65_536):
        bits = np.unpackbits(hashes[at:at + 65_536].view("u1").reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype="int64")
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, name: str = "fingerprint", text_col: str = "text",
                     shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with the SimHash of its text as a signed 64-bit column."""
    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], dtype="uint64").view("int64"))

    return docs.withColumn(name, hashed(F.col(text_col)))


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """Row b holds bit b of every fingerprint, 64 fingerprints to a word; the last word may be padded."""
    padded = np.zeros(-(-len(prints) // 64) * 64, dtype="<u8")
    padded[:len(prints)] = prints
    bits = np.unpackbits(padded.view("u1").reshape(-1, 8), axis=1, bitorder="little")
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view("<u8")


def within(queries: np.ndarray, planes: np.ndarray, radius: int) -> np.ndarray:
    """For each query and word of 64 fingerprints, a word of the bits of those within ``radius``."""
    out = np.zeros((len(queries), planes.shape[1]), dtype="<u8")
    q, w = (x.ravel() for x in np.indices(out.shape))
    width = radius.bit_length()
    # The counters start so that one difference too many carries out of their highest bit.
    start = (1 << width) - 1 - radius
    counters = [np.full(len(q), ALL if start >> k & 1 else 0, dtype="<u8") for k in range(width)]
    over = np.zeros(len(q), dtype="<u8")
    for b in range(BITS):
        ones = (queries >> np.uint64(b) & np.uint64(1)).astype("<u8") * ALL
        carry = planes[b][w] ^ ones[q]
        for k in range(width):
            counters[k], carry = counters[k] ^ carry, counters[k] & carry
        over |= carry
        if b % 8 == 7 and b >= 23:
            alive = np.flatnonzero(over != ALL)
            if not len(alive):
                return out
            if len(alive) < 0.7 * len(over):
                q, w, over, counters = q[alive], w[alive], over[alive], [c[alive] for c in counters]
    out[q, w] = ~over
    return out


def linked(prints: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint, the position of one that stands for all it is connected to."""
    label, planes = np.arange(len(prints)), bit_planes(prints)
    for at in range(0, len(prints), TILE):
        close = np.unpackbits(within(prints[at:at + TILE], planes, radius).view("u1"), axis=1, bitorder="little")
        close = close[:, :len(prints)].view(bool)
        for row in np.flatnonzero(close.sum(axis=1) > 1):
            groups = np.unique(label[close[row]])
            if len(groups) > 1:
                label[np.isin(label, groups)] = groups[0]
    return label


def _links_in_buckets(radius: int):
    """Links within each bucket of rows sorted by bucket; small buckets are compared together."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def links(prints: np.ndarray) -> pd.DataFrame:
            prints = np.unique(prints)
            first = linked(prints, radius)
            more = np.flatnonzero(first != np.arange(len(prints)))
            return pd.DataFrame({"a": prints[more].view("int64"), "b": prints[first[more]].view("int64")})

        def tiles(rows: pd.DataFrame, last: bool) -> tuple[list[np.ndarray], pd.DataFrame]:
            new = (rows["bucket"].diff() != 0) | (rows["cell"].diff() != 0)
            starts = [*np.flatnonzero(new.to_numpy()).tolist(), *([len(rows)] if last else [])]
            prints, found, at = rows["fp"].to_numpy("int64").view("uint64"), [], 0
            for begin, end in zip(starts, starts[1:]):
                if end - at > TILE and begin > at:
                    found.append(prints[at:begin])
                    at = begin
            if starts and starts[-1] > at:
                found.append(prints[at:starts[-1]])
                at = starts[-1]
            return found, rows.iloc[at:]

        rest = pd.DataFrame({"bucket": [], "cell": [], "fp": []}, dtype="int64")
        for batch in batches:
            found, rest = tiles(pd.concat([rest, batch], ignore_index=True), last=False)
            yield from map(links, found)
        yield from map(links, tiles(rest.reset_index(drop=True), last=True)[0])

    return run


def blocks_for(n: int, radius: int) -> int:
    """The fewest bit ranges, at least ``radius + 2``, with which ``n`` unrelated fingerprints share buckets of a tile or less."""
    blocks = radius + 2
    while blocks < BITS and n >> BITS * (blocks - radius) // blocks > TILE:
        blocks += 1
    return blocks


def close_links(prints: DataFrame, radius: int = MAX_DISTANCE, blocks: int | None = None) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints of the column ``fp`` within ``radius`` bits.

    ``prints`` must hold each fingerprint once.  Not every close pair is returned, but
    the links connect every close pair, directly or through others.
    """
    blocks = blocks or blocks_for(prints.count(), radius)
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    ranges = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(ranges, blocks - radius)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    placed = prints.select("fp", F.explode(F.array(*[
        F.xxhash64(F.lit(i), F.col("fp").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)])).alias("bucket"))
    # Stored, like all sides that one key's many rows are joined to: Spark can then split that key.
    crowds = _stored(placed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select(
        "bucket", F.ceil(F.col("n") / CHUNK).cast("long").alias("chunks")))
    own = F.pmod(F.xxhash64("fp"), F.col("chunks"))
    cells = placed.join(crowds, "bucket").withColumn("own", own).select(
        "bucket", "fp", "own", "chunks", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)).alias("other"))
    cells = cells.select(
        "bucket", (F.least("own", "other") * F.col("chunks") + F.greatest("own", "other")).alias("cell"), "fp")
    return cells.repartition("bucket", "cell").sortWithinPartitions("bucket", "cell").mapInPandas(
        _links_in_buckets(radius), "a long, b long").distinct()


def group_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", radius: int = MAX_DISTANCE,
    shingle_words: int = SHINGLE_WORDS, blocks: int | None = None,
) -> DataFrame:
    """``id_col, fingerprint long, component_id`` for every row; the component is its smallest id."""
    hashed = _stored(with_fingerprint(docs, "fingerprint", text_col, shingle_words).select(
        F.col(id_col).alias("id"), "fingerprint"))
    prints = _stored(hashed.groupBy(F.col("fingerprint").alias("fp")).agg(F.min("id").alias("first_id")))
    found = components(close_links(prints.select("fp"), radius, blocks))
    grouped = _stored(prints.join(found, prints["fp"] == found["node"], "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("component")))
    smallest = _stored(grouped.groupBy("component").agg(F.min("first_id").alias("component_id")))
    named = _stored(grouped.join(smallest, "component").select(F.col("fp").alias("fingerprint"), "component_id"))
    return hashed.join(named, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with only the row of the smallest id of each group of near-duplicates, columns unchanged.

    Rows that repeat an id count once.  Rows with a null id stay, as nothing tells them apart.
    """
    groups = group_near_duplicates(docs.where(F.col(id_col).isNotNull()), id_col, text_col)
    first = groups.select(F.col("component_id").alias("kept_id")).distinct()
    kept = docs.join(first, docs[id_col] == first["kept_id"], "left_semi").dropDuplicates([id_col])
    return kept.unionByName(docs.where(F.col(id_col).isNull()))
