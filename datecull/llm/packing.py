"""Packing token sequences: best fit, then a local search that swaps documents until bins empty.

:func:`token_pieces` tokenizes documents and cuts those longer than a sequence.
:func:`pack` places pieces of any kind by their length.  Pieces are dealt at random,
but repeatably, into groups that are packed side by side.  A group leaves at most about
one sequence more than a packing of everything at once would, so groups of
thousands of documents cost next to nothing, and no task ever holds more than one group.

Defined results for odd input: a null text is an empty document, which still has
its end token.  Repeated rows are packed like any others.  An empty table gives an
empty result.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

#: Documents in a group; see :func:`pack`.
GROUP_DOCUMENTS = 10_000
#: Bytes of text in a group; this keeps groups of long documents small.
GROUP_BYTES = 64 << 20
#: Words remembered by each worker process; forgotten all at once beyond that.
REMEMBERED_WORDS = 600_000
#: How byte-level BPE tokenizers split a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: White space as the tokenizer's split pattern knows it.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Letters and the characters that end a run of them in any version of Unicode.
LETTERS, AFTER_LETTERS = "A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff", r"!-@\[-`{-~"


def _bytes_of_tokens(vocab: dict[str, int], special: set[str]) -> dict[bytes, int]:
    """The vocabulary by bytes.  The file writes printable bytes as themselves and the others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)).difference(printable))
    table = dict(zip(map(chr, [*printable, *range(0x100, 0x100 + len(others))]), [*printable, *others]))
    return {bytes(map(table.__getitem__, token)): i for token, i in vocab.items() if token not in special}


class _Known(dict):
    """The ids of words; those of a new word are made on the first look."""

    def __init__(self, make: Callable[[str], bytes]) -> None:
        super().__init__()
        self.make = make

    def __missing__(self, word: str) -> bytes:
        self[word] = ids = self.make(word)
        return ids


class ByteLevelEncoder:
    """Token ids of a byte-level BPE tokenizer file, remembering the ids of each word.

    The tokenizer never joins text across the end of a run of letters, or across the
    start of white space that follows other characters, so the parts between are
    encoded apart.  If the file's merges stand in order of their ids, ranks say all about
    them, and new words go through a merger that needs nothing else and is much faster.
    """

    def __init__(self, path: str) -> None:
        # Spark runs a task on each core already.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.words = re.compile(
            f"[{WHITE}]?[{LETTERS}]+(?=[{AFTER_LETTERS}{WHITE}]|\\Z)|[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
        special = {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}
        self.has_special = re.compile("|".join(map(re.escape, special)) or r"(?!)").search
        vocab = self.tokenizer.get_vocab()
        with open(path, encoding="utf-8") as file:
            merges = json.load(file)["model"]["merges"]
        made = [vocab["".join(m if isinstance(m, list) else m.split(" "))] for m in merges]
        self.merge = None
        if made == sorted(made):
            self.merge = tiktoken.Encoding(
                os.path.basename(path), pat_str=SPLIT, mergeable_ranks=_bytes_of_tokens(vocab, special),
                special_tokens={}).encode_ordinary
        self.known = _Known(self._ids)

    def _ids(self, word: str) -> bytes:
        if self.merge is None or self.has_special(word):
            ids = self.tokenizer.encode_batch_fast([word], add_special_tokens=False)[0].ids
        else:
            ids = self.merge(word)
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit numbers."""
        words, known = self.words.findall(text), self.known
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        return b"".join(map(known.__getitem__, words))


@lru_cache(maxsize=2)
def encoder(path: str) -> ByteLevelEncoder:
    """One encoder for each tokenizer file and worker process."""
    return ByteLevelEncoder(path)


def token_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 2,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Each document's tokens with an end token, cut into pieces of at most ``capacity``.

    Returns ``id_col, piece int, start long, length long, ids binary`` (little-endian
    unsigned 32-bit ids).  Only a document's first piece can be shorter than
    ``capacity``.  ``tokenizer_path`` must exist on every executor.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer_path).encode
        for batch in batches:
            rows = []
            for key, text in zip(batch["key"], batch["text"]):
                ids = encode(text or "") + end
                total = len(ids) // 4
                cuts = [0, *range(total % capacity or capacity, total + 1, capacity)]
                rows += [(key, i, a, b - a, ids[4 * a:4 * b]) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            yield pd.DataFrame(rows, columns=["key", "piece", "start", "length", "ids"]).astype({"key": batch["key"].dtype})

    key_type = docs.select(F.col(id_col).alias("key")).schema[0]
    narrow = docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text"))
    return narrow.mapInPandas(cut, StructType([key_type]).add("piece", "integer").add("start", "long")
                              .add("length", "long").add("ids", "binary")).withColumnRenamed("key", id_col)


def _best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Bins of item numbers: longest items first, each into the fullest bin that has room."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms = 0  # bit r is set while some bin has exactly r tokens of room
    for item in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[item])
        fits = open_rooms >> n
        if fits:
            room = n + (fits & -fits).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                open_rooms ^= 1 << room
            bins[at].append(item)
        else:
            room, at = capacity, len(bins)
            bins.append([item])
        by_room[room - n].append(at)
        open_rooms |= 1 << (room - n)
    return bins


def _first_taken(own: np.ndarray, size: np.ndarray, taken: np.ndarray) -> np.ndarray | None:
    """The first item, or else pair of items, whose tokens sum up to a number that is ``taken``; ``own`` is in order of size."""
    single = np.flatnonzero(taken[size])
    if len(single):
        return own[single[:1]]
    # More than two items of one size make no new pairs.
    some = np.flatnonzero(np.concatenate([[True] * min(2, len(size)), size[2:] != size[:-2]]))
    a, b = np.triu_indices(len(some), 1)
    pair = np.flatnonzero(taken[size[some[a]] + size[some[b]]])
    return own[some[[a[pair[0]], b[pair[0]]]]] if len(pair) else None


def _empty_bins(bins: list[list[int]], lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Exchange items between underfull bins until as few bins as possible hold any.

    The emptiest bins give: an item or a pair of items moves to another bin, or changes
    places with one shorter item.  A bin is left only when none of its items and pairs
    can go.  Every step increases the sum of squared fills, so the search ends.  It stops
    early at a count that no packing can go below.
    """
    fill = np.array([lengths[b].sum() for b in bins], dtype="int64")
    least = max(-(-int(lengths.sum()) // capacity), int((2 * lengths > capacity).sum()))
    excess = len(bins) - least
    if excess <= 0:
        return bins
    loose = np.flatnonzero(fill < capacity)
    items = np.concatenate([np.array(bins[b]) for b in loose])
    where = np.repeat(loose, [len(bins[b]) for b in loose])
    size = lengths[items]
    improved = True
    while improved and excess > 0:
        improved = False
        for giver in loose[np.argsort(fill[loose], kind="stable")]:
            while fill[giver] and excess > 0:
                own = np.flatnonzero(where == giver)
                own = own[np.argsort(-size[own], kind="stable")]
                room = capacity - fill
                others = loose[(loose != giver) & (fill[loose] > 0)]
                away = where != giver
                least_gain = np.maximum(fill[giver] - fill, 0) + 1
                # Which numbers of tokens some bin takes, as they are or for a shorter item.
                low = np.concatenate([np.maximum(fill[giver] - fill[others] + 1, 0), (size + least_gain[where])[away]])
                high = np.concatenate([room[others], (size + room[where])[away]])
                low, high = low[low <= high], high[low <= high]
                taken = np.cumsum(np.bincount(low, minlength=capacity + 2) - np.bincount(high + 1, minlength=capacity + 2)) > 0
                give = _first_taken(own, size[own], taken)
                if give is None:
                    break
                n = int(size[give].sum())
                fitting = others[(room[others] >= n) & (fill[others] + n > fill[giver])]
                if len(fitting):
                    to = fitting[np.argmin(room[fitting])]
                else:
                    gain = n - size
                    good = away & (gain >= least_gain[where]) & (gain <= room[where])
                    back = int(np.argmax(np.where(good, gain, -1)))
                    to = where[back]
                    n -= int(size[back])
                    where[back] = giver
                where[give] = to
                fill[to] += n
                fill[giver] -= n
                improved = True
                excess -= fill[giver] == 0
    moved: dict[int, list[int]] = {int(b): [] for b in loose}
    for item, at in zip(items.tolist(), where.tolist()):
        moved[at].append(item)
    return [b for b in (moved.get(i, b) for i, b in enumerate(bins)) if b]


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each item and its offset there."""
    if len(lengths) and lengths.max() > capacity:
        raise ValueError(f"an item of {lengths.max()} tokens is longer than a sequence of {capacity}")
    bin_of, offset = np.zeros(len(lengths), "int64"), np.zeros(len(lengths), "int64")
    for number, items in enumerate(_empty_bins(_best_fit(lengths, capacity), lengths, capacity)):
        bin_of[items] = number
        offset[items] = np.cumsum(lengths[items]) - lengths[items]
    return bin_of, offset


def pack(pieces: DataFrame, groups: int, capacity: int = 1024, length_col: str = "length",
         key_cols: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, at most ``capacity`` tokens to a sequence.

    ``key_cols`` deal the rows into ``groups`` of similar size.  Sequence ids are unique
    but have gaps.  The new columns must not exist yet.
    """
    taken = {"sequence_id", "offset", "packing_group"} & {c.lower() for c in pieces.columns}
    if taken:
        raise ValueError(f"columns to be added exist already: {sorted(taken)}")

    names = {c.lower() for c in key_cols}

    def place(group: tuple, rows: pa.Table) -> pa.Table:
        keys = [(c, "ascending") for c in rows.column_names if c.lower() in names]
        order = pc.sort_indices(rows, keys).to_numpy()  # reruns then pack alike
        lengths = pc.fill_null(rows[length_col], 0).to_numpy().astype("int64")
        places = np.empty((2, len(order)), "int64")
        places[:, order] = pack_lengths(lengths[order], capacity)
        return rows.drop_columns("packing_group").append_column(
            "sequence_id", pa.array((group[0].as_py() << 32) + places[0])).append_column("offset", pa.array(places[1]))

    schema = StructType([*pieces.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    dealt = pieces.withColumn("packing_group", F.pmod(F.xxhash64(*key_cols), F.lit(groups)).cast(IntegerType()))
    return dealt.groupBy("packing_group").applyInArrow(place, schema)


def group_count(docs: DataFrame, text_col: str = "text") -> int:
    """Groups for :func:`pack`, so that each has about GROUP_DOCUMENTS documents, or GROUP_BYTES if that is less."""
    n, size = docs.agg(F.count(F.lit(1)), F.sum(F.octet_length(text_col))).first()
    return max(n // GROUP_DOCUMENTS, (size or 0) // GROUP_BYTES) + 1


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 1024) -> DataFrame:
    """The tokens of every document, in pieces, and where each piece goes.

    Returns ``doc_id, piece, start, length, ids, sequence_id, offset``.  The ``ids`` of a
    sequence, joined in order of ``offset``, are its training tokens (see :func:`token_pieces`).
    """
    return pack(token_pieces(docs, tokenizer_path, capacity), group_count(docs), capacity)
