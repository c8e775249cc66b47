"""Token counts by heap-and-linked-list byte-pair merging.

A text is cut into words that no piece of the vocabulary spans.  Each word's
adjacent pairs wait in a heap by rank; merging the lowest-rank pair joins two
nodes of a linked list.  The count is the number of initial symbols minus the
merges.  No token ids are produced.

Defined results for odd input: null texts count as empty, with 0 tokens.  Texts may be of any
length.  Repeated rows get the same result, and an empty table gives an empty one.
"""

from __future__ import annotations

import heapq
import re
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words remembered by each worker process; forgotten all at once beyond that.
REMEMBERED_WORDS = 400_000
SPACE = "▁"


def merged_length(word: str, ranks: dict[str, int]) -> int:
    """Tokens left of one word when every possible pair is merged, lowest rank first, leftmost on ties.

    A single character that is no piece counts as its UTF-8 bytes.
    """
    if word in ranks and len(word) == 1:
        return 1
    parts: list[str | None] = list(word)
    after = list(range(1, len(word) + 1))
    before = list(range(-1, len(word) - 1))
    heap = [(ranks[pair], i, pair) for i in range(len(word) - 1) if (pair := word[i:i + 2]) in ranks]
    heapq.heapify(heap)
    merges = 0
    while heap:
        _, i, pair = heapq.heappop(heap)
        j = after[i] if parts[i] is not None else len(word)
        if j == len(word) or parts[i] + parts[j] != pair:
            continue  # one of the two was merged meanwhile
        parts[i], parts[j] = pair, None
        merges += 1
        after[i] = k = after[j]
        if k < len(word):
            before[k] = i
            if (joined := pair + parts[k]) in ranks:
                heapq.heappush(heap, (ranks[joined], i, joined))
        if (h := before[i]) >= 0 and (joined := parts[h] + pair) in ranks:
            heapq.heappush(heap, (ranks[joined], h, joined))
    symbols = sum(1 if c in ranks else len(c.encode()) for c in word)
    return symbols - merges


class TokenCounter:
    """Counts the tokens of a text under a sentencepiece BPE model with byte fallback."""

    def __init__(self, model_path: str) -> None:
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        pieces = [i for i in range(self.model.get_piece_size())
                  if not (self.model.is_byte(i) or self.model.is_control(i) or self.model.is_unknown(i))]
        best_first = sorted(pieces, key=lambda i: (-self.model.get_score(i), i))
        self.ranks = {self.model.id_to_piece(i): rank for rank, i in enumerate(best_first)}
        self.cut = re.compile(self._word_pattern())
        self.known: dict[str, int] = {}

    def _word_pattern(self) -> str:
        """Words that can be merged apart: cuts fall only between characters that no piece holds side by side."""
        inner = [p for p in self.ranks if len(p) > 1]
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in inner):
            raise ValueError("the vocabulary has pieces that reach over a space")
        ends = "".join(c for c in ",.\n" if not any(re.search(rf"[^\W\d_]{re.escape(c)}", p) for p in inner))
        word = f"{SPACE}*[^{SPACE}]+|{SPACE}+"
        return rf"{SPACE}?[^\W\d_]+(?=[{SPACE}{ends}]|\Z)|{word}" if ends else word

    def count(self, text: str) -> int:
        if not text:
            return 0
        known, total = self.known, 0
        words = self.cut.findall(self.model.normalize(text))
        try:
            return sum(map(known.__getitem__, words))
        except KeyError:
            pass
        for word in words:
            n = known.get(word)
            if n is None:
                if len(known) >= REMEMBERED_WORDS:
                    known.clear()
                n = merged_length(word, self.ranks)
                if len(word) <= 64:
                    known[word] = n
            total += n
        return total


@lru_cache(maxsize=2)
def counter(model_path: str) -> TokenCounter:
    """One counter for each model and worker process."""
    return TokenCounter(model_path)


def token_count(text: Column, model_path: str) -> Column:
    """The number of tokens of a text column; ``model_path`` must exist on every executor."""
    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        count_one = counter(model_path).count
        return pd.Series([count_one(t) if t else 0 for t in texts], dtype="int64")

    return count(text)
