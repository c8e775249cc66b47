"""Sentencepiece encoding and decoding by a table of distinct marked words.

Sentencepiece writes each space as a marker.  When no piece of the vocabulary has a marker
after another character, no piece crosses the start of a marked word, so each word can be
segmented apart.  Line breaks and punctuation that no piece joins to letters are cut off too,
so that a word looks the same wherever it stands.  Every worker keeps a table of the distinct words it has met, segments each
of them once, and joins their ids back in the order in which the words stand in a text.  A
vocabulary with pieces that do cross markers is handled too: then whole texts are segmented.

Decoding goes the other way: each id stands for some bytes, and the bytes of a text's ids are
joined by position.

Defined results for odd input: a null text is encoded like an empty one, null ids are decoded
to an empty text.  Texts may be of any length.  Repeated rows get the same result.  An empty
table gives an empty result.
"""

from __future__ import annotations

import re
import struct
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words remembered by each worker process; forgotten all at once beyond that.
REMEMBERED_WORDS = 600_000
#: Longer words are segmented each time, so that the table stays small.
LONGEST_REMEMBERED = 64
MARK = "▁"


class WordTable(dict):
    """The ids of marked words as little-endian unsigned 32-bit numbers; a missing word is segmented."""

    def __init__(self, model) -> None:
        super().__init__()
        self.segment = model.encode
        self.before = len(model.encode("\n"))

    def __missing__(self, word: str) -> bytes:
        # The library puts a marker in front of a text; the line break keeps it away from the word.
        ids = self.segment("\n" + word)[self.before:]
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = packed
        return packed


class PieceCodec:
    """Encodes texts to the ids of a sentencepiece model file and decodes them."""

    def __init__(self, model_path: str) -> None:
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        every = range(self.model.get_piece_size())
        pieces = [self.model.id_to_piece(i) for i in every]
        crossing = any(re.search(f"[^{MARK}]{MARK}|\n", piece) for piece in pieces)
        # A model that drops or adds spaces sees more than one word at a time.
        plain = self.model.normalize("  a  b ") == f"{MARK * 3}a{MARK * 2}b{MARK}"
        self.words = re.compile(self._marked_word(pieces)).findall if plain and not crossing else None
        self.table = WordTable(self.model)
        self.begin, self.end = (struct.pack("<I", i) for i in (self.model.bos_id(), self.model.eos_id()))
        #: What each id adds to a text; None where that depends on its neighbours or the model.
        self.bytes_of = [
            bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else b"" if self.model.is_control(i)
            else None if self.model.is_unknown(i) else piece.replace(MARK, " ").encode()
            for i, piece in zip(every, pieces)] if plain else []
        self.marked = {i for i in every if pieces[i].startswith(MARK)}

    @staticmethod
    def _marked_word(pieces: list[str]) -> str:
        """The pattern of words that no piece crosses."""
        ends = ",.!?;:"
        joined = set(re.findall(rf"([^\W\d_])[{ends}]", "\n".join(pieces)))
        letter = f"[^\\W\\d_{re.escape(''.join(joined))}]"
        return f"{MARK}*{letter}+(?=[{MARK}\n{ends}]|\\Z)|\n|{MARK}*[^{MARK}\n]+|{MARK}+"

    def encode(self, text: str | None) -> bytes:
        """The ids of a text between the begin and end ids, as little-endian unsigned 32-bit numbers."""
        if self.words is None:
            ids = self.model.encode(text or "", add_bos=True, add_eos=True)
            return struct.pack(f"<{len(ids)}I", *ids)
        words = self.words(self.model.normalize(text)) if text else ()
        return b"".join([self.begin, *map(self.table.__getitem__, words), self.end])

    def decode(self, packed: bytes | None) -> str:
        """The text of such ids, without their begin and end ids."""
        ids = struct.unpack(f"<{len(packed or b'') // 4}I", packed or b"")
        try:
            text = b"".join(map(self.bytes_of.__getitem__, ids)).decode()
        except (IndexError, TypeError, UnicodeDecodeError):  # ids that encoding such a text doesn't give
            return self.model.decode(list(ids))
        first = next((i for i in ids if self.bytes_of[i]), None)
        return text[1:] if first in self.marked else text


@lru_cache(maxsize=2)
def codec(model_path: str) -> PieceCodec:
    """One codec for each model and worker process."""
    return PieceCodec(model_path)


def encode(text: Column, model_path: str) -> Column:
    """The ids of a text column, with begin and end ids, as little-endian unsigned 32-bit numbers.

    ``model_path`` must exist on every executor.
    """
    @F.pandas_udf("binary")
    def encoded(texts: pd.Series) -> pd.Series:
        return texts.map(codec(model_path).encode)

    return encoded(text)


def decode(ids: Column, model_path: str) -> Column:
    """The text of a column of ids as :func:`encode` returns them."""
    @F.pandas_udf("string")
    def decoded(packed: pd.Series) -> pd.Series:
        return packed.map(codec(model_path).decode)

    return decoded(ids)
