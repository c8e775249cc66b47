"""Licence scans: one automaton finds notices and tags, a shunting-yard parser reads licence expressions.

The text is reduced to lower-case words with one space between them.  An
Aho-Corasick automaton finds all phrases in one pass, however many there are.  A
phrase counts only where its words stand whole.  After an ``SPDX-License-Identifier``
tag, the expression that follows is parsed with its operators ``and``, ``or`` and
``with``.

Defined results for odd input: a null or empty text has no words, no places, no
labels and score 0.  An expression that breaks off or doesn't parse adds the label
``unclear`` and permits nothing.  Texts of any length are scanned in one pass.  Repeated
rows get the same result, and an empty table gives an empty one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Phrases whose places are counted, with their labels.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
#: Further phrases; they add labels only.
MORE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "bsd license": "bsd",
    "mozilla public license": "mpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "creative commons": "cc",
    "cc by nc": "cc-by-nc",
    "public domain": "public-domain",
    # How the texts of licences begin that don't give their name.
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "permission to use copy modify and or distribute this software": "isc",
    "this is free and unencumbered software released into the public domain": "unlicense",
}
TAG = "spdx license identifier"
#: Labels that permit use, and those that forbid it, for the verdict on a document.
PERMISSIVE = frozenset({"mit", "apache", "bsd", "cc-by", "public-domain", "isc", "cc0", "0bsd", "unlicense", "zlib"})
RESTRICTED = frozenset({"reserved", "cc-by-nc", "gpl", "agpl", "lgpl", "mpl"})

#: Identifiers whose digits belong to the name, with their labels.
WHOLE_NAMES = {"cc0-1.0": "cc0", "cc0": "cc0", "0bsd": "0bsd"}

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
TAGGED = re.compile(r"spdx-license-identifier:[ \t]*([^\n]*)")
SYMBOL = re.compile(r"[()]|[a-z0-9.+:-]+")
BINDS = {"or": 1, "and": 2, "with": 3}


def label_of(identifier: str) -> str:
    """The family of a licence identifier, such as ``gpl`` for ``gpl-3.0-only``."""
    if identifier in WHOLE_NAMES:
        return WHOLE_NAMES[identifier]
    return re.sub(r"-?v?[0-9][0-9.]*.*$", "", identifier).rstrip("+") or identifier


def evaluate(expression: str, permissive: frozenset[str] = PERMISSIVE) -> tuple[set[str], bool | None]:
    """The labels of a licence expression and whether it can be met by permissive licences alone.

    None if the expression doesn't parse.  ``with`` adds an exception to the licence
    before it, which leaves that licence's verdict as it is.
    """
    labels: set[str] = set()
    values: list[bool] = []
    waiting: list[str] = []

    def apply() -> None:
        operator, right, left = waiting.pop(), values.pop(), values.pop()
        values.append(left if operator == "with" else left and right if operator == "and" else left or right)

    value_next = True
    try:
        for symbol in SYMBOL.findall(expression.translate(LOWER)):
            if symbol in BINDS or symbol == ")":
                if value_next:
                    return labels, None
                while waiting and waiting[-1] != "(" and (symbol == ")" or BINDS[waiting[-1]] >= BINDS[symbol]):
                    apply()
                if symbol == ")":
                    waiting.pop()
                else:
                    waiting.append(symbol)
                    value_next = True
            elif not value_next:
                break  # prose goes on after the expression
            elif symbol == "(":
                waiting.append(symbol)
            else:
                exception = bool(waiting) and waiting[-1] == "with"
                family = label_of(symbol)
                if not exception:
                    labels.add(family)
                values.append(family in permissive)
                value_next = False
        if value_next or "(" in waiting:
            return labels, None
        while waiting:
            apply()
    except IndexError:  # a bracket that was never opened
        return labels, None
    return labels, values[0]


def _up_to_closing(expression: str) -> str:
    """The part before a bracket that closes what was opened in front of the tag."""
    depth = 0
    for i, c in enumerate(expression):
        depth += (c == "(") - (c == ")")
        if depth < 0:
            return expression[:i]
    return expression


class Notices(NamedTuple):
    """What a text says about its licence; word positions start at 0."""

    n_words: int
    n_base: int
    first_word: int | None
    last_word: int | None
    base_labels: str
    labels: str
    score: float
    permitted: bool | None


@lru_cache(maxsize=1)
def _automaton():
    import ahocorasick

    found = ahocorasick.Automaton()
    for phrase in (*BASE_PHRASES, *MORE_PHRASES, TAG):
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan(text: str | None) -> Notices:
    """Find the licence notices of one whole text."""
    lowered = (text or "").translate(LOWER)
    words = WORD.findall(lowered)
    joined = f" {' '.join(words)} "
    starts, base, labels = [], set(), set()
    tagged, at, word = False, 0, 0
    for end, phrase in _automaton().iter(joined):
        if phrase == TAG:
            tagged = True
        elif phrase in BASE_PHRASES:
            begin = end - len(phrase) - 1  # of the space before the phrase
            word += joined.count(" ", at, begin) if begin >= at else -joined.count(" ", begin, at)
            at = begin
            starts.append(word)
            base.add(BASE_PHRASES[phrase])
        else:
            labels.add(MORE_PHRASES[phrase])
    verdicts = []
    for match in TAGGED.finditer(lowered) if tagged else ():
        more, permitted = evaluate(_up_to_closing(match[1]))
        labels |= more if permitted is not None else more | {"unclear"}
        verdicts.append(bool(permitted))
    labels |= base
    score = 1.0 if verdicts else 0.9 if labels - {"reserved", "cc"} else 0.5 if labels else 0.0
    permitted = None
    if labels:
        permitted = all(verdicts) if verdicts else not labels & RESTRICTED and bool(labels & PERMISSIVE)
    return Notices(len(words), len(starts), min(starts, default=None), max(starts, default=None),
                   ",".join(sorted(base)), ",".join(sorted(labels)), score, permitted)


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and the :class:`Notices` of every row's text."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame([scan(t) for t in batch["text"]], columns=Notices._fields)
            found.insert(0, "key", batch["key"].to_numpy())
            yield found.astype({"first_word": "Int64", "last_word": "Int64", "permitted": "boolean"})

    narrow = docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text"))
    schema = narrow.select("key").schema
    for name, kind in (("n_words", "long"), ("n_base", "long"), ("first_word", "long"), ("last_word", "long"),
                       ("base_labels", "string"), ("labels", "string"), ("score", "double"), ("permitted", "boolean")):
        schema = schema.add(name, kind)
    return narrow.mapInPandas(run, schema).withColumnRenamed("key", id_col)
