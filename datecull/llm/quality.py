"""Quality rules: a table of thresholds, compiled into one projection over the text.

The measures are length, symbol, stop-word and line ratios of a document.  They
are plain Spark expressions, so a document is scored where it is read: nothing
is shuffled and no Python runs on the executors.

Defined results for odd input: a null or empty text has no words, all its counts
are 0 and it fails the minimum length.  Ratios of a text without words or lines
are 0.  Rows are scored one by one, so repeated rows get equal results.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from datecull.llm.text import let, words

WINDOW = 5
SYMBOLS = "#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_stop_words")

#: Frequent short words of English, German, French and Spanish prose.
STOP_WORDS = (
    "a and are as at be but by for from have in is it not of on or that the this to was with "
    "auf aus das dem den der des die ein eine für im ist mit nicht sich und von zu "
    "au avec dans de du elle en est et il la le les ne pas par pour que qui sur un une "
    "al con del el las lo los no para por se su una y"
).split()


class Rule(NamedTuple):
    """A document passes if ``least <= measure <= most``; None leaves a side open."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None


#: Rules that every document must pass, whatever else is asked of it.
BASE_RULES = (
    Rule("too_short", "n_words", least=10),
    Rule("repetitive", "repeat_percent", most=20),
)

#: Rules for prose.
PROSE_RULES = (
    Rule("odd_word_length", "mean_word_length", least=2, most=20),
    Rule("symbols", "symbols_per_word", most=0.3),
    Rule("no_stop_words", "stop_word_ratio", least=0.02),
    Rule("repeated_lines", "dup_line_ratio", most=0.5),
)


def _repeat_words(word: Column) -> Column:
    """Words inside a WINDOW-word window that occurs twice or more in the text.

    Windows are compared by a 64-bit hash of their words' 64-bit hashes.  The sort
    runs only for texts in which some window repeats.
    """
    def covered(win: Column) -> Column:
        ordered = F.sort_array(F.transform(win, lambda x, i: F.struct(x.alias("x"), i.alias("i"))))
        return let(ordered, lambda pairs: F.aggregate(
            F.sort_array(F.filter(F.transform(pairs, lambda p, k: F.when(
                F.coalesce(p["x"] == F.get(pairs, k - 1)["x"], F.lit(False))
                | F.coalesce(p["x"] == F.get(pairs, k + 1)["x"], F.lit(False)), p["i"])), lambda s: s.isNotNull())),
            F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
            lambda a, s: F.struct((s + WINDOW).alias("end"),
                                  (a["n"] + F.least(F.lit(WINDOW), s + WINDOW - a["end"])).alias("n")),
            lambda a: a["n"]))

    def windows(h: Column) -> Column:
        return F.transform(F.slice(h, 1, F.greatest(F.size(h) - (WINDOW - 1), F.lit(0))),
                           lambda _, i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)]))

    return let(let(F.transform(word, lambda w: F.xxhash64(w)), windows), lambda win: F.when(
        F.size(F.array_distinct(win)) < F.size(win), covered(win)).otherwise(0))


def measures(text: Column) -> Column:
    """A struct of the counts and ratios that rules can name."""
    text = F.coalesce(text, F.lit(""))
    stop = STOP_WORDS + [w.capitalize() for w in STOP_WORDS]
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(" \t\x0b\x0c\r")) != "")

    def counts(word: Column, line: Column) -> Column:
        return F.struct(*[value.cast("long").alias(name) for name, value in {
            "n_words": F.size(word),
            "word_chars": F.length(F.array_join(word, "")),
            "n_symbols": F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")),
            "n_lines": F.size(line),
            "n_dup_lines": F.size(line) - F.size(F.array_distinct(line)),
            "n_repeat_words": _repeat_words(word),
            "n_stop_words": F.size(F.filter(word, lambda w: w.isin(stop))),
        }.items()])

    def with_ratios(m: Column) -> Column:
        def ratio(a: str, b: str) -> Column:
            return F.when(m[b] > 0, m[a] / m[b]).otherwise(0.0)

        return F.struct(
            *[m[name].alias(name) for name in COUNTS],
            (ratio("n_repeat_words", "n_words") * 100).alias("repeat_percent"),
            ratio("word_chars", "n_words").alias("mean_word_length"),
            ratio("n_symbols", "n_words").alias("symbols_per_word"),
            # One more than found, so that short texts aren't judged by a few words.
            F.when(m["n_words"] > 0, (m["n_stop_words"] + 1) / m["n_words"]).otherwise(0.0).alias("stop_word_ratio"),
            ratio("n_dup_lines", "n_lines").alias("dup_line_ratio"))

    return let(let(words(text), lambda w: let(lines, lambda x: counts(w, x))), with_ratios)


def broken(rules: Sequence[Rule], m: Column) -> Column:
    """The names of the rules that the measures ``m`` break, in the order of the table."""
    found = []
    for rule in rules:
        wrong = F.lit(False)
        if rule.least is not None:
            wrong = wrong | (m[rule.measure] < rule.least)
        if rule.most is not None:
            wrong = wrong | (m[rule.measure] > rule.most)
        found.append(F.when(wrong, F.lit(rule.name)))
    return F.array_compact(F.array(*found)) if found else F.array().cast("array<string>")


def verdict(text: Column, base: Sequence[Rule] = BASE_RULES, rules: Sequence[Rule] = PROSE_RULES) -> Column:
    """A struct of ``measures``, the names of ``base_broken`` and ``broken`` rules, and ``kept``."""
    return let(
        let(measures(text), lambda m: F.struct(
            m.alias("measures"), broken(base, m).alias("base_broken"), broken(rules, m).alias("broken"))),
        lambda v: F.struct(v["measures"].alias("measures"), v["base_broken"].alias("base_broken"),
                           v["broken"].alias("broken"),
                           ((F.size(v["base_broken"]) == 0) & (F.size(v["broken"]) == 0)).alias("kept")))


def keep_good(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass all rules, columns unchanged."""
    return docs.where(verdict(F.col(text_col))["kept"])
