"""Personal data: patterns propose spans, checksums confirm them, context words adjust their score.

Everything is a Spark expression over the text, so documents are scanned where
they are read.  A span is a struct of ``kind``, ``start``, ``end`` (code points,
``end`` exclusive) and ``score``.  Kinds with a firm pattern or a checksum are
kept whatever stands around them.  National ids have neither, so they need a word
nearby that names them.

Defined results for odd input: a null text is treated as empty by
:func:`find_spans` (no spans) and stays null in :func:`redact`.  Patterns never
backtrack over runs of text, so very long texts take time in proportion.  Repeated rows
get the same result, and an empty table gives an empty one.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from datecull.llm.text import let

SPAN = "struct<kind:string,start:bigint,end:bigint,score:double>"
CONTEXT_CHARS = 40
KEEP_SCORE = 0.5


class Kind(NamedTuple):
    """One kind of personal data.

    ``hint`` is a cheap pattern that every text with a match contains.  ``valid``
    confirms a matched text.  ``score`` holds without context, ``context`` are the
    nearby words that raise it.
    """

    name: str
    pattern: str
    hint: str
    valid: Callable[[Column], Column]
    score: float
    context: str


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]+", "")


def _valid_ip(text: Column) -> Column:
    return text.rlike(r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$")


def _valid_card(text: Column) -> Column:
    return let(_digits(text), lambda d: F.length(d).between(16, 19) & F.call_function("luhn_check", d))


def _valid_phone(text: Column) -> Column:
    return F.length(_digits(text)).between(8, 15)


def _valid_iban(text: Column) -> Column:
    """Country and check digits go last, letters count as 10 to 35, and the number is 1 modulo 97."""
    compact = F.regexp_replace(text, " ", "")
    moved = F.concat(F.substring(compact, 5, 40), F.substring(compact, 1, 4))
    value = F.aggregate(F.split(moved, ""), F.lit(0), lambda a, c: F.when(
        c.between("0", "9"), (a * 10 + F.ascii(c) - 48) % 97).when(
        c.between("A", "Z"), (a * 100 + F.ascii(c) - 55) % 97).otherwise(a))
    return F.length(compact).between(15, 34) & (value == 1)


#: Length of the bank account numbers of each country that has fixed one.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def _iban_pattern() -> str:
    """Numbers of the length that their country fixed, so that words after them stay out; of any length for other codes."""
    fixed = []
    for length, countries in IBAN_LENGTHS.items():
        fours, rest = divmod(length - 4, 4)
        last = f" ?[A-Z0-9]{{{rest}}}" if rest else ""
        fixed.append(f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{fours}}}{last}")
    known = f"(?:{'|'.join(IBAN_LENGTHS.values()).replace(' ', '|')})[0-9]{{2}}"
    other = rf"(?!{known})[A-Z]{{2}}[0-9]{{2}}(?: ?(?!\b{known})[A-Z0-9]{{4}}){{2,7}}(?: ?[A-Z0-9]{{1,3}})?"
    return f"(?<![A-Za-z0-9])(?:{'|'.join([*fixed, other])})(?![A-Za-z0-9])"


#: Patterns that start inside a run of their own characters start at its beginning or
#: where the last match ended (``\G``), and their runs are possessive.
KINDS = (
    Kind("email",
         r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         "@", lambda m: F.lit(True), 0.9, "mail|contact|kontakt|correo|courriel"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]", _valid_ip, 0.6, "ip|address|host|server"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", r"(?:[0-9][\x20-]?){16}", _valid_card, 0.8,
         "card|visa|credit|karte|carte|tarjeta"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", _valid_phone, 0.7, "phone|tel|call|mobile|fax"),
)
EXTRA_KINDS = (
    Kind("iban", _iban_pattern(), r"[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}", _valid_iban, 0.9,
         "iban|account|konto|compte|cuenta"),
    Kind("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "[0-9]{3}-[0-9]{2}-[0-9]{4}",
         lambda m: ~m.rlike("^(000|666|9)|-00-|-0000$"), 0.3, "ssn|social security"),
)


def _spans_of(text: Column, kind: Kind) -> Column:
    """Spans of one kind: matches and the gaps between them give the positions."""
    pieces = F.zip_with(
        F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), F.split(text, kind.pattern, -1),
        lambda m, gap: F.struct(m.alias("m"), F.length(gap).cast("long").alias("gap"), F.length(m).alias("n")))

    def score(start: Column, end: Column) -> Column:
        before = F.greatest(start - CONTEXT_CHARS, F.lit(0))
        around = F.lower(F.substring(text, (before + 1).cast("int"), (end + CONTEXT_CHARS - before).cast("int")))
        return F.when(around.rlike(rf"\b(?:{kind.context})"), min(1.0, kind.score + 0.3)).otherwise(kind.score)

    def step(a: Column, p: Column) -> Column:
        start = a["at"] + p["gap"]
        end = start + p["n"]
        span = F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), end.alias("end"),
                        score(start, end).cast("double").alias("score"))
        return F.struct(F.coalesce(end, a["at"]).alias("at"), F.when(
            p["m"].isNotNull() & kind.valid(p["m"]), F.concat(a["spans"], F.array(span))
        ).otherwise(a["spans"]).alias("spans"))

    none = F.array().cast(f"array<{SPAN}>")
    found = F.aggregate(pieces, F.struct(F.lit(0).cast("long").alias("at"), none.alias("spans")), step,
                        lambda a: F.filter(a["spans"], lambda s: s["score"] >= KEEP_SCORE))
    return F.when(text.rlike(kind.hint), found).otherwise(none)


def find_spans(text: Column, kinds: tuple[Kind, ...] = KINDS + EXTRA_KINDS) -> Column:
    """All spans of a text, by kind as listed, then by start."""
    return let(F.coalesce(text, F.lit("")), lambda t: F.concat(*[_spans_of(t, kind) for kind in kinds]))


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; overlapping spans are covered whole."""
    def step(a: Column, s: Column) -> Column:
        return F.when(s["start"] >= a["at"], F.struct(
            s["end"].alias("at"),
            F.concat(a["out"], F.array(
                F.substring(text, (a["at"] + 1).cast("int"), (s["start"] - a["at"]).cast("int")),
                F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")))).alias("out"))
        ).otherwise(F.struct(F.greatest(a["at"], s["end"]).alias("at"), a["out"].alias("out")))

    ordered = F.sort_array(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.when(F.size(spans) <= 0, text).otherwise(F.aggregate(
        ordered, F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("out")), step,
        lambda a: F.concat(F.array_join(a["out"], ""), F.substring(text, (a["at"] + 1).cast("int"), F.length(text)))))


def redact_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the personal data in its text column masked; other columns unchanged."""
    text = F.col(text_col)
    return docs.withColumn(text_col, let(text, lambda t: let(find_spans(t), lambda s: redact(t, s))))
