"""Repair of damaged conversations by weighted interval parsing.

A sound conversation has an optional system turn, then user and assistant turns in turn:
``(s?(ua)+)?``.  The repair grammar derives the turns that are there together with the edits that
make them sound.  It is in Chomsky normal form: a nonterminal ``(p, q)`` stands for turns that
lead from state ``p`` of that pattern to state ``q``.  ``(p, q) -> (p, r) (r, q)`` joins two
neighbouring spans, and the other rules keep, change, delete or insert a turn.  Each span has a cell
with the least cost of every nonterminal and, among equal costs, the edits that come first in ASCII
order.  Insertions are closed off in the cells of single turns.  As the pattern is regular, every
split of a span gives the same cell, so one split is enough and spans are joined pairwise,
shortest first.

All turns are sorted by conversation and turn over the whole cluster, and a long conversation is
cut where a task ends.  Its pieces are spans like any others: each is parsed by itself, and only
the cells are joined, a few at a time.

Defined results for odd input: null roles and texts count as empty.  Rows without a turn number
come first, and rows with the same one are ordered by role and text.  Repeated rows are turns of their own,
which makes them duplicates.  Rows without a conversation id are left out.  Texts may be of any
length.  An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache, reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from datecull.llm.components import _stored

BLANKS = " \t\n\x0b\x0c\r"
#: State after reading a role's initial in a state; 0 is the start, 1 follows a system turn, 2 a user's, 3 an assistant's.
NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
STATES, SOUND_ENDS = range(4), (0, 3)
#: Roles that a turn can be given, by initial.
ROLES = {"u": "user", "a": "assistant"}
RECAST, DELETE, INSERT, LEFT_TRUNCATED = 2, 3, 2, 1
#: Spans of a conversation that are joined at once.
FAN_IN = 16

#: The least cost and its edits for each pair of states that a span can lead from and to.
Cell = dict[tuple[int, int], tuple[int, str]]


def _least(options: list[tuple[tuple[int, int], tuple[int, str]]]) -> Cell:
    cell: Cell = {}
    for pair, value in options:
        if pair not in cell or value < cell[pair]:
            cell[pair] = value
    return cell


def join_cells(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans."""
    return _least([((p, q), (cost + more, edits + rest))
                   for (p, r), (cost, edits) in left.items() for (s, q), (more, rest) in right.items() if r == s])


@lru_cache(maxsize=64)
def turn_cell(initial: str, fault: str) -> Cell:
    """The cell of one turn with any insertions around it; without an initial, that of insertions alone."""
    inserted = [((p, p), (0, "")) for p in STATES]
    for _ in STATES:
        inserted += [((p, NEXT[q, new]), (cost + INSERT, edits + "I"))
                     for (p, q), (cost, edits) in _least(inserted).items() for new in ROLES if (q, new) in NEXT]
    around = _least(inserted)
    if not initial:
        return around
    options = [((p, p), (DELETE, "D")) for p in STATES]
    if fault not in ("b", "d"):
        more = LEFT_TRUNCATED if fault == "t" else 0
        options += [((p, q), (more, "K")) for (p, read), q in NEXT.items() if read == initial]
        options += [((p, q), (more + RECAST, "R")) for (p, new), q in NEXT.items() if new in ROLES]
    return join_cells(join_cells(around, _least(options)), around)


def span_cell(kinds: str) -> Cell:
    """The cell of turns, each given as its role's initial and a letter for its fault."""
    return _short_span(kinds) if len(kinds) <= 64 else _parse(kinds)


def _parse(kinds: str) -> Cell:
    cells = [turn_cell(*kinds[i:i + 2]) for i in range(0, len(kinds), 2)] or [turn_cell("", "")]
    while len(cells) > 1:
        cells = [reduce(join_cells, cells[i:i + 2]) for i in range(0, len(cells), 2)]
    return cells[0]


_short_span = lru_cache(maxsize=50_000)(_parse)


def replay(kinds: str, edits: str, state: int) -> list[tuple[str, str | None, int]]:
    """Each edit with the role it gives (None: as it was) and the number of its turn (-1: inserted)."""
    steps, turn = [], -1
    for edit in edits:
        turn += edit != "I"
        new = kinds[2 * turn] if edit == "K" else None if edit == "D" else next(r for r in ROLES if (state, r) in NEXT)
        state = NEXT[state, new] if new else state
        steps.append((edit, ROLES[new] if edit in "RI" else None, -1 if edit == "I" else turn))
    return steps


def _is_illegal(before: str, after: str) -> bool:
    return before + after not in ("su", "ua", "au")


TEXTS = T.ArrayType(T.StringType())
SUMMARY = T.StructType().add("first", "string").add("last", "string").add("illegal", "long").add(
    "pair", T.ArrayType(T.IntegerType())).add("cost", T.ArrayType(T.LongType())).add("edits", TEXTS).add("path", TEXTS)
STEP = T.StructType().add("edit", "string").add("role", "string").add("turn", "integer")


def _summary(first: str, last: str, illegal: int, cells: dict[int, tuple[int, str, str]]) -> tuple:
    return (first, last, illegal, list(cells), *map(list, zip(*cells.values())))


@F.pandas_udf(SUMMARY)
def _summary_of_span(span: pd.Series, kinds: pd.Series) -> pd.DataFrame:
    """A span's cell, with the states at its ends as the path that leads through it."""
    rows = []
    for number, own in zip(span, kinds):
        initials = own[::2]
        rows.append(_summary(
            own[0], own[-2], sum(map(_is_illegal, initials, initials[1:])),
            {4 * p + q: (cost, edits, f"{number}:{p}:{q}") for (p, q), (cost, edits) in span_cell(own).items()}))
    return pd.DataFrame(rows, columns=SUMMARY.names)


@F.pandas_udf(SUMMARY)
def _summary_of_spans(spans: pd.Series) -> pd.DataFrame:
    """One summary for neighbouring spans, given in order."""
    def join(a: tuple, b: tuple) -> tuple:
        cells: dict[int, tuple[int, str, str]] = {}
        for left, cost, edits, path in zip(*a[3:]):
            for right, more, rest, onward in zip(*b[3:]):
                if left % 4 == right // 4:
                    pair, value = left // 4 * 4 + right % 4, (cost + more, edits + rest, f"{path},{onward}")
                    if pair not in cells or value < cells[pair]:
                        cells[pair] = value
        return _summary(a[0], b[1], a[2] + b[2] + _is_illegal(a[1], b[0]), cells)

    return pd.DataFrame(
        [reduce(join, [tuple(s["summary"][f] for f in SUMMARY.names) for s in own]) for own in spans], columns=SUMMARY.names)


@F.pandas_udf(T.ArrayType(STEP))
def _steps(kinds: pd.Series, enter: pd.Series, leave: pd.Series) -> pd.Series:
    return pd.Series([
        [dict(zip(STEP.names, step)) for step in replay(own, span_cell(own)[p, q][1], p)]
        for own, p, q in zip(kinds, enter, leave)])


def find_faults(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, at, span, fault``: all turns in order of ``at``, with their first fault.

    ``fault`` is ``b`` for a text without content, ``d`` for a role and text seen earlier in
    the conversation, ``t`` for a text that doesn't end a sentence, else ``-``.  ``span``
    numbers the tasks that sorted the turns.
    """
    empty = F.lit("")
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    whole = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    placed = _stored(whole.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "at", F.monotonically_increasing_id()).withColumn("span", F.shiftright("at", 33)))
    first = placed.groupBy("conv_id", "role", "text").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("new"))
    content = F.rtrim(F.col("text"), F.lit(BLANKS))
    fault = F.when(content == "", "b").when(F.col("new").isNull(), "d").when(
        ~F.right(content, F.lit(1)).isin(".", "!", "?"), "t").otherwise("-")
    return placed.join(first, "at", "left").select(*placed.columns, fault.alias("fault"))


def _initial(role: Column) -> Column:
    initial = F.left(role, F.lit(1))
    return F.when(initial.isin("s", "u", "a"), initial).otherwise("-")


def parse(faults: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The cheapest repair of each conversation, and its edits.

    The first table has ``conv_id, illegal, cost, audit``: the number of neighbouring
    roles that can't follow each other, the cost and the edits' initials (Keep, Rerole,
    Delete, Insert).  The second has ``conv_id, span, step, edit, role, at``: the edits in
    order, with the role given and the turn edited, if any.
    """
    turn = F.struct("at", F.concat(_initial(F.col("role")), "fault").alias("kind"))
    spans = _stored(faults.groupBy("conv_id", "span").agg(F.min("at").alias("start"), F.array_join(
        F.transform(F.array_sort(F.collect_list(turn)), lambda t: t["kind"]), "").alias("kinds")))
    level = spans.select("conv_id", "span", _summary_of_span("span", "kinds").alias("summary"))
    most = (spans.agg(F.max("span")).first()[0] or 0) + 1
    while most > 1:
        most = -(-most // FAN_IN)
        level = level.groupBy("conv_id", F.floor(F.col("span") / FAN_IN).alias("span")).agg(
            F.array_sort(F.collect_list(F.struct("span", "summary"))).alias("own")).select(
            "conv_id", "span", _summary_of_spans("own").alias("summary"))
    cells = F.arrays_zip("summary.cost", "summary.edits", "summary.path", "summary.pair")
    sound = F.array_min(F.filter(cells, lambda c: c["pair"].isin(*SOUND_ENDS)))
    best = _stored(level.select("conv_id", "summary.illegal", sound.alias("best")).select(
        "conv_id", "illegal", "best.cost", F.col("best.edits").alias("audit"), "best.path"))
    ends = F.split("end", ":")
    path = best.select("conv_id", F.explode(F.split("path", ",")).alias("end")).select(
        "conv_id", ends[0].cast("long").alias("span"), ends[1].cast("int").alias("enter"), ends[2].cast("int").alias("leave"))
    edits = spans.join(path, ["conv_id", "span"]).select(
        "conv_id", "span", "start", F.posexplode(_steps("kinds", "enter", "leave")).alias("step", "e")).select(
        "conv_id", "span", "step", "e.edit", "e.role", F.when(F.col("e.turn") >= 0, F.col("start") + F.col("e.turn")).alias("at"))
    return best.drop("path"), edits


def _repaired(faults: DataFrame, edits: DataFrame) -> DataFrame:
    was = faults.select("at", "turn", F.col("role").alias("old"), "text")
    return edits.where("edit <> 'D'").join(was, "at", "left").select(
        "conv_id", "span", "step", "turn", F.coalesce("role", "old").alias("role"), F.coalesce("text", F.lit("")).alias("text"), "edit")


def repair_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, span, step, turn, role, text, edit``: sound conversations, in order of ``span`` and ``step``.

    ``turns`` has ``conv_id, turn, role, text``.  Inserted turns have no number and no text.
    """
    faults = _stored(find_faults(turns))
    return _repaired(faults, parse(faults)[1])


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The SHA-256 of each conversation's lines, read in order; one line is held at a time."""
    conv, digest = None, None
    for batch in batches:
        done = []
        for own, line in zip(batch["conv_id"], batch["line"]):
            if digest is None or own != conv:
                if digest is not None:
                    done.append((conv, digest.hexdigest()))
                conv, digest = own, hashlib.sha256(line.encode())
            else:
                digest.update(b"\n" + line.encode())
        yield pd.DataFrame(done, columns=["conv_id", "repaired_sha256"]).astype({"conv_id": batch["conv_id"].dtype})
    if digest is not None:
        yield pd.DataFrame({"conv_id": [conv], "repaired_sha256": [digest.hexdigest()]})


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each ``conv_id`` of ``conversations``: its faults, the cheapest repair and a digest of the result.

    The digest is the SHA-256 of the repaired turns as lines ``role:text``.
    """
    faults = _stored(find_faults(turns))
    counts = faults.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == name[0]).alias(name) for name in ("blank", "duplicate", "truncated")])
    best, edits = parse(faults)
    lines = _repaired(faults, edits).select("conv_id", "span", "step", F.concat_ws(":", "role", "text").alias("line"))
    digests = lines.repartition("conv_id").sortWithinPartitions("conv_id", "span", "step").select("conv_id", "line").mapInPandas(
        _digests, lines.select("conv_id").schema.add("repaired_sha256", "string"))
    found = conversations.select("conv_id").where("conv_id is not null").distinct().join(
        counts, "conv_id", "left").join(best, "conv_id", "left").join(digests, "conv_id", "left")
    return found.select(
        "conv_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in (
            "gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("repaired_sha256"))
