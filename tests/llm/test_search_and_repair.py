"""Lexical search, piece encoding and conversation repair against plain Python over small made-up tables."""

import hashlib
import heapq
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from datecull.llm import lexical, pieces, repair


def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pieces_equal_the_library(spark):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=model_file())
    draw = random.Random(11)
    parts = ["a", " the", "  ", " ", "\n", "\t", "▁", "é", "é", "漢字", "😀", "　", "<s>", "</s>", "<0x41>", ".", "1", "\x00", "�"]
    texts = [None, "", " ", "▁", "word " * 3000, "x" * 5000] + [
        "".join(draw.choices(parts, k=draw.randint(1, 9))) for _ in range(3000)]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(1, "")], "doc_id long, text string").withColumn("ids", F.lit("clash"))
    found = docs.select("doc_id", pieces.encode(F.col("text"), model_file()).alias("packed")).select(
        "*", pieces.decode(F.col("packed"), model_file()).alias("back")).collect()
    assert len(found) == len(texts) + 1
    for row in found:
        ids = library.encode(texts[row.doc_id] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(row.packed, "<u4").tolist() == ids
        assert row.back == library.decode(ids)
    assert docs.limit(0).select(pieces.encode(F.col("text"), model_file())).count() == 0


def test_any_ids_are_decoded():
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=model_file())
    codec, draw = pieces.PieceCodec(model_file()), random.Random(12)
    for _ in range(2000):
        ids = [draw.choice([0, 1, 2, 3, 66, 228, 259, 28705, draw.randrange(32_000)]) for _ in range(draw.randint(0, 6))]
        assert codec.decode(np.array(ids, "<u4").tobytes()) == library.decode(ids)
    assert codec.decode(None) == ""


def test_the_word_table_is_bounded(monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED_WORDS", 3)
    codec = pieces.PieceCodec(model_file())
    text = "one two three four five one two " + "x" * 100
    assert codec.decode(codec.encode(text)) == text and len(codec.table) <= 3


def brute_search(docs, items, k):
    """All scores, straight from the formula."""
    def terms(text):
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)

    counts = {i: Counter(terms(t)) for i, t in docs if terms(t)}
    n, total = len(counts), sum(c.total() for c in counts.values())
    df = Counter(t for c in counts.values() for t in c)
    found = set()
    for item, text in items:
        scores = []
        for i, c in counts.items():
            m = 50 + 50 * c.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m))
                        for t in set(terms(text)) if t in c)
            scores.append((-score, i))
        found |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(x for x in scores if x[0] < 0)[:k], 1)}
    return found


def test_ranked_search(spark, monkeypatch):
    draw = random.Random(13)
    words = [f"w{i}" for i in range(60)] + ["É", "é", "A1", "漢"]
    common = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, " ".join(draw.choices(words, common, k=draw.randint(1, 60)))) for i in range(500)]
    docs += [(600 + i, docs[5][1]) for i in range(40)]  # ties
    docs += [(700, None), (701, ""), (702, " .,\n"), (703, "w1 " * 20_000)]
    items = [(i, ", ".join(draw.choices(words, k=draw.randint(1, 12))).upper()) for i in range(30)]
    items += [(40, None), (41, "unknown"), (42, "w0"), (43, "w0 w0 w0")]
    want = brute_search(docs, items, 7)
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("clash")).withColumn("term", F.lit(1))
    queries = spark.createDataFrame(items, "item_id long, text string").withColumn("doc_id", F.lit(1))
    for postings, block, read, sent in ((2_000_000, 8192, 256, 200_000), (500, 7, 2, 0)):
        monkeypatch.setattr(lexical, "SHARD_POSTINGS", postings)
        monkeypatch.setattr(lexical, "QUERY_BLOCK", block)
        monkeypatch.setattr(lexical, "FIRST_READ", read)
        monkeypatch.setattr(lexical, "MOST_SENT_TERMS", sent)
        found = lexical.ranked_search(frame, queries, 7).collect()
        assert {tuple(r) for r in found} == want and len(found) == len(want)
    assert lexical.ranked_search(frame.limit(0), queries).count() == 0
    assert lexical.ranked_search(frame, queries.limit(0)).count() == 0


def test_reading_stops_early_and_stays_exact(monkeypatch):
    draw = np.random.default_rng(14)
    monkeypatch.setattr(lexical, "FIRST_READ", 4)
    for _ in range(200):
        n, lists, total = 60, [], np.zeros(60, "int64")
        for _ in range(draw.integers(1, 6)):
            docs = draw.permutation(n)[:draw.integers(1, n)]
            adds = np.sort(draw.integers(0, 9, len(docs)))[::-1]
            total[docs] += adds
            lists.append((docs, adds))
        want = [i for i in sorted(range(n), key=lambda i: (-total[i], i)) if total[i]][:5]
        best, scores = lexical.nra(lists, n, 5)
        assert best.tolist() == want and scores.tolist() == total[want].tolist()


def brute_repair(turns):
    """The least cost and edits of a conversation, by trying edits in order of cost and then ASCII."""
    after = {"": "su", "s": "u", "u": "a", "a": "u"}
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, edits, i, last, lines = heapq.heappop(heap)
        if i == len(turns) and last in ("", "a"):
            return cost, edits, "\n".join(lines)
        if (i, last) in done:
            continue
        done.add((i, last))
        for new, role in (("u", "user"), ("a", "assistant")):
            if new in after[last]:
                heapq.heappush(heap, (cost + 2, edits + "I", i, new, (*lines, f"{role}:")))
        if i < len(turns):
            role, text, fault = turns[i]
            heapq.heappush(heap, (cost + 3, edits + "D", i + 1, last, lines))
            if fault not in ("blank", "duplicate"):
                more = fault == "truncated"
                if role[:1] and role[:1] in after[last]:
                    heapq.heappush(heap, (cost + more, edits + "K", i + 1, role[:1], (*lines, f"{role}:{text}")))
                for new, given in (("u", "user"), ("a", "assistant")):
                    if new in after[last]:
                        heapq.heappush(heap, (cost + 2 + more, edits + "R", i + 1, new, (*lines, f"{given}:{text}")))


def brute_report(rows):
    """The whole report of one conversation's rows ``turn, role, text``."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, turns = set(), []
    for _, role, text in rows:
        content = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not content else "duplicate" if (role, text) in seen else "truncated" if content[-1] not in ".!?" else ""
        seen.add((role, text))
        turns.append((role, text, fault))
    numbers = {t for t, _, _ in rows if t is not None}
    cost, audit, text = brute_repair(turns)
    pairs = [a[0][:1] + b[0][:1] for a, b in zip(turns, turns[1:])]
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *[
        sum(f == name for _, _, f in turns) for name in ("blank", "duplicate", "truncated")],
        sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, hashlib.sha256(text.encode()).hexdigest())


@pytest.mark.parametrize("partitions", [1, 40])
def test_conversation_repair(spark, monkeypatch, partitions):
    draw = random.Random(15)
    # Made-up turns, most of them damaged.
    texts = ["Hello.", "Why?", "Yes!", "cut off", " \n", "", None, "Odd.\x85", "End. \t\n", "línea."]
    rows = []
    for conv in range(120):
        for turn in range(draw.randint(1, 9) if conv else 300):
            text = draw.choice(texts) if draw.random() < 0.4 else f"Turn {turn}."
            role = ("user", "assistant")[turn % 2] if draw.random() < 0.7 else draw.choice(["system", "user", "assistant", "tool", "", None])
            rows += [(conv, None if draw.random() < 0.05 else turn, role, text)] * draw.choice([1, 1, 1, 1, 2])
    by_conv = defaultdict(list)
    for conv, *row in rows:
        by_conv[conv].append(row)
    want = {conv: brute_report(own) for conv, own in by_conv.items()}
    want[500] = (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    monkeypatch.setattr(repair, "FAN_IN", 3)
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("span", F.lit("clash"))
    everyone = spark.createDataFrame([(c,) for c in want] + [(None,)], "conv_id long")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = repair.repair_report(frame, everyone).collect()
        assert {r[0]: tuple(r[1:]) for r in found} == want and len(found) == len(want)
        kept = repair.repair_turns(frame).orderBy("span", "step").collect()
        for conv in (0, 5, 77):
            lines = "\n".join(f"{r.role}:{r.text}" for r in kept if r.conv_id == conv)
            assert hashlib.sha256(lines.encode()).hexdigest() == want[conv][-1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert repair.repair_report(frame.limit(0), everyone.limit(0)).count() == 0
    assert repair.repair_turns(frame.limit(0)).count() == 0
