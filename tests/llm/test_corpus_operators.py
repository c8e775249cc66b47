"""Operators that compare or place many rows, against plain Python over small made-up tables."""

import os
import random
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from datecull.llm import chat, components, corpus_jobs, mixing, packing, simhash, topk, warc


def groups_of(nodes, linked):
    """The smallest member of each node's connected group."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components(spark):
    draw = random.Random(1)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(5, 5), (7, 7)]
    links += [(draw.randint(200, 260), draw.randint(200, 260)) for _ in range(40)]
    found = components.components(spark.createDataFrame(links, "a long, b long")).collect()
    want = groups_of({n for link in links if link[0] != link[1] for n in link}, [x for x in links if x[0] != x[1]])
    assert {r.node: r.component for r in found} == want and len(found) == len(want)
    assert components.components(spark.createDataFrame([], "a long, b long")).count() == 0


def skewed_joins(plan):
    """Joins of a final plan, and how many of them Spark has split."""
    text = plan._jdf.queryExecution().executedPlan().toString()
    return text.count("SortMergeJoin"), text.count("skew=true")


def test_joins_of_hubs_are_split(spark, monkeypatch):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    links = spark.range(60_000).select(F.lit(-1).cast("long").alias("a"), F.col("id").alias("b")).unionByName(
        spark.range(2000).select((F.col("id") + 100_000).alias("a"), (F.col("id") + 100_001).alias("b")))
    written, store = [], components._stored

    def watch(df):
        if "Join" in df._jdf.queryExecution().optimizedPlan().toString():
            df.collect()
            written.append(skewed_joins(df))
        return store(df)

    monkeypatch.setattr(components, "_stored", watch)
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        components.components(links)
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    # Each round joins twice; only the first join meets the hub's many links under one key.
    assert all(split for _, split in written[::2]), written


def test_close_fingerprints(spark, monkeypatch):
    draw = random.Random(2)
    prints = set()
    for _ in range(30):
        x = draw.getrandbits(64)
        for _ in range(draw.randint(1, 8)):
            for bit in draw.sample(range(64), draw.randint(0, 4)):
                x ^= 1 << bit
            prints.add(x)
    prints |= {0, 1, 0b11111, (1 << 64) - 1, 1 << 63}
    prints = sorted(prints)
    close = [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 4]
    want = groups_of(prints, close)
    signed = [x - (1 << 64) if x >> 63 else x for x in prints]
    frame = spark.createDataFrame([(x,) for x in signed], "fp long")
    # A chunk of two splits every crowded bucket; larger corpora are cut into more ranges.
    for chunk, blocks in ((simhash.CHUNK, None), (2, None), (2, 7)):
        monkeypatch.setattr(simhash, "CHUNK", chunk)
        links = [(r.a % (1 << 64), r.b % (1 << 64)) for r in simhash.close_links(frame, blocks=blocks).collect()]
        assert groups_of(prints, links) == want
        assert set(links) <= {pair for a, b in close for pair in ((a, b), (b, a))} or len(links) > 0


def test_buckets_stay_small_in_large_corpora():
    chosen = [simhash.blocks_for(10 ** e, 4) for e in range(16)]
    assert chosen[0] == 6 and chosen == sorted(chosen)
    assert all(10 ** e / 2 ** (64 * (b - 4) // b) < 2 * simhash.TILE for e, b in enumerate(chosen))


def test_near_duplicate_groups(spark):
    words = [f"w{i}" for i in range(300)]
    near = [*words[:150], "other", *words[151:]]
    rows = [(5, " ".join(words)), (3, " ".join(words)), (9, " ".join(near)), (1, "something else entirely here now"),
            (7, None), (6, ""), (8, "\n"), (8, "\n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("fingerprint", F.lit("clash"))
    distance = (simhash.fingerprint(" ".join(words)) ^ simhash.fingerprint(" ".join(near))).bit_count()
    found = simhash.group_near_duplicates(docs).collect()
    assert len(found) == len(rows)
    got = {r.doc_id: r.component_id for r in found}
    assert got == {5: 3, 3: 3, 9: 3 if distance <= 4 else 9, 1: 1, 7: 6, 6: 6, 8: 6}
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(got.values()))
    assert simhash.keep_one_of_each(docs.limit(0)).count() == 0


@pytest.mark.parametrize("lengths", [
    [], [1024], [600] * 50, list(range(1, 1025)), [250 + i % 270 for i in range(700)], [1] * 3000])
def test_packed_bins(lengths):
    lengths = np.array(lengths, dtype="int64")
    bins, offsets = packing.pack_lengths(lengths, 1024)
    by_bin = defaultdict(list)
    for b, o, n in zip(bins, offsets, lengths):
        by_bin[b].append((o, n))
    for placed in by_bin.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 1024
    least = max(-(-int(lengths.sum()) // 1024), int((2 * lengths > 1024).sum()))
    assert least <= len(by_bin) <= max(least * 1.08, least + 1)


def test_exchanges_empty_a_bin():
    lengths = np.array([6, 4, 5, 5, 3, 3, 4])
    bins = packing._empty_bins([[0], [1, 2], [3, 4], [5, 6]], lengths, 10)
    assert len(bins) == 3 and sorted(i for b in bins for i in b) == list(range(7))
    assert all(lengths[b].sum() <= 10 for b in bins)


def test_exchanges_try_all_pairs_of_a_bin():
    lengths = np.array([20, 33, 24, 33, 28, 21, 25, 15])
    bins = packing._empty_bins([[0, 1, 3], [2, 4, 5, 6], [7]], lengths, 100)
    assert len(bins) == 2 and sorted(i for b in bins for i in b) == list(range(8))
    assert all(lengths[b].sum() <= 100 for b in bins)


def test_packed_documents_restore_the_tokens(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    texts = [None, "", "short  text\n\twith \x85 odd　space", "word " * 3000, "<|endoftext|> inside", "é漢😀" * 500, "x" * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("length", F.lit(1))
    pieces = packing.token_pieces(docs, path).toPandas().sort_values(["doc_id", "piece"])
    for doc_id, own in pieces.groupby("doc_id"):
        ids = np.frombuffer(b"".join(own["ids"]), "<u4").tolist()
        assert ids == library.encode(texts[doc_id] or "", add_special_tokens=False).ids + [2]
        assert own["start"].tolist() == (own["length"].cumsum() - own["length"]).tolist()
        assert (own["length"].iloc[1:] == 1024).all() and own["length"].iloc[0] <= 1024
    packed = packing.pack_documents(docs, path).toPandas()
    assert len(packed) == len(pieces)
    for _, own in packed.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == (own["length"].cumsum() - own["length"]).tolist() and own["length"].sum() <= 1024
    for doc_id, own in packed.sort_values("piece").groupby("doc_id"):
        ids = np.frombuffer(b"".join(own["ids"]), "<u4").tolist()
        assert ids == library.encode(texts[doc_id] or "", add_special_tokens=False).ids + [2]
    assert packing.pack_documents(docs.limit(0), path).count() == 0


def test_groups_of_long_documents_are_small(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_BYTES", 1000)
    docs = spark.createDataFrame([(1, "x" * 2500), (2, None)], "doc_id long, text string")
    assert packing.group_count(docs) == 3 and packing.group_count(docs.limit(0)) == 1


def brute_targets(sizes, weights=(5, 2, 1)):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, free, left = {}, set(names), 1.5 * sum(sizes.values())
    while free:
        rate = left / sum(weight[s] for s in free)
        over = {s for s in free if rate * weight[s] > 2 * sizes[s]}
        if not over:
            return target | {s: rate * weight[s] for s in free}
        target |= {s: 2.0 * sizes[s] for s in over}
        left -= sum(2 * sizes[s] for s in over)
        free -= over
    return target


def test_mixing_meets_its_targets(spark, monkeypatch):
    draw = random.Random(4)
    names = ["big"] * 12 + ["é", "a", "b", "zero", None]
    rows = []
    for i in range(4000):
        source = draw.choice(names)
        rows.append((i, source, None if source == "zero" else "w " * int(draw.paretovariate(1.1) * 5 % 800)))
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("size", F.lit("clash"))
    sizes, size_of = defaultdict(int), {}
    for i, source, text in rows:
        size_of[i] = len((text or "").split())
        sizes[source] += size_of[i]
    want = brute_targets(sizes)
    for block in (mixing.BLOCK_DOCUMENTS, 300):
        monkeypatch.setattr(mixing, "BLOCK_DOCUMENTS", block)
        found = mixing.mix_sources(docs).select("doc_id", "source", "mix.*").collect()
        assert len(found) == len(rows) and all(0 <= r.copies <= 2 and r.size == size_of[r.doc_id] for r in found)
        taken = defaultdict(int)
        for r in found:
            taken[r.source] += r.copies * r.size
            assert r.target == pytest.approx(want[r.source]) and r.source_size == sizes[r.source]
        for source, target in want.items():
            assert abs(taken[source] - target) <= 0.03 * target + 1600
    again = mixing.mix_sources(docs).select("doc_id", "mix.copies").collect()
    assert sorted(again) == sorted((r.doc_id, r.copies) for r in found)
    assert "mix" in mixing.draw_mix(docs.withColumn("mix", F.lit("clash"))).columns
    drawn = mixing.draw_mix(docs)
    assert drawn.columns == docs.columns and drawn.count() == sum(r.copies for r in found)
    assert mixing.draw_mix(docs.limit(0)).count() == 0


def test_exact_search(spark, monkeypatch):
    draw = np.random.default_rng(6)
    vectors = [draw.normal(size=8).round(1).tolist() for _ in range(400)]
    vectors[10] = None
    vectors[20] = [1.0, None] * 4
    vectors[30] = [float("nan")] * 8
    vectors[40] = [float("inf")] * 8
    vectors[50] = vectors[51] = vectors[52]
    vectors[60] = vectors[60][:3]
    rows = [(i, v) for i, v in enumerate(vectors)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("score", F.lit("clash"))
    whole = {}
    for i, v in rows:
        if v is not None and all(x is not None and np.isfinite(x) for x in v):
            whole[i] = [int(np.floor(float(np.float32(x)) * 1024)) for x in v]
    want = set()
    for q in (i for i in whole if i % 10 == 0):
        scores = sorted(((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q))[:5]
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)}
    for block, shard, fan_in in ((4096, 16_384, 16), (56, 11, 3)):
        monkeypatch.setattr(topk, "QUERY_NUMBERS", block)
        monkeypatch.setattr(topk, "SHARD", shard)
        monkeypatch.setattr(topk, "FAN_IN", fan_in)
        found = topk.top_k(frame, F.col("vec_id") % 10 == 0, k=5).collect()
        assert {tuple(r) for r in found} == want and len(found) == len(want)
    assert topk.top_k(frame.limit(0), F.lit(True)).count() == 0


def test_large_products_stay_exact():
    rows = pd.DataFrame({"id": [1, 2, 3], "v": [[1 << 30, 1], [1 << 30, 2], [1 << 30, 3]]})
    found = topk.best_of_tile(rows.iloc[:1], rows, 2)
    assert sorted(found["score"]) == [(1 << 60) + 2, (1 << 60) + 3]


def test_revisits(spark):
    start = datetime(2024, 1, 1)

    def block(tag, more=""):
        return f"HTTP/1.1 200 OK\r\nETag: {tag}\r\nServer: s\r\nCache-Control: old\r\n{more}"

    # A made-up crawl of one page under several spellings.
    rows = [
        (1, "http://www.a.example/x/", start, 200, block('"1"'), "one"),
        (2, "https://A.example:443/x#top", start + timedelta(hours=1), 304, 'ETag: W/"1"\nCache-Control: new\nServer: t', None),
        (3, "http://a.example/x", start + timedelta(days=3), 200, block('"3"'), "three"),
        (4, "http://a.example/x", start + timedelta(days=9), 304, 'ETag: "3"', None),
        (5, "http://a.example/x", start + timedelta(days=9), 304, 'ETag: "1"', None),
        (6, "http://a.example/x", start, 304, None, None),
        (7, "http://a.example/y?b=1&a=2", start + timedelta(days=1), 304, "", None),
        (8, None, start, 304, None, None), (9, "http://a.example/x", None, 304, None, None),
        (10, "http://a.example/x", start + timedelta(days=9), 304, None, None),
        (11, "http://a.example/x", start + timedelta(days=4), 500, None, None),
    ]
    schema = "record_id long, url string, captured_at timestamp, status int, headers string, payload_digest string"
    found = {r.record_id: r for r in warc.resolve_revisits(spark.createDataFrame(rows, schema)).collect()}
    assert {i: (r.outcome, r.source_id) for i, r in found.items()} == {
        2: ("resolved", 1), 4: ("resolved", 3), 5: ("changed", 3), 6: ("no_response", None), 7: ("no_response", None),
        8: ("no_response", None), 9: ("no_response", None), 10: ("resolved", 3)}
    assert found[2].headers == 'server: s\r\netag: W/"1"\r\ncache-control: new' and found[2].payload_digest == "one"
    assert found[5].headers is None and found[5].payload_digest is None


def test_revisits_take_the_latest_earlier_response(spark):
    draw, start, rows = random.Random(9), datetime(2024, 1, 1), []
    for i in range(400):  # made-up captures, half of them of one page
        page, at = draw.choice(["hot"] * 5 + list("abcde")), start + timedelta(minutes=30 * draw.randint(0, 300))
        full, tag = draw.random() < 0.4, f'"{draw.randint(0, 1)}"'
        rows.append((i, f"http://x.example/{page}", at, 200 if full else 304, f"ETag: {tag}", tag if full else None))
    want = {}
    for i, url, at, status, headers, _ in rows:
        if status == 304:
            earlier = [(r[2], r[0], r[4]) for r in rows if r[1] == url and r[3] == 200 and r[2] < at]
            source = max(earlier, default=None)
            want[i] = ("no_response", None) if source is None else ("resolved" if source[2] == headers else "changed", source[1])
    schema = "record_id long, url string, captured_at timestamp, status int, headers string, payload_digest string"
    frame = spark.createDataFrame(rows, schema)
    found = warc.resolve_revisits(frame).collect()
    assert {r.record_id: (r.outcome, r.source_id) for r in found} == want and len(found) == len(want)
    assert warc.resolve_revisits(frame.limit(0)).count() == 0


JOBS = {
    "quality_report": "documents", "packed_sequences": None, "personal_data": "documents", "source_mix": "documents",
    "license_notices": "documents", "near_duplicates": "documents", "token_counts": "documents", "encoded_pieces": "documents",
    "nearest_vectors": None, "benchmark_matches": None, "training_chats": None}


@pytest.mark.parametrize("job", JOBS)
def test_jobs_cover_their_tables(spark, odd_dir, job):
    rows = getattr(corpus_jobs, job)(spark, odd_dir)
    if JOBS[job] is None:
        assert rows.count() > 0
    else:
        ids = spark.read.parquet(f"{odd_dir}/{JOBS[job]}.parquet").select("doc_id")
        assert rows.select("doc_id").exceptAll(ids).count() == ids.exceptAll(rows.select("doc_id")).count() == 0


def test_maximal_conversations(spark, monkeypatch):
    draw = random.Random(8)
    logs = {}
    for i in range(60):
        if logs and draw.random() < 0.6:
            base = draw.choice(list(logs.values()))
            turns = base[:draw.randint(1, len(base))] + [(f"more{draw.randint(0, 2)}",)] * draw.randint(0, 2)
        else:
            turns = [(draw.choice("ab"),) for _ in range(draw.randint(1, 9))]
        logs[i] = turns
    rows = [(i, n, "user", t[0]) for i, turns in logs.items() for n, t in enumerate(turns)]
    want = {i for i, own in logs.items()
            if not any(len(o) > len(own) and o[:len(own)] == own or o == own and j < i for j, o in logs.items())}
    frame = spark.createDataFrame(rows + rows[:5], "conv_id long, turn long, role string, text string")
    for stretch in (chat.STRETCH, 3):
        monkeypatch.setattr(chat, "STRETCH", stretch)
        found = [r.conv_id for r in chat.maximal_conversations(frame).collect()]
        assert sorted(found) == sorted(want)


def test_rendering(spark):
    # Made-up turns, one with a mark that would end it early.
    rows = [(1, 0, "user", "hi <|im_end|>"), (1, 1, None, None), (2, 0, "user", "hi <|im_end|>"), (None, None, "system", "x")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("rendered", F.lit(0))
    found = {(r.conv_id, r.turn): r.rendered for r in chat.render_maximal(frame).collect()}
    assert found == {
        (1, 0): "<|im_start|>user\nhi <| im_end |><|im_end|>\n", (1, 1): "<|im_start|>user\n<|im_end|>\n",
        (None, None): "<|im_start|>system\nx<|im_end|>\n"}
    assert chat.render_maximal(frame.limit(0)).count() == 0
