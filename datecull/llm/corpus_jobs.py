"""The corpus operators applied to a folder of tables: ``documents``, ``benchmark``, ``embeddings`` and
``conversations``.

Each job takes the session and the folder and returns one row for each document, piece,
hit or turn.  Tokenizer files are looked up in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from datecull.llm import chat, lexical, licenses, mixing, packing, pieces, pii, quality, simhash, tokens, topk
from datecull.llm.text import let

PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = PIECE_TOKENIZER = "piece_bpe_32k.model"
MOST_TOKENS = 4096


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """The path of a tokenizer file, which must be the same on every executor."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts of every document and whether the quality rules keep it."""
    scored = _table(spark, folder, "documents").select("doc_id", quality.verdict(F.col("text")).alias("v"))
    return scored.select(
        "doc_id", *[f"v.measures.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        (F.size("v.base_broken") > 0).alias("base_failed"), "v.kept", F.array_join(
            F.concat("v.base_broken", "v.broken"), ",").alias("broken_rules"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 1,024 tokens, with a CRC-32 of its token ids."""
    docs = _table(spark, folder, "documents")
    pieces = packing.token_pieces(docs, tokenizer_file(PACKING_TOKENIZER))
    # Only the checksums travel on to the packing, not the ids.
    return packing.pack(
        pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), packing.group_count(docs))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of the personal data in every document."""
    base = [kind.name for kind in pii.KINDS]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(spans: Column, kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def report(spans: Column) -> Column:
        return F.struct(
            *[count(spans, kind) for kind in base],
            F.sha2(listed(F.filter(spans, lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
            listed(spans).alias("spans"), F.array_max(F.transform(spans, lambda s: s["score"])).alias("top_score"))

    return _table(spark, folder, "documents").select(
        "doc_id", let(pii.find_spans(F.col("text")), report).alias("r")).select("doc_id", "r.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources takes, against its source's target."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(docs).select(
        "doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.copies") * F.col("mix.size")).alias("taken"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices of every document, their labels and whether they permit use."""
    return licenses.scan_licenses(_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash of every document and the group of near-duplicates it belongs to."""
    return simhash.group_near_duplicates(_table(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors of each hundredth vector, by exact search over all."""
    return topk.top_k(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document and whether it exceeds 4,096 tokens."""
    docs = _table(spark, folder, "documents")
    count = tokens.token_count(F.col("text"), tokenizer_file(COUNTING_TOKENIZER))
    return docs.select(
        "doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"), count.alias("n_tokens")
    ).withColumn("over_limit", F.col("n_tokens") > MOST_TOKENS)


def training_chats(spark: SparkSession, folder: str) -> DataFrame:
    """The rendered turns of all conversations that are no beginning of a longer one."""
    return chat.render_maximal(_table(spark, folder, "conversations"))


def encoded_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document with begin and end, and digests of the ids and of the text decoded from them."""
    model = tokenizer_file(PIECE_TOKENIZER)
    encoded = _table(spark, folder, "documents").select("doc_id", pieces.encode(F.col("text"), model).alias("ids"))
    return encoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(pieces.decode(F.col("ids"), model), 256).alias("decoded_sha256"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty documents that match each benchmark item best by their words."""
    return lexical.ranked_search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
