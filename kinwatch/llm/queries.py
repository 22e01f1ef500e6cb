"""Predefined corpus queries. Each takes a session and a data folder and processes a full table.

They return digests instead of texts and token ids, so that two runs are cheap to compare.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinwatch.llm import bpe, quality
from kinwatch.llm.corpus import (
    BENCHMARK,
    DOCUMENTS,
    EMBEDDINGS,
    LABELS,
    PAGES,
    ensure_min_partitions,
    text_bytes,
)
from kinwatch.llm.decontamination import flag_contamination
from kinwatch.llm.jaccard_join import jaccard_classes
from kinwatch.llm.repeats import remove_duplicate_substrings
from kinwatch.llm.secret_scan import BASE_RULES, FORMAT_RULES, BlobScanCache
from kinwatch.llm.sharding import SlotMapStore, place, with_slot_keys
from kinwatch.llm.token_counts import count_tokens
from kinwatch.llm.top_k import quantize_embeddings, top_k
from kinwatch.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from kinwatch.llm.vocabulary import Vocabulary
from kinwatch.sources.scratch import create_scratch_folder

MIN_QUALITY = 0.7
N_SHARDS = 24
RECORD_HEADER_BYTES = 8
CONTEXT_TOKENS = 512

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as kind:start:end, with counts and a digest of the base kinds.

    Base rule spans cover the whole match, so an assignment's span starts at the variable name.
    """
    rules = [*(replace(rule, whole_match=True) for rule in BASE_RULES), *FORMAT_RULES]
    scan_cache = BlobScanCache(spark, create_scratch_folder(spark, "ledger"))
    findings = scan_cache.scan(DOCUMENTS.read(spark, data_dir), rules=rules)

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        fields = ("kind", "start", "end")
        spans = F.transform(
            secrets, lambda secret: F.concat_ws(":", *map(secret.getField, fields))
        )
        return F.array_join(spans, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return findings.select(
        "doc_id",
        *(
            F.size(filter_secrets(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_secrets(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    return jaccard_classes(_read_documents(spark, data_dir), n_words=3, threshold=0.9)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the 25% holdout set."""
    docs = _read_documents(spark, data_dir)
    scores = quality.train(docs, training_labels(spark, data_dir)).score(docs)
    predicted = (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return scores.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards balanced by bytes; ``slot`` is the position in the shard."""
    records = DOCUMENTS.read(spark, data_dir).select(
        "doc_id",
        (F.length(text_bytes()).cast("bigint") + RECORD_HEADER_BYTES).alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
    )
    store = SlotMapStore(spark, create_scratch_folder(spark, "slot-map"))
    keyed = with_slot_keys(records, "doc_id")
    slot_map = store.rebalance(keyed, "slot_key", "size", N_SHARDS)
    return place(keyed, "slot_key", slot_map).select(
        *records.columns,
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        F.lit(slot_map.version).alias("map_version"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing previously seen substrings of 100 bytes or more."""
    zero = F.lit(0).cast("bigint")
    n_removed = F.aggregate(
        "spans", zero, lambda acc, span: acc + span["end"] - span["start"]
    )
    return remove_duplicate_substrings(
        _read_documents(spark, data_dir), min_bytes=100
    ).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its longest matching rule, falling back to its URL's words."""
    return classify_urls(PAGES.read(spark, data_dir), URL_RULES)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that share a word 13-gram with a benchmark item, allowing two substitutions."""
    return flag_contamination(
        DOCUMENTS.read(spark, data_dir), BENCHMARK.read(spark, data_dir)
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return bpe.round_trip(_read_documents(spark, data_dir), Vocabulary.load()).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbors of every 50th embedding by quantized inner product."""
    vectors = quantize_embeddings(EMBEDDINGS.read(spark, data_dir), scale=256)
    return top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed a 512-token context."""
    counts = count_tokens(_read_documents(spark, data_dir), Vocabulary.load())
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality labels of the documents that are not held out."""
    labels = LABELS.read(spark, data_dir).filter(~_is_held_out())
    return labels.select("doc_id", F.col("quality").alias("label"))


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(DOCUMENTS.read(spark, data_dir))
