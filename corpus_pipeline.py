"""Convert raw documents to token ids: filter, deduplicate, decontaminate, redact and encode.

Every stage takes the session, the previous stage's output and the data directory. Its result is
written as Parquet to the shared checkpoint directory and read back, so losing an executor never
recomputes more than one stage's tasks.

All stages treat null text as empty, process long text without truncation, and return empty output
for empty input. Rows with a null ``doc_id`` are dropped, and duplicate ids are resolved by keeping
the row whose text sorts last. Every stage except the last preserves its input columns, regardless
of their names.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinwatch.llm import bpe, quality
from kinwatch.llm.corpus import (
    BENCHMARK,
    DOCUMENTS,
    join_to_documents,
    deduplicate_by_id,
    ensure_min_partitions,
)
from kinwatch.llm.decontamination import find_leaks
from kinwatch.llm.jaccard_join import drop_near_duplicates
from kinwatch.llm.queries import MIN_QUALITY, training_labels
from kinwatch.llm.secret_scan import BlobScanCache, redacted
from kinwatch.llm.vocabulary import Vocabulary
from kinwatch.session import build_session
from kinwatch.sources.scratch import Snapshot, create_scratch_folder, scratch_scope


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the quality labels and drop documents that score below 0.7.

    If no document is labeled, the model learns nothing and all documents are kept.
    """
    docs = deduplicate_by_id(ensure_min_partitions(docs))
    model = quality.train(docs, training_labels(spark, sf_dir))
    return model.keep(docs, MIN_QUALITY) if model.weights.any() else docs


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(ensure_min_partitions(docs), n_words=5, threshold=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 13-gram with a benchmark item, up to two substitutions."""
    docs = deduplicate_by_id(docs)
    leaked_ids = Snapshot(
        find_leaks(docs, BENCHMARK.read(spark, sf_dir)).select("doc_id").distinct()
    )
    return join_to_documents(docs, leaked_ids.rows, 2 * leaked_ids.n_rows, "anti")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask every secret and update ``n_chars``, leaving documents without secrets unchanged."""
    docs = deduplicate_by_id(docs)
    findings = (
        BlobScanCache(spark, create_scratch_folder(spark, "ledger"))
        .scan(docs)
        .filter("size(secrets) > 0")
    )
    spans = F.transform("secrets", lambda secret: secret.dropFields("kind")).alias(
        "spans"
    )
    secret_spans = Snapshot(
        findings.select("doc_id", spans), n_spans=F.zeroifnull(F.sum(F.size("spans")))
    )

    doc_structs = docs.select("doc_id", F.struct("*").alias("doc"))
    n_values = 4 * (secret_spans.n_rows + secret_spans.measures["n_spans"])
    docs_with_spans = join_to_documents(
        doc_structs, secret_spans.rows, n_values, "left"
    )
    doc = F.col("doc").withField("text", F.col("safe"))
    if "n_chars" in docs.columns:
        doc = doc.withField(
            "n_chars", F.length("safe").cast(docs.schema["n_chars"].dataType)
        )
    return (
        docs_with_spans.withColumn("safe", redacted(F.col("doc.text"), F.col("spans")))
        .select(F.when(F.isnull("spans"), F.col("doc")).otherwise(doc).alias("doc"))
        .select("doc.*")
    )


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, packed ``token_ids`` and a round-trip check per document."""
    return bpe.encode_and_verify(
        deduplicate_by_id(ensure_min_partitions(docs)), Vocabulary.load()
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("jaccard_join", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("bpe_encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in a data directory and return the encoded corpus."""
    docs = DOCUMENTS.read(spark, sf_dir)
    previous_snapshot = None
    for _, stage in STAGES:
        with scratch_scope() as scope:
            snapshot = scope.keep(Snapshot(stage(spark, docs, sf_dir)))
        if previous_snapshot:
            previous_snapshot.discard()
        docs, previous_snapshot = snapshot.rows, snapshot
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder with documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the encoded corpus"
    )
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
