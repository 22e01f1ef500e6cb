"""Near-duplicate document clustering using an exact Jaccard similarity join on word shingles.

The corpus is partitioned into disjoint regions (``shingles``), identical shingle sets are
deduplicated, and each region is self-joined using pivots (``pivot_join``). The clusters are the
connected components of the resulting links.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinwatch.graph.components import components_from_edges
from kinwatch.llm.corpus import (
    join_to_documents,
    deduplicate_by_id,
    with_shuffle_cleanup,
    map_column,
    text_bytes,
)
from kinwatch.llm.pivot_join import SHINGLES_PER_TASK, pivot_join
from kinwatch.llm.shingles import SimilarityCriteria, assign_regions
from kinwatch.operators.joins import HotKeys, lookup_join
from kinwatch.sources.scratch import Snapshot, scratch_scope


def jaccard_classes(
    docs: DataFrame,
    n_words: int = 5,
    threshold: float = 0.8,
    shingles_per_task: int = SHINGLES_PER_TASK,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each document.

    Two documents are linked if their sets of ``n_words``-word shingles have a Jaccard similarity of
    at least ``threshold`` (inclusive). ``component_id`` is the smallest id in the connected
    component, and ``n_links`` counts directly linked documents. Shingles are compared by 64-bit hash.

    Null or blank text has no shingles and no links. Rows with a null id are dropped, and among
    duplicate ids the row whose text sorts last is kept. Texts are never truncated, other columns
    are ignored, and empty input returns no rows.
    """
    criteria = SimilarityCriteria(n_words, Fraction(threshold).limit_denominator())
    texts = _select_texts(deduplicate_by_id(docs.select("doc_id", "text")))
    linked_docs = _find_linked_documents(texts, criteria, shingles_per_task)
    shingle_counts = map_column(
        texts,
        "text",
        lambda batch: [[len(criteria.shingles(text)) for text in batch.to_pylist()]],
        "n_shingles bigint",
    )
    return shingle_counts.join(linked_docs.rows, "doc_id", "left").withColumns(
        {
            "component_id": F.coalesce("component_id", "doc_id"),
            "n_links": F.zeroifnull("n_links"),
        }
    )


def drop_near_duplicates(
    docs: DataFrame, n_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the lowest-id document of each :func:`jaccard_classes` cluster, with all its columns."""
    criteria = SimilarityCriteria(n_words, Fraction(threshold).limit_denominator())
    docs = deduplicate_by_id(docs)
    linked_docs = _find_linked_documents(
        _select_texts(docs), criteria, SHINGLES_PER_TASK
    )
    duplicate_ids = linked_docs.rows.filter("doc_id <> component_id").select("doc_id")
    return join_to_documents(docs, duplicate_ids, 2 * linked_docs.n_rows, "anti")


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), text_bytes().alias("text")
    )


def _find_linked_documents(
    texts: DataFrame, criteria: SimilarityCriteria, shingles_per_task: int
) -> Snapshot:
    """Return ``component_id`` and ``n_links`` for each ``doc_id`` with at least one link."""

    def shingle_and_hash(batch: pa.Array) -> tuple[list[np.ndarray], list[bytes]]:
        shingle_sets = [
            criteria.shingles(text).view(np.int64) for text in batch.to_pylist()
        ]
        return shingle_sets, [
            xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
        ]

    texts = with_shuffle_cleanup(texts)
    with scratch_scope() as scope:
        regions = assign_regions(texts, criteria)
        with_region = join_to_documents(texts, regions.rows, 3 * regions.n_rows)
        shingled = map_column(
            with_region,
            "text",
            shingle_and_hash,
            "shingles array<bigint>, digest binary",
        )
        shingle_sets = Snapshot(shingled)
        distinct_sets = Snapshot(
            shingle_sets.rows.groupBy("digest", "region").agg(
                F.min("doc_id").alias("doc_id"), F.count("*").alias("n_copies")
            )
        )
        candidates = join_to_documents(
            shingle_sets.rows,
            _drop_singleton_regions(distinct_sets),
            3 * distinct_sets.n_rows,
        )
        edges = Snapshot(pivot_join(candidates, criteria.threshold, shingles_per_task))
        doc_components = lookup_join(
            shingle_sets.rows.select("doc_id", "digest"),
            _classes(distinct_sets.rows, edges),
            "digest",
            max_table_rows=distinct_sets.n_rows,
            hot_keys=lambda: HotKeys.from_counts(
                distinct_sets.rows, "digest", "n_copies"
            ),
        )
        return scope.keep(Snapshot(doc_components.filter("n_links > 0").drop("digest")))


def _drop_singleton_regions(distinct_sets: Snapshot) -> DataFrame:
    """Keep only the distinct sets whose region contains more than one set."""
    multi_set_regions = distinct_sets.rows.groupBy("region").count().filter("count > 1")
    candidates = lookup_join(
        distinct_sets.rows,
        multi_set_regions,
        "region",
        "semi",
        max_table_rows=distinct_sets.n_rows // 2,
    )
    return candidates.select("doc_id", "n_copies")


def _classes(distinct_sets: DataFrame, edges: Snapshot) -> DataFrame:
    """Return the ``component_id`` and ``n_links`` shared by all documents with each ``digest``."""
    components = components_from_edges(
        edges.rows.selectExpr("doc_id AS src", "root AS dst"), edges.n_rows
    )
    link_counts = edges.rows.groupBy("doc_id").agg(F.sum("n_links").alias("n_links"))
    return (
        distinct_sets.join(
            components.withColumnRenamed("node_id", "doc_id"), "doc_id", "left"
        )
        .join(link_counts, "doc_id", "left")
        .select(
            "digest",
            F.coalesce("component", "doc_id").alias("component_id"),
            (F.zeroifnull("n_links") + F.col("n_copies") - 1).alias("n_links"),
        )
    )
