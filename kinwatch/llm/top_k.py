"""Exact top-k inner product search with term-at-a-time scoring.

Queries and candidates are both partitioned into blocks of bounded size, and each task processes one
pair of blocks; nothing is broadcast. The task builds an inverted index of its candidates, with one
posting list per term. For each small batch of queries, it accumulates weighted postings into a
dense score matrix and selects the top k with ``np.partition``. The per-block results are then
merged for each query.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinwatch.llm.arrays import find_runs
from kinwatch.operators.ordering import top_n_per_group

WEIGHTS_PER_BLOCK = 500_000

# Queries scored per pass over the postings; small enough for their scores to fit in the CPU cache.
_QUERIES_PER_PASS = 32
_SENTINEL_SCORE = np.iinfo(np.int64).min


def quantize_embeddings(embeddings_df: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize each ``embedding`` to a sparse vector: ``vec_id``, ``terms`` and ``weights``.

    Each component x gets the integer weight floor(scale * x), with its index as the term. Zero
    weights are omitted. Vectors that are null or contain a null or non-finite value are dropped.
    """
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    dense_df = embeddings_df.filter(is_finite).select(
        "vec_id", F.transform(vector, lambda x: F.floor(x * scale)).alias("dense")
    )
    terms = F.transform("dense", lambda weight, term: F.when(weight != 0, term))
    return dense_df.select(
        "vec_id",
        F.array_compact(terms).alias("terms"),
        F.array_remove("dense", 0).alias("weights"),
    )


def top_k(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    k: int,
    weights_per_block: int = WEIGHTS_PER_BLOCK,
) -> DataFrame:
    """Return the top ``k`` candidates per query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs contain sparse vectors as returned by :func:`quantize_embeddings`. Ranks start at 1,
    ties are broken by ascending ID, and a query never matches its own ID. Vectors with no common
    terms, including empty vectors, score 0. Scores are 64-bit integers that wrap on overflow. Rows
    with a null ID are dropped, and the rest are deduplicated by ID, keeping the greatest vector.
    The result is empty if either input is empty. Other columns are ignored.
    """
    n_query_blocks = _n_blocks(queries_df, weights_per_block)
    n_candidate_blocks = _n_blocks(candidates_df, weights_per_block)
    n_cores = candidates_df.sparkSession.sparkContext.defaultParallelism
    n_candidate_blocks = max(n_candidate_blocks, math.ceil(n_cores / n_query_blocks))
    n_cells = n_query_blocks * n_candidate_blocks

    row_start = _block_id(n_query_blocks) * n_candidate_blocks
    query_cells = F.sequence(row_start, row_start + n_candidate_blocks - 1)
    candidate_cells = F.sequence(
        _block_id(n_candidate_blocks), F.lit(n_cells - 1), F.lit(n_candidate_blocks)
    )
    query_blocks_df, candidate_blocks_df = (
        _deduplicate_vectors(df)
        .withColumn("cell", F.explode(cells))
        .repartitionById(n_cells, "cell")
        for df, cells in ((queries_df, query_cells), (candidates_df, candidate_cells))
    )
    local_top_k_df = (
        query_blocks_df.groupBy("cell")
        .cogroup(candidate_blocks_df.groupBy("cell"))
        .applyInArrow(
            lambda left, right: _search_block_pair(
                _SparseVectorBlock.of(left), _SparseVectorBlock.of(right), k
            ),
            "query_id bigint, vec_id bigint, score bigint",
        )
    )
    global_top_k_df = top_n_per_group(
        local_top_k_df, ["query_id"], [F.desc("score"), "vec_id"], k
    )
    return global_top_k_df.select(
        "query_id", F.col("place").alias("rank"), "vec_id", "score"
    )


def _deduplicate_vectors(vectors_df: DataFrame) -> DataFrame:
    valid_df = vectors_df.filter("vec_id IS NOT NULL").select(
        F.col("vec_id").cast("bigint").alias("vec_id"),
        F.struct("terms", "weights").alias("vector"),
    )
    return (
        valid_df.groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
        .select("vec_id", "vector.*")
    )


def _n_blocks(vectors_df: DataFrame, weights_per_block: int) -> int:
    n_weights = vectors_df.agg(F.sum(F.size("weights") + 1)).first()[0]
    return math.ceil((n_weights or 1) / weights_per_block)


def _block_id(n_blocks: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int")


class _SparseVectorBlock(NamedTuple):
    """Sparse vectors sorted by ``ids``, in COO format (parallel arrays, one entry per weight)."""

    ids: np.ndarray
    rows: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, vectors: pa.Table) -> _SparseVectorBlock:
        vectors = vectors.sort_by("vec_id")
        terms = vectors["terms"]
        weights = vectors["weights"]
        columns = (
            pc.list_parent_indices(terms),
            pc.list_flatten(terms),
            pc.list_flatten(weights),
        )
        return cls(
            vectors["vec_id"].to_numpy(), *(column.to_numpy() for column in columns)
        )


def _search_block_pair(
    queries: _SparseVectorBlock, candidates: _SparseVectorBlock, k: int
) -> pa.Table:
    postings = _build_inverted_index(candidates)
    results = [np.empty((3, 0), np.int64)]
    for start in range(
        0, len(queries.ids) if len(candidates.ids) else 0, _QUERIES_PER_PASS
    ):
        query_ids = queries.ids[start : start + _QUERIES_PER_PASS]
        batch_slice = slice(
            *np.searchsorted(queries.rows, [start, start + len(query_ids)])
        )
        terms, term_indices = np.unique(queries.terms[batch_slice], return_inverse=True)
        query_weights = np.zeros((len(terms), len(query_ids)), np.int64)
        query_weights[term_indices, queries.rows[batch_slice] - start] = (
            queries.weights[batch_slice]
        )

        scores = np.zeros((len(candidates.ids), len(query_ids)), np.int64)
        for term, term_weights in zip(terms.tolist(), query_weights, strict=True):
            if term in postings:
                posting_rows, posting_weights = postings[term]
                scores[posting_rows] += np.multiply.outer(posting_weights, term_weights)

        is_not_self = query_ids[:, None] != candidates.ids
        scores = np.where(is_not_self, scores.T, _SENTINEL_SCORE)
        query_rows, candidate_rows = np.nonzero(_top_k_mask(scores, k) & is_not_self)
        results.append(
            np.stack(
                [
                    query_ids[query_rows],
                    candidates.ids[candidate_rows],
                    scores[query_rows, candidate_rows],
                ]
            )
        )
    return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])


def _build_inverted_index(
    block: _SparseVectorBlock,
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each term to its posting list of row indices and weights."""
    order = np.argsort(block.terms, kind="stable")
    terms = block.terms[order]
    rows = block.rows[order]
    weights = block.weights[order]
    return {
        int(terms[start]): (
            rows[start : start + length],
            weights[start : start + length],
        )
        for start, length in zip(*find_runs(terms), strict=True)
    }


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of each row's top ``k`` scores without sorting; ties go to the lowest index."""
    k = min(k, scores.shape[1])
    kth_score = np.partition(scores, -k, axis=1)[:, -k, None]
    is_above = scores > kth_score
    is_tied = scores == kth_score
    n_remaining = k - is_above.sum(axis=1, keepdims=True)
    return is_above | (
        is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= n_remaining)
    )
