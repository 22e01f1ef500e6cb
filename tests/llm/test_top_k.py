import random

import pytest

from kinwatch.llm import queries, queries_sql
from kinwatch.llm.top_k import quantize_embeddings, top_k
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpora import with_clashing_columns


def make_quantized_vectors(spark, rows, scale=1):
    embeddings_df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    return quantize_embeddings(with_clashing_columns(embeddings_df), scale)


@pytest.mark.parametrize("weights_per_block", [150, 100_000])
def test_matches_brute_force_for_any_block_size(shuffling_spark, weights_per_block):
    rng = random.Random(1)
    rows = [
        (n - 60, rng.choices([0.0, 0.0, 0.0, 1.0, -1.0, 2.0], k=rng.randint(0, 9)))
        for n in range(120)
    ]
    expected = []
    for query_id, query in rows[:70]:
        scored = [
            (-int(sum(a * b for a, b in zip(query, candidate, strict=False))), vec_id)
            for vec_id, candidate in rows
            if vec_id != query_id
        ]
        top_matches = enumerate(sorted(scored)[:5], 1)
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in top_matches
        ]
    vectors_df = make_quantized_vectors(shuffling_spark, rows)
    result_df = top_k(
        vectors_df.filter("vec_id < 10"), vectors_df, 5, weights_per_block
    )
    assert_same_rows(result_df.collect(), expected)


def test_edge_case_rows_match_hand_computed_values(spark):
    rows = [
        (1, [0.5, -0.001]),
        (2, [-1.0, 1.0]),
        (2, [-1.0, 1.0]),
        (3, []),
        (None, [9.0, 9.0]),
    ]
    rows += [
        (4, None),
        (5, [1.0, None]),
        (6, [float("nan"), 1.0]),
        (7, [1.0, float("-inf")]),
    ]
    vectors_df = make_quantized_vectors(spark, rows, scale=256)
    dot_product = 128 * -256 + -1 * 256
    expected = [
        (1, 1, 3, 0),
        (1, 2, 2, dot_product),
        (2, 1, 3, 0),
        (2, 2, 1, dot_product),
    ]
    assert_same_rows(
        top_k(vectors_df, vectors_df, 5).collect(),
        [*expected, (3, 1, 1, 0), (3, 2, 2, 0)],
    )


def test_empty_queries_or_candidates_return_no_rows(spark):
    vectors_df = make_quantized_vectors(spark, [(1, [1.0]), (2, [1.0])])
    assert top_k(vectors_df.limit(0), vectors_df, 5).collect() == []
    assert top_k(vectors_df, vectors_df.limit(0), 5).collect() == []


def test_query_matches_reference_sql(spark, medium_dir):
    result_df = queries.nearest_vectors(spark, medium_dir)
    assert_matches_sql(result_df, queries_sql.TOP_INNER_PRODUCTS_SQL, medium_dir)
