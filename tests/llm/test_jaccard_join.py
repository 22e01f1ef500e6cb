import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kinwatch.llm import queries, queries_sql
from kinwatch.llm.jaccard_join import drop_near_duplicates, jaccard_classes
from kinwatch.llm.pivot_join import _LargeRegionSplitter, _LocalRegionJoin, pivot_join
from kinwatch.llm.shingles import SimilarityCriteria
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpora import make_documents, replace_words, make_text

SETS_SCHEMA = "region bigint, doc_id bigint, n_copies bigint, shingles array<bigint>"


def shingle_set(text, n_words):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - n_words + 1, 1) if words else 0)
    return {tuple(words[start : start + n_words]) for start in starts}


def find_clusters(ids, pairs):
    roots = {member: member for member in ids}
    for left, right in pairs:
        low, high = sorted((roots[left], roots[right]))
        if low != high:
            roots = {
                member: low if root == high else root for member, root in roots.items()
            }
    return roots


def brute_force_jaccard_join(sets, threshold):
    """Compare all pairs and return (doc_id, set size, cluster ID, link count) per document."""
    links = [
        (a, b)
        for a, b in combinations(sets, 2)
        if sets[a] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]
    clusters = find_clusters(sets, links)
    endpoints = [doc_id for link in links for doc_id in link]
    return [
        (doc_id, len(sets[doc_id]), clusters[doc_id], endpoints.count(doc_id))
        for doc_id in sets
    ]


def resolve_pivot_clusters(sets, join_rows):
    """Convert pivot join rows to the output format of :func:`brute_force_jaccard_join`."""
    clusters = find_clusters(sets, [(row["doc_id"], row["root"]) for row in join_rows])
    link_counts = dict.fromkeys(sets, 0)
    for row in join_rows:
        link_counts[row["doc_id"]] += row["n_links"]
    return [
        (doc_id, len(sets[doc_id]), clusters[doc_id], link_counts[doc_id])
        for doc_id in sets
    ]


def make_interval_sets(n_sets, seed):
    """Generate random intervals that pivots can partition, with links across cell boundaries."""
    rng = random.Random(seed)
    starts = [rng.randrange(n_sets) for _ in range(n_sets)]
    return dict(
        enumerate(set(range(start, start + rng.randint(150, 170))) for start in starts)
    )


@settings(deadline=None, max_examples=300)
@given(st.integers(1, 150), st.integers(), st.sampled_from(["1/3", "4/5", "9/10", "1"]))
def test_similar_texts_share_required_number_of_signatures(n_words, seed, threshold):
    criteria = SimilarityCriteria(1, Fraction(threshold))
    rng = random.Random(seed)
    words = [f"{seed}-{n}" for n in range(n_words)]
    n_different = int(n_words * (1 - criteria.threshold))
    n_left = rng.randint(0, n_different)
    signatures = [
        {
            bits: (set(keys), min_shared)
            for keys, _, bits, min_shared in criteria.parts(0, text.encode())
        }
        for text in (
            " ".join(words[n_left:]),
            " ".join(words[: n_words - n_different + n_left]),
        )
    ]
    assert any(
        len(signatures[0][bits][0] & signatures[1][bits][0])
        >= max(signatures[0][bits][1], signatures[1][bits][1])
        for bits in signatures[0].keys() & signatures[1].keys()
    )


@pytest.mark.parametrize("threshold", ["1/2", "9/10", "49/50", "1"])
def test_local_join_finds_each_link_once(threshold):
    sets = make_interval_sets(600, seed=1)
    rows = [
        {"doc_id": n, "n_copies": 1, "guest": 0, "shingles": list(sets[n])}
        for n in sets
    ]
    join_rows = (
        _LocalRegionJoin(pa.Table.from_pylist(rows), Fraction(threshold))
        .join()
        .to_pylist()
    )
    assert resolve_pivot_clusters(sets, join_rows) == brute_force_jaccard_join(
        sets, Fraction(threshold)
    )


def test_pivots_prune_most_comparisons(monkeypatch):
    original_overlaps = _LocalRegionJoin._overlaps
    comparison_counts = []

    def spy_overlaps(region, rows, columns):
        comparison_counts.append(len(rows) * len(columns))
        return original_overlaps(region, rows, columns)

    monkeypatch.setattr(_LocalRegionJoin, "_overlaps", spy_overlaps)
    sets = make_interval_sets(1000, seed=2)
    rows = [
        {"doc_id": n, "n_copies": 1, "guest": 0, "shingles": list(sets[n])}
        for n in sets
    ]
    _LocalRegionJoin(pa.Table.from_pylist(rows), Fraction(19, 20)).join()
    assert sum(comparison_counts) < 1000**2 / 4


def test_large_regions_are_split_and_then_tiled(shuffling_spark):
    sets = make_interval_sets(150, seed=3)
    sets_df = shuffling_spark.createDataFrame(
        [(7, n, 1, list(sets[n])) for n in sets], SETS_SCHEMA
    )
    join_rows = pivot_join(
        sets_df, Fraction(9, 10), shingles_per_task=20 * 256
    ).collect()
    assert resolve_pivot_clusters(sets, join_rows) == brute_force_jaccard_join(
        sets, Fraction(9, 10)
    )


def test_large_near_duplicate_cluster_skips_pairwise_comparison(spark, monkeypatch):
    original_tile = _LargeRegionSplitter.tile
    tile_row_counts = []

    def spy_tile(*args):
        tiles_df, cores_df = original_tile(*args)
        tile_row_counts.append(tiles_df.count())
        return tiles_df, cores_df

    monkeypatch.setattr(_LargeRegionSplitter, "tile", spy_tile)
    shingles_expr = "concat(array_remove(sequence(0L, 199L), id % 200), array(1000 + id)) AS shingles"
    sets_df = spark.range(20_000).selectExpr(
        "0L region", "id doc_id", "1L n_copies", shingles_expr
    )
    joined_df = pivot_join(sets_df, Fraction(9, 10))
    assert joined_df.groupBy("root", "n_links").count().collect() == [
        (0, 19_999, 20_000)
    ]
    assert tile_row_counts == [0]


@pytest.mark.parametrize(("n_words", "threshold"), [(3, 0.9), (5, 0.8)])
def test_clusters_match_brute_force(shuffling_spark, n_words, threshold):
    rng = random.Random(4)
    boilerplate = make_text(60, 0)
    long_text = make_text(100_000, 1)
    texts = [None, "", " \t\n", "one", "ONE", "one two", "One\x0btwo ", "two one"]
    texts += ["É", "é", "a\xa0b", "a b"]
    texts += [
        "x " * 500,
        "x " * 7,
        long_text,
        replace_words(long_text, range(0, 90_000, 300)),
    ]
    texts += [f"{boilerplate} {make_text(n, n)}" for n in range(1, 30)]
    texts += [
        replace_words(make_text(200, 2), range(0, 9 * step, 9)) for step in range(20)
    ]
    for seed in range(100, 140):
        original = make_text(rng.randint(3, 90), seed)
        positions = range(original.count(" ") + 1)
        texts += [
            replace_words(original, rng.sample(positions, rng.randint(0, 2)))
            for _ in range(4)
        ]
    rows = list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts, strict=True))

    sets = {doc_id: shingle_set(text, n_words) for doc_id, text in rows}
    result_df = jaccard_classes(
        make_documents(shuffling_spark, rows), n_words, threshold
    )
    assert_same_rows(
        result_df.collect(), brute_force_jaccard_join(sets, Fraction(str(threshold)))
    )


def test_threshold_is_inclusive_and_null_or_duplicate_ids_are_dropped(spark):
    words = make_text(12, 5).split()
    ten_shingles, nine_shingles, eight_shingles = (
        " ".join(words[:n]) for n in (12, 11, 10)
    )
    rows = [
        (1, eight_shingles),
        (2, nine_shingles),
        (3, ten_shingles),
        (3, ten_shingles),
        (3, ""),
        (None, ten_shingles),
    ]
    result_df = jaccard_classes(make_documents(spark, rows), 3, 0.9)
    assert_same_rows(result_df.collect(), [(1, 8, 1, 0), (2, 9, 2, 1), (3, 10, 2, 1)])


def test_deduplication_keeps_one_document_per_cluster_with_all_columns(spark):
    text = make_text(100, 6)
    docs_df = make_documents(
        spark,
        [(5, text), (2, replace_words(text, [50])), (9, text), (7, None), (8, None)],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert_same_rows(
        deduplicated_df.collect(), docs_df.filter("doc_id IN (2, 7, 8)").collect()
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard_classes(make_documents(spark, [])).collect() == []


def test_shingles_depend_on_word_order():
    shingles = SimilarityCriteria(3, Fraction(1)).shingles
    assert not np.intersect1d(shingles(b"a b c"), shingles(b"c b a b a c a b")).size


def test_query_matches_reference_sql(spark, medium_dir):
    result_df = queries.jaccard_join(spark, medium_dir)
    assert_matches_sql(result_df, queries_sql.JACCARD_CLASSES_SQL, medium_dir)
