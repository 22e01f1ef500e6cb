"""Tests for benchmark decontamination. All benchmark items are synthetic."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from kinwatch.llm import queries
from kinwatch.llm.decontamination import OverlapCriteria, flag_contamination, find_leaks
from tests.compare import assert_same_rows, column_by_key
from tests.llm.corpora import (
    make_documents,
    replace_words,
    make_text,
    runs_python,
    read_columns,
)


def items(spark, rows):
    return make_documents(spark, rows, "item_id")


def brute_force_contaminated_pairs(docs, benchmark):
    """Return (doc_id, item_id) pairs that match on at least 11 words of a 13-word window."""

    def hash_words(rows):
        tokenized = [
            (key, re.findall(r"[^\W_]+", (text or "").lower())) for key, text in rows
        ]
        return [
            (key, np.array(list(map(hash, words))))
            for key, words in tokenized
            if len(words) >= 13
        ]

    def has_overlap(doc_hashes, item_hashes):
        matches = (doc_hashes[:, None] == item_hashes).view(np.int8)
        return np.einsum("abii->ab", sliding_window_view(matches, (13, 13))).max() >= 11

    hashed_items = hash_words(benchmark)
    return {
        (doc, item)
        for doc, a in hash_words(docs)
        for item, b in hashed_items
        if has_overlap(a, b)
    }


def test_tolerates_two_substitutions_but_not_three(spark):
    item = make_text(13, 0)
    substitutions = [
        positions for n in range(4) for positions in combinations(range(13), n)
    ]
    rows = [
        (n, f"{make_text(n, 1)} {replace_words(item, positions)} after")
        for n, positions in enumerate(substitutions)
    ]
    result = flag_contamination(make_documents(spark, rows), items(spark, [(1, item)]))
    expected = {n: len(positions) <= 2 for n, positions in enumerate(substitutions)}
    assert column_by_key(result, "contaminated", "doc_id") == expected


@pytest.mark.parametrize("limit", [1_000, 1_000_000], ids=["sieved", "broadcast"])
def test_seed_search_matches_brute_force(shuffling_spark, limit):
    rng = random.Random(1)
    docs, benchmark = (
        [
            (n, " ".join(rng.choices("abc", k=rng.randint(13, 40))))
            for n in range(n_rows)
        ]
        for n_rows in (150, 12)
    )
    result = find_leaks(
        make_documents(shuffling_spark, docs),
        items(shuffling_spark, benchmark),
        OverlapCriteria(),
        limit,
    )
    expected = brute_force_contaminated_pairs(docs, benchmark)
    assert 20 < len(expected) < 500
    assert {row[:2] for row in result.collect()} == expected


@pytest.mark.parametrize("limit", [1_000, 1_000_000], ids=["sieved", "broadcast"])
def test_short_items_tolerate_substitutions_proportional_to_length(spark, limit):
    benchmark = [(n, " ".join(f"item{n}word{i}" for i in range(n))) for n in range(13)]
    variants = [
        (length, len(positions), replace_words(item, positions))
        for length, item in benchmark[1:]
        for n in range(3)
        for positions in combinations(range(length), n)
    ]
    rows = [
        (n, f"{make_text(n, 1)} {variant} {make_text(n % 2, 2)}")
        for n, (*_, variant) in enumerate(variants)
    ]
    result = find_leaks(
        make_documents(spark, rows), items(spark, benchmark), OverlapCriteria(), limit
    )
    expected = {
        (n, length)
        for n, (length, edits, _) in enumerate(variants)
        if edits <= length // 7
    }
    assert {row[:2] for row in result.collect()} == expected


def test_edge_cases_match_hand_computed_results(spark):
    item = make_text(20, 1)
    short = make_text(8, 2)
    tiny = make_text(6, 3)
    benchmark = [(1, item), (1, item), (None, short), (3, tiny), (4, None), (5, "")]
    rows = [
        (1, None),
        (2, ""),
        (3, f"{make_text(100_000, 4)} {item.upper().replace(' ', ', ')}"),
        (4, f"{short} and {item}"),
        (4, f"{short} and {item}"),
        (5, f"{tiny} {replace_words(short, [2])} {' '.join(item.split()[:10])}"),
        (None, short),
    ]
    expected = [(1, False, 0, 0), (2, False, 0, 0), (3, True, 1, 20), (4, True, 2, 20)]
    expected += [(5, True, 2, 6), (None, True, 1, 8)]
    result = flag_contamination(make_documents(spark, rows), items(spark, benchmark))
    assert_same_rows(result.collect(), expected)


def test_empty_tables(spark):
    rows = [(1, make_text(20, 1))]
    assert (
        flag_contamination(make_documents(spark, []), items(spark, rows)).collect()
        == []
    )
    assert flag_contamination(
        make_documents(spark, rows), items(spark, [])
    ).collect() == [(1, False, 0, 0)]


def test_rejects_masks_that_could_miss_a_leak():
    with pytest.raises(ValueError, match="miss"):
        OverlapCriteria(masks=("111111",))


def test_benchmark_leaks_query_matches_brute_force(spark, small_dir):
    docs = read_columns(small_dir, "documents", "doc_id", "text")
    pairs = brute_force_contaminated_pairs(
        docs, read_columns(small_dir, "benchmark", "item_id", "text")
    )
    result = queries.benchmark_leaks(spark, small_dir)
    assert pairs and not runs_python(result)
    expected = {doc_id: sum(doc == doc_id for doc, _ in pairs) for doc_id, _ in docs}
    assert column_by_key(result, "n_items", "doc_id") == expected
