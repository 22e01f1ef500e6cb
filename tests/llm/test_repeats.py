import hashlib
import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kinwatch.llm import queries
from kinwatch.llm.repeats import remove_duplicate_substrings
from kinwatch.llm.shared_keys import _pack_by_bucket
from kinwatch.llm.suffix_array import build_plcp_array, build_suffix_array
from tests.compare import assert_same_rows
from tests.llm.corpora import make_documents, replace_words, make_text, read_columns


def brute_force_remove_repeats(rows, min_bytes):
    """Return (doc_id, original byte count, removed spans, retained bytes) per document."""
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        is_removed = np.zeros(len(data), bool)
        for start in range(len(data) - min_bytes + 1):
            window = data[start : start + min_bytes]
            if window in seen:
                is_removed[start : start + min_bytes] = True
            seen.add(window)
        spans = np.flatnonzero(
            np.diff(is_removed, prepend=False, append=False)
        ).reshape(-1, 2)
        retained = np.frombuffer(data, np.uint8)[~is_removed].tobytes()
        results.append((doc_id, len(data), spans.tolist(), retained))
    return results


def assert_valid_suffix_array(data):
    expected = sorted(range(len(data)), key=lambda start: data[start:])
    suffixes = build_suffix_array(np.frombuffer(data, np.uint8))
    assert suffixes.tolist() == expected
    plcp = build_plcp_array(np.frombuffer(data, np.uint8), suffixes)
    adjacent_pairs = zip([len(data), *expected], expected, strict=False)
    expected_lcp = [
        len(os.path.commonprefix([data[a:], data[b:]])) for a, b in adjacent_pairs
    ]
    assert plcp[suffixes].tolist() == expected_lcp


@settings(deadline=None, max_examples=200)
@given(
    st.binary(max_size=60) | st.text("ab", max_size=200).map(str.encode),
    st.integers(1, 4),
)
def test_induced_sorting_of_short_texts(data, n_copies):
    assert_valid_suffix_array(data * n_copies)


@pytest.mark.parametrize("alphabet", [b"\x00", b"\x00\xff", b"acgt", bytes(range(256))])
def test_induced_sorting_in_batches(alphabet):
    data = bytes(random.Random(1).choices(alphabet, k=1500))
    assert_valid_suffix_array(data + data[500:900] + b"ab" * 100 + data[::-1])


def test_removed_spans_match_hand_computed_values(spark):
    rows = [
        (2, "xxabcdyy"),
        (1, "abcd"),
        (3, "aaaaaa"),
        (4, "yyaa"),
        (5, None),
        (6, "abc"),
    ]
    rows += [(2, "xxabcdyy"), (6, ""), (None, "yyaa")]
    expected = [
        (1, 4, [], b"abcd"),
        (2, 8, [(2, 6)], b"xxyy"),
        (3, 6, [(1, 6)], b"a"),
        (4, 4, [], b"yyaa"),
        (5, 0, [], b""),
        (6, 3, [], b"abc"),
    ]
    assert_same_rows(
        remove_duplicate_substrings(make_documents(spark, rows), 4).collect(), expected
    )


@pytest.mark.parametrize(
    ("min_bytes", "shard_bytes"), [(100, 2**20), (100, 4000), (17, 30_000)]
)
def test_matches_brute_force_for_any_shard_size(
    shuffling_spark, min_bytes, shard_bytes
):
    rng = random.Random(2)
    passage = make_text(16, 0)
    long_text = make_text(20_000, 1)
    texts = [
        None,
        "",
        "é" * 49,
        "é" * 50,
        "ñé" * 40 + "é" * 51,
        "a" * 3000,
        "ab" * 700,
        "ba" * 60,
    ]
    texts += [
        long_text,
        replace_words(long_text[30_000:70_000], range(0, 5000, 40)),
        long_text[:99],
        long_text[5:105],
    ]
    texts += [
        f"{make_text(n % 5, n % 7)} {passage} {make_text(n % 3, n % 11)}"
        for n in range(200)
    ]
    texts += [
        f"{make_text(9, n)} {passage[:80]} {make_text(9, n % 50)}" for n in range(200)
    ]
    rows = list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts, strict=True))
    result_df = remove_duplicate_substrings(
        make_documents(shuffling_spark, rows), min_bytes, shard_bytes
    )
    assert_same_rows(result_df.collect(), brute_force_remove_repeats(rows, min_bytes))


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(make_documents(spark, [])).collect() == []


def test_hot_key_is_distributed_across_all_buckets():
    chunk = np.zeros(9000, [("key", np.int64), ("is_shared", bool)])
    chunk["key"][3000:] = np.arange(1, 6001)
    sizes = [
        len(payload) // chunk.itemsize
        for payload in _pack_by_bucket(chunk, 10)["records"].to_pylist()
    ]
    assert sum(sizes) == 9000 and max(sizes) <= 901


def test_query_matches_brute_force(spark, small_dir):
    rows = read_columns(small_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained in brute_force_remove_repeats(rows, 100)
    ]
    assert_same_rows(queries.repeated_passages(spark, small_dir).collect(), expected)
