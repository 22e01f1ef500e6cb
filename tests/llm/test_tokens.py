"""Test BPE encoding, decoding and token counts against the ``tokenizers`` library."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kinwatch.llm import bpe, queries
from kinwatch.llm.token_counts import _TokenCounter, count_tokens
from kinwatch.llm.vocabulary import Vocabulary
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    TRICKY_PIECES,
    make_documents,
    make_text,
    read_columns,
    tricky_texts,
)

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (None, make_text(400, 1)),
    (None, make_text(400, 2)),
    (3, "it's <|endoftext|>"),
    (3, "it's <|endoftext|>"),
    (4, make_text(500, 3)),
    (4, make_text(500, 3)),
    (5, "a" * 70_001),
    (6, make_text(30_000, 4)),
    (7, make_text(2_000, 5).replace(" ", "")),
]


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def by_tree(vocabulary):
    codec = bpe._Codec(vocabulary)

    def encode(text, leaf_bytes):
        leaves = [
            codec._encode(leaf) for leaf in bpe._split_into_leaves(text, leaf_bytes)
        ]
        return codec._join_tree(leaves).tolist()

    return encode


@pytest.fixture(scope="module")
def counter(vocabulary):
    return _TokenCounter(vocabulary)


@settings(deadline=None, max_examples=200)
@given(tricky_texts, st.integers(1, 8), st.integers(1, 400))
def test_tree_encoding_matches_library_for_any_leaf_size(
    by_tree, library_ids, text, n_copies, leaf_bytes
):
    assert by_tree(text * n_copies, leaf_bytes) == library_ids(text * n_copies)


@pytest.mark.parametrize("seed", range(20))
def test_merge_windows_expand_across_long_runs(by_tree, library_ids, seed):
    rng = random.Random(seed)
    pieces = rng.choices(TRICKY_PIECES, k=400)
    text = "".join(piece * rng.choice([1, 1, 1, 1, 2, 3, 301]) for piece in pieces)
    assert by_tree(text, 97 + seed) == library_ids(text)


def test_encodes_very_long_whitespace_run(by_tree):
    expected = by_tree("\n\n", 9) * 600_001 + by_tree("\nx", 9)
    assert by_tree("\n" * 1_200_003 + "x", 2**21) == expected


@settings(deadline=None, max_examples=300)
@given(st.lists(tricky_texts, min_size=1, max_size=4))
def test_batch_token_counts_match_library(counter, library_ids, texts):
    (counts,) = counter.count(pa.array(["sliced away", *texts]).slice(1))
    assert counts.tolist() == [len(library_ids(text)) for text in texts]


def test_edge_case_rows_round_trip(spark, vocabulary, library_ids):
    docs_df = make_documents(spark, EDGE_CASE_ROWS)
    encoded_df = bpe.encode(docs_df, vocabulary, leaf_bytes=1000)
    expected = [
        (doc_id, len(library_ids(text)), pack_token_ids(library_ids(text)), text or "")
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(bpe.decode(encoded_df, vocabulary).collect(), expected)
    assert_same_rows(bpe.round_trip(docs_df, vocabulary).collect(), expected)


def test_counts_tokens_for_edge_case_rows(spark, vocabulary, library_ids):
    expected = [
        (doc_id, len((text or "").encode()), len(library_ids(text)))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        count_tokens(make_documents(spark, EDGE_CASE_ROWS), vocabulary).collect(),
        expected,
    )


def test_decoding_malformed_token_sequences_matches_library(
    spark, vocabulary, tokenizer, library_ids
):
    sequences = [
        library_ids("🙂 é")[:1],
        library_ids("日本")[1:],
        [50256, 2**31, 11],
        [],
    ]
    rows = [(pack_token_ids(ids), "stale") for ids in sequences] + [(None, "stale")]
    decoded_df = bpe.decode(
        spark.createDataFrame(rows, "token_ids binary, text string"), vocabulary
    )
    expected = [
        tokenizer.decode(ids, skip_special_tokens=False) for ids in [*sequences, []]
    ]
    assert [row["text"] for row in decoded_df.collect()] == expected


def test_empty_input_returns_no_rows(spark, vocabulary):
    empty_df = make_documents(spark, [])
    assert bpe.decode(bpe.encode(empty_df, vocabulary), vocabulary).collect() == []
    assert count_tokens(empty_df, vocabulary).collect() == []


def test_rejects_non_byte_level_tokenizers():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load("word_bpe_49k.json")


def test_queries_match_library(spark, medium_dir, library_ids):
    texts = read_columns(medium_dir, "documents", "doc_id", "text")
    rows = [
        (doc_id, (text or "").encode(), library_ids(text)) for doc_id, text in texts
    ]
    assert_same_rows(
        queries.bpe_round_trip(spark, medium_dir).collect(),
        [
            (
                doc_id,
                len(ids),
                *(
                    hashlib.sha256(payload).hexdigest()
                    for payload in (pack_token_ids(ids), data)
                ),
            )
            for doc_id, data, ids in rows
        ],
    )
    assert_same_rows(
        queries.token_counts(spark, medium_dir).collect(),
        [(doc_id, len(data), len(ids), len(ids) > 512) for doc_id, data, ids in rows],
    )
