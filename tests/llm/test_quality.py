import math
import zlib

import numpy as np
import pytest

from kinwatch.llm import queries
from kinwatch.llm.quality import FtrlParams, HashedNgrams, QualityModel, train
from tests.compare import index_by_key, column_by_key
from tests.llm.corpora import (
    make_documents,
    make_text,
    read_columns,
    with_clashing_columns,
)

# Every third text is a synthetic low-quality example with symbols between its words.
TEXTS = [
    (n, make_text(30, n).replace(" ", " " if n % 3 else " ### ")) for n in range(300)
]
LABELS = [(n, int(n % 3 > 0)) for n in range(200)]


def make_labels(spark, rows):
    labels_df = spark.createDataFrame(rows, "doc_id bigint, quality int")
    return with_clashing_columns(labels_df).withColumn("label", labels_df["quality"])


@pytest.fixture(scope="module")
def model(spark):
    return train(
        make_documents(spark, TEXTS), make_labels(spark, LABELS), examples_per_task=70
    )


def test_ftrl_updates_match_hand_computed_values():
    ftrl = FtrlParams(alpha=1, beta=1, l1=0.2, l2=0)
    state = np.zeros((2, 3))
    features = np.array([0, 2])
    values = np.array([1.0, 0.2])
    ftrl.learn(state, features, values, 1)
    assert state == pytest.approx(np.array([[-0.5, 0, -0.1], [0.25, 0, 0.01]]))
    assert ftrl.weights(*state) == pytest.approx([0.3 / 1.5, 0, 0])

    ftrl.learn(state, features[:1], values[:1], 0)
    gradient = 1 / (1 + math.exp(-0.2))
    assert state[0, 0] == pytest.approx(
        -0.5 + gradient - (math.hypot(0.5, gradient) - 0.5) * 0.2
    )


def test_feature_norm_is_independent_of_text_length():
    for n_words in (1, 10, 50_000):
        features, values = HashedNgrams().of(make_text(n_words, 1).encode())
        assert len(set(features)) == len(features)
        assert values @ values == pytest.approx(2, rel=1e-4)


def test_classifies_unseen_texts(spark, model):
    scores = column_by_key(
        model.score(make_documents(spark, TEXTS[200:])), "score", "doc_id"
    )
    assert all((scores[n] >= 0.7) == (n % 3 > 0) for n in range(200, 300))


def test_scores_edge_case_rows_and_does_not_truncate_long_texts(spark, model):
    long_text = make_text(20_000, 1)
    rows = [(1, None), (1, ""), (None, long_text), (2, long_text + " ### x" * 30_000)]
    scored_df = model.score(make_documents(spark, rows))
    null_score, empty_score, clean_score, noisy_score = (
        row["score"] for row in scored_df.collect()
    )
    assert 0 < null_score == empty_score < 1
    assert noisy_score < 0.3 and clean_score > 0.7


def test_partitioning_and_invalid_labels_do_not_affect_model(shuffling_spark, model):
    docs_df = make_documents(
        shuffling_spark, [*TEXTS[::-1], *TEXTS[:9], (None, "x")]
    ).repartition(5)
    invalid_labels = [(0, 1), (1, 1), (250, None), (251, 7), (None, 1), (999, 0)]
    retrained = train(
        docs_df,
        make_labels(shuffling_spark, invalid_labels + LABELS),
        examples_per_task=70,
    )
    assert np.allclose(retrained.weights, model.weights, atol=1e-9)


def test_model_save_load_round_trip(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    loaded = QualityModel.load(spark, str(tmp_path / "model"))
    assert loaded.ngrams == model.ngrams and np.array_equal(
        loaded.weights, model.weights
    )


def test_empty_training_set_produces_neutral_scores(spark):
    untrained = train(make_documents(spark, []), make_labels(spark, LABELS))
    assert untrained.score(make_documents(spark, [])).collect() == []
    assert untrained.score(make_documents(spark, TEXTS[:1])).collect() == [(0, 0.5)]


def test_query_is_accurate_on_held_out_labels(spark, medium_dir):
    scored = index_by_key(queries.quality_scores(spark, medium_dir), "doc_id")
    assert set(scored) == {
        doc_id for (doc_id,) in read_columns(medium_dir, "documents", "doc_id")
    }
    for doc_id, row in scored.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
    training_rows = queries.training_labels(spark, medium_dir).collect()
    assert not any(scored[doc_id]["held_out"] for doc_id, _ in training_rows)

    labels = read_columns(medium_dir, "labels", "doc_id", "quality")
    is_correct = [
        scored[n]["predicted"] == quality
        for n, quality in labels
        if scored[n]["held_out"]
    ]
    assert np.mean(is_correct) >= 0.95
