"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

Follow-the-regularized-leader (McMahan et al., "Ad click prediction: a view from the trenches", KDD
2013) uses per-feature learning rates, and its L1 term leaves most weights at exactly zero. Tasks
train in parallel on their own partitions of the examples, and their states are averaged after each
epoch. Scoring is one sparse dot product per document, without a shuffle.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinwatch.llm.arrays import is_run_start, find_runs, window_hashes, word_hashes
from kinwatch.llm.corpus import (
    join_to_documents,
    deduplicate_by_id,
    map_column,
    text_bytes,
)
from kinwatch.sources.scratch import Snapshot, scratch_scope

# A token is a run of letters and digits, or a run of symbols. Case is kept as a quality signal.
_TOKEN_PATTERN = re.compile(rb"[\w\x80-\xff]+|[^\w\s\x80-\xff]+")
# Replaces a token equal to the previous one, so that all repeated tokens map to the same feature.
_REPEAT_TOKEN_HASH = word_hashes([b" ditto "])[0]
_INTERCEPT_INDEX = 0


@dataclass(frozen=True)
class HashedNgrams:
    """All word n-grams up to length ``order``, hashed into ``n_features`` features."""

    order: int = 2
    n_features: int = 2**18

    def of(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature indices and values for the full text, with the intercept first.

        Values are square roots of relative frequencies, so long and short texts have the same norm.
        """
        tokens = word_hashes(_TOKEN_PATTERN.findall(text))
        tokens = np.where(is_run_start(tokens), tokens, _REPEAT_TOKEN_HASH)
        ngrams = np.concatenate(
            [window_hashes(tokens, n + 1) for n in range(self.order)]
        )
        features = np.sort(
            (ngrams % np.uint64(self.n_features - 1)).astype(np.int32) + 1
        )
        starts, counts = find_runs(features)
        values = np.sqrt(counts / max(len(features), 1), dtype=np.float32)
        return np.append(np.int32(_INTERCEPT_INDEX), features[starts]), np.append(
            np.float32(1), values
        )


@dataclass(frozen=True)
class FtrlParams:
    """FTRL hyperparameters: the learning rate ``alpha / (beta + sqrt(n))`` and L1/L2 penalties.

    As in the paper, ``z`` accumulates the adjusted gradients and ``n`` the squared gradients.
    """

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.05
    l2: float = 0.0

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the regularized weights from the accumulators ``z`` and ``n``."""
        thresholded_z = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded_z / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(
        self, state: np.ndarray, features: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update ``state``, whose rows are ``z`` and ``n``, in place from one example."""
        z, n = state[:, features]
        weights = self.weights(z, n)
        gradient = (_sigmoid(weights @ values) - label) * values
        new_n = n + gradient**2
        sigma = (np.sqrt(new_n) - np.sqrt(n)) / self.alpha
        state[:, features] = z + gradient - sigma * weights, new_n


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression model with one weight for each feature of ``ngrams``."""

    ngrams: HashedNgrams
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the probability of label 1, for each row of ``docs``.

        The score depends only on the text. Null or empty text is scored by the intercept alone.
        Rows are scored independently, so ids may be null or duplicated. Texts are never truncated,
        other columns are ignored, and empty input returns no rows.
        """
        texts = docs.select("doc_id", text_bytes().alias("text"))
        return map_column(
            texts, "text", lambda texts: [self._scores(texts)], "score double"
        )

    def keep(self, docs: DataFrame, min_score: float) -> DataFrame:
        """Filter ``docs`` to rows whose :meth:`score` is at least ``min_score``, with all columns.

        Rows are filtered map-side, so no text is shuffled regardless of how many are rejected.
        """

        @F.arrow_udf("double")
        def score_udf(texts: pa.Array) -> pa.Array:
            return self._scores(texts)

        # Marked nondeterministic so that Spark does not push this costly filter below a repartition.
        return docs.filter(score_udf.asNondeterministic()(text_bytes()) >= min_score)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the intercept and all nonzero weights to a new Parquet folder."""
        features = np.union1d([_INTERCEPT_INDEX], np.flatnonzero(self.weights))
        table = pa.table({"feature": features, "weight": self.weights[features]})
        ngram_params = {name: F.lit(value) for name, value in vars(self.ngrams).items()}
        spark.createDataFrame(table).withColumns(ngram_params).write.parquet(folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> QualityModel:
        table = spark.read.parquet(folder).toArrow()
        ngrams = HashedNgrams(table["order"][0].as_py(), table["n_features"][0].as_py())
        weights = np.zeros(ngrams.n_features)
        weights[table["feature"].to_numpy()] = table["weight"].to_numpy()
        return cls(ngrams, weights)

    def _scores(self, texts: pa.Array) -> pa.Array:
        vectors = (self.ngrams.of(text.as_py()) for text in texts)
        margins = (self.weights[features] @ values for features, values in vectors)
        return pa.array(map(_sigmoid, margins), pa.float64())


def train(
    docs: DataFrame,
    labels: DataFrame,
    *,
    ngrams: HashedNgrams = HashedNgrams(),
    ftrl: FtrlParams = FtrlParams(),
    n_epochs: int = 3,
    max_examples: int = 20_000,
    examples_per_task: int = 2_000,
) -> QualityModel:
    """Fit the model on the texts of ``docs``, joined by id to the ``label`` column of ``labels``.

    At most ``max_examples`` documents are used, sampled by a hash of the id, so the model does not
    depend on input partitioning or order. Labels other than 0 and 1 and labels of unknown ids are
    ignored, and conflicting labels resolve to 0. With no training examples, every score is 0.5.
    """
    texts = deduplicate_by_id(docs.select("doc_id", "text"))
    valid_labels = (
        labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
    )
    matched_labels = valid_labels.join(texts, "doc_id", "semi").withColumn(
        "lot", F.xxhash64("doc_id")
    )
    state = np.zeros((2, ngrams.n_features))
    with scratch_scope():
        sample = Snapshot(matched_labels.orderBy("lot", "doc_id").limit(max_examples))
        n_partitions = max(math.ceil(sample.n_rows / examples_per_task), 1)
        sampled_docs = join_to_documents(texts, sample.rows, 4 * sample.n_rows)
        examples = map_column(
            sampled_docs.select("lot", "label", text_bytes().alias("text")),
            "text",
            lambda texts: zip(*map(ngrams.of, texts.to_pylist()), strict=True),
            "features array<int>, values array<float>",
        )
        partition_id = F.pmod("lot", F.lit(n_partitions)).cast("int")
        train_set = (
            examples.repartitionById(n_partitions, partition_id)
            .sortWithinPartitions("lot")
            .persist()
        )
        try:
            for _ in range(n_epochs):
                state = (
                    state + _sum_epoch_updates(train_set, ftrl, state) / n_partitions
                )
        finally:
            train_set.unpersist()
    return QualityModel(ngrams, ftrl.weights(*state))


def _sum_epoch_updates(
    examples: DataFrame, ftrl: FtrlParams, initial_state: np.ndarray
) -> np.ndarray:
    """Run one epoch per partition and sum the state deltas, collecting one row per feature."""

    def run_epoch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = initial_state.copy()
        for batch in batches:
            columns = batch.select(["features", "values", "label"]).columns
            for example in zip(*map(np.asarray, columns), strict=True):
                ftrl.learn(state, *example)
        updated_features = np.flatnonzero((state != initial_state).any(axis=0))
        deltas = (state - initial_state)[:, updated_features]
        yield pa.record_batch(
            [updated_features, *deltas], names=["feature", "pull", "energy"]
        )

    deltas = examples.mapInArrow(
        run_epoch, "feature bigint, pull double, energy double"
    )
    feature, *sums = deltas.groupBy("feature").sum("pull", "energy").toArrow().columns
    total_delta = np.zeros_like(initial_state)
    total_delta[:, feature.to_numpy()] = [column.to_numpy() for column in sums]
    return total_delta


def _sigmoid(margin: float) -> float:
    return 0.5 + 0.5 * math.tanh(margin / 2)
