"""Test cross-block community moves: shuffled data and hubs too large for a single block."""

import numpy as np

from kinwatch.functions.chance import derive_seed, sampling_hash
from kinwatch.functions.vectors import hash_ids
from tests.compare import column_by_key
from tests.datasets import make_graph


def test_numpy_sampling_hash_matches_spark_sql(spark):
    ids = [-(2**63), -1, 0, 7, 2**63 - 1]
    hashed_df = make_graph(spark, ids, []).ids.withColumn(
        "ticket", sampling_hash("node_id", "move 3", 5)
    )
    numpy_hashes = hash_ids(np.array(ids), derive_seed(spark, "move 3", 5)).tolist()
    assert column_by_key(hashed_df, "ticket") == dict(
        zip(ids, numpy_hashes, strict=True)
    )
