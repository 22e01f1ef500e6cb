"""Test that results are unchanged when executors lose all shuffle and cached data mid-job."""

import pytest

from kinwatch.llm import queries
from tests.compare import assert_same_rows
from tests.test_executor_loss import executors_failing


@pytest.mark.parametrize(
    "query",
    [queries.jaccard_join, queries.repeated_passages, queries.quality_scores],
    ids=lambda query: query.__name__,
)
def test_lost_shuffles_and_caches_are_recomputed(shuffling_spark, small_dir, query):
    expected = query(shuffling_spark, small_dir).collect()
    with executors_failing(shuffling_spark):
        assert_same_rows(query(shuffling_spark, small_dir).collect(), expected)
