import pytest

from kinwatch.llm.corpus import deduplicate_by_id
from tests.compare import assert_same_rows
from tests.llm.corpora import make_documents, get_executed_plan

KEPT_ROWS = [(1, "alone"), (2, "b"), (3, ""), (4, None), (5, None)]
DROPPED_ROWS = [(2, "a"), (2, "b"), (2, None), (3, None), (4, None), (None, "no id")]


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
def test_keeps_max_text_per_id_and_preserves_columns(request, session):
    spark = request.getfixturevalue(session)
    result = deduplicate_by_id(make_documents(spark, DROPPED_ROWS + KEPT_ROWS))
    expected = make_documents(spark, KEPT_ROWS)
    assert result.dtypes == expected.dtypes
    assert_same_rows(result.collect(), expected.collect())


def test_rows_with_unique_ids_are_not_shuffled(spark):
    plan = get_executed_plan(
        deduplicate_by_id(make_documents(spark, DROPPED_ROWS + KEPT_ROWS))
    )
    plan_prefix, anti_join, _ = plan.partition("LeftAnti")
    assert anti_join and "BroadcastHashJoin" in plan_prefix
    assert "Exchange" not in plan_prefix
