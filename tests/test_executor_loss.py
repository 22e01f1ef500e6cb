"""Results stay exact when executors lose all shuffle output and cached blocks mid-job."""

import threading
from contextlib import contextmanager

import pytest

from kinwatch.queries import deliveries, evaluation, exposure, modeling, preparation
from tests.compare import assert_matches_sql
from tests.test_sql_agreement import REFERENCE_SQL


@contextmanager
def executors_failing(spark):
    """Simulate executor loss by dropping all shuffle output and cached blocks every few stages."""
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    stop_event = threading.Event()
    failure_stage_ids = []

    def inject_failures():
        while not stop_event.wait(0.002):
            stage_id = max(
                spark.sparkContext.statusTracker().getActiveStageIds(), default=0
            )
            if stage_id > max(failure_stage_ids, default=0) + 2:
                failure_stage_ids.append(stage_id)
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                for rdd_id in jsc.getPersistentRDDs().keys():
                    spark_env.blockManager().master().removeRdd(rdd_id, False)

    injector_thread = threading.Thread(target=inject_failures)
    injector_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        injector_thread.join()
    assert failure_stage_ids


@pytest.mark.parametrize(
    "query",
    [
        modeling.build_graph_features,
        exposure.hops_to_fraud,
        preparation.induced_subgraph,
        evaluation.score_deciles,
        deliveries.stream_degrees,
    ],
    ids=lambda query: query.__name__,
)
def test_lost_shuffles_and_caches_are_recomputed(split_spark, small_dir, query):
    with executors_failing(split_spark):
        assert_matches_sql(
            query(split_spark, small_dir), REFERENCE_SQL[query], small_dir
        )
