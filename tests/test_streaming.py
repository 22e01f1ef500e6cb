"""Test that streaming jobs match batch results across micro-batches, failures and restarts."""

from datetime import UTC, datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from kinwatch.operators import forest
from kinwatch.operators.updates import get_known_user_ids
from kinwatch.plans import training
from kinwatch.queries import deliveries_sql
from kinwatch.queries.inputs import create_merged_warehouse
from kinwatch.settings import ModelSettings
from kinwatch.sources.incremental import IncrementalTable
from kinwatch.sources.tables import (
    CONTACT_EDGES,
    EDGE_FEED,
    MODEL_SCORES,
    NODE_UPDATES,
    USER_NODES,
)
from kinwatch.streaming.edges import (
    ActivityMonitor,
    ComponentTracker,
    DegreeTracker,
    EdgeIngest,
)
from kinwatch.streaming.scores import RunMetricsTracker, UpdateScorer
from tests.compare import assert_matches_sql, assert_same_rows, index_by_key
from tests.datasets import read_rows, write_file, write_tables


@pytest.fixture
def users(spark, odd_dir):
    return get_known_user_ids(
        USER_NODES.read(spark, odd_dir), NODE_UPDATES.read(spark, odd_dir)
    )


@pytest.fixture
def run_with_a_crash(spark, odd_dir, tmp_path):
    """Stream a table as three files, fail between the second batch's write and commit, then restart."""

    def run(job_factory, table):
        rows = read_rows(odd_dir, table.name)
        job_dir = str(tmp_path / "job")

        def add_source_file(part):
            path = tmp_path / f"{table.name}.parquet" / f"part-{part}.parquet"
            write_file(path, table.name, rows[part::3])
            return table.stream(spark, str(tmp_path), files_per_batch=1)

        failing_job = job_factory(job_dir)
        original_store = failing_job.store

        def store_and_fail(batch_df, batch_id):
            original_store(batch_df, batch_id)
            if batch_id == 1:
                raise RuntimeError("stopped")

        failing_job.store = store_and_fail
        add_source_file(2)
        with pytest.raises(StreamingQueryException, match="stopped"):
            failing_job.catch_up(add_source_file(0))
        restarted_job = job_factory(job_dir)
        restarted_job.catch_up(add_source_file(1))
        return restarted_job

    return run


def test_edge_ingest_recovers_from_crash(run_with_a_crash, users, odd_dir):
    job = run_with_a_crash(lambda job_dir: EdgeIngest(users, job_dir), EDGE_FEED)
    assert_matches_sql(job.read(), deliveries_sql.FEED_EDGE_STATUS, odd_dir)
    assert {row.status for row in job.quarantine.read().collect()} == {
        "null_end",
        "unknown_end",
    }


@pytest.mark.parametrize(
    "tracker, sql",
    [
        (DegreeTracker, deliveries_sql.CURRENT_DEGREES),
        (ComponentTracker, deliveries_sql.CURRENT_COMPONENTS),
    ],
    ids=["degrees", "components"],
)
def test_graph_trackers_recover_from_crash(
    spark, run_with_a_crash, users, odd_dir, tracker, sql
):
    contacts = CONTACT_EDGES.read(spark, odd_dir)
    job = run_with_a_crash(lambda job_dir: tracker(users, contacts, job_dir), EDGE_FEED)
    assert_matches_sql(job.read(), sql, odd_dir)


def test_activity_monitor_recovers_from_crash(spark, run_with_a_crash, odd_dir):
    job = run_with_a_crash(lambda job_dir: ActivityMonitor(spark, job_dir), EDGE_FEED)
    assert_matches_sql(job.read(), deliveries_sql.DAILY_ACTIVITY, odd_dir)


def test_run_metrics_tracker_recovers_from_crash(spark, run_with_a_crash, odd_dir):
    job = run_with_a_crash(
        lambda job_dir: RunMetricsTracker(spark, job_dir), MODEL_SCORES
    )
    assert_matches_sql(job.read(), deliveries_sql.RUN_CONFUSION, odd_dir)


def test_update_scorer_recovers_from_crash(spark, run_with_a_crash, odd_dir):
    warehouse = create_merged_warehouse(
        spark, odd_dir, model=ModelSettings(num_trees=20, max_depth=4)
    )
    training.train_final_model(warehouse)
    job = run_with_a_crash(
        lambda job_dir: UpdateScorer(warehouse, job_dir), NODE_UPDATES
    )

    features_by_node = {
        node: row[1:]
        for node, row in index_by_key(warehouse.read("graph_features")).items()
    }
    min_pagerank = min(values[1] for values in features_by_node.values())
    updates = NODE_UPDATES.read(spark, odd_dir).drop("changed_at").distinct()
    valid_updates = forest.filter_valid_rows(
        updates.filter("node_id IS NOT NULL")
    ).collect()
    assert any(row.node_id not in features_by_node for row in valid_updates)
    inputs = spark.createDataFrame(
        [
            (
                *row,
                *features_by_node.get(
                    row.node_id, (row.node_id, min_pagerank, 0, 0, 0)
                ),
            )
            for row in valid_updates
        ],
        f"update_id bigint, {warehouse.read('merged_features').schema.toDDL()}",
    )
    expected = forest.with_scores(training.load_model(warehouse), inputs)
    assert_same_rows(
        job.read().collect(), expected.select(job.read().columns).collect()
    )
    assert job.rejected.read().count() == updates.count() - len(valid_updates)

    for operator_id in (0, 1):
        state = spark.read.load(
            f"{job.folder}/checkpoint", "statestore", operatorId=operator_id
        )
        assert "update_id" in state.schema.simpleString()
        assert "features" not in state.schema.simpleString()


def test_duplicate_events_are_pre_deduplicated_with_salted_shuffle(spark, tmp_path):
    logged_at = datetime(2024, 1, 5, tzinfo=UTC)
    feed = [(7, 7, 2, 0, 731, logged_at)] * 30_000 + [(8, 7, 3, 0, 700, logged_at)]
    job = ActivityMonitor(spark, str(tmp_path / "job"))
    query = job.start(EDGE_FEED.stream(spark, write_tables(tmp_path, edge_feed=feed)))
    query.awaitTermination()
    assert_same_rows(job.read().collect(), [(logged_at.date(), 0, 2, 1, 700)])
    first_shuffle = (
        query._jsq.explainInternal(False).rpartition("Exchange")[2].splitlines()[0]
    )
    assert "_salt" in first_shuffle


def add_up(rows):
    return rows.groupBy("id").agg(F.sum("n").alias("n"))


def test_small_batch_compaction_keeps_large_base_and_deletes_stale_dirs(
    spark, tmp_path
):
    def open_table():
        schema = "id bigint, n bigint"
        return IncrementalTable(
            spark, str(tmp_path), schema, add_up, key="id", batches_per_fold=2
        )

    batch_df = spark.range(1, numPartitions=1).withColumn("n", F.lit(1))
    previous_run_table = open_table()
    table = open_table()
    previous_run_table.start_from(lambda: spark.range(50_000).withColumn("n", F.lit(1)))
    previous_run_table.add(batch_df)
    for _ in range(6):
        table.add(batch_df)
    assert table.read().agg(F.count("*"), F.max("n")).first() == (50_000, 8)
    remaining_dirs = sorted(
        path.name.replace("-0000000", " ") for path in tmp_path.iterdir()
    )
    assert remaining_dirs == [
        "base 0",
        *(f"batch {n}" for n in (0, 4, 5, 6)),
        "changes 4",
        "changes 6",
    ]


@pytest.mark.parametrize("key", [None, "id"])
def test_compaction_and_batch_replays_preserve_totals(spark, tmp_path, key):
    def make_counts(n_rows):
        return spark.range(n_rows).withColumn("n", F.lit(1))

    schema = "id bigint, n bigint"
    table = IncrementalTable(
        spark, str(tmp_path), schema, add_up, key=key, batches_per_fold=2
    )
    assert table.read().collect() == []
    table.start_from(lambda: make_counts(1))
    for batch_id in (0, 1, 2, 2, 3, 4, 4):
        table.start_from(lambda: make_counts(99))
        table.add(make_counts(2), batch_id)
    assert_same_rows(table.read().collect(), [(0, 6), (1, 5)])
    assert_same_rows(table.parts(before=4).collect(), [(0, 5), (1, 4)])
