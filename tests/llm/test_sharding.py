import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from kinwatch.llm import queries
from kinwatch.llm.sharding import (
    SlotMapStore,
    find_moved_records,
    place,
    with_slot_keys,
    write_shards,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import runs_python, read_columns, with_clashing_columns


def assert_contiguous_positions(rows, position_col="position"):
    by_shard = defaultdict(list)
    for row in rows:
        by_shard[row["shard"]].append(row[position_col])
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in by_shard.values()
    )


def shard_sizes(df, slot_map):
    sizes = dict(df.groupBy(slot_map.shard(F.col("id"))).sum("size").collect())
    assert set(sizes) == set(range(slot_map.n_shards))
    return sorted(sizes.values())


@pytest.fixture
def store(spark, tmp_path):
    return SlotMapStore(spark, str(tmp_path / "map"))


@pytest.fixture
def records(spark):
    return spark.range(40_000).withColumn(
        "size", F.expr("if(id % 500 = 0, 20000, id % 97)")
    )


def test_shard_sizes_are_balanced(records, store):
    sizes = shard_sizes(records, store.rebalance(records, "id", "size", 24))
    assert sizes[-1] <= 1.002 * sizes[0]


def test_rebalance_updates_stored_map_with_minimal_data_movement(records, store):
    assert store.load() is None
    initial_map = store.rebalance(records, "id", "size", 10)
    assert store.rebalance(records, "id", "size", 10).shards == initial_map.shards

    expanded_map = store.rebalance(records, "id", "size", 11)
    sizes = shard_sizes(records, expanded_map)
    assert sizes[-1] <= 1.01 * sizes[0]
    moved_df = (
        find_moved_records(records, "id", initial_map, expanded_map)
        .groupBy("shard")
        .sum("size")
    )
    assert [shard for shard, _ in moved_df.collect()] == [10]

    reduced_map = store.rebalance(records, "id", "size", 8)
    assert (
        find_moved_records(records, "id", expanded_map, reduced_map)
        .agg(F.min("old_shard"))
        .first()[0]
        == 8
    )
    assert [store.load(1), store.load(3), store.load()] == [
        initial_map,
        expanded_map,
        reduced_map,
    ]
    assert reduced_map.version == 4


def test_rebalance_corrects_skewed_growth(records, store):
    initial_map = store.rebalance(records, "id", "size", 6)
    skewed_size = F.when(
        initial_map.shard(F.col("id")) == 2, 3 * F.col("size")
    ).otherwise(F.col("size"))
    skewed_df = records.withColumn("size", skewed_size)
    new_map = store.rebalance(skewed_df, "id", "size", 6)
    sizes = shard_sizes(skewed_df, new_map)
    assert sizes[-1] <= 1.01 * sizes[0]
    assert find_moved_records(skewed_df, "id", initial_map, new_map).select(
        "old_shard"
    ).distinct().collect() == [(2,)]


def test_write_shards_preserves_edge_case_rows(spark, store, tmp_path):
    rows = [(None, 5), (None, None), (1, 0), (2, 9), (2, 9), (-(2**63), 2**40)]
    input_df = with_clashing_columns(
        spark.createDataFrame(rows, "id bigint, size bigint")
    )
    write_shards(
        input_df,
        "id",
        store.rebalance(input_df, "id", "size", 3),
        str(tmp_path / "shards"),
    )
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(written_df.select("id", "size").collect(), rows)
    assert_contiguous_positions(written_df.collect())


@pytest.mark.parametrize("crowded_id", [None, -1])
def test_hot_key_is_distributed_across_slots(spark, store, crowded_id):
    key = F.when(F.col("id") < 3000, crowded_id).otherwise(F.col("id"))
    keyed_df = with_slot_keys(
        spark.range(9000).select(key.alias("id"), F.lit(10).alias("size")), "id"
    )
    slot_map = store.rebalance(keyed_df, "slot_key", "size", 24)
    assigned_df = place(keyed_df, "slot_key", slot_map).withColumn(
        "by_id", slot_map.shard(F.col("id"))
    )
    rows = assigned_df.collect()

    assert len(rows) == 9000 and not runs_python(assigned_df)
    assert_contiguous_positions(rows)
    assert max(Counter(row["virtual_slot"] for row in rows).values()) < 200
    assert max(Counter(row["shard"] for row in rows).values()) <= 1.01 * 9000 / 24
    assert all(row["shard"] == row["by_id"] for row in rows if row["id"] != crowded_id)


def test_empty_input_produces_uniform_slot_map(records, store):
    slot_map = store.rebalance(records.limit(0), "id", "size", 4, n_slots=8)
    assert slot_map.shards == (0, 1, 2, 3) * 2
    assert place(records.limit(0), "id", slot_map).collect() == []
    assert with_slot_keys(records.limit(0), "id").collect() == []


def test_query_assigns_every_document_without_python_udfs(spark, medium_dir):
    result_df = queries.shard_assignment(spark, medium_dir)
    assert not runs_python(result_df)
    rows = read_columns(medium_dir, "documents", "doc_id", "text")
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [
        (doc_id, len(data) + 8, zlib.crc32(data), "bytes") for doc_id, data in texts
    ]
    assert_same_rows([row[:4] for row in result_df.collect()], expected)
    assert_contiguous_positions(result_df.collect(), "slot")
    sizes = dict(result_df.groupBy("shard").sum("size").collect())
    assert set(sizes) == set(range(24)) and max(sizes.values()) <= 1.01 * min(
        sizes.values()
    )
