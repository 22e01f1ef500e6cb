"""Query helpers that load a graph or create a warehouse from a data directory."""

from __future__ import annotations

import uuid
from typing import Any

from pyspark.sql import SparkSession

from kinwatch.graph.model import Graph
from kinwatch.plans.features import build_graph_features, merge_features
from kinwatch.settings import Settings
from kinwatch.sources.scratch import create_scratch_folder
from kinwatch.sources.tables import CONTACT_EDGES, USER_NODES
from kinwatch.sources.warehouse import Warehouse


def read_graph(spark: SparkSession, data_dir: str) -> Graph:
    return Graph(USER_NODES.read(spark, data_dir), CONTACT_EDGES.read(spark, data_dir))


def create_warehouse(spark: SparkSession, **settings: Any) -> Warehouse:
    """Create an empty warehouse with its own directory and database."""
    database = f"kinwatch_{uuid.uuid4().hex}"
    return Warehouse(
        spark, Settings(create_scratch_folder(spark, "warehouse"), database, **settings)
    )


def create_graph_warehouse(
    spark: SparkSession, data_dir: str, **settings: Any
) -> Warehouse:
    """Create a warehouse and register the input files in place as its node and edge tables."""
    warehouse = create_warehouse(spark, **settings)
    table_names = warehouse.names
    for name, table in (
        (table_names.nodes, USER_NODES),
        (table_names.edges, CONTACT_EDGES),
    ):
        warehouse.register(
            name, table.path(data_dir), table.read(spark, data_dir).schema
        )
    return warehouse


def create_merged_warehouse(
    spark: SparkSession, data_dir: str, **settings: Any
) -> Warehouse:
    """Create a warehouse and run the graph feature and merge jobs in it."""
    warehouse = create_graph_warehouse(spark, data_dir, **settings)
    build_graph_features(warehouse)
    merge_features(warehouse)
    return warehouse
