"""Input table definitions and schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

NODE_SCHEMA = "node_id bigint, features array<float>, label int"
EDGE_SCHEMA = "src bigint, dst bigint, edge_type int, edge_timestamp int"

# Limit files per micro-batch so that little work is lost if a stream stops during a backlog.
FILES_PER_BATCH = 256


@dataclass(frozen=True)
class InputTable:
    """A Parquet file or directory named ``<name>.parquet`` inside a data directory."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int = FILES_PER_BATCH
    ) -> DataFrame:
        """Read the table as a stream: existing files first, then new files as they arrive."""
        reader = spark.readStream.schema(self.schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        # The file source accepts a single file only via a glob; this one also matches a directory.
        return reader.parquet(f"{self.path(data_dir).removesuffix('t')}[t]")


USER_NODES = InputTable("user_nodes", NODE_SCHEMA)
CONTACT_EDGES = InputTable("contact_edges", EDGE_SCHEMA)
SPLIT_MASKS = InputTable("split_masks", "node_id bigint, split string")
GRAPH_ARCHIVES = InputTable(
    "graph_archives", "archive_id bigint, file_name string, content binary"
)
MODEL_SCORES = InputTable(
    "model_scores",
    "node_id bigint, run_id bigint, label int, prediction double, score double",
)
EDGE_FEED = InputTable(
    "edge_feed", f"edge_id bigint, {EDGE_SCHEMA}, logged_at timestamp"
)
VERDICT_DAYS = InputTable("verdict_days", "node_id bigint, verdict_day int")
NODE_UPDATES = InputTable(
    "node_updates", f"update_id bigint, {NODE_SCHEMA}, changed_at timestamp"
)
