"""Base class and deduplication helper for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kinwatch.session import create_child_session, bind_to_session
from kinwatch.sources.scratch import scratch_scope

# Duplicates can arrive arbitrarily late, so state never expires. Keep it on disk, not on the heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
}


def deduplicate_stream(stream: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate on ``keys`` without a watermark, emitting each key in its first batch.

    Only keys are kept in state. Rows are first deduplicated per input partition, which spreads a
    hot key over many tasks and sends at most one row per partition to the task that owns the key.
    """
    salted = stream.withColumn("_salt", F.spark_partition_id())
    return (
        salted.dropDuplicates([*keys, "_salt"]).drop("_salt").dropDuplicates(list(keys))
    )


class StreamJob(ABC):
    """Base class for streaming jobs that keep their tables and checkpoint in one shared ``folder``.

    Spark replays an interrupted batch with the same batch id and rows, and :meth:`store`
    overwrites any earlier output for that id. Restarting a job on the same folder therefore
    neither loses nor duplicates rows. There is no watermark, so late rows are never dropped.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, such as deduplication."""
        return stream

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch to the job's tables. Snapshot ``batch_df`` to read it twice."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result. Safe to call while the stream is running."""

    def start(
        self,
        stream: DataFrame,
        interval: str | None = None,
        after_batch: Callable[[int], object] = lambda batch_id: None,
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval`` or, by default, with ``availableNow``."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                self.store(batch_df, batch_id)
                after_batch(batch_id)

        stream = bind_to_session(
            create_child_session(self.spark, _ROCKSDB_STATE_CONF), stream
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(stream)
            .writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all data received since the last run, then return the current result."""
        self.start(stream).awaitTermination()
        return self.read()
