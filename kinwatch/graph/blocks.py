"""Hash-partitioned node blocks for algorithms with too many iterations to afford a row per arc.

Each row holds a whole vector. A block's arcs are cached as index vectors, and each step cogroups
them with the vectors that the blocks exchanged in the previous step. Sender and receiver establish
a vector's element order once, so a step shuffles values without their ids.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from kinwatch.functions.packing import compress_vector, decompress_vector
from kinwatch.functions.vectors import hash_ids
from kinwatch.session import (
    bind_to_session,
    choose_num_partitions,
    create_sized_session,
)

ARCS_PER_BLOCK = 1_000_000

_VECTOR_ARROW_TYPES = {
    "block": pa.int32(),
    "sender": pa.int64(),
    "name": pa.string(),
    "kind": pa.string(),
    "length": pa.int64(),
    "content": pa.binary(),
    "figure": pa.float64(),
}
_VECTOR_SCHEMA = from_arrow_schema(pa.schema(_VECTOR_ARROW_TYPES))
# Without this, every step's shuffle files stay on disk until the loop finishes.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True
}


class Block:
    """A block's state during one step: its named input vectors and its outgoing messages."""

    def __init__(self, block_id: int, n_blocks: int, *tables: pa.Table):
        self.number, self.n_blocks = block_id, n_blocks
        self._parts: dict[str, dict[int, np.ndarray]] = defaultdict(dict)
        self._sent: list[tuple] = []
        for table in filter(len, tables):
            metadata = (
                table[column].to_pylist()
                for column in ("name", "sender", "kind", "length")
            )
            for name, sender, dtype, length, payload in zip(
                *metadata, table["content"], strict=True
            ):
                self._parts[name][sender] = self._vector(
                    payload, np.dtype(dtype), length
                )

    def __getitem__(self, name: str) -> np.ndarray:
        """Concatenate the vectors with this name in sender order; empty if none were received."""
        parts = [part for _, part in sorted(self._parts[name].items())]
        return np.concatenate([np.empty(0, np.int64), *parts])

    def sizes(self, name: str) -> np.ndarray:
        """Return the number of values received from each block under this name."""
        return np.array(
            [len(self._parts[name].get(sender, ())) for sender in range(self.n_blocks)]
        )

    def home(self, ids: np.ndarray) -> np.ndarray:
        """Return the block that each id hashes to."""
        return hash_ids(ids) % self.n_blocks

    def by_home(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices that stably sort ``ids`` by block, and the id count per block."""
        block_ids = self.home(ids)
        order = np.argsort(_downcast_integers(block_ids), kind="stable")
        return order, np.bincount(block_ids, minlength=self.n_blocks)

    def keep(self, **vectors: np.ndarray) -> None:
        """Retain vectors for this block's next step."""
        for name, vector in vectors.items():
            self._post(self.number, name, _downcast_integers(vector))

    def send(self, sizes: np.ndarray, **vectors: np.ndarray) -> None:
        """Split each vector into consecutive chunks of these ``sizes`` and send one per block."""
        for name, vector in vectors.items():
            for receiver, chunk in enumerate(
                np.split(_downcast_integers(vector), np.cumsum(sizes)[:-1])
            ):
                self._post(receiver, name, chunk)

    def send_home(self, ids: np.ndarray, **vectors: np.ndarray) -> None:
        """Route each value to the block that owns the corresponding id."""
        order, sizes = self.by_home(ids)
        self.send(sizes, **{name: vector[order] for name, vector in vectors.items()})

    def send_to_all(self, **vectors: np.ndarray) -> None:
        """Broadcast small vectors to every block."""
        for name, vector in vectors.items():
            for receiver in range(self.n_blocks):
                self._post(receiver, name, vector)

    def report(self, **metrics: float) -> None:
        """Emit metrics that :func:`reported_metric` reads from the step's output."""
        for name, value in metrics.items():
            self._sent.append(
                (self.number, self.number, name, "f8", 0, b"", float(value))
            )

    def sent(self) -> pa.Table:
        columns = (
            zip(*self._sent, strict=True)
            if self._sent
            else [()] * len(_VECTOR_ARROW_TYPES)
        )
        arrays = map(pa.array, columns, _VECTOR_ARROW_TYPES.values())
        return pa.table(list(arrays), names=list(_VECTOR_ARROW_TYPES))

    def _post(self, receiver: int, name: str, vector: np.ndarray) -> None:
        if len(vector):
            dtype = vector.dtype.str
            payload = self._content(vector)
            self._sent.append(
                (receiver, self.number, name, dtype, len(vector), payload, None)
            )

    def _content(self, vector: np.ndarray) -> bytes:
        return vector.tobytes()

    def _vector(self, payload: pa.Scalar, dtype: np.dtype, length: int) -> np.ndarray:
        return np.frombuffer(payload.as_buffer(), dtype)


class CompressingBlock(Block):
    """A block that compresses its vectors, trading a little CPU time for a smaller shuffle."""

    def _content(self, vector: np.ndarray) -> bytes:
        return compress_vector(vector)

    def _vector(self, payload: pa.Scalar, dtype: np.dtype, length: int) -> np.ndarray:
        return (
            decompress_vector(payload.as_py(), dtype, length)
            if length
            else np.empty(0, dtype)
        )


class Blocks:
    """A set of blocks sized for ``n_arcs`` arcs, with one block per partition."""

    _block_type: type[Block] = Block

    def __init__(
        self, spark: SparkSession, n_arcs: int, overrides: dict[str, Any] | None = None
    ):
        # Use at least two blocks: Spark would reshuffle a single partition before every cogroup.
        self._n_blocks = max(2, choose_num_partitions(spark, n_arcs, ARCS_PER_BLOCK))
        settings = {
            "spark.sql.shuffle.partitions": self._n_blocks,
            **_SHUFFLE_CLEANUP_CONF,
        }
        self._session = create_sized_session(
            spark, n_arcs, settings | (overrides or {})
        )
        self._fixed: DataFrame | None = None

    def pack(
        self,
        df: DataFrame,
        partition_key: Column,
        func: Callable[[Block, pa.Table], None],
    ) -> DataFrame:
        """Hash ``df`` into blocks by ``partition_key`` and return the vectors ``func`` sends."""
        n_blocks = self._n_blocks
        block_cls = self._block_type

        def process_group(key, table):
            block = block_cls(key[0].as_py(), n_blocks)
            func(block, table)
            return block.sent()

        block_id = F.pmod(
            F.xxhash64(partition_key.cast("bigint")), F.lit(n_blocks)
        ).cast("int")
        keyed_df = bind_to_session(self._session, df).withColumn("block", block_id)
        return self._grouped(keyed_df).applyInArrow(process_group, _VECTOR_SCHEMA)

    def deal(self, df: DataFrame, func: Callable[[Block, pa.Table], None]) -> DataFrame:
        """Apply ``func`` to chunks of ``df`` without a shuffle and return the vectors it sends."""
        n_blocks = self._n_blocks
        block_cls = self._block_type

        def process_partition(batches):
            first_sender = TaskContext.get().partitionId() << 32
            for sender, chunk in enumerate(_coalesce_batches(batches), first_sender):
                sender_block = block_cls(sender, n_blocks)
                func(sender_block, chunk)
                yield from sender_block.sent().to_batches()

        return bind_to_session(self._session, df).mapInArrow(
            process_partition, _VECTOR_SCHEMA
        )

    @contextmanager
    def holding(self, vectors: DataFrame) -> Iterator[None]:
        """Cache ``vectors`` by block so that steps in this context read them without a shuffle."""
        cached_vectors = self._fixed = (
            self._placed(vectors).sortWithinPartitions("block").persist()
        )
        try:
            yield
        finally:
            self._fixed = None
            cached_vectors.unpersist()

    @contextmanager
    def rereading(self, vectors: DataFrame) -> Iterator[None]:
        """Expose ``vectors`` uncached to steps in this context; a job shuffles them only once."""
        self._fixed = self._placed(vectors)
        try:
            yield
        finally:
            self._fixed = None

    def step(
        self, func: Callable[[Block], None], vectors: DataFrame | None = None
    ) -> DataFrame:
        """Run ``func`` on each block with its incoming ``vectors`` and return the vectors sent."""

        def run_block(block: Block) -> pa.Table:
            func(block)
            return block.sent()

        return self.unpack(run_block, vectors, _VECTOR_SCHEMA)

    def unpack(
        self,
        func: Callable[[Block], pa.Table],
        vectors: DataFrame | None,
        schema: StructType | str,
    ) -> DataFrame:
        """Convert ``vectors`` to rows with the given ``schema`` by applying ``func`` per block."""
        n_blocks = self._n_blocks
        block_cls = self._block_type

        def process_cogroup(key, received_table, static_table):
            return func(
                block_cls(key[0].as_py(), n_blocks, received_table, static_table)
            )

        def process_group(key, table):
            return func(block_cls(key[0].as_py(), n_blocks, table))

        if self._fixed is None:
            return self._grouped(vectors).applyInArrow(process_group, schema)
        static_groups = self._fixed.toDF(*self._fixed.columns).groupBy("block")
        if vectors is None:
            return static_groups.applyInArrow(process_group, schema)
        return (
            self._grouped(vectors)
            .cogroup(static_groups)
            .applyInArrow(process_cogroup, schema)
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(self._n_blocks, F.col("block"))

    def _grouped(self, df: DataFrame) -> GroupedData:
        return self._placed(df).groupBy("block")


def reported_metric(name: str) -> Column:
    """Select each block's value of the named metric, for aggregation over a step's output."""
    return F.when(F.col("name") == name, F.col("figure"))


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Merge consecutive batches until they reach ``ARCS_PER_BLOCK`` rows or the input ends."""
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += batch.num_rows
        if n_rows >= ARCS_PER_BLOCK:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(buffer)


def _downcast_integers(vector: np.ndarray) -> np.ndarray:
    """Downcast a signed integer vector to the smallest signed dtype that fits all its values."""
    if vector.dtype.kind != "i":
        return vector
    lower_bound = min(int(vector.min(initial=0)), -1 - int(vector.max(initial=0)))
    return vector.astype(np.min_scalar_type(lower_bound), copy=False)
