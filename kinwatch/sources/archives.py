"""Read raw NumPy ``.npz`` archives, each of which stores one graph as parallel arrays.

Tasks stream each archive into blocks with a bounded number of nodes and edges. Summaries, nodes
and edges are plain DataFrame transformations of those blocks, so a large archive can be
distributed across many tasks immediately after decompression.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kinwatch.functions.features import PROFILE_WIDTH
from kinwatch.sources import npz

# Pickle the decoder by value so executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(npz)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SUMMARY_SCHEMA = (
    "archive_id bigint, file_name string, status string,"
    " n_nodes bigint, n_edges bigint, n_foreground bigint, first_row bigint"
)
NODE_ARRAYS_SCHEMA = (
    "features array<array<float>>, label array<int>, is_listed array<boolean>"
)
EDGE_ARRAYS_SCHEMA = "src array<bigint>, dst array<bigint>, edge_type array<int>, edge_timestamp array<int>"

_BLOCKS_PER_CHUNK = 32
_BATCH_BYTES = 2**22
_BATCH_PARTS = 1_000


def read_archive_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the ``.npz`` files at ``path``, using each file's path hash as its ID."""
    reader = spark.read.options(pathGlobFilter="*.npz", recursiveFileLookup=True)
    return reader.load(path, "binaryFile").selectExpr(
        "xxhash64(path) AS archive_id", "path AS file_name", "content"
    )


def unpack(
    archives: DataFrame,
    arrays: Sequence[str] = (NODE_ARRAYS_SCHEMA, EDGE_ARRAYS_SCHEMA),
    width: int = PROFILE_WIDTH,
    rows_per_block: int = 2_000,
) -> DataFrame:
    """Decode ``archives`` into blocks with the array columns declared in ``arrays``.

    An invalid archive never fails the job; it produces one empty block with an error ``status``.
    """
    schema = StructType.fromDDL(", ".join([_SUMMARY_SCHEMA, *arrays]))
    arrow_schema = to_arrow_schema(schema)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            for archive_id, file_name, content in zip(*batch.columns, strict=True):
                status, archive = npz.decode(content.as_py(), width)
                metadata = [archive_id.as_py(), file_name.as_py(), status]
                for block_batch in _iter_block_batches(
                    metadata, archive, arrow_schema, rows_per_block
                ):
                    buffer.append(block_batch)
                    buffered_bytes += block_batch.nbytes
                    if buffered_bytes >= _BATCH_BYTES or len(buffer) >= _BATCH_PARTS:
                        yield pa.concat_batches(buffer)
                        buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.concat_batches(buffer)

    return archives.select("archive_id", "file_name", "content").mapInArrow(
        decode_batches, schema
    )


def unpack_and_rebalance(archives: DataFrame, width: int = PROFILE_WIDTH) -> DataFrame:
    """Decode ``archives`` and repartition the blocks to avoid skew from large archives."""
    n_cores = archives.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(archives.rdd.getNumPartitions(), n_cores)
    return unpack(archives, width=width).repartition(
        n_partitions, "archive_id", "first_row"
    )


def summaries(blocks: DataFrame) -> DataFrame:
    """Return one row per archive with its ``status`` and, if that is 'ok', its counts."""
    return blocks.where("first_row = 0").select(
        "archive_id", "file_name", "status", "n_nodes", "n_edges", "n_foreground"
    )


def nodes(blocks: DataFrame, *carried: str) -> DataFrame:
    """Return the nodes of valid archives; ``node_index`` is zero-based within each archive."""
    return _explode_blocks(
        blocks, "node_index", ["features", "label", "is_listed"], carried
    )


def edges(blocks: DataFrame, *carried: str) -> DataFrame:
    """Return the edges of valid archives, indexed by ``edge_number``.

    ``src`` and ``dst`` are node indexes local to each archive.
    """
    return _explode_blocks(
        blocks, "edge_number", ["src", "dst", "edge_type", "edge_timestamp"], carried
    )


def _explode_blocks(
    blocks: DataFrame, index_col: str, arrays: list[str], carried: Sequence[str]
) -> DataFrame:
    entries = F.posexplode(F.arrays_zip(*arrays)).alias("position", "entry")
    return blocks.select("archive_id", "first_row", entries, *carried).selectExpr(
        "archive_id", f"first_row + position AS {index_col}", "entry.*", *carried
    )


def _iter_block_batches(
    metadata: list,
    archive: npz.ValidArchive | None,
    schema: pa.Schema,
    rows_per_block: int,
) -> Iterator[pa.RecordBatch]:
    """Yield one archive's blocks as record batches, including only the arrays in ``schema``."""
    counts = (
        [archive.n_nodes, archive.n_edges, int(archive.is_listed.sum())]
        if archive
        else [None] * 3
    )
    n_rows = max(*counts[:2], 1) if archive else 1
    chunk_size = _BLOCKS_PER_CHUNK * rows_per_block
    array_fields = [field for field in schema if pa.types.is_list(field.type)]
    column_iters = [
        archive.column(field.name, chunk_size) if archive else iter(())
        for field in array_fields
    ]
    for chunk_start in range(0, n_rows, chunk_size):
        block_starts = np.arange(
            chunk_start, min(chunk_start + chunk_size, n_rows), rows_per_block
        )
        summary_columns = [
            *([value] * len(block_starts) for value in (*metadata, *counts)),
            block_starts,
        ]
        array_columns = [
            _to_list_array(
                next(column_iter, np.empty((0, 1))),
                block_starts - chunk_start,
                field.type,
            )
            for column_iter, field in zip(column_iters, array_fields, strict=True)
        ]
        yield pa.record_batch([*summary_columns, *array_columns], schema=schema)


def _to_list_array(
    values: np.ndarray, starts: np.ndarray, list_type: pa.ListType
) -> pa.ListArray:
    """Split ``values`` into Arrow lists at row offsets ``starts``, avoiding per-row objects."""
    if pa.types.is_list(list_type.value_type):
        items = _to_list_array(
            values.ravel(),
            np.arange(len(values)) * values.shape[1],
            list_type.value_type,
        )
    else:
        with np.errstate(over="ignore"):
            items = values.real.astype(list_type.value_type.to_pandas_dtype()).ravel()
    offsets = np.append(np.minimum(starts, len(values)), len(values)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, items, list_type)
