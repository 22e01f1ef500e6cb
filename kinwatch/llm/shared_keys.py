"""Find duplicate fingerprints across a large corpus.

A corpus has far more fingerprints than documents, and most are unique. Records are therefore
shuffled as packed binary blobs, and only those with duplicate keys are materialized as rows. A key
that repeats within a task is already known to be a duplicate, so only one of its records goes to
the key's hash bucket and the rest are distributed round-robin. This avoids skew from hot keys.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from kinwatch.llm.arrays import is_run_start, find_runs
from kinwatch.session import get_shuffle_partitions

_RECORDS_PER_CHUNK = 1_000_000
_RECORDS_PER_BUCKET = 2_000_000


def find_duplicate_key_records(
    df: DataFrame,
    extract_records: Callable[..., Iterable[tuple]],
    payload_dtypes: dict[str, type],
    estimated_records: int,
) -> DataFrame:
    """Return all records whose ``key`` occurs more than once, with their payload columns.

    ``extract_records`` takes the values of one row and yields tuples: an array of uniformly
    distributed 64-bit keys, followed by an array or scalar for each payload column.
    ``payload_dtypes`` maps those columns to their NumPy types. ``estimated_records``, the
    approximate total record count, determines the number of buckets.
    """
    record_dtype = np.dtype(
        [("key", np.int64), *payload_dtypes.items(), ("is_shared", bool)]
    )
    columns = record_dtype.names[:-1]
    n_partitions = get_shuffle_partitions(df.sparkSession)
    n_buckets = n_partitions * max(
        math.ceil(estimated_records / _RECORDS_PER_BUCKET / n_partitions), 1
    )

    def iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for row in zip(*batch.columns, strict=True):
                for keys, *values in extract_records(*(value.as_py() for value in row)):
                    records = np.zeros(len(keys), record_dtype)
                    for name, value in zip(columns, (keys, *values), strict=True):
                        records[name] = value
                    yield records

    def pack_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(iter_records(batches), record_dtype):
            yield _pack_by_bucket(chunk, n_buckets)

    def select_duplicates(packed_table: pa.Table) -> pa.Table:
        records = np.frombuffer(
            b"".join(packed_table["records"].to_pylist()), record_dtype
        )
        duplicates = records[
            records["is_shared"] | _mark_duplicate_keys(records["key"])[0]
        ]
        return pa.table({name: duplicates[name] for name in columns})

    schema = pa.schema(
        [(name, pa.from_numpy_dtype(record_dtype[name])) for name in columns]
    )
    # Sort so that a retried task produces identical packed records.
    sorted_df = df.sortWithinPartitions(*df.columns)
    packed_df = sorted_df.mapInArrow(pack_records, "bucket int, records binary")
    by_bucket = packed_df.repartitionById(n_partitions, "bucket").groupBy("bucket")
    return by_bucket.applyInArrow(select_duplicates, from_arrow_schema(schema))


def _iter_chunks(
    record_arrays: Iterator[np.ndarray], record_dtype: np.dtype
) -> Iterator[np.ndarray]:
    buffer = bytearray()
    for records in record_arrays:
        buffer += records.tobytes()
        if len(buffer) >= _RECORDS_PER_CHUNK * record_dtype.itemsize:
            yield np.frombuffer(buffer, record_dtype)
            buffer = bytearray()
    if buffer:
        yield np.frombuffer(buffer, record_dtype)


def _pack_by_bucket(chunk: np.ndarray, n_buckets: int) -> pa.RecordBatch:
    """Serialize the records in ``chunk`` into one row per non-empty bucket."""
    chunk["is_shared"], is_first = _mark_duplicate_keys(chunk["key"])
    buckets = np.where(is_first, chunk["key"], np.arange(len(chunk))) % n_buckets
    buckets = buckets.astype(np.min_scalar_type(n_buckets))
    order = np.argsort(buckets, kind="stable")
    starts, _ = find_runs(buckets[order])
    blobs = [records.tobytes() for records in np.split(chunk.take(order), starts[1:])]
    bucket_ids = buckets[order[starts]].astype(np.int32)
    return pa.record_batch([bucket_ids, blobs], names=["bucket", "records"])


def _mark_duplicate_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: all occurrences of duplicate keys, and one occurrence of each key."""
    order = np.argsort(keys)
    is_start = is_run_start(keys[order])
    is_duplicate = np.empty_like(is_start)
    is_first = np.empty_like(is_start)
    is_duplicate[order], is_first[order] = ~(is_start & np.roll(is_start, -1)), is_start
    return is_duplicate, is_first
