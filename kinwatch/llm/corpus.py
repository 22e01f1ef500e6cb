"""Corpus table definitions and helpers for processing document text with minimal shuffling."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kinwatch.operators.joins import get_broadcast_threshold
from kinwatch.session import create_child_session, bind_to_session
from kinwatch.sources.scratch import Snapshot
from kinwatch.sources.tables import InputTable

DOCUMENTS = InputTable(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = InputTable("labels", "doc_id bigint, quality int, toxic int")
BENCHMARK = InputTable("benchmark", "item_id bigint, text string")
PAGES = InputTable("pages", "page_id bigint, url string, html string")
EMBEDDINGS = InputTable("embeddings", "vec_id bigint, embedding array<float>")

# Shuffling document text costs far more than a broadcast of this size.
MAX_BROADCAST_BYTES = 32 * 1024**2

_SLICE_BYTES = 2 * 1024**2


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary")


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, for operators that need unique ids to compare documents.

    Rows with a null id are dropped. Among duplicates, the row whose text sorts last is kept.
    Only the duplicates are grouped, so a few duplicate ids do not shuffle the whole corpus.
    """
    valid_docs = docs.where(F.isnotnull("doc_id"))
    duplicate_ids = (
        valid_docs.groupBy("doc_id").count().where("count > 1").select("doc_id")
    )
    if duplicate_ids.count() == 0:
        return valid_docs
    ids = Snapshot(duplicate_ids)
    doc_structs = valid_docs.select("doc_id", F.struct("*").alias("doc"))
    unique_docs, duplicate_docs = (
        join_to_documents(doc_structs, ids.rows, 2 * ids.n_rows, how)
        for how in ("anti", "semi")
    )
    # Wrap the text in a struct so that max_by ranks nulls lowest instead of ignoring them.
    deduplicated = duplicate_docs.groupBy("doc_id").agg(
        F.max_by("doc", F.struct("doc.text"))
    )
    return unique_docs.union(deduplicated).select("doc.*")


def ensure_min_partitions(docs: DataFrame) -> DataFrame:
    """Repartition documents read from files if there are fewer input splits than cores."""
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    has_enough_partitions = docs.rdd.getNumPartitions() >= n_cores
    return docs if has_enough_partitions else docs.repartition(n_cores, "doc_id")


def with_shuffle_cleanup(docs: DataFrame) -> DataFrame:
    """Bind ``docs`` to a session that deletes a job's shuffle files once its result is written.

    A multi-phase operator then only needs disk space for its largest phase, not the sum of all.
    """
    settings = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": True}
    return bind_to_session(create_child_session(docs.sparkSession, settings), docs)


def join_to_documents(
    docs: DataFrame,
    lookup_df: DataFrame,
    n_values: int,
    how: str = "inner",
    key: str = "doc_id",
) -> DataFrame:
    """Join wide ``docs`` to a narrow ``lookup_df`` with at most ``n_values`` numbers in total.

    The lookup table is broadcast if it is guaranteed to fit. Otherwise, or if broadcasting is
    disabled in the session, a shuffle hash join shuffles the documents once without sorting them.
    """
    threshold = get_broadcast_threshold(docs.sparkSession)
    can_broadcast = threshold >= 0 and 8 * n_values <= max(
        threshold, MAX_BROADCAST_BYTES
    )
    return docs.join(
        lookup_df.hint("broadcast" if can_broadcast else "shuffle_hash"), key, how
    )


def map_column(
    df: DataFrame, input_col: str, func: Callable[[pa.Array], Sequence], output_ddl: str
) -> DataFrame:
    """Replace the string or binary column ``input_col`` with the columns defined in ``output_ddl``.

    ``func`` receives batches of about 2 MB that hold at least one value; values are never split.
    It must return one Arrow array or list per output column.
    """
    passthrough_cols = [name for name in df.columns if name != input_col]
    output_fields = StructType.fromDDL(output_ddl)
    schema = StructType([*df.select(passthrough_cols).schema, *output_fields])
    names = schema.names
    output_types = to_arrow_schema(output_fields).types

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _slice_batch(batch, input_col):
                results = map(pa.array, func(chunk[input_col]), output_types)
                yield pa.record_batch(
                    [*chunk.select(passthrough_cols).columns, *results], names=names
                )

    return df.mapInArrow(map_batches, schema)


def _slice_batch(batch: pa.RecordBatch, input_col: str) -> Iterator[pa.RecordBatch]:
    lengths = pc.binary_length(batch[input_col]).fill_null(0).to_numpy()
    slice_ids = np.cumsum(lengths, dtype=np.int64) // _SLICE_BYTES
    _, starts, sizes = np.unique(slice_ids, return_index=True, return_counts=True)
    return map(batch.slice, starts, sizes)
