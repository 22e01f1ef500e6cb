"""Distributed byte-level BPE encoding using a tree merge, and the matching decoder.

A long text is recursively split in half, ignoring word boundaries, and Spark encodes the resulting
chunks (leaves) in parallel. Adjacent encodings are then merged bottom-up. Each merge re-encodes a
window of tokens around the boundary, doubling the window until it has a token in common with each
side, far enough from every split point. Splicing at those tokens is exact: pre-tokens depend only
on nearby characters, and a token sequence is the BPE encoding of its text if and only if every
adjacent pair is.

Token ids are stored as packed little-endian uint32, the format training data loaders read.
Unpack them with ``numpy.frombuffer(token_ids, "<u4")``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinwatch.llm.arrays import unpack_strings
from kinwatch.llm.corpus import map_column, text_or_empty
from kinwatch.llm.vocabulary import Vocabulary
from kinwatch.session import get_shuffle_partitions

LEAF_BYTES = 32_000

_ID = np.dtype("<u4")
_FIRST_WINDOW_TOKENS = 64

# The standard byte-level pre-tokenizer pattern, except that long whitespace runs are consumed in
# blocks. The matches are identical, but the regex engine avoids a backtracking entry per character.
_PRE_TOKEN_PATTERN = (
    r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)"
    r"|(?:\s{256}(?=\s\s))*+\s+(?!\S)|\s+"
)


def encode(
    docs: DataFrame, vocabulary: Vocabulary, leaf_bytes: int = LEAF_BYTES
) -> DataFrame:
    """Tokenize ``docs``, returning ``doc_id``, ``n_tokens`` and packed ``token_ids`` for each row.

    Token ids match the ``tokenizers`` library: special tokens in the text are recognized, and none
    are added. Null or empty text yields no tokens. Each input row produces one output row, so
    ``doc_id`` may be null or duplicated. ``leaf_bytes`` only affects parallelism, never the result.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    return _tree_encode(docs, _Codec(vocabulary), leaf_bytes, decodes=False).drop(
        "text_key"
    )


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, leaf_bytes: int = LEAF_BYTES
) -> DataFrame:
    """Run :func:`encode` followed by :func:`decode` in one Python pass instead of two."""
    return _tree_encode(docs, _Codec(vocabulary), leaf_bytes, decodes=True).drop(
        "text_key"
    )


def encode_and_verify(
    docs: DataFrame, vocabulary: Vocabulary, leaf_bytes: int = LEAF_BYTES
) -> DataFrame:
    """Run :func:`encode` and add ``round_trips``, true if the ids decode to the original text.

    Each row carries a hash of its original text, so the check needs no join.
    """
    encoded = _tree_encode(docs, _Codec(vocabulary), leaf_bytes, decodes=True)
    round_trips = F.xxhash64("text") == F.col("text_key")
    return encoded.withColumn("round_trips", round_trips).drop("text", "text_key")


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column, replacing any existing column of that name.

    Special tokens are included in the output. Invalid UTF-8 is replaced with U+FFFD,
    out-of-vocabulary ids are skipped, and null ``token_ids`` decode to an empty string.
    """
    ids = F.coalesce("token_ids", F.lit(b""))
    return encoded.withColumn(
        "text", F.arrow_udf(_Codec(vocabulary).decode_all, "string")(ids)
    )


def _tree_encode(
    docs: DataFrame, codec: _Codec, leaf_bytes: int, decodes: bool
) -> DataFrame:
    output_ddl = "token_ids binary, text string" if decodes else "token_ids binary"

    def build_outputs(token_ids: pa.Array) -> list[pa.Array]:
        return [token_ids, codec.decode_all(token_ids)] if decodes else [token_ids]

    def split_texts(texts: pa.Array) -> list[list[list[str]]]:
        return [[_split_into_leaves(text, leaf_bytes) for text in texts.to_pylist()]]

    def merge_leaves(leaves: pa.Table) -> pa.Table:
        row = leaves.select(["doc_id", "text_key", "n_rows"]).slice(0, 1)
        merged_ids = codec.join_leaves(leaves.sort_by("leaf")["token_ids"])
        for name, column in zip(
            ("token_ids", "text"), build_outputs(merged_ids), strict=False
        ):
            row = row.append_column(name, column)
        return row

    text = text_or_empty()
    texts = docs.select(
        "doc_id", F.xxhash64(text).alias("text_key"), text.alias("text")
    )
    is_single_leaf = F.octet_length("text") <= leaf_bytes
    short_docs = map_column(
        texts.filter(is_single_leaf),
        "text",
        lambda batch: build_outputs(codec.encode_all(batch)),
        output_ddl,
    )
    # The groupBy distributes leaves across tasks and ensures duplicate rows are encoded only once.
    leaves = (
        map_column(
            texts.filter(~is_single_leaf), "text", split_texts, "leaves array<string>"
        )
        .select("doc_id", "text_key", F.posexplode("leaves").alias("leaf", "text"))
        .groupBy("doc_id", "text_key", "leaf", "text")
        .agg(F.count("*").alias("n_rows"))
    )
    key_ddl = f"doc_id {dict(docs.dtypes)['doc_id']}, text_key bigint"
    long_docs = (
        map_column(
            leaves, "text", lambda batch: [codec.encode_all(batch)], "token_ids binary"
        )
        .repartition(get_shuffle_partitions(docs.sparkSession), "doc_id", "text_key")
        .groupBy("doc_id", "text_key")
        .applyInArrow(merge_leaves, f"{key_ddl}, n_rows bigint, {output_ddl}")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "n_rows")))
    )
    n_tokens = F.expr(f"length(token_ids) DIV {_ID.itemsize}").alias("n_tokens")
    return short_docs.union(long_docs.select(short_docs.columns)).select(
        "doc_id", n_tokens, *short_docs.columns[1:]
    )


def _split_into_leaves(text: str, leaf_bytes: int) -> list[str]:
    if len(text) < 2 or len(text.encode()) <= leaf_bytes:
        return [text]
    middle = len(text) // 2
    return _split_into_leaves(text[:middle], leaf_bytes) + _split_into_leaves(
        text[middle:], leaf_bytes
    )


class _Codec:
    """Task-local BPE codec that encodes leaves, merges their encodings and decodes token ids."""

    def __init__(self, vocabulary: Vocabulary):
        if np.any(np.diff(vocabulary.merges[:, 2]) <= 0):
            raise ValueError(
                "Encoding needs token ids that follow the order of the merges."
            )
        self._vocabulary = vocabulary
        # A split can affect pre-tokens up to one special token plus five characters away.
        max_special_bytes = max(
            (len(text.encode()) for text in vocabulary.special), default=0
        )
        self._reach = max_special_bytes + 5 * 4

    def encode_all(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [self._encode(text).tobytes() for text in texts.to_pylist()], pa.binary()
        )

    def decode_all(self, token_ids: pa.Array) -> pa.Array:
        texts = []
        for row in token_ids:
            ids = np.frombuffer(row.as_buffer(), _ID)
            data, _ = self._spell(ids[ids < len(self._vocabulary.tokens)])
            texts.append(data.tobytes().decode(errors="replace"))
        return pa.array(texts, pa.string())

    def join_leaves(self, leaves: pa.ChunkedArray) -> pa.Array:
        """Merge a text's encoded ``leaves``, given in order, into a single encoding."""
        merged_ids = self._join_tree(
            [np.frombuffer(leaf, _ID) for leaf in leaves.to_pylist()]
        )
        return pa.array([merged_ids.tobytes()])

    def _join_tree(self, parts: Sequence[np.ndarray]) -> np.ndarray:
        if len(parts) == 1:
            return parts[0]
        middle = len(parts) // 2
        return self._join(
            self._join_tree(parts[:middle]), self._join_tree(parts[middle:])
        )

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge the encodings of two adjacent texts into the encoding of their concatenation."""
        ids = np.concatenate([left, right])
        n_tokens = _FIRST_WINDOW_TOKENS
        while True:
            start = max(len(left) - n_tokens, 0)
            end = min(len(left) + n_tokens, len(ids))
            reencoded = self._mend(
                ids[start:end], len(left) - start, start == 0, end == len(ids)
            )
            if reencoded is not None:
                return np.concatenate([ids[:start], reencoded, ids[end:]])
            n_tokens *= 2

    def _mend(
        self, old_ids: np.ndarray, boundary: int, at_start: bool, at_end: bool
    ) -> np.ndarray | None:
        """Re-encode the window ``old_ids``, which was split before token index ``boundary``.

        Return None if the window is too narrow to find a matching token on each side. No match is
        required on a side where the window reaches the start or end of the text.
        """
        data, old_offsets = self._spell(old_ids)
        # The window may start or end in the middle of a UTF-8 character; drop those partial bytes.
        new_ids = self._encode(data.tobytes().decode(errors="ignore"))
        new_offsets = self._spell(new_ids)[1] + np.argmax((data & 0xC0) != 0x80)

        starts, old_idx, new_idx = np.intersect1d(
            old_offsets[:-1], new_offsets[:-1], assume_unique=True, return_indices=True
        )
        ends = old_offsets[old_idx + 1]
        is_match = old_ids[old_idx] == new_ids[new_idx]
        byte_ranges = (new_offsets[0], old_offsets[boundary]), (
            old_offsets[boundary],
            new_offsets[-1],
        )
        left_matches, right_matches = (
            np.flatnonzero(
                is_match & (starts >= low + self._reach) & (ends <= high - self._reach)
            )
            for low, high in byte_ranges
        )
        if not ((at_start or len(left_matches)) and (at_end or len(right_matches))):
            return None
        old_start, new_start = (
            (0, 0) if at_start else (old_idx[left_matches[0]], new_idx[left_matches[0]])
        )
        old_end, new_end = (
            (len(old_ids), len(new_ids))
            if at_end
            else (old_idx[right_matches[0]], new_idx[right_matches[0]])
        )
        return np.concatenate(
            [old_ids[:old_start], new_ids[new_start:new_end], old_ids[old_end:]]
        )

    def _encode(self, text: str) -> np.ndarray:
        ids = self._leaf_encoder.encode_to_numpy(text, allowed_special="all")
        return ids.astype(_ID, copy=False)

    def _spell(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated bytes of the tokens and the offsets of their boundaries."""
        return unpack_strings(self._vocabulary.tokens.take(ids))

    @cached_property
    def _leaf_encoder(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "leaves",
            pat_str=_PRE_TOKEN_PATTERN,
            mergeable_ranks=self._vocabulary.ordinary_ids(),
            special_tokens=self._vocabulary.special,
        )
