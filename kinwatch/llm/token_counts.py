"""Compute exact BPE token counts with vectorized merges.

Each task splits a batch of texts into pre-tokens, deduplicates them and concatenates them into one
ragged array of symbols. In each iteration, all sequences merge their own lowest-ranked pair at
once. A sequence with no mergeable pair is removed from the array, and its remaining symbols are its
tokens. Token lists are never materialized, and no shuffle is needed.
"""

from __future__ import annotations

import sys
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from kinwatch.llm.arrays import (
    is_run_start,
    lengths_to_offsets,
    pack_binary_array,
    unpack_strings,
)
from kinwatch.llm.corpus import map_column, text_or_empty
from kinwatch.llm.vocabulary import Vocabulary

_UNSEEN, _LETTER, _NUMBER, _BLANK, _OTHER = range(5)

# Suffixes that form a single pre-token with a preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def count_tokens(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row of ``docs_df``.

    Counts match the ``tokenizers`` library: a special token in the text counts as one token, and no
    special tokens are added. Null or empty text has a count of 0. Rows are processed independently,
    so IDs may be null or duplicated. Texts are never truncated, other columns are ignored, and
    empty input returns no rows.
    """
    text = text_or_empty()
    n_bytes = F.octet_length(text).cast("bigint")
    texts_df = docs_df.select("doc_id", n_bytes.alias("n_bytes"), text.alias("text"))
    return map_column(
        texts_df, "text", _TokenCounter(vocabulary).count, "n_tokens bigint"
    )


class _TokenCounter:
    """Counts tokens for batches of texts within a single task."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        token_to_id = vocabulary.ordinary_ids()
        self._symbol_of_byte = np.array(
            [token_to_id[bytes([byte])] for byte in range(256)], np.int32
        )
        self._no_merge = len(vocabulary.merges)

    def count(self, texts: pa.Array) -> list[np.ndarray]:
        segments, n_segments = self._between_special_strings(texts)
        data, segment_offsets = unpack_strings(segments)
        starts = self._pre_token_starts(data, segment_offsets)
        pre_tokens = pack_binary_array(
            data, np.append(starts, len(data))
        ).dictionary_encode()
        token_counts = self._surviving_symbols(*unpack_strings(pre_tokens.dictionary))

        token_offsets = lengths_to_offsets(token_counts[pre_tokens.indices.to_numpy()])
        text_offsets = segment_offsets[lengths_to_offsets(n_segments)]
        return [
            np.diff(token_offsets[np.searchsorted(starts, text_offsets)])
            + n_segments
            - 1
        ]

    def _surviving_symbols(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the token count of each sequence in ``data`` after applying all BPE merges."""
        symbols = self._symbol_of_byte[data]
        lengths = np.diff(offsets)
        token_counts = lengths.copy()
        active_sequences = np.arange(len(lengths))
        is_last = np.zeros(len(symbols), bool)
        is_last[offsets[1:] - 1] = True
        # ranks[i] is the merge rank of the pair (symbols[i], symbols[i + 1]).
        ranks = np.full(len(symbols), self._no_merge, np.int32)
        changed = np.flatnonzero(~is_last)
        while len(active_sequences):
            ranks[changed] = self._ranks(symbols[changed], symbols[changed + 1])
            starts = lengths_to_offsets(lengths)[:-1]
            min_ranks = np.minimum.reduceat(ranks, starts)
            can_merge = min_ranks < self._no_merge
            keep_mask = np.repeat(can_merge, lengths)
            is_min_rank = ranks == np.repeat(min_ranks, lengths)
            pair_starts = _leftmost_disjoint(np.flatnonzero(keep_mask & is_min_rank))

            symbols[pair_starts] = self._vocabulary.merges[ranks[pair_starts], 2]
            is_last[pair_starts], ranks[pair_starts], keep_mask[pair_starts + 1] = (
                is_last[pair_starts + 1],
                -1,
                False,
            )
            lengths -= np.diff(
                np.searchsorted(pair_starts, starts), append=len(pair_starts)
            )
            active_sequences = active_sequences[can_merge]
            lengths = lengths[can_merge]
            token_counts[active_sequences] = lengths

            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            is_last = is_last[keep_mask]
            merged = np.flatnonzero(ranks < 0)
            ranks[merged] = self._no_merge
            changed = np.concatenate([merged - 1, merged])
            changed = changed[~is_last[changed]]
        return token_counts

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs_by_rank.get_indexer(_pair_keys(left, right))
        return np.where(ranks < 0, self._no_merge, ranks)

    @cached_property
    def _pairs_by_rank(self) -> pd.Index:
        return pd.Index(
            _pair_keys(self._vocabulary.merges[:, 0], self._vocabulary.merges[:, 1])
        )

    def _between_special_strings(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts on special tokens and return the segments and the segment count per text."""
        n_segments = np.ones(len(texts), np.int64)
        for special_token in sorted(self._vocabulary.special, key=len, reverse=True):
            parts = pc.split_pattern(texts, special_token)
            n_segments = np.diff(
                parts.offsets.to_numpy()[lengths_to_offsets(n_segments)]
            )
            texts = parts.flatten()
        return texts, n_segments

    def _pre_token_starts(
        self, data: np.ndarray, segment_offsets: np.ndarray
    ) -> np.ndarray:
        """Return the start offset of each pre-token under byte-level pre-tokenization.

        A pre-token is a run of characters of one class, or a contraction. The last whitespace
        character before a word is split from its run and, if it is a space, prefixed to the word.
        """
        byte_offsets = np.flatnonzero((data & 0xC0) != 0x80)
        n_chars = len(byte_offsets)
        # Pad so that a three-character lookahead stays in bounds.
        codepoints = np.frombuffer(
            (data.tobytes().decode() + "\0\0\0").encode("utf-32-le"), "<u4"
        )
        char_classes = self._classes(codepoints)
        is_segment_start = np.zeros(n_chars + 3, bool)
        is_segment_start[np.searchsorted(byte_offsets, segment_offsets)] = True

        is_start = is_segment_start | is_run_start(char_classes)
        is_whitespace = char_classes == _BLANK
        precedes_word = is_whitespace[:-1] & ~is_whitespace[1:] & ~is_segment_start[1:]
        is_start[:-1] |= precedes_word
        is_start[1:] &= ~(precedes_word & (codepoints[:-1] == ord(" ")))

        apostrophes = np.flatnonzero(is_start & (codepoints == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[
                    (codepoints[matches + offset] == ord(letter))
                    & ~is_segment_start[matches + offset]
                ]
            is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
        return byte_offsets[is_start[:n_chars]]

    def _classes(self, codepoints: np.ndarray) -> np.ndarray:
        """Classify each character by probing ``tokenizers``, to match its Unicode version."""
        pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        for codepoint in np.unique(
            codepoints[self._class_of[codepoints] == _UNSEEN]
        ).tolist():
            self._class_of[codepoint] = _OTHER
            for char_class, probe_char in (
                (_LETTER, "a"),
                (_NUMBER, "1"),
                (_BLANK, "\t"),
            ):
                if (
                    len(pre_tokenizer.pre_tokenize_str(probe_char + chr(codepoint)))
                    == 1
                ):
                    self._class_of[codepoint] = char_class
        return self._class_of[codepoints]

    @cached_property
    def _class_of(self) -> np.ndarray:
        return np.full(sys.maxunicode + 1, _UNSEEN, np.uint8)


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _leftmost_disjoint(pair_starts: np.ndarray) -> np.ndarray:
    """Select non-overlapping pairs from left to right, e.g. the first and third in "aaaa"."""
    is_first = is_run_start(pair_starts - np.arange(len(pair_starts)))
    run_starts = np.maximum.accumulate(np.where(is_first, pair_starts, 0))
    return pair_starts[(pair_starts - run_starts) % 2 == 0]
