"""A byte-level BPE vocabulary, loaded from a ``tokenizers`` JSON file and serialized with tasks."""

from __future__ import annotations

import json
import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BYTE_BPE_50K = "byte_bpe_50k.json"


@dataclass(frozen=True)
class Vocabulary:
    """BPE ``tokens`` as bytes indexed by ID, their ``merges``, and the ``special`` token IDs.

    ``merges`` has one row per rank, containing the IDs of the left, right and merged tokens.
    """

    tokens: pa.Array
    merges: np.ndarray
    special: dict[str, int]

    @classmethod
    def load(
        cls, filename: str = BYTE_BPE_50K, directory: str | None = None
    ) -> Vocabulary:
        """Load ``filename`` from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
        path = os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        if not _is_plain_byte_level(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")

        token_to_id = config["model"]["vocab"]
        byte_decoder = _unicode_to_bytes()
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        tokens = [b""] * (max((token_to_id | special_tokens).values()) + 1)
        for token, token_id in (token_to_id | special_tokens).items():
            tokens[token_id] = (
                token.encode()
                if token in special_tokens
                else bytes(map(byte_decoder.get, token))
            )
        pairs = config["model"]["merges"]
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in pairs]
        merges = [
            (token_to_id[left], token_to_id[right], token_to_id[left + right])
            for left, right in pairs
        ]
        return cls(
            pa.array(tokens), np.array(merges, np.int32).reshape(-1, 3), special_tokens
        )

    def ordinary_ids(self) -> dict[bytes, int]:
        """Return a mapping from token bytes to ID, excluding special tokens."""
        special_ids = set(self.special.values())
        indexed_tokens = enumerate(self.tokens.to_pylist())
        return {
            token: token_id
            for token_id, token in indexed_tokens
            if token and token_id not in special_ids
        }


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether the config uses only standard byte-level pre-tokenization and BPE merges."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    return (
        (pre_tokenizer.get("type"), model["type"], config["normalizer"])
        == ("ByteLevel", "BPE", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(map(model.get, unsupported_options))
        and not any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    )


def _unicode_to_bytes() -> dict[str, int]:
    """Map the characters used in tokenizer files back to bytes.

    Visible Latin-1 bytes represent themselves; the rest use consecutive code points from U+0100.
    """
    visible_bytes = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
    ]
    remaining_bytes = sorted(set(range(256)) - set(visible_bytes))
    remapped = {
        chr(0x100 + offset): byte for offset, byte in enumerate(remaining_bytes)
    }
    return {chr(byte): byte for byte in visible_bytes} | remapped
