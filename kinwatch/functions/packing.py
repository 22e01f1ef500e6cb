"""Lossless compression of numeric vectors, which Spark's shuffle codec compresses poorly."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_PLAIN, _SPREAD, _GAPS = b"=", b"|", b"+"


def compress_vector(vector: np.ndarray) -> bytes:
    """Compress ``vector`` with the most compact encoding, identified by the output's first byte.

    Plain encoding suits repeated values, byte-plane splitting suits values with similar high
    bytes, and delta encoding suits ascending ids.
    """
    values = np.ascontiguousarray(vector).view(f"u{vector.itemsize}")
    encodings = {_PLAIN: values.tobytes(), _SPREAD: _encode_sparse_byte_planes(values)}
    if vector.dtype.kind == "i":
        encodings[_GAPS] = _encode_sparse_byte_planes(
            np.concatenate([values[:1], np.diff(values)])
        )
    candidates = (
        tag + pa.compress(encoded, "zstd", asbytes=True)
        for tag, encoded in encodings.items()
    )
    return min(candidates, key=len)


def decompress_vector(payload: bytes, dtype: np.dtype, length: int) -> np.ndarray:
    """Decode :func:`compress_vector` output into a vector of the given ``dtype`` and ``length``."""
    tag = payload[:1]
    n_bitmap_bytes = 0 if tag == _PLAIN else (length + 7) // 8
    encoded = pa.decompress(
        payload[1:], n_bitmap_bytes + length * dtype.itemsize, "zstd", asbytes=True
    )
    if tag == _PLAIN:
        return np.frombuffer(encoded, dtype)
    is_nonzero = np.unpackbits(
        np.frombuffer(encoded, np.uint8, n_bitmap_bytes), count=length
    ).view(bool)
    planes = np.frombuffer(
        encoded, np.uint8, np.count_nonzero(is_nonzero) * dtype.itemsize, n_bitmap_bytes
    )
    vector = np.zeros(length, dtype)
    vector[is_nonzero] = (
        np.stack(planes.reshape(dtype.itemsize, -1), axis=1).ravel().view(dtype)
    )
    return np.cumsum(vector, dtype=dtype) if tag == _GAPS else vector


def _encode_sparse_byte_planes(values: np.ndarray) -> bytes:
    """Encode a bitmap of the nonzero values, followed by their bytes grouped by byte position."""
    is_nonzero = values != 0
    planes = (
        values[is_nonzero]
        .view(np.uint8)
        .reshape(-1, values.itemsize)
        .T.copy()
        .tobytes()
    )
    return np.packbits(is_nonzero).tobytes() + planes.ljust(values.nbytes, b"\0")
