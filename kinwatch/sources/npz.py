"""Reading one ``.npz`` export in a task. It imports nothing of the package, so it ships alone.

Members are inflated a piece at a time, once to check them and once more for the arrays that are
wanted, so memory does not depend on what they inflate to.
"""

from __future__ import annotations

import io
import math
import zipfile
from collections.abc import Iterator
from functools import cached_property

import numpy as np

# The arrays of an export: features, labels, three parallel edge arrays and three lists of nodes.
MASKS = ("train_mask", "valid_mask", "test_mask")
ARRAYS = ("x", "y", "edge_index", "edge_type", "edge_timestamp", *MASKS)

OK = "ok"

_CHUNK_BYTES = 2**22
_MAX_HEADER_BYTES = 2**14


class ArchiveMember:
    """One array of an archive. Opening it reads it through, and fails if it is damaged."""

    def __init__(self, archive: zipfile.ZipFile, name: str):
        self._archive, self._path = archive, f"{name}.npy"
        with archive.open(self._path) as stream:
            header = io.BytesIO(stream.read(_MAX_HEADER_BYTES))
        read_header = {
            (1, 0): np.lib.format.read_array_header_1_0,
            (2, 0): np.lib.format.read_array_header_2_0,
            (3, 0): np.lib.format.read_array_header_2_0,
        }[np.lib.format.read_magic(header)]
        self.shape, self._by_column, self.dtype = read_header(header)
        if self.dtype.kind not in "biufc" or any(length < 0 for length in self.shape):
            raise ValueError("The member is no array of numbers or booleans.")
        self._start, self._size = header.tell(), math.prod(self.shape)

        self.lowest, self.highest = math.inf, -math.inf
        for values in self.pieces():
            if self.dtype.kind in "iu":
                self.lowest = min(self.lowest, int(values.min()))
                self.highest = max(self.highest, int(values.max()))

    def pieces(self) -> Iterator[np.ndarray]:
        """All values in their stored order."""
        return self._values(0, self._size, _CHUNK_BYTES // self.dtype.itemsize)

    def rows(self, n_rows: int) -> Iterator[np.ndarray]:
        """The array in runs of ``n_rows`` rows, whichever way it is stored."""
        length, *rest = self.shape
        if rest and self._by_column:
            columns = [
                self._values(column * length, length, n_rows)
                for column in range(rest[0])
            ]
            return map(np.column_stack, zip(*columns, strict=True))
        runs = self._values(0, self._size, n_rows * math.prod(rest))
        return (values.reshape(-1, *rest) for values in runs)

    def _values(self, first: int, count: int, per_piece: int) -> Iterator[np.ndarray]:
        with self._archive.open(self._path) as stream:
            # Reading rather than seeking keeps the checksum going, which is compared at the end.
            skipped = self._start + first * self.dtype.itemsize
            for done in range(0, skipped, _CHUNK_BYTES):
                stream.read(min(_CHUNK_BYTES, skipped - done))
            for done in range(0, count, per_piece):
                n_values = min(per_piece, count - done)
                piece = stream.read(n_values * self.dtype.itemsize)
                yield np.frombuffer(piece, self.dtype, n_values)
            while first + count == self._size and stream.read(_CHUNK_BYTES):
                pass


class ValidArchive:
    """A sound archive."""

    def __init__(self, members: dict[str, ArchiveMember]):
        self._members = members
        self.n_nodes: int = members["x"].shape[0]
        self.n_edges: int = members["edge_index"].shape[0]

    @cached_property
    def is_listed(self) -> np.ndarray:
        is_listed = np.zeros(self.n_nodes, dtype=bool)
        for mask in MASKS:
            for nodes in self._members[mask].pieces():
                is_listed[nodes] = True
        return is_listed

    def column(self, name: str, n_rows: int) -> Iterator[np.ndarray]:
        """One column of the node table or the edge table, in runs of ``n_rows`` rows."""
        if name == "is_listed":
            return (
                self.is_listed[first:][:n_rows]
                for first in range(0, self.n_nodes, n_rows)
            )
        if name in ("src", "dst"):
            runs = self._members["edge_index"].rows(n_rows)
            return (ends[:, int(name == "dst")] for ends in runs)
        return self._members[{"features": "x", "label": "y"}.get(name, name)].rows(
            n_rows
        )


def decode(content: bytes | None, width: int) -> tuple[str, ValidArchive | None]:
    """The archive's status, which is its first fault or 'ok', and the export if it is sound."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
        present = [name for name in ARRAYS if f"{name}.npy" in archive.namelist()]
        members = {name: ArchiveMember(archive, name) for name in present}
    except MemoryError:
        raise
    except Exception:
        # Damaged bytes surface as almost any error of zipfile, its codecs or the header parser.
        return "unreadable", None
    if len(members) < len(ARRAYS):
        return "missing_array", None
    if not _has_consistent_shapes(members, width):
        return "bad_shape", None
    if not _values_in_range(members):
        return "bad_value", None
    return OK, ValidArchive(members)


def _has_consistent_shapes(arrays: dict[str, ArchiveMember], width: int) -> bool:
    x, edge_index = arrays["x"], arrays["edge_index"]
    return (
        x.shape[1:] == (width,)
        and edge_index.shape[1:] == (2,)
        and arrays["y"].shape == x.shape[:1]
        and arrays["edge_type"].shape
        == arrays["edge_timestamp"].shape
        == edge_index.shape[:1]
        and all(len(arrays[mask].shape) == 1 for mask in MASKS)
        and all(
            array.dtype.kind in "iu" for name, array in arrays.items() if name != "x"
        )
    )


def _values_in_range(arrays: dict[str, ArchiveMember]) -> bool:
    def within(name: str, low: int, high: int) -> bool:
        return low <= arrays[name].lowest and arrays[name].highest < high

    names_nodes = all(
        within(name, 0, arrays["x"].shape[0]) for name in ("edge_index", *MASKS)
    )
    fits_int = all(
        within(name, -(2**31), 2**31) for name in ("y", "edge_type", "edge_timestamp")
    )
    return names_nodes and fits_int
