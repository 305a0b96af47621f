"""Embeddings as whole numbers, so that sums and products over them are exact."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute

#: Steps per unit.
STEPS = 256


def fixed_vectors(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, numbers) for each length of the vectors: floor(STEPS * component) as
    64-bit integers, and the rows of the batch that they belong to.

    Null and empty vectors are left out, and so are those with a component that is
    null, not finite or too large for a 64-bit integer.
    """
    sizes = pa.compute.fill_null(pa.compute.list_value_length(vectors), 0).to_numpy(
        zero_copy_only=False)
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    starts = np.cumsum(sizes) - sizes
    for size in np.unique(sizes[sizes > 0]):
        rows = np.flatnonzero(sizes == size)
        numbers = np.floor(values[starts[rows][:, None] + np.arange(size)] * STEPS)
        usable = (np.abs(numbers) < 2.0 ** 63).all(axis=1)
        yield rows[usable], numbers[usable].astype(np.int64)


def pack(numbers: np.ndarray) -> list[bytes]:
    """Each row in the smallest of three integer types that holds it."""
    peak = np.maximum(numbers.max(axis=1), -1 - numbers.min(axis=1))
    small, middle = (numbers.astype(kind) for kind in (np.int16, np.int32))
    return [(small[i] if p < 2 ** 15 else middle[i] if p < 2 ** 31 else numbers[i]).tobytes()
            for i, p in enumerate(peak.tolist())]


def unpack(rows: list[bytes], size: int) -> np.ndarray:
    """The matrix of packed rows with ``size`` numbers each."""
    out = np.empty((len(rows), size), np.int64)
    widths = np.array([len(row) // size for row in rows])
    for width in np.unique(widths):
        at = np.flatnonzero(widths == width)
        out[at] = np.frombuffer(b"".join([rows[i] for i in at]), f"i{width}").reshape(-1, size)
    return out
