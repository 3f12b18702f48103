"""Convert between Arrow list columns and NumPy matrices without per-row Python objects."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabkit.functions.pixels import MAX_PIXEL

# Large enough for fast matrix multiplication, small enough to fit in the CPU cache.
_ROWS_PER_SLICE = 256
_CACHE_LINE_BYTES = 64


def to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert lists to matrix rows. Null lists are skipped; the rest must have length `width`."""
    return np.asarray(pc.list_flatten(lists)).reshape(-1, width)


def extract_valid_images(lists: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the lists with exactly `width` byte values, and those lists as a matrix."""
    is_valid = np.array(pc.equal(pc.list_value_length(lists), width).fill_null(False))
    pixels = np.asarray(pc.list_flatten(lists.filter(is_valid)).fill_null(-1)).reshape(
        -1, width
    )
    in_range = (pixels.min(axis=1) >= 0) & (pixels.max(axis=1) <= MAX_PIXEL)
    is_valid[np.flatnonzero(is_valid)] = in_range
    return is_valid, pixels[in_range]


def to_lists(matrix: np.ndarray, present: np.ndarray | None = None) -> pa.ListArray:
    """Convert matrix rows to lists, inserting nulls where the optional `present` mask is false."""
    if present is None:
        present = np.ones(len(matrix), bool)
    offsets = np.concatenate([[0], np.cumsum(present)]) * matrix.shape[1]
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), matrix.ravel(), mask=pa.array(~present)
    )


def aligned_zeros(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    """Allocate a cache-line-aligned zero array, so SIMD accesses don't straddle cache lines."""
    size = math.prod(shape) * np.dtype(dtype).itemsize
    buffer = np.zeros(size + _CACHE_LINE_BYTES, np.uint8)
    start = -buffer.ctypes.data % _CACHE_LINE_BYTES
    return buffer[start : start + size].view(dtype).reshape(shape)


def raise_mmap_threshold() -> None:
    """Raise glibc's mmap threshold. Call before a loop that allocates and frees ~1 MB arrays.

    After a large block is freed, glibc reuses the memory of such arrays instead of returning it to
    the OS. Without this, page faults account for a quarter of the loop's runtime.
    """
    np.empty(30 << 20, np.uint8)


def row_slices(n_rows: int, size: int = _ROWS_PER_SLICE) -> list[slice]:
    """Split `n_rows` rows into consecutive slices of `size`; only the last may be shorter."""
    return [slice(start, start + size) for start in range(0, n_rows, size)]
