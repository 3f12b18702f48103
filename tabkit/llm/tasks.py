"""Helpers for code that runs inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

_BYTES_PER_ROW = 16


def bounded_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so each holds at most `max_bytes` of `column`, excluding its first row."""
    for batch in filter(len, batches):
        sizes = pc.binary_length(batch[column]).to_numpy() + _BYTES_PER_ROW
        split_points = np.flatnonzero(np.diff(np.cumsum(sizes) // max_bytes)) + 1
        for start, stop in pairwise([0, *split_points, len(batch)]):
            yield batch.slice(start, stop - start)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(starts[i], starts[i] + counts[i])` for all i."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(
        counts.sum()
    )


def dictionary_encode_segments(data: bytes, offsets: np.ndarray) -> pa.DictionaryArray:
    """Dictionary-encode the segments of `data` between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, buffers
    ).dictionary_encode()


def concat_segments(segments: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the binary segments between each pair of consecutive offsets."""
    groups = pa.LargeListArray.from_arrays(offsets, segments)
    return pc.binary_join(groups, pa.scalar(b"", segments.type))


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[[bytes], T], content: bytes
) -> Callable[[], T]:
    """Return a getter that lazily computes `factory(content)` and caches it per worker process.

    The result is stored in the broadcast value, which a Python worker retains while tasks use it.
    """
    cache = spark.sparkContext.broadcast({"content": content})

    def get_or_create() -> T:
        if "built" not in cache.value:
            cache.value["built"] = factory(cache.value["content"])
        return cache.value["built"]

    return get_or_create
