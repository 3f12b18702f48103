"""Stateful operators that give exact results for arbitrarily late data.

Spark's built-in stateful operators shuffle every row by key. These operators reduce rows map-side
first to limit skew: even a hot key with a third of all rows sends only a few from each input task.
"""

from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

_ENTRY_FIELDS = ("slot", "version", "value")
_ARROW_BATCHES_PER_CHUNK = 50


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream on `keys`, regardless of how far apart the duplicates arrive."""
    keys = list(keys)

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_duplicate = (
                batch.select(keys).to_pandas(date_as_object=False).duplicated()
            )
            yield batch.filter(~is_duplicate.to_numpy())

    return stream.mapInArrow(deduplicate_within_batches, stream.schema).dropDuplicates(
        keys
    )


def track_latest_window(
    stream: DataFrame, key: str, slot: Column, version: str, value: Column, size: int
) -> DataFrame:
    """For each updated key, emit its `size` highest `slots` in ascending order and their `values`.

    A slot is an integer such as a day number. Each slot takes the value with the latest `version`
    timestamp, with ties going to the highest value. An evicted slot can never re-enter the window,
    so the window is the only state stored per key. All input columns must be non-null.
    """

    def build_keyed_schema(ddl: str) -> StructType:
        return StructType([stream.schema[key], *StructType.fromDDL(ddl)])

    def prefilter_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, _ARROW_BATCHES_PER_CHUNK):
            table = pa.Table.from_batches(chunk)
            table = table.set_column(2, "version", table["version"].cast(pa.int64()))
            key_codes = (
                table[key].combine_chunks().dictionary_encode().indices.to_numpy()
            )
            indices = _get_window_indices(
                key_codes, *(table[name].to_numpy() for name in _ENTRY_FIELDS), size
            )
            yield from table.take(indices).to_batches()

    def update_state(
        group_key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        window = state.getOption or ([], [], [])
        for chunk in chunks:
            columns = [
                np.array([*old, *chunk[name]])
                for old, name in zip(window, _ENTRY_FIELDS)
            ]
            indices = _get_window_indices(np.zeros_like(columns[0]), *columns, size)
            window = tuple(column[indices].tolist() for column in columns)
        state.update(window)
        slots, _, values = window
        yield pd.DataFrame({key: list(group_key), "slots": [slots], "values": [values]})

    entries = stream.select(key, slot.cast("bigint"), version, value).toDF(
        key, *_ENTRY_FIELDS
    )
    return (
        entries.mapInArrow(
            prefilter_entries,
            build_keyed_schema("slot bigint, version bigint, value double"),
        )
        .groupBy(key)
        .applyInPandasWithState(
            update_state,
            build_keyed_schema("slots array<bigint>, values array<double>"),
            "slots array<bigint>, versions array<bigint>, values array<double>",
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )


def _get_window_indices(
    keys: np.ndarray,
    slots: np.ndarray,
    versions: np.ndarray,
    values: np.ndarray,
    size: int,
) -> np.ndarray:
    """Return the indices of the rows in each key's window, sorted by key and ascending slot."""
    order = np.lexsort((values, versions, slots, keys))
    is_last_in_slot = np.append(
        (np.diff(keys[order]) != 0) | (np.diff(slots[order]) != 0), True
    )
    order = order[is_last_in_slot]
    key_end_offsets = np.searchsorted(keys[order], keys[order], side="right")
    return order[key_end_offsets - np.arange(len(order)) <= size]
