"""Deterministic splits, shuffles and mini-batches, independent of row order and partitioning."""

import math
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabkit.functions.draws import DEFAULT_SEED, bernoulli_draw, random_bits
from tabkit.operators.ranking import BLOCK, add_row_number, running_totals_in_blocks
from tabkit.runtime import get_parallelism

_SLICE_BITS = 12


def random_split(
    df: DataFrame, key: str, train_fraction: float = 0.8, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add `split_name`: 'train' for about `train_fraction` of the keys, 'test' for the rest.

    Rows with the same key share a split, and adding keys does not change existing assignments.
    """
    is_train = bernoulli_draw("split", seed, train_fraction, key)
    return df.withColumn("split_name", F.when(is_train, "train").otherwise("test"))


def balanced_split(
    df: DataFrame, key: str, train_fraction: float = 0.8, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Split like `random_split`, but apply `train_fraction` to rows, even under heavy key skew.

    Rows are counted per slice of the key hash range. Slices are assigned to the test set until it
    is within sqrt(n) rows of its target size, skipping only those that would overshoot. If slices
    are too coarse, one is subdivided. The target is missed only if keys are too large to sum to it.
    """
    key_hash = random_bits("split", seed, key)
    is_test = F.lit(False)
    candidates_df = df
    n_needed = None
    for shift in range(64 - _SLICE_BITS, 0, -_SLICE_BITS):
        slice_id = F.shiftright(key_hash, shift)
        sizes = dict(candidates_df.groupBy(slice_id).count().collect())
        if n_needed is None:
            n_rows = sum(sizes.values())
            n_needed = (1 - train_fraction) * n_rows
            tolerance = math.sqrt(n_rows)
        selected, shortfall = _select_slices_greedily(
            sorted(sizes.items()), n_needed, tolerance
        )
        if shortfall > tolerance:
            largest_first = sorted(sizes.items(), key=lambda item: (-item[1], item[0]))
            fallback = _select_slices_greedily(largest_first, n_needed, tolerance)
            selected, shortfall = (
                fallback if fallback[1] <= tolerance else (selected, shortfall)
            )
        is_test = is_test | slice_id.isin(selected)
        n_needed = shortfall
        if n_needed <= tolerance or len(sizes) == 1 or len(selected) == len(sizes):
            break
        candidates_df = df.filter(
            slice_id == min(sorted(sizes.keys() - selected), key=sizes.get)
        )
    return df.withColumn("split_name", F.when(is_test, "test").otherwise("train"))


def random_folds(
    df: DataFrame, key: str, n_folds: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add `fold`, from 1 to `n_folds`, with roughly the same number of keys in each fold."""
    fold = F.pmod(random_bits("fold", seed, key), n_folds) + 1
    return df.withColumn("fold", fold.cast("int"))


def exact_split(
    df: DataFrame,
    key: str,
    train_size_fn: Callable[[int], int],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add `split_name`: 'train' for the first `train_size_fn(n)` rows of `shuffle`, else 'val'.

    Only the hash at the split boundary is looked up, so `df` is neither sorted nor repartitioned.
    `key` must be unique.
    """
    hashed_df = _draws(df.select(key), key, seed)
    block_sizes = sorted(hashed_df.groupBy(BLOCK).count().collect())
    n_needed = train_size_fn(sum(size for _, size in block_sizes))
    is_train = F.lit(n_needed > 0)
    for block, size in block_sizes:
        if 0 < n_needed <= size:
            row_number = F.row_number().over(
                Window.partitionBy(BLOCK).orderBy("_draw", key)
            )
            ranked_df = hashed_df.filter(F.col(BLOCK) == block).withColumn(
                "_place", row_number
            )
            boundary = ranked_df.filter(F.col("_place") == n_needed).first()
            key_hash = random_bits("shuffle", seed, key)
            is_train = (key_hash < boundary["_draw"]) | (
                (key_hash == boundary["_draw"]) & (df[key] <= boundary[key])
            )
        n_needed -= size
    return df.withColumn("split_name", F.when(is_train, "train").otherwise("val"))


def shuffle(
    df: DataFrame, key: str, groups: Sequence[str] = (), seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add `shuffle_no`, an independent random permutation of 1 to `n_shuffled` for each group."""
    one = F.lit(1)
    return running_totals_in_blocks(
        _draws(df, key, seed, groups),
        groups,
        order=["_draw", key],
        running={"shuffle_no": one},
        overall={"n_shuffled": one},
    ).drop("_draw")


def shuffled_batches(
    df: DataFrame, key: str, batch_size: int, epochs: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Repeat each row per `epoch`, assigning `batch_no` and `slot_no` from that epoch's shuffle."""
    repeated_df = df.withColumn(
        "epoch", F.explode(F.sequence(F.lit(1), F.lit(epochs), F.lit(1)))
    )
    shuffled_df = shuffle(repeated_df, key, ["epoch"], seed)
    return shuffled_df.select(
        "epoch", *df.columns, *_batch_and_slot("shuffle_no", batch_size)
    )


def ordered_batches(
    df: DataFrame, groups: Sequence[str], order: Sequence[str], batch_size: int
) -> DataFrame:
    """Split each group into consecutive batches, adding `batch_no` and `slot_no`."""
    ranked_df = add_row_number(df, groups, order, "_place")
    return ranked_df.select(*df.columns, *_batch_and_slot("_place", batch_size))


def _select_slices_greedily(
    slices: Iterable[tuple[int, int]], n_needed: float, tolerance: float
) -> tuple[set, float]:
    """Select (id, size) slices to approach `n_needed` rows; return their IDs and the shortfall."""
    selected = set()
    for slice_id, size in slices:
        if size - n_needed < min(n_needed, tolerance):
            selected.add(slice_id)
            n_needed -= size
    return selected, n_needed


def _draws(df: DataFrame, key: str, seed: int, groups: Sequence[str] = ()) -> DataFrame:
    """Add a seeded hash, `_draw`, whose leading bits define uniform blocks, 16 to 32 per task."""
    block_bits = (16 * get_parallelism(df.sparkSession) - 1).bit_length()
    key_hash = random_bits("shuffle", seed, *groups, key)
    return df.withColumns(
        {"_draw": key_hash, BLOCK: F.shiftright(key_hash, 64 - block_bits)}
    )


def _batch_and_slot(place: str, batch_size: int) -> tuple[Column, Column]:
    return (
        F.expr(f"({place} - 1) div {batch_size} AS batch_no"),
        F.expr(f"int(({place} - 1) % {batch_size}) AS slot_no"),
    )
