"""Row-level cleaning. Each operator uses a single projection regardless of the column count."""

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabkit.functions.cells import (
    NULL_TOKENS,
    bin_index,
    finite_or_null,
    parse_number,
    text_or_null,
)


def normalize_text_nulls(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Replace `null_tokens` with null in the given columns (all string columns by default)."""
    if columns is None:
        columns = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumns(
        {name: text_or_null(F.col(name), null_tokens) for name in columns}
    )


def as_number(name: str, dtype: str) -> Column:
    """Cast a string or numeric column to double; unparseable or non-finite values become null."""
    return parse_number(F.col(name)) if dtype == "string" else finite_or_null(name)


def cast_numbers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Apply `as_number` to the given columns."""
    dtypes = dict(df.dtypes)
    return df.withColumns({name: as_number(name, dtypes[name]) for name in columns})


def fill_missing(df: DataFrame, fills: Mapping[str, str | float | None]) -> DataFrame:
    """Replace nulls with each column's fill value, skipping columns whose fill value is None."""
    non_null_fills = {name: value for name, value in fills.items() if value is not None}
    return df.fillna(non_null_fills) if non_null_fills else df


def add_bins(
    df: DataFrame,
    lower_edges: Mapping[str, Sequence[float]],
    invalid: Literal["keep", "skip", "error"] = "keep",
) -> DataFrame:
    """Add `<column>_bin` for each column. Lower edges are inclusive; the last bin is unbounded.

    Nulls get a null bin. `invalid` controls rows with NaN or a value below the first edge:
    'keep' assigns a null bin, 'skip' drops the row and 'error' fails the job.
    """
    if invalid not in ("keep", "skip", "error"):
        raise ValueError(f"invalid must be 'keep', 'skip' or 'error', got {invalid!r}")
    binned_df = df.withColumns(
        {
            f"{name}_bin": bin_index(F.col(name), edges)
            for name, edges in lower_edges.items()
        }
    )
    if invalid == "keep":
        return binned_df
    for name in lower_edges:
        is_valid = F.col(name).isNull() | F.col(f"{name}_bin").isNotNull()
        error = F.raise_error(F.concat(F.lit(f"{name} fits no bin: "), F.col(name)))
        binned_df = binned_df.filter(
            is_valid if invalid == "skip" else F.when(is_valid, True).otherwise(error)
        )
    return binned_df
