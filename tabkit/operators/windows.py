"""Sliding-window samples: each row's preceding values as `history` and its value as `target`.

Values must not be null. Except for `long_sliding_samples`, these operators process each series in
a single task, so they are intended for series of bounded length, such as one value per day.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabkit.errors import InputError
from tabkit.operators.ranking import add_global_row_number


def sliding_samples(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    lookback: int,
    lag_cols: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add `history` (oldest first) and `target`, dropping rows without `lookback` preceding rows.

    `lag_cols` maps new column names to source columns, read from the oldest row of the history.
    """
    if lookback < 1:
        raise InputError(f"lookback must be at least 1, got {lookback}")
    window = Window.partitionBy(*keys).orderBy(*order_by)
    samples = df.withColumns(
        {
            **{
                name: F.lag(source, lookback).over(window)
                for name, source in (lag_cols or {}).items()
            },
            "history": F.collect_list(value_col).over(
                window.rowsBetween(-lookback, -1)
            ),
            "target": F.col(value_col),
            "_place": F.row_number().over(window),
        }
    )
    return samples.filter(F.col("_place") > lookback).drop("_place")


def long_sliding_samples(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    lookback: int,
    chunk_rows: int = 8192,
) -> DataFrame:
    """Compute `sliding_samples` for series of any length.

    The sorted rows are partitioned into chunks. Each chunk also gets a copy of the preceding
    `lookback` rows, which are used only as history.
    """
    chunk_size = max(chunk_rows, lookback)
    numbered = add_global_row_number(df, [*keys, *order_by], "_row")
    chunked = numbered.selectExpr(
        "*",
        f"explode(sequence(_row div {chunk_size}, (_row + {lookback}) div {chunk_size})) AS _chunk",
    )
    samples = sliding_samples(chunked, [*keys, "_chunk"], ["_row"], value_col, lookback)
    return samples.filter(f"_chunk = _row div {chunk_size}").drop("_row", "_chunk")


def samples_after_context(
    df: DataFrame,
    is_context_col: str,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    lookback: int,
) -> DataFrame:
    """Compute `sliding_samples`; rows flagged by `is_context_col` sort first and are history only.

    `n_context` is the number of values in `history` that come from context rows.
    """
    is_target = (~F.col(is_context_col)).cast("int")
    order_by = ["_own", *order_by]
    window = Window.partitionBy(*keys).orderBy(*order_by)
    target_count = F.sum("_own").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    n_context = F.greatest(lookback + 1 - target_count, F.lit(0)).cast("int")
    flagged = df.withColumn("_own", is_target).withColumn("n_context", n_context)
    return (
        sliding_samples(flagged, keys, order_by, value_col, lookback)
        .filter("_own = 1")
        .drop("_own")
    )


def tail_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], count: int
) -> DataFrame:
    """Return the last `count` rows of each series; `steps_back` is 1 for the final row."""
    desc_window = Window.partitionBy(*keys).orderBy(*map(F.desc, order_by))
    numbered = df.withColumn("steps_back", F.row_number().over(desc_window))
    return numbered.filter(F.col("steps_back") <= count)
