"""Row numbers and running totals over groups that are too large for one task.

A standard window sends an entire group to one task. These operators split each group into ordered
blocks, apply windows within each block, and accumulate only the block totals across the group.
Group columns must not be null.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tabkit.runtime import checkpoint_df

BLOCK = "_block"
# DataFrames up to this row count are small enough for a standard window, regardless of skew.
PLAIN_WINDOW_ROWS = 250_000

Order = Sequence[Column | str]


def add_row_number(
    df: DataFrame, groups: Sequence[str], order: Order, name: str
) -> DataFrame:
    """Add the 1-based row number within each group as column `name`."""
    return running_totals(df, groups, order, {name: F.lit(1)})


def running_totals(
    df: DataFrame,
    groups: Sequence[str],
    order: Order,
    running: Mapping[str, Column],
    overall: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add inclusive cumulative sums (`running`) and totals (`overall`) for each group."""
    df = checkpoint_df(df)
    if df.count() <= PLAIN_WINDOW_ROWS:
        group_window = Window.partitionBy(*groups)
        return df.withColumns(
            {
                name: F.sum(expr).over(_cumulative_window(group_window, order))
                for name, expr in running.items()
            }
            | {
                name: F.sum(expr).over(group_window)
                for name, expr in (overall or {}).items()
            }
        )
    # Range boundaries are sampled, so checkpoint to give both consumers the same partitioning.
    blocks_df = checkpoint_df(
        df.repartitionByRange(*groups, *order).withColumn(BLOCK, F.spark_partition_id())
    )
    return running_totals_in_blocks(blocks_df, groups, order, running, overall)


def running_totals_in_blocks(
    blocks_df: DataFrame,
    groups: Sequence[str],
    order: Order,
    running: Mapping[str, Column],
    overall: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute `running_totals` using an existing BLOCK column that is non-decreasing in `order`."""
    overall = overall or {}
    block_totals_df = blocks_df.groupBy(*groups, BLOCK).agg(
        *(F.sum(expr).alias(name) for name, expr in {**running, **overall}.items())
    )
    group_window = Window.partitionBy(*groups)
    preceding_window = group_window.orderBy(BLOCK).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = block_totals_df.select(
        *groups,
        BLOCK,
        *(
            F.zeroifnull(F.sum(name).over(preceding_window)).alias(name)
            for name in running
        ),
        *(F.sum(name).over(group_window).alias(name) for name in overall),
    )
    block_window = _cumulative_window(Window.partitionBy(*groups, BLOCK), order)
    totals = {
        name: F.col(name) + F.sum(expr).over(block_window)
        for name, expr in running.items()
    }
    return blocks_df.join(offsets_df, [*groups, BLOCK]).withColumns(totals).drop(BLOCK)


def add_global_row_number(df: DataFrame, order: Order, name: str) -> DataFrame:
    """Sort `df` and add a 1-based global row number as column `name`, without a join."""
    blocks_df = checkpoint_df(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {BLOCK: F.spark_partition_id(), name: F.monotonically_increasing_id()}
        )
    )
    # Collect one row per partition. IDs are consecutive within each, so an offset gives row numbers.
    block_stats = sorted(
        blocks_df.groupBy(BLOCK).agg(F.count("*"), F.max(name)).collect()
    )
    offsets = [0] * (block_stats[-1][0] + 1 if block_stats else 1)
    for (block, _, last_id), last_row_number in zip(
        block_stats, accumulate(row[1] for row in block_stats)
    ):
        offsets[block] = last_row_number - last_id
    offset = F.expr(f"array({', '.join(f'{value}L' for value in offsets)})[{BLOCK}]")
    return blocks_df.withColumn(name, F.col(name) + offset).drop(BLOCK)


def _cumulative_window(window: WindowSpec, order: Order) -> WindowSpec:
    return window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
