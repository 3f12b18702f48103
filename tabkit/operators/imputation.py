"""Compute fill values for imputing missing data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tabkit.operators.quantiles import is_quantile_row


def compute_fill_values(
    distribution_df: DataFrame,
    mode_columns: Sequence[str],
    median_columns: Sequence[str],
) -> DataFrame:
    """Return one row per column with its mode (the smallest on ties) or exact lower median.

    `distribution_df` is a `value_distribution` with `mode_columns` ordered by frequency and
    `median_columns` by value. Columns with no non-null values get a null fill value.
    """
    uses_mode = F.col("column_name").isin(*mode_columns)
    is_fill_value = F.when(uses_mode, F.col("place") == 1).otherwise(
        is_quantile_row(0.5)
    )
    return (
        distribution_df.filter(
            F.col("column_name").isin(*mode_columns, *median_columns)
        )
        .filter(is_fill_value | F.expr("text IS NULL AND number IS NULL"))
        .groupBy(
            "column_name",
            F.when(uses_mode, "mode").otherwise("median").alias("fill_method"),
        )
        .agg(
            F.max(F.when(is_fill_value, F.col("text"))).alias("fill_text"),
            F.max(F.when(is_fill_value, F.col("number"))).alias("fill_number"),
            F.max("n_missing").alias("n_missing"),
        )
    )


def collect_fills(fills: DataFrame) -> dict[str, str | float | None]:
    """Collect `compute_fill_values` output (one row per column) as a mapping for `fill_missing`."""
    return fills_by_column(fills.collect())


def fills_by_column(rows: Sequence[Row]) -> dict[str, str | float | None]:
    """Build the same mapping as `collect_fills` from already collected rows."""
    return {
        row.column_name: row.fill_number if row.fill_text is None else row.fill_text
        for row in rows
    }
