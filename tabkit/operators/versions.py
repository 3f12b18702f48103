"""Deduplicate versioned records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest record per key (highest by `order`), breaking ties on the other columns.

    Partial aggregation reduces keys with many versions before the shuffle.
    """
    other_columns = [name for name in df.columns if name not in (*keys, *order)]
    latest_df = df.groupBy(*keys).agg(
        F.max(F.struct(*order, *other_columns)).alias("_latest")
    )
    return latest_df.selectExpr(
        *(f"`{name}`" if name in keys else f"_latest.`{name}`" for name in df.columns)
    )
