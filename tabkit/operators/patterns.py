"""Aggregate discrete features into patterns: distinct rows with a frequency weight, `n_rows`.

Bins and category indexes have low cardinality, so even large tables have few patterns. Statistics
and models that weight each pattern by `n_rows` give the same results as on the original rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_patterns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per distinct combination of `columns`, summing `n_rows` if `df` already has it."""
    weight = F.col("n_rows") if "n_rows" in df.columns else F.lit(1)
    return df.groupBy(*columns).agg(F.sum(weight).alias("n_rows"))


def count_rows_where(condition: Column) -> Column:
    """Return an aggregate that sums `n_rows` over the patterns matching `condition`."""
    return F.zeroifnull(F.sum(F.when(condition, F.col("n_rows"))))
