"""Bounded, deterministic sampling for model fitting."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabkit.operators.lookup import lookup


def bounded_stratified_sample(
    df: DataFrame, stratum_col: str, size: int, sample_key: Column
) -> DataFrame:
    """Return up to `size` rows per stratum with the smallest `sample_key` (uniform from 0 to 1).

    Rows are deduplicated by sample key so that duplicates cannot displace other rows. Each stratum
    is prefiltered map-side to about twice `size` keys using an approximate distinct count, so the
    shuffle does not grow with the input.
    """
    keyed_df = df.withColumn("_draw", sample_key)
    stratum_stats_df = keyed_df.groupBy(stratum_col).agg(
        F.approx_count_distinct("_draw").alias("_draws"), F.min("_draw").alias("_least")
    )
    candidates_df = (
        lookup(keyed_df, stratum_stats_df, [stratum_col], weight="_draws")
        .filter((F.col("_draw") - F.col("_least")) * F.col("_draws") < 2 * size + 32)
        .dropDuplicates([stratum_col, "_draw"])
    )
    row_number = F.row_number().over(Window.partitionBy(stratum_col).orderBy("_draw"))
    return (
        candidates_df.withColumn("_place", row_number)
        .filter(F.col("_place") <= size)
        .select(*df.columns)
    )
