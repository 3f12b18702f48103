"""Join group aggregates back to their rows, using salting to handle skewed keys.

Every row gets a salt. The aggregation, which Spark runs map-side first, also collects each group's
distinct salts. The result is replicated for only those salts and joined on key and salt, so
single-row groups are not replicated and hot keys are spread over up to N_SALTS tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

N_SALTS = 1024


def add_salt(df: DataFrame, *salt_cols: Column | str) -> DataFrame:
    """Add a `salt` column by hashing `salt_cols`, which should vary within a group."""
    return df.withColumn(
        "salt", F.pmod(F.xxhash64(*salt_cols), F.lit(N_SALTS)).cast("short")
    )


def salts() -> Column:
    """Collect each group's distinct salts into the `salts` column required by `join_salted`."""
    return F.collect_set("salt").alias("salts")


def join_salted(
    salted_df: DataFrame,
    groups_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join salted rows to a DataFrame with one row per group."""
    replicated_df = groups_df.withColumn("salt", F.explode("salts")).drop("salts")
    return salted_df.join(replicated_df.hint("merge"), [*join_keys, "salt"], how).drop(
        "salt"
    )
