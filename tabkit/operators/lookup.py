"""Lookup joins against tables of fitted parameters that grow with the data."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabkit.runtime import checkpoint_df, create_small_df, get_parallelism

BROADCAST_BYTES = 64 << 20
HOT_KEYS = 4096
# Salted keys are hash-partitioned, so several salts per task are needed to balance the load.
_SALTS_PER_TASK = 16


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate an upper bound on the broadcast size of a row of numeric and string columns."""
    string_columns = (name for name, dtype in df.dtypes if dtype == "string")
    length_exprs = (f"ifnull(octet_length(`{name}`), 0)" for name in string_columns)
    return F.expr(" + ".join([f"{32 + 16 * len(df.columns)}L", *length_exprs]))


def broadcast_if_small(df: DataFrame, table_bytes: int) -> DataFrame:
    """Hint a broadcast join if `table_bytes` is within the threshold, else a sort-merge join."""
    return F.broadcast(df) if table_bytes <= BROADCAST_BYTES else df.hint("merge")


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    weight: str,
    table_bytes: int | None = None,
) -> DataFrame:
    """Left-join `df` to `lookup_df`, which has one row per join key, using null-safe equality.

    If `table_bytes` is omitted, the lookup table is checkpointed and its size estimated. Small
    tables are broadcast. Large tables use a shuffle join that salts the hottest keys in `df`,
    regardless of key width or presence in the lookup table. Streaming input cannot be counted in
    advance, so its hot keys are identified from the lookup table's `weight` column.
    """
    if table_bytes is None:
        lookup_df = checkpoint_df(lookup_df)
        table_bytes = lookup_df.agg(
            F.zeroifnull(F.sum(estimate_row_bytes(lookup_df)))
        ).first()[0]
    if table_bytes <= BROADCAST_BYTES:
        joined_df = _join_as_struct(df, F.broadcast(lookup_df), keys, "_found")
    else:
        joined_df = _join_as_struct(
            *_salt_hot_keys(df, lookup_df, keys, weight), [*keys, "_salt"], "_found"
        )
    return joined_df.selectExpr(*(f"`{name}`" for name in df.columns), "_found.*")


def _salt_hot_keys(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], weight: str
) -> tuple[DataFrame, DataFrame]:
    """Add `_salt`, salting hot keys in proportion to frequency and replicating lookup rows per salt."""
    key_hash = F.xxhash64(
        *(F.col(f"`{key}`").try_cast(lookup_df.schema[key].dataType) for key in keys)
    )
    counts_df = (
        lookup_df.select(key_hash, weight)
        if df.isStreaming
        else df.groupBy(key_hash).count()
    )
    hot_key_counts = dict(
        counts_df.toDF("hash", "n").filter("n > 1").orderBy(F.desc("n")).take(HOT_KEYS)
    )
    rows_per_salt = (
        sum(hot_key_counts.values())
        / get_parallelism(df.sparkSession)
        / _SALTS_PER_TASK
    )
    salt_counts = (
        (hash_value, math.ceil(n_rows / rows_per_salt))
        for hash_value, n_rows in hot_key_counts.items()
    )
    hot_keys_df = F.broadcast(
        create_small_df(df.sparkSession, salt_counts, "_hash long, _salts int")
    )
    hashable_columns = (f"`{name}`" for name, dtype in df.dtypes if "map<" not in dtype)
    row_hash = F.xxhash64(F.spark_partition_id(), *hashable_columns)
    df, lookup_df = (
        side.join(hot_keys_df, key_hash == F.col("_hash"), "left")
        for side in (df, lookup_df)
    )
    n_salts = F.coalesce("_salts", F.lit(1))
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return (
        df.withColumn("_salt", F.pmod(row_hash, n_salts).cast("int")),
        replicated_df.drop("_hash", "_salts").hint("merge"),
    )


def _join_as_struct(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Left-join `lookup_df`, packing its non-key columns into the struct column `name`."""
    aliases = {f"`{key}`": f"`{name}_{key}`" for key in keys}
    value_columns_sql = ", ".join(
        f"`{column}`" for column in lookup_df.columns if column not in keys
    )
    packed_df = lookup_df.selectExpr(
        *(f"{key} AS {alias}" for key, alias in aliases.items()),
        f"struct({value_columns_sql}) AS {name}",
    )
    join_condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in aliases.items()
    )
    return df.join(packed_df, F.expr(join_condition), "left")
