"""Data profiling: missing value counts and per-column value distributions.

Modes, exact quantiles, outlier fences and category dictionaries are all derived from
`value_distribution`, so they share a single table scan.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabkit.functions.cells import NULL_TOKENS
from tabkit.operators.cleaning import as_number
from tabkit.operators.ranking import running_totals


def null_counts(df: DataFrame) -> dict[str, int]:
    """Count the nulls in each column in a single pass."""
    count_exprs = (f"count_if(`{name}` IS NULL) AS `{name}`" for name in df.columns)
    return df.selectExpr(*count_exprs).first().asDict()


def missing_profile(df: DataFrame, numeric_columns: Sequence[str] = ()) -> DataFrame:
    """Return each column's data type and counts of nulls, null tokens and invalid numbers."""
    tokens_sql = ", ".join(f"'{token}'" for token in NULL_TOKENS)
    column_stats = []
    for name, dtype in df.dtypes:
        n_non_null = F.count(name)
        n_null_tokens = F.expr(
            f"count_if(`{name}` IN ({tokens_sql}))" if dtype == "string" else "0L"
        )
        n_valid = (
            F.count(as_number(name, dtype))
            if name in numeric_columns
            else n_non_null - n_null_tokens
        )
        column_stats.append(
            F.struct(F.lit(name), F.lit(dtype), n_non_null, n_null_tokens, n_valid)
        )
    counts_df = df.agg(
        F.count("*").alias("n_rows"), F.array(*column_stats).alias("columns")
    )
    return counts_df.selectExpr(
        "n_rows",
        "inline(columns) AS (column_name, data_type, n_filled, n_text_null, n_usable)",
    ).selectExpr(
        "column_name",
        "data_type",
        "n_rows",
        "n_rows - n_filled AS n_null",
        "n_text_null",
        "n_filled - n_text_null - n_usable AS n_bad_number",
        "n_rows - n_usable AS n_missing",
    )


def value_distribution(
    df: DataFrame, by_frequency: Sequence[str] = (), by_size: Sequence[str] = ()
) -> DataFrame:
    """Count and rank each distinct value of the given columns.

    Columns in `by_frequency` are ordered by descending count, then by value; numeric columns in
    `by_size` are ordered by value. Each column ends with a null row, even if it has no nulls.

    The result has `column_name`; the value, in `text` or `number`; its count `n_rows`; its
    1-based rank `place`; the inclusive cumulative count `rows_through`; and the column's
    `n_present` and `n_missing`. The counts are checkpointed, so `df` is not scanned again.
    """
    columns = [*by_frequency, *by_size]
    dtypes = dict(df.dtypes)

    def select_value(dtype: str) -> Column:
        cases = " ".join(
            f"WHEN {i} THEN {dtype}(`{name}`)"
            for i, name in enumerate(columns)
            if (dtypes[name] == "string") == (dtype == "string")
        )
        return F.expr(f"CASE _column_no {cases} END" if cases else f"{dtype}(NULL)")

    # A zero-weight, all-null row guarantees a null entry for every column. Union it before
    # unpivoting so that values are selected and counted in one whole-stage codegen loop.
    null_row_df = df.sparkSession.range(1, numPartitions=1).selectExpr("0L AS _weight")
    counts_df = (
        df.selectExpr(
            *(f"`{name}`" for name in dict.fromkeys(columns)), "1L AS _weight"
        )
        .unionByName(null_row_df, allowMissingColumns=True)
        .selectExpr("*", f"explode(sequence(0, {len(columns) - 1})) AS _column_no")
        .groupBy(
            "_column_no",
            select_value("string").alias("text"),
            select_value("double").alias("number"),
        )
        .agg(F.sum("_weight").alias("n_rows"))
        .select(
            F.lit(columns)[F.col("_column_no")].alias("column_name"),
            "text",
            "number",
            "n_rows",
        )
    )
    n_rows = F.col("n_rows")
    is_null = F.expr("text IS NULL AND number IS NULL")
    frequency = F.when(F.col("column_name").isin(*by_frequency), n_rows)
    return running_totals(
        counts_df,
        groups=["column_name"],
        order=[is_null, frequency.desc(), "text", "number"],
        running={"place": F.lit(1), "rows_through": n_rows},
        overall={
            "n_present": F.when(is_null, 0).otherwise(n_rows),
            "n_missing": F.when(is_null, n_rows).otherwise(0),
        },
    )


def value_counts(df: DataFrame, string_columns: Sequence[str]) -> DataFrame:
    """Count occurrences of each non-null value per string column; `place` 1 is the mode."""
    non_null_df = value_distribution(df, by_frequency=string_columns).filter(
        "text IS NOT NULL"
    )
    return non_null_df.selectExpr(
        "column_name",
        "text AS cell_value",
        "n_rows",
        "n_rows / n_present AS share",
        "place",
    )
