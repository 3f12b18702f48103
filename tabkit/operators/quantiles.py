"""Quantiles and outlier detection. Quantiles are always observed values, never interpolated."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabkit.operators.lookup import lookup

# Outliers lie more than 1.5 interquartile ranges outside the quartiles.
IQR_MULTIPLIER = 1.5
# Maximum rank error for approximate quantiles, as a fraction of the value count.
RANK_ERROR = 0.001


def is_quantile_row(quantile: float) -> Column:
    """Check whether a `value_distribution` row holds the ceil(quantile * n)-th smallest value."""
    return F.expr(
        f"ceil({quantile}BD * n_present) BETWEEN rows_through - n_rows + 1 AND rows_through"
    )


def impute_distribution_with_median(distribution_df: DataFrame) -> DataFrame:
    """Adjust the counts in a `value_distribution` to reflect median imputation."""
    n_missing = F.col("n_missing")
    is_median = is_quantile_row(0.5)
    is_at_or_above_median = F.expr(
        "number IS NOT NULL AND 2 * rows_through >= n_present"
    )
    return distribution_df.withColumns(
        {
            "n_rows": F.col("n_rows") + F.when(is_median, n_missing).otherwise(0),
            "rows_through": F.col("rows_through")
            + F.when(is_at_or_above_median, n_missing).otherwise(0),
            "n_present": F.col("n_present") + n_missing,
        }
    ).drop("n_missing")


def exact_fences(distribution_df: DataFrame) -> DataFrame:
    """Compute exact quartiles and Tukey fences for each column of a `value_distribution`."""
    quartiles_df = distribution_df.groupBy("column_name").agg(
        F.max(F.when(is_quantile_row(0.25), F.col("number"))).alias("q1"),
        F.max(F.when(is_quantile_row(0.75), F.col("number"))).alias("q3"),
    )
    q1, q3 = F.col("q1"), F.col("q3")
    lower, upper = _compute_fences(q1, q3)
    return quartiles_df.withColumns(
        {"iqr": q3 - q1, "lower_bound": lower, "upper_bound": upper}
    )


def outlier_counts(distribution_df: DataFrame) -> DataFrame:
    """Return each column's `exact_fences` and the number of values strictly outside them."""
    fences_df = exact_fences(
        distribution_df
    )  # One row per column, so it can be broadcast.
    n_outliers = F.when(_is_outlier(F.col("number")), F.col("n_rows")).otherwise(0)
    return (
        distribution_df.join(F.broadcast(fences_df), "column_name")
        .groupBy(*fences_df.columns)
        .agg(F.sum(n_outliers).alias("n_outliers"))
    )


def outlier_cells(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], fences_df: DataFrame
) -> DataFrame:
    """Return values strictly outside the bounds in `fences_df`, which has one row per column."""
    unpivoted_df = df.unpivot(list(keys), list(columns), "column_name", "amount")
    outliers_df = unpivoted_df.join(F.broadcast(fences_df), "column_name").filter(
        _is_outlier(F.col("amount"))
    )
    return outliers_df.selectExpr(
        *keys,
        "column_name",
        "amount",
        "if(amount < lower_bound, 'low', 'high') AS side",
        "if(amount < lower_bound, lower_bound, upper_bound) AS fence",
    )


def approximate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    percents: Sequence[int],
    rank_error: float = RANK_ERROR,
) -> DataFrame:
    """Estimate column quantiles from mergeable sketches, in one pass without shuffling rows."""
    quantiles = [percent / 100 for percent in percents]
    sketches = (
        F.struct(
            F.lit(name), F.count(name), _approx_percentiles(name, quantiles, rank_error)
        )
        for name in columns
    )
    return (
        df.agg(F.array(*sketches).alias("sketches"))
        .selectExpr("inline(sketches) AS (column_name, n_values, estimates)")
        .select("*", F.posexplode(F.lit(list(percents))).alias("position", "percent"))
        .selectExpr(
            "column_name", "percent", "n_values", "estimates[position] AS estimate"
        )
    )


def approximate_outliers_by_group(
    df: DataFrame,
    groups: Sequence[str],
    columns: Sequence[str],
    rank_error: float = RANK_ERROR,
) -> DataFrame:
    """Estimate quartiles per group and column, with an exact count of values outside their fences."""
    quartile_exprs = (
        _approx_percentiles(name, [0.25, 0.75], rank_error)[i].alias(
            f"{name}_{quartile}"
        )
        for name in columns
        for i, quartile in enumerate(("q1", "q3"))
    )
    quartiles_df = df.groupBy(*groups).agg(F.count("*").alias("_rows"), *quartile_exprs)

    def summarize_column(name: str) -> Column:
        q1, q3 = F.col(f"{name}_q1"), F.col(f"{name}_q3")
        n_outliers = F.count_if(~F.col(name).between(*_compute_fences(q1, q3)))
        return F.struct(F.lit(name), F.count(name), F.max(q1), F.max(q3), n_outliers)

    return (
        lookup(df.select(*groups, *columns), quartiles_df, groups, weight="_rows")
        .groupBy(*groups)
        .agg(F.array(*map(summarize_column, columns)).alias("columns"))
        .selectExpr(
            *groups, "inline(columns) AS (column_name, n_values, q1, q3, n_outliers)"
        )
        .filter("n_values > 0")
    )


def _approx_percentiles(
    column: str, quantiles: Sequence[float], rank_error: float
) -> Column:
    # Double the nominal accuracy to allow for rank rounding inside the sketch.
    return F.percentile_approx(column, list(quantiles), int(2 / rank_error))


def _compute_fences(q1: Column, q3: Column) -> tuple[Column, Column]:
    margin = IQR_MULTIPLIER * (q3 - q1)
    return q1 - margin, q3 + margin


def _is_outlier(value: Column) -> Column:
    return (value < F.col("lower_bound")) | (value > F.col("upper_bound"))
