"""Profile and clean loan applications: missing values, imputation, quartiles and outliers.

Input rows are not deduplicated. A value is missing if it is null, a null placeholder such as 'NA'
or, in a numeric column, anything but a finite decimal. All other strings are used as is.
"""

from pyspark.sql import DataFrame, Row, SparkSession

from tabkit.errors import ResultValidationError
from tabkit.operators import profiling, quantiles
from tabkit.operators.cleaning import fill_missing, normalize_text_nulls
from tabkit.operators.imputation import compute_fill_values, fills_by_column
from tabkit.plans.loans.columns import (
    AMOUNT_COLUMNS,
    MODE_IMPUTED_COLUMNS,
    NUMERIC_COLUMNS,
    read_applications,
    typed,
)
from tabkit.runtime import run_concurrently
from tabkit.sources.output import Output
from tabkit.sources.tables import read_table


def loan_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table size and each column's stored type and missing value counts.

    Nulls, null placeholders and invalid numbers are counted separately, because counting only
    nulls greatly understates the missing data in a table read from CSV.
    """
    return profiling.missing_profile(
        read_table(spark, data_dir, "loan_applications"), NUMERIC_COLUMNS
    )


def loan_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw values of every string column except the ID, to find inconsistent spellings.

    `share` is relative to the column's non-missing values. `place` is the frequency rank (1 is the
    mode), with ties broken in code point order.
    """
    raw_df = read_table(spark, data_dir, "loan_applications").drop("loan_id")
    string_columns = [name for name, dtype in raw_df.dtypes if dtype == "string"]
    return profiling.value_counts(normalize_text_nulls(raw_df), string_columns)


def loan_fill_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fill value and missing value count for each imputed column.

    Categorical columns and credit history use the mode, which introduces no new category. Amounts
    use the exact lower median, which is robust to their long tails.
    """
    return _compute_fill_values(read_applications(spark, data_dir))


def loan_impute(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Normalize null placeholders, cast numeric columns to double and impute missing values.

    Education, property area and the loan decision are not imputed, and outliers are left unchanged.
    Reports missing counts before and after, and fails if an imputed column still contains nulls.
    """
    output = Output.of_job(spark, "loan_impute", output_dir)
    raw_df = read_table(spark, data_dir, "loan_applications")
    applications = typed(raw_df)
    fill_rows, profile_rows = run_concurrently(
        spark,
        lambda: _compute_fill_values(applications).collect(),
        profiling.missing_profile(raw_df).collect,
    )
    output.report("missing_before", _add_invalid_number_counts(profile_rows, fill_rows))
    fills = fills_by_column(fill_rows)
    filled = fill_missing(applications, fills)
    check_filled(filled, fills, output)
    return filled


def check_filled(filled: DataFrame, fills: dict, output: Output) -> None:
    """Report null counts after imputation, and fail if a column with a fill value has nulls."""
    null_counts = profiling.null_counts(filled)
    output.report(
        "missing_after",
        [{"column_name": c, "n_missing": n} for c, n in null_counts.items()],
    )
    if unfilled_columns := [
        name
        for name, count in null_counts.items()
        if count and fills.get(name) is not None
    ]:
        raise ResultValidationError(
            f"columns still have gaps after filling: {', '.join(unfilled_columns)}"
        )


def loan_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and median of the four amount columns in a single pass.

    Each estimate is an actual column value, with a relative rank error of at most 0.001.
    """
    applications = read_applications(spark, data_dir)
    return quantiles.approximate_quantiles(
        applications, AMOUNT_COLUMNS, percents=(25, 50, 75)
    )


def loan_outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact quartiles, IQR fences and outlier counts for the four imputed amount columns.

    An outlier lies strictly more than 1.5 * IQR outside the quartiles. When most rows share a
    value, as with the loan term, the IQR is 0 and every other value is an outlier.
    """
    distribution = profiling.value_distribution(
        read_applications(spark, data_dir), by_size=AMOUNT_COLUMNS
    )
    return quantiles.outlier_counts(
        quantiles.impute_distribution_with_median(distribution)
    )


def loan_outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the amounts outside the IQR fences of `loan_outlier_report` for review.

    Returns one row per loan and column, with the amount, its side ('low' or 'high') and that fence.
    """
    applications = read_applications(spark, data_dir)
    distribution = profiling.value_distribution(applications, by_size=AMOUNT_COLUMNS)
    fences = quantiles.exact_fences(
        quantiles.impute_distribution_with_median(distribution)
    )
    # The median lies between the quartiles, so the rows need no imputation to find the outliers.
    return quantiles.outlier_cells(
        applications, ["loan_id"], AMOUNT_COLUMNS, fences
    ).distinct()


def loan_segment_outliers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the outliers in each amount column, grouped by property area and education.

    An outlier in one segment may be typical in another. Quartiles are approximate, counts outside
    their fences are exact, and nothing is imputed. Null segment values form their own groups.
    """
    applications = read_applications(spark, data_dir)
    segment_columns = ["property_area", "education"]
    return quantiles.approximate_outliers_by_group(
        applications, segment_columns, AMOUNT_COLUMNS
    )


def _compute_fill_values(applications: DataFrame) -> DataFrame:
    distribution = profiling.value_distribution(
        applications, MODE_IMPUTED_COLUMNS, AMOUNT_COLUMNS
    )
    return compute_fill_values(distribution, MODE_IMPUTED_COLUMNS, AMOUNT_COLUMNS)


def _add_invalid_number_counts(
    profile_rows: list[Row], fill_rows: list[Row]
) -> list[dict]:
    """Update the raw profile of imputed columns, counting nulls added by parsing as invalid numbers."""
    profile = {row.column_name: row.asDict() for row in profile_rows}
    for fill_row in fill_rows:
        stats = profile[fill_row.column_name]
        stats.update(
            n_bad_number=fill_row.n_missing - stats["n_missing"],
            n_missing=fill_row.n_missing,
        )
    return list(profile.values())
