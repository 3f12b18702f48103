"""Feature engineering for loan applications: binning, indexing, chi-square tests and selection.

Rows are not deduplicated, which matches what a model trained on the table would see.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabkit.operators.cleaning import add_bins
from tabkit.operators.encoding import build_category_dictionary
from tabkit.operators.profiling import value_distribution
from tabkit.plans.loans.columns import (
    AMOUNT_COLUMNS,
    BIN_EDGES,
    FEATURES,
    N_SELECTED_FEATURES,
    MODE_IMPUTED_COLUMNS,
    TEXT_COLUMNS,
    read_applications,
    typed,
)
from tabkit.plans.loans.deliveries import parse_accepted_lines
from tabkit.plans.loans.preparation import (
    Preparation,
    count_labels_by_feature,
    get_training_examples,
    run_chi_square_tests,
    build_patterns,
    fit_preprocessing,
    get_excluded_applications,
)
from tabkit.runtime import run_concurrently, create_small_df
from tabkit.sources.output import Output
from tabkit.sources.tables import read_table

_FEATURE_TEST_SCHEMA = (
    "feature_no int, feature_name string, statistic double, dof int, p_value double,"
    " place int, selected boolean"
)


def loan_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket incomes, loan amount and term into four fixed bins each.

    Binning keeps extreme amounts from dominating a model, so outliers need not be dropped. A bin
    includes its lower edge (see BIN_EDGES), and the last is unbounded. Nothing is imputed: missing
    or negative values get a null bin, and `has_negative` flags rows with a negative value.
    """
    has_negative = (F.least(*AMOUNT_COLUMNS) < 0).eqNullSafe(True).alias("has_negative")
    binned = add_bins(read_applications(spark, data_dir), BIN_EDGES)
    return binned.select(
        "loan_id", *(f"{name}_bin" for name in AMOUNT_COLUMNS), has_negative
    )


def loan_category_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the dictionary that indexes categorical features and the label by frequency.

    Index 0 is a column's most frequent value after imputation, so label 0 is the majority class,
    whichever that is. Each feature has a final entry with a null category for missing and unseen
    values. Writes the table `dictionary`, which `CategoryIndex` uses to encode and decode.
    """
    distribution = value_distribution(
        read_applications(spark, data_dir), by_frequency=TEXT_COLUMNS
    )
    dictionary = build_category_dictionary(
        distribution, TEXT_COLUMNS, MODE_IMPUTED_COLUMNS
    )
    # Unlabeled loans are excluded rather than treated as a separate class.
    dictionary = dictionary.filter(
        "column_name != 'loan_status' OR category IS NOT NULL"
    )
    output = Output.of_job(spark, "loan_category_index", output_dir)
    return output.write_table("dictionary", dictionary)


def loan_feature_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode each application that has a decision as eleven features and a label.

    `features` holds six category indexes, the credit history and four bins, in the order of
    FEATURES. Applications that are unlabeled, or have a numeric value that is negative or cannot
    be imputed, are written to the table `set_aside` with the exclusion reason.
    """
    applications = read_applications(spark, data_dir)
    preprocessor = Preparation.fit(applications)
    encoded = preprocessor.encode(applications)
    record_set_aside(encoded, Output.of_job(spark, "loan_feature_vectors", output_dir))
    return get_training_examples(encoded).select(
        "loan_id", "loan_status", "label", preprocessor.vector
    )


def record_set_aside(encoded: DataFrame, output: Output) -> None:
    """Write the applications excluded from training and report their count per reason."""
    excluded = output.write_table("set_aside", get_excluded_applications(encoded))
    output.report("set_aside", excluded.groupBy("reason").count())


def loan_approval_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approval count, refusal count and approval rate of every category and bin.

    `expected_approved` is the expected number of approvals if the feature were independent of
    the label. These are the contingency tables used by `loan_chi_square`.
    """
    return count_labels_by_feature(_load_patterns(spark, data_dir)).select(
        "feature_no",
        F.lit(list(FEATURES))[F.col("feature_no")].alias("feature_name"),
        "feature_value",
        F.expr("observed[0] AS n_approved"),
        F.expr("observed[1] AS n_refused"),
        F.expr("n_approved / (n_approved + n_refused) AS approval_rate"),
        F.expr("expected[0] AS expected_approved"),
    )


def loan_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test of each feature against the label and select the top eight.

    Returns one row per feature with Pearson's statistic, degrees of freedom and p-value. `place`
    ranks by p-value, because higher-cardinality features get larger statistics by chance alone.
    """
    ranked = enumerate(run_chi_square_tests(_load_patterns(spark, data_dir)), start=1)
    rows = ((*result, rank, rank <= N_SELECTED_FEATURES) for rank, result in ranked)
    return create_small_df(spark, rows, _FEATURE_TEST_SCHEMA)


def loan_selected_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the eight-feature training table and save the fitted preprocessor.

    The rows are those of `loan_feature_vectors`; `feature_nos` lists the features selected by
    `loan_chi_square`. Writes the table `training_table` and the directory `preparation`.
    """
    output = Output.of_job(spark, "loan_selected_vectors", output_dir)
    preprocessor, encoded, _ = fit_preprocessing(read_applications(spark, data_dir))
    feature_indexes = F.lit([FEATURES.index(name) for name in preprocessor.kept]).alias(
        "feature_nos"
    )
    training_df = get_training_examples(encoded).select(
        "loan_id", "loan_status", "label", feature_indexes, preprocessor.vector
    )
    written_df, _ = run_concurrently(
        spark,
        partial(output.write_table, "training_table", training_df),
        partial(preprocessor.save, output.path("preparation")),
    )
    return written_df


def loan_encode_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode delivered applications with a preprocessor fitted on the stored ones.

    Returns one row per accepted line. Unseen categories are kept and counted in `n_unknown` to
    reveal data drift. `features` is null if a numeric value is negative or cannot be imputed.
    """
    preprocessor = Preparation.fit(read_applications(spark, data_dir))
    incoming = typed(
        parse_accepted_lines(read_table(spark, data_dir, "loan_csv_lines"))
    )
    features = F.when(F.col("is_sound"), preprocessor.vector).alias("features")
    encoded = preprocessor.encode(incoming)
    return encoded.select("file_name", "line_no", "loan_id", features, "n_unknown")


def _load_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    applications = read_applications(spark, data_dir)
    return build_patterns(Preparation.fit(applications).encode(applications))
