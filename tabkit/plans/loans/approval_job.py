"""End-to-end pipeline from raw applications to a report comparing three approval classifiers."""

from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabkit.errors import InputError
from tabkit.models.classifiers import (
    KINDS,
    Arities,
    Classifier,
    FitConfig,
    fit_classifiers,
)
from tabkit.operators.cleaning import as_number, fill_missing
from tabkit.operators.profiling import missing_profile
from tabkit.operators.quantiles import impute_distribution_with_median, outlier_counts
from tabkit.operators.sampling import balanced_split, random_folds, random_split
from tabkit.plans.loans.columns import (
    AMOUNT_COLUMNS,
    COLUMNS,
    NUMERIC_COLUMNS,
    read_applications,
    typed,
)
from tabkit.plans.loans.deliveries import stage_accepted_lines, rejected_lines
from tabkit.plans.loans.evaluation import holdout_counts, write_accuracy_report
from tabkit.plans.loans.features import record_set_aside
from tabkit.plans.loans.headers import parse_by_header
from tabkit.plans.loans.preparation import (
    Preparation,
    distribution_of,
    get_training_examples,
    build_patterns,
    fit_preprocessing_on_train,
)
from tabkit.plans.loans.quality import check_filled
from tabkit.runtime import run_concurrently, create_small_df
from tabkit.sources.csv_files import read_csv_lines
from tabkit.sources.output import Output
from tabkit.sources.tables import read_table

_RESULTS = (
    "model_name string, n_rows bigint, n_train bigint, n_test bigint, n_correct bigint,"
    " accuracy double"
)


def loan_approval_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    fitting: FitConfig = FitConfig(),
) -> DataFrame:
    """Ingest the raw CSV lines, then train and compare three approval classifiers.

    Lines are validated, staged as CSV files and read back. Preprocessing imputes missing values,
    bins amounts, indexes categories and selects eight features. A logistic regression, a decision
    tree and a random forest are then trained on the same 80% of the loans. Returns one row per
    model with its accuracy on the held-out loans.

    Writes `accuracy_report.txt`, the `accepted`, `quarantine` and `set_aside` tables, and reports
    on table shape, missing values before and after imputation, and outliers.
    """
    output = Output.of_job(spark, "loan_approval_job", output_dir)
    lines = read_table(spark, data_dir, "loan_csv_lines")
    fields = stage_accepted_lines(lines, output.path("landed"))
    return _compare_on_lines(fields, rejected_lines(lines), output, fitting)


def loan_csv_folder_approval_job(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str | None = None,
    *,
    fitting: FitConfig = FitConfig(),
) -> DataFrame:
    """Run `loan_approval_job` on a directory of CSV files, or on a single file.

    Columns are matched by name using each file's header, as in `loan_csv_header_load`.
    """
    output = Output.of_job(spark, "loan_approval_job", output_dir)
    fields, rejected, rejected_files = parse_by_header(read_csv_lines(spark, csv_dir))
    output.write_table("refused_files", rejected_files)
    return _compare_on_lines(fields, rejected, output, fitting)


def loan_blind_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    fitting: FitConfig = FitConfig(),
) -> DataFrame:
    """Compare the three classifiers on the stored loans without test set leakage.

    `loan_approval_job` fits imputation, category indexing and feature selection before splitting,
    which slightly inflates accuracy. This job fits them on the training set only.
    """
    output = Output.of_job(spark, "loan_blind_comparison", output_dir)
    raw = read_table(spark, data_dir, "loan_applications")
    return compare_classifiers(raw, typed(raw), output, fitting, blind=True)


def loan_cross_validation(
    spark: SparkSession,
    data_dir: str,
    *,
    folds: int = 5,
    fitting: FitConfig = FitConfig(),
) -> DataFrame:
    """Compare the three classifiers on the stored loans using k-fold cross-validation.

    On a single split, their accuracy differences are within sampling noise. Returns one row per
    fold and model to show whether a model is consistently better. Imputation, category indexing
    and feature selection are refitted for each fold, using only the training folds.
    """
    if folds < 2:
        raise InputError(f"there must be at least two folds, got {folds}")
    applications = random_folds(
        read_applications(spark, data_dir), "loan_id", folds, fitting.seed
    )

    def evaluate_fold(fold: int) -> list[tuple]:
        split_name = F.expr(f"if(fold = {fold}, 'test', 'train')")
        preparation, patterns = fit_preprocessing_on_train(
            applications.withColumn("split_name", split_name)
        )
        return [
            (fold, *row)
            for row in _train_and_evaluate(patterns, preparation.arities, fitting)
        ]

    results = run_concurrently(
        spark, *(partial(evaluate_fold, fold) for fold in range(1, folds + 1))
    )
    return create_small_df(spark, chain.from_iterable(results), f"fold int, {_RESULTS}")


def compare_classifiers(
    raw: DataFrame,
    applications: DataFrame,
    output: Output,
    fitting: FitConfig,
    blind: bool = False,
) -> DataFrame:
    """Profile `raw`, encode and split its typed `applications`, and train and test each classifier.

    Preprocessing is fitted on all rows, or only on the training set if `blind` is true. Outliers
    are reported but not removed, since the open-ended top bins limit their influence.
    """
    spark, seed = raw.sparkSession, fitting.seed
    fit_filter = F.lit(True)
    if blind:
        applications = random_split(applications, "loan_id", seed=seed)
        fit_filter = F.col("split_name") == "train"
    distribution, _ = run_concurrently(
        spark,
        partial(distribution_of, applications.filter(fit_filter)),
        partial(_report_shape, raw, output),
    )
    preparation = Preparation.from_distribution(distribution)
    encoded = preparation.encode(applications)
    imputed = fill_missing(applications.select(*COLUMNS), preparation.fills)

    def evaluate_classifiers() -> list[tuple]:
        split = (
            encoded
            if blind
            else balanced_split(get_training_examples(encoded), "loan_id", seed=seed)
        )
        patterns = build_patterns(split, "split_name")
        arities = preparation.choosing_features(patterns.filter(fit_filter)).arities
        return _train_and_evaluate(patterns, arities, fitting)

    metrics, *_ = run_concurrently(
        spark,
        evaluate_classifiers,
        partial(record_set_aside, encoded, output),
        partial(check_filled, imputed, preparation.fills, output),
        partial(_report_outliers, distribution, output),
    )
    results = create_small_df(spark, metrics, _RESULTS)
    write_accuracy_report(results, "n_test", output)
    return results


def _compare_on_lines(
    fields: DataFrame, rejected: DataFrame, output: Output, fitting: FitConfig
) -> DataFrame:
    """Write the accepted and rejected rows, then compare the classifiers.

    The accepted `fields` are stored with their parsed numeric values so that later passes do not
    reparse the lines or the numbers.
    """

    def write_quarantine() -> None:
        quarantined = output.write_table("quarantine", rejected)
        output.report("quarantine", quarantined.groupBy("outcome").count())

    numeric_cols = (
        as_number(name, "string").alias(f"parsed_{name}") for name in NUMERIC_COLUMNS
    )
    write_accepted = partial(
        output.write_table, "accepted", fields.select(*COLUMNS, *numeric_cols)
    )
    accepted, _ = run_concurrently(output.spark, write_accepted, write_quarantine)
    parsed = accepted.withColumns(
        {name: F.col(f"parsed_{name}") for name in NUMERIC_COLUMNS}
    )
    raw = accepted.select(*COLUMNS)
    applications = typed(parsed.select(*COLUMNS))
    return compare_classifiers(raw, applications, output, fitting)


def _report_shape(raw: DataFrame, output: Output) -> None:
    profile = output.report("missing_before", missing_profile(raw, NUMERIC_COLUMNS))
    shape = {"n_rows": profile[0]["n_rows"], "n_columns": len(profile)}
    output.report("table_shape", [{**shape, "column_types": dict(typed(raw).dtypes)}])


def _report_outliers(distribution: DataFrame, output: Output) -> None:
    amounts = distribution.filter(F.col("column_name").isin(*AMOUNT_COLUMNS))
    output.report("outliers", outlier_counts(impute_distribution_with_median(amounts)))


def _train_and_evaluate(
    patterns: DataFrame, arities: Arities, fitting: FitConfig
) -> list[tuple]:
    """Fit each classifier in KINDS on the 'train' split and return one metrics row per model."""

    def evaluate(kind: str, classifier: Classifier) -> tuple:
        return kind, *holdout_counts(classifier.transform(patterns)).first()

    classifiers = fit_classifiers(
        KINDS, patterns.filter("split_name = 'train'"), arities, fitting
    )
    return run_concurrently(
        patterns.sparkSession,
        *(partial(evaluate, *args) for args in zip(KINDS, classifiers)),
    )
