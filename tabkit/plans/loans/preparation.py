"""Fit and apply the preprocessing that turns loan applications into numeric features."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabkit.operators.cleaning import add_bins, fill_missing
from tabkit.operators.encoding import CategoryIndex, build_category_dictionary
from tabkit.operators.imputation import collect_fills, compute_fill_values
from tabkit.operators.patterns import count_patterns
from tabkit.operators.profiling import value_distribution
from tabkit.operators.selection import (
    ChiSquareResult,
    chi_square_ranking,
    build_contingency_tables,
)
from tabkit.plans.loans.columns import (
    AMOUNT_COLUMNS,
    APPROVED,
    BIN_EDGES,
    CATEGORICAL_COLUMNS,
    FEATURES,
    N_SELECTED_FEATURES,
    MODE_IMPUTED_COLUMNS,
    NUMERIC_COLUMNS,
    REFUSED,
    TEXT_COLUMNS,
)
from tabkit.runtime import run_concurrently, checkpoint_df
from tabkit.sources.files import FileSystemClient


@dataclass(frozen=True)
class Preparation:
    """Fitted preprocessor: fill values, category indexes, bin edges and the selected FEATURES."""

    fills: Mapping[str, str | float | None]
    index: CategoryIndex
    bin_edges: Mapping[str, Sequence[float]]
    kept: Sequence[str] = FEATURES

    @classmethod
    def fit(cls, applications: DataFrame) -> "Preparation":
        """Fit fill values and category indexes on typed applications in a single scan."""
        return cls.from_distribution(distribution_of(applications))

    @classmethod
    def from_distribution(cls, distribution: DataFrame) -> "Preparation":
        fill_values, index = run_concurrently(
            distribution.sparkSession,
            partial(
                collect_fills,
                compute_fill_values(distribution, MODE_IMPUTED_COLUMNS, AMOUNT_COLUMNS),
            ),
            partial(
                CategoryIndex,
                build_category_dictionary(
                    distribution, TEXT_COLUMNS, MODE_IMPUTED_COLUMNS
                ),
            ),
        )
        return cls(fill_values, index, BIN_EDGES)

    def encode(self, applications: DataFrame) -> DataFrame:
        """Impute nulls, index categories and bin amounts in typed applications (batch or streaming).

        Other columns are preserved, and these are added:
          label: the category index of `loan_status`.
          is_sound: all numeric values are present and non-negative. Otherwise some features are null.
          fault: why a row is invalid, 'negative_number' or 'missing_number'.
          n_unknown: the number of missing or unseen categories in the row.
        """
        # The generator blocks predicate pushdown, so filters on `is_sound` do not re-parse numbers.
        non_numeric_columns = (
            name for name in applications.columns if name not in NUMERIC_COLUMNS
        )
        parsed = applications.select(
            *non_numeric_columns, F.inline(F.array(F.struct(*NUMERIC_COLUMNS)))
        )
        binned = add_bins(fill_missing(parsed, self.fills), self.bin_edges)
        indexed = self.index.encode(
            binned, {name: f"{name}_index" for name in TEXT_COLUMNS}
        )
        is_valid_expr = " AND ".join(f"{name} >= 0" for name in NUMERIC_COLUMNS)
        n_unknown_expr = " + ".join(
            f"int({name}_index = {self.index.size(name)})"
            for name in CATEGORICAL_COLUMNS
        )
        return indexed.selectExpr(
            *(f"`{name}`" for name in applications.columns if name not in FEATURES),
            "loan_status_index AS label",
            f"({is_valid_expr}) IS TRUE AS is_sound",
            f"""CASE WHEN least({", ".join(NUMERIC_COLUMNS)}) < 0 THEN 'negative_number'
                     WHEN ({is_valid_expr}) IS NULL THEN 'missing_number' END AS fault""",
            f"{n_unknown_expr} AS n_unknown",
            *(f"{name}_index AS {name}" for name in CATEGORICAL_COLUMNS),
            "credit_history",
            *(f"{name}_bin AS {name}" for name in AMOUNT_COLUMNS),
        )

    def choosing_features(self, patterns: DataFrame) -> "Preparation":
        """Return a copy that selects the features most associated with the label in `patterns`."""
        top_results = sorted(run_chi_square_tests(patterns)[:N_SELECTED_FEATURES])
        return replace(self, kept=[result.feature_name for result in top_results])

    @property
    def vector(self) -> Column:
        """The selected features of an encoded application, as the array column `features`."""
        return F.array(*self.kept).cast("array<double>").alias("features")

    @property
    def arities(self) -> dict[str, int | None]:
        """The number of categories or bins per selected feature; None for unbinned numeric ones."""
        counts = {name: self.index.size(name) + 1 for name in CATEGORICAL_COLUMNS}
        counts |= {name: len(edges) for name, edges in self.bin_edges.items()}
        return {name: counts.get(name) for name in self.kept}

    def save(self, directory: str) -> None:
        """Save to `directory`, overwriting any preprocessor already saved there."""
        fs = FileSystemClient(self.index.dictionary.sparkSession)
        settings = {"fills": self.fills, "bin_edges": self.bin_edges, "kept": self.kept}
        with fs.replacing(directory) as path:
            self.index.dictionary.write.parquet(f"{path}/dictionary")
            fs.write(f"{path}/settings.json", json.dumps(settings, indent=2).encode())

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> "Preparation":
        settings = json.loads(
            FileSystemClient(spark).read(f"{directory}/settings.json")
        )
        return cls(
            index=CategoryIndex(spark.read.parquet(f"{directory}/dictionary")),
            **settings,
        )


def distribution_of(applications: DataFrame) -> DataFrame:
    """Compute the `value_distribution` of every column needed to fit a `Preparation`."""
    return value_distribution(
        applications, (*TEXT_COLUMNS, "credit_history"), AMOUNT_COLUMNS
    )


def has_valid_label() -> Column:
    return F.col("loan_status").isin(APPROVED, REFUSED).eqNullSafe(True)


def get_training_examples(encoded: DataFrame) -> DataFrame:
    """Return the encoded applications that have a valid label and valid numeric values."""
    return encoded.filter(has_valid_label() & F.col("is_sound"))


def get_excluded_applications(encoded: DataFrame) -> DataFrame:
    """Return excluded rows, with `reason` 'undecided', 'negative_number' or 'missing_number'."""
    reason = (
        F.when(has_valid_label(), F.col("fault")).otherwise("undecided").alias("reason")
    )
    excluded = encoded.filter(~has_valid_label() | ~F.col("is_sound"))
    return excluded.select("loan_id", "loan_status", reason)


def build_patterns(encoded: DataFrame, *extra_columns: str) -> DataFrame:
    """Count training examples per distinct combination of FEATURES, label and `extra_columns`.

    The result is checkpointed, and `positive` is true for approvals.
    """
    examples = get_training_examples(encoded).withColumn(
        "positive", F.col("loan_status") == APPROVED
    )
    return checkpoint_df(
        count_patterns(examples, [*FEATURES, "positive", *extra_columns])
    )


def count_labels_by_feature(patterns: DataFrame) -> DataFrame:
    """Count approvals and refusals per feature and value using `build_contingency_tables`."""
    return build_contingency_tables(patterns, FEATURES, "positive", (True, False))


def run_chi_square_tests(patterns: DataFrame) -> list[ChiSquareResult]:
    """Return each feature's chi-square test against the label, most significant first."""
    return chi_square_ranking(count_labels_by_feature(patterns), FEATURES)


def fit_preprocessing(
    applications: DataFrame, *extra_columns: str
) -> tuple[Preparation, DataFrame, DataFrame]:
    """Fit all preprocessing steps; return the preprocessor, encoded applications and patterns.

    This scans the applications twice. The classifiers need only the pattern counts.
    """
    preprocessor = Preparation.fit(applications)
    encoded = preprocessor.encode(applications)
    patterns = build_patterns(encoded, *extra_columns)
    return preprocessor.choosing_features(patterns), encoded, patterns


def fit_preprocessing_on_train(
    applications: DataFrame,
) -> tuple[Preparation, DataFrame]:
    """Fit the preprocessor where `split_name` is 'train'; return it with both splits' patterns."""
    is_train = F.col("split_name") == "train"
    preprocessor = Preparation.fit(applications.filter(is_train))
    patterns = build_patterns(preprocessor.encode(applications), "split_name")
    return preprocessor.choosing_features(patterns.filter(is_train)), patterns
