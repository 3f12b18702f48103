"""Chi-square feature selection for discrete features."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabkit.functions.stats import chi_square_p_value, round_for_sorting, zero_below
from tabkit.operators.patterns import count_rows_where

# Most p-values underflow on large tables, so treat those below this as 0 and rank by statistic.
MIN_P_VALUE = 1e-9


class ChiSquareResult(NamedTuple):
    """Pearson's chi-square test result for one feature. The defaults represent no data to test."""

    feature_no: int
    feature_name: str
    statistic: float = 0.0
    dof: int = 0
    p_value: float = 1.0


def build_contingency_tables(
    patterns_df: DataFrame, features: Sequence[str], label_column: str, labels: Sequence
) -> DataFrame:
    """Build contingency tables for all features at once. `patterns_df` should be checkpointed.

    The result has one row per `feature_no` and `feature_value`. `observed` holds the row count for
    each of `labels`; `expected` holds the counts expected if feature and label were independent.
    """
    observed = [count_rows_where(F.col(label_column) == label) for label in labels]
    label_totals = patterns_df.agg(*observed).first()
    expected = [
        F.sum("n_rows") * (total / (sum(label_totals) or 1)) for total in label_totals
    ]
    feature_values = F.posexplode(F.array(*features).cast("array<double>"))
    return (
        patterns_df.select(
            label_column, "n_rows", feature_values.alias("feature_no", "feature_value")
        )
        .groupBy("feature_no", "feature_value")
        .agg(F.array(*observed).alias("observed"), F.array(*expected).alias("expected"))
    )


def chi_square_ranking(
    contingency_df: DataFrame, features: Sequence[str]
) -> list[ChiSquareResult]:
    """Test and rank the features from `build_contingency_tables`, strongest association first.

    Features are ordered by ascending p-value, then descending statistic, then position. Unlike
    Spark ML's test, this has no limit on feature cardinality.
    """
    chi_square_sql = """aggregate(
        zip_with(observed, expected, (seen, due) -> if(due > 0, pow(seen - due, 2) / due, 0)),
        0D, (total, term) -> total + term)"""
    n_labels_sql = "max(size(filter(expected, due -> due > 0)))"
    p_value = chi_square_p_value(F.col("statistic"), F.col("dof"))
    feature_stats = (
        contingency_df.groupBy("feature_no")
        .agg(
            F.expr(f"sum({chi_square_sql}) AS total"),
            F.expr(f"int((count(*) - 1) * ({n_labels_sql} - 1)) AS dof"),
        )
        .selectExpr("feature_no", "if(dof > 0, total, 0) AS statistic", "dof")
        .withColumn("p_value", zero_below(p_value, MIN_P_VALUE))
        .withColumn(
            "order",
            F.array(
                round_for_sorting("p_value"),
                -round_for_sorting("statistic"),
                "feature_no",
            ),
        )
        .collect()
    )
    if not feature_stats:
        return [ChiSquareResult(i, name) for i, name in enumerate(features)]
    return [
        ChiSquareResult(
            row.feature_no,
            features[row.feature_no],
            row.statistic,
            row.dof,
            row.p_value,
        )
        for row in sorted(feature_stats, key=lambda row: row.order)
    ]
