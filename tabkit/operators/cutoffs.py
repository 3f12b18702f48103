"""Binary classification metrics for patterns with `chance`, `positive` and `n_rows` columns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabkit.operators.patterns import count_rows_where
from tabkit.operators.ranking import running_totals


def confusion_counts_by_cutoff(scored_df: DataFrame, group: str) -> DataFrame:
    """Compute confusion matrix counts per group and `cutoff_percent` from 0 to 100.

    A row is predicted positive if its probability (`chance`) is at least the cutoff.
    """
    max_cutoff_sql = (
        "array_max(filter(sequence(0, 100), percent -> chance >= percent / 100))"
    )
    binned_df = scored_df.selectExpr(
        group, f"{max_cutoff_sql} AS cutoff_percent", "positive", "n_rows"
    )
    groups_df = scored_df.select(group).distinct()
    cutoff_grid_df = groups_df.selectExpr(
        group, "explode(sequence(0, 100))", "false", "0"
    )
    group_window = Window.partitionBy(group)
    cumulative_window = group_window.orderBy(F.desc("cutoff_percent"))
    positives = F.sum("n_positive")
    negatives = F.sum("n_negative")
    return _count_by_class(
        binned_df.union(cutoff_grid_df), group, "cutoff_percent"
    ).select(
        group,
        "cutoff_percent",
        positives.over(cumulative_window).alias("true_positives"),
        negatives.over(cumulative_window).alias("false_positives"),
        (positives.over(group_window) - positives.over(cumulative_window)).alias(
            "false_negatives"
        ),
        (negatives.over(group_window) - negatives.over(cumulative_window)).alias(
            "true_negatives"
        ),
    )


def area_under_curve(scored_df: DataFrame, group: str) -> DataFrame:
    """Compute ROC `auc` per group: the fraction of positive-negative pairs ranked correctly.

    Ties count as half, and the result is null if either class is absent. The value is exact,
    computed by counting the negatives below each distinct probability.
    """
    running = {"up_to": F.col("n_negative")}
    ranked_df = running_totals(
        _count_by_class(scored_df, group, "chance"), [group], ["chance"], running
    )
    u_statistic = F.expr("sum(n_positive * (up_to - n_negative / 2))")
    n_pairs = F.expr("double(sum(n_positive)) * sum(n_negative)")
    return ranked_df.groupBy(group).agg(F.try_divide(u_statistic, n_pairs).alias("auc"))


def _count_by_class(patterns_df: DataFrame, *keys: str) -> DataFrame:
    is_positive = F.col("positive")
    counts = count_rows_where(is_positive).alias("n_positive"), count_rows_where(
        ~is_positive
    ).alias("n_negative")
    return patterns_df.groupBy(*keys).agg(*counts)
