"""Evaluate model predictions against actual loan decisions."""

from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabkit.functions.formats import percent
from tabkit.operators.patterns import count_rows_where
from tabkit.operators.ranking import add_global_row_number
from tabkit.plans.loans.columns import APPROVED, REFUSED
from tabkit.runtime import checkpoint_df
from tabkit.sources.output import Output
from tabkit.sources.tables import read_table

REPORT_TITLE = "Loan approval: accuracy by model"


def loan_accuracy_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the stored classifiers by accuracy and write the ranking to `accuracy_report.txt`.

    A prediction is judged once, and only if its loan has been decided; a null prediction is wrong.
    Reports how many predictions could not be judged.
    """
    counts = checkpoint_df(
        _join_with_decisions(spark, data_dir, "left")
        .groupBy("model_name")
        .agg(
            F.count("loan_status").alias("n_judged"),
            F.expr("count_if(predicted_status = loan_status) AS n_correct"),
            F.expr("count_if(loan_status IS NULL) AS n_unjudged"),
        )
    )
    output = Output.of_job(spark, "loan_accuracy_report", output_dir)
    output.report(
        "predictions", counts.selectExpr("ifnull(sum(n_unjudged), 0) AS n_unjudged")
    )
    accuracies = counts.filter("n_judged > 0").selectExpr(
        "model_name", "n_judged", "n_correct", "n_correct / n_judged AS accuracy"
    )
    return write_accuracy_report(accuracies, "n_judged", output)


def loan_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, precision and recall for each stored classifier.

    Accuracy does not distinguish false approvals from false refusals, which have different costs.
    `n_other` counts predictions on labeled loans that are neither an approval nor a refusal.
    """
    predicted = F.col("predicted_status")
    actual = F.col("loan_status")
    counts = (
        _join_with_decisions(spark, data_dir, "inner")
        .groupBy("model_name")
        .agg(
            F.count_if((predicted == APPROVED) & (actual == APPROVED)).alias(
                "true_approved"
            ),
            F.count_if((predicted == APPROVED) & (actual == REFUSED)).alias(
                "false_approved"
            ),
            F.count_if((predicted == REFUSED) & (actual == REFUSED)).alias(
                "true_refused"
            ),
            F.count_if((predicted == REFUSED) & (actual == APPROVED)).alias(
                "false_refused"
            ),
            F.count_if(predicted.isNull() | ~predicted.isin(APPROVED, REFUSED)).alias(
                "n_other"
            ),
        )
    )
    return counts.selectExpr(
        "*",
        "try_divide(true_approved, true_approved + false_approved) AS approval_precision",
        "try_divide(true_approved, true_approved + false_refused) AS approval_recall",
    )


def holdout_counts(scored: DataFrame) -> DataFrame:
    """Return one row of split sizes and test accuracy for patterns with `split_name` and `chance`."""
    is_test = F.col("split_name") == "test"
    is_correct = F.expr("(chance > 0.5) = positive")
    counts = scored.agg(
        count_rows_where(F.lit(True)).alias("n_rows"),
        count_rows_where(~is_test).alias("n_train"),
        count_rows_where(is_test).alias("n_test"),
        count_rows_where(is_test & is_correct).alias("n_correct"),
    )
    return counts.withColumn("accuracy", F.try_divide("n_correct", "n_test"))


def write_accuracy_report(
    accuracies: DataFrame, total_column: str, output: Output
) -> DataFrame:
    """Write `accuracy_report.txt`, best model first; return the rows with `place` and their line.

    `accuracies` has model_name, accuracy, n_correct and the count named by `out_of`.
    """
    accuracy_pct = percent(F.col("n_correct"), F.col(total_column))
    ranked = add_global_row_number(
        accuracies, [F.desc("accuracy"), "model_name"], "place"
    ).withColumns(
        {
            "place": F.col("place").cast("int"),
            "report_line": F.format_string(
                "%d. %s Accuracy : %s", "place", "model_name", accuracy_pct
            ),
        }
    )
    lines = (row.report_line for row in ranked.toLocalIterator())
    output.write_text("accuracy_report.txt", chain([REPORT_TITLE], lines))
    return ranked


def _join_with_decisions(spark: SparkSession, data_dir: str, how: str) -> DataFrame:
    """Join predictions to loan decisions, deduplicating both sides before the join."""
    applications = read_table(spark, data_dir, "loan_applications").select(
        "loan_id", "loan_status"
    )
    decisions = applications.filter(
        F.col("loan_status").isin(APPROVED, REFUSED)
    ).distinct()
    predictions = read_table(spark, data_dir, "loan_predictions").distinct()
    return predictions.join(decisions, "loan_id", how)
