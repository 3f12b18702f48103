"""Evaluate training runs from their stored logits.

Rows are deduplicated. Logits are valid if there is exactly one finite value per class. The
predicted class is the argmax, with ties resolved to the lowest index.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabkit.functions.cells import finite_or_null
from tabkit.functions.scores import argmax, cross_entropy, is_usable
from tabkit.functions.stats import percent_true, zero_below
from tabkit.operators.lookup import lookup
from tabkit.plans.images.loading import N_CLASSES, class_names, has_label
from tabkit.plans.runs.epoch_log import read_epochs
from tabkit.runtime import checkpoint_df
from tabkit.sources.batches import KeyedTable
from tabkit.sources.output import Output
from tabkit.sources.tables import read_table

# Smaller losses are within the rounding error of logits stored in single precision.
_MIN_LOSS = 1e-6


def logit_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the predicted class, correctness flag and loss for each image with valid logits.

    The loss is the cross-entropy, which stays finite for logits in the thousands. The flag and loss
    are null if the image is missing or has no label.
    """
    valid_df = _evaluate_logits(spark, data_dir).filter("is_usable")
    loss = zero_below(F.col("loss"), _MIN_LOSS).alias("loss")
    return valid_df.select(
        "run_id", "image_id", "predicted_class", "class_no", "is_correct", loss
    )


def logit_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's test image count, mean test loss and percent test accuracy.

    `n_skipped` counts the remaining rows: invalid logits, and images that are missing, unlabelled
    or not in the test set.
    """
    is_test = F.col("is_test")
    return (
        _evaluate_logits(spark, data_dir)
        .groupBy("run_id")
        .agg(
            F.count_if(is_test).alias("n_test"),
            F.count_if(~is_test).alias("n_skipped"),
            F.avg(F.when(is_test, F.col("loss"))).alias("test_loss"),
            percent_true(F.when(is_test, F.col("is_correct"))).alias("test_accuracy"),
        )
    )


def logit_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's confusion matrix of garment classes on the test set.

    `share` is the fraction of the true class's images; on the diagonal it is the per-class
    accuracy.
    """
    class_name_map = class_names(spark, data_dir)
    test_df = _evaluate_logits(spark, data_dir).filter("is_test")
    true_class_total = F.sum("count").over(Window.partitionBy("run_id", "class_no"))
    return (
        test_df.groupBy("run_id", "class_no", "predicted_class")
        .count()
        .select(
            "run_id",
            F.try_element_at(class_name_map, "class_no").alias("true_name"),
            F.try_element_at(class_name_map, "predicted_class").alias("predicted_name"),
            F.col("count").alias("n_images"),
            (F.col("count") / true_class_total).alias("share"),
        )
    )


def run_checkpoint_record(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each evaluated run's last epoch, loss history and test accuracy.

    A run needs both an epoch log and stored logits. `train_losses` holds its finite training losses
    in epoch order. Records are upserted by run into the KeyedTable `records`, with test predictions
    and labels attached as `predictions`. Returns the upserted records, read back from the table.
    """
    loss = F.col("train_loss")
    epochs_df = read_epochs(spark, data_dir, "train_loss")
    epochs_df = epochs_df.withColumn("train_loss", finite_or_null(loss))
    eval_df = checkpoint_df(_evaluate_logits(spark, data_dir).drop("loss"))
    metrics_df = eval_df.groupBy("run_id").agg(
        F.count_if("is_test").alias("n_test"),
        percent_true(F.when(F.col("is_test"), F.col("is_correct"))).alias("accuracy"),
    )
    loss_history = F.sort_array(
        F.collect_list(F.when(loss.isNotNull(), F.struct("epoch", loss)))
    )
    records_df = checkpoint_df(
        epochs_df.join(metrics_df, "run_id")
        .groupBy(*metrics_df.columns)
        .agg(
            F.max("epoch").alias("last_epoch"),
            F.max_by(loss, "epoch").alias("last_loss"),
            loss_history["train_loss"].alias("train_losses"),
        )
        .select(
            "run_id", "last_epoch", "last_loss", "train_losses", "n_test", "accuracy"
        )
    )
    predictions_df = (
        lookup(
            eval_df.filter("is_test"),
            records_df.select("run_id", "n_test"),
            ["run_id"],
            "n_test",
        )
        .filter("n_test IS NOT NULL")
        .select("run_id", "image_id", "predicted_class", "class_no")
    )

    output = Output.of_job(spark, "run_checkpoint_record", output_dir)
    records_table = KeyedTable(spark, output.path("records"), ["run_id"])
    batch_id = records_table.batches.next_number()
    records_table.upsert(batch_id, records_df, predictions=predictions_df)
    return records_table.batches.read("rows", [batch_id]).select(*records_df.columns)


def _evaluate_logits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stored logits and evaluate them against image labels, where available.

    `is_test` flags valid logits of labelled test images, the rows used for a run's test metrics.
    """
    images_df = read_table(spark, data_dir, "garment_images")
    labels_df = images_df.filter(has_label()).select(
        "image_id", "image_set", "class_no"
    )
    logits, label = F.col("logits"), F.col("class_no")
    return (
        read_table(spark, data_dir, "image_logits")
        .distinct()
        .withColumns(
            {
                "is_usable": is_usable(logits, N_CLASSES),
                "predicted_class": argmax(logits),
            }
        )
        .join(labels_df, "image_id", "left")
        .withColumns(
            {
                "is_test": F.expr("is_usable AND image_set <=> 'test'"),
                "is_correct": F.expr("predicted_class = class_no"),
                "loss": cross_entropy(logits, label),
            }
        )
        .drop("logits", "image_set")
    )
