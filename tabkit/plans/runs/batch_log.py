"""Aggregate mini-batch log records into per-epoch loss and accuracy.

Records are deduplicated. Null, NaN and infinite losses are excluded from every mean.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabkit.functions.cells import finite_or_null
from tabkit.functions.stats import percent_of, weighted_mean
from tabkit.sources.tables import read_table

BATCH_KEYS = ["run_id", "epoch", "phase", "batch_no"]


def read_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the batch log, deduplicated on `BATCH_KEYS`."""
    return read_table(spark, data_dir, "batch_log").dropDuplicates(BATCH_KEYS)


def aggregate_epoch_metrics(batches_df: DataFrame) -> DataFrame:
    """Aggregate deduplicated batch records, static or streaming, into per-epoch metrics.

    `train_loss` is the unweighted mean over batches; `val_loss` and `val_acc` are per sample.
    """
    loss = finite_or_null("loss")
    batch_size = F.col("batch_rows")
    is_val = F.col("phase") == "val"
    return batches_df.groupBy("run_id", "epoch").agg(
        F.count("*").alias("n_batches"),
        F.avg(F.when(F.col("phase") == "train", loss)).alias("train_loss"),
        weighted_mean(F.when(is_val, loss), batch_size).alias("val_loss"),
        percent_of(F.when(is_val, F.col("n_correct")), batch_size).alias("val_acc"),
    )


def epoch_mean_batch_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each epoch's training loss as the unweighted mean of its batch losses.

    This matches what training loops print, where a partial batch has the same weight as a full
    one. `n_bad` counts the batches without a finite loss.
    """
    return (
        read_batches(spark, data_dir)
        .withColumn("loss", finite_or_null("loss"))
        .filter("phase = 'train'")
        .groupBy("run_id", "epoch")
        .agg(
            F.count("loss").alias("n_batches"),
            F.count_if(F.col("loss").isNull()).alias("n_bad"),
            F.avg("loss").alias("train_loss"),
        )
    )


def epoch_weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-sample loss and percent accuracy for each epoch and phase.

    Batches are weighted by size, so the metrics do not depend on how samples were batched.
    """
    batch_size = F.col("batch_rows")
    return (
        read_batches(spark, data_dir)
        .withColumn("loss", finite_or_null("loss"))
        .groupBy("run_id", "epoch", "phase")
        .agg(
            F.sum(batch_size).alias("n_samples"),
            weighted_mean(F.col("loss"), batch_size).alias("mean_loss"),
            percent_of(F.col("n_correct"), batch_size).alias("accuracy"),
        )
    )
