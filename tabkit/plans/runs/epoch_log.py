"""Reports on per-epoch training logs: best epochs, early stopping, learning curves and progress.

Epochs that were logged again after a restart are deduplicated, keeping the latest values.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabkit.functions.cells import is_finite
from tabkit.functions.formats import format_fixed_point
from tabkit.operators.lookup import lookup
from tabkit.operators.ranking import add_row_number
from tabkit.operators.stopping import PATIENCE, best_so_far, early_stop
from tabkit.operators.versions import latest_per_key
from tabkit.plans.runs.batch_log import aggregate_epoch_metrics, read_batches
from tabkit.sources.tables import read_table

EPOCH_KEYS = ["run_id", "epoch"]
CURVES = ["train_loss", "val_loss", "val_acc"]
TICKS_PER_AXIS = 10


def get_latest_epochs(log_df: DataFrame, *metrics: str) -> DataFrame:
    """Return the latest `metrics` for each run and epoch of a static or streaming log."""
    # Records with the same epoch and timestamp are duplicates, so no tiebreaker is needed.
    return log_df.groupBy(*EPOCH_KEYS).agg(
        *(F.max_by(m, "logged_at").alias(m) for m in metrics)
    )


def read_epochs(spark: SparkSession, data_dir: str, *metrics: str) -> DataFrame:
    """Read the epoch log, deduplicated with `get_latest_epochs`."""
    return get_latest_epochs(read_table(spark, data_dir, "epoch_log"), *metrics)


def run_best_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the epoch whose weights each run keeps: the first with the lowest validation loss.

    Uses the full log, without early stopping. Null, NaN and positive infinity never qualify, and
    a run with no other losses has null for its best epoch and that epoch's metrics.
    """
    return _get_best_epochs(read_epochs(spark, data_dir, *CURVES)).drop("last_epoch")


def run_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each registered run's progress and best epoch from the epoch and batch logs.

    Unlike the other jobs in this module, this includes runs that log only batches, by aggregating
    them into epochs. If an epoch appears in both logs, the epoch log takes precedence.
    `status` is 'finished' once the last planned epoch is logged, else 'cut_short' or 'no_log'.
    """
    logged_df = read_epochs(spark, data_dir, *CURVES).withColumn("is_own", F.lit(True))
    batch_agg_df = aggregate_epoch_metrics(read_batches(spark, data_dir)).withColumn(
        "is_own", F.lit(False)
    )
    combined_df = logged_df.unionByName(batch_agg_df.drop("n_batches"))
    progress_df = _get_best_epochs(latest_per_key(combined_df, EPOCH_KEYS, ["is_own"]))
    runs_df = read_table(spark, data_dir, "training_runs").join(
        progress_df, "run_id", "left"
    )
    return runs_df.selectExpr(
        "run_id",
        "net_name",
        """CASE WHEN last_epoch IS NULL THEN 'no_log'
                WHEN last_epoch >= max_epochs THEN 'finished' ELSE 'cut_short' END AS status""",
        "ifnull(n_epochs, 0) AS n_epochs",
        "best_epoch",
        "best_val_loss",
        "train_loss",
        "val_acc",
    )


def run_best_so_far(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each run's running minimum validation loss and flag the epochs that save a checkpoint.

    Returns one row per epoch with a validation loss. `bad_epochs` counts the epochs since the last
    improvement, which early stopping compares with its patience.
    """
    return best_so_far(read_epochs(spark, data_dir, "val_loss")).selectExpr(
        "run_id", "epoch", "bad_epochs = 0 AS improved", "best_val_loss", "bad_epochs"
    )


def run_early_stop(
    spark: SparkSession, data_dir: str, *, patience: int = PATIENCE
) -> DataFrame:
    """Simulate early stopping and return each run's stop epoch, best epoch and epochs saved.

    A run stops once `patience` consecutive epochs fail to improve; later improvements are ignored.
    `epochs_saved` counts the epochs that would have been skipped.
    """
    progress_df = best_so_far(read_epochs(spark, data_dir, "val_loss"))
    return early_stop(progress_df, patience).drop("last_epoch")


def run_loss_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return learning-curve points in long format, flagging the axis ticks.

    One row per run, epoch and curve with a finite value. Ticks start at epoch 1 and are spaced so
    that a run's axis has about ten.
    """
    epochs_df = read_epochs(spark, data_dir, *CURVES)
    stride = f"greatest(1, count div {TICKS_PER_AXIS})"
    return (
        lookup(
            epochs_df, epochs_df.groupBy("run_id").count(), ["run_id"], weight="count"
        )
        .withColumn("is_tick", F.expr(f"(epoch - 1L) % {stride} = 0"))
        .unpivot(["run_id", "epoch", "is_tick"], CURVES, "curve", "curve_value")
        .filter(is_finite("curve_value"))
        .select("run_id", "epoch", "curve", "curve_value", "is_tick")
    )


def run_progress_lines(
    spark: SparkSession, data_dir: str, *, every: int = 10
) -> DataFrame:
    """Format a progress line for epoch 1 and each multiple of `every`, for all registered runs.

    For example 'Epoch [10/200] - Train Loss: 0.004210 | Val Loss: nan'. Nulls appear as 'n/a'.
    """
    line = F.format_string(
        "Epoch [%d/%d] - Train Loss: %s | Val Loss: %s",
        "epoch",
        "max_epochs",
        format_fixed_point(F.col("train_loss"), 6),
        format_fixed_point(F.col("val_loss"), 6),
    )
    epochs_df = read_epochs(spark, data_dir, "train_loss", "val_loss")
    joined_df = _join_training_runs(
        epochs_df.filter(f"epoch = 1 OR epoch % {every} = 0"), data_dir
    )
    return joined_df.select("run_id", "epoch", line.alias("progress_line"))


def run_epoch_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format a log line with losses and validation accuracy for each epoch of each registered run.

    Unlike `run_progress_lines`, this does not downsample, which suits short classifier runs.
    """
    accuracy = format_fixed_point(F.col("val_acc"), 2)
    line = F.format_string(
        "Epoch [%02d/%d] | Train Loss: %s | Val Loss: %s | Val Acc: %s",
        "epoch",
        "max_epochs",
        format_fixed_point(F.col("train_loss"), 4),
        format_fixed_point(F.col("val_loss"), 4),
        F.when(is_finite("val_acc"), F.concat(accuracy, F.lit("%"))).otherwise(
            accuracy
        ),
    )
    joined_df = _join_training_runs(read_epochs(spark, data_dir, *CURVES), data_dir)
    return joined_df.select("run_id", "epoch", line.alias("epoch_line"))


def run_config_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each network's configurations (hidden sizes, learning rate, dropout) by best loss.

    A run's best loss is its lowest finite validation loss. `place` ranks a configuration by its
    best run; `mean_best_loss` shows whether that run was an outlier.
    """
    best_losses_df = (
        read_epochs(spark, data_dir, "val_loss")
        .filter(is_finite("val_loss"))
        .groupBy("run_id")
        .agg(F.min("val_loss").alias("best_loss"))
    )
    hyperparam_cols = ["hidden_sizes", "learning_rate", "dropout"]
    best_run = F.min(F.struct("best_loss", "run_id"))
    configs_df = (
        best_losses_df.join(read_table(spark, data_dir, "training_runs"), "run_id")
        .groupBy("net_name", *hyperparam_cols)
        .agg(
            F.count("*").alias("n_runs"),
            F.avg("best_loss").alias("mean_best_loss"),
            best_run["best_loss"].alias("lowest_loss"),
            best_run["run_id"].alias("best_run_id"),
        )
    )
    ranked_df = add_row_number(
        configs_df, ["net_name"], ["lowest_loss", "best_run_id"], "place"
    )
    return ranked_df.selectExpr(
        "net_name", "int(place) AS place", *configs_df.columns[1:]
    )


def _join_training_runs(epochs_df: DataFrame, data_dir: str) -> DataFrame:
    """Filter epochs to the runs in `training_runs` and add each run's `max_epochs`."""
    spark = epochs_df.sparkSession
    counts_df = read_table(spark, data_dir, "epoch_log").groupBy("run_id").count()
    runs_df = read_table(spark, data_dir, "training_runs").select(
        "run_id", "max_epochs"
    )
    joined_df = lookup(
        epochs_df, runs_df.join(counts_df, "run_id"), ["run_id"], weight="count"
    )
    return joined_df.filter("count IS NOT NULL")


def _get_best_epochs(epochs_df: DataFrame) -> DataFrame:
    epoch_metrics = F.struct("val_loss", "epoch", "train_loss", "val_acc")
    per_run_df = epochs_df.groupBy("run_id").agg(
        F.count("*").alias("n_epochs"),
        F.max("epoch").alias("last_epoch"),
        F.min(F.when(F.col("val_loss") < math.inf, epoch_metrics)).alias("best"),
    )
    return per_run_df.selectExpr(
        "run_id",
        "n_epochs",
        "last_epoch",
        "best.epoch AS best_epoch",
        "best.val_loss AS best_val_loss",
        "best.train_loss",
        "best.val_acc",
    )
