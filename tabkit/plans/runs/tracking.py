"""Experiment tracking: log this library's training runs to the tables the run reports read."""

from collections.abc import Callable
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabkit.models.image_training import Epoch, Recipe, Shards, train_epochs
from tabkit.models.weights import write_parquet_file
from tabkit.operators.sampling import exact_split
from tabkit.plans.images import training
from tabkit.plans.images.preparation import all_but_held_out, train_share_of
from tabkit.plans.runs.epoch_log import (
    run_best_epoch,
    run_loss_curves,
    run_progress_lines,
)
from tabkit.runtime import run_concurrently
from tabkit.sources.output import Output
from tabkit.sources.tables import read_table

# Each network's recipe and training split size for n images; the rest are used for validation.
TRACKED_MODELS = {
    "mlp_norm": (training.BATCHNORM_RECIPE, all_but_held_out),
    "mlp_wide": (training.WIDE_RECIPE, train_share_of),
    "mlp_deep": (training.DEEP_RECIPE, lambda n_images: n_images),
}


class RunLog:
    """Append-only writer for the `training_runs` and `epoch_log` tables, with one file per record.

    Records are visible immediately, including to `stream_early_stop`, and earlier runs are kept.
    """

    def __init__(self, output: Output):
        self._output = output

    def next_run_id(self) -> int:
        if not self._output.files.glob(
            self._output.path("training_runs.parquet/*.parquet")
        ):
            return 1
        runs_df = read_table(self._output.spark, self._output.folder, "training_runs")
        return runs_df.agg(F.max("run_id")).first()[0] + 1

    def start(self, run_id: int, net_name: str, recipe: Recipe) -> None:
        run_record = {
            "run_id": [run_id],
            "net_name": [net_name],
            "hidden_sizes": pa.array([recipe.net.hidden], pa.list_(pa.int32())),
            "learning_rate": [float(recipe.learning_rate)],
            "dropout": [float(recipe.dropout)],
            "weight_decay": [float(recipe.weight_decay)],
            "batch_size": pa.array([recipe.batch_size], pa.int32()),
            "max_epochs": pa.array([recipe.epochs], pa.int32()),
            "started_at": [_utc_now()],
            "note": [f"{recipe.shards} shards, seed {recipe.seed}"],
        }
        self._append("training_runs", f"{run_id}", run_record)

    def record(self, run_id: int, epoch: Epoch) -> None:
        epoch_record = {
            "run_id": [run_id],
            "epoch": pa.array([epoch.number], pa.int32()),
            "train_loss": [float(epoch.mean_batch_loss)],
            "val_loss": pa.array([epoch.val_loss], pa.float64()),
            "val_acc": pa.array([epoch.val_accuracy], pa.float64()),
            "logged_at": [_utc_now()],
        }
        self._append("epoch_log", f"{run_id}-{epoch.number}", epoch_record)

    def _append(self, table_name: str, file_stem: str, columns: dict) -> None:
        path = self._output.path(f"{table_name}.parquet/{file_stem}.parquet")
        write_parquet_file(self._output.files, path, pa.table(columns))


def image_run_tracking_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    epochs: int | None = None,
    learning_rate: float | None = None,
    batch_size: int | None = None,
    shards: int | None = None,
    seed: int | None = None,
) -> DataFrame:
    """Train the three garment classifiers as tracked runs and report their progress.

    The output directory holds the log and can be the input of any run job. Hyperparameter arguments
    override all three recipes. Writes `best_epochs`, `loss_curves` and `progress_lines` for all
    logged runs, and returns the epochs of the three new runs, read back from the log.
    """
    output = Output.of_job(spark, "image_run_tracking_job", output_dir)
    hyperparams = dict(
        epochs=epochs,
        learning_rate=learning_rate,
        batch_size=batch_size,
        shards=shards,
        seed=seed,
    )
    overrides = {
        name: value for name, value in hyperparams.items() if value is not None
    }
    images_df, _ = training.usable_sets(spark, data_dir, output)
    run_log = RunLog(output)
    first_run_id = run_log.next_run_id()

    def train(
        run_id: int, net_name: str, recipe: Recipe, train_size: Callable[[int], int]
    ) -> None:
        recipe = replace(recipe, **overrides)
        split_df = exact_split(images_df, "image_id", train_size, recipe.seed)
        sharded_data = Shards.of(
            split_df, recipe, Output(spark, output.path(f"runs/{run_id}"))
        )
        run_log.start(run_id, net_name, recipe)
        for (epoch,) in train_epochs(sharded_data, [recipe]):
            run_log.record(run_id, epoch)

    runs = enumerate(TRACKED_MODELS.items(), start=first_run_id)
    run_concurrently(
        spark,
        *(partial(train, run_id, name, *config) for run_id, (name, config) in runs),
    )
    best_epochs_df = output.write_table(
        "best_epochs", run_best_epoch(spark, output.folder)
    )
    progress_df = output.write_table(
        "progress_lines", run_progress_lines(spark, output.folder)
    )
    output.write_table("loss_curves", run_loss_curves(spark, output.folder))
    return (
        read_table(spark, output.folder, "epoch_log")
        .filter(F.col("run_id") >= first_run_id)
        .join(read_table(spark, output.folder, "training_runs"), "run_id")
        .join(best_epochs_df.select("run_id", "best_epoch"), "run_id")
        .join(progress_df, ["run_id", "epoch"], "left")
        .selectExpr(
            "net_name",
            "epoch",
            "run_id",
            "max_epochs",
            "train_loss",
            "val_loss",
            "val_acc",
            "epoch <=> best_epoch AS is_best",
            "progress_line",
        )
    )


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)
