"""Streaming jobs that monitor training run logs."""

from pyspark.sql import DataFrame, SparkSession

from tabkit.operators.stopping import PATIENCE, best_so_far, early_stop
from tabkit.plans.runs.batch_log import BATCH_KEYS, aggregate_epoch_metrics
from tabkit.plans.runs.epoch_log import EPOCH_KEYS, get_latest_epochs
from tabkit.sources.output import Output
from tabkit.sources.tables import stream_table
from tabkit.streaming.sinks import StreamJob
from tabkit.streaming.state import deduplicate_stream


def stream_epoch_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Maintain per-epoch losses and validation accuracy as batch records arrive.

    Training loss is the unweighted mean over batches; validation loss and accuracy are averaged per
    sample. Non-finite losses are excluded. Results are upserted into the `metrics` table.
    """
    batches_df = deduplicate_stream(
        stream_table(spark, data_dir, "batch_log"), BATCH_KEYS
    )
    job = StreamJob(Output.of_job(spark, "stream_epoch_metrics", output_dir), every)
    return job.keep_current("metrics", aggregate_epoch_metrics(batches_df), EPOCH_KEYS)


def stream_early_stop(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    patience: int = PATIENCE,
    buckets: int = 32,
    every: str | None = None,
) -> DataFrame:
    """Maintain an early-stopping decision for each run, based on its validation loss.

    Uses the same rule as `run_early_stop`. A late or re-logged epoch can move or clear the stop
    epoch, so the rule is re-evaluated for every run with new records. Results are upserted into the
    `verdicts` table. Epoch history is stored in `buckets` hash partitions, and only those with new
    records are read. The bucket count is fixed when the job first starts.
    """

    def evaluate_early_stop(history_df: DataFrame) -> DataFrame:
        stops_df = early_stop(best_so_far(history_df), patience)
        return stops_df.select("run_id", "last_epoch", "stop_epoch", "best_epoch")

    epochs_df = get_latest_epochs(
        stream_table(spark, data_dir, "epoch_log"), "val_loss"
    )
    job = StreamJob(Output.of_job(spark, "stream_early_stop", output_dir), every)
    decisions_df = job.keep_summarized(
        "verdicts", epochs_df, EPOCH_KEYS, evaluate_early_stop, buckets
    )
    return decisions_df.filter("last_epoch IS NOT NULL")
