"""Reports on training runs, built from their logs and stored logits."""

from tabkit.plans.runs.batch_log import epoch_mean_batch_loss, epoch_weighted_metrics
from tabkit.plans.runs.epoch_log import (
    run_best_epoch,
    run_best_so_far,
    run_config_comparison,
    run_early_stop,
    run_epoch_lines,
    run_loss_curves,
    run_overview,
    run_progress_lines,
)
from tabkit.plans.runs.logits import (
    logit_confusion,
    logit_predictions,
    logit_run_metrics,
    run_checkpoint_record,
)
from tabkit.plans.runs.tracking import image_run_tracking_job

__all__ = [
    "epoch_mean_batch_loss",
    "epoch_weighted_metrics",
    "image_run_tracking_job",
    "logit_confusion",
    "logit_predictions",
    "logit_run_metrics",
    "run_best_epoch",
    "run_best_so_far",
    "run_checkpoint_record",
    "run_config_comparison",
    "run_early_stop",
    "run_epoch_lines",
    "run_loss_curves",
    "run_overview",
    "run_progress_lines",
]
