"""Structured Streaming jobs. They never drop late data, and each resumes from its checkpoint.

By default a job processes all available files, stops and returns its table. Rerunning it with the
same `output_dir` processes only new data. With a trigger interval (`every`), it runs until stopped.
"""

from tabkit.streaming.images import stream_image_scoring
from tabkit.streaming.loans import stream_loan_profile, stream_loan_scoring
from tabkit.streaming.prices import stream_forecast_error, stream_price_latest_window
from tabkit.streaming.runs import stream_early_stop, stream_epoch_metrics

__all__ = [
    "stream_early_stop",
    "stream_epoch_metrics",
    "stream_forecast_error",
    "stream_image_scoring",
    "stream_loan_profile",
    "stream_loan_scoring",
    "stream_price_latest_window",
]
