"""Stock price jobs: load price bars, forecast the next close and evaluate the forecasts."""

from tabkit.plans.prices.evaluation import (
    forecast_best_model,
    forecast_rmse,
    forecast_vs_actual,
    forecast_vs_naive,
    price_naive_rmse,
)
from tabkit.plans.prices.forecasting import (
    price_boosted_forecast,
    price_forecast_job,
    price_linear_forecast,
    price_lstm_rollout,
    price_lstm_score,
)
from tabkit.plans.prices.samples import (
    price_sliding_windows,
    price_snapshot_windows,
    price_train_context_samples,
    price_training_samples,
)
from tabkit.plans.prices.series import (
    price_history_load,
    price_minmax_fit,
    price_scaled_series,
    price_split_summary,
    price_train_tail,
)
from tabkit.plans.prices.store import price_store_upsert
from tabkit.plans.prices.walk_forward import price_walk_forward_job

__all__ = [
    "forecast_best_model",
    "forecast_rmse",
    "forecast_vs_actual",
    "forecast_vs_naive",
    "price_boosted_forecast",
    "price_forecast_job",
    "price_history_load",
    "price_linear_forecast",
    "price_lstm_rollout",
    "price_lstm_score",
    "price_minmax_fit",
    "price_naive_rmse",
    "price_scaled_series",
    "price_sliding_windows",
    "price_snapshot_windows",
    "price_split_summary",
    "price_store_upsert",
    "price_train_context_samples",
    "price_train_tail",
    "price_training_samples",
    "price_walk_forward_job",
]
