"""Train next-close forecasting models and run inference with the saved LSTM."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabkit.errors import InputError
from tabkit.functions.draws import DEFAULT_SEED
from tabkit.functions.stats import zero_below
from tabkit.models import forecasters
from tabkit.models.boosting import MAX_TREES, BoostedForecaster, with_tree_inputs
from tabkit.models.per_series import MAX_EPOCHS, PerSeries
from tabkit.models.recurrent import RecurrentNet
from tabkit.models.scoring import forecast_next_values
from tabkit.models.weights import read_weights
from tabkit.operators.stopping import PATIENCE
from tabkit.operators.windows import tail_rows
from tabkit.plans.prices.per_ticker import (
    SERIES,
    SMALLEST_RMSE,
    epoch_losses,
    fit_and_store,
    forecast_errors,
    in_dollars,
    model_errors,
)
from tabkit.plans.prices.samples import check_samples, build_scaled_samples
from tabkit.plans.prices.series import (
    LOOKBACK,
    SCALING,
    DEFAULT_SPLIT_YEARS,
    SplitYears,
    get_daily_closes,
    read_bars,
    scale_closes,
)
from tabkit.runtime import run_concurrently, checkpoint_df
from tabkit.sources.output import Output
from tabkit.sources.tables import read_table

MODELS = {
    "linear": forecasters.Linear(),
    "lstm": forecasters.Recurrent(),
    "lstm_level": forecasters.Recurrent(learns_change=False),
}


def price_forecast_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tickers: Sequence[str] | None = None,
    train_from: int = DEFAULT_SPLIT_YEARS.train,
    val_from: int = DEFAULT_SPLIT_YEARS.val,
    test_from: int = DEFAULT_SPLIT_YEARS.test,
    lookback: int = LOOKBACK,
    model: str = "linear",
    max_epochs: int = MAX_EPOCHS,
    patience: int = PATIENCE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train one forecaster per ticker with early stopping and return its errors in dollars.

    Each model is fitted on its ticker's training samples until the validation loss has not improved
    for `patience` consecutive epochs. The best weights are saved with the scaling, reloaded and
    used to forecast every validation and test close. Returns one row per ticker and segment.

    `model` is 'linear', 'lstm' (which learns the change from the last close) or 'lstm_level' (which
    learns the close itself). Writes the tables `models`, `losses` and `forecasts`.
    """
    if model not in MODELS:
        raise InputError(f"model must be one of {sorted(MODELS)}, got {model!r}")
    training_params = {"max_epochs": max_epochs, "patience": patience, "seed": seed}
    estimator = PerSeries(MODELS[model], lookback=lookback, **SERIES, **training_params)
    years = SplitYears(train_from, val_from, test_from)
    output = Output.of_job(spark, "price_forecast_job", output_dir)

    closes = checkpoint_df(
        get_daily_closes(
            read_bars(spark, data_dir, tickers, years.start("train")), years
        )
    )
    series = scale_closes(closes)
    models = fit_and_store(estimator, series, output)
    forecasts = in_dollars(estimator.forecast(series, models, ["val", "test"]))
    forecasts, *_ = run_concurrently(
        spark,
        partial(output.write_table, "forecasts", forecasts),
        partial(output.write_table, "losses", epoch_losses(models)),
        partial(
            check_samples, closes, model_errors(models), lookback, output, lookback + 1
        ),
    )
    return forecast_errors(forecasts, "ticker", "segment")


def price_linear_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    weight_decay: float = 0.0001,
) -> DataFrame:
    """Fit one ridge regression model per ticker and return its errors in dollars.

    The solution is exact, so no validation set is needed. Returns one row per ticker and segment,
    and writes the weights and scaling parameters to the table `models`.
    """
    output = Output.of_job(spark, "price_linear_forecast", output_dir)
    estimator = PerSeries(forecasters.Ridge(weight_decay), lookback=LOOKBACK, **SERIES)
    series = scale_closes(get_daily_closes(read_bars(spark, data_dir)))
    errors = model_errors(fit_and_store(estimator, series, output))
    return errors.withColumn("rmse", zero_below(F.col("rmse"), SMALLEST_RMSE))


def price_boosted_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_trees: int = MAX_TREES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train one boosted-tree model on all tickers and forecast every validation and test close.

    A global model also covers tickers with little history. Trees are added while the validation
    error improves. Writes `model` and `forecasts`, and reports both segments' errors in dollars.
    """
    samples = build_scaled_samples(get_daily_closes(read_bars(spark, data_dir)))
    samples = checkpoint_df(with_tree_inputs(samples, LOOKBACK))
    forecaster = BoostedForecaster.fit(samples, max_trees, seed)
    forecasts = in_dollars(forecaster.transform(samples.filter("segment != 'train'")))
    output = Output.of_job(spark, "price_boosted_forecast", output_dir)
    forecasts = output.write_table("forecasts", forecasts)
    if forecaster.model is not None:
        output.write_model("model", forecaster.model)
    output.report("errors", forecast_errors(forecasts, "segment"))
    return forecasts.withColumn("n_trees", F.lit(forecaster.n_trees))


def price_lstm_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast every test close with the saved LSTM, in both scaled units and dollars.

    Every sample starts from a zero state, so samples are scored independently and in parallel.
    Writes the tables `forecasts` and `test_rmse` (the error per ticker).
    """
    samples = build_scaled_samples(get_daily_closes(read_bars(spark, data_dir))).filter(
        "segment = 'test'"
    )
    scored_df = samples.withColumn(
        "scaled_forecast", _forecast_with_saved_model(spark, data_dir, steps=1)[0]
    )
    forecasts = scored_df.select(
        "ticker",
        "trade_date",
        "scaled_forecast",
        SCALING.unscale(F.col("scaled_forecast")).alias("predicted_close"),
        F.col("close_price").alias("actual_close"),
    )
    output = Output.of_job(spark, "price_lstm_score", output_dir)
    forecasts = output.write_table("forecasts", forecasts)
    output.write_table("test_rmse", forecast_errors(forecasts, "ticker"))
    return forecasts


def price_lstm_rollout(
    spark: SparkSession, data_dir: str, *, steps: int = 5
) -> DataFrame:
    """Forecast each ticker's next `steps` closes autoregressively with the saved LSTM.

    Returns one row per ticker and step after its `last_date`. Each ticker needs training closes to
    fit the scaler, and a full lookback window.
    """
    scaled_df = scale_closes(get_daily_closes(read_bars(spark, data_dir)))
    sorted_closes = F.sort_array(F.collect_list(F.struct("trade_date", "scaled_close")))
    latest_windows = (
        tail_rows(scaled_df, ["ticker"], ["trade_date"], LOOKBACK)
        .groupBy("ticker", "min_close", "close_range")
        .agg(
            F.max("trade_date").alias("last_date"),
            sorted_closes["scaled_close"].alias("history"),
        )
        .filter(F.size("history") == LOOKBACK)
    )
    forecasts = latest_windows.select(
        "*", F.posexplode(_forecast_with_saved_model(spark, data_dir, steps))
    )
    return forecasts.select(
        "ticker",
        F.expr("pos + 1 AS steps_ahead"),
        "last_date",
        SCALING.unscale(F.col("col")).alias("predicted_close"),
    )


def _forecast_with_saved_model(
    spark: SparkSession, data_dir: str, steps: int
) -> Column:
    net = RecurrentNet()
    weights = read_weights(read_table(spark, data_dir, "net_weights"), "lstm", net)
    return forecast_next_values(net, weights, F.col("history"), LOOKBACK, steps)
