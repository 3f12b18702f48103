"""Walk-forward backtesting of a forecaster that is retrained every year."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabkit.functions.stats import rmse, zero_below
from tabkit.models.forecasters import Ridge
from tabkit.models.per_series import PerSeries
from tabkit.plans.prices.per_ticker import SMALLEST_RMSE
from tabkit.plans.prices.series import (
    LOOKBACK,
    SCALING,
    DEFAULT_SPLIT_YEARS,
    get_daily_closes,
    read_bars,
)
from tabkit.runtime import checkpoint_df, repartition_by_keys
from tabkit.sources.output import Output


def price_walk_forward_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    first_test_year: int = DEFAULT_SPLIT_YEARS.val,
    lookback: int = LOOKBACK,
    weight_decay: float = 0.0001,
) -> DataFrame:
    """Backtest each ticker, refitting its scaler and linear model yearly on all earlier years.

    A single split can be misleading, so this measures how yearly retraining would have performed.
    Returns one row per ticker and `test_year` with the RMSE in dollars of the model and of a naive
    last-close baseline. Writes the tables `models` (yearly weights and scaling) and `forecasts`.
    """
    output = Output.of_job(spark, "price_walk_forward_job", output_dir)
    folds_df = _build_folds(
        checkpoint_df(get_daily_closes(read_bars(spark, data_dir))), first_test_year
    )
    forecaster = PerSeries(
        Ridge(weight_decay), "trial", "trade_date", "scaled_close", lookback
    )
    passthrough_cols = ["ticker", "test_year", SCALING.minimum, SCALING.range]
    models_df = output.write_table("models", forecaster.fit(folds_df, passthrough_cols))
    forecasts_df = forecaster.forecast(folds_df, models_df, ["test"]).select(
        "ticker",
        "test_year",
        "trade_date",
        F.col("close_price").alias("actual_close"),
        SCALING.unscale(F.col("forecast")).alias("predicted_close"),
        "last_close",
    )
    rmse_exprs = (
        zero_below(
            rmse(F.col(forecast_col) - F.col("actual_close")), SMALLEST_RMSE
        ).alias(name)
        for name, forecast_col in (
            ("rmse", "predicted_close"),
            ("naive_rmse", "last_close"),
        )
    )
    return (
        output.write_table("forecasts", forecasts_df)
        .groupBy("ticker", "test_year")
        .agg(F.count("*").alias("n_test"), *rmse_exprs)
        .join(models_df, ["ticker", "test_year"])
        .select("ticker", "test_year", "n_train", "n_test", "rmse", "naive_rmse")
    )


def _build_folds(closes_df: DataFrame, first_test_year: int) -> DataFrame:
    """Build an expanding-window fold per ticker and test year, scaled on its training years."""
    ticker_window = Window.partitionBy("ticker").orderBy("trade_date")
    year = F.year("trade_date")
    full_window = ticker_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    test_years = F.filter(
        "years", lambda y: y >= F.greatest(year, F.lit(first_test_year))
    )
    exploded_df = (
        closes_df.withColumn("last_close", F.lag("close_price").over(ticker_window))
        .withColumn("years", F.collect_set(year).over(full_window))
        .withColumn("test_year", F.explode(test_years))
        .withColumn(
            "segment", F.when(year < F.col("test_year"), "train").otherwise("test")
        )
        .withColumn("trial", F.concat_ws(" ", "test_year", "ticker"))
        .drop("years", "fetched_at")
    )
    is_train = F.col("segment") == "train"
    partitioned_df = repartition_by_keys(exploded_df, "trial")
    fitted_df = SCALING.fit_along(
        partitioned_df, "trial", "trade_date", "close_price", is_train
    )
    return fitted_df.withColumn("scaled_close", SCALING.scale(F.col("close_price")))
