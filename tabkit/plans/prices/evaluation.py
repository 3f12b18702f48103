"""Evaluate forecasts against actual closing prices, in dollars."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabkit.functions.cells import is_finite
from tabkit.functions.stats import round_for_sorting, mse, rmse
from tabkit.plans.prices.series import (
    LOOKBACK,
    SCALING,
    get_daily_closes,
    read_bars,
    scale_closes,
)
from tabkit.runtime import checkpoint_df
from tabkit.sources.output import Output
from tabkit.sources.tables import read_table

FORECAST_KEYS = ["ticker", "trade_date", "model_name"]


def actual_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per ticker and day with its `segment`, `actual_close` and scaling parameters."""
    return scale_closes(get_daily_closes(read_bars(spark, data_dir))).selectExpr(
        "ticker",
        "trade_date",
        "segment",
        "close_price AS actual_close",
        "min_close",
        "close_range",
    )


def join_with_actuals(
    forecasts: DataFrame, actuals: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join batch or streaming forecasts with `actual_closes` and convert them to dollars.

    `predicted_close` and `forecast_error` are null for non-finite or unmatched forecasts.
    """
    forecast = F.col("scaled_forecast")
    return (
        forecasts.join(actuals, ["ticker", "trade_date"], how)
        .withColumn(
            "predicted_close", F.when(is_finite(forecast), SCALING.unscale(forecast))
        )
        .withColumn("forecast_error", F.col("predicted_close") - F.col("actual_close"))
    )


def price_naive_rmse(
    spark: SparkSession, data_dir: str, *, lookback: int = LOOKBACK
) -> DataFrame:
    """Compute the error of the naive baseline, which predicts the previous close.

    Returns one row per ticker and segment. Only days that produce a sample are included, so the
    errors are comparable with those of any model.
    """
    over_clause = "OVER (PARTITION BY ticker ORDER BY trade_date)"
    errors = actual_closes(spark, data_dir).selectExpr(
        "*",
        f"lag(actual_close) {over_clause} - actual_close AS forecast_error",
        f"row_number() {over_clause} > {lookback} AS is_sample",
    )
    return _aggregate_errors(
        errors.filter("is_sample"), ["ticker", "segment"], "n_samples"
    )


def forecast_vs_actual(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the stored forecasts, deduplicated and converted to dollars, with the actual closes.

    A forecast matches if it is finite and its ticker has training closes and a close on that date.
    `forecast_error` is predicted minus actual. Reports the number of unmatched forecasts.
    """
    joined_df = join_with_actuals(
        _read_forecasts(spark, data_dir), actual_closes(spark, data_dir), "left"
    )
    close_columns = "actual_close", "predicted_close"
    joined_df = checkpoint_df(
        joined_df.select(*FORECAST_KEYS, "segment", *close_columns, "forecast_error")
    )
    Output.of_job(spark, "forecast_vs_actual", output_dir).report(
        "forecasts",
        joined_df.selectExpr(
            "count(*) AS n_forecasts",
            "count_if(predicted_close IS NULL) AS n_unmatched",
        ),
    )
    return joined_df.filter("predicted_close IS NOT NULL")


def forecast_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored model's error per ticker and segment, over its matched forecasts.

    `rmse` is in dollars. `scaled_mse` is in min-max units, so it is comparable across tickers.
    """
    forecasts = _read_forecasts(spark, data_dir).filter(is_finite("scaled_forecast"))
    matched_df = join_with_actuals(forecasts, actual_closes(spark, data_dir))
    return _aggregate_errors(
        matched_df, ["ticker", "model_name", "segment"], "n_forecasts"
    )


def forecast_vs_naive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stored model with the naive previous-close baseline over the same days.

    A forecast that only lags the price still looks good in a chart and has a small error. `skill`
    is 1 - rmse / naive_rmse: positive if the model beats the baseline, null for a constant price.
    """
    previous_close = F.lag("actual_close").over(
        Window.partitionBy("ticker").orderBy("trade_date")
    )
    actuals = actual_closes(spark, data_dir).withColumn(
        "previous_close", previous_close
    )
    forecasts = _read_forecasts(spark, data_dir).filter(is_finite("scaled_forecast"))
    return (
        join_with_actuals(forecasts, actuals.filter("previous_close IS NOT NULL"))
        .groupBy("ticker", "model_name", "segment")
        .agg(
            F.count("*").alias("n_forecasts"),
            rmse(F.col("forecast_error")).alias("rmse"),
            rmse(F.col("previous_close") - F.col("actual_close")).alias("naive_rmse"),
        )
        .withColumn("skill", 1 - F.try_divide("rmse", "naive_rmse"))
    )


def forecast_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the model with the lowest validation error per ticker and return its test error.

    The test error is not used for selection, so it stays unbiased. Ties are broken by model name.
    """
    candidates = (
        forecast_rmse(spark, data_dir)
        .groupBy("ticker", "model_name")
        .agg(
            F.expr("max(rmse) FILTER (WHERE segment = 'val') AS val_rmse"),
            F.expr("sum(if(segment = 'test', n_forecasts, 0)) AS n_test"),
            F.expr("max(rmse) FILTER (WHERE segment = 'test') AS test_rmse"),
        )
        .filter("val_rmse IS NOT NULL")
    )
    best_model = F.min(
        F.struct(
            round_for_sorting("val_rmse"),
            "model_name",
            "val_rmse",
            "n_test",
            "test_rmse",
        )
    )
    return (
        candidates.groupBy("ticker")
        .agg(best_model.alias("best"), F.count("*").alias("n_models"))
        .select("*", "best.*")
        .select("ticker", "model_name", "n_models", "val_rmse", "n_test", "test_rmse")
    )


def _read_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_forecasts").dropDuplicates(FORECAST_KEYS)


def _aggregate_errors(
    errors: DataFrame, group_columns: list[str], count_alias: str
) -> DataFrame:
    error = F.col("forecast_error")
    return errors.groupBy(*group_columns).agg(
        F.count("*").alias(count_alias),
        rmse(error).alias("rmse"),
        mse(error / F.col("close_range")).alias("scaled_mse"),
    )
