"""Streaming updates of forecast input windows and error metrics from price bars and forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabkit.functions.cells import is_finite
from tabkit.functions.stats import rmse
from tabkit.plans.prices.evaluation import (
    FORECAST_KEYS,
    actual_closes,
    join_with_actuals,
)
from tabkit.plans.prices.series import LOOKBACK, DEFAULT_SPLIT_YEARS
from tabkit.sources.output import Output
from tabkit.sources.tables import stream_table
from tabkit.streaming.sinks import StreamJob
from tabkit.streaming.state import deduplicate_stream, track_latest_window


def stream_price_latest_window(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    lookback: int = LOOKBACK,
    every: str | None = None,
) -> DataFrame:
    """Maintain each ticker's latest closing prices as new, late and restated bars arrive.

    `history` holds the unscaled inputs for the next day's forecast, oldest first, and `is_ready`
    indicates whether the window is full. Stale versions that arrive out of order are ignored.
    Results are upserted into the `windows` table.
    """
    bars_df = stream_table(spark, data_dir, "price_bars")
    windows_df = track_latest_window(
        bars_df.filter(
            is_finite("close_price")
            & (F.col("trade_date") >= DEFAULT_SPLIT_YEARS.start("train"))
        ),
        key="ticker",
        slot=F.unix_date("trade_date"),
        version="fetched_at",
        value=F.col("close_price"),
        size=lookback,
    ).selectExpr(
        "ticker",
        "date_from_unix_date(array_min(slots)) AS history_from",
        "date_from_unix_date(array_max(slots)) AS last_date",
        "values AS history",
        f"size(values) = {lookback} AS is_ready",
    )
    job = StreamJob(
        Output.of_job(spark, "stream_price_latest_window", output_dir), every
    )
    return job.keep_current("windows", windows_df, ["ticker"])


def stream_forecast_error(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Maintain each model's monthly RMSE in dollars as its forecasts arrive.

    As in `forecast_vs_actual`, forecasts are joined to actual closing prices. The prices available
    at job start are materialized once rather than recomputed for every micro-batch. Results are
    upserted into the `errors` table.
    """
    output = Output.of_job(spark, "stream_forecast_error", output_dir)
    actuals_df = output.write_table("actual_closes", actual_closes(spark, data_dir))
    forecasts_df = stream_table(spark, data_dir, "price_forecasts").filter(
        is_finite("scaled_forecast")
    )
    errors_df = (
        join_with_actuals(deduplicate_stream(forecasts_df, FORECAST_KEYS), actuals_df)
        .groupBy("model_name", F.trunc("trade_date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("n_forecasts"),
            rmse(F.col("forecast_error")).alias("rmse"),
        )
    )
    return StreamJob(output, every).keep_current(
        "errors", errors_df, ["model_name", "month_start"]
    )
