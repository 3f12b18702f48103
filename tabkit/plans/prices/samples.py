"""Build sliding-window samples from closing prices for model training and evaluation."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabkit.errors import ResultValidationError
from tabkit.functions.cells import is_finite
from tabkit.operators import windows
from tabkit.plans.prices.series import (
    LOOKBACK,
    get_daily_closes,
    read_bars,
    count_full_windows,
    scale_closes,
)
from tabkit.runtime import checkpoint_df, repartition_by_keys
from tabkit.sources.output import Output
from tabkit.sources.tables import read_table


def build_scaled_samples(closes: DataFrame, lookback: int = LOOKBACK) -> DataFrame:
    """Pair each scaled close with the previous `lookback` closes, across segment boundaries."""
    scaled_df = scale_closes(closes)
    return windows.sliding_samples(
        scaled_df, ["ticker"], ["trade_date"], "scaled_close", lookback
    )


def count_samples(samples: DataFrame) -> DataFrame:
    """Return the sample count, `n_samples`, per ticker and segment."""
    return samples.groupBy("ticker", "segment").agg(F.count("*").alias("n_samples"))


def check_samples(
    closes: DataFrame,
    counts: DataFrame,
    lookback: int,
    output: Output,
    min_train_days: int = 1,
) -> None:
    """Report sample counts by segment and require one sample per close with a full lookback window.

    `counts` has the columns of `count_samples`. Tickers below `min_train_days` must have no samples.
    """
    expected_count = count_full_windows(F.col("n_days"), F.col("n_before"), lookback)
    expected_count = F.when(
        F.col("n_train") >= min_train_days, expected_count
    ).otherwise(0)
    actual_count = F.zeroifnull("n_samples")
    summary = (
        _count_days(closes)
        .join(counts, ["ticker", "segment"], "full")
        .groupBy("segment")
        .agg(
            F.sum("n_days").alias("n_days"),
            F.sum(actual_count).alias("n_samples"),
            F.count_if(actual_count != expected_count).alias("n_tickers_amiss"),
        )
    )
    if mismatches := [
        row for row in output.report("samples", summary) if row["n_tickers_amiss"]
    ]:
        raise ResultValidationError(
            f"samples do not match the days that should give one: {mismatches}"
        )


def price_sliding_windows(
    spark: SparkSession, data_dir: str, *, lookback: int = 60
) -> DataFrame:
    """Build unscaled sliding-window samples from daily closes, with the next close as the target.

    `history` holds the previous `lookback` closes, oldest first, and `history_from` is the date of
    the oldest. Windows are row-based, so calendar gaps do not shorten them.
    """
    closes = repartition_by_keys(get_daily_closes(read_bars(spark, data_dir)), "ticker")
    samples = windows.sliding_samples(
        closes,
        ["ticker"],
        ["trade_date"],
        "close_price",
        lookback,
        {"history_from": "trade_date"},
    )
    return samples.select("ticker", "trade_date", "history_from", "history", "target")


def price_training_samples(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    lookback: int = LOOKBACK,
) -> DataFrame:
    """Build the scaled training, validation and test samples, and check their counts.

    A sample belongs to the segment of its `target`; its `history` may extend into the previous
    segment. Reports the sample count per segment.
    """
    closes = checkpoint_df(get_daily_closes(read_bars(spark, data_dir)))
    samples = build_scaled_samples(closes, lookback)
    output = Output.of_job(spark, "price_training_samples", output_dir)
    check_samples(closes, count_samples(samples), lookback, output)
    return samples.select("ticker", "trade_date", "segment", "history", "target")


def price_train_context_samples(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    lookback: int = LOOKBACK,
) -> DataFrame:
    """Build validation and test samples, both using the last training closes as initial context.

    This keeps validation closes out of the test samples, at the cost of a discontinuity in the
    earliest ones. `n_context` counts the values taken from training. Each history value is a
    single-element array, the input shape of a sequence model. Tickers with fewer samples than days
    are written to the table `short_of_samples`.
    """
    closes = checkpoint_df(get_daily_closes(read_bars(spark, data_dir)))
    scaled_df = scale_closes(closes).select(
        "ticker", "trade_date", "segment", "scaled_close"
    )
    # Keep only the last `lookback` training closes and copy them into both segments as context.
    is_train = F.col("segment") == "train"
    target_segments = F.when(is_train, F.lit(["val", "test"])).otherwise(
        F.array("segment")
    )
    ticker_window = Window.partitionBy("ticker").orderBy("trade_date")
    is_before_context = F.lead(is_train, lookback, False).over(ticker_window)
    sequences = (
        scaled_df.withColumns({"is_context": is_train, "too_early": is_before_context})
        .filter("NOT too_early")
        .withColumn("segment", F.explode(target_segments))
    )
    samples = windows.samples_after_context(
        sequences,
        "is_context",
        ["ticker", "segment"],
        ["trade_date"],
        "scaled_close",
        lookback,
    )

    output = Output.of_job(spark, "price_train_context_samples", output_dir)
    incomplete_segments = output.write_table(
        "short_of_samples", _find_short_context_segments(closes, lookback)
    )
    output.report(
        "tickers_short_of_samples", incomplete_segments.groupBy("segment").count()
    )
    return samples.selectExpr(
        "ticker",
        "trade_date",
        "segment",
        "transform(history, value -> array(value)) AS history",
        "target",
        "n_context",
    )


def price_snapshot_windows(
    spark: SparkSession, data_dir: str, *, lookback: int = LOOKBACK
) -> DataFrame:
    """Build sliding-window samples from every price snapshot, not only the daily closes.

    Each version of a daily bar is a data point, ordered by trade date and fetch time. The data can
    be heavily skewed by ticker, so each series is split into chunks that overlap by the lookback.
    """
    snapshots = (
        read_table(spark, data_dir, "price_bars")
        .filter(is_finite("close_price"))
        .groupBy("ticker", "trade_date", "fetched_at")
        .agg(F.max("close_price").alias("price"))
    )
    order_columns = ["trade_date", "fetched_at"]
    return windows.long_sliding_samples(
        snapshots, ["ticker"], order_columns, "price", lookback
    ).drop("price")


def _count_days(closes: DataFrame) -> DataFrame:
    """Count the days per ticker and segment, plus the ticker's preceding days and training days."""
    day_counts = closes.groupBy("ticker", "segment").agg(
        F.count("*").alias("n_days"), F.min("trade_date").alias("first_date")
    )
    return day_counts.selectExpr(
        "ticker",
        "segment",
        "n_days",
        "sum(n_days) OVER (PARTITION BY ticker ORDER BY first_date) - n_days AS n_before",
        "sum(if(segment = 'train', n_days, 0)) OVER (PARTITION BY ticker) AS n_train",
    )


def _find_short_context_segments(closes: DataFrame, lookback: int) -> DataFrame:
    """Return the validation and test segments with too little context to produce a sample per day."""
    n_train = F.col("n_train")
    n_samples = F.when(
        n_train > 0, count_full_windows(F.col("n_days"), n_train, lookback)
    ).otherwise(0)
    return (
        _count_days(closes)
        .select("ticker", "segment", "n_days", n_samples.alias("n_samples"))
        .filter("segment != 'train' AND n_samples < n_days")
    )
