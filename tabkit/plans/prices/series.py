"""Build one daily close series per ticker from downloaded bars, then split it by year and scale it.

Bars are first deduplicated to one close per ticker and day, using an aggregation that spreads
skewed tickers across all tasks. Each series then has at most one row per calendar day, so windows
partitioned by ticker are safe at any input size.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabkit.errors import InputError
from tabkit.functions.cells import is_finite
from tabkit.operators.scaling import MinMaxScaler
from tabkit.operators.versions import latest_per_key
from tabkit.operators.windows import tail_rows
from tabkit.runtime import repartition_by_keys
from tabkit.sources.output import Output
from tabkit.sources.tables import read_table

SEGMENTS = ("train", "val", "test")
# Number of previous closes used as input for each forecast.
LOOKBACK = 30
SCALING = MinMaxScaler("min_close", "max_close", "close_range")


@dataclass(frozen=True)
class SplitYears:
    """Start year of each segment. A segment ends where the next begins; the last is open-ended."""

    train: int = 2015
    val: int = 2022
    test: int = 2024

    def __post_init__(self):
        if not self.train < self.val <= self.test:
            raise InputError(f"the segments' years must rise: {self}")

    def start(self, segment: str) -> date:
        return date(getattr(self, segment), 1, 1)

    def segment(self, day: Column) -> Column:
        return (
            F.when(day >= self.start("test"), "test")
            .when(day >= self.start("val"), "val")
            .when(day >= self.start("train"), "train")
        )


DEFAULT_SPLIT_YEARS = SplitYears()


def read_bars(
    spark: SparkSession,
    data_dir: str,
    tickers: Sequence[str] | None = None,
    start: date = DEFAULT_SPLIT_YEARS.start("train"),
    end: date | None = None,
) -> DataFrame:
    """Read the bars for `tickers` (all by default) from `start` (inclusive) to `end` (exclusive)."""
    bars = read_table(spark, data_dir, "price_bars").filter(
        F.col("trade_date") >= start
    )
    if end is not None:
        bars = bars.filter(F.col("trade_date") < end)
    return bars if tickers is None else bars.filter(F.col("ticker").isin(*tickers))


def get_daily_closes(
    bars: DataFrame, years: SplitYears = DEFAULT_SPLIT_YEARS
) -> DataFrame:
    """Return the last fetched finite close (highest on ties) per ticker and day, with its `segment`.

    Non-finite closes are filtered out first, so an empty restatement never replaces an earlier close.
    """
    valid_bars = bars.filter(is_finite("close_price"))
    closes = latest_per_key(
        valid_bars, ["ticker", "trade_date"], ["fetched_at", "close_price"]
    )
    return closes.withColumn("segment", years.segment(F.col("trade_date")))


def scale_closes(closes: DataFrame) -> DataFrame:
    """Add `scaled_close` and each ticker's SCALING parameters, fitted on its training closes.

    Tickers without training closes are dropped. The result is partitioned by ticker, so downstream
    windows and per-ticker models need no further shuffle.
    """
    partitioned_df = repartition_by_keys(closes.drop("fetched_at"), "ticker")
    is_train = F.col("segment") == "train"
    fitted_df = SCALING.fit_along(
        partitioned_df, "ticker", "trade_date", "close_price", is_train
    )
    return fitted_df.withColumn("scaled_close", SCALING.scale(F.col("close_price")))


def price_history_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tickers: Sequence[str] | None = None,
    start: date = DEFAULT_SPLIT_YEARS.start("train"),
    end: date | None = None,
) -> DataFrame:
    """Write one clean daily close series per ticker, labelled train, val or test by year.

    Keeps the last fetched finite close per day and omits days without one. `end` is exclusive.
    Overwrites the table `series` and reports the number of bars without a finite close.
    """
    if start < DEFAULT_SPLIT_YEARS.start("train"):
        raise InputError(
            f"days before {DEFAULT_SPLIT_YEARS.start('train')} belong to no segment, got {start}"
        )
    output = Output.of_job(spark, "price_history_load", output_dir)
    bars = read_bars(spark, data_dir, tickers, start, end)
    n_invalid = F.count("*") - F.count_if(is_finite("close_price"))
    output.report(
        "bars", bars.agg(F.count("*").alias("n_bars"), n_invalid.alias("n_no_close"))
    )
    return output.write_table("series", get_daily_closes(bars))


def price_split_summary(
    spark: SparkSession, data_dir: str, *, lookback: int = LOOKBACK
) -> DataFrame:
    """Count days and samples per ticker and segment to show gaps in sample coverage.

    Every ticker has three rows, even for empty segments. A sample needs `lookback` previous closes
    from any segment. When `is_complete` is false, error metrics cover only some of the days.
    """
    day = F.when(is_finite("close_price"), F.col("trade_date")).alias("day")
    days = read_table(spark, data_dir, "price_bars").select("ticker", day).distinct()
    summary_exprs = (
        F.expr(
            f"""struct(
                '{name}' AS segment,
                count_if(segment = '{name}') AS n_days,
                min(day) FILTER (WHERE segment = '{name}') AS first_date,
                max(day) FILTER (WHERE segment = '{name}') AS last_date,
                count(segment) FILTER (WHERE day < DATE'{DEFAULT_SPLIT_YEARS.start(name)}') AS n_before)"""
        )
        for name in SEGMENTS
    )
    return (
        days.withColumn("segment", DEFAULT_SPLIT_YEARS.segment(F.col("day")))
        .groupBy("ticker")
        .agg(F.array(*summary_exprs).alias("segments"))
        .selectExpr("ticker", "inline(segments)")
        .withColumn(
            "n_samples",
            count_full_windows(F.col("n_days"), F.col("n_before"), lookback),
        )
        .selectExpr("* EXCEPT (n_before)", "n_samples = n_days AS is_complete")
    )


def count_full_windows(n_days: Column, n_before: Column, lookback: int) -> Column:
    """Count how many of `n_days` closes have a full lookback window, given `n_before` prior closes."""
    return F.least(n_days, F.greatest(n_before + n_days - lookback, F.lit(0)))


def price_minmax_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit each ticker's min-max scaler on its training years only.

    Including later closes would leak future data into training. A constant series uses a range of 1.
    Writes the table `scaling`.
    """
    min_max_df = (
        get_daily_closes(
            read_bars(spark, data_dir, end=DEFAULT_SPLIT_YEARS.start("val"))
        )
        .groupBy("ticker")
        .agg(F.count("*").alias("n_days"), *SCALING.extremes("close_price"))
    )
    output = Output.of_job(spark, "price_minmax_fit", output_dir)
    return output.write_table("scaling", SCALING.with_range(min_max_df))


def price_scaled_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale every close by the minimum and range of its ticker's training years.

    Values are not clipped, so later closes may fall outside [0, 1]. `out_of_range` flags these
    rows, where a model has to extrapolate. Tickers without training closes are dropped.
    """
    return scale_closes(get_daily_closes(read_bars(spark, data_dir))).selectExpr(
        "ticker",
        "trade_date",
        "segment",
        "close_price",
        "scaled_close",
        "close_price NOT BETWEEN min_close AND max_close AS out_of_range",
    )


def price_train_tail(
    spark: SparkSession, data_dir: str, *, lookback: int = LOOKBACK
) -> DataFrame:
    """Return each ticker's last training closes, the input to its first validation forecasts.

    `steps_back` is 1 for the most recent close and counts closes, not calendar days.
    """
    closes = get_daily_closes(
        read_bars(spark, data_dir, end=DEFAULT_SPLIT_YEARS.start("val"))
    )
    tail_df = tail_rows(closes, ["ticker"], ["trade_date"], lookback)
    return tail_df.select("ticker", "trade_date", "close_price", "steps_back")
