"""Min-max scaling with parameters stored in columns, so each series can be scaled independently."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class MinMaxScaler:
    """Scale a series using the named minimum, maximum and range columns, without clipping to [0, 1]."""

    minimum: str
    maximum: str
    range: str

    def extremes(self, value_column: str) -> tuple[Column, Column]:
        """Return aggregate expressions for the minimum and maximum."""
        return F.min(value_column).alias(self.minimum), F.max(value_column).alias(
            self.maximum
        )

    def with_range(self, min_max_df: DataFrame) -> DataFrame:
        """Add the range column, using 1 for a constant series."""
        value_range = F.col(self.maximum) - F.col(self.minimum)
        return min_max_df.withColumn(
            self.range, F.when(value_range == 0, 1.0).otherwise(value_range)
        )

    def fit_along(
        self,
        series_df: DataFrame,
        key: str,
        order: str,
        value_column: str,
        is_train: Column,
    ) -> DataFrame:
        """Fit each series on rows matching `is_train` and add the parameters to all its rows.

        Series with no training rows are dropped. This uses a window over `key` and `order`, so later
        matching windows need no shuffle or sort. Like those windows, it assumes bounded series length.
        """
        train_value = F.when(is_train, F.col(value_column))
        window = Window.partitionBy(key).orderBy(order)
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        fitted_df = series_df.withColumns(
            {
                self.minimum: F.min(train_value).over(full_window),
                self.maximum: F.max(train_value).over(full_window),
            }
        )
        return self.with_range(fitted_df.filter(F.col(self.minimum).isNotNull()))

    def scale(self, value: Column) -> Column:
        return (value - F.col(self.minimum)) / F.col(self.range)

    def unscale(self, scaled: Column) -> Column:
        return scaled * F.col(self.range) + F.col(self.minimum)
