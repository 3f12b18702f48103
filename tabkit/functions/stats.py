"""Aggregates and statistics for evaluating models."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def weighted_mean(value: Column, weight: Column) -> Column:
    """Aggregate: compute the weighted mean of non-null values, or null if their total weight is 0."""
    return F.try_divide(F.sum(value * weight), F.sum(F.when(value.isNotNull(), weight)))


def percent_of(value: Column, total: Column) -> Column:
    """Aggregate: compute 100 * sum(value) / sum(total) over rows where `value` is not null."""
    return F.try_divide(F.sum(value) * 100.0, F.sum(F.when(value.isNotNull(), total)))


def percent_true(flag: Column | str) -> Column:
    """Aggregate: compute the percentage of non-null flags that are true."""
    return F.try_divide(F.count_if(flag) * 100.0, F.count(flag))


def mse(error: Column) -> Column:
    """Aggregate: compute the mean squared error."""
    return F.avg(error * error)


def rmse(error: Column) -> Column:
    """Aggregate: compute the root mean squared error."""
    return F.sqrt(mse(error))


def zero_below(value: Column, threshold: float) -> Column:
    """Replace values below `threshold` with 0 to suppress floating-point noise."""
    return F.when(value < threshold, 0.0).otherwise(value)


def round_for_sorting(value: Column | str) -> Column:
    """Round a sum of doubles to 12 significant digits for use as a sort key.

    The last digits of a distributed sum depend on summation order. Without rounding, that noise
    would override the explicit tie-breaker.
    """
    return F.format_string("%.11e", value).try_cast("double")


def chi_square_p_value(statistic: Column, dof: Column) -> Column:
    """Compute the chi-square upper-tail probability using Spark's bundled Apache Commons Math."""
    class_name = "org.apache.commons.math3.special.Gamma"
    method_name = "regularizedGammaQ"
    p_value = F.java_method(
        F.lit(class_name), F.lit(method_name), dof / 2.0, statistic / 2.0
    )
    return F.when(dof > 0, p_value.cast("double")).otherwise(1.0)
