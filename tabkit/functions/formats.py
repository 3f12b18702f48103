"""Number formatting for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabkit.functions.cells import is_finite


def format_fixed_point(number: Column, decimals: int) -> Column:
    """Format a number to `decimals` decimal places, rounding half away from zero.

    Null is formatted as 'n/a', and non-finite values as 'nan', 'inf' or '-inf'.
    """
    value = number.cast("double")
    return (
        F.when(value.isNull(), "n/a")
        .when(is_finite(value), F.format_string(f"%.{decimals}f", value))
        .when(F.isnan(value), "nan")
        .when(value > 0, "inf")
        .otherwise("-inf")
    )


def percent(count: Column, total: Column, decimals: int = 4) -> Column:
    """Format `count` / `total` as a percentage, such as '81.2500%'.

    Uses integer arithmetic for exact half-up rounding.
    """
    scale = 10**decimals
    numerator = count.cast("decimal(20,0)") * (200 * scale) + total
    scaled_pct = F.call_function("div", numerator, F.nullif(total, F.lit(0)) * 2)
    text = F.format_string(
        f"%d.%0{decimals}d%%",
        F.call_function("div", scaled_pct, F.lit(scale)),
        scaled_pct % scale,
    )
    return F.when(total > 0, text).otherwise("n/a")
