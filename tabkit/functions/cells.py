"""Cell-level expressions for null token handling, numeric parsing and fixed-edge binning."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings treated as null. Matching is exact: 'na' and ' NA' are ordinary values.
NULL_TOKENS = ("", "NA", "null", "NULL")

DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def is_finite(number: Column | str) -> Column:
    """Return whether the number is finite, or null for null. Spark orders NaN above infinity."""
    return F.abs(number) < math.inf


def finite_or_null(number: Column | str) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    if isinstance(number, str):
        value = F.col(number).cast("double")
        return F.when(is_finite(value), value)
    # Modulo infinity preserves finite values and maps the rest to NaN. It is slower than a CASE,
    # but references the expression only once, so Spark does not parse a string twice.
    return F.nanvl(number.cast("double") % math.inf, F.lit(None))


def text_or_null(text: Column, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Replace strings that match one of `tokens` with null."""
    return F.when(~text.isin(*tokens), text)


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a finite double, returning null if it is invalid.

    Surrounding spaces and an exponent are allowed. A plain cast is too lenient: it also accepts
    '1d', '0x1p3', 'NaN' and 'Infinity'.
    """
    parsed = F.when(
        text.rlike(rf"\A *+{DECIMAL_PATTERN} *+\z"), text.try_cast("double")
    )
    return finite_or_null(parsed)


def bin_index(value: Column, lower_edges: Sequence[float]) -> Column:
    """Return the zero-based index of the last bin whose lower edge is at most `value`.

    NaN and values below the first edge map to null.
    """
    if not lower_edges or list(lower_edges) != sorted(set(lower_edges)):
        raise ValueError(f"bin edges must rise strictly, got {list(lower_edges)}")
    case_expr = F.when(F.isnan(value), None)
    for index, edge in reversed(list(enumerate(lower_edges))):
        case_expr = case_expr.when(value >= edge, index)
    return case_expr
