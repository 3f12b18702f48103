"""Strict parsing of individual CSV lines.

Spark's CSV parser repairs malformed input: it pads short lines, truncates long ones and closes
open quotes. That produces incorrect records, so lines are validated against the CSV grammar. They
are also split with it, because Spark's parser treats U+FFFF and NUL as sentinel characters.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabkit.functions.cells import DECIMAL_PATTERN, NULL_TOKENS

# Possessive quantifiers keep matching linear and avoid stack overflows for fields of any length.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def has_fields(line: Column, count: int | None = None) -> Column:
    """Return whether the line is well-formed CSV, with exactly `count` fields if specified.

    Each field must be fully quoted or contain no quotes.
    """
    quantifier = "*" if count is None else f"{{{count - 1}}}"
    return line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){quantifier}+\z")


def is_first_field_missing(line: Column) -> Column:
    """Return whether the first field of a well-formed line is a null token, quoted or not."""
    tokens = "|".join(map(re.escape, NULL_TOKENS))
    return line.rlike(rf'\A("?)(?:{tokens})\1(?:,|\z)')


def split_fields(line: Column) -> Column:
    """Split a well-formed line into an array of unquoted, untrimmed strings."""

    def unquote(field: Column) -> Column:
        inner = F.replace(
            F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), inner).otherwise(field)

    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    return F.when(line.contains('"'), F.transform(fields, unquote)).otherwise(
        F.split(line, ",")
    )


def inferred_type(field: Column) -> Column:
    """Aggregate: infer the narrowest of 'bigint', 'double' and 'string' that fits every value.

    Missing values fit any type; a column with only missing values is inferred as 'string'.
    """
    max_type_rank = F.max(
        F.when(field.rlike(r"\A[+-]?[0-9]{1,18}\z"), 0)
        .when(field.rlike(rf"\A{DECIMAL_PATTERN}\z"), 1)
        .when(field.isNotNull(), 2)
    )
    return F.get(
        F.lit(["bigint", "double", "string"]), F.coalesce(max_type_rank, F.lit(2))
    )
