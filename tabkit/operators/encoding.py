"""Encode categories as indexes ordered by frequency.

The indexes match those of Spark ML's StringIndexer, which holds every label in one process.
Free-text columns have unbounded cardinality, so the dictionary is kept as a DataFrame instead.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabkit.operators.lookup import lookup, estimate_row_bytes

# Columns within these limits on cardinality and category length are encoded without a join.
INLINE_CATEGORIES = 32
INLINE_LENGTH = 16_384


def build_category_dictionary(
    distribution_df: DataFrame,
    columns: Sequence[str],
    mode_imputed_columns: Sequence[str] = (),
) -> DataFrame:
    """Index each column's categories from 0 by descending count, with ties in code point order.

    `distribution_df` is a `value_distribution` ordered by frequency. Each column's last index has
    a null category and represents missing and unseen values. In `mode_imputed_columns`, missing
    values count towards the mode instead, which does not change the order.
    """
    is_imputed = F.col("column_name").isin(*mode_imputed_columns) & (
        F.col("n_present") > 0
    )
    n_rows = (
        F.when(is_imputed & (F.col("place") == 1), F.col("n_rows") + F.col("n_missing"))
        .when(is_imputed & F.col("text").isNull(), 0)
        .otherwise(F.col("n_rows"))
    )
    return distribution_df.filter(F.col("column_name").isin(*columns)).select(
        "column_name",
        (F.col("place") - 1).cast("int").alias("category_index"),
        F.col("text").alias("category"),
        n_rows.alias("n_rows"),
    )


@dataclass(frozen=True)
class _Vocabulary:
    size: int
    table_bytes: int
    inline: list[str] | None


class CategoryIndex:
    """Encode and decode with `build_category_dictionary` output, collecting only a bounded summary."""

    def __init__(self, dictionary: DataFrame):
        self.dictionary = dictionary
        can_inline_sql = f"category_index < {INLINE_CATEGORIES} AND length(category) <= {INLINE_LENGTH}"
        summary_df = dictionary.groupBy("column_name").agg(
            F.count("category"),
            F.sum(estimate_row_bytes(dictionary)),
            F.collect_list(
                F.when(F.expr(can_inline_sql), F.struct("category_index", "category"))
            ),
        )
        self._columns = {
            name: _Vocabulary(
                size,
                n_bytes,
                [text for _, text in sorted(entries)] if len(entries) == size else None,
            )
            for name, size, n_bytes, entries in summary_df.collect()
        }

    def size(self, column: str) -> int:
        """Return the number of fitted categories, also the index for missing and unseen values."""
        return self._columns[column].size

    def encode(self, df: DataFrame, output_columns: Mapping[str, str]) -> DataFrame:
        """Add each column's category index under the name given in `output_columns`."""
        indexes = {}
        for column, output in output_columns.items():
            vocabulary = self._columns[column]
            if vocabulary.inline is None:
                lookup_df = self._entries(column, category=column, index=output)
                df = lookup(
                    df, lookup_df, [column], "_uses", vocabulary.table_bytes
                ).drop("_uses")
                matched_index = F.col(output)
            else:
                matched_index = _lookup_category_index(F.col(column), vocabulary.inline)
            indexes[output] = F.coalesce(matched_index, F.lit(vocabulary.size))
        return df.withColumns(indexes)

    def decode(self, df: DataFrame, column: str, index: str, output: str) -> DataFrame:
        """Add `output`, the category of `column` at `index`. The last index decodes to null."""
        lookup_df = self._entries(column, category=output, index=index)
        table_bytes = self._columns[column].table_bytes
        return lookup(df, lookup_df, [index], "_uses", table_bytes).drop("_uses")

    def _entries(self, column: str, category: str, index: str) -> DataFrame:
        entries_df = self.dictionary.filter(F.col("column_name") == column)
        return entries_df.select("category", "category_index", "n_rows").toDF(
            category, index, "_uses"
        )


def _lookup_category_index(text: Column, categories: list[str]) -> Column:
    # One literal for the whole map keeps the plan small; the optimiser parses it once.
    mapping_json = json.dumps({category: i for i, category in enumerate(categories)})
    return F.try_element_at(F.from_json(F.lit(mapping_json), "map<string, int>"), text)
