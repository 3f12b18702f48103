"""Parse delivered CSV files, matching columns by header name."""

from functools import partial
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabkit.functions import csv_text
from tabkit.functions.cells import NULL_TOKENS
from tabkit.operators.lookup import lookup
from tabkit.plans.loans.columns import COLUMNS, typed
from tabkit.runtime import run_concurrently, checkpoint_df
from tabkit.sources.csv_files import HEADER_LINE_NO
from tabkit.sources.output import Output
from tabkit.sources.tables import read_table


class ParsedLines(NamedTuple):
    """Result of `parse_by_header`.

    fields: file_name, line_no and the raw string values of COLUMNS, for the accepted lines.
    rejected: the raw rejected lines, with their `outcome`.
    refused_files: files with an invalid header, listing `missing` and duplicate (`doubled`) columns.
    """

    fields: DataFrame
    rejected: DataFrame
    refused_files: DataFrame


def loan_csv_header_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load delivered files by header name, regardless of column order.

    Matching ignores ASCII case, underscores and surrounding spaces. A header must contain each
    column exactly once; extra columns are allowed. Returns one row per data line with its outcome:
    'bad_header', 'malformed' (field count differs from the header, or quoting is invalid),
    'no_id' or 'accepted'. Writes the tables `accepted`, `quarantine` and `refused_files`.
    """
    output = Output.of_job(spark, "loan_csv_header_load", output_dir)
    parsed = parse_by_header(read_table(spark, data_dir, "loan_csv_lines"))
    accepted, rejected, rejected_files = run_concurrently(
        spark,
        partial(output.write_table, "accepted", typed(parsed.fields)),
        partial(output.write_table, "quarantine", parsed.rejected),
        partial(output.write_table, "refused_files", parsed.refused_files),
    )
    output.report("refused_files", [{"n_files": rejected_files.count()}])
    accepted = accepted.withColumn("outcome", F.lit("accepted"))
    lines = accepted.unionByName(rejected, allowMissingColumns=True)
    return lines.select("file_name", "line_no", "outcome", *COLUMNS)


def parse_by_header(lines: DataFrame) -> ParsedLines:
    """Parse lines (file_name, line_no, line_text) by header into accepted and rejected rows."""
    headers = _parse_headers(lines)
    line_text = F.col("line_text")
    is_valid_header = F.size(F.concat("missing", "doubled")) == 0
    column_positions = headers.filter(is_valid_header).drop("missing", "doubled")
    data_lines = lines.filter(F.col("line_no") > HEADER_LINE_NO)
    with_positions = lookup(
        data_lines, column_positions, ["file_name"], weight="n_lines"
    )
    # The generator blocks predicate pushdown, so filters on `outcome` do not split lines again.
    split_expr = F.explode(
        F.array(
            F.when(csv_text.has_fields(line_text), csv_text.split_fields(line_text))
        )
    )
    fields = {
        name: F.try_element_at("fields", f"{name}_at").alias(name) for name in COLUMNS
    }
    outcome = (
        F.when(F.col("n_fields").isNull(), "bad_header")
        .when(~F.array_size("fields").eqNullSafe(F.col("n_fields")), "malformed")
        .when(fields["loan_id"].isin(*NULL_TOKENS), "no_id")
    )
    classified = with_positions.withColumn("fields", split_expr).withColumn(
        "outcome", outcome
    )
    return ParsedLines(
        classified.filter("outcome IS NULL").select(
            "file_name", "line_no", *fields.values()
        ),
        classified.filter("outcome IS NOT NULL").select(*lines.columns, "outcome"),
        headers.filter(~is_valid_header).select("file_name", "missing", "doubled"),
    )


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Return one row of column positions per file. Missing or malformed headers count as empty."""
    first_line = F.max(F.when(F.col("line_no") == HEADER_LINE_NO, F.col("line_text")))
    header = F.regexp_replace(first_line, "\\A\N{BYTE ORDER MARK}", "")
    names = F.transform(csv_text.split_fields(header), _normalize_column_name)
    files = lines.groupBy("file_name").agg(
        F.count("*").alias("n_lines"),
        F.when(csv_text.has_fields(header), names).otherwise(F.array()).alias("names"),
    )

    def count_occurrences(column: Column) -> Column:
        return F.size("names") - F.size(
            F.array_remove("names", _normalize_column_name(column))
        )

    return checkpoint_df(
        files.select(
            "file_name",
            "n_lines",
            F.size("names").alias("n_fields"),
            F.filter(
                F.lit(list(COLUMNS)), lambda name: count_occurrences(name) == 0
            ).alias("missing"),
            F.filter(
                F.lit(list(COLUMNS)), lambda name: count_occurrences(name) > 1
            ).alias("doubled"),
            *(
                F.array_position("names", _normalize_column_name(F.lit(name)))
                .cast("int")
                .alias(f"{name}_at")
                for name in COLUMNS
            ),
        )
    )


def _normalize_column_name(name: Column) -> Column:
    """Trim surrounding spaces, remove all underscores and lowercase ASCII letters."""
    return F.translate(F.trim(name), ascii_uppercase + "_", ascii_lowercase)
