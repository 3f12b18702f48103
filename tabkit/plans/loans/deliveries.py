"""Validate, ingest and upsert loan applications delivered as CSV files.

Functions that take `lines` expect the columns file_name, line_no and line_text. Line 1 of a file
is its header. Every other line has one of three outcomes:
  malformed: it does not have exactly one field per column, each unquoted or fully quoted.
  no_id: it is well-formed, but its loan id is missing.
  accepted: all others.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabkit.functions import csv_text
from tabkit.functions.cells import NULL_TOKENS
from tabkit.operators.versions import latest_per_key
from tabkit.plans.loans.columns import (
    COLUMNS,
    NUMERIC_COLUMNS,
    read_applications,
    typed,
)
from tabkit.plans.loans.headers import parse_by_header
from tabkit.runtime import run_concurrently
from tabkit.sources import csv_files
from tabkit.sources.batches import BatchStore, KeyedTable, load_incrementally
from tabkit.sources.files import escape_glob
from tabkit.sources.output import Output
from tabkit.sources.tables import read_table


def parse_well_formed_lines(lines: DataFrame) -> DataFrame:
    """Parse lines with one field per column into raw fields, keeping file_name and line_no."""
    return _parse_fields(_drop_header(lines).filter(_is_well_formed()))


def parse_accepted_lines(lines: DataFrame) -> DataFrame:
    """Parse like `parse_well_formed_lines`, keeping only lines that have a loan id."""
    return _parse_fields(_filter_accepted(lines))


def stage_accepted_lines(lines: DataFrame, staging_dir: str) -> DataFrame:
    """Stage accepted lines as clean CSV files in `staging_dir` and read back their raw fields."""
    csv_files.write_landing_files(_filter_accepted(lines), staging_dir, COLUMNS)
    return csv_files.read_landing_files(lines.sparkSession, staging_dir, COLUMNS)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the raw rejected lines, with `outcome` set to 'malformed' or 'no_id'."""
    outcome = F.when(_is_well_formed(), "no_id").otherwise("malformed")
    return (
        _drop_header(lines)
        .filter(_is_missing_id() | ~_is_well_formed())
        .withColumn("outcome", outcome)
    )


def loan_csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each delivered file's schema, showing where null tokens turn numbers into strings.

    Returns one row per file and column, based on well-formed lines. Empty fields fit any type, but
    a single 'NA' or a number with a space makes a column 'string', as it would in a CSV reader.
    """
    parsed = parse_well_formed_lines(read_table(spark, data_dir, "loan_csv_lines"))
    column_stats = (
        F.struct(
            F.lit(column_no),
            F.lit(name),
            csv_text.inferred_type(F.col(name)),
            F.count(name),
        )
        for column_no, name in enumerate(COLUMNS, start=1)
    )
    return (
        parsed.groupBy("file_name")
        .agg(F.count("*").alias("n_rows"), F.array(*column_stats).alias("columns"))
        .selectExpr(
            "*", "inline(columns) AS (column_no, column_name, inferred_type, n_filled)"
        )
        .withColumn("n_empty", F.col("n_rows") - F.col("n_filled"))
        .select(
            "file_name",
            "column_no",
            "column_name",
            "inferred_type",
            "n_rows",
            "n_empty",
        )
    )


def loan_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the stored delivery lines as CSV files and load them into a typed table.

    Each batch commits the tables `accepted` and `quarantine`, the latter with raw text and reason,
    and a rerun skips the files already loaded. Returns one row for every line loaded so far, with
    its outcome; `n_bad_numbers` counts the line's numeric values that were nulled as unparseable.
    """

    def load_batch(lines: DataFrame, batch_dir: str) -> None:
        _write_load(
            stage_accepted_lines(lines, f"{batch_dir}/landed"),
            rejected_lines(lines),
            batch_dir,
        )

    batch_store = BatchStore(
        spark, Output.of_job(spark, "loan_csv_ingest", output_dir).path("loads")
    )
    load_incrementally(
        batch_store,
        read_table(spark, data_dir, "loan_csv_lines"),
        "file_name",
        load_batch,
    )
    return _read_loaded_lines(batch_store)


def loan_csv_folder_ingest(
    spark: SparkSession, csv_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load a directory of CSV files like `loan_csv_ingest`, without reopening loaded files.

    Columns are matched by the names in each file's header, as in `loan_csv_header_load`. Each
    batch also commits the table `refused_files`.
    """

    def load_batch(new_files: DataFrame, batch_dir: str) -> None:
        # Collects one path per file, which is no more than Spark itself lists to plan a scan.
        paths = [escape_glob(row.path) for row in new_files.toLocalIterator()]
        parsed, rejected, rejected_files = parse_by_header(
            csv_files.read_csv_lines(spark, paths)
        )
        rejected_files.write.parquet(f"{batch_dir}/refused_files")
        _write_load(parsed, rejected, batch_dir)

    batch_store = BatchStore(
        spark, Output.of_job(spark, "loan_csv_ingest", output_dir).path("loads")
    )
    load_incrementally(
        batch_store, csv_files.list_csv_files(spark, csv_dir), "file_name", load_batch
    )
    return _read_loaded_lines(batch_store)


def loan_delivery_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the base applications once, then upsert new and corrected ones from deliveries.

    Returns one row per loan. `change_kind` is 'kept', 'replaced' or 'added', and `source_file`
    names the delivery that the row came from. Rejected lines are quarantined with the upsert.
    """
    output = Output.of_job(spark, "loan_delivery_upsert", output_dir)
    target = KeyedTable(spark, output.path("applications"), ["loan_id"])
    lines = read_table(spark, data_dir, "loan_csv_lines")
    if not target.batches.committed():
        lineage_exprs = (
            "'kept' AS change_kind",
            "string(NULL) AS source_file",
            "bigint(NULL) AS line_no",
        )
        target.upsert(
            0,
            read_applications(spark, data_dir)
            .distinct()
            .selectExpr("*", *lineage_exprs),
        )
    merge_deliveries(target, lines)
    return target.current().drop("line_no")


def merge_deliveries(target: KeyedTable, lines: DataFrame) -> None:
    """Upsert the latest delivered record for each loan, ordered by file name and line number.

    Each stored row tracks its source line and is only overwritten by a later one, so files can be
    applied repeatedly or in any order. Only changed rows and newly rejected lines are written.
    """
    incoming = latest_per_key(
        typed(parse_accepted_lines(lines)), ["loan_id"], ["file_name", "line_no"]
    )
    existing = target.current().selectExpr(
        "loan_id", "change_kind", "source_file", "line_no AS source_line_no"
    )
    changes = (
        incoming.join(existing, "loan_id", "left")
        .filter(
            "source_file IS NULL OR (file_name, line_no) > (source_file, source_line_no)"
        )
        .selectExpr(
            *COLUMNS,
            "if(change_kind IN ('kept', 'replaced'), 'replaced', 'added') AS change_kind",
            "file_name AS source_file",
            "line_no",
        )
    )
    rejected = rejected_lines(lines)
    if previous_merges := target.batches.committed()[1:]:
        already_quarantined = target.batches.read("quarantine", previous_merges)
        rejected = rejected.join(
            already_quarantined, ["file_name", "line_no"], "left_anti"
        )
    target.upsert(target.batches.next_number(), changes, quarantine=rejected)


def _drop_header(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("line_no") != csv_files.HEADER_LINE_NO)


def _filter_accepted(lines: DataFrame) -> DataFrame:
    return _drop_header(lines).filter(_is_well_formed() & ~_is_missing_id())


def _is_well_formed() -> Column:
    return csv_text.has_fields(F.col("line_text"), len(COLUMNS))


def _is_missing_id() -> Column:
    return csv_text.is_first_field_missing(F.col("line_text"))


def _parse_fields(lines: DataFrame) -> DataFrame:
    split_lines = lines.withColumn("fields", csv_text.split_fields(F.col("line_text")))
    field_exprs = (
        f"nullif(fields[{i}], '') AS {name}" for i, name in enumerate(COLUMNS)
    )
    return split_lines.selectExpr("file_name", "line_no", *field_exprs)


def _write_load(parsed: DataFrame, rejected: DataFrame, batch_dir: str) -> None:
    presence_flags = F.array(
        *(~F.col(name).isin(*NULL_TOKENS) for name in NUMERIC_COLUMNS)
    )
    cast_failures = (
        f"if(_given[{i}] AND {name} IS NULL, 1, 0)"
        for i, name in enumerate(NUMERIC_COLUMNS)
    )
    accepted = typed(parsed.withColumn("_given", presence_flags))
    accepted = accepted.withColumn(
        "n_bad_numbers", F.expr(" + ".join(cast_failures))
    ).drop("_given")
    run_concurrently(
        parsed.sparkSession,
        partial(accepted.write.parquet, f"{batch_dir}/accepted"),
        partial(rejected.write.parquet, f"{batch_dir}/quarantine"),
    )


def _read_loaded_lines(batch_store: BatchStore) -> DataFrame:
    accepted = batch_store.read("accepted").withColumn("outcome", F.lit("accepted"))
    rejected = batch_store.read("quarantine").withColumn("n_bad_numbers", F.lit(0))
    return accepted.unionByName(rejected, allowMissingColumns=True).select(
        "file_name", "outcome", *COLUMNS, "n_bad_numbers"
    )
