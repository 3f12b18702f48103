"""Read and write CSV files as DataFrames of numbered lines (file_name, line_no, line_text).

Source files are first read as text because Spark's CSV reader drops blank lines and repairs
malformed ones, and jobs must account for both. Only lines known to be well-formed are parsed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabkit.operators.lookup import lookup
from tabkit.runtime import checkpoint_df
from tabkit.sources.files import FileSystemClient, decode_file_name

HEADER_LINE_NO = 1

# The low 33 bits of `monotonically_increasing_id` hold the row index within a partition.
_IDS_PER_TASK = 2**33

# Spark's CSV reader drops a NUL that precedes a quote, so landing files escape NUL with ASCII ESC.
_ESCAPE_SEQUENCES = {"\x1b": "\x1be", "\x00": "\x1b0"}


def list_csv_files(spark: SparkSession, directory: str) -> DataFrame:
    """List the `file_name` and `path` of each file in a directory without reading its content."""
    files_df = spark.read.format("binaryFile").load(directory)
    return files_df.select(decode_file_name().alias("file_name"), "path")


def read_csv_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read all lines from the given files or directories, numbered from 1 within each file.

    Large files are split across tasks. IDs are consecutive within each split, so a per-split
    offset converts them to line numbers without sorting the text.
    """
    lines_df = checkpoint_df(
        spark.read.text(paths).select(
            decode_file_name().alias("file_name"),
            F.col("value").alias("line_text"),
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_block_start").alias("_split"),
            F.monotonically_increasing_id().alias("_id"),
        )
    )
    splits_df = lines_df.groupBy("_file", "_split").agg(
        F.count("*").alias("_lines"), F.max("_id").alias("_last_id")
    )
    last_line_no = F.sum("_lines").over(Window.partitionBy("_file").orderBy("_split"))
    offsets_df = splits_df.withColumn("_offset", last_line_no - F.col("_last_id"))
    return lookup(
        lines_df, offsets_df, ["_file", "_split"], weight="_lines"
    ).selectExpr("file_name", "_id + _offset AS line_no", "line_text")


def write_landing_files(
    lines_df: DataFrame, directory: str, columns: Sequence[str]
) -> None:
    """Write well-formed lines as standard CSV files with a header row.

    Each line is prefixed with its source file name and line number. This lets each task write its
    partition to a single file with no shuffle, however skewed the source file sizes are.
    """
    header = ",".join(["file_name", "line_no", *columns])
    is_first_row = F.monotonically_increasing_id() % _IDS_PER_TASK == 0
    line = F.concat_ws(",", F.url_encode("file_name"), "line_no", "line_text")
    for char, escaped in _ESCAPE_SEQUENCES.items():
        line = F.replace(line, F.lit(char), F.lit(escaped))
    text_df = lines_df.select(F.concat_ws("\n", F.when(is_first_row, header), line))
    with FileSystemClient(lines_df.sparkSession).replacing(directory) as path:
        text_df.write.option("maxRecordsPerFile", 0).text(path)


def read_landing_files(
    spark: SparkSession, directory: str, columns: Sequence[str]
) -> DataFrame:
    """Read `write_landing_files` output: file_name, line_no and string `columns`, null if empty."""
    schema = ", ".join(
        ["file_name string", "line_no bigint", *(f"`{c}` string" for c in columns)]
    )
    df = spark.read.csv(
        directory,
        schema,
        header=True,
        enforceSchema=False,
        escape='"',
        lineSep="\n",
        mode="FAILFAST",
    )
    for char, escaped in reversed(_ESCAPE_SEQUENCES.items()):
        unescape_args = F.lit(escaped), F.lit(char)
        df = df.withColumns({name: F.replace(name, *unescape_args) for name in columns})
    return df.withColumn("file_name", F.coalesce(F.url_decode("file_name"), F.lit("")))
