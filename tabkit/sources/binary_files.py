"""Read and write directories of binary files as (file_name, content) DataFrames."""

import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabkit.runtime import create_small_df
from tabkit.sources.files import FileSystemClient, decode_file_name


def read_binary_files(spark: SparkSession, directory: str) -> DataFrame:
    """Read all files in a directory. Spark skips empty ones, so they are added from its listing."""
    scan_df = spark.read.format("binaryFile").load(directory)
    names = ([unquote(path.rpartition("/")[2])] for path in scan_df.inputFiles())
    non_empty_df = scan_df.select(decode_file_name().alias("file_name"), "content")
    empty_df = create_small_df(spark, names, "file_name string").join(
        non_empty_df, "file_name", "left_anti"
    )
    return non_empty_df.union(empty_df.withColumn("content", F.lit(b"")))


def write_binary_files(files_df: DataFrame, directory: str) -> DataFrame:
    """Write each row as a file in `directory`, then read the files back and return them.

    Null content produces an empty file, and names are percent-encoded on disk. Spark has no binary
    file writer, so tasks write through Arrow's file systems. Each file is written atomically, and
    tasks are safe to retry.
    """

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, path = FileSystem.from_uri(target_uri.replace("s3a://", "s3://", 1))
        for batch in batches:
            for name, content in zip(batch["file_name"].to_pylist(), batch["content"]):
                temp_path = f"{path}/.draft-{uuid.uuid4().hex}"
                with arrow_fs.open_output_stream(temp_path, compression=None) as stream:
                    stream.write(content.as_buffer() or b"")
                arrow_fs.move(temp_path, f"{path}/{quote(name, safe='')}")
            yield batch.select(["file_name"])

    spark = files_df.sparkSession
    fs = FileSystemClient(files_df.sparkSession)
    with fs.replacing(directory) as write_dir:
        target_uri = fs.make_folder(write_dir)
        files_df.mapInArrow(write_partition, "file_name string").count()
    return read_binary_files(spark, directory).withColumn(
        "file_name", F.url_decode("file_name")
    )
