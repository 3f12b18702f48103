"""Spark runtime helpers for checkpointing, parallelism and bounded collects to the driver."""

import tempfile
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, GroupedData, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabkit.errors import InputError, SizeLimitExceededError


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a one-machine session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise InputError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tabkit-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def checkpoint_df(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently to avoid idle cores, and return their results in order."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def get_parallelism(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` across all cores.

    The partition count is explicit because adaptive query execution sizes tasks by bytes, and would
    coalesce a few megabytes that take minutes to score or train on into a single task.
    """
    return df.repartition(get_parallelism(df.sparkSession), *keys)


def group_largest_first(df: DataFrame, key: str, tasks_per_core: int) -> GroupedData:
    """Group by `key`, range-partitioned into tasks of similar row counts, largest groups first.

    Tasks start in this order, which avoids stragglers at the end of the stage.
    """
    sized_df = df.withColumn("group_rows", F.count("*").over(Window.partitionBy(key)))
    n_tasks = tasks_per_core * get_parallelism(df.sparkSession)
    return sized_df.repartitionByRange(n_tasks, F.desc("group_rows"), key).groupBy(
        "group_rows", key
    )


def collect_at_most(df: DataFrame, limit: int) -> list[Row]:
    """Collect a small DataFrame, raising instead of truncating if it exceeds `limit` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise SizeLimitExceededError(
            f"expected at most {limit} rows of ({', '.join(df.columns)})"
        )
    return rows


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame through Arrow, so that reading it needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
