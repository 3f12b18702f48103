"""Incremental outputs written as numbered batches, so an interrupted job can resume.

Each batch is a `batch=<n>` directory. It is committed only once its marker file exists, and the
marker is written last, so a rerun neither loses nor duplicates rows regardless of where the
previous run stopped. Concurrent writers to the same output are not supported.
"""

import json
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabkit.errors import InputError
from tabkit.operators.lookup import lookup
from tabkit.operators.versions import latest_per_key
from tabkit.runtime import run_concurrently
from tabkit.sources.files import FileSystemClient

_MARKER = "_COMMITTED"
_RECENT = "_RECENT"
_LAYOUT = "_LAYOUT"
BATCH_NO = "_batch_no"


class BatchStore:
    """Manages the numbered batch directories under a base path."""

    def __init__(self, spark: SparkSession, path: str, prefix: str = "batch"):
        self.spark = spark
        self._stem = f"{path}/{prefix}="
        self._files = FileSystemClient(spark)

    def folder(self, batch_no: int) -> str:
        return f"{self._stem}{batch_no}"

    def committed(self) -> list[int]:
        markers = self._files.glob(f"{self._stem}*/{_MARKER}")
        return sorted(
            int(re.search(rf"=(-?\d+)/{_MARKER}$", path)[1]) for path in markers
        )

    def is_committed(self, batch_no: int) -> bool:
        return self._files.exists(f"{self.folder(batch_no)}/{_MARKER}")

    def next_number(self) -> int:
        return max(self.committed(), default=-1) + 1

    @contextmanager
    def writing(self, batch_no: int) -> Iterator[str]:
        """Yield a directory to write the batch to, and commit all its contents on success."""
        with self._files.replacing(self.folder(batch_no)) as batch_dir:
            yield batch_dir
        self._files.touch(f"{self.folder(batch_no)}/{_MARKER}")

    def read(
        self,
        table: str,
        batch_nos: Sequence[int] | None = None,
        schema: StructType | None = None,
    ) -> DataFrame:
        """Read `table` from the given batches, defaulting to all committed batches."""
        batch_nos = self.committed() if batch_nos is None else batch_nos
        reader = self.spark.read.option("recursiveFileLookup", True)
        if schema:
            reader = reader.schema(schema)
        return reader.parquet(
            *(f"{self.folder(batch_no)}/{table}" for batch_no in batch_nos)
        )


def load_incrementally(
    store: BatchStore,
    df: DataFrame,
    unit_col: str,
    load_fn: Callable[[DataFrame, str], None],
) -> None:
    """Commit `load_fn(new_df, batch_dir)` as a batch, skipping units that are already loaded.

    `unit_col` identifies a group of rows that is loaded as a whole, such as a file. Each batch
    records its units in its `loaded` table.
    """
    batch_no = store.next_number()
    if batch_no:
        joined_df = lookup(df, store.read("loaded"), [unit_col], weight="n_loaded")
        df = joined_df.filter("n_loaded IS NULL").drop("n_loaded")
        if df.isEmpty():
            return
    unit_counts_df = df.groupBy(unit_col).agg(F.count("*").alias("n_loaded"))
    with store.writing(batch_no) as batch_dir:
        run_concurrently(
            store.spark,
            partial(load_fn, df, batch_dir),
            partial(unit_counts_df.write.parquet, f"{batch_dir}/loaded"),
        )


class KeyedTable:
    """A merge-on-read Parquet table with one current row per key. Upserts write only changed rows.

    A full snapshot is written every `snapshot_every` batches. The `_RECENT` file lists the latest
    snapshot and subsequent batches, so reads do not slow down as history accumulates.
    With `n_buckets`, rows are partitioned by a hash of the first key and can be read by bucket. An
    existing table keeps its original bucket count.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        snapshot_every: int = 32,
        n_buckets: int | None = None,
    ):
        self.keys = list(keys)
        self.batches = BatchStore(spark, path)
        self._path = path
        self._files = FileSystemClient(spark)
        self._snapshots = BatchStore(spark, path, prefix="snapshot")
        self._snapshot_every = snapshot_every
        self._layout = self._note(_LAYOUT) or (n_buckets and {"n_buckets": n_buckets})

    def upsert(self, batch_no: int, df: DataFrame, **side_tables: DataFrame) -> None:
        """Commit `df` and any associated side tables as batch `batch_no`."""
        batch_no_col = F.lit(batch_no).cast("bigint")
        with self._writing(batch_no) as batch_dir:
            self._writer(df.withColumn(BATCH_NO, batch_no_col)).parquet(
                f"{batch_dir}/rows"
            )
            for table, side_df in side_tables.items():
                side_df.withColumn(BATCH_NO, batch_no_col).write.parquet(
                    f"{batch_dir}/{table}"
                )
        self._snapshot_if_due()

    def upsert_backlog(self, df: DataFrame, numbered_by: str) -> None:
        """Stage multiple batches in a single write, then commit them in ascending order."""
        fs = self._files
        staging_dir = f"{self._path}/_drafts/{uuid.uuid4().hex}"
        batch_no_col = F.col(numbered_by).cast("bigint")
        batched_df = df.withColumns({BATCH_NO: batch_no_col, "batch": batch_no_col})
        self._writer(batched_df, "batch").parquet(staging_dir)

        pending = sorted(
            int(path.rpartition("=")[2]) for path in fs.glob(f"{staging_dir}/batch=*")
        )
        if not pending:
            return
        if (committed := self.batches.committed()) and pending[0] <= committed[-1]:
            raise InputError(
                f"{numbered_by} {pending[0]} came after {committed[-1]} was merged"
            )
        for batch_no in pending:
            with self._writing(batch_no) as batch_dir:
                fs.move(f"{staging_dir}/batch={batch_no}", f"{batch_dir}/rows")
        self._snapshot_if_due()

    def current(self, buckets: Sequence[int] | None = None) -> DataFrame:
        """Return the latest row for each key, optionally limited to the given buckets."""
        return self._merged(buckets).drop(BATCH_NO)

    def buckets_of(self, batch_no: int) -> list[int]:
        """Return the buckets that contain rows from the given batch."""
        bucket_dirs = self._files.glob(f"{self.batches.folder(batch_no)}/rows/bucket=*")
        return [int(bucket_dir.rpartition("=")[2]) for bucket_dir in bucket_dirs]

    def attached(self, table: str) -> DataFrame:
        """Return the side table's rows committed in the same batch as their key's current row."""
        df = self.batches.read(table).join(
            self._merged(), [*self.keys, BATCH_NO], "left_semi"
        )
        return df.drop(BATCH_NO)

    def _writer(self, df: DataFrame, *partition_cols: str) -> DataFrameWriter:
        if not self._layout:
            return df.write.partitionBy(*partition_cols)
        if "schema" not in self._layout:
            # Persist the schema: an empty partitioned write leaves no files to infer it from.
            self._layout["schema"] = df.drop(*partition_cols).schema.toDDL()
            self._write_note(_LAYOUT, self._layout)
        bucket = F.pmod(F.xxhash64(self.keys[0]), F.lit(self._layout["n_buckets"]))
        bucketed_df = df.withColumn("bucket", bucket).hint("rebalance", "bucket")
        return bucketed_df.write.partitionBy(*partition_cols, "bucket")

    def _read(
        self, directories: Sequence[str], buckets: Sequence[int] | None
    ) -> DataFrame:
        reader = self.batches.spark.read.option("recursiveFileLookup", True)
        paths = [f"{directory}/rows" for directory in directories]
        if self._layout:
            reader = reader.schema(self._layout["schema"])
        if buckets is not None:
            bucket_glob = f"bucket={{{','.join(map(str, buckets))}}}"
            paths = [
                match
                for path in paths
                for match in self._files.glob(f"{path}/{bucket_glob}")
            ]
        return reader.parquet(*paths)

    def _merged(self, buckets: Sequence[int] | None = None) -> DataFrame:
        base_dir, deltas = self._layers()
        base_df = self._read([base_dir], buckets)
        if not deltas:
            return base_df
        updates_df = self._read(
            [self.batches.folder(batch_no) for batch_no in deltas], buckets
        )
        unchanged_df = base_df.join(updates_df, self.keys, "left_anti")
        if len(deltas) > 1:
            updates_df = latest_per_key(updates_df, self.keys, [BATCH_NO])
        return updates_df.unionByName(unchanged_df)

    def _writing(self, batch_no: int) -> AbstractContextManager[str]:
        """Register the batch in `_RECENT` before writing. Readers ignore it until it commits."""
        if (recent := self._note(_RECENT)) and batch_no > recent[0]:
            self._write_note(_RECENT, sorted({*recent, batch_no}))
        return self.batches.writing(batch_no)

    def _snapshot_if_due(self) -> None:
        _, deltas = self._layers()
        if len(deltas) >= self._snapshot_every:
            current_df = self._merged()
            with self._snapshots.writing(deltas[-1]) as snapshot_dir:
                self._writer(current_df).parquet(f"{snapshot_dir}/rows")
            self._write_note(_RECENT, deltas[-1:])

    def _layers(self) -> tuple[str, list[int]]:
        """Return the base directory (latest snapshot, else first batch) and later batch numbers."""
        if recent := self._note(_RECENT):
            deltas = list(filter(self.batches.is_committed, recent[1:]))
            return self._snapshots.folder(recent[0]), deltas
        if not (batch_nos := self.batches.committed()):
            raise FileNotFoundError(f"nothing is committed under {self._path}")
        return self.batches.folder(batch_nos[0]), batch_nos[1:]

    def _note(self, name: str) -> list | dict | None:
        path = f"{self._path}/{name}"
        return json.loads(self._files.read(path)) if self._files.exists(path) else None

    def _write_note(self, name: str, metadata: list | dict) -> None:
        self._files.write(f"{self._path}/{name}", json.dumps(metadata).encode())
