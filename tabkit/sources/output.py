"""Write a job's tables, models and reports to its output directory."""

import json
import logging
import uuid
from collections.abc import Iterable, Sequence
from itertools import batched

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession

from tabkit.errors import InputError
from tabkit.runtime import collect_at_most, get_checkpoint_dir
from tabkit.sources.files import FileSystemClient, escape_glob

MAX_REPORT_ROWS = 1000
_LINES_PER_WRITE = 10_000

_log = logging.getLogger(__name__)


class Output:
    """A job's output directory. Writing to an existing name replaces the previous output."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.folder = str(output_dir).rstrip("/")
        self.files = FileSystemClient(spark)
        if escape_glob(self.folder) != self.folder:
            raise InputError(
                f"an output folder must not look like a pattern: {self.folder}"
            )

    @classmethod
    def of_job(
        cls, spark: SparkSession, job_name: str, output_dir: str | None
    ) -> "Output":
        """Use `output_dir`, defaulting to a new directory under the shared checkpoint directory."""
        return cls(
            spark,
            output_dir or f"{get_checkpoint_dir(spark)}/{job_name}-{uuid.uuid4().hex}",
        )

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def write_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table and read it back, so downstream steps do not recompute it."""
        with self.files.replacing(self.path(name)) as path:
            df.write.partitionBy(*partition_by).parquet(path)
        return (
            self.spark.read.schema(df.schema)
            .parquet(self.path(name))
            .select(*df.columns)
        )

    def write_model(self, name: str, model: MLWritable) -> str:
        """Save a Spark ML model and return its path."""
        with self.files.replacing(self.path(name)) as path:
            model.save(path)
        return self.path(name)

    def write_text(self, name: str, lines: Iterable[str]) -> None:
        """Write the lines to a single UTF-8 text file."""
        chunks = ("\n".join(chunk) + "\n" for chunk in batched(lines, _LINES_PER_WRITE))
        self.files.write(self.path(name), map(str.encode, chunks))

    def report(self, name: str, summary: DataFrame | list[dict]) -> list[dict]:
        """Log a small summary, save it as `reports/<name>.json` and return its rows."""
        if isinstance(summary, DataFrame):
            summary = [
                row.asDict(True) for row in collect_at_most(summary, MAX_REPORT_ROWS)
            ]
        lines = [json.dumps(row, ensure_ascii=False, default=str) for row in summary]
        _log.info("%s:\n  %s", name, "\n  ".join(lines) or "no rows")
        self.write_text(f"reports/{name}.json", lines)
        return summary
