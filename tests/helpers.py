"""Test helpers for comparing results and reading job output."""

import json
import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tabkit.sources.tables import TABLE_SCHEMAS


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match within floating-point tolerance, ignoring row order."""
    tables = [
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    ]
    assert tables[0].column_names == tables[1].column_names
    assert tables[0].num_rows == tables[1].num_rows
    actual_rows, expected_rows = (
        sorted(table.to_pylist(), key=_sort_key) for table in tables
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            list(row.values()), list(expected_row.values())
        ), f"\n{row}\n{expected_row}"


def collect_tuples(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def read_report(output_dir, name: str) -> list[dict]:
    text = (Path(output_dir) / "reports" / f"{name}.json").read_text(encoding="utf-8")
    return [json.loads(line) for line in text.splitlines()]


@contextmanager
def settings(spark, values: dict[str, str]):
    """Temporarily override Spark session config values."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _sort_key(row: dict) -> tuple[str, str]:
    """Sort on exact values first so that floating-point error cannot reorder keyed rows."""
    values = list(row.values())
    return repr(
        [v for v in values if not isinstance(v, (float, list))]
    ), _format_for_sort(values)


def _format_for_sort(value) -> str:
    if isinstance(value, list):
        return ",".join(map(_format_for_sort, value))
    return f"{value + 0.0:.5e}" if isinstance(value, float) else repr(value)


def _is_close(a, b) -> bool:
    if type(a) is not type(b):
        return False
    if isinstance(a, list):
        return len(a) == len(b) and all(map(_is_close, a, b))
    if isinstance(a, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
