"""Small synthetic test corpora and helpers for loading them."""

import random
import zlib
from collections import Counter
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tabkit.runtime import create_small_df

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "kept",
    "score",
    "salt",
    "key",
    "rate",
    "document",
    "fingerprint",
    "ids",
    "n_rows",
)


def generate_text(
    seed: int, n_words: int, syllables: str = "ka lo mi nu pe ra so ti"
) -> str:
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty, blank and very long texts, ties, duplicates and null IDs."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r"),
        (4, "one two"),
        (5, "one\ttwo"),
        (6, "o n e t w o"),
        (7, "ONE TWO"),
        (8, "one two İ Été \U0001f600 \x00 ￿ ▁x"),
        (9, generate_text(1, 60_000)),
        (10, "a repeated row of text"),
        (10, "a repeated row of text"),
        (None, "a row without an id"),
        (None, "another row without an id"),
        (-(2**63), "the smallest id"),
        (2**63 - 1, "the largest id"),
    ]


def documents(spark, rows: Iterable[tuple], schema: str = "doc_id long, text string"):
    """Create a multi-partition DataFrame from `rows`, with `CONFLICTING_COLUMNS` appended."""
    df = create_small_df(spark, rows, schema).repartition(3)
    return df.selectExpr("*", *(f"'other' AS {name}" for name in CONFLICTING_COLUMNS))


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def query_table(data_dir: str, name: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
        return connection.sql(sql).to_arrow_table()


def collect_multiset(df) -> Counter:
    """Collect a DataFrame into a multiset of tuples for order-independent comparison."""
    return Counter(map(tuple, df.collect()))


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}
