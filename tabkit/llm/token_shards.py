"""Token datasets: a corpus as one token id stream, ordered by doc_id and compressed with Re-Pair.

A token dataset is a folder containing two Parquet tables.

`shards` has one row per group of consecutive whole documents: `part` (the Spark partition that
wrote it), `offset` within that partition, `n_tokens`, `doc_ids`, `doc_tokens`, and the grammar:
`n_terminals`, the rules `left` and `right`, their expansion `lengths`, and the compressed
`sequence`. The last four are uint32 arrays stored as byte planes, least significant plane first.

`parts` has each partition's `start` offset in the stream. It is written last.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabkit.llm.corpus import select_id_and_text
from tabkit.llm.pair_grammar import Grammar, compress
from tabkit.llm.tasks import bounded_batches, cache_per_worker
from tabkit.llm.vocabularies import TOKEN_TYPE, TextEncoder, read_vocabulary
from tabkit.runtime import collect_at_most, create_small_df
from tabkit.sources.output import Output

MAX_PARTS = 2_000_000

_MAX_BATCH_TEXT_BYTES = 2 << 20
_GRAMMAR_ARRAYS = ("left", "right", "lengths", "sequence")
_SHARD_SCHEMA = (
    "offset long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, n_terminals long, "
    + ", ".join(f"{name} binary" for name in _GRAMMAR_ARRAYS)
)
_PART_SCHEMA = "part int, start long"
# Each shard is a row of about 1 MB. Small row groups let readers skip shards they don't need.
_WRITER_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 8 << 20,
    "parquet.enable.dictionary": False,
    "parquet.page.size.row.check.min": 1,
}


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    *,
    end_id: int,
    shard_tokens: int = 1 << 19,
) -> None:
    """Tokenize each (doc_id, text) row, append `end_id`, and write a token dataset to `folder`.

    A shard is flushed at the first document boundary at or after `shard_tokens` tokens.
    `tokenizer_path` points to a file in the `tokenizers` library's format.

    Null or empty texts encode to just `end_id`. Texts are never truncated and duplicate rows are
    preserved. Null ids sort first, and ties on id are broken by text. Empty input produces a
    dataset with no documents.
    """
    spark = docs.sparkSession
    output = Output(docs.sparkSession, folder)
    encoder = cache_per_worker(
        spark, TextEncoder, read_vocabulary(spark, tokenizer_path)
    )
    shards_df = (
        select_id_and_text(docs)
        .withColumn("text", F.col("text").cast("binary"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(
            partial(_encode_shards, encoder=encoder, end_id=end_id, size=shard_tokens),
            _SHARD_SCHEMA,
        )
        .withColumn("part", F.spark_partition_id())
    )
    with output.files.replacing(output.path("shards")) as path:
        shards_df.write.options(**_WRITER_OPTIONS).parquet(path)
    part_sizes = (
        _read_shards(spark, output.folder).groupBy("part").agg(F.sum("n_tokens"))
    )
    part_sizes = dict(sorted(collect_at_most(part_sizes, MAX_PARTS)))
    part_offsets = zip(part_sizes, accumulate(part_sizes.values(), initial=0))
    output.write_table(
        "parts", create_small_df(spark, part_offsets, _PART_SCHEMA).coalesce(1)
    )


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read all documents in a token dataset as doc_id, start (stream offset), n_tokens and ids.

    `ids` is a binary column of little-endian uint32 token ids, including the end token.
    """
    return _read_shards_with_offsets(spark, folder).mapInArrow(
        _decode_documents, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_range(spark: SparkSession, folder: str, start: int, stop: int) -> DataFrame:
    """Read the token range [start, stop) as one (start, ids) row per overlapping shard.

    The stored expansion lengths allow random access within a shard.
    """

    def decode_range(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, grammar in _iter_grammars(batches):
            ids = grammar.expand(start - shard["start"], stop - shard["start"])
            yield pa.record_batch(
                {
                    "start": [max(start, shard["start"])],
                    "ids": [ids.astype(TOKEN_TYPE).tobytes()],
                }
            )

    first_part, last_part = (
        _read_parts(spark, folder)
        .agg(
            F.zeroifnull(F.max(F.when(F.col("start") <= start, F.col("part")))),
            F.zeroifnull(F.max(F.when(F.col("start") < stop, F.col("part")))),
        )
        .first()
    )
    overlaps = F.greatest("start", F.lit(start)) < F.least(
        F.expr("start + n_tokens"), F.lit(stop)
    )
    shards_df = _read_shards_with_offsets(spark, folder).filter(
        F.col("part").between(first_part, last_part) & overlaps
    )
    return shards_df.mapInArrow(decode_range, "start long, ids binary")


def _encode_shards(
    batches: Iterable[pa.RecordBatch],
    encoder: Callable[[], TextEncoder],
    end_id: int,
    size: int,
) -> Iterator[pa.RecordBatch]:
    end_token = np.array([end_id], TOKEN_TYPE).tobytes()
    offset = 0
    n_tokens = 0
    doc_ids = []
    documents = []
    for batch in bounded_batches(batches, "text", _MAX_BATCH_TEXT_BYTES):
        encoded = encoder().encode(batch["text"].to_pylist())
        for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded):
            doc_ids.append(doc_id)
            documents.append(np.frombuffer(ids + end_token, TOKEN_TYPE))
            n_tokens += len(documents[-1])
            if n_tokens >= size:
                yield _build_shard(offset, doc_ids, documents)
                offset = offset + n_tokens
                n_tokens = 0
                doc_ids = []
                documents = []
    if doc_ids:
        yield _build_shard(offset, doc_ids, documents)


def _build_shard(
    offset: int, doc_ids: list[int | None], documents: list[np.ndarray]
) -> pa.RecordBatch:
    grammar = compress(np.concatenate(documents))
    doc_tokens = list(map(len, documents))
    return pa.record_batch(
        {
            "offset": [offset],
            "n_tokens": [sum(doc_tokens)],
            "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
            "doc_tokens": [doc_tokens],
            "n_terminals": [grammar.n_terminals],
        }
        | {name: [_to_byte_planes(getattr(grammar, name))] for name in _GRAMMAR_ARRAYS}
    )


def _to_byte_planes(values: np.ndarray) -> bytes:
    return values.astype(TOKEN_TYPE).view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_byte_planes(planes: bytes) -> np.ndarray:
    return (
        np.column_stack(np.split(np.frombuffer(planes, np.uint8), 4))
        .ravel()
        .view(TOKEN_TYPE)
    )


def _read_shards(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(f"{_SHARD_SCHEMA}, part int").parquet(f"{folder}/shards")


def _read_parts(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_PART_SCHEMA).parquet(f"{folder}/parts")


def _read_shards_with_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Read shards with their global `start` offset. MAX_PARTS bounds the broadcast size."""
    shards_df = _read_shards(spark, folder).join(
        F.broadcast(_read_parts(spark, folder)), "part"
    )
    return shards_df.withColumn("start", F.col("start") + F.col("offset"))


def _iter_grammars(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[dict, Grammar]]:
    for batch in batches:
        for row_idx in range(len(batch)):
            (shard,) = batch.slice(row_idx, 1).to_pylist()
            arrays = (_from_byte_planes(shard[name]) for name in _GRAMMAR_ARRAYS)
            yield shard, Grammar(shard["n_terminals"], *arrays)


def _decode_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard, grammar in _iter_grammars(batches):
        ids = grammar.expand(0, shard["n_tokens"]).astype(TOKEN_TYPE, copy=False)
        doc_offsets = np.cumsum([0, *shard["doc_tokens"][:-1]])
        yield pa.record_batch(
            {
                "doc_id": pa.array(shard["doc_ids"], pa.int64()),
                "start": shard["start"] + doc_offsets,
                "n_tokens": shard["doc_tokens"],
                "ids": [
                    document.tobytes() for document in np.split(ids, doc_offsets[1:])
                ],
            }
        )
