"""Read labelled images in the IDX format used by common benchmark datasets.

A stem identifies a pair of files, `<stem>-images-idx3-ubyte` and `<stem>-labels-idx1-ubyte`. It
starts with `train`, or `t10k` for the test set. Either file may be gzipped with a `.gz` suffix; the
uncompressed file takes precedence if both exist. The files are not splittable, so a single task
validates and unpacks each pair as a stream. Its images are then repartitioned in blocks.
"""

import gzip
import io
import math
import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tabkit.functions.pixels import IMAGE_SIZE
from tabkit.runtime import checkpoint_df, repartition_by_keys

IDX_NAME_PATTERN = r"(?s)\A((?:train|t10k).*)-(images-idx3|labels-idx1)-ubyte(\.gz)?\z"

# A header holds a magic number, the item count and the item dimensions, all big-endian.
_HEADERS = {"images": (2051, IMAGE_SIZE, IMAGE_SIZE), "labels": (2049,)}
_IMAGES_PER_BLOCK = 512
_READ_BYTES = 1 << 20
# Each stem has one status row (file names and any rejection reason) and one row per image block.
_UNPACKED_SCHEMA = pa.schema(
    {
        "stem": pa.string(),
        "file_names": pa.list_(pa.string()),
        "reason": pa.string(),
        "first_item": pa.int64(),
        "labels": pa.binary(),
        "pixels": pa.binary(),
    }
)
_IMAGES_SCHEMA = (
    "stem string, item_no bigint, class_no bigint, pixels array<array<smallint>>"
)


class _InvalidPairError(Exception):
    """Raised when a file pair cannot be imported. The message is the rejection reason."""


def read_idx_pairs(
    files_df: DataFrame, skipped: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Parse IDX files (file_name, content) into a DataFrame of stems and one of their images.

    Stem rows have file_names and a rejection reason, which is null for valid pairs. Image rows have
    stem, item_no (zero-based), class_no, pixels and image_set. Stems in `skipped` and files that do
    not match the IDX naming pattern are ignored.
    """
    stem, kind, suffix = (
        F.regexp_extract("file_name", IDX_NAME_PATTERN, group) for group in (1, 2, 3)
    )
    idx_df = files_df.where(F.col("file_name").rlike(IDX_NAME_PATTERN)).withColumn(
        "stem", stem
    )
    if skipped is not None:
        idx_df = idx_df.join(skipped, "stem", "left_anti")
    file_struct = F.struct((suffix != "").alias("gzipped"), "content")
    pairs_df = (
        repartition_by_keys(idx_df, "stem")
        .groupBy("stem")
        .agg(
            F.sort_array(F.collect_set("file_name")).alias("file_names"),
            *(
                F.min(F.when(kind.startswith(name), file_struct)).alias(name)
                for name in _HEADERS
            ),
        )
    )
    unpacked_df = checkpoint_df(
        pairs_df.mapInArrow(_unpack_batches, from_arrow_schema(_UNPACKED_SCHEMA))
    )
    blocks_df = repartition_by_keys(
        unpacked_df.where("first_item IS NOT NULL"), "stem", "first_item"
    )
    image_set = F.when(F.col("stem").startswith("train"), "train").otherwise("test")
    return (
        unpacked_df.where("first_item IS NULL").select("stem", "file_names", "reason"),
        blocks_df.mapInArrow(_decode_images, _IMAGES_SCHEMA).withColumn(
            "image_set", image_set
        ),
    )


def _unpack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for pair in (pair for batch in batches for pair in batch.to_pylist()):
        for row in _unpack_pair(pair):
            yield pa.RecordBatch.from_pylist(
                [{"stem": pair["stem"], **row}], _UNPACKED_SCHEMA
            )


def _unpack_pair(pair: dict) -> Iterator[dict]:
    try:
        (n_images, images), (n_labels, labels) = (
            _validate_and_open(kind, pair[kind]) for kind in _HEADERS
        )
        if n_images != n_labels:
            raise _InvalidPairError("counts_differ")
    except _InvalidPairError as error:
        yield {"file_names": pair["file_names"], "reason": str(error)}
        return
    yield {"file_names": pair["file_names"]}
    for first_item in range(0, n_images, _IMAGES_PER_BLOCK):
        pixels = images.read(_IMAGES_PER_BLOCK * IMAGE_SIZE * IMAGE_SIZE)
        yield {
            "first_item": first_item,
            "labels": labels.read(_IMAGES_PER_BLOCK),
            "pixels": pixels,
        }


def _validate_and_open(kind: str, file: dict | None) -> tuple[int, BinaryIO]:
    """Validate the whole file and return its item count and a stream positioned past the header."""
    if file is None:
        raise _InvalidPairError(f"{kind}_missing")
    stream = io.BytesIO(file["content"])
    if file["gzipped"]:
        stream = gzip.open(stream)
    header_struct = struct.Struct(f">{len(_HEADERS[kind]) + 1}I")
    try:
        header = stream.read(header_struct.size)
        n_bytes = sum(map(len, iter(lambda: stream.read(_READ_BYTES), b"")))
    except (OSError, EOFError, zlib.error) as error:
        raise _InvalidPairError(f"{kind}_bad_compression") from error
    if len(header) < header_struct.size:
        raise _InvalidPairError(f"{kind}_bad_header")
    magic, n_items, *dims = header_struct.unpack(header)
    if (magic, *dims) != _HEADERS[kind]:
        raise _InvalidPairError(f"{kind}_bad_header")
    if n_bytes != n_items * math.prod(dims):
        raise _InvalidPairError(f"{kind}_bad_length")
    stream.seek(header_struct.size)
    return n_items, stream


def _decode_images(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in (block for batch in batches for block in batch.to_pylist()):
        labels = np.frombuffer(block["labels"], np.uint8).astype(np.int64)
        pixels = pa.array(np.frombuffer(block["pixels"], np.uint8), pa.int16())
        for _ in ("rows", "images"):
            pixels = pa.FixedSizeListArray.from_arrays(pixels, IMAGE_SIZE).cast(
                pa.list_(pixels.type)
            )
        yield pa.record_batch(
            {
                "stem": pa.repeat(block["stem"], len(labels)),
                "item_no": block["first_item"] + np.arange(len(labels)),
                "class_no": labels,
                "pixels": pixels,
            }
        )
