"""Tests for IDX image import. The files are synthetic, and some are deliberately corrupted."""

import gzip
import struct

import numpy as np

from tabkit.plans import images
from tests import made_up


def encode_idx(values: np.ndarray) -> bytes:
    header = bytes([0, 0, 8, values.ndim]) + struct.pack(
        f">{values.ndim}I", *values.shape
    )
    return header + values.astype(np.uint8).tobytes()


PICTURES = encode_idx(np.ones((2, 28, 28)))
LABELS = encode_idx(np.array([3, 200]))


def make_idx_pair(
    stem: str, image_bytes: bytes | None = PICTURES, labels=LABELS, suffix: str = ""
) -> list:
    return [
        (f"{stem}-images-idx3-ubyte{suffix}", image_bytes),
        (f"{stem}-labels-idx1-ubyte", labels),
    ]


def test_large_files_are_imported_without_truncation(spark, tiny_dir, tmp_path):
    pixels = np.arange(1500 * 784).reshape(-1, 28, 28) % 251
    labels = np.arange(1500) % 10
    for name, content in make_idx_pair("train", encode_idx(pixels), encode_idx(labels)):
        (tmp_path / name).write_bytes(content)
    imported_df = images.image_idx_folder_import(spark, tiny_dir, idx_dir=str(tmp_path))
    actual = imported_df.toArrow().sort_by("item_no").to_pydict()
    assert actual["pixels"] == pixels.tolist() and actual["class_no"] == labels.tolist()


def test_invalid_file_pairs_are_quarantined_and_retried(spark, tiny_dir, tmp_path):
    gzipped = gzip.compress(PICTURES)
    valid_files = (
        make_idx_pair("train é+%/..:x", gzipped, suffix=".gz")
        + make_idx_pair("t10k_1")
        + make_idx_pair("other")
    )
    valid_files += make_idx_pair(
        "train_none", encode_idx(np.ones((0, 28, 28))), encode_idx(np.ones(0))
    )
    invalid_by_reason = {
        "images_bad_length": [
            *make_idx_pair("train_short", PICTURES[:-1]),
            *make_idx_pair("train_long", PICTURES + b"x"),
        ],
        "images_bad_header": [
            *make_idx_pair("train_shape", encode_idx(np.ones((2, 14, 56)))),
            *make_idx_pair("train_null", None),
            ("train_null-images-idx3-ubyte.gz", gzipped),
        ],
        "images_bad_compression": [
            *make_idx_pair(
                "train_crc", gzipped[:-8] + bytes(4) + gzipped[-4:], suffix=".gz"
            ),
            *make_idx_pair("train_cut", gzipped[:-9], suffix=".gz"),
        ],
        "counts_differ": make_idx_pair("train_counts", labels=encode_idx(np.ones(3))),
        "labels_missing": make_idx_pair("train_late")[:1],
    }
    files = sum(invalid_by_reason.values(), valid_files)
    output_dir = tmp_path / "out"
    set_by_stem = {"train é+%/..:x": "train", "t10k_1": "test"}
    for attempt in range(3):
        input_dir = made_up.write_tables(
            tmp_path / str(attempt), tiny_dir, garment_idx_files=files
        )
        actual = images.image_idx_folder_import(
            spark, input_dir, str(output_dir)
        ).collect()
        assert sorted((*row[:4], row.class_name is None) for row in actual) == sorted(
            (stem, item_no, image_set, class_no, class_no > 9)
            for stem, image_set in set_by_stem.items()
            for item_no, class_no in enumerate([3, 200])
        )
        if not attempt:
            files, set_by_stem = files + make_idx_pair("train_late")[
                1:
            ], set_by_stem | {"train_late": "train"}

    quarantine = spark.read.parquet(
        str(output_dir / "loads/batch=0/quarantine")
    ).collect()
    assert {name: row.reason for row in quarantine for name in row.file_names} == {
        name: reason
        for reason, invalid_files in invalid_by_reason.items()
        for name, _ in invalid_files
    }
    assert {path.name for path in output_dir.glob("loads/*/images/set=*")} == {
        "set=train",
        "set=test",
    }
