"""Tests for image jobs that have no SQL equivalent, and for the files the image jobs write."""

import math
from dataclasses import replace

import numpy as np
import pytest
from tabkit.plans import images
from tabkit.plans.images import expected_sql
from tests import by_hand, made_up
from tests.helpers import assert_same_rows, run_sql


def test_load_is_idempotent_and_partitioned_by_image_set(spark, awkward_dir, tmp_path):
    train_rows = [
        row for row in made_up.awkward()["garment_images"] if row[1] == "train"
    ]
    train_only_dir = made_up.write_tables(
        tmp_path / "in", awkward_dir, garment_images=train_rows
    )
    for input_dir in (train_only_dir, awkward_dir, awkward_dir):
        result_df = images.image_set_load(spark, input_dir, str(tmp_path))
    assert_same_rows(result_df, run_sql(awkward_dir, expected_sql.IMAGE_SET_LOAD))
    assert sorted(path.name for path in (tmp_path / "loads").iterdir()) == [
        "batch=0",
        "batch=1",
    ]

    (partition_dir,) = tmp_path.glob("loads/*/images/area=ok/set=train")
    stored_df = spark.read.parquet(str(partition_dir)).filter(
        "size(flatten(pixels)) = 784"
    )
    assert stored_df.count() == len(by_hand.load_valid_images(awkward_dir, "train")[1])
    quarantine_df = spark.read.parquet(
        str(tmp_path / "loads/*/images/area=quarantine/*")
    )
    assert quarantine_df.count() == result_df.filter("outcome != 'ok'").count()
