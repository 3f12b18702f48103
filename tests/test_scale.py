"""Scalability tests: column pruning, predicate pushdown, shuffles, skew and broadcast limits."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tabkit.operators import encoding, lookup
from tabkit.plans import images, loans, prices, runs
from tabkit.plans.loans import expected_sql
from tests.helpers import assert_same_rows, run_sql


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark, many_tasks) -> DataFrame:
    """Return a skewed epoch log in which one run accounts for half of the rows."""
    return spark.range(40_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, id % 1000) AS run_id",
        "int(id) AS epoch",
        "sin(id) AS val_loss",
    )


@pytest.mark.parametrize(
    "job",
    [
        images.image_class_counts,
        runs.logit_run_metrics,
    ],
)
def test_unused_pixels_column_is_pruned(spark, tiny_dir, plan_of, job):
    scans = re.findall(r"ReadSchema: .*", plan_of(job(spark, tiny_dir)))
    assert scans and not any("pixels" in scan for scan in scans)


def test_training_date_filters_are_pushed_down(spark, tiny_dir, plan_of):
    (filters,) = re.findall(
        r"PushedFilters: .*", plan_of(prices.price_train_tail(spark, tiny_dir))
    )
    assert "GreaterThanOrEqual(trade_date,2015-01-01)" in filters
    assert "LessThan(trade_date,2022-01-01)" in filters


def test_scaling_windows_and_rmse_share_one_shuffle_by_ticker(spark, tiny_dir, plan_of):
    nodes = re.findall(
        r"^\(\d+\) (\w+)", plan_of(prices.price_naive_rmse(spark, tiny_dir)), re.M
    )
    assert nodes.count("Exchange") == 2


@pytest.mark.parametrize("known", [True, False])
def test_large_lookup_distributes_hot_key_with_wide_or_missing_match(
    skewed, monkeypatch, known
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 400)
    runs_df = skewed.sparkSession.range(0 if known else 1, 1000)
    lookup_df = runs_df.selectExpr(
        "int(id) AS run_id", "1 AS n_rows", "repeat('x', 500) AS note"
    )
    result = lookup.lookup(skewed, lookup_df, ["run_id"], weight="n_rows")
    rows = result.select("run_id", "n_rows", F.spark_partition_id()).collect()
    assert len(rows) == 40_000
    assert all(bool(n_rows) == (known or run_id > 0) for run_id, n_rows, _ in rows)
    per_partition = Counter(
        partition_id for run_id, _, partition_id in rows if run_id == 0
    )
    assert (
        len(per_partition) >= 3
        and max(per_partition.values()) <= 0.6 * per_partition.total()
    )


def test_encoding_handles_dictionaries_too_large_to_broadcast(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(encoding, "INLINE_CATEGORIES", 5)
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 400)
    monkeypatch.setattr(lookup, "HOT_KEYS", 2)
    expected = run_sql(awkward_dir, expected_sql.LOAN_FEATURE_VECTORS)
    assert_same_rows(loans.loan_feature_vectors(spark, awkward_dir), expected)
