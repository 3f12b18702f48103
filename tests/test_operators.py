"""Tests comparing the generic operators with brute-force and Spark ML results on inline data."""

import math
import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.errors import PySparkException
from pyspark.ml.feature import Bucketizer, StringIndexer, UnivariateFeatureSelector
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import ChiSquareTest
from pyspark.sql import functions as F

from tabkit.operators import cleaning, lookup, quantiles, ranking, sampling, windows
from tabkit.operators.encoding import CategoryIndex, build_category_dictionary
from tabkit.operators.imputation import collect_fills, compute_fill_values
from tabkit.operators.patterns import count_patterns
from tabkit.operators.profiling import value_distribution
from tabkit.operators.scaling import MinMaxScaler
from tabkit.operators.selection import chi_square_ranking, build_contingency_tables
from tabkit.runtime import checkpoint_df, create_small_df
from tests.helpers import collect_tuples, assert_same_rows
from tests.made_up import INF

pytestmark = pytest.mark.usefixtures("many_tasks")


def test_running_totals_carry_across_blocks(spark):
    rows = [("hot" if n % 3 else f"g{n % 7}", n, n % 5) for n in range(600)]
    df = create_small_df(spark, rows, "g string, at int, w int")
    result = ranking.running_totals(
        df, ["g"], ["at"], {"sum": F.col("w")}, {"n": F.lit(1)}
    )
    expected = []
    for group in {row[0] for row in rows}:
        group_rows = [row for row in rows if row[0] == group]
        sums = accumulate(row[2] for row in group_rows)
        expected += [
            (*row, total, len(group_rows)) for row, total in zip(group_rows, sums)
        ]
    assert sorted(collect_tuples(result)) == sorted(expected)


def test_global_row_number_follows_sort_order(spark):
    numbered_df = ranking.add_global_row_number(
        spark.range(1000), [F.desc("id")], "place"
    )
    assert sorted(collect_tuples(numbered_df)) == [(n, 1000 - n) for n in range(1000)]


def test_large_lookup_distributes_hot_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 600)
    monkeypatch.setattr(lookup, "HOT_KEYS", 3)
    key_expr = (
        "CASE WHEN id % 4 < 2 THEN 'hot' WHEN id % 4 = 3 THEN string(id) END AS k"
    )
    df = spark.range(8000, numPartitions=64).selectExpr("id", key_expr)
    lookup_df = checkpoint_df(df.filter("id != 3").groupBy("k").count())

    result = lookup.lookup(df, lookup_df, ["k"], weight="count")
    result = result.withColumn("task", F.spark_partition_id()).collect()
    assert sorted((row.id, row["count"]) for row in result) == [
        (n, None if n == 3 else (4000, 4000, 2000, 1)[n % 4]) for n in range(8000)
    ]
    assert max(Counter(row.task for row in result).values()) < 2000


def test_fill_values_use_smallest_mode_and_lower_median(spark):
    rows = [("b", 1.0, 4.0, None), ("a", 0.0, 1.0, None), (None, None, 2.0, None)]
    rows.append(("Z", 9.0, 3.0, None))
    df = create_small_df(spark, rows, "t string, m double, v double, x double")
    distribution = value_distribution(df, ["t", "m"], ["v", "x"])
    fill_values = collect_fills(
        compute_fill_values(distribution, ["t", "m"], ["v", "x"])
    )
    assert fill_values == {"t": "Z", "m": 0.0, "v": 2.0, "x": None}


@pytest.mark.parametrize("n", [1, 2, 3, 4, 5, 7, 1001, 200_000])
def test_approximate_quantiles_are_within_rank_error(spark, n):
    ranks_df = spark.range(n, numPartitions=37).selectExpr(
        f"double(id * 7919 % {n} + 1) AS v"
    )
    for row in quantiles.approximate_quantiles(ranks_df, ["v"], (25, 50, 75)).collect():
        q = row.percent / 100
        assert row.n_values == n
        assert math.floor((q - 0.001) * n) <= row.estimate <= math.ceil((q + 0.001) * n)


def test_bins_match_spark_ml_bucketizer(spark):
    df = create_small_df(
        spark, [[0.0], [99.9], [100.0], [350.0], [INF], [None]], "v double"
    )
    bucketizer = Bucketizer(
        splits=[0, 100, 200, 350, INF], inputCol="v", outputCol="v_bin"
    )
    expected = bucketizer.transform(df).selectExpr("v", "int(v_bin) AS v_bin")
    assert_same_rows(
        cleaning.add_bins(df, {"v": (0, 100, 200, 350)}, "error"), expected
    )


def test_binning_keeps_skips_or_rejects_out_of_range_values(spark):
    df = create_small_df(spark, [[5.0], [-1.0], [None]], "v double")
    edges = {"v": (0, 10)}
    assert collect_tuples(cleaning.add_bins(df, edges)) == [
        (5, 0),
        (-1, None),
        (None, None),
    ]
    assert collect_tuples(cleaning.add_bins(df, edges, "skip")) == [
        (5, 0),
        (None, None),
    ]
    with pytest.raises(PySparkException, match="v fits no bin: -1"):
        cleaning.add_bins(df, edges, "error").collect()


@pytest.mark.parametrize(
    ("n_categories", "broadcast_bytes"), [(5, 10**6), (90, 10**6), (90, 0)]
)
def test_category_index_matches_string_indexer(
    spark, monkeypatch, n_categories, broadcast_bytes
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(3)
    train_rows = [[f"c{rng.randrange(n_categories)}"] for _ in range(300)] + [[None]]
    train_df = create_small_df(spark, train_rows, "c string")
    test_df = create_small_df(spark, [*train_rows, ["unseen"]], "c string")
    index = CategoryIndex(
        checkpoint_df(
            build_category_dictionary(value_distribution(train_df, ["c"]), ["c"])
        )
    )

    encoded_df = index.encode(test_df, {"c": "i"})
    indexer = StringIndexer(inputCol="c", outputCol="i", handleInvalid="keep").fit(
        train_df
    )
    assert_same_rows(
        encoded_df, indexer.transform(test_df).selectExpr("c", "int(i) AS i")
    )
    for category, _, decoded in index.decode(encoded_df, "c", "i", "decoded").collect():
        assert decoded == (None if category == "unseen" else category)


def test_chi_square_and_feature_selection_match_spark_ml(spark):
    rng = random.Random(5)
    signal_strengths = (0, 0.15, 0.1, 0)
    rows = [
        (
            label,
            [label if rng.random() < p else rng.randrange(5) for p in signal_strengths],
        )
        for label in rng.choices(range(3), k=300)
    ] + [(0, [9, 9, 9, 9])]
    df = create_small_df(spark, rows, "label double, values array<double>")
    wide_df = df.select(
        "label", *(F.col("values")[i].alias(n) for i, n in enumerate("abcd"))
    )
    patterns = count_patterns(wide_df, wide_df.columns)
    ranked = chi_square_ranking(
        build_contingency_tables(patterns, "abcd", "label", (0, 1, 2, 3)), "abcd"
    )
    result = sorted(ranked)

    vectors_df = df.withColumn("features", array_to_vector("values"))
    expected = ChiSquareTest.test(vectors_df, "features", "label").first()
    assert [row.dof for row in result] == expected.degreesOfFreedom
    assert [row.statistic for row in result] == pytest.approx(list(expected.statistics))
    assert [row.p_value for row in result] == pytest.approx(list(expected.pValues))
    selector = (
        UnivariateFeatureSelector()
        .setFeatureType("categorical")
        .setLabelType("categorical")
    )
    selected_features = (
        selector.setSelectionThreshold(2).fit(vectors_df).selectedFeatures
    )
    assert sorted(test.feature_no for test in ranked[:2]) == sorted(selected_features)


def test_random_split_depends_only_on_key_and_seed(spark):
    subset = dict(
        collect_tuples(sampling.random_split(spark.range(2000, numPartitions=1), "id"))
    )
    full = dict(
        collect_tuples(sampling.random_split(spark.range(10_000).repartition(5), "id"))
    )
    assert subset.items() <= full.items()
    assert Counter(full.values())["test"] == pytest.approx(2000, abs=200)
    assert subset != dict(
        collect_tuples(sampling.random_split(spark.range(2000), "id", seed=1))
    )


@pytest.mark.parametrize("n_rows", [0, 1, 30, 3000, 300_000])
@pytest.mark.parametrize("seed", [1, 2])
def test_balanced_split_preserves_ratio_with_hot_key(spark, n_rows, seed):
    df = spark.range(n_rows).selectExpr("if(id % 3 = 0, -1, id div 2) AS k")
    splits = sampling.balanced_split(df, "k", seed=seed).groupBy("split_name")
    counts = {
        row[0]: row[1:]
        for row in splits.agg(F.count("*"), F.count_distinct("k")).collect()
    }
    assert abs(counts.get("test", [0])[0] - 0.2 * n_rows) <= math.sqrt(n_rows)
    assert sum(n_keys for _, n_keys in counts.values()) == df.distinct().count()


@pytest.mark.parametrize(
    "key", ["id div 100", "CASE WHEN id < 750 THEN 0 WHEN id < 1750 THEN 1 ELSE 2 END"]
)
@pytest.mark.parametrize("seed", [1, 2, 3])
def test_balanced_split_holds_out_frequent_keys_regardless_of_row_order(
    spark, key, seed
):
    def count_test_rows(input_df) -> dict:
        split_df = sampling.balanced_split(input_df, "k", seed=seed)
        return dict(
            split_df.filter("split_name = 'test'").groupBy("k").count().collect()
        )

    df = spark.range(5000).selectExpr(f"{key} AS k")
    counts_by_key = count_test_rows(df)
    assert sum(counts_by_key.values()) == 1000 and counts_by_key == count_test_rows(
        df.repartition(3)
    )


def test_balanced_split_subdivides_coarse_slices(spark, monkeypatch):
    monkeypatch.setattr(sampling, "_SLICE_BITS", 2)
    split_df = sampling.balanced_split(spark.range(100_000), "id")
    assert abs(split_df.filter("split_name = 'test'").count() - 20_000) <= math.sqrt(
        100_000
    )


@pytest.mark.parametrize("n_train", [0, 1, 50_000, 60_000])
def test_exact_split_assigns_first_shuffled_rows_to_train(spark, n_train):
    split_df = sampling.exact_split(
        spark.range(60_000).repartition(3), "id", lambda n: n_train
    )
    joined_df = split_df.join(sampling.shuffle(spark.range(60_000), "id"), "id")
    assert split_df.filter("split_name = 'train'").count() == n_train
    assert (
        joined_df.filter(f"(split_name = 'train') = (shuffle_no <= {n_train})").count()
        == 60_000
    )


def test_every_epoch_reshuffles_all_rows(spark):
    batches_df = sampling.shuffled_batches(
        spark.range(150), "id", batch_size=64, epochs=3
    )
    repartitioned_df = sampling.shuffled_batches(
        spark.range(150).repartition(4), "id", 64, 3
    )
    assert_same_rows(batches_df, repartitioned_df)
    rows = batches_df.orderBy("epoch", "batch_no", "slot_no").collect()
    assert [(row.batch_no, row.slot_no) for row in rows] == [
        divmod(k, 64) for k in range(150)
    ] * 3
    orders = {
        tuple(row.id for row in rows if row.epoch == epoch) for epoch in (1, 2, 3)
    }
    assert [sorted(order) for order in orders] == [list(range(150))] * 3


@pytest.mark.parametrize("chunk_rows", [1, 4, 7, 1000])
def test_long_sliding_samples_are_independent_of_chunk_size(spark, chunk_rows):
    lengths = {"a": 3, "b": 4, "c": 5, "long": 200, "z": 9}
    rows = [(key, i * 2, float(i)) for key, n in lengths.items() for i in range(n)]
    series_df = create_small_df(spark, rows, "k string, t int, v double")
    result = windows.long_sliding_samples(series_df, ["k"], ["t"], "v", 4, chunk_rows)
    assert sorted(collect_tuples(result.select("k", "target", "history"))) == [
        (key, i, list(range(i - 4, i)))
        for key, n in lengths.items()
        for i in range(4, n)
    ]


def test_context_rows_sort_first_regardless_of_timestamp(spark):
    rows = [(1, t, float(t), t >= 7) for t in (1, 2, 3, 7, 8, 9)]
    series_df = create_small_df(
        spark, rows, "k int, t int, v double, is_context boolean"
    )
    result = windows.samples_after_context(
        series_df, "is_context", ["k"], ["t"], "v", 2
    )
    assert sorted(collect_tuples(result.select("target", "history", "n_context"))) == [
        (1, [8, 9], 2),
        (2, [9, 1], 1),
        (3, [1, 2], 0),
    ]


def test_min_max_scaling_is_unclipped_and_invertible(spark):
    rows = [
        (1, 2.0, True),
        (1, 6.0, True),
        (1, 8.0, False),
        (2, 5.0, True),
        (3, 1.0, False),
    ]
    scaler = MinMaxScaler("low", "high", "width")
    df = create_small_df(spark, rows, "k int, v double, learn boolean")
    scaled = scaler.scale(F.col("v"))
    result = scaler.fit_along(df, "k", "v", "v", F.col("learn"))
    result = result.select("k", scaled, scaler.unscale(scaled))
    assert sorted(collect_tuples(result)) == [
        (1, 0, 2),
        (1, 1, 6),
        (1, 1.5, 8),
        (2, 0, 5),
    ]
