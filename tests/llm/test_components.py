"""Tests for connected components, salted joins and bounded stratified sampling."""

import random

import numpy as np
from pyspark.sql import functions as F

from tabkit.functions.draws import uniform
from tabkit.llm.components import components, find_local_roots
from tabkit.llm.salting import join_salted, add_salt, salts
from tabkit.llm.samples import bounded_stratified_sample
from tabkit.runtime import create_small_df
from tests.llm.corpora import find_connected_components


def test_finds_components_of_chains_stars_and_random_graph(spark):
    rng = random.Random(0)
    shuffled = rng.sample(range(1000, 1100), 100)
    edges = [(n, n + 1) for n in range(-20, 80)] + list(zip(shuffled, shuffled[1:]))
    edges += [(9999, n) for n in range(2000, 2500)] + [(5000, 5000), (1, 0), (1, 0)]
    edges += [
        (rng.randrange(3000, 3300), rng.randrange(3000, 3300)) for _ in range(200)
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = components(
        create_small_df(spark, edges, "node long, other long")
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (n, c) for n, c in expected.items() if n != c
    )


def test_local_roots_are_smallest_reachable_nodes():
    for seed in range(20):
        left, right = np.random.default_rng(seed).integers(0, 200, (2, 10 * seed))
        expected = find_connected_components(
            range(200), zip(left.tolist(), right.tolist())
        )
        assert find_local_roots(200, left, right).tolist() == list(expected.values())


def test_salted_join_spreads_hot_key_across_partitions(spark, many_tasks):
    df = add_salt(
        spark.range(9000).selectExpr("id", "if(id < 6000, 0, id) AS key"), "id"
    )
    joined = join_salted(
        df, df.groupBy("key").agg(F.count("*").alias("n"), salts()), ["key"]
    )
    partition_stats = (
        joined.groupBy(F.spark_partition_id()).agg(F.count("*"), F.sum("n")).collect()
    )
    assert sum(total for *_, total in partition_stats) == 6000 * 6000 + 3000
    assert max(n_rows for _, n_rows, _ in partition_stats) < 1500


def test_bounded_sample_keeps_smallest_draws_per_stratum(spark):
    df = spark.range(3000).selectExpr("id", "if(id < 5, 'rare', 'hot') AS stratum")
    random_draw = uniform("test", 1, "id")
    expected_hot_ids = [
        row.id for row in df.filter("id >= 5").orderBy(random_draw).take(20)
    ]
    sample = bounded_stratified_sample(
        df.union(df.filter("id < 5")), "stratum", 20, random_draw
    )
    assert sorted(row.id for row in sample.collect()) == sorted(
        [*range(5), *expected_hot_ids]
    )
