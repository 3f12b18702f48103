"""Tests for source mixing by Poisson resampling."""

import math
from collections import Counter
from itertools import accumulate, count

import pytest
from pyspark.sql import functions as F

from tabkit.errors import InputError
from tabkit.llm import jobs, mixing
from tabkit.llm.mixing import mix_sources, poisson_quantile, compute_source_rates
from tabkit.runtime import create_small_df
from tests.llm.corpora import documents, make_edge_case_rows, table

SCHEMA = "doc_id long, text string, source string"


def reference_quantile(mean: float, probability: float) -> int:
    if not mean:
        return 0
    pmf = (math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in count())
    return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > probability)


@pytest.fixture(scope="module")
def skewed(spark):
    source = (
        "CASE WHEN id < 16000 THEN 'hot' WHEN id < 19000 THEN 'mid' ELSE 'rare' END"
    )
    return spark.range(20_000).selectExpr(
        "id AS doc_id", "'text' AS text", f"{source} AS source"
    )


def test_poisson_quantile_matches_reference_for_small_and_large_means(spark):
    means = (0.0, 1e-6, 0.3, 1.0, 37.5, 499.0, 501.0, 30_000.0)
    probs = (1e-9, 0.2, 0.5, 0.99999)
    cases = create_small_df(
        spark, [(m, p) for m in means for p in probs], "m double, p double"
    )
    for mean, prob, actual in cases.select(
        "*", poisson_quantile(cases.m, cases.p)
    ).collect():
        assert actual == reference_quantile(mean, prob)


def test_source_rates_match_expected_values(spark):
    rows = [
        (1, "a" * 12, "x"),
        (2, "a" * 4, "x"),
        (3, "a" * 4, None),
        (4, None, "empty"),
    ]
    tempered = compute_source_rates(documents(spark, rows, SCHEMA), epochs=3)
    assert {row.source: row.rate for row in tempered.collect()} == pytest.approx(
        {"x": 60 * (4 / 6) / 16, None: 60 * (2 / 6) / 4, "empty": 0}
    )
    weighted = compute_source_rates(
        documents(spark, rows, SCHEMA), {"x": 1, "absent": 5, "empty": 2}
    )
    assert {row.source: row.rate for row in weighted.collect()} == {
        "x": 1.25,
        None: 0,
        "empty": 0,
    }


def test_mixture_matches_source_weights_with_poisson_copy_counts(skewed):
    mixed = mix_sources(skewed, {"hot": 2, "mid": 1, "rare": 1}, epochs=2).collect()
    counts = Counter(row.document.source for row in mixed)
    assert counts == pytest.approx(
        {"hot": 20_000, "mid": 10_000, "rare": 10_000}, rel=0.04
    )
    copies = Counter(
        row.document.doc_id for row in mixed if row.document.source == "hot"
    )
    for k, n_docs in Counter(copies[doc_id] for doc_id in range(16_000)).items():
        expected = 16_000 * math.exp(-1.25) * 1.25**k / math.factorial(k)
        assert abs(n_docs - expected) < 4 * math.sqrt(expected) + 2
    assert len({(row.document.doc_id, row.copy_no) for row in mixed}) == len(mixed)
    assert sum(row.document.source == "rare" for row in mixed[:1000]) == pytest.approx(
        250, abs=60
    )


def test_single_document_can_be_upsampled_to_a_third_of_the_mixture(skewed):
    docs = skewed.filter("source = 'hot' OR doc_id = 19999")
    mixed = mix_sources(docs, {"hot": 2, "rare": 1}).collect()
    copies = [row for row in mixed if row.document.source == "rare"]
    assert sorted(row.copy_no for row in copies) == list(range(copies[0].n_copies))
    assert (len(copies), len(mixed)) == pytest.approx((16_001 / 3, 16_001), rel=0.05)


def test_global_sort_order_depends_on_seed_not_partitioning(skewed):
    def collect_shuffle_keys(docs, seed):
        return [
            row[0]
            for row in mix_sources(docs, seed=seed).select("shuffle_key").collect()
        ]

    docs = skewed.filter("doc_id % 10 = 0")
    keys = collect_shuffle_keys(docs, 1)
    assert (
        sorted(keys)
        == keys
        == collect_shuffle_keys(docs.repartition(5), 1)
        != collect_shuffle_keys(docs, 2)
    )


def test_more_range_partitions_preserve_sort_order(skewed, monkeypatch):
    keys = mix_sources(skewed, epochs=2).select("shuffle_key").collect()
    monkeypatch.setattr(mixing, "BYTES_PER_RANGE", 1601)
    mixed = (
        mix_sources(skewed, epochs=2)
        .select("shuffle_key", F.spark_partition_id())
        .collect()
    )
    assert [row[:1] for row in mixed] == keys
    partition_sizes = Counter(partition_id for _, partition_id in mixed)
    assert (
        len(partition_sizes) >= 100
        and max(partition_sizes.values()) * len("text") < 1.25 * 1601
    )


def test_edge_case_rows_are_copied_unchanged(spark):
    docs = documents(spark, [(*row, None) for row in make_edge_case_rows()], SCHEMA)
    mixed = mix_sources(docs, epochs=20, size=F.lit(1)).select("document.*")
    assert mixed.columns == docs.columns
    assert set(mixed.collect()) == set(docs.collect())


def test_job_approximately_preserves_corpus_size(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in table(sample_dir, "documents")}
    mixed = jobs.source_mixture(spark, sample_dir).collect()
    assert all(
        row.text == texts[row.doc_id] and row.copy_no < row.n_copies for row in mixed
    )
    total_chars = sum(len(row.text) for row in mixed)
    assert total_chars == pytest.approx(sum(map(len, texts.values())), rel=0.15)


def test_accepts_empty_input_and_rejects_negative_weights(spark):
    assert mix_sources(documents(spark, [], SCHEMA)).collect() == []
    with pytest.raises(InputError):
        mix_sources(documents(spark, [], SCHEMA), {"x": -1})
