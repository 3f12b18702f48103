"""Tests for Golomb coding, fingerprint exchange and exact deduplication."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabkit.errors import InputError
from tabkit.llm import exact_dedup, expected_sql, golomb, jobs
from tabkit.llm.exact_dedup import find_exact_duplicates
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    query_table,
)


def reference_dedup(rows) -> Counter:
    groups, result = defaultdict(list), Counter()
    for doc_id, text in rows:
        text = text or ""
        groups[re.sub("[ \t-\r]", "", text)].append(
            (-len(text), doc_id is None, doc_id)
        )
    for normalised, members in groups.items():
        digest = hashlib.sha256(normalised.encode()).hexdigest()
        ids = [doc_id for *_, doc_id in sorted(members)]
        result.update(
            (i, ids[0], len(ids), rank == 0, digest) for rank, i in enumerate(ids)
        )
    return result


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 2**62) | st.integers(0, 5), min_size=1))
def test_golomb_coding_round_trips(numbers):
    values = np.sort(np.array(numbers, np.int64))
    assert golomb.decode(golomb.encode(values), len(values)).tolist() == values.tolist()


def test_golomb_size_per_value_is_within_two_bits_of_log2_mean_gap():
    values = np.sort(np.random.default_rng(0).integers(0, 2**30, 2**14))
    assert 8 * len(golomb.encode(values)) / len(values) < 16 + 2


def test_job_matches_reference_sql(spark, sample_dir):
    expected = query_table(sample_dir, "documents", expected_sql.EXACT_DEDUP)
    assert not all(expected["kept"].to_pylist())
    assert_same_rows(jobs.exact_dedup(spark, sample_dir), expected)


@pytest.mark.parametrize("false_suspect_rate", [0.001, 100.0])
def test_handles_edge_cases_and_skew_with_and_without_fingerprint_collisions(
    spark, many_tasks, monkeypatch, false_suspect_rate
):
    monkeypatch.setattr(exact_dedup, "BUNDLE_BYTES", 2000)
    rows = make_edge_case_rows() + [
        (100 + n, "hot" + " " * (n % 7) + "text") for n in range(300)
    ]
    rows += [
        (None, "one two"),
        *((1000 + n, generate_text(n % 150, 20)) for n in range(200)),
    ]
    actual = find_exact_duplicates(
        documents(spark, rows), false_suspect_rate=false_suspect_rate
    )
    assert collect_multiset(actual) == reference_dedup(rows)


def test_shuffles_only_candidate_duplicate_texts_once_per_task(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_verify", lambda bundles: bundles)
    rows = [(n, generate_text(n, 20)) for n in range(500)] + [
        (500 + n, "a copy") for n in range(250)
    ]
    bundles = find_exact_duplicates(documents(spark, rows), false_suspect_rate=1e-9)
    assert collect_multiset(
        bundles.filter("normalised IS NOT NULL").select("normalised")
    ) == {(b"acopy",): 3}


def test_handles_empty_partitions_and_empty_input(spark):
    assert (
        find_exact_duplicates(documents(spark, [(1, "a")]).repartition(5)).count() == 1
    )
    assert find_exact_duplicates(documents(spark, [])).collect() == []


def test_rejects_unachievable_false_positive_rate(spark):
    with pytest.raises(InputError):
        find_exact_duplicates(documents(spark, [(1, "a")]), false_suspect_rate=0)
