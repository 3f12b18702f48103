"""Tests for iterative quantisation and embedding near-duplicate detection against brute force."""

import math
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pytest

from tabkit.llm import embedding_dedup, jobs
from tabkit.llm.embedding_dedup import find_embedding_duplicates
from tabkit.llm.quantisation import fit_quantiser, fit_rotation, unit_vectors
from tests.llm.corpora import (
    collect_multiset,
    documents,
    find_connected_components,
    table,
)

SCHEMA = "vec_id long, embedding array<double>, label int"


def reference_dedup(rows) -> Counter:
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vecs = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vecs @ unit_vecs.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(ids), dtype=bool)
    )
    roots = find_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    degrees = zip(ids.tolist(), adjacency.sum(axis=1).tolist())
    return Counter((i, degree, roots[i], roots[i] == i) for i, degree in degrees)


def make_vectors_at_cosine(unit_vecs: np.ndarray, cosine: float, rng) -> np.ndarray:
    noise = rng.normal(size=unit_vecs.shape)
    orthogonal = unit_vectors(noise - np.vecdot(noise, unit_vecs)[:, None] * unit_vecs)
    return cosine * unit_vecs + math.sqrt(1 - cosine**2) * orthogonal


def test_learned_rotation_balances_bits_and_outperforms_random_rotation():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(2000, 16)) * np.geomspace(1, 0.05, 16)
    learned = fit_rotation(points, rng)
    baseline = np.linalg.qr(rng.normal(size=(16, 16))).Q
    assert learned @ learned.T == pytest.approx(np.eye(16))
    assert np.abs(points @ learned).sum() > np.abs(points @ baseline).sum()
    assert (points @ learned > 0).mean(axis=0) == pytest.approx(
        np.full(16, 0.5), abs=0.05
    )
    assert np.ptp((points @ learned).std(axis=0)) < np.ptp(
        (points @ baseline).std(axis=0)
    )


@pytest.mark.parametrize(("width", "offset"), [(64, 0), (64, 1), (8, 0), (300, 0.3)])
def test_bucket_keys_have_high_recall_and_few_false_positives_on_unseen_pairs(
    width, offset
):
    rng = np.random.default_rng(1)
    sample, unseen = (
        unit_vectors(rng.normal(size=(2000, width)) + offset) for _ in range(2)
    )
    quantiser = fit_quantiser(sample, 24, 0.98, 0.999, seed=0)
    keys = quantiser.keys(unseen)
    assert (keys == quantiser.keys(make_vectors_at_cosine(unseen, 0.98, rng))).any(
        axis=1
    ).mean() > 0.99
    assert (keys[1:] == keys[:-1]).any(axis=1).mean() < 0.01


def test_job_matches_brute_force(spark, sample_dir):
    rows = [tuple(row.values()) for row in table(sample_dir, "embeddings")]
    assert collect_multiset(jobs.embedding_dedup(spark, sample_dir)) == reference_dedup(
        rows
    )


@pytest.mark.parametrize("hot_bucket", [embedding_dedup.HOT_BUCKET, 32])
def test_handles_tiled_hot_cluster_with_exact_duplicates_and_chain(
    spark, monkeypatch, hot_bucket
):
    monkeypatch.setattr(embedding_dedup, "SLICE_SIZE", 16)
    monkeypatch.setattr(embedding_dedup, "PROBE_EVERY", 4)
    monkeypatch.setattr(embedding_dedup, "HOT_BUCKET", hot_bucket)
    rng = np.random.default_rng(2)
    base_vectors = unit_vectors(rng.normal(size=(300, 32)))
    chain = [base_vectors[1:2]]
    for _ in range(12):
        chain.append(make_vectors_at_cosine(chain[-1], 0.988, rng))
    cluster = make_vectors_at_cosine(np.tile(base_vectors[0], (150, 1)), 0.997, rng)
    vectors = np.vstack(
        [
            base_vectors,
            cluster,
            cluster[:5],
            *chain,
            make_vectors_at_cosine(base_vectors[2:40], 0.9799, rng),
        ]
    )
    rows = [
        (n, vector.tolist(), 0)
        for n, vector in zip(rng.permutation(999).tolist(), vectors)
    ]
    rows += [(1000 + n, cluster[0].tolist(), 1) for n in range(50)]
    assert collect_multiset(
        find_embedding_duplicates(documents(spark, rows, SCHEMA))
    ) == reference_dedup(rows)


@pytest.mark.parametrize(("max_lengths", "indexed"), [(16, [32, 48]), (1, [32])])
def test_indexes_common_dimensions_and_falls_back_to_brute_force(
    spark, monkeypatch, max_lengths, indexed
):
    fit_spy = Mock(wraps=fit_quantiser)
    monkeypatch.setattr(embedding_dedup, "fit_quantiser", fit_spy)
    monkeypatch.setattr(embedding_dedup, "MAX_LENGTHS", max_lengths)
    monkeypatch.setattr(embedding_dedup, "SLICE_SIZE", 64)
    rng, rows, expected = np.random.default_rng(3), [], Counter()
    for dim, n_pairs in [(32, 100), (48, 80), (20, 5)]:
        base_vectors = unit_vectors(rng.normal(size=(n_pairs, dim)))
        vectors = np.vstack(
            [base_vectors, make_vectors_at_cosine(base_vectors, 0.995, rng)]
        ).tolist()
        dim_rows = [(len(rows) + n, vector, 0) for n, vector in enumerate(vectors)]
        rows, expected = rows + dim_rows, expected + reference_dedup(dim_rows)
    assert (
        collect_multiset(find_embedding_duplicates(documents(spark, rows, SCHEMA)))
        == expected
    )
    assert [call.args[0].shape[1] for call in fit_spy.call_args_list] == indexed


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None), (None, [1.0, 1.0], 1)]
    singletons = Counter((vec_id, 0, vec_id, True) for vec_id, _, _ in rows)
    rows += [
        (31, [1e300, 1e300], 1),
        (30, [1e-300, 1.1e-300], 1),
        *[(40, [-1.0, 0.0], 1)] * 2,
    ]
    rows += [(50, [1.0, 1.0, 0.0], 1), (51, [1.0, 1.0, 0.1], 1)]
    near_duplicates = [
        (30, 1, 30, True),
        (31, 1, 30, False),
        (50, 1, 50, True),
        (51, 1, 50, False),
    ]
    expected = singletons + Counter([*near_duplicates, *[(40, 1, 40, True)] * 2])
    assert (
        collect_multiset(find_embedding_duplicates(documents(spark, rows, SCHEMA)))
        == expected
    )


def test_handles_single_row_and_empty_input(spark):
    single_row_df = documents(spark, [(7, [1.0], 0)], SCHEMA)
    assert collect_multiset(find_embedding_duplicates(single_row_df)) == {
        (7, 0, 7, True): 1
    }
    assert find_embedding_duplicates(documents(spark, [], SCHEMA)).collect() == []
