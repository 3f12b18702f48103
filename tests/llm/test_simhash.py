"""Tests for SimHash fingerprints, BK-trees and near-duplicate clusters against brute force."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tabkit.llm import jobs, simhash
from tabkit.llm.bk_tree import build_tree, search_tree
from tabkit.operators import lookup
from tests.llm.corpora import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    find_connected_components,
    table,
)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_dedup(rows, radius: int = 2) -> Counter:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    nodes = [(doc_id, value) for doc_id, value in fingerprints if doc_id is not None]
    edges = (
        (a, b)
        for (a, x), (b, y) in combinations(nodes, 2)
        if (x ^ y).bit_count() <= radius
    )
    cluster_ids = find_connected_components(dict(nodes), edges)
    return Counter(
        (i, f"{x:016x}", cluster_ids.get(i), cluster_ids.get(i) == i)
        for i, x in fingerprints
    )


def make_near_duplicates(n_copies: int) -> list[tuple[int, str]]:
    rng = random.Random(0)
    words = generate_text(7, 150).split()
    rows = []
    for i in range(n_copies):
        words[rng.randrange(len(words))] = f"edit{i}"
        rows.append((1000 + rng.randrange(10**9), " ".join(words)))
    return rows


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_bk_tree_finds_exactly_the_values_within_radius(radius):
    rng = np.random.default_rng(radius)
    centres = rng.integers(-(2**63), 2**63 - 1, 30)
    flip_masks = np.bitwise_or.reduce(1 << rng.integers(0, 64, (3, 900)))
    values = rng.permutation(
        np.unique(np.append(centres, rng.choice(centres, 900) ^ flip_masks))
    )
    queries = np.append(values[::2], values[1::2] ^ 1)
    hits = search_tree(values, build_tree(values), queries, radius)
    actual = sorted(pair for hit in hits for pair in np.transpose(hit).tolist())
    distances = np.bitwise_count((queries[:, None] ^ values).view(np.uint64))
    assert actual == np.argwhere(distances <= radius).tolist()


def test_bk_tree_children_are_keyed_by_distance_to_parent():
    edges = build_tree(np.array([0b0000, 0b0011, 0b0101, 0b0001]))
    assert [divmod(edge, 65) for edge in edges[1:].tolist()] == [(0, 2), (1, 2), (0, 1)]


def test_fingerprint_matches_reference_across_multiple_shingle_batches():
    text = "again " * 70_000 + generate_text(3, 70_000)
    assert simhash.simhash(text.encode(), 3) % 2**64 == reference_fingerprint(text)


def test_job_matches_brute_force(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in table(sample_dir, "documents")]
    assert collect_multiset(jobs.simhash_dedup(spark, sample_dir)) == reference_dedup(
        rows
    )


@pytest.mark.parametrize("broadcast_bytes", [lookup.BROADCAST_BYTES, 0])
def test_edge_cases_and_transitive_duplicates_in_oversized_shards(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(simhash, "SHARD_SIZE", 16)
    monkeypatch.setattr(simhash, "PART_SIZE", 4)
    rows = make_edge_case_rows() + make_near_duplicates(120)
    expected = reference_dedup(rows, radius=4)
    assert len({row[2] for row in expected}) < len({row[1] for row in expected}) - 40
    assert (
        collect_multiset(
            simhash.find_near_duplicates(documents(spark, rows), max_distance=4)
        )
        == expected
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
@pytest.mark.parametrize("n_fingerprints", [10**3, 10**8, 10**11])
def test_key_masks_cover_all_shards_and_guarantee_a_match_within_radius(
    radius, n_fingerprints
):
    n_shards = n_fingerprints // simhash.SHARD_SIZE
    masks = simhash.key_masks(radius, n_shards)
    assert len(masks) <= simhash.MAX_KEYS
    assert all(2 ** mask.bit_count() >= n_shards for mask in masks)
    for flip_mask in map(sum, combinations([1 << bit for bit in range(64)], radius)):
        assert any(mask & flip_mask == 0 for mask in masks)


def test_max_radius_uses_one_key_mask_per_bit():
    assert simhash.key_masks(63, 10**9) == [1 << bit for bit in range(64)]


def test_large_corpus_key_masks_produce_the_same_clusters(spark, monkeypatch):
    masks = simhash.key_masks(2, 10**8)
    assert len(masks) > len(simhash.key_masks(2, 1))
    monkeypatch.setattr(simhash, "key_masks", lambda *_: masks)
    monkeypatch.setattr(simhash, "SHARD_SIZE", 1)
    rows = make_edge_case_rows() + make_near_duplicates(300)
    assert collect_multiset(
        simhash.find_near_duplicates(documents(spark, rows))
    ) == reference_dedup(rows)


def test_empty_input_returns_no_rows(spark):
    assert simhash.find_near_duplicates(documents(spark, [])).collect() == []
