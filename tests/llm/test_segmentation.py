"""Tests for SentencePiece segmentation sampling, checked against brute-force enumeration."""

import math
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tabkit.llm import jobs, segmentation
from tabkit.llm.gumbel_search import sample_top_k
from tabkit.llm.piece_lattice import Lattice, PieceVocabulary
from tabkit.llm.segmentation import decode_piece_ids, sample_segmentations
from tabkit.llm.vocabularies import resolve_tokenizer_path
from tabkit.runtime import create_small_df
from tests.llm.corpora import documents, make_edge_case_rows, table

ALPHA, DRAWS = 0.1, 6000


@pytest.fixture(scope="module")
def path() -> str:
    return resolve_tokenizer_path(jobs.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def pieces(path) -> PieceVocabulary:
    return PieceVocabulary(Path(path).read_bytes())


def reference_probabilities(processor, pieces, text: str) -> dict[tuple, float]:
    def enumerate_segmentations(suffix: str):
        if not suffix:
            yield ()
        for length in range(1, len(suffix) + 1):
            if piece_id := processor.piece_to_id(suffix[:length]):
                yield from (
                    (piece_id, *ids) for ids in enumerate_segmentations(suffix[length:])
                )

    segmentations = list(enumerate_segmentations(processor.normalize(text)))
    weights = np.exp(
        [ALPHA * pieces.log_probs[list(ids)].sum() for ids in segmentations]
    )
    return dict(zip(segmentations, weights / weights.sum()))


def draw(pieces, text: str, k: int, n_trials: int) -> list[list]:
    lattice = Lattice(pieces, [text.encode()] * n_trials, ALPHA)
    seeds = np.random.default_rng(0).integers(-(2**63), 2**63 - 1, (k, n_trials))
    paths_per_trial = zip(*map(lattice.random_paths, seeds))
    return [
        sample_top_k(lattice, paths, seed) for seed, paths in enumerate(paths_per_trial)
    ]


def assert_frequencies(counts: Counter, probs: dict) -> None:
    assert counts.keys() <= probs.keys()
    for ids, prob in probs.items():
        assert abs(counts[ids] - DRAWS * prob) < 4.5 * math.sqrt(DRAWS * prob) + 1


def test_oversized_k_returns_each_segmentation_once(library, pieces):
    probs = reference_probabilities(library, pieces, "the  cat")
    (samples,) = draw(pieces, "the  cat", len(probs) + 5, 1)
    assert len(samples) == len(probs) > 50
    assert {tuple(s.ids): math.exp(s.log_prob) for s in samples} == pytest.approx(probs)
    assert {sample.log_inclusion for sample in samples} == {0}


def test_frequencies_match_sampling_without_replacement(library, pieces):
    first_probs = reference_probabilities(library, pieces, "on the")
    second_probs = {
        ids: sum(
            p * prob / (1 - p)
            for first_ids, p in first_probs.items()
            if first_ids != ids
        )
        for ids, prob in first_probs.items()
    }
    trials = draw(pieces, "on the", 2, DRAWS)
    assert_frequencies(
        Counter(tuple(samples[0].ids) for samples in trials), first_probs
    )
    assert_frequencies(
        Counter(tuple(samples[1].ids) for samples in trials), second_probs
    )


def test_inclusion_probabilities_give_unbiased_estimates(library, pieces):
    probs = reference_probabilities(library, pieces, "on the")
    estimates = [
        sum(len(s.ids) * math.exp(s.log_prob - s.log_inclusion) for s in samples)
        for samples in draw(pieces, "on the", 5, DRAWS)
    ]
    mean_length = sum(len(ids) * prob for ids, prob in probs.items())
    assert np.mean(estimates) == pytest.approx(mean_length, rel=0.025)


def test_job_returns_distinct_samples_that_sentencepiece_decodes(
    spark, tiny_dir, library
):
    texts = {row["doc_id"]: row["text"] for row in table(tiny_dir, "documents")}
    rows = jobs.piece_samples(spark, tiny_dir).toArrow().to_pylist()
    assert all(library.decode(row["ids"]) == texts[row["doc_id"]] for row in rows)
    assert all(
        row["round_trip"] and -math.inf < row["log_inclusion"] <= 0 for row in rows
    )
    n_unique = Counter(
        doc_id for doc_id, _ in {(row["doc_id"], tuple(row["ids"])) for row in rows}
    )
    assert all(n_unique[doc_id] == 3 for doc_id, text in texts.items() if len(text) > 5)


def test_edge_case_rows_round_trip_and_are_independent_of_batching(
    spark, path, monkeypatch
):
    rows = [
        *make_edge_case_rows(),
        (20, "a" * 200_000),
        (21, " <s></s><unk><0x41> "),
        (22, "\U00020000"),
    ]
    samples = sample_segmentations(documents(spark, rows), path)
    decoded = samples.withColumn(
        "text", decode_piece_ids(spark, F.col("ids"), path)
    ).collect()
    assert {(row.doc_id, row.text) for row in decoded} == {
        (i, text or "") for i, text in rows
    }
    assert all(row.round_trip for row in decoded)
    samples_per_doc = Counter(row.doc_id for row in decoded)
    assert [samples_per_doc[doc_id] for doc_id in (1, 2, 22, 9, 10)] == [1, 1, 1, 3, 6]

    def to_set(sample_rows) -> set:
        return {(row.doc_id, row.sample_no, tuple(row.ids)) for row in sample_rows}

    monkeypatch.setattr(segmentation, "TEXT_BYTES_AT_ONCE", 1)
    reversed_df = documents(spark, rows[::-1]).coalesce(1)
    assert to_set(sample_segmentations(reversed_df, path).collect()) == to_set(decoded)
    assert to_set(sample_segmentations(reversed_df, path, seed=1).collect()) != to_set(
        decoded
    )


def test_decodes_sentencepiece_ids_and_handles_nulls_and_empty_input(
    spark, path, library
):
    rows = [
        (0, [1, *library.encode("Größe 10\n"), 2]),
        (1, None),
        (2, []),
        (3, [300, None]),
    ]
    df = create_small_df(spark, rows, "n int, ids array<long>")
    decoded = dict(
        df.select("n", decode_piece_ids(spark, F.col("ids"), path)).collect()
    )
    assert decoded == {0: "Größe 10\n", 1: None, 2: "", 3: None}
    assert sample_segmentations(documents(spark, []), path).collect() == []
