"""Tests for document quality ranking. The low-quality text in the inline rows is synthetic."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tabkit.llm import jobs, quality
from tabkit.llm.text_features import FEATURES, extract_text_features
from tabkit.runtime import create_small_df
from tests.llm.corpora import (
    documents,
    is_held_out,
    make_edge_case_rows,
    generate_text,
    table,
)

LABELS = "doc_id long, quality int"
PAIRS = "winner_id long, loser_id long"


def test_text_features_match_expected_values():
    features = dict(
        zip(FEATURES, extract_text_features(b"Go go go 42.\nno"), strict=True)
    )
    assert features["upper_case"] == 1 / 15 and features["digits"] == 2 / 15
    assert features["distinct_words"] == 4 / 5 and features["words_said_again"] == 1 / 5
    assert features["finished_lines"] == 1 / 2
    assert extract_text_features(b" \n") is None


def test_ranker_learns_ordering_from_pairs_and_minimises_logistic_loss(spark):
    texts = [generate_text(n, 300) + " ###" * (20 * (n % 5)) for n in range(100)]
    pairs = [(n, n + 1) for n in range(60) if n % 5 < 4]
    pairs_df = create_small_df(spark, [*pairs, (0, 999), (None, 1)], PAIRS)
    ranker = quality.fit_ranker(
        documents(spark, enumerate(texts)), pairs_df, weight_decay=0.01
    )
    held_out = np.array(
        [ranker.strength(text.encode()) for text in texts[60:]]
    ).reshape(-1, 5)
    assert (np.diff(held_out, axis=1) < 0).all()

    features = ranker.standardised(
        np.array([extract_text_features(text.encode()) for text in texts])
    )
    differences = np.array(
        [features[winner] - features[loser] for winner, loser in pairs]
    )
    negative_gradient = (
        differences.T / (1 + np.exp(differences @ ranker.weights))
    ).mean(axis=1)
    assert negative_gradient == pytest.approx(0.01 * ranker.weights, abs=1e-8)


def test_preference_pairs_use_a_bounded_sample_of_each_class(spark):
    rows = [(n, int(n >= 5)) for n in range(500)] + [
        (None, 1),
        (600, None),
        (601, 7),
        (0, 0),
    ]
    pairs = quality.sample_preference_pairs(
        documents(spark, rows, LABELS), sample_docs=20
    ).collect()
    winners, losers = map(set, zip(*pairs))
    assert (
        len(pairs) == 80
        and len(winners) == 20
        and min(winners) >= 5
        and losers == {*range(5)}
    )


def test_thresholds_use_corpus_quantiles_and_do_not_split_ties(spark):
    strengths = spark.range(1000).selectExpr(
        "id AS doc_id", "least(id, 900) / 100 AS strength"
    )

    def count_accepted(threshold: float) -> int:
        return (
            quality.quality_scores(strengths, threshold).filter("predicted = 1").count()
        )

    thresholds = quality.strength_quantiles(strengths, [0, 0.25, 0.95, 1]).tolist()
    assert list(map(count_accepted, thresholds)) == [1000, 750, 100, 0]
    labels = create_small_df(
        spark, [(10, 0), (100, 0), (301, 1), (400, 1), (500, 0), (600, 1)], LABELS
    )
    assert count_accepted(quality.best_quantile_cut(strengths, labels)) == 799


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_only_blank_texts_are_rejected_without_labels(spark, rows):
    docs = documents(spark, rows)
    labels = create_small_df(spark, [], LABELS)
    ranker = quality.fit_ranker(docs, quality.sample_preference_pairs(labels))
    strengths = quality.document_strengths(docs, ranker)
    threshold = quality.best_quantile_cut(strengths, labels)
    scores = quality.quality_scores(strengths, threshold).collect()
    assert len(scores) == len(rows) and all(0 <= row.score <= 1 for row in scores)
    assert all(row.predicted == (row.doc_id not in (1, 2, 3)) for row in scores)


def test_job_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    labels = table(sample_dir, "labels")
    results = {
        row.doc_id: row for row in jobs.quality_ranking(spark, sample_dir).collect()
    }
    assert all(row.predicted == (row.score >= 0.3) for row in results.values())
    held_out = [label for label in labels if is_held_out(label["doc_id"])]
    for target in (0, 1):
        predictions = [
            results[label["doc_id"]].predicted
            for label in held_out
            if label["quality"] == target
        ]
        assert predictions.count(target) / len(predictions) > 0.9

    for label in held_out:
        label["quality"] ^= 1
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert set(jobs.quality_ranking(spark, str(tmp_path)).collect()) == set(
        results.values()
    )
