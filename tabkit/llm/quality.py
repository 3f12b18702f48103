"""Rank documents by quality with a Bradley-Terry model.

A document's strength is a weighted sum of its features, and it is preferred to another with
probability sigmoid(strength - other strength). The weights are learned from preference pairs.
Strengths have no natural zero, so the cutoff is a quantile of the strength distribution.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabkit.errors import InputError
from tabkit.functions.draws import DEFAULT_SEED, uniform
from tabkit.llm.corpus import select_id_and_text
from tabkit.llm.samples import bounded_stratified_sample
from tabkit.llm.text_features import FEATURES, extract_text_features
from tabkit.runtime import collect_at_most, checkpoint_df, create_small_df

MAX_PAIRS = 100_000
# Strengths are clipped to +/- MAX_STRENGTH and binned by BIN_WIDTH to compute quantiles.
MAX_STRENGTH = 64.0
BIN_WIDTH = 1 / 256

_QUANTILES = np.linspace(0, 1, 1001)
_NEWTON_STEPS = 50
_MAX_DEVIATIONS = 4


@dataclass(frozen=True)
class Ranker:
    """Linear ranking model over the standardised FEATURES."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def standardised(self, features: np.ndarray) -> np.ndarray:
        """Return z-scores, clipped so that no single feature dominates for an outlier text."""
        return np.clip(
            (features - self.mean) / self.scale, -_MAX_DEVIATIONS, _MAX_DEVIATIONS
        )

    def strength(self, text: bytes) -> float:
        """Return the text's strength, or the minimum (-MAX_STRENGTH) if it is blank."""
        if (features := extract_text_features(text)) is None:
            return -MAX_STRENGTH
        return min(
            max(self.standardised(features) @ self.weights, -MAX_STRENGTH), MAX_STRENGTH
        )


def sample_preference_pairs(
    labels_df: DataFrame,
    *,
    sample_docs: int = 5000,
    pairs_per_doc: int = 4,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample (winner_id, loser_id) pairs, where winners have quality 1 and losers quality 0.

    Samples up to `sample_docs` rows (doc_id, quality) per class. Each document in the larger class
    appears in `pairs_per_doc` pairs. Rows with nulls or any other quality value are ignored.
    """
    valid_df = labels_df.select("doc_id", "quality").filter(
        "doc_id IS NOT NULL AND quality IN (0, 1)"
    )
    sample_df = bounded_stratified_sample(
        valid_df, "quality", sample_docs, uniform("quality", seed, "doc_id")
    )
    rows = sorted(collect_at_most(sample_df, 2 * sample_docs))
    ids_by_class = [
        [doc_id for doc_id, quality in rows if quality == label] for label in (1, 0)
    ]
    n_pairs = pairs_per_doc * max(map(len, ids_by_class)) if all(ids_by_class) else 0
    shuffle = np.random.default_rng(seed).permutation
    winners, losers = (
        shuffle(np.resize(ids, n_pairs)).tolist() for ids in ids_by_class
    )
    return create_small_df(
        labels_df.sparkSession, zip(winners, losers), "winner_id long, loser_id long"
    )


def fit_ranker(
    docs: DataFrame, pairs_df: DataFrame, *, weight_decay: float = 1e-3
) -> Ranker:
    """Minimise the logistic loss on the feature differences of at most MAX_PAIRS pairs.

    Features are extracted on the executors. Pairs with a missing or blank document are skipped.
    If no pairs remain, all weights are zero.
    """

    @F.arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            (extract_text_features(text.as_py()) for text in texts),
            pa.list_(pa.float64()),
        )

    pairs_df = pairs_df.select("winner_id", "loser_id")
    pairs = collect_at_most(pairs_df, MAX_PAIRS)
    ids_df = pairs_df.selectExpr("stack(2, winner_id, loser_id) AS doc_id").distinct()
    features_df = (
        select_id_and_text(docs)
        .join(F.broadcast(ids_df), "doc_id", "left_semi")
        .select(
            "doc_id", extract_features(F.col("text").cast("binary")).alias("features")
        )
        .groupBy("doc_id")
        .agg(F.max("features"))
    )
    features_by_id = {
        doc_id: features
        for doc_id, features in sorted(collect_at_most(features_df, 2 * MAX_PAIRS))
        if features
    }
    index_by_id = {doc_id: index for index, doc_id in enumerate(features_by_id)}
    pairs = sorted(
        (index_by_id[a], index_by_id[b])
        for a, b in pairs
        if a in index_by_id and b in index_by_id
    )
    zeros = np.zeros(len(FEATURES))
    if not pairs:
        return Ranker(zeros, zeros + 1, zeros)
    feature_matrix = np.array(list(features_by_id.values()))
    mean = feature_matrix.mean(axis=0)
    scale = np.maximum(feature_matrix.std(axis=0), 1e-3)
    winners, losers = Ranker(mean, scale, zeros).standardised(feature_matrix)[
        np.transpose(pairs)
    ]
    return Ranker(mean, scale, _fit_newton(winners - losers, weight_decay))


def document_strengths(docs: DataFrame, ranker: Ranker) -> DataFrame:
    """Return doc_id and strength per row, checkpointed for reuse in cutoff selection and scoring.

    Null, empty and blank texts get the minimum strength. Texts are never truncated, and identical
    texts get the same strength regardless of id. Empty input returns no rows.
    """

    @F.arrow_udf("double")
    def compute_strength(texts: pa.Array) -> pa.Array:
        return pa.array((ranker.strength(text.as_py()) for text in texts), pa.float64())

    text = F.col("text").cast("binary")
    return checkpoint_df(
        select_id_and_text(docs).select(
            "doc_id", compute_strength(text).alias("strength")
        )
    )


def strength_quantiles(
    strengths_df: DataFrame, quantiles: Sequence[float]
) -> np.ndarray:
    """Return the strength cutoff at each quantile of the non-blank documents.

    Uses a full histogram with bins of BIN_WIDTH, without sampling. Each cutoff lies midway between
    two non-empty bins, so tied documents stay together above it.
    """
    bins_df = (
        strengths_df.filter(F.col("strength") > -MAX_STRENGTH).groupBy(_bin()).count()
    )
    centres, counts = _histogram(bins_df)
    if not len(centres):
        return np.zeros(len(quantiles))
    cutoffs = np.concatenate(
        [centres[:1] - 1, (centres[:-1] + centres[1:]) / 2, centres[-1:] + 1]
    )
    n_below = np.round(np.multiply(quantiles, counts.sum()))
    return cutoffs[np.searchsorted(np.cumsum(counts), n_below, side="right")]


def best_quantile_cut(strengths_df: DataFrame, labels_df: DataFrame) -> float:
    """Return the quantile cutoff, in 0.1% steps, that misclassifies the fewest labelled documents.

    Ties resolve to the middle candidate. Without labels, the cutoff is below all documents.
    """
    cutoffs = np.unique(strength_quantiles(strengths_df, _QUANTILES))
    labelled_df = strengths_df.join(
        labels_df.select("doc_id", "quality").distinct(), "doc_id"
    )
    count_exprs = [F.count_if(F.col("quality") == label) for label in (1, 0)]
    centres, positives, negatives = _histogram(
        labelled_df.groupBy(_bin()).agg(*count_exprs)
    )
    if not (positives + negatives).any():
        return float(cutoffs[0])
    extra_errors = np.cumulative_sum(positives - negatives, include_initial=True)[
        centres.searchsorted(cutoffs)
    ]
    best_cutoffs = cutoffs[extra_errors == extra_errors.min()]
    return float(best_cutoffs[(len(best_cutoffs) - 1) // 2])


def quality_scores(
    strengths_df: DataFrame, cutoff: float, *, threshold: float = 0.3
) -> DataFrame:
    """Return doc_id, score (0 to 1) and predicted (1 if score >= `threshold`, else 0).

    The score is the probability of being preferred to a reference document, whose strength is
    chosen so that a document at `cutoff` scores exactly `threshold`.
    """
    if not 0 < threshold < 1:
        raise InputError("threshold must lie between 0 and 1")
    reference_strength = cutoff - math.log(threshold / (1 - threshold))
    score = 1 / (1 + F.exp(reference_strength - F.col("strength")))
    return strengths_df.select(
        "doc_id",
        score.alias("score"),
        (score >= threshold).cast("int").alias("predicted"),
    )


def _fit_newton(differences: np.ndarray, weight_decay: float) -> np.ndarray:
    n_pairs, n_features = differences.shape
    weights = np.zeros(n_features)
    for _ in range(_NEWTON_STEPS):
        error_probs = np.exp(-np.logaddexp(0, differences @ weights))
        neg_gradient = error_probs @ differences / n_pairs - weight_decay * weights
        hessian = (
            (differences.T * (error_probs * (1 - error_probs))) @ differences / n_pairs
        )
        step = np.linalg.solve(
            hessian + weight_decay * np.eye(n_features), neg_gradient
        )
        weights += step
        if np.abs(step).max() < 1e-9:
            break
    return weights


def _bin() -> Column:
    return ((F.floor(F.col("strength") / BIN_WIDTH) + 0.5) * BIN_WIDTH).alias("centre")


def _histogram(bins_df: DataFrame) -> np.ndarray:
    """Collect histogram bins as one array per column, sorted by strength."""
    rows = collect_at_most(bins_df, int(2 * MAX_STRENGTH / BIN_WIDTH) + 1)
    return np.array(sorted(rows), float).reshape(-1, len(bins_df.columns)).T
