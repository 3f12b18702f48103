"""Predictions, confidences and losses computed from arrays of raw class scores (logits)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabkit.functions.cells import is_finite


def is_usable(scores: Column, n_classes: int) -> Column:
    """Return whether there is exactly one finite score per class. Never returns null."""
    return ((F.size(scores) == n_classes) & F.forall(scores, is_finite)).eqNullSafe(
        True
    )


def argmax(scores: Column) -> Column:
    """Return the zero-based index of the highest score, choosing the first on ties."""
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def confidence(scores: Column) -> Column:
    """Return the softmax probability of the highest-scoring class."""
    return 1 / _shifted_exp_sum(scores)


def cross_entropy(scores: Column, label: Column) -> Column:
    """Compute the loss ln(sum(exp(scores))) - scores[label], or null if `label` is null."""
    margin = F.array_max(scores).cast("double") - F.get(scores, label.cast("int"))
    return margin + F.log(_shifted_exp_sum(scores))


def _shifted_exp_sum(scores: Column) -> Column:
    """Compute sum(exp(score - max_score)). Subtracting the maximum prevents overflow."""
    max_score = F.array_max(scores).cast("double")
    return F.aggregate(
        scores, F.lit(0.0), lambda acc, score: acc + F.exp(score - max_score)
    )
