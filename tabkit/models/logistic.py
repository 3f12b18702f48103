"""L2-regularized logistic regression, solved to full precision so the weights can be interpreted.

Spark ML's solver stops when the loss plateaus, leaving small weights accurate to only a few
digits. Newton's method reaches full precision in about seven passes.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabkit.errors import ResultValidationError
from tabkit.models.arrays import to_matrix
from tabkit.models.summing import Sums, sum_over

_MAX_PASSES = 200


def fit_logistic_weights(
    patterns: DataFrame, features: Sequence[str], weight_decay: float
) -> list[float]:
    """Return the weights, then the intercept, minimizing mean log loss + weight_decay / 2 * |w|^2.

    `patterns` needs the columns in `features`, `positive` and `n_rows`, and should be checkpointed.
    Features are not scaled and the intercept is not penalized. Returns an empty list if either
    class is missing, since no optimum exists.
    """
    class_counts = [
        count for _, count in patterns.groupBy("positive").sum("n_rows").collect()
    ]
    if len(class_counts) < 2:
        return []
    train_df = patterns.select(
        F.array(*features).alias("features"), "positive", "n_rows"
    )
    decay = np.append(np.full(len(features), weight_decay), 0)
    weights = np.zeros_like(decay)
    step = np.zeros_like(decay)
    best_loss = np.inf
    for _ in range(_MAX_PASSES):
        candidate = weights - step
        sums = sum_over(train_df, _loss_gradient_hessian, candidate)
        means = {name: total / sum(class_counts) for name, total in sums.items()}
        loss = means["loss"] + decay @ candidate**2 / 2
        gradient = means["slope"] + decay * candidate
        # Backtracking line search: halve the step and retry if the loss increased.
        if loss > best_loss * (1 + 1e-12):
            step /= 2
            continue
        weights, best_loss = candidate, loss
        step = np.linalg.solve(means["curvature"] + np.diag(decay), gradient)
        if gradient @ step < 1e-16:
            return (weights - step).tolist()
    raise ResultValidationError(
        f"the regression did not converge in {_MAX_PASSES} passes"
    )


def _loss_gradient_hessian(
    batch: pa.RecordBatch, weights: np.ndarray
) -> Iterator[Sums]:
    x = np.column_stack(
        [to_matrix(batch["features"], len(weights) - 1), np.ones(batch.num_rows)]
    )
    count = np.asarray(batch["n_rows"])
    sign = np.where(batch["positive"], 1, -1)
    margin = sign * (x @ weights)
    loss = np.logaddexp(0, -margin)
    error_prob = np.exp(-np.logaddexp(0, margin))
    yield {
        "loss": count @ loss,
        "slope": x.T @ (-sign * count * error_prob),
        "curvature": (x.T * (count * error_prob * np.exp(-loss))) @ x,
    }
