"""Tests for model numerics and for model training and inference on Spark."""

import random

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from tabkit.errors import SizeLimitExceededError
from tabkit.models import classifiers
from tabkit.models.boosting import BoostedForecaster, with_tree_inputs
from tabkit.models.classifiers import FitConfig, fit_classifier
from tabkit.runtime import create_small_df


def numeric_gradient(loss_fn, weights: np.ndarray) -> np.ndarray:
    deltas = 1e-6 * np.eye(len(weights))
    return np.array(
        [(loss_fn(weights + d)[0] - loss_fn(weights - d)[0]) / 2e-6 for d in deltas]
    )


@pytest.fixture
def sawtooth(spark):
    """Return noisy period-4 sawtooth samples whose targets are predictable from their history."""
    values = (
        np.arange(1500) % 4 / 4 + np.random.default_rng(0).normal(0, 0.02, 1500)
    ).tolist()
    segments = ["train"] * 900 + ["val"] * 300 + ["test"] * 300
    rows = [(segments[t], values[t - 4 : t], values[t]) for t in range(4, 1500)]
    schema = "segment string, history array<double>, target double"
    return with_tree_inputs(
        create_small_df(spark, rows, schema).coalesce(1), lookback=4
    )


def test_boosting_beats_naive_baseline_and_stops_early(sawtooth):
    model = BoostedForecaster.fit(sawtooth)
    forecast_df = model.transform(sawtooth.filter("segment = 'test'"))
    mse_exprs = (f"avg(pow({name} - target, 2))" for name in ("forecast", "last_value"))
    mse, naive_mse = forecast_df.selectExpr(*mse_exprs).first()
    assert mse < 0.02 * naive_mse and 1 < model.n_trees < 200


def test_boosting_without_validation_data_fits_max_trees(sawtooth):
    assert (
        BoostedForecaster.fit(sawtooth.filter("segment != 'val'"), max_trees=4).n_trees
        == 4
    )


@pytest.mark.parametrize("kind", ["decision_tree", "random_forest"])
def test_trees_handle_high_cardinality_features_up_to_limit(spark, kind, monkeypatch):
    columns = "id * 3 AS area", "id % 7 < 3 AS positive", "20L AS n_rows"
    patterns = spark.range(600).selectExpr(*columns)
    scored_df = fit_classifier(kind, patterns, {"area": 1800}).transform(patterns)
    assert scored_df.filter("(chance > 0.5) = positive").count() == 600
    monkeypatch.setattr(classifiers, "MAX_CATEGORIES", 599)
    with pytest.raises(SizeLimitExceededError):
        fit_classifier(kind, patterns, {"area": 1800})


def test_forest_bootstraps_individual_examples_up_to_row_limit(spark):
    patterns = spark.range(2).selectExpr(
        "0 AS area", "id = 1 AS positive", "10000L AS n_rows"
    )

    def tree_std(forest_rows: int) -> float:
        forest = fit_classifier(
            "random_forest", patterns, {"area": 2}, FitConfig(1, forest_rows)
        )
        return np.std(
            [
                tree.predictProbability(Vectors.dense(0))[1]
                for tree in forest.model.trees
            ]
        )

    assert tree_std(0) == tree_std(20_000) == pytest.approx(0.5 / 20_000**0.5, rel=0.3)
    assert tree_std(200) == pytest.approx(0.5 / 200**0.5, rel=0.3)
