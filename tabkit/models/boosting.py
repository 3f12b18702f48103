"""A global gradient-boosted tree forecaster, trained across all series with Spark ML.

Trees cannot extrapolate, but prices move beyond the training range. The model therefore predicts
the change from the last observed value, which stays in range.
"""

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabkit.functions.draws import DEFAULT_SEED

MAX_TREES = 200


def with_tree_inputs(samples: DataFrame, lookback: int) -> DataFrame:
    """Replace `history` with `last_value` and `inputs`, the earlier values minus `last_value`.

    The absolute level is not a feature: scaled training series always reverse at 0 and 1, and trees
    would predict the same for later prices. Checkpoint the result, as fitting reads it repeatedly.
    """
    deltas = (f"history[{i}] - last_value" for i in range(lookback - 1))
    features = array_to_vector(F.expr(f"array({', '.join(deltas)})"))
    with_last_df = samples.withColumn("last_value", F.element_at("history", -1))
    return with_last_df.withColumn("inputs", features).drop("history")


@dataclass(frozen=True)
class BoostedForecaster:
    """Forecasts from `with_tree_inputs` output. Predicts the last value if `model` is None."""

    model: GBTRegressionModel | None

    @classmethod
    def fit(
        cls, samples: DataFrame, max_trees: int = MAX_TREES, seed: int = DEFAULT_SEED
    ) -> "BoostedForecaster":
        """Fit on the 'train' segment, with early stopping on the 'val' segment.

        Without validation samples, early stopping is disabled and all `max_trees` are trained.
        """
        segment_counts = dict(samples.groupBy("segment").count().collect())
        if "train" not in segment_counts:
            return cls(None)
        estimator = GBTRegressor(
            featuresCol="inputs", labelCol="change", seed=seed, maxIter=max_trees
        )
        if "val" in segment_counts:
            estimator.setParams(validationIndicatorCol="validates", validationTol=1e-12)
        train_val_df = samples.filter("segment IN ('train', 'val')").selectExpr(
            "inputs", "target - last_value AS change", "segment = 'val' AS validates"
        )
        return cls(estimator.fit(train_val_df))

    @property
    def n_trees(self) -> int:
        return 0 if self.model is None else self.model.getNumTrees

    def transform(self, samples: DataFrame) -> DataFrame:
        """Add the `forecast` column."""
        if self.model is None:
            return samples.withColumn("forecast", F.col("last_value"))
        scored_df = self.model.transform(samples)
        return scored_df.selectExpr(
            *samples.columns, "last_value + prediction AS forecast"
        )
