"""Binary Spark ML classifiers over a small number of discrete features.

Models are fitted on pre-aggregated patterns (see `tabkit.operators.patterns`) with one column per
feature and the boolean label `positive`, so training iterations never scan the raw rows.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Model
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabkit.errors import InputError, SizeLimitExceededError
from tabkit.functions.draws import DEFAULT_SEED
from tabkit.operators.patterns import count_patterns
from tabkit.runtime import run_concurrently, checkpoint_df

KINDS = ("logistic_regression", "decision_tree", "random_forest")

LOGISTIC_ITERATIONS = 10
TREE_DEPTH = 5
FOREST_TREES = 50

# Trees keep a histogram per node with one bin per category, so higher cardinality is rejected.
MAX_CATEGORIES = 100_000
# Lower bound on maxBins, which limits the candidate splits of a numeric feature.
MIN_BINS = 256

FOREST_ROWS = 1_000_000
_DRAWS_PER_TASK = 4096

_COLUMNS = {"featuresCol": "_vector", "labelCol": "_label", "weightCol": "n_rows"}

# Ordered mapping of feature column to cardinality, or None for numeric features.
Arities = Mapping[str, int | None]
# Like Arities, but with the sorted categories seen during training.
Categories = Mapping[str, Sequence[int] | None]


@dataclass(frozen=True)
class FitConfig:
    """Classifier training settings.

    A random forest bootstraps individual examples for each tree. `forest_rows` caps that cost: with
    k times as many examples, identical ones are sampled in groups of k. 0 disables the cap.
    """

    seed: int = DEFAULT_SEED
    forest_rows: int = FOREST_ROWS


@dataclass(frozen=True)
class Classifier:
    """A fitted model and its input features. `model` is None if the training data was empty."""

    model: Model | None
    categories: Categories

    def transform(self, df: DataFrame) -> DataFrame:
        """Add `chance`, the positive class probability, which is 0.5 if there is no model.

        Rows with a null feature do not fail the job, but their probability is meaningless.
        """
        if self.model is None:
            return df.withColumn("chance", F.lit(0.5))
        if isinstance(self.model, LogisticRegressionModel):
            # Score with a column expression to stay in codegen and avoid a vector per row.
            coefficients = zip(
                self.categories, self.model.coefficients.toArray().tolist(), strict=True
            )
            log_odds = (
                sum(F.col(name) * weight for name, weight in coefficients)
                + self.model.intercept
            )
            return df.withColumn("chance", 1 / (1 + F.exp(-log_odds)))
        vector = array_to_vector(inputs(self.categories))
        return (
            self.model.transform(df.withColumn("_vector", vector))
            .withColumn("chance", vector_to_array("probability")[1])
            .drop("_vector", "rawPrediction", "probability", "prediction")
        )


def fit_classifiers(
    kinds: Sequence[str],
    patterns: DataFrame,
    arities: Arities,
    fitting: FitConfig = FitConfig(),
) -> list[Classifier]:
    """Fit the requested KINDS concurrently. Trees treat features with an arity as categorical."""
    if unknown := set(kinds) - set(KINDS):
        raise InputError(f"a classifier must be one of {KINDS}, got {sorted(unknown)}")
    training = checkpoint_df(count_patterns(patterns, [*arities, "positive"]))
    if training.isEmpty():
        return [Classifier(None, dict.fromkeys(arities))] * len(kinds)
    fit_jobs = (
        partial(_fit_estimator, kind, training, arities, fitting) for kind in kinds
    )
    return run_concurrently(patterns.sparkSession, *fit_jobs)


def fit_classifier(
    kind: str, patterns: DataFrame, arities: Arities, fitting: FitConfig = FitConfig()
) -> Classifier:
    """Fit a single classifier. `kind` must be one of KINDS."""
    return fit_classifiers([kind], patterns, arities, fitting)[0]


def inputs(categories: Categories) -> Column:
    """Assemble the feature array, filling nulls with zero because Spark ML rejects them.

    Categories are encoded as their index among the training categories. Unseen categories share
    one extra index at the end.
    """
    feature_exprs = []
    for name, levels in categories.items():
        expr = f"ifnull({name}, 0)"
        if levels is not None:
            # Frequent categories come first and already equal their index, so few rows need a lookup.
            n_unchanged = sum(idx == category for idx, category in enumerate(levels))
            position = f"array_position(from_json('{list(levels)}', 'array<long>'), bigint({expr}))"
            expr = f"if({expr} < {n_unchanged}, {expr}, pmod({position} - 1, {len(levels) + 1}))"
        feature_exprs.append(expr)
    return F.expr(f"CAST(array({', '.join(feature_exprs)}) AS array<double>)")


def _fit_estimator(
    kind: str, training: DataFrame, arities: Arities, fitting: FitConfig
) -> Classifier:
    if kind == "logistic_regression":
        estimator = LogisticRegression(maxIter=LOGISTIC_ITERATIONS, **_COLUMNS)
        categories = dict.fromkeys(arities)
        return Classifier(estimator.fit(_to_ml_input(training, categories)), categories)

    categories, n_patterns, n_rows = _summarize_patterns(training, arities)
    max_arity = max(len(levels or ()) for levels in categories.values()) + 1
    tree_params = {
        "maxDepth": TREE_DEPTH,
        "maxBins": max(max_arity, MIN_BINS),
        "seed": fitting.seed,
    }
    if kind == "decision_tree":
        estimator = DecisionTreeClassifier(**tree_params, **_COLUMNS)
    else:
        estimator = RandomForestClassifier(
            numTrees=FOREST_TREES, **tree_params, **_COLUMNS
        )
        training = _draws(training, n_rows, min(fitting.forest_rows or n_rows, n_rows))
    if n_patterns < max_arity:
        # Spark ML rejects features with more categories than rows, so split each row into two
        # half-weight rows.
        training = training.withColumn(
            "n_rows", F.expr("explode(array_repeat(n_rows / 2, 2))")
        )
    return Classifier(estimator.fit(_to_ml_input(training, categories)), categories)


def _summarize_patterns(
    patterns: DataFrame, arities: Arities
) -> tuple[Categories, int, int]:
    """Return the observed categories, the pattern count and the underlying row count."""
    values = F.array(
        *(F.col(name) if arity else F.lit(0) for name, arity in arities.items())
    )
    value_counts = (
        patterns.select(F.posexplode(values.cast("array<long>")), "n_rows")
        .groupBy("pos", "col")
        .agg(F.count("*").alias("n_patterns"), F.sum("n_rows").alias("n_rows"))
        .take(MAX_CATEGORIES + 1)
    )
    if len(value_counts) > MAX_CATEGORIES:
        raise SizeLimitExceededError(
            f"trees cannot tell more than {MAX_CATEGORIES} categories apart"
        )
    categories = {
        name: arity and sorted(row.col for row in value_counts if row.pos == position)
        for position, (name, arity) in enumerate(arities.items())
    }
    first_feature = [row for row in value_counts if row.pos == 0]
    return (
        categories,
        sum(row.n_patterns for row in first_feature),
        sum(row.n_rows for row in first_feature),
    )


def _draws(patterns: DataFrame, n_rows: int, target_rows: int) -> DataFrame:
    """Expand patterns into about `target_rows` weighted rows.

    Partitioning and order are deterministic, so seeded sampling is reproducible on any cluster.
    """
    columns = [name for name in patterns.columns if name != "n_rows"]
    chunk_size = f"int(least(copies - run * {_DRAWS_PER_TASK}, {_DRAWS_PER_TASK}))"
    return (
        patterns.withColumn("copies", F.ceil(F.col("n_rows") * (target_rows / n_rows)))
        .withColumn(
            "run", F.expr(f"explode(sequence(0, (copies - 1) div {_DRAWS_PER_TASK}))")
        )
        .repartition(math.ceil(target_rows / _DRAWS_PER_TASK), *columns, "run")
        .sortWithinPartitions(*columns, "run")
        .selectExpr(
            *columns, f"explode(array_repeat(n_rows / copies, {chunk_size})) AS n_rows"
        )
    )


def _to_ml_input(patterns: DataFrame, categories: Categories) -> DataFrame:
    """Build Spark ML feature, label and weight columns, with metadata for categorical features."""
    attrs = {"nominal": [], "numeric": []}
    for position, (name, levels) in enumerate(categories.items()):
        if levels is None:
            attrs["numeric"].append({"idx": position, "name": name})
        else:
            attrs["nominal"].append(
                {"idx": position, "name": name, "num_vals": len(levels) + 1}
            )
    feature_meta = {
        "num_attrs": len(categories),
        "attrs": {k: v for k, v in attrs.items() if v},
    }
    label_meta = {"type": "nominal", "num_vals": 2}
    return patterns.select(
        array_to_vector(inputs(categories)).alias(
            "_vector", metadata={"ml_attr": feature_meta}
        ),
        F.col("positive")
        .cast("double")
        .alias("_label", metadata={"ml_attr": label_meta}),
        "n_rows",
    )
