"""Extract one rule per leaf from a fitted decision tree."""

import math
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tabkit.models.classifiers import Classifier, inputs
from tabkit.runtime import collect_at_most, create_small_df
from tabkit.sources.output import Output


class _Condition(NamedTuple):
    """A path's constraint on one feature: above < value <= up_to, and in `categories` if set."""

    above: float
    up_to: float
    categories: list[float] | None


def extract_leaf_rules(
    tree: Classifier, patterns_df: DataFrame, output: Output
) -> DataFrame:
    """Return `allowed`, `n_rows` and `n_positive` for each leaf reached by `patterns_df`.

    `allowed` lists each feature's observed values that satisfy the path's conditions. The tree is
    written to `output` because Spark ML exposes its nodes to Python only through the saved model.
    """
    spark = patterns_df.sparkSession
    if tree.model is None:
        return create_small_df(
            spark, [], "allowed array<array<double>>, n_rows long, n_positive long"
        )
    nodes_df = spark.read.parquet(output.write_model("tree", tree.model) + "/data")
    nodes = {node.id: node for node in collect_at_most(nodes_df, tree.model.numNodes)}
    root_conditions = [
        _Condition(
            -math.inf,
            math.inf,
            categories and [float(i) for i in range(len(categories) + 1)],
        )
        for categories in tree.categories.values()
    ]
    # One row per leaf and feature, so the size is bounded by the tree depth.
    conditions_df = create_small_df(
        spark,
        (
            (leaf_index, feature_index, *condition)
            for leaf_index, path in enumerate(
                _iter_leaf_paths(nodes, 0, root_conditions)
            )
            for feature_index, condition in enumerate(path)
        ),
        "leaf double, slot int, above double, up_to double, categories array<double>",
    )

    features = F.array(*tree.categories).cast("array<double>")
    value_input_pairs = F.arrays_zip(
        features.alias("value"), inputs(tree.categories).alias("input")
    )
    values_df = patterns_df.select(
        F.posexplode(value_input_pairs).alias("slot", "col")
    ).select("slot", "col.*")
    allowed_df = (
        values_df.distinct()
        .join(F.broadcast(conditions_df), "slot")
        .filter("input > above AND input <= up_to")
        .filter("categories IS NULL OR array_contains(categories, input)")
        .groupBy("leaf", "slot")
        .agg(F.sort_array(F.collect_list("value")).alias("values"))
        .groupBy("leaf")
        .agg(
            F.sort_array(F.collect_list(F.struct("slot", "values")))["values"].alias(
                "allowed"
            )
        )
    )
    leaf_classifier = Classifier(tree.model.copy().setLeafCol("leaf"), tree.categories)
    leaf_counts_df = (
        leaf_classifier.transform(patterns_df)
        .groupBy("leaf")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.expr("sum(if(positive, n_rows, 0)) AS n_positive"),
        )
    )
    return allowed_df.join(leaf_counts_df, "leaf").drop("leaf")


def _iter_leaf_paths(
    nodes: dict[int, Row], node_id: int, path: list[_Condition]
) -> Iterator[list[_Condition]]:
    """Yield the conditions for each leaf under `node_id`, in Spark ML's left-to-right order."""
    node = nodes[node_id]
    if node.leftChild < 0:
        yield path
        return
    feature_index = node.split.featureIndex
    split_values = node.split.leftCategoriesOrThreshold
    current = path[feature_index]
    if node.split.numCategories < 0:
        left = current._replace(up_to=min(current.up_to, split_values[0]))
        right = current._replace(above=max(current.above, split_values[0]))
    else:
        left = current._replace(
            categories=[c for c in current.categories if c in split_values]
        )
        right = current._replace(
            categories=[c for c in current.categories if c not in split_values]
        )
    for child_id, condition in ((node.leftChild, left), (node.rightChild, right)):
        yield from _iter_leaf_paths(
            nodes,
            child_id,
            [*path[:feature_index], condition, *path[feature_index + 1 :]],
        )
