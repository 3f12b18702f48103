"""Connected components of a near-duplicate graph.

`components` alternates the large-star and small-star steps of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). Neither step increases the edge count, and a chain of
n nodes converges in about log(n) iterations.
"""

from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabkit.llm.salting import join_salted, add_salt, salts
from tabkit.sources.output import Output


def components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for edges (node, other), labelling components by their smallest node.

    The smallest node has no row of its own. Each iteration writes its edges to shared storage:
    unlike a checkpoint, a table also resets Spark's size estimates, which every join multiplies.
    """
    scratch = Output.of_job(edges.sparkSession, "components", None)
    for iteration in count():
        edges = scratch.write_table(f"pass-{iteration}", _canonicalize_edges(edges))
        if _is_star_forest(edges):
            return edges.withColumnRenamed("other", "component")
        edges = _small_star(_large_star(edges))


def find_local_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Map each node from 0 to size - 1 to the smallest node in its connected component.

    This lets a task emit one edge per node instead of every pair it has found.
    """
    roots = np.arange(size)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the larger node to the smaller, dropping self-loops and duplicates."""
    endpoints = F.greatest("node", "other").alias("node"), F.least(
        "node", "other"
    ).alias("other")
    return edges.filter("node != other").select(*endpoints).distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = _symmetrize_edges(edges).groupBy("node")
    degrees = nodes.agg(F.min("other").alias("least"), F.count("*").alias("degree"))
    return degrees.filter("least < node AND degree > 1").count() == 0


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add a `least` column holding the minimum of each node and its neighbours."""
    edges = add_salt(edges, "other")
    min_neighbours = edges.groupBy("node").agg(
        F.least(F.min("other"), "node").alias("least"), salts()
    )
    return join_salted(edges, min_neighbours, ["node"])


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).filter(
        "other > node"
    )
    return larger_neighbours.selectExpr("other AS node", "least AS other").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return _with_min_neighbour(edges).selectExpr(
        "stack(2, node, least, other, least) AS (node, other)"
    )
