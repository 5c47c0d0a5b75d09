"""Distributed union-find over an edge list, using only DataFrame operations.

Each iteration applies all pending unions and path halving, as in Liu and Tarjan, "Simple Concurrent
Labeling Algorithms for Connected Components" (2019). The edge list never grows, and a node's
neighbours are never collected: their minimum is aggregated and joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.workspace import Workspace


def union_find(workspace: Workspace, edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to the ``root`` of its connected component."""
    pairs = edge_list.toDF("a", "b").filter("a != b")
    edges = workspace.save(
        pairs.selectExpr("greatest(a, b) AS node", "least(a, b) AS lower")
    )
    num_edges = edges.count()
    converged = num_edges == 0
    while not converged:
        parents = workspace.save(
            edges.groupBy("node").agg(F.min("lower").alias("parent")), num_edges
        )
        edges = workspace.save(_union_with_path_halving(edges, parents), num_edges)
        converged = edges.filter("moved").isEmpty()
    nodes = edges.selectExpr("explode(array(node, lower)) AS node", "lower AS root")
    return workspace.save(nodes.distinct(), num_edges)


def with_component_min(
    workspace: Workspace, roots: DataFrame, nodes: DataFrame, value_col: str
) -> DataFrame:
    """Add ``smallest``, the minimum of ``value_col`` over each node's connected component."""
    num_nodes = nodes.count()
    labeled = workspace.save(
        roots.join(nodes.select("node", value_col), "node"), num_nodes
    )
    minima = workspace.save(
        labeled.groupBy("root").agg(F.min(value_col).alias("smallest")), num_nodes
    )
    joined = nodes.join(
        labeled.join(minima, "root").select("node", "smallest"), "node", "left"
    )
    return joined.withColumn("smallest", F.coalesce("smallest", value_col))


def _union_with_path_halving(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Point each node and its lower neighbours at their minimum, then at that node's parent."""
    merged = edges.join(parents, "node").selectExpr(
        "IF(lower = parent, node, lower) AS node", "parent", "lower != parent AS united"
    )
    with_grandparents = merged.join(
        parents.toDF("parent", "grandparent"), "parent", "left"
    )
    return with_grandparents.groupBy(
        "node", F.coalesce("grandparent", "parent").alias("lower")
    ).agg(F.expr("any(united OR grandparent IS NOT NULL) AS moved"))
