"""Distributed union-find using only DataFrame operations.

Each iteration hooks every node to its smallest neighbour, applies path halving to the resulting
forest and rewires the remaining edges to the parents of their endpoints (Liu and Tarjan, "Simple
concurrent labeling algorithms for connected components", 2019). The edge count never increases, and
the number of iterations is logarithmic in the longest path. No task holds an entire component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, greatest, inline, least, when

from reelwise.llm.columns import make_struct
from reelwise.operators.lookups import Dimension, FactTable
from reelwise.sources.folders import ScratchStorage


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge with its smallest reachable node, as ``component``.

    ``raw_edges`` has two columns of the same orderable type. Edges are undirected and may be
    duplicated; self-loops and edges with a null endpoint are ignored.
    """
    with ScratchStorage() as scratch:
        edges = scratch.store(_orient_edges(raw_edges.toDF("one", "other")))
        while True:
            parents, n_unconverged = scratch.store_counted(
                _parents(edges), ~col("settled")
            )
            if not n_unconverged:
                return scratch.keep(parents).select(
                    "node", col("parent").alias("component")
                )
            previous_edges, edges = edges, scratch.store(
                _shortcut_edges(edges, parents)
            )
            scratch.release(previous_edges, parents)


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoints = greatest("one", "other").alias("high"), least("one", "other").alias(
        "low"
    )
    return edges.where(col("one") != col("other")).select(*endpoints)


def _parents(edges: DataFrame) -> DataFrame:
    """Compute each node's ``parent``, ``degree`` and ``settled`` convergence flag.

    A node is settled if it is a root or a leaf with one neighbour, as is every node of a star.
    """
    high = col("high")
    low = col("low")
    node = col("node")
    symmetric_edges = array(
        make_struct(node=high, neighbour=low), make_struct(node=low, neighbour=high)
    )
    min_neighbour = F.min("neighbour")
    return (
        edges.select(inline(symmetric_edges))
        .groupBy("node")
        .agg(
            least(node, min_neighbour).alias("parent"),
            ((min_neighbour > node) | (min_neighbour == F.max("neighbour"))).alias(
                "settled"
            ),
            count("*").alias("degree"),
        )
    )


def _shortcut_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Redirect parent edges to the grandparent, and other edges to their endpoints' parents."""
    parents = parents.select("node", "parent", "degree")
    parent_lookups = (
        Dimension(
            parents.toDF(side, f"{side}_parent", f"n_{side}"),
            [side],
            counts=f"n_{side}",
        )
        for side in ("high", "low")
    )
    is_parent_edge = col("low") == col("high_parent")
    src = when(is_parent_edge, col("high")).otherwise(col("high_parent")).alias("one")
    dst = col("low_parent").alias("other")
    return _orient_edges(FactTable(edges).lookup(*parent_lookups).select(src, dst))
