"""Distributed connected components, computed without collecting edges to the driver."""

import numpy as np
from pyspark.sql import DataFrame

from homestand.frames import aggregate
from homestand.llm.grouping import lookup
from homestand.sources.storage import Store


def connected_components(edges: DataFrame, checkpoint: Store) -> DataFrame:
    """Return ``(id, root)`` for each non-root node, where ``root`` is the smallest id in its component.

    ``edges`` has two id columns. Edge direction, duplicates, self-loops and edges with a null endpoint are ignored.

    Implements the connect, shortcut and alter scheme of Liu and Tarjan (2019). In each iteration, every node takes
    its smallest neighbour as its parent. Its parent edge is redirected to the grandparent, and every other edge to
    the parents of its endpoints. The edge count never grows and path lengths halve until only stars remain. Each
    iteration is saved with ``checkpoint``, so losing an executor requires recomputing at most one.
    """
    edges = checkpoint(_normalize_edges(edges))
    while not (inner_nodes := checkpoint(_find_inner_nodes(edges))).isEmpty():
        with_id_parent = lookup(edges, inner_nodes.toDF("id", "id_parent"), "id")
        with_parents = lookup(
            with_id_parent, inner_nodes.toDF("root", "root_parent"), "root"
        )
        updated_edges = with_parents.selectExpr(
            "if(id_parent < root, id_parent, id)", "coalesce(root_parent, root)"
        )
        edges = checkpoint(_normalize_edges(updated_edges))
    return edges


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS id", "least(a, b) AS root")
        .distinct()
    )


def _find_inner_nodes(edges: DataFrame) -> DataFrame:
    """Return the nodes that are neither the centre nor a leaf of a star, with their parents."""
    adjacency = edges.selectExpr("stack(2, id, root, root, id) AS (node, neighbour)")
    nodes = aggregate(
        adjacency, ["node"], "min(neighbour) AS parent", "count(*) AS degree"
    )
    return nodes.filter("parent < node AND degree > 1").drop("degree")


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge edges in place into ``roots``, a task-local union-find array of each component's smallest index.

    Emitting each node's root instead of the edges lets a task represent the components with one row per member.
    """
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
