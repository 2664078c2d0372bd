"""Connected components of an edge list, each identified by its smallest node id."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from twofold.llm.staging import staged


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``id`` and ``component_id`` for each node of a two-column edge list, excluding each component's root.

    Each iteration takes a node's smallest neighbour as its parent and redirects every edge to the parents (Liu and
    Tarjan, 2019), halving the length of a chain. Minima are aggregated before the shuffle, and both sides of each join
    are materialized, which lets Spark split the skewed partition of a very large component.
    """
    edges = _build_edges(edge_list, *map(col, edge_list.columns))
    while True:
        parents = staged(
            edges.groupBy("high").agg(
                F.min("low").alias("parent"), count("*").alias("n")
            ),
            "parents",
        )
        low_parents = parents.select(
            col("high").alias("low"), col("parent").alias("above")
        )
        multi_parent_nodes = parents.where(col("n") > 1).select("high")
        if (
            multi_parent_nodes.isEmpty()
            and edges.join(low_parents, "low", "left_semi").isEmpty()
        ):
            return edges.select(
                col("high").alias("id"), col("low").alias("component_id")
            )
        joined = edges.join(parents, "high").join(low_parents, "low", "left")
        new_high = when(col("low") == col("parent"), col("high")).otherwise(
            col("parent")
        )
        edges = _build_edges(joined, new_high, coalesce("above", "low"))


def merge_components(components: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Incrementally update components with new edges. Only the affected components are recomputed."""

    def alias_components(side: str) -> DataFrame:
        return components.toDF(side, f"{side}_component")

    joined = (
        new_edges.toDF("one", "other")
        .join(alias_components("one"), "one", "left")
        .join(alias_components("other"), "other", "left")
    )
    endpoints = (
        coalesce(f"{side}_component", side).alias(side) for side in ("one", "other")
    )
    merged = connected_components(joined.select(*endpoints))
    remapped = components.join(
        merged.toDF("component_id", "merged_id"), "component_id", "left"
    )
    return remapped.select(
        "id", coalesce("merged_id", "component_id").alias("component_id")
    ).union(merged)


def union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Apply new edges to a task-local union-find in place. ``roots`` maps each row to its component's first row.

    This lets a task that finds many edges among its rows emit only one per row.
    """
    while True:
        roots_differ = roots[left] != roots[right]
        if not roots_differ.any():
            return
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _build_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    edges = df.where(src != dst).select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    return staged(edges.distinct(), "links")
