"""Connected components: a distributed algorithm and an in-memory union-find for a single task."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.operators.joins import lookup_join
from tidemill.plans.workspace import materialize


def connected_components(df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    The input is an edge list with columns ``node`` and ``other``. In each iteration, a node takes
    its smallest neighbour as its parent. Its edge to the parent is redirected to the grandparent,
    and every other edge to the parents of both endpoints (Liu and Tarjan, 2019). The edge count
    therefore never grows, path lengths halve, and no adjacency list is collected in one place.
    """
    edges_df = _canonicalize_edges(df, F.col("node"), F.col("other"), moved=F.lit(True))
    while not edges_df.filter("moved").isEmpty():
        parents_df = materialize(edges_df.groupBy("high").agg(F.min("low")))
        joined_df = lookup_join(edges_df, parents_df.toDF("high", "of_high"), ["high"])
        joined_df = lookup_join(joined_df, parents_df.toDF("low", "of_low"), ["low"])
        is_parent_edge = F.col("low") == F.col("of_high")
        edges_df = _canonicalize_edges(
            joined_df,
            F.when(is_parent_edge, F.col("high")).otherwise(F.col("of_high")),
            F.coalesce("of_low", "low"),
            moved=~is_parent_edge | F.col("of_low").isNotNull(),
        )
    return edges_df.select(F.col("high").alias("node"), F.col("low").alias("root"))


def union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Merge edges into ``roots`` in place, mapping each index to the smallest in its component."""
    while (disconnected := roots[src] != roots[dst]).any():
        src = roots[src[disconnected]]
        dst = roots[dst[disconnected]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _canonicalize_edges(
    df: DataFrame, src: Column, dst: Column, moved: Column
) -> DataFrame:
    """Orient edges from ``high`` to ``low``, drop self-loops and duplicates, and materialize."""
    endpoints = F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    edges_df = df.filter(src != dst).select(*endpoints, moved.alias("moved"))
    return materialize(
        edges_df.groupBy("high", "low").agg(F.max("moved").alias("moved"))
    )
