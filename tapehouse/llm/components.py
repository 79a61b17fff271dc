"""Distributed connected components for graphs too large for a single machine.

Small-star and large-star steps alternate until every component is a star centred on its minimum node
(Kiveris et al., SoCC 2014). Each step is an aggregation and a join that Spark can split across
tasks, so no single task has to collect all neighbours of a high-degree node.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.llm.corpus import materialize
from tapehouse.operators.rows import lookup_join


def local_component_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce an in-memory edge list to one edge per non-root node, pointing to its component's minimum node."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_root_mask = roots != np.arange(len(nodes))
    return nodes[non_root_mask], nodes[roots[non_root_mask]]


def _with_min_neighbour(edges_df: DataFrame, join_key: str) -> DataFrame:
    return lookup_join(
        edges_df,
        edges_df.groupBy(F.col("high").alias(join_key)).agg(
            F.min("low").alias("lowest")
        ),
        [join_key],
        "left",
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    return _with_min_neighbour(edges_df, "high").selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    return _with_min_neighbour(edges_df, "low").selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    endpoints_df = edges_df.selectExpr("stack(2, high, 1, low, 0) AS (node, upward)")
    return (
        endpoints_df.groupBy("node")
        .agg(F.expr("sum(upward) + max(1 - upward) AS roles"))
        .filter("roles > 1")
        .count()
        == 0
    )


def find_component_roots(edges_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the component's minimum. Edges must satisfy ``high > low``."""
    edges_df = materialize(edges_df.distinct(), "links")
    while not _is_star_forest(edges_df):
        edges_df = materialize(_large_star(_small_star(edges_df)).distinct(), "links")
    return edges_df.selectExpr("high AS node", "low AS root")
