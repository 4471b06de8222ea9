"""Exact-duplicate grouping and connected components for the similarity joins."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    struct,
    when,
)

from stocktally.operators.joins import adaptive_skew_join
from stocktally.sources.scratch import Workspace

# Tasks emit this instead of their matched pairs: one row per linked node, with a reachable node and its link count.
FOREST_SCHEMA = "node long, root long, links long"


def group_exact_duplicates(df: DataFrame) -> DataFrame:
    """Return one row per ``node`` with its ``fingerprint`` group's minimum node (``representative``) and size (``copies``).

    Rows that share a node are deduplicated by keeping the maximum, comparing the other columns in order.
    Rows with a null node are dropped, and a row with a null fingerprint forms its own group.
    """
    nodes = df.filter(col("node").isNotNull()).groupBy("node")
    nodes = nodes.agg(F.max(struct(*df.drop("node").columns)).alias("chosen")).select(
        "node", "chosen.*"
    )
    groups_df = nodes.groupBy("fingerprint").agg(
        F.min("node").alias("representative"), count("*").alias("copies")
    )
    return adaptive_skew_join(nodes, groups_df, ["fingerprint"], "left").withColumns(
        {
            "representative": coalesce("representative", "node"),
            "copies": coalesce("copies", lit(1)),
        }
    )


def build_spanning_forest(
    nodes: np.ndarray, copies: np.ndarray, left: np.ndarray, right: np.ndarray
) -> pa.Table:
    """Reduce one task's edges, given as indices into the ascending ``nodes``, to one row per linked node."""
    link_counts = np.bincount(left, copies[right], len(nodes)) + np.bincount(
        right, copies[left], len(nodes)
    )
    root = np.arange(len(nodes))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root[root], root):
            root = root[root]
        unmerged = root[left] != root[right]
        left = root[left[unmerged]]
        right = root[right[unmerged]]
    has_links = link_counts > 0
    return pa.table(
        {
            "node": nodes[has_links],
            "root": nodes[root[has_links]],
            "links": link_counts[has_links].astype(np.int64),
        }
    )


def with_components(
    members_df: DataFrame, forests_df: DataFrame, workspace: Workspace
) -> DataFrame:
    """Add ``n_links`` and ``component_id`` to the output of :func:`group_exact_duplicates`.

    ``forests_df`` holds the materialized spanning forests over the group representatives.
    """
    link_counts_df = forests_df.select("node", "links", col("node").alias("root"))
    components = link_counts_df.unionByName(
        connected_components(forests_df, workspace), allowMissingColumns=True
    )
    components = components.groupBy(col("node").alias("representative"))
    components = components.agg(
        F.sum("links").alias("links"), F.min("root").alias("root")
    )
    return adaptive_skew_join(
        members_df, components, ["representative"], "left"
    ).select(
        *members_df.columns,
        (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        coalesce("root", "representative").alias("component_id"),
    )


def connected_components(edges_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Given (``node``, ``root``) edges, map each node to its component's minimum as ``root``, omitting the minimum itself.

    Alternates large-star and small-star steps until the graph is a star forest (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014). The edge count never grows, and long chains converge in a
    logarithmic number of iterations.
    """
    edges_df = edges_df.select(
        greatest("node", "root").alias("node"), least("node", "root").alias("root")
    )
    edges_df = workspace.store(edges_df.filter(col("node") != col("root")).distinct())
    while not _is_star_forest(edges_df):
        edges_df = workspace.store(_small_star(_large_star(edges_df)))
    return edges_df


def _get_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    min_neighbours_df = _get_min_neighbours(edges_df).withColumnRenamed("node", "root")
    return adaptive_skew_join(edges_df, min_neighbours_df, ["root"], "left").select(
        "node", coalesce("smallest", "root").alias("root")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    relinked_node = when(col("root") == col("smallest"), col("node")).otherwise(
        col("root")
    )
    joined_df = adaptive_skew_join(
        edges_df, _get_min_neighbours(edges_df), ["node"], "inner"
    )
    return joined_df.select(
        relinked_node.alias("node"), col("smallest").alias("root")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints_df = edges_df.select(
        posexplode(array("root", "node")).alias("is_larger", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("is_larger").alias("is_larger"), count("*").alias("degree")
    )
    return degrees_df.filter((col("is_larger") == 1) & (col("degree") > 1)).isEmpty()
