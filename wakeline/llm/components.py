"""Distributed connected components for graphs that are too large for one machine."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.operators.sizing import prepare_lookup_side
from wakeline.workspace import materialize

EDGE_SCHEMA = "node long, root long"


def find_local_roots(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of a graph that fits in one task, and the smallest node in each node's component."""
    nodes, endpoints = np.unique(np.stack([left, right]), return_inverse=True)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[roots]


def build_spanning_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Return a minimal set of ``EDGE_SCHEMA`` rows with the same connectivity as the given edges."""
    nodes, roots = find_local_roots(left, right)
    return pa.record_batch(
        {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Given (``node``, ``root``) edges, map each node to the smallest node in its component, omitting self-mappings.

    Large-star and small-star steps (Kiveris et al., 2014) alternate until every component is a star. Each step is a
    min aggregation and a join, so no node's adjacency list is ever collected in memory.
    """
    node = F.col("node")
    root = F.col("root")
    min_neighbor = F.col("least")
    edges_df = materialize(
        edges_df.select(node, root).distinct().mapInArrow(_contract, EDGE_SCHEMA)
    )
    while not _is_star_forest(edges_df):
        parent_lookup_df = prepare_lookup_side(
            edges_df.groupBy(node)
            .agg(F.min(root).alias("least"))
            .withColumnRenamed("node", "root")
        )
        edges_df = edges_df.join(parent_lookup_df, "root", "left").select(
            node, F.coalesce(min_neighbor, root).alias("root")
        )
        min_neighbors_df = edges_df.groupBy(node).agg(F.min(root).alias("least"))
        rewired_df = edges_df.join(min_neighbors_df, "node").select(
            F.when(root == min_neighbor, node).otherwise(root), min_neighbor
        )
        edges_df = materialize(
            rewired_df.toDF("node", "root")
            .distinct()
            .mapInArrow(_contract, EDGE_SCHEMA)
        )
    return edges_df


def _contract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield build_spanning_edges(batch["node"].to_numpy(), batch["root"].to_numpy())


def _is_star_forest(edges_df: DataFrame) -> bool:
    endpoints_df = edges_df.select(
        F.posexplode(F.array("root", "node")).alias("is_leaf", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("is_leaf").alias("is_leaf"), F.count("*").alias("edges")
    )
    return (
        degrees_df.filter((F.col("is_leaf") == 1) & (F.col("edges") > 1)).count() == 0
    )
