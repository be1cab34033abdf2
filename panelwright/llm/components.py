"""Distributed connected components for graphs that may not fit on one machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least

from panelwright.llm.batches import (
    Batches,
    Columns,
    buffer_batches,
    map_batches,
    numbers,
)
from panelwright.operators.lookup import salted_join
from panelwright.sources.scratch import ScratchDirectory

EDGE_SCHEMA = "node long, root long"
EDGES_PER_TASK = 500_000

_CONTRACTION_BATCH_BYTES = 16 * 2**20


def connected_components(
    edges_df: DataFrame, scratch: ScratchDirectory, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node id in its component.

    ``edges_df`` holds undirected edges in the same two columns. Alternating large-star and
    small-star steps (Kiveris et al., 2014) attach nodes to their minimum neighbour until every
    component is a star. Each task also contracts its edges locally. Larger partitions save more
    iterations, so small ones are first coalesced to about ``links_per_task`` edges.
    """
    initial_df = scratch.save(_contract_edges(edges_df))
    edges_df = scratch.save(
        _contract_edges(initial_df.coalesce(initial_df.count() // links_per_task + 1))
    )
    scratch.release(initial_df)
    while True:
        bidirectional_df = edges_df.union(edges_df.select("root", "node"))
        nodes_df = scratch.save(_aggregate_neighbours(bidirectional_df))
        if nodes_df.where("least < node and count > 1").isEmpty():
            scratch.release(nodes_df)
            return edges_df
        large_star_df = (
            salted_join(
                bidirectional_df.where("root > node"),
                nodes_df,
                ["node"],
                counts=nodes_df,
            )
            .select(col("root").alias("node"), least("node", "least").alias("root"))
            .distinct()
        )
        contracted_df = scratch.save(_contract_edges(large_star_df))
        scratch.release(edges_df, nodes_df)

        nodes_df = scratch.save(_aggregate_neighbours(contracted_df))
        small_star_df = (
            salted_join(
                contracted_df, nodes_df.where("count > 1"), ["node"], counts=nodes_df
            )
            .select("root", "least")
            .union(nodes_df.select("node", "least"))
            .toDF("node", "root")
            .distinct()
        )
        edges_df = scratch.save(_contract_edges(small_star_df))
        scratch.release(contracted_df, nodes_df)


def stars(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Contract edges in memory, linking each non-root node to its component's minimum node."""
    nodes, edges = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = edges.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        edges = parent[edges]
    is_child = parent != np.arange(len(nodes))
    return nodes[is_child], nodes[parent[is_child]]


def _aggregate_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(
        F.min("root").alias("least"), count("*").alias("count")
    )


def _contract_edges(edges_df: DataFrame) -> DataFrame:
    return map_batches(edges_df, _contract_batches, EDGE_SCHEMA)


def _contract_batches(batches: Batches) -> Iterator[Columns]:
    for buffer in buffer_batches(batches, _CONTRACTION_BATCH_BYTES):
        yield stars(*numbers(pa.concat_batches(buffer), "node", "root"))
