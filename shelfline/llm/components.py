"""Cluster verified near-duplicate pairs into connected components without enumerating all pairs in a cluster."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, greatest, least

from shelfline.llm.batches import prepare_workers
from shelfline.operators.joins import salted_join
from shelfline.storage.scratch import stash

EDGE_SCHEMA = "node bigint, neighbour bigint"


def compute_spanning_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's edges to one per non-root node, pointing to the smallest node reachable from it."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = parent != np.arange(len(nodes))
    return nodes[is_non_root], nodes[parent[is_non_root]]


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Reduce ``(node, neighbour)`` edges to one per non-root node, pointing to its component's smallest node.

    Alternates two steps (based on Kiveris et al., "Connected Components in MapReduce and Beyond"). Edges
    are partitioned by their larger endpoint and contracted with ``compute_spanning_edges``; then each
    edge is redirected to its target's smallest neighbour. High-degree nodes only cause skew in the second
    step's join, which is salted. Takes a logarithmic number of iterations, each of which is materialised.
    """
    prepare_workers(edges.sparkSession)
    while True:
        oriented_edges = edges.select(
            greatest(*edges.columns).alias("node"), least(*edges.columns)
        )
        edges = stash(
            oriented_edges.repartition("node").mapInArrow(
                _contract_partition, EDGE_SCHEMA
            )
        )
        min_neighbours = edges.groupBy("node").agg(
            F.min("neighbour").alias("next"), count("*").alias("edges")
        )
        next_hops = salted_join(
            edges,
            min_neighbours.withColumnRenamed("node", "neighbour"),
            "neighbour",
            "left",
        )
        if (
            min_neighbours.filter("edges > 1")
            .select("next")
            .union(next_hops.select("next").dropna())
            .isEmpty()
        ):
            return edges
        edges = next_hops.select(
            "node", coalesce("next", "neighbour").alias("neighbour")
        )


def with_component_min(df: DataFrame, edges: DataFrame, order: Column) -> DataFrame:
    """Add ``first``: the minimum of ``order`` over the connected component of each row's ``node``.

    ``df`` is read several times, so it should be materialised. Handles skew in both nodes and components.
    """
    with_roots = salted_join(df, find_connected_components(edges), "node", "left")
    with_components = stash(
        with_roots.select(*df.columns, coalesce("neighbour", "node").alias("component"))
    )
    component_mins = with_components.groupBy("component").agg(
        F.min(order).alias("first")
    )
    return salted_join(with_components, component_mins, "component").select(
        *df.columns, "first"
    )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if all_batches := list(batches):
        endpoints = (
            column.to_numpy() for column in pa.Table.from_batches(all_batches).columns
        )
        yield pa.record_batch(
            list(compute_spanning_edges(*endpoints)), names=["node", "neighbour"]
        )
