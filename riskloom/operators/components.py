"""Distributed connected components for graphs of any size and topology."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.lookups import Lookup, join_lookups, get_max_group_rows
from riskloom.sources.scratch import materialize, materialize_with_metrics

# Approximate limit on the number of edges that a task buffers for local contraction.
MAX_EDGES_IN_MEMORY = 2_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column integer edge list to its component's ``smallest`` node, which itself has no row.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (SoCC 2014), so the number of iterations is logarithmic in path length. Neighbourhoods are aggregated and never
    collected into adjacency lists, and each task also contracts its own edges locally.
    """
    edges = edges.toDF("node", "other").selectExpr("bigint(node)", "bigint(other)")
    while True:
        edges = _shortened(edges)
        if _has_converged(edges):
            return edges.toDF("node", "smallest")
        edges = _small_star(materialize(_large_star(edges)))


def contract_to_stars(edges: np.ndarray) -> pa.RecordBatch:
    """Contract an in-memory edge list so that each node links directly to the smallest node in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(-1, 2)
    roots = np.arange(len(nodes))
    while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
        np.minimum.at(roots, endpoints.max(axis=1), endpoints.min(axis=1))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        endpoints = roots[endpoints]
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[has_parent], "other": nodes[roots[has_parent]]}
    )


def _shortened(edges: DataFrame) -> DataFrame:
    """Contract the edges in each partition, coalescing small partitions first so that each task can contract more."""
    edges, metrics = materialize_with_metrics(edges.distinct(), edges=F.count("*"))
    num_partitions = metrics.edges // get_max_group_rows(edges.sparkSession) + 1
    return materialize(
        edges.coalesce(num_partitions)
        .mapInArrow(_contract_partition, "node bigint, other bigint")
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of its neighbourhood. Edges point to their smaller endpoint."""
    min_neighbours = Lookup.of(
        edges.groupBy(F.col("node").alias("other")).agg(
            F.min("other").alias("smallest")
        ),
        "other",
    )
    return join_lookups(edges, min_neighbours).select(
        "node", F.coalesce("smallest", "other").alias("other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    min_neighbours = Lookup.of(
        edges.groupBy("node").agg(F.min("other").alias("smallest")), "node"
    )
    return join_lookups(edges, min_neighbours).selectExpr(
        "if(other = smallest, node, other) AS node", "smallest AS other"
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every component is a star, meaning that no node with an outgoing edge has any other edge."""
    endpoints = edges.selectExpr("stack(2, node, true, other, false) AS (node, leads)")
    return (
        endpoints.groupBy("node")
        .agg(F.expr("any(leads) AND count(*) > 1 AS open"))
        .filter("open")
        .isEmpty()
    )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, edge_count = [], 0
    for batch in batches:
        buffer.append(np.column_stack([column.to_numpy() for column in batch.columns]))
        edge_count += batch.num_rows
        if edge_count >= MAX_EDGES_IN_MEMORY:
            yield contract_to_stars(np.concatenate(buffer))
            buffer, edge_count = [], 0
    if edge_count:
        yield contract_to_stars(np.concatenate(buffer))
