"""Distributed connected components for graphs too large for one machine.

Uses randomised contraction (Bögeholz, Brand and Todor, 2020, "In-database connected component
analysis"). Nodes get random ranks, and each is merged into its representative: the lowest-ranked
node it is known to reach. The edges between representatives form the next, smaller graph, until
the remainder fits in one partition. The edge count never grows, the expected number of iterations
is logarithmic, and a task holds one bounded chunk of edges at a time rather than a node's full
adjacency list.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsentry.llm.frames import Materialiser, join_summary

EDGES_PER_SHARE = 250_000


def connected_components(edges: DataFrame, materialise: Materialiser) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the component's smallest node.

    ``edges`` must be a materialised two-column DataFrame. Edges are undirected and may be
    duplicated. Self-loops and edges with a null endpoint are ignored.
    """
    edges = edges.toDF("node", "hub").where("node != hub")
    mappings = []
    for iteration in count():
        if (num_partitions := math.ceil(edges.count() / EDGES_PER_SHARE)) <= 1:
            break
        star_edges = materialise(
            _build_local_star_edges(
                edges.coalesce(num_partitions), partial(F.xxhash64, F.lit(iteration))
            )
        )
        representative = F.min_by("hub", F.xxhash64(F.lit(iteration), "hub")).alias(
            "hub"
        )
        mappings.append(
            mapping := materialise(star_edges.groupBy("node").agg(representative))
        )
        contracted_edges = relabel(relabel(star_edges, "node", mapping), "hub", mapping)
        edges = materialise(contracted_edges.where("node != hub").distinct())

    labels = materialise(_build_local_star_edges(edges.coalesce(1), rank=F.col))
    if not mappings:
        return labels.withColumnRenamed("hub", "component")
    for mapping in reversed(mappings):
        labels = materialise(relabel(mapping, "hub", labels))
    component_ids = labels.groupBy("hub").agg(F.min("node").alias("component"))
    return materialise(
        join_summary(labels, component_ids, "hub").select("node", "component")
    )


def relabel(rows: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Map ``column`` through the (old, new) lookup table ``labels``, keeping unmatched values."""
    joined = rows.join(
        labels.toDF("_old", "_new"), F.col(column) == F.col("_old"), "left"
    )
    return joined.withColumn(column, F.coalesce("_new", column)).drop("_old", "_new")


def _build_local_star_edges(
    edges: DataFrame, rank: Callable[[str], Column]
) -> DataFrame:
    """Within each chunk of edges, link every node to the lowest-ranked node it can reach."""
    chunk_size = EDGES_PER_SHARE

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= chunk_size:
                yield _contract_edges(pa.concat_batches(chunk))
                chunk = []
        if chunk:
            yield _contract_edges(pa.concat_batches(chunk))

    ranked_edges = edges.select(
        "*", rank("node").alias("node_rank"), rank("hub").alias("hub_rank")
    )
    return ranked_edges.mapInArrow(contract_partition, edges.schema.toNullable())


def _contract_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    endpoints = pa.concat_arrays(edges.columns[:2])
    ranks = pa.concat_arrays(edges.columns[2:])
    nodes = endpoints.take(pc.sort_indices(ranks)).unique()
    roots = _find_component_roots(
        len(nodes), *np.split(pc.index_in(endpoints, nodes).to_numpy(), 2)
    )
    return pa.record_batch({"node": nodes, "hub": nodes.take(roots)})


def _find_component_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    parents = np.arange(size)
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        roots_differ = parents[left] != parents[right]
        left = parents[left[roots_differ]]
        right = parents[right[roots_differ]]
    return parents
