"""Connected components of a graph given as an edge list."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.operators.joins import LookupTable
from modelyard.session import checkpoint
from modelyard.shipping import ship_package

EDGES_PER_TASK = 200_000


def connected_components(
    input_edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``component``, the minimum reachable id. Roots are omitted.

    In each iteration, every task first contracts up to ``links_per_task`` edges at a time into stars. The
    small-star and large-star steps (Kiveris et al., 2014) then merge stars across tasks, so a path graph converges
    in O(log n) iterations. Both steps use only min aggregations and joins, so no task needs all edges of one node.
    """
    ship_package(input_edges.sparkSession)
    endpoints = F.greatest(*input_edges.columns).cast("long").alias("node"), F.least(
        *input_edges.columns
    ).cast("long").alias("parent")
    edges = input_edges.select(*endpoints).filter(F.col("node") != F.col("parent"))
    while True:
        edges = checkpoint(edges)
        coalesced = edges.coalesce(max(1, math.ceil(edges.count() / links_per_task)))
        edges = checkpoint(
            coalesced.mapInArrow(
                lambda batches: _contract_edges(batches, links_per_task), edges.schema
            )
        )
        if _is_star_forest(edges):
            return edges.withColumnRenamed("parent", "component")
        edges = _large_star(checkpoint(_small_star(edges)))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with a parent appears in exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "parent")).alias("side", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.min("side").alias("side"), F.count("*").alias("uses")
    )
    return degrees.filter((F.col("side") == 0) & (F.col("uses") > 1)).count() == 0


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    min_parents = LookupTable(edges.groupBy("node").agg(F.min("parent").alias("least")))
    other_parents = min_parents.attach(edges, ["node"], "inner").filter(
        F.col("parent") != F.col("least")
    )
    return min_parents.table.union(other_parents.select("parent", "least")).toDF(
        "node", "parent"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect the children of each node to that node's minimum parent, if it has one."""
    min_parents = (
        edges.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
    )
    with_grandparents = LookupTable(min_parents).attach(edges, ["parent"])
    return with_grandparents.select(
        "node", F.coalesce("grandparent", "parent").alias("parent")
    ).distinct()


def _contract_edges(
    batches: Iterable[pa.RecordBatch], max_edges: int
) -> Iterator[pa.RecordBatch]:
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            [buffer, [batch["node"].to_numpy(), batch["parent"].to_numpy()]]
        )
        while buffer.shape[1] > max_edges:
            yield _to_star_edges(buffer[:, :max_edges])
            buffer = buffer[:, max_edges:]
    yield _to_star_edges(buffer)


def _to_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Return an edge from each non-root node to the minimum id reachable through ``edges``, using union-find."""
    ids, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(ids))
    while (
        endpoints := root[endpoints][:, root[endpoints[0]] != root[endpoints[1]]]
    ).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, next_root := root[root]):
            root = next_root
    children = np.flatnonzero(root != np.arange(len(ids)))
    return pa.record_batch({"node": ids[children], "parent": ids[root[children]]})
