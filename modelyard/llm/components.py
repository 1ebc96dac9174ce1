"""Connected components of a link table, computed over the cluster."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.llm.tables import saved

# Links (16 bytes each) that one task resolves at a time; larger tables are first contracted over the cluster.
TASK_LINKS = 500_000


def _smallest_reached(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of the links (a, b) and the smallest node that each one reaches."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = at[:len(a)], at[len(a):]
    root = np.arange(len(nodes))
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return nodes, nodes[root]
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root = root[root]


def _resolved(edges: DataFrame) -> DataFrame:
    """node, component of a table of at most ``TASK_LINKS`` links."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(batch.column(0).to_numpy(), batch.column(1).to_numpy()) for batch in batches if batch.num_rows]
        if parts:
            found = _smallest_reached(*(np.concatenate(side) for side in zip(*parts)))
            yield pa.record_batch([pa.array(x) for x in found], names=["node", "component"])

    return edges.coalesce(1).mapInArrow(run, "node long, component long")


def _contraction(edges: DataFrame, turn: int) -> DataFrame:
    """Each node with the neighbour, or itself, that comes first in an order drawn anew each turn: node, into."""
    def drawn(x: str) -> Column:
        return F.struct(F.xxhash64(F.lit(turn), x), F.col(x).alias("id"))

    sides = edges.union(edges.select("b", "a"))
    return sides.groupBy(F.col("a").alias("node")).agg(F.min(F.least(drawn("a"), drawn("b")))["id"].alias("into"))


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: node, component.

    ``links`` has the columns a and b.  While there are more links than one task should hold, each node
    merges into one of its neighbours, which leaves a fixed share of the nodes at most, however long the
    chains are.  The links that remain are resolved at once, and the merged nodes follow the ones that
    they merged into.  Nodes without links have no row.
    """
    edges = saved(links.select("a", "b").filter("a <> b"), "links")
    merged: list[DataFrame] = []
    while edges.count() > TASK_LINKS:
        merged.append(saved(_contraction(edges, len(merged)), "merged_nodes"))
        for x in "ab":
            edges = edges.join(merged[-1].withColumnRenamed("node", x), x).drop(x).withColumnRenamed("into", x)
        edges = saved(edges.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    labels = saved(_resolved(edges), "labels")
    if not merged:
        return labels
    for step in reversed(merged):
        labels = (step.join(labels.withColumnRenamed("node", "into"), "into", "left")
                  .select("node", F.coalesce("component", "into").alias("component")))
    labels = saved(labels, "labels")
    smallest = labels.groupBy("component").agg(F.min("node").alias("smallest"))
    return saved(labels.join(smallest, "component").select("node", F.col("smallest").alias("component")), "labels")
