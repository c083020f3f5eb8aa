"""Connected components of a graph given as an edge table."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.stored import stored

EDGES_AT_ONCE = 1_000_000


def _stars(edges: np.ndarray) -> pa.RecordBatch:
    """A few edges (two rows) as links of each node to the smallest one that it reaches over them."""
    nodes, places = np.unique(edges, return_inverse=True)
    a, b = places.reshape(2, -1)
    lowest = np.arange(len(nodes))
    while True:
        low, high = np.minimum(lowest[a], lowest[b]), np.maximum(lowest[a], lowest[b])
        if (low == high).all():
            break
        np.minimum.at(lowest, high, low)
        while (lowest[lowest] != lowest).any():
            lowest = lowest[lowest]
    linked = np.flatnonzero(lowest != np.arange(len(nodes)))
    return pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(nodes[lowest[linked]])], ["node", "component"])


def _contract(batches):
    held, rows = [], 0
    for batch in batches:
        held.append(np.stack([column.to_numpy() for column in batch.columns]))
        rows += batch.num_rows
        if rows >= EDGES_AT_ONCE:
            yield _stars(np.concatenate(held, axis=1))
            held, rows = [], 0
    if rows:
        yield _stars(np.concatenate(held, axis=1))


def _finished(links: DataFrame) -> bool:
    """Whether every node has one link, to a node that has none."""
    ends = links.select("node", F.lit(1).alias("links"), F.lit(0).alias("linked")).union(
        links.select("component", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("links").alias("links"), F.max("linked").alias("linked")).where(
        "links > 0 AND links + linked > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Nodes of ``edges`` (a, b) with the smallest node each can reach.

    Every task first links the nodes of its own edges to the smallest one among
    them, which leaves short paths. Two star steps then join what the tasks found:
    every node first hands its larger neighbours, then its smaller ones, to its
    smallest neighbour. Both are repeated until each node has one link. Paths
    halve in length with each pair of steps. Minimums are aggregated before the
    shuffle and joined back, so a node with many neighbours is no bottleneck.
    They are merged and never broadcast: there are as many as nodes.
    """
    links = stored(edges.select("a", "b").where("a <> b"), "components")
    while True:
        links = stored(links.mapInArrow(_contract, "node long, component long"), "components")
        if _finished(links):
            return links
        both = links.union(links.select("component", "node"))
        lowest = both.groupBy("node").agg(F.min("component").alias("low"))
        larger = (
            both.join(lowest.hint("merge"), "node").where("component > node")
            .select(F.col("component").alias("node"), F.least("low", "node").alias("component"))
            .distinct()
        )
        lowest = larger.groupBy("node").agg(F.min("component").alias("low"))
        smaller = (
            larger.join(lowest.hint("merge"), "node")
            .select(F.when(F.col("component") == F.col("low"), F.col("node"))
                    .otherwise(F.col("component")).alias("node"), F.col("low").alias("component"))
            .where("node <> component").distinct()
        )
        links = stored(smaller, "components")
