"""Connected components of a graph given as an edge table, without gathering it anywhere."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meshlake.plans.storage import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from every node of ``edges`` (columns a, b): (node, component).

    Alternates the large-star and small-star steps, which point the neighbours of each node at its
    smallest neighbour, until nothing moves; the number of steps grows with the logarithm of the
    graph. Minima are aggregated before they are joined back, so that a node with very many edges is
    combined on the map side. Self-links, nulls and repeated edges are ignored.
    """
    high, low = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    links = cut_lineage(edges.where("a <> b").select(high, low).distinct())
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        seen = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        # Every larger neighbour of a node moves to the node's smallest neighbour.
        large = links.select(F.col("b").alias("a"), F.col("a").alias("v")).join(least, "a").select(
            F.col("v").alias("a"), F.col("m").alias("b")
        ).where("a <> b").distinct()
        # Then a node and its smaller neighbours move to the smallest of them.
        floor = large.groupBy("a").agg(F.min("b").alias("m"))
        moved = large.join(floor, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = cut_lineage(moved.union(floor.select("a", F.col("m").alias("b"))).distinct())


def spanning_edges(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of the links a[i] - b[i], reduced to one edge per node: each node, and the smallest it reaches."""
    nodes, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    x, y = np.split(ends, 2)
    low = np.arange(len(nodes))
    while True:
        before = low.copy()
        np.minimum.at(low, x, low[y])
        np.minimum.at(low, y, low[x])
        low = low[low]
        if np.array_equal(before, low):
            return nodes, nodes[low]


def block_pairs(rows: DataFrame, group: list[str], node: str, block_rows: int) -> DataFrame:
    """Deal the rows of each group to blocks and repeat them for each pair of blocks of the group.

    Adds own and other (the two blocks) and side (0 for a row of ``own``, 1 of ``other``). Grouped by
    ``group``, own and other, all rows of a group meet, and no part holds more than two blocks.
    """
    counts = rows.groupBy(*group).agg(F.ceil(F.count("*") / block_rows).alias("blocks"))
    dealt = rows.join(counts, group).withColumn("block", F.pmod(F.xxhash64(node), "blocks"))
    dealt = dealt.withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    return dealt.withColumns({
        "own": F.least("block", "with"), "other": F.greatest("block", "with"), "side": (F.col("block") > F.col("with")).cast("int")
    }).drop("block", "with", "blocks")
