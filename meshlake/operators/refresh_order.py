"""In which order to refresh contracts that are built on each other.

Contracts that depend on each other in a circle can only be refreshed together, so they form one unit (a strongly
connected component), and units are ordered in levels. Both are found by passing values along the edges until
nothing changes, as joins whose number follows from the longest chain, not from the number of contracts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meshlake.plans.storage import cut_lineage


def _until_stable(table: DataFrame, step, measure) -> DataFrame:
    """Apply ``step`` to ``table`` until ``measure`` of it stays the same."""
    before = None
    while True:
        table = cut_lineage(table)
        now = table.agg(measure).first()[0]
        if now == before:
            return table
        before, table = now, step(table)


def _on_circles(edges: DataFrame) -> DataFrame:
    """The edges left when those that begin where none ends, or end where none begins, are taken away for good."""

    def trim(e: DataFrame) -> DataFrame:
        begins, ends = e.select(F.col("src").alias("dst")).distinct(), e.select(F.col("dst").alias("src")).distinct()
        return e.join(begins, "dst", "left_semi").join(ends, "src", "left_semi").select("src", "dst")

    return _until_stable(edges, trim, F.count("*"))


def strong_components(edges: DataFrame) -> DataFrame:
    """The nodes of ``edges`` (src, dst) that lie on a circle of several nodes: node, and unit, the least node that
    reaches it and that it reaches."""
    left = _on_circles(edges.where("src <> dst").select("src", "dst").distinct())
    found = left.select(F.col("src").alias("node"), F.col("src").alias("unit")).limit(0)
    while not left.isEmpty():
        # The least node that reaches each node; nodes of one circle have the same.
        start = left.select(F.explode(F.array("src", "dst")).alias("node")).distinct().withColumn("unit", F.col("node"))

        def spread(reached: DataFrame, left: DataFrame = left) -> DataFrame:
            passed = reached.join(left, F.col("node") == F.col("src")).select(F.col("dst").alias("node"), "unit")
            return reached.unionByName(passed).groupBy("node").agg(F.min("unit").alias("unit"))

        reached = _until_stable(start, spread, F.sum(F.xxhash64("node", "unit").cast("decimal(38,0)")))
        # Of those, the nodes that reach back.
        inner = left.join(reached.select(F.col("node").alias("src"), F.col("unit").alias("a")), "src").join(
            reached.select(F.col("node").alias("dst"), F.col("unit").alias("b")), "dst"
        ).where("a = b").select("src", "dst", F.col("a").alias("unit"))

        def back(members: DataFrame, inner: DataFrame = inner) -> DataFrame:
            more = inner.join(members, (F.col("dst") == F.col("node")) & (inner["unit"] == members["unit"]), "left_semi")
            return members.unionByName(more.select(F.col("src").alias("node"), "unit")).distinct()

        members = _until_stable(reached.where("node = unit"), back, F.count("*"))
        found = cut_lineage(found.unionByName(members))
        done = members.select("node")
        left = _on_circles(left.join(done.withColumnRenamed("node", "src"), "src", "left_anti").join(
            done.withColumnRenamed("node", "dst"), "dst", "left_anti"
        ).select("src", "dst"))
    # A node that only lies between circles is a unit of its own.
    sizes = found.groupBy("unit").agg(F.count("*").alias("n")).where("n > 1")
    return found.join(sizes, "unit", "left_semi").select("node", "unit")


def refresh_order(contracts: DataFrame, lineage: DataFrame) -> DataFrame:
    """One row per contract file: unit, unit_size, in_cycle and level.

    ``contracts`` has file_path and dpc_id, ``lineage`` the edges from file_path to upstream_file. A unit's level is
    0 if it is built on no other, else one more than the greatest level among those it is built on, so units of one
    level can be refreshed together. ``in_cycle`` also marks a contract that names itself.
    """
    edges = cut_lineage(lineage.where("kind = 'contract' and upstream_file is not null").select(
        F.col("file_path").alias("src"), F.col("upstream_file").alias("dst")
    ).distinct())
    circles = strong_components(edges).withColumnRenamed("node", "file_path")
    units = contracts.select("file_path", "dpc_id").join(circles, "file_path", "left").withColumn("unit", F.coalesce("unit", "file_path"))
    units = cut_lineage(units)
    unit_of = units.select("file_path", "unit")
    between = cut_lineage(
        edges.join(unit_of.withColumnsRenamed({"file_path": "src", "unit": "a"}), "src")
        .join(unit_of.withColumnsRenamed({"file_path": "dst", "unit": "b"}), "dst")
        .where("a <> b").select("a", "b").distinct()
    )

    def raise_levels(levels: DataFrame) -> DataFrame:
        higher = between.join(levels, F.col("b") == F.col("unit")).select(F.col("a").alias("unit"), (F.col("level") + 1).alias("level"))
        return levels.unionByName(higher).groupBy("unit").agg(F.max("level").alias("level"))

    levels = _until_stable(units.select("unit", F.lit(0).alias("level")).distinct(), raise_levels, F.sum("level"))
    itself = edges.where("src = dst").select(F.col("src").alias("file_path"), F.lit(True).alias("itself"))
    sizes = units.groupBy("unit").agg(F.count("*").alias("unit_size"))
    return units.join(sizes, "unit").join(levels, "unit").join(itself, "file_path", "left").select(
        "file_path", "dpc_id", "unit", "unit_size", ((F.col("unit_size") > 1) | F.coalesce("itself", F.lit(False))).alias("in_cycle"), "level"
    )
