"""Near-duplicate embeddings by counting collisions over many one-dimensional projections."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meshlake.llm.components import block_pairs, connected_components, spanning_edges
from meshlake.plans.storage import scratch_path

COSINE = 0.93
RECALL = 0.99999
PROJECTIONS = 48
# Half the width of the window around each query, in standard deviations of the projected difference
# of a pair that is just similar enough.
WINDOW = 1.0
BLOCK_ROWS = 2048
# Queries counted at a time, so that their counts stay in the processor's cache.
QUERY_ROWS = 32


def needed_collisions(projections: int = PROJECTIONS, window: float = WINDOW, recall: float = RECALL) -> int:
    """The largest count that a just-linked pair reaches with the wanted probability.

    Such a pair's difference is projected to a normal variable, so it falls into a window with
    probability p and collides in a binomial number of projections.
    """
    p, missed, count = math.erf(window / math.sqrt(2)), 0.0, 0
    while True:
        missed += math.comb(projections, count) * p**count * (1 - p) ** (projections - count)
        if missed > 1 - recall:
            return count
        count += 1


def _candidates(queries: np.ndarray, others: np.ndarray, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of unit vectors (row in ``queries``, row in ``others``) with enough window collisions."""
    size = queries.shape[1]
    lines = np.random.default_rng(seed).standard_normal((size, PROJECTIONS)).astype(np.float32)
    half = WINDOW * math.sqrt(2 - 2 * COSINE)
    small = np.min_scalar_type(len(others))
    windows = []
    for q, o in zip((queries @ lines).T, (others @ lines).T):
        order = np.argsort(o)
        rank = np.empty(len(o), small)
        rank[order] = np.arange(len(o))
        # Each query's window is a run of ranks in the sorted projection.
        low, high = (np.searchsorted(o[order], q + side) for side in (-half, half))
        windows.append((rank, low.astype(small)[:, None], (high - low).astype(small)[:, None]))
    counts = np.zeros((len(queries), len(others)), np.uint8)
    for k in range(0, len(queries), QUERY_ROWS):
        part = slice(k, k + QUERY_ROWS)
        for rank, low, width in windows:
            # Unsigned: a rank below the window wraps round to a number beyond its width.
            counts[part] += rank - low[part] < width[part]
    return np.nonzero(counts >= needed_collisions())


def _block_links(group: pd.DataFrame) -> pd.DataFrame:
    """For two blocks of one label: how many vectors of the other each links with, and edges that
    connect what the links connect."""
    left, right = (group[group["side"] == s] for s in (0, 1))
    same = group["own"].iloc[0] == group["other"].iloc[0]
    right = left if same else right
    if not len(left) or not len(right):
        return pd.DataFrame({"node": [], "peer": [], "links": []})
    x, y = (np.stack(b["unit"].to_list()) for b in (left, right))
    i, j = _candidates(x.astype(np.float32), y.astype(np.float32))
    hit = np.concatenate([np.einsum("ij,ij->i", x[i[k : k + 100_000]], y[j[k : k + 100_000]]) >= COSINE for k in range(0, len(i), 100_000)] or [np.zeros(0, bool)])
    i, j = i[hit], j[hit]
    a, b = left["class_id"].to_numpy(), right["class_id"].to_numpy()
    apart = a[i] != b[j]
    i, j = i[apart], j[apart]
    # Weighted by the copies each vector stands for.
    links_a = np.bincount(i, right["copies"].to_numpy()[j], len(a))
    links_b = np.bincount(j, left["copies"].to_numpy()[i], len(b))
    nodes, peers = spanning_edges(a[i], b[j])
    out = [pd.DataFrame({"node": nodes, "peer": peers, "links": 0}), pd.DataFrame({"node": a, "peer": a, "links": links_a.astype(np.int64)})]
    if not same:
        out.append(pd.DataFrame({"node": b, "peer": b, "links": links_b.astype(np.int64)}))
    found = pd.concat(out)
    return found[(found["links"] > 0) | (found["node"] != found["peer"])]


def near_duplicate_vectors(vectors: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Link vectors of one label whose cosine is at least 0.93.

    Takes vec_id, embedding and label and returns one row per input row: vec_id, n_links (other
    vectors linked with it), component_id (smallest vec_id reachable by links) and kept (vec_id =
    component_id). Vectors without a label, and null or zero vectors or ones with a null or non-finite
    component, link with nothing; so do vectors of different lengths. Rows with a null vec_id count as
    linked vectors but never name a component. Rows that repeat a vec_id are separate vectors.

    Equal vectors of a label form a class that is compared once and counts as often as it has copies.
    The classes of a label are dealt to blocks, and each pair of blocks is a task of its own, so a
    frequent label spreads over many tasks. There the vectors are projected to many lines; a pair
    that meets within the windows of enough lines is verified in double precision. A task returns
    counts and at most one edge per vector, never the pairs.
    """
    spark = vectors.sparkSession
    v = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("e"), F.col("label").alias("label"))
    norm = F.sqrt(F.aggregate("e", F.lit(0.0), lambda s, x: s + x * x))
    v = v.withColumn("norm", norm)
    usable = F.col("label").isNotNull() & (F.col("norm") > 0) & (F.col("norm") < float("inf"))
    v = v.withColumn("unit", F.when(usable, F.transform("e", lambda x: x / F.col("norm")))).select("vec_id", "label", "unit")
    # Equal directions are equal classes; the smallest id stands for them.
    classes = v.where("unit is not null and vec_id is not null").groupBy("label", "unit").agg(F.min("vec_id").alias("class_id"), F.count("*").alias("copies"))
    path = scratch_path(spark, "vector-classes")
    classes.withColumn("width", F.size("unit")).write.parquet(path)
    classes = spark.read.parquet(path)
    spread = block_pairs(classes, ["label", "width"], "class_id", block_rows)
    links_path = scratch_path(spark, "vector-links")
    spread.groupBy("label", "width", "own", "other").applyInPandas(_block_links, "node long, peer long, links long").write.parquet(links_path)
    links = spark.read.parquet(links_path)
    groups = connected_components(links.select(F.col("node").alias("a"), F.col("peer").alias("b")))
    summed = links.groupBy("node").agg(F.sum("links").alias("links"))
    known = (
        classes.join(summed.withColumnRenamed("node", "class_id"), "class_id", "left")
        .join(groups.withColumnRenamed("node", "class_id"), "class_id", "left")
        .select("label", "unit", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "class_id").alias("component_id"))
    )
    found = v.join(known, ["label", "unit"], "left")
    component = F.coalesce("component_id", "vec_id")
    return found.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))
