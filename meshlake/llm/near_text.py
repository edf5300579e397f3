"""Near-duplicate documents by fast similarity sketches, banding and exact verification."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meshlake.llm.batches import ragged, table_batch, text_slices
from meshlake.llm.components import block_pairs, connected_components, spanning_edges
from meshlake.llm.shingles import mix, shingle_sets
from meshlake.plans.storage import scratch_path

SHINGLE_WORDS = 5
# Coordinates of a band. Unrelated pairs (below 0.2) share one with a probability of 0.2^6, one in 15,000.
ROWS = 6
# Bands are as many as it takes for a pair just similar enough to miss all with at most this probability.
MISSED = 1.3e-5
# Documents in each of the two blocks that one task compares.
BLOCK_ROWS = 1000

_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
# Seeds of the two sums that identify a set.
_SET_SEEDS = np.random.Generator(np.random.PCG64(8)).integers(1, 1 << 63, 2, dtype=np.uint64)


def _round_seeds(rounds: int) -> np.ndarray:
    return np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, rounds, dtype=np.uint64)


def bands_for(percent: int) -> int:
    """Bands that pairs of a Jaccard similarity of ``percent`` / 100 need: 24 for 85, 38 for 80."""
    return max(1, math.ceil(math.log(MISSED) / math.log1p(-((min(percent, 99) / 100) ** ROWS))))


def similarity_sketch(elements: np.ndarray, owner: np.ndarray, owners: int, bins: int = 24 * ROWS) -> np.ndarray:
    """Fast similarity sketches of several sets: one row of ``bins`` coordinates for each set.

    In each of the first ``bins`` rounds every element of a set is hashed to one bin and a value; in
    each of the next ``bins`` rounds all go to the bin of that round, which fills what is still
    empty. A coordinate keeps its smallest value, and earlier rounds come first. Rounds end for a set
    as soon as its bins are full: after two or three rounds for most texts. Two sets agree on a
    coordinate with a probability equal to their Jaccard similarity. An empty set keeps empty bins.
    """
    table, seeds = np.full(owners * bins, _EMPTY), _round_seeds(2 * bins)
    for r in range(2 * bins):
        if not len(elements):
            break
        h = mix(elements ^ seeds[r])
        where = owner * bins + ((h >> np.uint64(32)) % np.uint64(bins)).astype(np.int64) if r < bins else owner * bins + (r - bins)
        np.minimum.at(table, where, np.uint64(r << 32) | (h & np.uint64(0xFFFFFFFF)))
        open_sets = (table.reshape(owners, bins) == _EMPTY).any(axis=1)[owner]
        elements, owner = elements[open_sets], owner[open_sets]
    return table.reshape(owners, bins)


def band_keys(sketches: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key per sketch and band; equal keys mean equal coordinates in that band."""
    parts = sketches.reshape(len(sketches), bands, -1)
    keys = np.broadcast_to(mix(np.arange(1, bands + 1, dtype=np.uint64)), parts.shape[:2]).copy()
    for k in range(parts.shape[2]):
        keys = mix(keys ^ parts[:, :, k])
    return keys.view(np.int64)


_PROFILE = pa.schema(
    [("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_a", pa.int64()), ("set_b", pa.int64()), ("bands", pa.list_(pa.int64()))]
)


def _profiles(batches: Iterator[pa.RecordBatch], bands: int) -> Iterator[pa.RecordBatch]:
    for part, texts in text_slices(batches):
        sets = shingle_sets(texts, SHINGLE_WORDS)
        n = np.array([len(s) for s in sets], np.int64)
        flat = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
        keys = band_keys(similarity_sketch(flat, np.repeat(np.arange(len(sets)), n), len(sets), bands * ROWS), bands)
        ends = np.cumsum(n)
        # Sums of mixed elements identify a set whatever the order.
        sums = [np.concatenate(([0], np.cumsum(mix(flat ^ s)))).astype(np.uint64) for s in _SET_SEEDS]
        a, b = ((s[ends] - s[ends - n]).view(np.int64) for s in sums)
        keys, held = keys[n > 0], np.cumsum((n > 0) * bands)
        columns = {"doc_id": part.column("doc_id"), "n_shingles": n, "set_a": a, "set_b": b, "bands": ragged(keys.ravel(), held)}
        yield table_batch(columns, _PROFILE)


def _linked(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose full shingle sets are similar enough."""
    for batch in batches:
        for part, left in text_slices([batch], "text_a"):
            right = part.column("text_b").to_pylist()
            keep = []
            for x, y in zip(shingle_sets(left, SHINGLE_WORDS), shingle_sets(right, SHINGLE_WORDS)):
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _links_between(group: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links among the documents of two blocks, reduced to edges that connect the same documents."""
    sides = [group[group["side"] == s] for s in (0, 1)]
    if group["own"].iloc[0] == group["other"].iloc[0]:
        sides[1] = sides[0]
    sets = [[s for k in range(0, len(g), 500) for s in shingle_sets(g["text"].tolist()[k : k + 500], SHINGLE_WORDS)] for g in sides]
    if not all(sets):
        return pd.DataFrame({"a": [], "b": []})
    size = [np.array([len(s) for s in of]) for of in sets]
    shared = np.intersect1d(*(np.unique(np.concatenate(of)) for of in sets), assume_unique=True)
    cells = []
    for of, n in zip(sets, size):
        flat = np.concatenate(of)
        at = np.searchsorted(shared, flat)
        held = shared[np.minimum(at, len(shared) - 1)] == flat if len(shared) else np.zeros(len(flat), bool)
        cells.append((np.repeat(np.arange(len(n)), n)[held], at[held]))
    common = np.zeros((len(size[0]), len(size[1])), np.float32)
    # Counts of common shingles as products of 0/1 tables, some columns at a time.
    order = [np.argsort(c, kind="stable") for _, c in cells]
    cells = [(r[o], c[o]) for (r, c), o in zip(cells, order)]
    for low in range(0, len(shared), 4096):
        tables = []
        for (rows, columns), n in zip(cells, size):
            a, b = np.searchsorted(columns, (low, low + 4096))
            table = np.zeros((len(n), min(4096, len(shared) - low)), np.float32)
            table[rows[a:b], columns[a:b] - low] = 1
            tables.append(table)
        common += tables[0] @ tables[1].T
    i, j = np.nonzero(100 * common >= percent * (size[0][:, None] + size[1][None] - common))
    a, b = (g["doc_id"].to_numpy() for g in sides)
    nodes, peers = spanning_edges(a[i], b[j])
    apart = nodes != peers
    return pd.DataFrame({"a": nodes[apart], "b": peers[apart]})


def _verify(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Of candidate pairs (a, b), those whose texts are linked. Only the texts of candidates move."""
    wanted = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    texts = docs.join(wanted, "doc_id", "left_semi")
    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(lambda batches: _linked(batches, percent), "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Group documents whose sets of distinct 5-word shingles have a Jaccard similarity of at least ``percent`` / 100.

    Takes the columns doc_id and text (others are ignored) and returns one row per input row:
    doc_id, n_shingles (size of the document's set), component_id (smallest doc_id reachable by
    links) and kept (doc_id = component_id).

    Documents with equal sets form a class that only its smallest doc_id represents from then on.
    Representatives that share a band key are candidates. Each is first compared with the smallest
    of its bucket, which settles a bucket of n near copies with n - 1 comparisons. Buckets that still
    hold several components are joined to families, whose members are all compared with each other,
    block by block, so no link is lost to the short cut. All links are confirmed on full sets.

    Null and empty texts have an empty set and link with nothing. Rows that repeat a doc_id are the
    same document and get the same component. A row with a null doc_id can belong to a component
    but never names one.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    path = scratch_path(spark, "near-text")
    bands = bands_for(percent)
    docs.mapInArrow(lambda batches: _profiles(batches, bands), "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>").write.parquet(path)
    profiles = spark.read.parquet(path)
    same_set = ["set_a", "set_b", "n_shingles"]
    classes = profiles.where("n_shingles > 0").groupBy(*same_set).agg(
        F.min("doc_id").alias("head"), F.min_by("bands", "doc_id").alias("bands")
    )
    buckets_path = scratch_path(spark, "near-text-buckets")
    members = classes.where("head is not null").select(F.explode("bands").alias("band"), F.col("head").alias("doc"), "n_shingles")
    hubs = members.groupBy("band").agg(F.min("doc").alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n")
    members.join(hubs, "band").write.parquet(buckets_path)
    buckets = spark.read.parquet(buckets_path)

    sizes = buckets.select("doc", "n_shingles").distinct()
    first = buckets.where("doc <> hub").select(F.col("hub").alias("a"), F.col("doc").alias("b")).distinct()
    links_path = scratch_path(spark, "near-text-links")
    _verify(_size_match(first, sizes, percent), docs, percent).distinct().write.parquet(links_path)
    links = spark.read.parquet(links_path)
    groups = connected_components(links)

    labelled = buckets.join(groups.withColumnRenamed("node", "doc"), "doc", "left").select(
        "band", "doc", "hub", F.coalesce("component", "doc").alias("component")
    )
    mixed = labelled.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    rest = labelled.join(mixed.select("band"), "band", "left_semi")
    families = connected_components(rest.select(F.col("doc").alias("a"), F.col("hub").alias("b")))
    texts = docs.join(families.select(F.col("node").alias("doc_id"), F.col("component").alias("family")), "doc_id").dropDuplicates(["doc_id"])
    met = block_pairs(texts, ["family"], "doc_id", BLOCK_ROWS).groupBy("family", "own", "other")
    late_path = scratch_path(spark, "near-text-late")
    met.applyInPandas(lambda group: _links_between(group, percent), "a long, b long").write.parquet(late_path)
    late = spark.read.parquet(late_path)
    if not late.isEmpty():
        groups = connected_components(links.union(late))

    heads = classes.select(*same_set, "head").join(groups.withColumnRenamed("node", "head"), "head", "left")
    found = profiles.drop("bands").join(
        heads.select(*same_set, F.coalesce("component", "head").alias("component_id")), same_set, "left"
    )
    component = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def _size_match(pairs: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """Drop pairs whose set sizes alone rule out a link."""
    with_sizes = pairs.join(sizes.toDF("a", "size_a"), "a").join(sizes.toDF("b", "size_b"), "b")
    return with_sizes.where(f"100 * least(size_a, size_b) >= {percent} * greatest(size_a, size_b)").select("a", "b")
