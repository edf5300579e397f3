"""Documents dealt to the shards of a storage tree of regions, racks and shards.

A document goes down the tree: at each level every child draws a number from the document's key and the child's
name, and the least draw, weighed by what the child can hold, wins. A child's draw depends on nothing else, so
a changed weight moves documents only into or out of the subtrees that hold it.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from meshlake.plans.joins import small_side


@dataclass(frozen=True)
class Shard:
    """A shard and its place; one of twice the weight gets twice the documents, one of weight 0 none."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def even_tree(shards: int, racks: int = 2, per_rack: int = 2) -> list[Shard]:
    """Shards from 0 on with equal weights, ``per_rack`` in a rack and ``racks`` in a region."""
    return [Shard(n, f"region-{n // (racks * per_rack)}", f"rack-{n // per_rack}") for n in range(shards)]


def add_shard(tree: list[Shard], weight: float = 1.0) -> list[Shard]:
    """One more shard, in a region of its own: documents move to it alone, and none between the others.

    In a region that exists, it would raise that region's weight and so draw documents to its neighbours too.
    """
    number = max((s.number for s in tree), default=-1) + 1
    return [*tree, Shard(number, f"region-of-{number}", "rack", weight)]


def shard_of(key: Column, tree: list[Shard]) -> Column:
    """The number of the shard that ``key`` belongs to; equal keys go to one shard."""
    if any(s.weight < 0 or not math.isfinite(s.weight) for s in tree) or not any(s.weight for s in tree):
        raise ValueError("weights must be finite, not negative, and not all 0")
    if len({s.number for s in tree}) < len(tree):
        raise ValueError("two shards have the same number")
    weights: dict[tuple, list[float]] = defaultdict(list)
    for s in sorted(tree, key=lambda s: s.number):
        if s.weight:
            for path in ((s.region,), (s.region, s.rack), (s.region, s.rack, s.number)):
                weights[path].append(s.weight)
    # Each node has a place in this list, the top one the first; a shard's place is its number.
    inner = [(), *[path for path in weights if len(path) < 3]]
    place = {path: k for k, path in enumerate(inner)} | {path: path[2] for path in weights if len(path) == 3}
    children = F.array(*[
        F.array(*[
            F.struct(F.lit("/".join(map(str, path))).alias("name"), F.lit(math.fsum(w)).alias("weight"), F.lit(place[path]).alias("place"))
            for path, w in weights.items() if path[:-1] == node
        ])
        for node in inner
    ])

    def draw(child: Column) -> Column:
        # Evenly between 0 and 1, neither included.
        even = (F.shiftrightunsigned(F.xxhash64(key, child["name"]), 11) + 0.5) / float(1 << 53)
        return F.struct((-F.log(even) / child["weight"]).alias("draw"), child["place"].alias("place"))

    node = F.lit(0)
    for _ in range(3):
        node = F.array_min(F.transform(F.get(children, node), draw))["place"]
    return node


def document_key(doc_id: Column, text: Column) -> Column:
    """What decides a document's shard: its id, or its text where it has none."""
    return F.coalesce(doc_id.cast("string"), F.concat(F.lit("text "), F.crc32(F.coalesce(text, F.lit("")).cast("binary"))))


def write_shards(docs: DataFrame, tree: list[Shard], path: str) -> None:
    """Write every row of ``docs`` (doc_id, text and any others) to the folder of its shard under ``path``.

    Rows lie there as ``document``, in an order that the hash of id and text gives. Null and empty texts are
    documents like others, rows that repeat an id go to one shard, and an empty table leaves an empty folder.
    """
    placed = docs.select(
        shard_of(document_key(F.col("doc_id"), F.col("text")), tree).alias("shard"), F.xxhash64("doc_id", "text").alias("turn"), F.struct("*").alias("document"),
    )
    # Ranges, so that a task writes files of one or two shards and a large shard has many tasks.
    placed.repartitionByRange("shard", "turn").sortWithinPartitions("shard", "turn").drop("turn").write.partitionBy("shard").parquet(path)


def read_shards(spark: SparkSession, path: str, schema: StructType, *columns: Column) -> DataFrame:
    """Read shards back: shard, slot (a document's place in its shard, from 0 without gaps) and ``columns``.

    ``schema`` is that of the documents written. ``columns`` are made of ``document``, which is returned whole
    if there are none.
    """
    files = spark.read.schema(StructType([StructField("document", schema), StructField("shard", IntegerType())])).parquet(path)
    chosen = files.select(*columns or ["document"]).columns
    rows = files.select("shard", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"), *columns or ["document"])
    # One row for each file.
    sizes = files.groupBy("shard", F.col("_metadata.file_path").alias("file")).agg(F.count("*").alias("rows"))
    before = Window.partitionBy("shard").orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    starts, _ = small_side(sizes.select("file", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start")))
    return rows.join(starts, "file").select("shard", (F.col("start") + F.col("row")).alias("slot"), *chosen)
