"""Placement of documents in a tree of shards, and the round trip through their files."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from meshlake.llm.sharding import Shard, add_shard, document_key, even_tree, read_shards, shard_of, write_shards
from meshlake.plans.storage import scratch_path

TREE = [Shard(0, "a", "x"), Shard(1, "a", "x", 2), Shard(2, "a", "y"), Shard(3, "b", "x", 3), Shard(4, "b", "y", 0), Shard(5, "b", "z", 1)]


def _moves(spark, before: list[Shard], after: list[Shard], keys: int = 20_000) -> Counter:
    key = F.col("id").cast("string")
    rows = spark.range(keys).select(shard_of(key, before).alias("a"), shard_of(key, after).alias("b")).groupBy("a", "b").count()
    return Counter({(r["a"], r["b"]): r["count"] for r in rows.collect()})


def test_shares_follow_weights(spark):
    found = _moves(spark, TREE, TREE)
    assert all(a == b for a, b in found) and (4, 4) not in found
    for s in TREE:
        assert abs(found[s.number, s.number] - 20_000 * s.weight / 8) <= 5 * (20_000 * s.weight / 8) ** 0.5


def test_one_more_shard_takes_documents_only_into_itself(spark):
    for tree in (even_tree(1), even_tree(8), TREE, add_shard(even_tree(8))):
        moved = {pair for pair in _moves(spark, tree, add_shard(tree)) if pair[0] != pair[1]}
        assert moved == {(s.number, max(t.number for t in tree) + 1) for s in tree if s.weight}


def test_other_weights_leave_the_other_subtrees_alone(spark):
    heavier = [Shard(3, "b", "x", 6) if s.number == 3 else s for s in TREE]
    moved = {pair for pair in _moves(spark, TREE, heavier) if pair[0] != pair[1]}
    region = {s.number: s.region for s in TREE}
    assert moved and not any(region[a] == region[b] == "a" or region[a] == "b" and region[b] == "a" for a, b in moved)
    assert (5, 3) in moved and (3, 5) not in moved


def test_files_round_trip(spark, odd_docs):
    docs = odd_docs.selectExpr("*", "'x' as shard", "1 as slot", "2 as document", "3 as turn")
    folder = scratch_path(spark, "test-shards")
    write_shards(docs, even_tree(3), folder)
    rows = read_shards(spark, folder, docs.schema).collect()
    assert sorted(map(repr, (r["document"] for r in rows))) == sorted(map(repr, docs.collect()))
    for shard in range(3):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    shards = {(r["document"]["doc_id"], r["document"]["doc_id"] is None and r["document"]["text"]): r["shard"] for r in rows}
    assert all(shards[r["document"]["doc_id"], r["document"]["doc_id"] is None and r["document"]["text"]] == r["shard"] for r in rows)
    key = document_key(F.col("document.doc_id"), F.col("document.text"))
    again = read_shards(spark, folder, docs.schema, shard_of(key, even_tree(3)).alias("again")).collect()
    assert len(again) == len(rows) and all(r["again"] == r["shard"] for r in again)


def test_empty_table_and_wrong_weights(spark, odd_docs):
    folder = scratch_path(spark, "test-shards")
    write_shards(odd_docs.where("false"), even_tree(3), folder)
    assert read_shards(spark, folder, odd_docs.schema).count() == 0
    for tree in ([], [Shard(0, "a", "x", 0)], [Shard(0, "a", "x", -1), Shard(1, "a", "x")], [Shard(0, "a", "x"), Shard(0, "b", "x")]):
        with pytest.raises(ValueError):
            shard_of(F.lit(1), tree)
