"""Token files, packing and the encoder against the tokenizer itself."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from meshlake.llm import packing, token_files
from meshlake.llm.encoder import Encoder
from meshlake.llm.token_files import PerfectHash
from meshlake.plans.storage import scratch_path

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def test_encoder_equals_tokenizer(odd_texts, plain_ids):
    with open(f"{FOLDER}/byte_bpe_50k.json", encoding="utf-8") as f:
        encoder = Encoder(f.read())
    texts = [*odd_texts, "a\n\nb", "a \n b", "é è", "a…b c", "5.6, ok", "x　 y", "\r\n a", "x <|endoftext|> y", "x  <|endoftext|>.\n<|endoftext|>"]
    for _ in range(2):
        assert [ids.tolist() for ids in encoder.encode(texts)] == [plain_ids(t) for t in texts]


def test_perfect_hash_is_minimal():
    keys = np.random.default_rng(2).integers(-(1 << 62), 1 << 62, 5000)
    keys = np.unique(np.concatenate((keys, np.arange(3000))))
    assert sorted(PerfectHash.build(keys).slots(keys)) == list(range(len(keys)))


def test_files_round_trip(spark, odd_docs, plain_ids):
    folder = scratch_path(spark, "test-token-files")
    files = token_files.write_token_files(odd_docs, folder, FOLDER, file_bytes=20_000)
    assert files.count() > 1
    missing = spark.createDataFrame([(10**12,), (-5,)], "doc_id long")
    rows = token_files.read_token_files(files, folder, odd_docs.select("doc_id").union(missing)).collect()
    docs = sorted(odd_docs.collect(), key=lambda r: (r["doc_id"] is not None, r["doc_id"]))
    rows.sort(key=lambda r: r["start"])
    assert [(r["doc_id"], r["ids"]) for r in rows] == [(d["doc_id"], plain_ids(d["text"])) for d in docs]
    assert [r["start"] for r in rows] == [sum(r["n_tokens"] for r in rows[:k]) for k in range(len(rows))]
    assert all(r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes()) for r in rows)


def test_packing_places_each_id_once(spark, odd_docs, plain_ids):
    docs = odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    rows = packing.pack_documents(docs, FOLDER).collect()
    for doc in docs.collect():
        pieces = sorted((r for r in rows if r["doc_id"] == doc["doc_id"]), key=lambda r: r["start"])
        ids = plain_ids(doc["text"])
        assert [i for p in pieces for i in p["ids"]] == ids and {p["doc_tokens"] for p in pieces} == {len(ids)}
    for sequence in {r["sequence_id"] for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r["sequence_id"] == sequence), key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at == packing.WINDOW or at & (at - 1) == 0
    assert packing.pack_documents(docs.where("false"), FOLDER).count() == 0


def test_packing_joins_related_documents():
    rng = np.random.default_rng(4)
    topics = [rng.integers(1, 50_000, 200) for _ in range(20)]
    documents = [rng.choice(topics[k % 20], 500) for k in range(200)]
    windows = packing.pack_shard(documents)
    together = [len({d % 20 for d, _, _ in w}) for w in windows if len(w) > 1]
    assert np.mean([n == 1 for n in together]) > 0.7


def test_packing_joins_related_documents_of_a_small_shard():
    rng = np.random.default_rng(5)
    topics = [rng.integers(1, 50_000, 200) for _ in range(4)]
    documents = [rng.choice(topics[k % 4], 256) for k in range(16)]
    windows = packing.pack_shard(documents)
    assert [{d % 4 for d, _, _ in w} for w in windows] == [{0}, {1}, {2}, {3}]


def test_files_are_bounded_by_records(spark):
    docs = spark.range(500).selectExpr("id as doc_id", "'' as text").coalesce(1)
    folder = scratch_path(spark, "test-token-files")
    files = token_files.write_token_files(docs, folder, FOLDER, file_records=100)
    assert files.count() >= 5 and token_files.read_token_files(files, folder, docs).count() == 500
