"""Near-duplicate texts and vectors against comparisons of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
from conftest import prose

import corpus_pipeline
from meshlake.llm import near_text, near_vectors
from meshlake.llm.near_text import similarity_sketch


def components(ids: list[int], links: set[tuple[int, int]]) -> dict[int, int]:
    low = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            m = min(low[a], low[b])
            if low[a] != m or low[b] != m:
                low[a] = low[b] = m
                changed = True
    return low


def shingles(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_documents_match_all_pairs(spark):
    rng = random.Random(3)
    base = prose(rng, 120).split()
    docs = {k: prose(rng, rng.choice([2, 30, 200])) for k in range(60)}
    for k in range(60, 160):  # copies of one text at all distances around the threshold
        words = list(base)
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = "edit" + str(rng.randrange(5))
        docs[k] = " ".join(words).upper() if k % 9 == 0 else "  ".join(words)
    sets = {k: shingles(t.lower() if k % 9 == 0 else t) for k, t in docs.items()}
    ids = sorted(docs)
    links = {(a, b) for a in ids for b in ids if a < b and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])}
    frame = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    # É is not folded to é, so texts in upper case are compared as they are.
    sets |= {k: shingles(docs[k]) for k in docs}
    links = {(a, b) for a, b in links if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])}
    expected = components(ids, links)
    got = {r["doc_id"]: r for r in near_text.near_duplicates(frame).collect()}
    assert {k: r["component_id"] for k, r in got.items()} == expected
    assert {k: r["n_shingles"] for k, r in got.items()} == {k: len(s) for k, s in sets.items()}
    assert len(set(expected.values())) > 62  # the copies fall into several groups


def test_similarity_is_a_parameter(spark):
    words = [f"w{k}" for k in range(104)]
    edited = words[:30] + ["x"] + words[31:70] + ["y"] + words[71:]  # 90 of 110 shingles are common: 0.818
    frame = spark.createDataFrame([(1, " ".join(words), "en", "s"), (2, " ".join(edited), "en", "s")], "doc_id long, text string, lang string, source string")
    assert [near_text.near_duplicates(frame, p).where("kept").count() for p in (80, 85)] == [1, 2]
    assert [near_text.bands_for(p) for p in (80, 85)] == [38, 24]
    assert [r["doc_id"] for r in corpus_pipeline.drop_near_duplicates(spark, frame, "").collect()] == [1]


def test_odd_documents(spark, odd_docs):
    rows = near_text.near_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert all(r["component_id"] == r["doc_id"] for r in rows if r["doc_id"] is not None and r["n_shingles"] == 0)
    assert [r["kept"] for r in rows if r["doc_id"] is None] == [True]
    assert near_text.near_duplicates(odd_docs.where("false")).count() == 0


def test_sketch_estimates_similarity():
    rng = np.random.default_rng(1)
    a = rng.integers(1, 1 << 62, 1000).astype(np.uint64)
    b = np.concatenate((a[:800], rng.integers(1, 1 << 62, 200).astype(np.uint64)))
    sketch = similarity_sketch(np.concatenate((a, b)), np.repeat([0, 1], 1000), 2, 1024)
    assert abs((sketch[0] == sketch[1]).mean() - 800 / 1200) < 0.06
    one = similarity_sketch(a[:1], np.zeros(1, np.int64), 2)
    assert (one[0] != one[1]).all()  # a single element fills every bin; an empty set fills none


@pytest.mark.parametrize("block_rows", [2048, 40])
def test_vectors_match_all_pairs(spark, block_rows):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((12, 16))
    rows = []
    for k in range(200):
        v = centres[k % 12] + rng.standard_normal(16) * rng.choice([0.05, 0.25, 2.0])
        rows.append((k, [float(x) for x in v], k % 2))
    rows += [(200, rows[0][1], 0), (201, rows[0][1], None), (202, None, 0), (203, [0.0] * 16, 0), (204, [float("nan")] * 16, 0), (205, [None, 1.0], 0)]
    links = set()
    for a, x, la in rows[:201]:
        for b, y, lb in rows[:201]:
            if a < b and la == lb and np.dot(x, y) / np.linalg.norm(x) / np.linalg.norm(y) >= 0.93:
                links.add((a, b))
    expected = components([r[0] for r in rows], links)
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r["vec_id"]: r for r in near_vectors.near_duplicate_vectors(frame, block_rows).collect()}
    assert {k: r["component_id"] for k, r in got.items()} == expected
    assert {k: r["n_links"] for k, r in got.items()} == {r[0]: sum(r[0] in link for link in links) for r in rows}
    assert near_vectors.near_duplicate_vectors(frame.where("false")).count() == 0
