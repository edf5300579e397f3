"""Periodic runs against a search of every stretch and period."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np

from meshlake.llm.periodic_runs import collapse_runs, find_runs, run_report, shared_beginnings


def _brute(words: list) -> list[tuple[int, int, int]]:
    n, runs = len(words), set()
    for q in range(1, n // 4 + 1):
        start = 0
        while start + q < n:
            end = start
            while end + q < n and words[end] == words[end + q]:
                end += 1
            length = end + q - start
            if end > start and length >= max(6, 4 * q):
                part = words[start : start + length]
                if not any(all(part[i] == part[i + p] for i in range(length - p)) for p in range(1, q)):
                    runs.add((start, length, q))
            start = max(end, start) + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def _texts() -> list[list[str]]:
    rng = random.Random(5)
    out = []
    for k in range(300):
        words: list[str] = [rng.choice("ab" if k % 3 else "abcdefgh") for _ in range(rng.randint(0, 30))]
        for _ in range(rng.randint(0, 3)):
            block = [rng.choice("abcd") for _ in range(rng.randint(1, 7))]
            words += (block * 9)[: rng.randint(1, 40)] + [rng.choice("abcdefgh") for _ in range(rng.randint(0, 6))]
        out.append(words)
    return out


def test_suffix_order_and_shared_lengths():
    rng = np.random.default_rng(3)
    symbols = np.append(rng.integers(0, 3, 200), 9)
    order, shared = shared_beginnings(symbols)
    suffixes = [symbols[i:].tolist() for i in order]
    assert suffixes == sorted(suffixes)
    for a, b, n in zip(suffixes, suffixes[1:], shared):
        assert a[:n] == b[:n] and a[n : n + 1] != b[n : n + 1]


def test_all_runs_of_many_texts_at_once():
    texts = _texts()
    numbers = np.array([ord(w) for t in texts for w in t])
    runs = find_runs(numbers, np.repeat(np.arange(len(texts)), [len(t) for t in texts]))
    begins = np.concatenate(([0], np.cumsum([len(t) for t in texts])))
    expected = [(int(begins[k]) + s, n, q) for k, t in enumerate(texts) for s, n, q in _brute(t)]
    assert sorted(map(tuple, runs.tolist())) == sorted(expected) and len(expected) > 200


def test_report_and_collapsed_texts(spark, odd_docs):
    texts = [" ".join(t) for t in _texts()[:60]] + [None, "", " \n", "A a A a A a A a", "x\ty x y x y x y", "w " * 50_000, "aa " * 7 + "é"]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, runs int").repartition(3)
    kept = {r["doc_id"]: r for r in collapse_runs(docs).collect()}
    for row in run_report(docs).collect():
        text = texts[row["doc_id"]]
        words = (text or "").split()
        runs = [(0, 50_000, 1)] if len(words) == 50_000 else _brute(words)
        gone = {i for s, n, q in runs for i in range(s + q, s + n)}
        left = " ".join(w for i, w in enumerate(words) if i not in gone)
        assert [tuple(r) for r in kept[row["doc_id"]]["runs"]] == runs and kept[row["doc_id"]]["collapsed"] == left
        best = max(runs, key=lambda r: (r[1], -r[0], -r[2]), default=None)
        assert (row["n_runs"], row["start"], row["length"], row["period"]) == (len(runs), *(best or (None,) * 3))
        assert row["exponent_milli"] == (best and 1000 * best[1] // best[2])
        assert row["runs_sha256"] == sha256("".join(f"{s},{n},{q}\n" for s, n, q in runs).encode()).hexdigest()
        assert row["collapsed_sha256"] == sha256(left.encode()).hexdigest()
    assert run_report(odd_docs).count() == odd_docs.count()
    assert run_report(odd_docs.where("false")).count() == 0
