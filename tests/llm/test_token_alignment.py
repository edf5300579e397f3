"""Token alignment against a token-by-token version."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from hashlib import sha256

import sentencepiece
from tokenizers import Tokenizer

from meshlake.llm.token_alignment import align_tokens

FOLDER = os.environ["TOKENIZER_DIR"]


def _brute(texts: list[str | None]) -> tuple[list[tuple], Counter]:
    a_side = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    documents, counts = [], Counter()
    for text in texts:
        a = a_side.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_side.encode(text) if text else []
        b_bytes = [bytes([int(p[3:5], 16)]) if b_side.is_byte(i) else p.replace("\u2581", " ").encode() for i in b for p in [b_side.id_to_piece(i)]]
        if b"".join(b_bytes) != (" " + (text or "")).encode():
            a, b, b_bytes = [], [], []
        sizes = ([len(a_side.id_to_token(i)) for i in a], [len(x) for x in b_bytes])
        ends = [[sum(s[: k + 1]) for k in range(len(s))] for s in sizes]
        groups, i, j = [], 0, 0
        for cut in sorted(set(ends[0]) & set(ends[1])):
            i2, j2 = ends[0].index(cut) + 1, ends[1].index(cut) + 1
            groups.append((a[i:i2], b[j:j2]))
            i, j = i2, j2
        links = [(x, y) for g in groups for x in g[0] for y in g[1]]
        counts.update(set(links))
        documents.append((len(a), len(b), groups, links))
    best = defaultdict(int)
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    rows = []
    for n_a, n_b, groups, links in documents:
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        rows.append((n_a, n_b, len(groups), len(links), sum(counts[k] == best[k[0]] for k in links), sum(counts[k] for k in links),
                     sha256(written.encode()).hexdigest() if groups else ""))
    return rows, counts


def test_equals_token_by_token_alignment(spark, odd_texts):
    texts = [t if t is None or len(t) < 12_000 else t[:1500] for t in odd_texts]
    texts += ["the cat sat. the dog sat", "the cat sat. the dog sat", "a \u2581 sign of its own", " leading", "caf\u00e9 \u00a0 na\u00efve \U0001f600!", "trailing ", "12345 678", "<s> x </s>"]
    docs = spark.createDataFrame([(None if k == 3 else k // 2, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, n_a string").repartition(3)
    rows, pairs = align_tokens(docs, FOLDER)
    expected, counts = _brute(texts)
    got = sorted((r["doc_id"] is None, r["doc_id"] or 0, *tuple(r)[1:]) for r in rows.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256").collect())
    assert got == sorted((k == 3, 0 if k == 3 else k // 2, *e) for k, e in enumerate(expected))
    assert {(r["a_id"], r["b_id"]): r["count"] for r in pairs.collect()} == counts


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert [t.count() for t in align_tokens(docs, FOLDER)] == [0, 0]
