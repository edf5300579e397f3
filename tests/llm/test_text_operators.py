"""Language, benchmark leaks, personal data, licences, word scores and archives."""

from __future__ import annotations

import base64
import hashlib
import math
import random
import re
from collections import Counter
from pathlib import Path

import pytest
from conftest import prose
from pyspark.sql import functions as F

from meshlake.llm import benchmark_leaks, language, licences, personal_data, warc, word_model
from meshlake.plans.storage import scratch_path


def test_language_on_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    found = language.identify_languages(docs.where(held), language.fit_languages(docs.where(~held)))
    rows = found.join(docs.select("doc_id", "lang", "text"), "doc_id").where("text is not null and lang is not null").collect()
    assert sum(r["lang_pred"] == r["lang"] for r in rows) > 0.95 * len(rows)
    assert sum(not r["accepted"] for r in rows) < 0.02 * len(rows)


def test_language_of_odd_texts(spark, odd_docs):
    model = language.fit_languages(odd_docs)
    rows = language.identify_languages(odd_docs, model).collect()
    assert len(rows) == odd_docs.count()
    assert all(0 <= r["score"] <= 1 for r in rows)
    assert {r["lang_pred"] for r in rows if r["doc_id"] in (0, 1, 2, 6, 8)} == {"und"}
    nothing = language.fit_languages(odd_docs.where("false"))
    assert {r["lang_pred"] for r in language.identify_languages(odd_docs, nothing).collect()} == {"und"}


def test_leaks_are_found_with_edits(spark, odd_docs):
    rng = random.Random(8)
    items = [(k, prose(rng, rng.randint(12, 50))) for k in range(30)] + [(90, None), (91, ""), (92, "too short")]
    docs, expected = [], set()
    for k, text in items[:30]:
        words = text.split()
        for edits in range(len(words) // 10 + 1):
            copy = list(words)
            for at in rng.sample(range(len(copy)), edits):
                copy[at] = "changed"
            docs.append((100 * k + edits, f"{prose(rng, 40)} {' '.join(copy).upper() if 'é' not in text and 'ü' not in text else ' '.join(copy)} {prose(rng, 40)}"))
            expected.add((100 * k + edits, k))
        docs.append((100 * k + 50, " ".join(words[: len(words) // 2])))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    rows = benchmark_leaks.benchmark_matches(frame, benchmark, block_bytes=2_000).collect()
    assert {(r["doc_id"], r["item_id"]) for r in rows} == expected
    assert all(r["edits"] <= r["doc_id"] % 100 for r in rows)
    kept = benchmark_leaks.without_leaks(frame, benchmark).select("doc_id").collect()
    assert {r[0] for r in kept} == {d for d, _ in docs} - {d for d, _ in expected}
    assert benchmark_leaks.benchmark_matches(odd_docs, benchmark).count() == 0
    assert benchmark_leaks.without_leaks(odd_docs, benchmark.where("false")).count() == odd_docs.count()


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind: str, value: str) -> bool:
    digits = [int(c) for c in value if c.isdigit()]
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(digits[::-1])) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_personal_data(spark, odd_docs):
    # Invented addresses and numbers; the card number is the usual test number.
    texts = [
        "a@b.c_x@d.com é😀 x@y.zz", "1.2.3.4.5.6.7.8 and 999.1.1.1, 0001.2.3.255", "4111111111111111 12 then 4111-1111-1111-1111",
        "+1 (365) 555-7869 4556 or +49 30 1234567", "call 555-123-4567 or ann (at) example.org", "version 555-123-4567", "9" * 4000,
    ]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(texts, 50)), "doc_id long, text string"))
    model = personal_data.fit_candidates(spark)
    rows = personal_data.with_personal_data(docs, model).select("*", personal_data.spans_text(F.col("base_spans")).alias("base")).collect()
    for r in rows:
        text = r["text"] or ""
        assert r["base"] == ",".join(f"{k}:{m.start()}:{m.end()}" for k, p in PATTERNS.items() for m in re.finditer(p, text) if valid(k, m[0]))
        assert all(text[s["start"] : s["end"]] == s["value"] for s in r["base_spans"] + r["added_spans"])
    added = {r["doc_id"]: [s["value"] for s in r["added_spans"]] for r in rows}
    assert added[52] == ["4111111111111111"] and added[55] == []
    assert sorted(added[54]) == ["555-123-4567", "ann (at) example.org"]
    clean = {r["doc_id"]: r["text"] for r in personal_data.without_personal_data(docs.where("doc_id >= 50"), model).collect()}
    assert clean[52] == "[CARD] 12 then [CARD]" and clean[54] == "call [PHONE] or [EMAIL]" and clean[55] == texts[5]


def test_licences(spark, odd_docs):
    known = licences.known_licences(spark)
    mit = max((r["text"] for r in known.where("license_id = 'MIT'").collect()), key=len)
    docs = spark.createDataFrame([
        (1, mit.upper().replace("LICENSE", "licence").replace(",", " ,\n")), (2, "MIT License\n\nCopyright (c) 2020 Ann Example\n" + mit.split("\n", 1)[1]),
        (3, "some text\nReleased under the MIT licence\nmore"), (4, mit + " and more"), (5, "permission"),
    ], "doc_id long, text string")
    got = {(r["doc_id"], r["license_id"], r["scope"]) for r in licences.find_licences(docs, known).collect()}
    assert got == {(1, "MIT", "document"), (2, "MIT", "document"), (3, "MIT", "line")}
    assert licences.find_licences(odd_docs, known).count() == 0


def test_whole_licence_files(spark):
    folder = Path("/usr/share/common-licenses")
    names = {"Apache-2.0": "Apache-2.0", "GPL-2": "GPL-2.0", "GPL-3": "GPL-3.0", "LGPL-2.1": "LGPL-2.1", "MPL-2.0": "MPL-2.0", "BSD": "BSD-3-Clause"}
    texts = [(name, (folder / file).read_text()) for file, name in names.items() if (folder / file).exists()]
    if not texts:
        pytest.skip("this system has no licence texts")
    texts.append(("Apache-2.0", dict(texts)["Apache-2.0"].split("END OF TERMS AND CONDITIONS")[0]))
    docs = spark.createDataFrame([(k, text) for k, (_, text) in enumerate(texts)], "doc_id long, text string")
    known = licences.known_licences(spark)
    got = {(r["doc_id"], r["license_id"]) for r in licences.find_licences(docs, known).where("scope = 'document'").collect()}
    assert got == {(k, name) for k, (name, _) in enumerate(texts)}
    # The stems let every known text through.
    assert known.where("not lower(text) like '%licen%' and not lower(text) like '%permi%'").isEmpty()


def test_word_scores(spark, odd_docs):
    train = odd_docs.where("doc_id % 3 <> 1")
    words = lambda text: [*(text or "").encode().lower().split(), None]
    counts = Counter(w for r in train.collect() for w in words(r["text"]))
    total, distinct = sum(counts.values()), len(counts)
    model = word_model.learn_words(train)
    assert (model.train_tokens, model.distinct_words) == (total, distinct)
    rows = word_model.score_words(odd_docs, model).collect()
    texts = {r["doc_id"]: r["text"] for r in odd_docs.collect()}
    assert len(rows) == odd_docs.count()
    for r in rows:
        tokens = words(texts[r["doc_id"]])
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in tokens)
        assert r["n_tokens"] == len(tokens) and r["n_known"] == sum(w in counts for w in tokens)
        assert r["base_score"] == pytest.approx(base, rel=1e-9) and r["score"] <= 0
    assert word_model.score_words(odd_docs, word_model.learn_words(train.where("false"))).count() == odd_docs.count()


def test_word_scores_hold_every_pair(spark, monkeypatch):
    rng = random.Random(12)
    docs = spark.createDataFrame([(k, prose(rng, 300)) for k in range(40)] + [(None, "no id"), (2**60 + 1, None)], "doc_id long, text string").repartition(3)
    turned = docs.withColumn("text", F.array_join(F.reverse(F.split("text", r"\s+")), " "))
    model = word_model.learn_words(docs)

    def scores(frame):
        return {r["doc_id"]: r["score"] for r in word_model.score_words(frame, model).collect()}

    whole, other = scores(docs), scores(turned)
    # Each pair occurs once; the same words in another order are less likely.
    assert all(whole[k] > other[k] + 100 for k in range(40))
    monkeypatch.setattr(word_model, "BLOCK_BYTES", 1 << 12)
    assert scores(docs) == pytest.approx(whole, rel=1e-12)
    monkeypatch.setattr(word_model, "FILTER_BYTES", 1 << 10)
    assert scores(docs) == pytest.approx(whole, rel=1e-12)


def test_archives_round_trip(spark):
    rng = random.Random(6)
    html = ["<p>" + prose(rng, 60) + "</p>" for _ in range(40)]
    pages = [(k, f"http://example.org/{k}", html[k % 40]) for k in range(90)] + [(90, None, None), (91, "u v", ""), (None, "x", html[0]), (3, "again", html[3])]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = scratch_path(spark, "test-archives")
    archives = warc.write_archives(warc.mark_revisits(frame), folder, warc.train_dictionary(frame), archive_bytes=3_000)
    rows = warc.read_archives(archives, folder).collect()
    newest = {}
    for k, _, text in pages:
        newest[text or ""] = max(newest.get(text or "", -1), -1 if k is None else k)
    expected = Counter()
    for k, _, text in pages:
        payload, response = (text or "").encode(), newest[text or ""]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected[k, len(payload), digest, *(("response", None, text or "") if k == response else ("revisit", response, None))] += 1
    assert Counter((r["page_id"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"], r["html"]) for r in rows) == expected
    empty = frame.where("false")
    assert warc.read_archives(warc.write_archives(warc.mark_revisits(empty), folder + "-none", warc.train_dictionary(empty)), folder + "-none").count() == 0
