"""Contract sections unnested into tables (model fields, PII flags, SLAs, checks, lineage edges),
against the same rows built in plain Python from the decoded documents."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

import brute
from meshlake.plans import catalog_jobs

T = brute._text


@pytest.fixture(params=["sf001", "odd"])
def contracts(request):
    """(file_path, dpc_id, doc) of parseable contract files of eligible folders, and the base dir."""
    base = request.getfixturevalue(request.param)
    eligible, _ = brute.classify(pq.read_table(f"{base}/catalog_files.parquet").to_pylist())
    docs = [(path, T(brute._get(doc, "metadata.contractId")), doc)
            for path, (_, kind, doc, parse_error, _) in brute.decode(eligible).items()
            if kind == "contract" and not parse_error]
    return base, docs


def _items(doc, key):
    v = brute._get(doc, key)
    if v is brute._ABSENT or v is None:
        return []
    return v if isinstance(v, list) else [v]


def _at(item, key):
    return T(brute._get(item, key)) if isinstance(item, dict) else None


def _fields(docs):
    rows = []
    for path, dpc, doc in docs:
        schema = brute._get(doc, "model.schema")
        contains = brute._get(doc, "model.containsPII")
        contains = None if contains is brute._ABSENT else contains
        if not isinstance(schema, str) or schema.startswith("local://"):
            continue
        try:
            record = json.loads(schema)
        except ValueError:
            continue
        fields = record.get("fields") if isinstance(record, dict) else None
        for pos, f in enumerate(fields if isinstance(fields, list) else []):
            t = f.get("type")
            members = t if isinstance(t, list) else [t]
            kept = [m for m in members if m != "null"]
            first = kept[0] if kept else None
            ftype = first.get("type") if isinstance(first, dict) else first
            rows.append((path, dpc, pos, f.get("name"), T(ftype), "null" in members if isinstance(t, list) else False,
                         f.get("isPII"), contains))
    return rows


def test_contract_fields(spark, contracts):
    base, docs = contracts
    got = Counter(tuple(r) for r in catalog_jobs.contract_fields(spark, base).collect())
    assert got == Counter(_fields(docs))


def test_pii_flag_mismatch(spark, contracts):
    base, docs = contracts
    by_file = {}
    for path, dpc, _, _, _, _, is_pii, contains in _fields(docs):
        prev = by_file.get(path, (dpc, contains, False))
        by_file[path] = (dpc, contains, prev[2] or is_pii is True)
    expected = {p: v for p, v in by_file.items() if v[1] is None or v[1] != v[2]}
    got = {r.file_path: (r.dpc_id, r.contains_pii, r.any_field_pii)
           for r in catalog_jobs.pii_flag_mismatch(spark, base).collect()}
    assert got == expected


def test_contract_slas(spark, contracts):
    base, docs = contracts
    expected = Counter(
        (path, dpc, pos, _at(s, "property"), _at(s, "value"), _at(s, "unit"))
        for path, dpc, doc in docs for pos, s in enumerate(_items(doc, "slas"))
    )
    assert Counter(tuple(r) for r in catalog_jobs.contract_slas(spark, base).collect()) == expected


def test_contract_checks(spark, contracts):
    base, docs = contracts
    expected = Counter(
        (path, dpc, pos, _at(q, "name"), _at(q, "toolName"), _at(q, "dimension.name"),
         _at(q, "toolSpecification.checkpointName"), _at(q, "toolSpecification.expectationSuiteName"))
        for path, dpc, doc in docs for pos, q in enumerate(_items(doc, "quality"))
    )
    assert Counter(tuple(r) for r in catalog_jobs.contract_checks(spark, base).collect()) == expected


def test_contract_lineage(spark, contracts):
    base, docs = contracts
    files_of = defaultdict(list)
    for path, dpc, _ in docs:
        if dpc is not None:
            files_of[dpc].append(path)
    expected = Counter()
    for path, dpc, doc in docs:
        for pos, e in enumerate(_items(doc, "inputs")):
            if isinstance(e, dict) and "contract" in e:
                up = T(e["contract"])
                for f in files_of.get(up, []) or [None]:
                    expected[(path, dpc, pos, "contract", None, up, f)] += 1
            elif isinstance(e, dict) and "storage" in e:
                expected[(path, dpc, pos, "topic", _at(e, "storage.topic"), None, None)] += 1
    got = Counter(tuple(r) for r in catalog_jobs.contract_lineage(spark, base).collect() if r.kind is not None)
    assert got == expected
