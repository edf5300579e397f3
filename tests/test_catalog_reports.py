"""Catalog reports (ports, shared tables, duplicate ids, maturity, topic consumers) against the
plain-Python catalog rules."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

import brute
from meshlake.plans import catalog_jobs


@pytest.fixture(params=["sf001", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


def _files(base):
    return pq.read_table(f"{base}/catalog_files.parquet").to_pylist()


def _port_values(text):
    try:
        port = json.loads(text) if text is not None else None
    except ValueError:
        port = None
    if not isinstance(port, dict):
        port = {}
    return tuple(brute._text(port.get(k, brute._ABSENT))
                 for k in ("system", "projectId", "dataset", "table", "view", "topic"))


def test_contract_ports(spark, base):
    expected = Counter((r["dp_id"], r["dpc_id"], *_port_values(r["dpc_output_port"]))
                       for r in brute.snapshot(_files(base)))
    got = Counter(tuple(r) for r in catalog_jobs.contract_ports(spark, base).collect())
    assert got == expected


def test_shared_output_tables(spark, base):
    owners = defaultdict(set)
    for r in catalog_jobs.contract_ports(spark, base).collect():
        if r.system == "bigquery" and None not in (r.project_id, r.dataset, r.table_name):
            owners[(r.project_id, r.dataset, r.table_name)].add((r.dp_id, r.dpc_id))
    expected = {a: (len(o), sorted({dpc for _, dpc in o if dpc is not None}))
                for a, o in owners.items() if len(o) >= 2}
    got = {(r.project_id, r.dataset, r.table_name): (r.n_contracts, list(r.contracts))
           for r in catalog_jobs.shared_output_tables(spark, base).collect()}
    assert got == expected


def test_duplicate_contract_ids(spark, base):
    eligible, _ = brute.classify(_files(base))
    paths = defaultdict(list)
    for path, (_, kind, doc, parse_error, _) in brute.decode(eligible).items():
        if kind == "contract" and not parse_error:
            dpc = brute._text(brute._get(doc, "metadata.contractId"))
            if dpc is not None:
                paths[dpc].append(path)
    expected = {k: (len(v), sorted(v)) for k, v in paths.items() if len(v) >= 2}
    got = {r.dpc_id: (r.n_files, list(r.files)) for r in catalog_jobs.duplicate_contract_ids(spark, base).collect()}
    assert got == expected


def test_catalog_maturity_summary(spark, base):
    groups = defaultdict(lambda: (set(), [0]))
    for r in brute.snapshot(_files(base)):
        ids, n = groups[(r["dp_owner_dataDomain"], r["dp_maturity"])]
        if r["dp_id"] is not None:
            ids.add(r["dp_id"])
        n[0] += 1
    expected = {k: (len(ids), n[0]) for k, (ids, n) in groups.items()}
    got = {(r.dp_owner_dataDomain, r.dp_maturity): (r.products, r.contracts)
           for r in catalog_jobs.catalog_maturity_summary(spark, base).collect()}
    assert got == expected


def test_topic_consumers(spark, base):
    files, ids = defaultdict(set), defaultdict(set)
    for r in catalog_jobs.contract_lineage(spark, base).collect():
        if r.kind == "topic" and r.topic is not None:
            files[r.topic].add(r.file_path)
            if r.dpc_id is not None:
                ids[r.topic].add(r.dpc_id)
    expected = {t: (len(f), sorted(ids[t])) for t, f in files.items()}
    got = {r.topic: (r.n_files, list(r.contracts)) for r in catalog_jobs.topic_consumers(spark, base).collect()}
    assert got == expected
