"""Catalog and usage jobs against plain-Python versions of the same rules, on the test tables."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pyarrow.parquet as pq
import pytest

import brute
from meshlake.plans import catalog_jobs, usage_jobs

AS_OF = dt.date(2025, 1, 1)


def _rows(base: str, table: str) -> list[dict]:
    return pq.read_table(f"{base}/{table}.parquet").to_pylist()


def _json_list(items):
    return tuple(json.dumps(json.loads(x), sort_keys=True) for x in items)


def _catalog_key(r):
    return (
        r["dp_id"], r["dp_name"], r["dp_owner_dataDomain"], r["dp_owner_contact"], r["da_owner_dataDomain"],
        r["da_owner_contact"], r["dp_maturity"], r["dpc_id"], r["dpc_name"], r["dpc_version"],
        _json_list(r["dpc_input_port"]), json.dumps(json.loads(r["dpc_output_port"]), sort_keys=True),
        _json_list(r["dpc_quality"]),
    )


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_snapshot_matches_rules(spark, request, tables):
    base = request.getfixturevalue(tables)
    files = _rows(base, "catalog_files")
    got = catalog_jobs.catalog_snapshot_valid(spark, base).collect()
    assert Counter(_catalog_key(r.asDict()) for r in got) == Counter(_catalog_key(r) for r in brute.snapshot(files))
    assert {r["last_updated"] for r in got} <= {dt.datetime(2025, 1, 1, 7, 0)}
    assert {r["date"] for r in got} <= {dt.date(2025, 1, 1)}


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_validation_and_skipped_files_match_rules(spark, request, tables):
    base = request.getfixturevalue(tables)
    files = _rows(base, "catalog_files")
    got = sorted((r.file_path, r.parse_error, tuple(r.missing_keys))
                 for r in catalog_jobs.catalog_validation(spark, base).collect())
    assert got == brute.failures(files)
    skipped = sorted(tuple(r) for r in catalog_jobs.skipped_catalog_files(spark, base).collect())
    assert skipped == sorted(brute.classify(files)[1])


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_strict_load_writes_nothing_on_failure(spark, request, tables):
    base = request.getfixturevalue(tables)
    files = _rows(base, "catalog_files")
    got = catalog_jobs.catalog_load(spark, base).collect()
    if brute.failures(files):
        assert got == []
    else:
        expected = brute.snapshot(files, quarantine=False)
        assert Counter(_catalog_key(r.asDict()) for r in got) == Counter(_catalog_key(r) for r in expected)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_usage_daily_matches_rules(spark, request, tables):
    base = request.getfixturevalue(tables)
    snap = brute.snapshot(_rows(base, "catalog_files"))
    expected = Counter(
        (dp, dpc, day, tuple(u), tuple(lk), tuple(s), a, b, c)
        for dp, dpc, day, u, lk, s, a, b, c in brute.usage_daily(snap, _rows(base, "query_log"))
    )
    got = Counter(
        (r.dp_id, r.dpc_id, r.date, tuple(r.users), tuple(r.looker_users), tuple(r.sas), r.total_sas,
         r.total_users, r.total_looker_users)
        for r in usage_jobs.usage_daily(spark, base).collect()
    )
    assert got == expected


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_attributed_reads_match_rules(spark, request, tables):
    base = request.getfixturevalue(tables)
    snap = brute.snapshot(_rows(base, "catalog_files"))
    expected = Counter(
        (job, dp, dpc, day, ts.astimezone(dt.timezone.utc).replace(tzinfo=None), email, cls)
        for job, dp, dpc, day, ts, email, cls in brute.attributed(snap, _rows(base, "query_log"))
    )
    got = Counter(tuple(r) for r in usage_jobs.usage_reads_attributed(spark, base).collect())
    assert got == expected


def test_usage_totals_equal_array_sizes(spark, sf001):
    for r in usage_jobs.usage_daily(spark, sf001).collect():
        assert (r.total_users, r.total_looker_users, r.total_sas) == (len(r.users), len(r.looker_users), len(r.sas))
        assert list(r.users) == sorted(set(r.users))


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_unattributed_tables_match_rules(spark, request, tables):
    base = request.getfixturevalue(tables)
    published = {addr for _, _, addr in brute.ports(brute.snapshot(_rows(base, "catalog_files")))}
    groups = {}
    for r in _rows(base, "query_log"):
        addr = (r["table_catalog"], r["table_schema"], r["table_name"])
        if r["is_sa_self_ref_flag"] is not False or (None not in addr and addr in published):
            continue
        ts = r["query_time"].astimezone(dt.timezone.utc).replace(tzinfo=None)
        g = groups.setdefault(addr, {"reads": 0, "emails": set(), "times": []})
        g["reads"] += 1
        g["times"].append(ts)
        if r["principalEmail"] is not None:
            g["emails"].add(r["principalEmail"])
    expected = {a: (g["reads"], len(g["emails"]), min(g["times"]), max(g["times"])) for a, g in groups.items()}
    got = {(r.table_catalog, r.table_schema, r.table_name): (r.reads, r.principals, r.first_read, r.last_read)
           for r in usage_jobs.unattributed_tables(spark, base).collect()}
    assert got == expected


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_unused_contracts_match_rules(spark, request, tables):
    base = request.getfixturevalue(tables)
    as_of = dt.date(2025, 1, 1)
    snap = brute.snapshot(_rows(base, "catalog_files"))
    last = {(dp, dpc): None for dp, dpc, _ in brute.ports(snap)}
    recent = set()
    for _, dp, dpc, day, _, _, _ in brute.attributed(snap, _rows(base, "query_log")):
        if day < as_of:
            prev = last[(dp, dpc)]
            last[(dp, dpc)] = day if prev is None else max(prev, day)
            if day >= as_of - dt.timedelta(days=30):
                recent.add((dp, dpc))
    expected = {k: v for k, v in last.items() if k not in recent}
    got = {(r.dp_id, r.dpc_id): r.last_read_date for r in usage_jobs.unused_contracts(spark, base).collect()}
    assert got == expected


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_history_append_copies_each_run(spark, request, tables):
    base = request.getfixturevalue(tables)
    expected = Counter(_catalog_key(r) for r in brute.snapshot(_rows(base, "catalog_files")))
    run_ts = dt.datetime(2025, 1, 1, 7)
    got = catalog_jobs.catalog_history_append(spark, base).collect()
    assert {(r.ingested_timestamp, r.date) for r in got} <= {(run_ts, run_ts.date())}
    assert Counter(_catalog_key(r.asDict()) for r in got) == expected
    # A second run appends a second full copy with its own stamp; the first copy is untouched.
    from meshlake.plans.storage import scratch_path

    files = spark.read.parquet(f"{base}/catalog_files.parquet")
    history = scratch_path(spark, "history_test")
    later = dt.datetime(2025, 1, 2, 7, tzinfo=dt.timezone.utc)
    for ts in (dt.datetime(2025, 1, 1, 7, tzinfo=dt.timezone.utc), later):
        catalog_jobs.load_valid_catalog(spark, files, scratch_path(spark, "snap_test"), history,
                                        scratch_path(spark, "quarantine_test"), run_ts=ts)
    rows = spark.read.parquet(history).collect()
    for stamp in (run_ts, dt.datetime(2025, 1, 2, 7)):
        copy = [r.asDict() for r in rows if r.ingested_timestamp == stamp]
        assert Counter(_catalog_key(r) for r in copy) == expected
        assert {r["date"] for r in copy} <= {stamp.date()}
