"""Reader footprints, downstream reach, approximate reach and lifetime quantiles, against the same
figures computed row by row in Python from already-checked inputs."""

from __future__ import annotations

import json
from collections import defaultdict

import pytest

from meshlake.plans import adlog_jobs, catalog_jobs, demand_jobs, usage_jobs


@pytest.fixture(params=["sf001", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


def test_principal_footprint(spark, base):
    per = defaultdict(lambda: {"contracts": set(), "days": set(), "reads": 0})
    for r in usage_jobs.usage_reads_attributed(spark, base).collect():
        if r.principalEmail is None:
            continue
        p = per[r.principalEmail]
        p["contracts"].add((r.dp_id, r.dpc_id))
        p["days"].add(r.date)
        p["reads"] += 1
    want = {e: (len(p["contracts"]), len(p["days"]), p["reads"], min(p["days"]), max(p["days"]))
            for e, p in per.items()}
    got = {r.principalEmail: (r.n_contracts, r.n_days, r.n_reads, r.first_day, r.last_day)
           for r in usage_jobs.principal_footprint(spark, base).collect()}
    assert got == want


def test_downstream_reach(spark, base):
    users_of = defaultdict(set)
    for r in usage_jobs.usage_reads_attributed(spark, base).collect():
        if r.principal_class == "user" and r.principalEmail is not None:
            users_of[r.dpc_id].add(r.principalEmail)
    contract_id = {r.file_path: r.dpc_id for r in catalog_jobs.contract_docs(spark, base).collect()}
    descendants = defaultdict(set)
    for r in catalog_jobs.lineage_closure(spark, base).collect():
        descendants[r.ancestor_file].add(r.file_path)
    published = {
        (r.file_path, r.dpc_id)
        for r in catalog_jobs.valid_snapshot(spark, base, keep_file_path=True).collect()
        if (json.loads(r.dpc_output_port) or {}).get("system") == "bigquery"
    }
    want = {}
    for path, dpc in published:
        own = users_of.get(dpc, set()) if dpc is not None else set()
        reach = set(own)
        for g in descendants[path] - {path}:
            if contract_id.get(g) is not None:
                reach |= users_of.get(contract_id[g], set())
        want[path] = (dpc, len(own), len(reach))
    got = {r.file_path: (r.dpc_id, r.own_users, r.reach_users)
           for r in usage_jobs.downstream_reach(spark, base).collect()}
    assert got == want


def test_seller_daily_reach_approx(spark, base):
    ads, views = defaultdict(set), defaultdict(int)
    for r in demand_jobs.mapped_events(spark, base).where("demand_type = 'ad_view' AND ad_id IS NOT NULL").collect():
        ads[(r.sellerid, r.date)].add(r.ad_id)
        views[(r.sellerid, r.date)] += 1
    got = {(r.sellerid, r.date): (r.ads, r.views) for r in demand_jobs.seller_daily_reach_approx(spark, base).collect()}
    assert set(got) == set(views)
    for key, (n_ads, n_views) in got.items():
        assert n_views == views[key]
        assert abs(n_ads - len(ads[key])) <= 0.1 * len(ads[key])


def test_lifetime_quantiles_approx(spark, base):
    groups = defaultdict(list)
    for r in adlog_jobs.ad_lifetime(spark, base).where("is_deleted AND listed_days IS NOT NULL").collect():
        groups[r.first_date.replace(day=1)].append(r.listed_days)
    got = {r.month: r for r in adlog_jobs.ad_lifetime_quantiles_approx(spark, base).collect()}
    assert set(got) == set(groups)
    for month, values in groups.items():
        values.sort()
        n = len(values)
        row = got[month]
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            ranks = [i for i, x in enumerate(values) if x == v]
            assert ranks, (month, q, v)
            tol = 0.01 * n + 1
            assert ranks[0] - tol <= q * n <= ranks[-1] + 1 + tol, (month, q, v, ranks, n)
