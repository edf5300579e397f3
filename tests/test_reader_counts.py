"""Reader counts derived from attributed reads, against the same counts computed row by row in
Python from the attributed reads (which are themselves checked against the rules)."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from meshlake.plans import usage_jobs

CLASSES = {"user": "users", "looker_user": "looker_users", "service_account": "sas"}


def _month(d: dt.date) -> dt.date:
    return d.replace(day=1)


@pytest.fixture(scope="module", params=["sf001", "odd"])
def case(request, spark):
    base = request.getfixturevalue(request.param)
    reads = [r.asDict() for r in usage_jobs.usage_reads_attributed(spark, base).collect()]
    return spark, base, reads


def _classed(reads):
    return [r for r in reads if r["principal_class"] is not None and r["principalEmail"] is not None]


def test_product_monthly_users(case):
    spark, base, reads = case
    sets = defaultdict(lambda: {c: set() for c in CLASSES.values()})
    for r in _classed(reads):
        sets[(r["dp_id"], _month(r["date"]))][CLASSES[r["principal_class"]]].add(r["principalEmail"])
    want = {k: tuple(len(v[c]) for c in CLASSES.values()) for k, v in sets.items()}
    got = {(r.dp_id, r.month): (r.users, r.looker_users, r.sas)
           for r in usage_jobs.product_monthly_users(spark, base).collect()}
    assert got == want
    approx = {(r.dp_id, r.month): (r.users, r.looker_users, r.sas)
              for r in usage_jobs.product_monthly_users_approx(spark, base).collect()}
    assert set(approx) == set(want)
    for key, exact in want.items():
        for a, e in zip(approx[key], exact):
            assert abs(a - e) <= 0.1 * e, (key, a, e)


def test_platform_daily_readers(case):
    spark, base, reads = case
    sets = defaultdict(lambda: {c: set() for c in (*CLASSES.values(), "reads")})
    for r in _classed(reads):
        day = sets[r["date"]]
        day[CLASSES[r["principal_class"]]].add(r["principalEmail"])
        if r["job_id"] is not None:
            day["reads"].add(r["job_id"])
    want = {d: tuple(len(v[c]) for c in (*CLASSES.values(), "reads")) for d, v in sets.items()}
    got = {r.date: (r.users, r.looker_users, r.sas, r.reads)
           for r in usage_jobs.platform_daily_readers(spark, base).collect()}
    assert got == want


def _monthly_users(reads):
    users = defaultdict(set)
    for r in reads:
        if r["principal_class"] == "user" and r["principalEmail"] is not None:
            users[(r["dp_id"], r["dpc_id"], _month(r["date"]))].add(r["principalEmail"])
    return users


def test_contract_returning_users(case):
    spark, base, reads = case
    users = _monthly_users(reads)
    want = {}
    for (dp, dpc, month), emails in users.items():
        before = users.get((dp, dpc, _month(month - dt.timedelta(days=1))), set())
        back = len(emails & before)
        want[(dp, dpc, month)] = (len(emails), back, len(emails) - back)
    got = {(r.dp_id, r.dpc_id, r.month): (r.users, r.returning, r.new_users)
           for r in usage_jobs.contract_returning_users(spark, base).collect()}
    assert got == want


def test_top_contracts_by_users(case):
    spark, base, reads = case
    by_month = defaultdict(list)
    for (dp, dpc, month), emails in _monthly_users(reads).items():
        by_month[month].append((dp, dpc, len(emails)))
    want = {}
    for month, rows in by_month.items():
        rows.sort(key=lambda x: (-x[2], x[1] is None, x[1] or "", x[0] is None, x[0] or ""))
        for rank, (dp, dpc, n) in enumerate(rows[:10], start=1):
            want[(month, rank)] = (dp, dpc, n)
    got = {(r.month, r.rank): (r.dp_id, r.dpc_id, r.users)
           for r in usage_jobs.top_contracts_by_users(spark, base).collect()}
    assert got == want


def test_contract_rolling_7d_users(case):
    spark, base, reads = case
    keys = {(r.dp_id, r.dpc_id, r.date) for r in usage_jobs.usage_daily(spark, base).collect()}
    by_contract = defaultdict(list)
    for r in _classed(reads):
        by_contract[(r["dp_id"], r["dpc_id"])].append(r)
    want = {}
    for dp, dpc, day in keys:
        sets = {c: set() for c in CLASSES.values()}
        if dp is not None and dpc is not None and day is not None:
            for r in by_contract.get((dp, dpc), ()):
                if day - dt.timedelta(days=6) <= r["date"] <= day:
                    sets[CLASSES[r["principal_class"]]].add(r["principalEmail"])
        want[(dp, dpc, day)] = tuple(len(sets[c]) for c in CLASSES.values())
    got = {(r.dp_id, r.dpc_id, r.date): (r.users_7d, r.looker_users_7d, r.sas_7d)
           for r in usage_jobs.contract_rolling_7d_users(spark, base).collect()}
    assert got == want
