"""Refresh order, double listings, level shifts and validity periods against plain versions of their rules."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from meshlake.operators.adlog import ad_daily_history, union_ad_logs
from meshlake.operators.catalog import catalog_snapshot
from meshlake.operators.catalog_periods import catalog_on, catalog_periods, version_readers
from meshlake.operators.checks import level_shifts
from meshlake.operators.double_listings import double_listed_vehicles
from meshlake.operators.refresh_order import refresh_order
from meshlake.sources.tables import AD_LOG, read_table

DAY = dt.date(2024, 1, 1)


def test_refresh_order_of_tangled_contracts(spark):
    rng = random.Random(8)
    names = [f"f{k:02}" for k in range(40)]
    edges = {(rng.choice(names[:36]), rng.choice(names[:36])) for _ in range(42)} | {("f36", "f36"), ("f37", "f38"), ("f38", "f39"), ("f39", "f37"), ("f39", "f05")}
    reach = {n: {n} for n in names}
    for _ in names:
        for a, b in edges:
            reach[a] |= reach[b]
    unit = {n: min(m for m in reach[n] if n in reach[m]) for n in names}
    level = dict.fromkeys(names, 0)
    for _ in names:
        for a, b in edges:
            if unit[a] != unit[b]:
                for n in names:
                    if unit[n] == unit[a]:
                        level[n] = max(level[n], level[b] + 1)
    size = lambda n: sum(unit[m] == unit[n] for m in names)
    expected = {(n, unit[n], size(n), size(n) > 1 or (n, n) in edges, level[n]) for n in names}
    assert len({e[1] for e in expected if e[2] > 1}) > 1
    rows = [(a, "contract", b) for a, b in [*edges, *list(edges)[:5]]] + [("f00", "topic", None), ("f01", "contract", None)]
    contracts = spark.createDataFrame([(n, "id") for n in names], "file_path string, dpc_id string")
    got = refresh_order(contracts, spark.createDataFrame(rows, "file_path string, kind string, upstream_file string")).collect()
    assert {(r.file_path, r.unit, r.unit_size, r.in_cycle, r.level) for r in got} == expected and len(got) == len(names)


def test_double_listings_day_by_day(spark, monkeypatch):
    monkeypatch.setattr("meshlake.operators.double_listings.BLOCK", 4)
    rng = random.Random(2)
    day = lambda: DAY + dt.timedelta(days=rng.randint(0, 90))
    changes = []
    for i in range(40):
        vin = rng.choice(["hot", f"v{i // 3}", f"v{i // 3}"])
        for version in range(1, rng.randint(2, 5)):
            d = day()
            changes.append((i, "s", version, rng.choice(["ACTIVE", "ACTIVE", "ON_HOLD"]), d, dt.datetime.combine(d, dt.time(version)), rng.choice([vin, vin, None])))
    changes += changes[:9]
    gone = [(i, "s", 9, "REMOVED", day(), dt.datetime(2024, 2, 1), None) for i in (3, 11)]
    business, deleted = spark.createDataFrame(changes, AD_LOG), spark.createDataFrame(gone, AD_LOG)
    start, end = DAY + dt.timedelta(days=5), DAY + dt.timedelta(days=80)
    vins = {c[0]: c[6] for c in changes if c[6] and c[0] not in (3, 11)}
    active = defaultdict(set)
    for r in ad_daily_history(union_ad_logs(business, deleted), start, end).where("lifecycleStatus = 'ACTIVE'").collect():
        active[r.id].add(r.date)
    expected = {
        (a, b, vins[a], min(both), max(both), len(both)) for a in vins for b in vins
        if a < b and vins[a] == vins[b] and (both := active[a] & active[b])
    }
    got = [tuple(r) for r in double_listed_vehicles(business, deleted, start, end).collect()]
    assert set(got) == expected and len(got) == len(expected) > 20


def test_level_shifts_of_short_series(spark):
    rng = random.Random(6)
    series = {
        "step": [10] * 40 + [20] * 50, "flat": [7] * 60, "noisy": [rng.randint(90, 110) + 60 * (k >= 100) for k in range(150)],
        "none": [rng.randint(0, 50) for _ in range(90)], "short": [1] * 55,
    }
    rows = [(name, DAY + dt.timedelta(days=k), n) for name, values in series.items() for k, n in enumerate(values)]
    found = {r.topic: r for r in level_shifts(spark.createDataFrame(rows, "topic string, date date, n long"), ["topic"]).collect()}
    assert set(found) == set(series) - {"short"}
    for name, r in found.items():
        values = series[name]
        mean = lambda part: sum(part) / len(part)
        loss = {s: sum((x - mean(part)) ** 2 for part in (values[:s], values[s:]) for x in part) for s in range(28, len(values) - 27)}
        split = min(s for s in loss if loss[s] < min(loss.values()) + 1e-9)
        assert r.shift_date == DAY + dt.timedelta(days=split)
        assert (r.mean_before, r.mean_after) == pytest.approx((mean(values[:split]), mean(values[split:])))
        sd = (loss[split] / (len(values) - 2)) ** 0.5
        assert r.sd == pytest.approx(sd, abs=1e-6)
        assert r.shifted == (abs(r.mean_after - r.mean_before) > 4 * sd * (1 / split + 1 / (len(values) - split)) ** 0.5)
    assert found["step"].shifted and found["noisy"].shifted and not found["flat"].shifted


def test_periods_give_back_the_catalog_of_past_days(spark, sf001):
    revisions, end = read_table(spark, sf001, "catalog_revisions"), dt.date(2025, 1, 1)
    periods = catalog_periods(revisions, end).persist()
    assert periods.groupBy("file_path", "valid_from").count().where("count > 1").isEmpty()
    for day in (dt.date(2024, 3, 7), dt.date(2024, 9, 15), end):
        run = dt.datetime.combine(day, dt.time(7), dt.timezone.utc)
        files = revisions.where(F.col("modified_at") <= F.lit(run)).groupBy("file_path", "dir_name", "file_name").agg(
            F.max_by("body", F.struct("modified_at", "revision_id")).alias("body"), F.max("modified_at").alias("modified_at")
        ).where("body is not null")
        expected = catalog_snapshot(files, run, keep_file_path=True).drop("last_updated", "date")
        got = catalog_on(periods, day)
        assert sorted(map(repr, got.select(expected.columns).collect())) == sorted(map(repr, expected.collect())) and not got.isEmpty()
    # A period that follows another at once differs from it.
    row = F.to_json(F.struct(*[c for c in periods.columns if not c.startswith("valid")]), {"ignoreNullFields": "false"})
    rows = periods.select("file_path", row.alias("row"), "valid_from", "valid_to")
    after = rows.selectExpr("file_path", "row", "date_sub(valid_from, 1) as valid_to")
    assert rows.join(after, ["file_path", "row", "valid_to"]).isEmpty()


def test_readers_of_each_version(spark):
    port = '{"system":"bigquery","projectId":"p","dataset":"d","table":"t"}'
    day = lambda n: DAY + dt.timedelta(days=n)
    periods = spark.createDataFrame(
        [("a", "1", port, day(0), day(4)), ("a", None, port, day(5), day(9)), ("a", "1", port, day(10), None), ("b", "1", "{}", day(0), None)],
        "file_path string, dpc_version string, dpc_output_port string, valid_from date, valid_to date",
    )
    reads = [("x", 1), ("x", 1), ("x", 6), ("y", 5), ("y", 12), ("z", 11), ("z", 99), (None, 1)]
    log = spark.createDataFrame(
        [("p", "d", "t", who, dt.datetime.combine(day(n), dt.time(9)), False) for who, n in reads] + [("p", "d", "t", "own", dt.datetime(2024, 1, 2), True)],
        "table_catalog string, table_schema string, table_name string, principalEmail string, query_time timestamp, is_sa_self_ref_flag boolean",
    )
    rows = {(r.file_path, r.dpc_version): tuple(r)[2:] for r in version_readers(periods, log, day(20)).collect()}
    assert rows == {("a", "1"): (day(0), day(20), 3, 2), ("a", None): (day(5), day(9), 2, 1), ("b", "1"): (day(0), day(20), 0, 0)}
