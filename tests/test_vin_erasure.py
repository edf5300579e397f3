"""VINs erased day by day from the stored log, against the same rules applied row by row."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from pathlib import Path

from pyspark.sql import functions as F

from meshlake.plans.storage import scratch_path
from meshlake.plans.vin_erasure import erase_vins, erasure_days, store_log
from meshlake.sources.tables import AD_LOG

DAYS = [dt.date(2024, 5, 1) + dt.timedelta(days=k) for k in range(6)]


def _logs(spark):
    """Invented listings, some far apart in their ids, with repeated rows and repeated deletions."""
    rng = random.Random(3)
    ids = [1, 7, 32_767, 32_768, 3_000_000_001, -5, *range(100, 115)]
    row = lambda i, day, vin: (i, "s", 1, "ACTIVE", day, dt.datetime.combine(day, dt.time()), vin)
    changes = [row(rng.choice(ids), rng.choice(DAYS), rng.choice(["v1", "v2", None])) for _ in range(60)]
    changes += rng.choices(changes, k=15)
    deletions = [row(i, rng.choice(DAYS), None) for i in rng.sample(ids, 12) for _ in range(2)]
    return changes, deletions, spark.createDataFrame(changes, AD_LOG), spark.createDataFrame(deletions, AD_LOG)


def _expected(changes: list, deletions: list) -> dict:
    gone = {i: min(d[4] for d in deletions if d[0] == i) for i in {d[0] for d in deletions}}
    lost = defaultdict(list)
    for r in changes:
        if r[6] and r[0] in gone and r[4] < gone[r[0]]:
            lost[gone[r[0]], r[4]].append(r[0])
    return {k: (len(set(v)), len(v)) for k, v in lost.items()}


def _files(path: str) -> dict[str, set[str]]:
    found = defaultdict(set)
    for file in Path(path.removeprefix("file:")).glob("date=*/*.parquet"):
        found[file.parent.name.removeprefix("date=")].add(file.name)
    return found


def _report(rows) -> dict:
    return {(r["erasure_date"], r["partition_date"]): (r["listings"], r["rows_erased"]) for r in rows.collect()}


def test_each_day_opens_only_partitions_with_a_vin_to_erase(spark):
    changes, deletions, log, deleted = _logs(spark)
    expected, path, got = _expected(changes, deletions), scratch_path(spark, "test-log"), {}
    store_log(log, deleted, path)
    for day in DAYS:
        due = {str(p) for e, p in expected if e == day}
        before, aside = _files(path), {}
        for name in set(before) - due:  # a day that isn't due can't even be read
            for file in Path(path.removeprefix("file:"), f"date={name}").glob("*.parquet"):
                aside[file] = file.read_bytes()
                file.write_bytes(b"made unreadable for this test")
                file.with_name(f".{file.name}.crc").unlink(missing_ok=True)
        got |= _report(erase_vins(spark, path, erasure_days(deleted).where(F.col("erased_on") == F.lit(day))))
        for file, content in aside.items():
            file.write_bytes(content)
        after = _files(path)
        assert {name for name in after if after[name] != before[name]} == due
    assert got == expected and len({e for e, _ in expected}) > 2
    ids = {d[0] for d in deletions}
    left = spark.read.schema(AD_LOG).parquet(path).select("id", "date", "vin").collect()
    assert sorted(map(repr, map(tuple, left))) == sorted(repr((r[0], r[4], None if r[0] in ids else r[6])) for r in changes)


def test_days_caught_up_at_once_and_again(spark):
    changes, deletions, log, deleted = _logs(spark)
    path = scratch_path(spark, "test-log")
    store_log(log, deleted, path)
    assert _report(erase_vins(spark, path, erasure_days(deleted))) == _expected(changes, deletions)
    assert _report(erase_vins(spark, path, erasure_days(deleted))) == {}
