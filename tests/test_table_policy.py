"""Table policy: publishing and partition expiry change external tables only, never managed data."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from meshlake.plans import ports
from meshlake.plans.storage import scratch_path
from meshlake.plans.tables import expire_partitions, register_table, write_partitioned


def test_managed_tables_are_refused(spark):
    dataset, name = uuid.uuid4().hex[:8], "managed"
    db = f"some_shop__{dataset}"
    spark.sql(f"CREATE DATABASE {db}")
    spark.sql(f"CREATE TABLE {db}.{name} (x INT, date DATE) USING parquet PARTITIONED BY (date)")
    spark.sql(f"INSERT INTO {db}.{name} VALUES (1, DATE'2020-01-01'), (2, DATE'2024-12-30')")
    try:
        with pytest.raises(ValueError, match="managed"):
            expire_partitions(spark, f"{db}.{name}", dt.date(2025, 1, 1), days=30)
        with pytest.raises(ValueError, match="managed"):
            ports.publish(spark, spark.range(1), "some-shop", dataset, name, scratch_path(spark, "policy"))
        assert sorted(r.x for r in spark.table(f"{db}.{name}").collect()) == [1, 2]
    finally:
        spark.sql(f"DROP DATABASE {db} CASCADE")


def test_external_tables_expire_and_republish(spark):
    path = scratch_path(spark, "policy_external")
    rows = [(1, dt.date(2020, 1, 1)), (2, dt.date(2024, 12, 30))]
    write_partitioned(spark.createDataFrame(rows, "x int, date date"), path, "date")
    table = register_table(spark, path)
    assert expire_partitions(spark, table, dt.date(2025, 1, 1), days=30) == ["2020-01-01"]
    assert [r.x for r in spark.table(table).collect()] == [2]
    # The files stay in the folder; registering it again must not bring the day back.
    assert register_table(spark, path, table) == table
    other = register_table(spark, path, kept_from=dt.date(2024, 12, 1))
    assert [[r.x for r in spark.table(t).collect()] for t in (table, other)] == [[2], [2]]
    dataset = uuid.uuid4().hex[:8]
    for project, n in (("shop-a", 1), ("shop-a", 2), ("shop-b", 3)):
        ports.publish(spark, spark.range(n), project, dataset, "port", scratch_path(spark, "policy_port"))
    assert [spark.table(ports.port_table(p, dataset, "port")).count() for p in ("shop-a", "shop-b")] == [2, 3]
