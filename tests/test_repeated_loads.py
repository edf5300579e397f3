"""Loads into tables that already hold data, and results without rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meshlake.operators import catalog as cat
from meshlake.operators.usage_table import schema_violations
from meshlake.plans import adlog_jobs, catalog_jobs, demand_jobs
from meshlake.plans.storage import scratch_path
from meshlake.sources.tables import read_table

DAY = dt.date(2024, 12, 10)


def _days(df) -> dict:
    return {r["date"]: r["n"] for r in df.groupBy("date").agg(F.count("*").alias("n")).collect()}


@pytest.mark.parametrize("dealer", [False, True])
def test_rerun_empties_a_day_without_events(spark, sf001, dealer):
    events, types = (read_table(spark, sf001, t) for t in ("demand_events", "demand_types"))
    path = scratch_path(spark, "rerun")
    run = lambda rows, end: demand_jobs.rerun_counts(spark, rows, types, path, DAY, end, dealer=dealer)
    before = _days(run(events, DAY + dt.timedelta(days=3)))
    gone = events.where(F.to_date("event_ts") != DAY)
    assert DAY in before and DAY not in _days(run(gone, DAY + dt.timedelta(days=1)))
    after = _days(spark.read.parquet(path))
    assert after == {d: n for d, n in before.items() if d != DAY}
    assert run(events.where("false"), DAY + dt.timedelta(days=3)).count() == 0


def test_redelivered_version_moves_to_its_later_day(spark):
    # Invented listings; the second load delivers version 1 of listing 7 again, a day later.
    schema = "id long, customerid_hash string, version int, lifecycleStatus string, date date, event_ts timestamp, vin string"
    row = lambda i, day: (i, "s", 1, "ACTIVE", dt.date(2024, 12, day), dt.datetime(2024, 12, day, 9), None)
    load = lambda rows, path, name: adlog_jobs.ingest_ad_log(
        spark, spark.createDataFrame(rows, schema), spark.createDataFrame([], schema), path, table_name=name)
    path = scratch_path(spark, "moved")
    load([row(7, 3), row(8, 3), row(9, 4), row(5, 6)], path, "moved_first")
    load([row(7, 5), row(9, 5), row(5, 2)], path, "moved_second")
    found = sorted((r["id"], r["date"].day) for r in spark.read.parquet(path).collect())
    assert found == [(5, 6), (7, 5), (8, 3), (9, 5)]


def test_every_broken_file_is_reported(spark):
    files = [(f"products/p{k}/p{k}.yaml", f"p{k}", f"p{k}.yaml", ": [", dt.datetime(2024, 1, 1)) for k in range(80)]
    files += [(f"products/p{k}/contracts/c.yaml", f"p{k}", "c.yaml", "a: 1", dt.datetime(2024, 1, 1)) for k in range(80)]
    frame = spark.createDataFrame(files, "file_path string, dir_name string, file_name string, body string, modified_at timestamp")
    with pytest.raises(catalog_jobs.CatalogValidationError) as error:
        catalog_jobs.load_catalog(spark, frame, scratch_path(spark, "s"), scratch_path(spark, "h"))
    assert all(f"products/p{k}/" in str(error.value) for k in range(80))


def test_unreadable_date_is_a_type_fault(spark):
    rows = spark.createDataFrame([("a", "b", "abc"), ("a", "c", None)], "dp_id string, dpc_id string, date string")
    assert {r["dpc_id"]: r["reason"] for r in schema_violations(rows).collect()} == {"b": "type", "c": "date_null"}


def test_unchanged_contract_without_id_is_no_change(spark, sf001):
    history = catalog_jobs.catalog_history_append(spark, sf001).withColumn("dpc_id", F.lit(None).cast("string"))
    later = history.withColumn("ingested_timestamp", F.col("ingested_timestamp") + F.expr("interval 1 day"))
    assert cat.history_changes(history.unionByName(later)).count() == 0
