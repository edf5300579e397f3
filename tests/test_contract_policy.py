"""Promises that contracts make, held against listings of the warehouse: worked cases."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from meshlake.functions.cron import last_cron_time
from meshlake.operators import catalog as cat
from meshlake.operators import contracts as con
from meshlake.plans import catalog_jobs
from meshlake.plans.storage import scratch_path
from meshlake.sources.catalog_tree import open_folder

NOW = dt.datetime(2025, 1, 1, 7, tzinfo=dt.timezone.utc)  # a Wednesday
PORT = {"system": "bigquery", "projectId": "p", "dataset": "d", "table": "t"}


def _contract(name: str, fields=(), slas=(), port=PORT, inputs=(), version="1") -> dict:
    """An invented contract document."""
    return {
        "metadata": {"contractId": name, "contractName": name, "version": version}, "output": {"storage": port},
        "model": {"schema": json.dumps({"type": "record", "fields": list(fields)})}, "slas": list(slas), "inputs": list(inputs),
    }


def _docs(spark, *contracts: dict):
    return spark.createDataFrame([(c["metadata"]["contractId"], c["metadata"]["contractId"], json.dumps(c)) for c in contracts], "file_path string, dpc_id string, doc string")


@pytest.mark.parametrize("expression, expected", [
    ("10 1 * * *", (2025, 1, 1, 1, 10)), ("10 8 * * *", (2024, 12, 31, 8, 10)), ("*/20 * * * *", (2025, 1, 1, 7, 0)),
    ("0 6-9/2 * * MON,tue", (2024, 12, 31, 8, 0)), ("0 0 13 * 5", (2024, 12, 27, 0, 0)), ("0 0 29 2 *", (2024, 2, 29, 0, 0)),
    ("0 12 * * 7", (2024, 12, 29, 12, 0)), ("0 0 30 2 *", None), ("61 * * * *", None), ("daily", None), ("* * * *", None), (None, None),
    ("0 1 * * * *", None), ("0 0 1 * * ?", None),
])
def test_last_cron_time(expression, expected):
    assert last_cron_time(expression, NOW) == (expected and dt.datetime(*expected, tzinfo=dt.timezone.utc))


def test_refresh_is_judged_by_each_promise(spark):
    promise = lambda value, unit: {"property": "frequency", "value": value, "unit": unit}
    docs = _docs(
        spark, _contract("a", slas=[promise("60", "minute"), promise("15", "minute"), promise("0 5 * * *", "cron"), promise("often", "minute")]),
        _contract("b", slas=[promise("60", "minute")], port={**PORT, "table": "unwritten"}), _contract("c", slas=[promise("60", "minute")], port={"system": "kafka"}),
    )
    writes = [("p", "d", "t", None, 1, dt.datetime(2025, 1, 1, 6, 30)), ("p", "d", "t", None, 1, dt.datetime(2025, 1, 1, 8))]
    parts = spark.createDataFrame(writes, "table_catalog string, table_schema string, table_name string, partition_date date, total_rows long, last_modified timestamp")
    rows = {(r.file_path, r.sla_pos): r.refreshed for r in con.refresh_check(docs, parts, NOW).collect()}
    assert rows == {("a", 0): True, ("a", 1): False, ("a", 2): True, ("a", 3): None, ("b", 0): False}


def test_shortest_retention_holds(spark):
    keep = lambda value, unit="year": [{"property": "retention", "value": value, "unit": unit}]
    docs = _docs(spark, _contract("a", slas=keep("2")), _contract("b", slas=keep("1")), _contract("c", slas=keep("9", "moon")))
    days = [dt.date(2023, 12, 31), dt.date(2024, 1, 1), None]
    parts = spark.createDataFrame([("p", "d", "t", d, n) for d in days for n in (3, 5)], "table_catalog string, table_schema string, table_name string, partition_date date, total_rows long")
    assert [tuple(r)[3:] for r in con.expired_partitions(docs, parts, NOW.date()).collect()] == [(days[0], 1, 5)]
    assert [r.file_path for r in con.unusable_retention(docs).collect()] == ["c"]


def test_model_drift_findings(spark):
    fields = [
        {"name": "same", "type": ["null", "string"]}, {"name": "gone", "type": "int"}, {"name": "both", "type": "long"},
        {"name": "day", "type": {"type": "int", "logicalType": "date"}}, {"name": "free", "type": "double"},
    ]
    docs = _docs(spark, _contract("a", fields), _contract("b", fields, port={**PORT, "table": "never_made"}), _contract("c"))
    listed = [("same", "STRING", True), ("both", "STRING", True), ("day", "DATE", False), ("free", "STRING", False), ("more", "BOOL", True)]
    columns = spark.createDataFrame([("p", "d", "t", *c) for c in listed * 2], "table_catalog string, table_schema string, table_name string, column_name string, data_type string, is_nullable boolean")
    found = {(r.file_path, r.column_name, r.finding, r.declared_type, tuple(r.found_types)) for r in con.model_drift(docs, columns).collect()}
    assert found == {
        ("a", "gone", "missing", "int", ()), ("a", "more", "extra", None, ("BOOL",)), ("a", "both", "type", "long", ("STRING",)),
        ("a", "both", "nullability", "long", ("STRING",)), ("b", None, "no_table", None, ()),
    }


def test_orphan_inputs_compare_exactly(spark):
    reads = [{"storage": {"topic": t}} for t in ("own", "declared", "Declared", "nowhere")]
    docs = _docs(spark, _contract("a", inputs=[*reads, {"contract": "x"}], port={"system": "kafka", "topic": "own"}))
    topics = spark.createDataFrame([("s", "declared"), ("s2", "declared")], "service string, topic string")
    assert {(r.input_pos, r.topic) for r in con.orphan_inputs(docs, topics).collect()} == {(2, "Declared"), (3, "nowhere")}


def test_breaking_changes_and_their_readers(spark):
    path = "products/x/contracts/c.yaml"
    first = _contract("c", [{"name": "a", "type": "int"}, {"name": "b", "type": "int"}, {"name": "k", "type": "int"}])
    second = _contract("c", [{"name": "new", "type": "int"}, {"name": "k", "type": "int"}, {"name": "b", "type": ["null", "string"]}], version="2")
    day = lambda d: dt.datetime(2024, 3, d)
    rows = [("r1", path, json.dumps(first), day(1)), ("r2", path, ": [", day(2)), ("r3", path, json.dumps(second), day(3)), ("r4", path, None, day(4)), ("r5", path, json.dumps(first), day(5)), ("r6", "products/x/contracts/old/c.yaml", None, day(6))]
    compared = con.compared_revisions(spark.createDataFrame(rows, "revision_id string, file_path string, body string, modified_at timestamp"))
    found = {(r.revision_id, r.field_name, r.change, r.old_version, r.new_version) for r in con.breaking_changes(compared).collect()}
    assert found == {
        ("r3", "a", "removed", "1", "2"), ("r3", "b", "type", "1", "2"), ("r3", "b", "nullable", "1", "2"),
        *(("r4", f, "removed", "2", None) for f in ("new", "k", "b")),
    }
    read = lambda who, when, own=False, table="t": ("p", "d", table, who, when, own)
    reads = [read("u", day(3)), read("u", day(2)), read("u", day(2)), read("v", day(4)), read("w", day(1), None), read("w", day(1), True), read("w", day(1), table="T"), read(None, day(1)), read("z", day(3) - dt.timedelta(days=30))]
    log = spark.createDataFrame(reads, "table_catalog string, table_schema string, table_name string, principalEmail string, query_time timestamp, is_sa_self_ref_flag boolean")
    notice = {(r.revision_id, r.principalEmail, r.read_days, r.last_read) for r in con.change_notice(compared, log).collect()}
    assert notice == {("r3", "u", 1, day(2)), ("r3", "z", 1, day(3) - dt.timedelta(days=30)), ("r4", "u", 2, day(3))}


def test_folder_tree_gives_the_same_catalog(spark, odd):
    files = catalog_jobs._files(spark, odd)
    folder = scratch_path(spark, "tree")
    store, top = open_folder(folder)
    rows = [(r.file_path, r.body.encode()) for r in files.collect()]
    # Invented files: one that a load must not read, one directory whose contract is not UTF-8.
    rows += [("products/bad/bad.yaml", b"id: 1"), ("products/bad/contracts/_c.yaml", b"\xff\xfe"), ("products/bad/contracts/deep/c.yaml", b": [")]
    for path, body in rows:
        store.create_dir(f"{top}/{path}".rpartition("/")[0])
        with store.open_output_stream(f"{top}/{path}") as stream:
            stream.write(body)
    quarantine = scratch_path(spark, "quarantine")
    loaded = catalog_jobs.load_catalog_folder(spark, folder, quarantine)
    expected = cat.catalog_snapshot(files, catalog_jobs.RUN_TS, keep_file_path=True).select(*loaded.columns)
    assert loaded.count() == expected.count() > 0
    assert loaded.exceptAll(expected).isEmpty()
    failing = {r.dir_name: r.failing_files for r in spark.read.parquet(quarantine).collect()}
    assert failing["bad"] == ["products/bad/bad.yaml", "products/bad/contracts/_c.yaml"]
