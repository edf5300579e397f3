"""Small hand-worked cases for the usage roll-up, the upsert, the catalog load and the checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from meshlake.functions.documents import yaml_to_json
from meshlake.operators import catalog as cat
from meshlake.operators import checks, usage, usage_table
from meshlake.sources.tables import CATALOG_FILES, QUERY_LOG, USAGE

D1, D2, D3 = dt.datetime(2024, 5, 1, 10), dt.datetime(2024, 5, 2, 10), dt.datetime(2024, 5, 3, 10)
PORT_T = '{"system":"bigquery","projectId":"p","dataset":"d","table":"t"}'
PORT_U = '{"system":"bigquery","projectId":"p","dataset":"d","table":"unread"}'


def _snapshot(spark):
    rows = [("p", "c1", PORT_T), ("p", "c2", PORT_T), ("p", "c3", PORT_U)]
    return spark.createDataFrame(rows, "dp_id string, dpc_id string, dpc_output_port string").withColumn(
        "date", F.lit(dt.date(2024, 12, 31))
    )


def test_reader_classes_and_days(spark):
    # Made-up principals for the test.
    log = [
        ("j1", "p", "d", "t", "ann", D1, True, False),
        ("j2", "p", "d", "t", "ann", D1, True, False),
        ("j3", "p", "d", "t", "looker-fan", D1, True, False),
        ("j4", "p", "d", "t", "looker-sa", D1, False, False),
        ("j5", "p", "d", "t", "Looker-sa", D1, False, False),
        ("j6", "p", "d", "t", "etl", D1, False, True),
        ("j7", "p", "d", "t", "bob", D2, None, False),
        ("j8", "p", "d", "t", None, D2, True, False),
        ("j9", "p", "d", "t", "ann", D3, True, None),
    ]
    out = usage.usage_daily(_snapshot(spark), spark.createDataFrame(log, QUERY_LOG), dt.date(2025, 1, 1))
    got = sorted(tuple(r) for r in out.collect())
    day1 = (["ann", "looker-fan"], ["looker-sa"], ["Looker-sa"], 1, 2, 1)
    day2 = ([], [], [], 0, 0, 0)
    assert got == sorted(
        [("p", c, dt.date(2024, 5, 1), *day1) for c in ("c1", "c2")]
        + [("p", c, dt.date(2024, 5, 2), *day2) for c in ("c1", "c2")]
    )


def test_upsert_cases(spark):
    d, late = dt.date(2024, 5, 1), dt.date(2025, 3, 1)
    old, new = (["a"], [], [], 0, 1, 0), (["b", "c"], [], ["s"], 1, 2, 0)
    target = [
        ("p", "both", d, *old), ("p", "target_only", d, *old), ("p", "twice", d, *old), ("p", "twice", d, *old),
        ("p", "future", late, *old), (None, "nullkey", d, *old),
    ]
    source = [("p", "both", d, *new), ("p", "source_only", d, *new), ("p", "twice", d, *new),
              ("p", "future", late, *new), (None, "nullkey", d, *new)]
    out = usage_table.upsert_rows(
        spark.createDataFrame(target, USAGE), spark.createDataFrame(source, USAGE), dt.date(2025, 1, 1)
    )
    got = sorted((tuple(r) for r in out.collect()), key=str)
    expected = [
        ("p", "both", d, *new), ("p", "target_only", d, *old), ("p", "twice", d, *new), ("p", "twice", d, *new),
        ("p", "source_only", d, *new), ("p", "future", late, *old), ("p", "future", late, *new),
        (None, "nullkey", d, *old), (None, "nullkey", d, *new),
    ]
    assert got == sorted(expected, key=str)
    assert out.count() == len(target) + 3


PRODUCT = """id: {id}
name: {name}
maturity: active
dataProductOwner:
  tenant: t
  dataDomain: dom
  contact: someone
{extra}"""
CONTRACT = """metadata:
  contractId: {cid}
  contractName: n
{version}output:
  storage:
    system: bigquery
    projectId: p
    dataset: d
    table: t
{extra}"""


def _files(spark, docs):
    rows = [(path, path.split("/")[1], path.split("/")[-1], body, dt.datetime(2024, 1, 1)) for path, body in docs]
    return spark.createDataFrame(rows, CATALOG_FILES)


def test_catalog_dirty_cases(spark):
    # Made-up catalog documents covering the dirty shapes the load must handle.
    docs = [
        ("products/a/a.yaml", PRODUCT.format(id="A-ID", name="null", extra="")),
        ("products/a/contracts/one.yaml", CONTRACT.format(cid="c1", version="  version: 1.10\n",
                                                          extra="inputs:\n  storage:\n    topic: x\nquality: null\n")),
        ("products/a/contracts/two.yaml", 'metadata:\n  contractId: c2\n  contractName: "say \\"hi\\""\n'
                                          "  version: '2'\n"),
        ("products/a/contracts/three.yml", "not: read"),
        ("products/b/b.yaml", PRODUCT.format(id="b", name="B", extra="dataAssetOwner: null\n")),
        ("products/b/contracts/x.yaml", CONTRACT.format(cid="cb", version="  version: '1'\n", extra="")),
        ("products/c/contracts/y.yaml", ": broken: ["),
        ("products/d/d.yaml", ": broken: ["),
    ]
    files = _files(spark, docs)
    snap = {r.dpc_id: r for r in cat.catalog_snapshot(files, "2025-01-01 07:00:00").collect()}
    assert set(snap) == {"c1", "c2"}
    assert snap["c1"].dp_id == "A-ID" and snap["c1"].dp_name is None
    assert snap["c1"].da_owner_dataDomain == "" and snap["c1"].dpc_version == "1.1"
    assert snap["c1"].dpc_input_port == ['{"storage":{"topic":"x"}}'] and snap["c1"].dpc_quality == ["null"]
    assert snap["c2"].dpc_output_port == "{}" and snap["c2"].dpc_input_port == []
    assert snap["c2"].dpc_name == 'say "hi"'
    failures = {r.file_path: list(r.missing_keys) for r in cat.validation_failures(files).collect()}
    assert failures == {"products/b/b.yaml": ["dataAssetOwner"]}
    skipped = {r.file_path: r.reason for r in cat.skipped_files(files).collect()}
    assert skipped == {
        "products/a/contracts/three.yml": "not_yaml",
        "products/c/contracts/y.yaml": "no_product_file",
        "products/d/d.yaml": "no_contracts",
    }


def test_weekday_band_bounds(spark):
    base = dt.date(2024, 1, 1)
    counts = [90, 100, 110]
    for today, expected in ((75, True), (125, True), (74, False), (126, False)):
        rows = [(base + dt.timedelta(days=7 * i), n) for i, n in enumerate(counts + [today])]
        cal = spark.createDataFrame(rows, "date date, n long").withColumn("g", F.lit("x"))
        last = checks.weekday_band(cal, ["g"]).orderBy(F.col("date").desc()).first()
        assert (last.mean, last.sd, last.low, last.high) == (100.0, 10.0, 75.0, 125.0)
        assert last.passed is expected
    rows = [(base, 90), (base + dt.timedelta(days=7), 100), (base + dt.timedelta(days=14), 1000)]
    cal = spark.createDataFrame(rows, "date date, n long").withColumn("g", F.lit("x"))
    last = checks.weekday_band(cal, ["g"]).orderBy(F.col("date").desc()).first()
    assert last.baseline_days == 2 and last.passed is None and last.mean is None


def test_freshness_calendar(spark):
    days = [dt.date(2024, 1, d) for d in (1, 2, 4)]
    counts = spark.createDataFrame([(d, 1) for d in days], "date date, n long").withColumn("g", F.lit("x"))
    groups = spark.createDataFrame([("x",)], "g string")
    cal = checks.freshness(checks.daily_calendar(groups, dt.date(2024, 1, 1), dt.date(2024, 1, 5), counts, ["g"]))
    assert sorted(r.date.day for r in cal.where(~F.col("passed")).collect()) == [3, 5]


def test_calendar_of_a_group_that_starts_later_is_empty(spark):
    groups = spark.createDataFrame([("x", dt.date(2024, 1, 4)), ("y", dt.date(2024, 1, 9))], "g string, since date")
    counts = spark.createDataFrame([], "g string, date date, n long")
    days = checks.daily_calendar(groups, F.col("since"), dt.date(2024, 1, 5), counts, ["g"])
    assert sorted((r.g, r.date.day) for r in days.collect()) == [("x", 4), ("x", 5)]


def test_odd_yaml_documents_are_decoded_or_reported():
    assert yaml_to_json("a: !!set {y, x}") == (False, '{"a": ["x", "y"]}')
    for body in ("a: &a [*a]", "a: [", 'a: "\\ud800"', "[" * 5000, None):
        assert yaml_to_json(body) == (True, None)


def test_check_summary_verdicts(spark):
    day = [dt.date(2024, 1, d) for d in range(1, 5)]
    rows = [
        ("all_pass", day[0], True), ("all_pass", day[1], True),
        ("one_fail", day[2], False), ("one_fail", day[0], True), ("one_fail", day[1], None),
        ("undecided", day[0], None), ("undecided", day[1], None),
        ("two_fail", day[3], False), ("two_fail", day[1], False),
    ]
    runs = spark.createDataFrame(rows, "g string, date date, passed boolean")
    got = {r.g: r for r in checks.check_summary(runs, ["g"]).collect()}
    assert (got["all_pass"].passed, got["all_pass"].days, got["all_pass"].failing_days) == (True, 2, [])
    assert (got["one_fail"].passed, got["one_fail"].days_failed, got["one_fail"].days_undecided) == (False, 1, 1)
    assert got["one_fail"].failing_days == [day[2]]
    assert got["undecided"].passed is None and got["undecided"].days_undecided == 2
    assert got["two_fail"].failing_days == [day[1], day[3]] and got["two_fail"].passed is False


def test_duplicate_contract_ids_cases(spark):
    # Made-up catalog documents: one id declared three times in eligible folders, a variant with a
    # trailing space, an unparseable file and a folder without its product file.
    v = "  version: '1'\n"
    docs = [
        ("products/a/a.yaml", PRODUCT.format(id="a", name="A", extra="")),
        ("products/a/contracts/one.yaml", CONTRACT.format(cid="dup", version=v, extra="")),
        ("products/a/contracts/two.yaml", CONTRACT.format(cid="dup", version=v, extra="")),
        ("products/a/contracts/three.yaml", CONTRACT.format(cid="'dup '", version=v, extra="")),
        ("products/a/contracts/four.yaml", ": broken: ["),
        ("products/b/b.yaml", PRODUCT.format(id="b", name="B", extra="")),
        ("products/b/contracts/x.yaml", CONTRACT.format(cid="dup", version=v, extra="")),
        ("products/c/contracts/y.yaml", CONTRACT.format(cid="dup", version=v, extra="")),
    ]
    got = {r.dpc_id: (r.n_files, list(r.files)) for r in cat.duplicate_contract_ids(_files(spark, docs)).collect()}
    assert got == {"dup": (3, ["products/a/contracts/one.yaml", "products/a/contracts/two.yaml",
                               "products/b/contracts/x.yaml"])}


def test_unused_contracts_cases(spark):
    # Made-up reads: table t read on 2024-05-01 and by a self-reference later; the unread table is
    # read only on the run day itself, which does not count.
    ports = usage.table_ports(_snapshot(spark), dt.date(2025, 1, 1))
    log = spark.createDataFrame([
        ("j1", "p", "d", "t", "ann", D1, True, False),
        ("j2", "p", "d", "t", "etl", dt.datetime(2024, 5, 10, 9), False, True),
        ("j3", "p", "d", "unread", "ann", dt.datetime(2024, 5, 15, 0, 1), True, False),
    ], QUERY_LOG)

    def run(as_of):
        return {(r.dp_id, r.dpc_id): r.last_read_date for r in usage.unused_contracts(ports, log, as_of).collect()}

    # The window is the 30 days before the run day: [as_of - 30, as_of).
    last = {("p", c): dt.date(2024, 5, 1) for c in ("c1", "c2")}
    assert run(dt.date(2024, 5, 15)) == {("p", "c3"): None}
    assert run(dt.date(2024, 5, 31)) == {}
    assert run(dt.date(2024, 6, 1)) == last
    assert run(dt.date(2024, 6, 14)) == last
    assert run(dt.date(2024, 6, 15)) == {**last, ("p", "c3"): dt.date(2024, 5, 15)}
