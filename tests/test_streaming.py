"""Streams against batch: landing is exact across a restart; counts stay within their bounds."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from meshlake.operators import demand as dm
from meshlake.plans import stream_jobs
from meshlake.sources.tables import read_table
from meshlake.streaming import demand_stream as ds
from meshlake.streaming.deliveries import first_deliveries, with_new_ids


@pytest.fixture(scope="module")
def arrivals(spark, sf001):
    """The event table cut into eight arrival chunks by ``received_at`` range, one file each.

    The file stream reads files in modification-time order, so chunks are appended to a watched
    folder one after another (``deliver``) to arrive in ``received_at`` order."""
    events = read_table(spark, sf001, "demand_events")
    root = tempfile.mkdtemp(prefix="meshlake-arrivals-")
    events.repartitionByRange(8, "received_at").write.parquet(f"{root}/all")
    chunked = spark.read.parquet(f"{root}/all").withColumn("_chunk", F.col("_metadata.file_path"))
    ranges = chunked.groupBy("_chunk").agg(F.min("received_at").alias("lo")).orderBy("lo").collect()
    chunks = []
    for i, r in enumerate(ranges):
        path = f"{root}/chunk{i}"
        chunked.where(F.col("_chunk") == r["_chunk"]).drop("_chunk").coalesce(1).write.parquet(path)
        chunks.append(path)
    return chunks, events


def deliver(spark, chunks, watched):
    for path in chunks:
        spark.read.parquet(path).coalesce(1).write.mode("append").parquet(watched)


def _run(start):
    query = start()
    query.awaitTermination()
    assert query.exception() is None


def test_landing_survives_restart(spark, sf001, arrivals):
    chunks, events = arrivals
    types = read_table(spark, sf001, "demand_types")
    out, quarantine, chk = (tempfile.mkdtemp(prefix="meshlake-") + p for p in ("/out", "/q", "/chk"))
    watched = tempfile.mkdtemp(prefix="meshlake-watched-")
    half = len(chunks) // 2
    deliver(spark, chunks[:half], watched)
    def start():
        return ds.start_event_landing(
            ds.read_event_stream(spark, watched, max_files_per_trigger=2), types, out, quarantine, chk,
            available_now=True,
        )

    _run(start)
    before = spark.read.parquet(out).count()
    deliver(spark, chunks[half:], watched)
    _run(start)
    landed = spark.read.parquet(out)
    expected, _ = dm.ingest_events(events, types)
    assert landed.count() == expected.count() >= before
    assert landed.select("event_id").distinct().count() == landed.count()
    cols = list(dm.EVENT_COLUMNS)
    assert landed.select(*cols).exceptAll(expected.select(*cols)).count() == 0
    assert expected.select(*cols).exceptAll(landed.select(*cols)).count() == 0


def test_replayed_and_redelivered_events_land_once(spark):
    # Invented events: the second file repeats an event with another day and an earlier arrival.
    event = lambda i, day, received: (i, "n", dt.datetime(2024, 12, day, 9), dt.datetime(2024, 12, received, 9))
    schema = "event_id string, namespace string, event_ts timestamp, received_at timestamp"
    types = spark.createDataFrame([("n", "ad_view")], "namespace string, demand_type string")
    root = tempfile.mkdtemp(prefix="meshlake-")
    out, watched = f"{root}/out", f"{root}/in"

    def deliver_and_land(*rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(watched)
        stream = ds.read_event_stream(spark, watched, spark.createDataFrame([], schema).schema)
        _run(lambda: ds.start_event_landing(stream, types, out, f"{root}/q", f"{root}/chk", available_now=True))

    deliver_and_land(event("a", 5, 6), event("a", 4, 5), event("b", 5, 6))
    deliver_and_land(event("a", 1, 1), event("c", 5, 7))
    landed = lambda: sorted((r.event_id, r.event_ts.day) for r in spark.read.parquet(out).collect())
    assert landed() == [("a", 4), ("b", 5), ("c", 5)]
    last = spark.read.parquet(out).agg(F.max("batch")).first()[0]
    again = spark.createDataFrame([event("c", 5, 7)], schema)
    ds.land_batch(again, last, types, out, f"{root}/q")
    assert landed() == [("a", 4), ("b", 5), ("c", 5)]
    with pytest.raises(ValueError, match="does not exist"):
        ds.start_event_landing(again, types, out, f"{root}/q", f"{root}/other", available_now=True)


@pytest.mark.parametrize("dealer", [False, True])
def test_counts_stream_within_bounds(spark, sf001, arrivals, dealer):
    chunks, events = arrivals
    types = read_table(spark, sf001, "demand_types")
    out, chk = tempfile.mkdtemp(prefix="meshlake-") + "/out", tempfile.mkdtemp(prefix="meshlake-") + "/chk"
    watched = tempfile.mkdtemp(prefix="meshlake-watched-")
    def start():
        return ds.start_daily_counts(
            ds.read_event_stream(spark, watched, max_files_per_trigger=1), types, out, chk, dealer=dealer,
            available_now=True,
        )

    half = len(chunks) // 2
    deliver(spark, chunks[:half], watched)
    _run(start)
    deliver(spark, chunks[half:], watched)
    _run(start)
    run_ts = dt.datetime(2025, 1, 1, 7, tzinfo=dt.timezone.utc)
    keys = list(dm.DEALER_KEYS if dealer else dm.AD_KEYS)
    daily = dm.dealer_visits_per_day if dealer else dm.ad_counts_per_day
    mapped, _ = dm.ingest_events(events, types)
    full = daily(mapped, run_ts).select(*keys, F.col("event_count").alias("full"))
    timely_events = mapped.where(
        F.unix_micros("received_at") - F.unix_micros("event_ts") <= F.lit(2 * 86_400 * 1_000_000)
    )
    timely = daily(timely_events, run_ts).select(*keys, F.col("event_count").alias("timely"))
    got = spark.read.parquet(out).select(*keys, "event_count")
    cond = None
    for k in keys:
        c = got[k].eqNullSafe(full[k])
        cond = c if cond is None else cond & c
    joined = got.join(full, cond, "left")
    assert joined.where(F.col("full").isNull()).count() == 0, "keys not in the batch counts"
    both = joined.select(*[got[k] for k in keys], "event_count", "full")
    cond2 = None
    for k in keys:
        c = both[k].eqNullSafe(timely[k])
        cond2 = c if cond2 is None else cond2 & c
    checked = both.join(timely, cond2, "left").withColumn("timely", F.coalesce("timely", F.lit(0)))
    assert checked.where((F.col("event_count") > F.col("full")) | (F.col("event_count") < F.col("timely"))).count() == 0
    assert got.count() > 0


def test_states_hold_ids_natively_and_counts_on_disk(spark):
    root = tempfile.mkdtemp(prefix="meshlake-")
    events = spark.range(300).selectExpr(
        "cast(id % 200 as string) event_id", "'n' namespace", "timestamp_seconds(id) event_ts", "timestamp_seconds(id) received_at",
        "'s' sellerid", "'a' ad_id", "'c' ci_name", "'p' publisher", "'w' publisher_wm", "false is_akamaibot", "'f' feature",
    )
    events.write.parquet(f"{root}/in")
    types = spark.createDataFrame([("n", "ad_view")], "namespace string, demand_type string")
    stream = lambda: ds.read_event_stream(spark, f"{root}/in", events.schema)
    landing = ds.start_event_landing(stream(), types, f"{root}/out", f"{root}/q", f"{root}/chk", available_now=True)
    landing.awaitTermination()
    [ids] = landing.recentProgress[0]["stateOperators"]
    assert (ids["operatorName"], ids["numRowsTotal"]) == ("dedupe", 200)
    counts = ds.start_daily_counts(stream(), types, f"{root}/counts", f"{root}/chk2", available_now=True)
    counts.awaitTermination()
    assert all("rocksdbPutCount" in s["customMetrics"] for s in counts.recentProgress[0]["stateOperators"])


def test_deliveries_are_shuffled_once_before_the_first_is_chosen(spark):
    root = tempfile.mkdtemp(prefix="meshlake-")
    events = spark.range(300).selectExpr("cast(id % 200 as string) event_id", "timestamp_seconds(1000 - id) received_at", "id n")
    events.write.parquet(f"{root}/in")
    plans, chosen = [], []

    def look(batch, _):
        first = first_deliveries(batch)
        plans.append(first._jdf.queryExecution().executedPlan().toString())
        chosen.extend((r.event_id, r.n) for r in first.collect())

    stream = with_new_ids(ds.read_event_stream(spark, f"{root}/in", events.schema))
    _run(lambda: stream.writeStream.foreachBatch(look).option("checkpointLocation", f"{root}/chk").trigger(availableNow=True).start())
    assert plans and not any("Exchange" in p for p in plans)
    assert sorted(chosen) == sorted((str(i), i + 200 if i < 100 else i) for i in range(200))


@pytest.mark.parametrize("job", ["stream_landing_lag", "dealer_visits_stream"])
def test_jobs_land_only_the_columns_they_use(spark, sf001, monkeypatch, job):
    landed, start = [], ds.start_event_landing

    def watch(events, *args, **kwargs):
        landed.append(events.columns)
        return start(events, *args, **kwargs)

    monkeypatch.setattr(ds, "start_event_landing", watch)
    assert getattr(stream_jobs, job)(spark, sf001).count() > 0
    [columns] = landed
    assert "received_at" in columns and not {"ad_id", "feature", "publisher_wm"} & set(columns)
