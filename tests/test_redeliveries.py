"""Redeliveries counted over several runs of the stream, against all deliveries sorted at once."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from meshlake.plans.storage import scratch_path
from meshlake.streaming import demand_stream as ds
from meshlake.streaming.deliveries import add_up_batches


def test_stops_and_restarts_change_nothing(spark):
    rng, start = random.Random(4), dt.datetime(2024, 3, 1)
    rows = [(f"e{rng.randint(0, 60)}", rng.choice("ab"), start + dt.timedelta(minutes=rng.randint(0, 9000), microseconds=rng.randint(0, 999_999))) for _ in range(200)]
    rows = sorted([*rows, *rows[:10]], key=lambda r: r[2])
    expected, first = defaultdict(lambda: [0, 0, None]), {}
    for event, topic, at in sorted(rows, key=lambda r: (r[2], r[1])):
        count = expected[topic, at.date()]
        count[0] += 1
        if event in first:
            gap = int((at - first[event]).total_seconds() // 1)
            count[1], count[2] = count[1] + 1, max(count[2] or 0, gap)
        first.setdefault(event, at)
    source, out, checkpoint = (scratch_path(spark, f"test-{n}") for n in ("source", "out", "checkpoint"))
    schema = "event_id string, topic string, received_at timestamp"
    for k in range(0, len(rows), 70):  # the stream stops after each part and is started again
        spark.createDataFrame(rows[k : k + 70], schema).coalesce(1).write.mode("append").parquet(source)
        events = ds.read_event_stream(spark, source, spark.createDataFrame([], schema).schema)
        ds.run_to_end(lambda: ds.start_redelivery_watch(events, out, checkpoint, available_now=True))
    found = {(r.topic, r.date): [r.deliveries, r.repeats, r.max_gap_s] for r in add_up_batches(spark.read.parquet(out)).collect()}
    assert found == expected and sum(c[1] for c in found.values()) > 100


def test_the_watch_asks_no_python_worker_for_each_event(spark):
    source, out, checkpoint = (scratch_path(spark, f"test-{n}") for n in ("source", "out", "checkpoint"))
    events = spark.range(500).selectExpr("cast(id % 400 as string) event_id", "'a' topic", "timestamp_seconds(id) received_at")
    events.write.parquet(source)
    query = ds.start_redelivery_watch(ds.read_event_stream(spark, source, events.schema), out, checkpoint, available_now=True)
    query.awaitTermination()
    [state] = query.recentProgress[0]["stateOperators"]
    assert (state["operatorName"], state["numRowsTotal"]) == ("stateStoreSave", 400)
