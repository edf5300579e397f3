"""Demand beside listing states, landing lag, stream counts on repeated ids and the bot model."""

from __future__ import annotations

from collections import defaultdict

import pandas as pd
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from meshlake.operators import adlog as al
from meshlake.operators import demand as dm
from meshlake.plans import adlog_jobs, demand_jobs, stream_jobs
from meshlake.sources.tables import read_table


def test_events_carry_the_state_of_their_day(spark, odd):
    found = adlog_jobs.demand_with_listing_state(spark, odd).collect()
    states = defaultdict(list)
    none_first = lambda v: (v is not None, v)
    for r in adlog_jobs.changes(spark, odd).collect():
        states[str(r.id)].append((r.date, [none_first(r[c]) for c in al.LATEST_ORDER], r))
    events = demand_jobs.mapped_events(spark, odd).where(F.col("demand_type").isin(*dm.AD_TYPES) & F.col("ad_id").isNotNull())
    assert len(found) == events.count() == len({r.event_id for r in found}) > 0
    for r in found:
        past = [s for s in states[r.ad_id] if s[0] <= r.date]
        best = max(past, key=lambda s: s[:2])[2] if past else None
        assert (r.version, r.lifecycleStatus, r.is_deleted, r.state_date) == (
            (best.version, best.lifecycleStatus, best.is_deleted, best.date) if best else (None,) * 4)


def test_interest_in_live_listings(spark, odd):
    found = {r.id: r for r in adlog_jobs.live_ad_interest(spark, odd).collect()}
    day = adlog_jobs.LOG_SPAN[1]
    live = {r.id: r for r in al.ad_daily_history(adlog_jobs.changes(spark, odd), day, day).collect()}
    views = defaultdict(int)
    for r in demand_jobs.mapped_events(spark, odd).where("date between '2024-12-02' and '2024-12-31'").collect():
        views[r.ad_id, r.demand_type] += 1
    assert found.keys() == live.keys()
    for i, r in found.items():
        assert r.lifecycleStatus == live[i].lifecycleStatus
        assert all(r[t] == views[str(i), t] for t in dm.AD_TYPES)


def test_landing_lag(spark, odd):
    landed = demand_jobs.mapped_events(spark, odd)
    rows = pd.DataFrame([(r.topic, r.received_at, r.event_ts) for r in landed.collect()], columns=["topic", "arrived", "happened"])
    expected = {}
    for topic, of_topic in rows.groupby("topic"):
        newest = None
        for start, batch in of_topic.groupby(of_topic["arrived"].dt.floor("15min")):
            newest = batch["happened"].max() if newest is None else max(newest, batch["happened"].max())
            behind = (batch["arrived"].max() - newest) // pd.Timedelta(seconds=1)
            expected[topic, start] = (len(batch), (batch["arrived"] - batch["happened"]).max() // pd.Timedelta(seconds=1), behind, behind <= 900)
    got = {(r.topic, pd.Timestamp(r.batch_start)): tuple(r)[2:] for r in dm.landing_lag(landed).collect()}
    assert got == expected


@pytest.mark.parametrize("dealer", [False, True])
def test_stream_counts_first_deliveries(spark, odd, dealer):
    stream, batch = (stream_jobs.dealer_visits_stream, demand_jobs.dealer_visits_per_day) if dealer else (stream_jobs.ad_counts_stream, demand_jobs.ad_counts_per_day)
    got, full = (job(spark, odd).drop("last_updated") for job in (stream, batch))
    assert got.count() == full.count() > 0 and got.exceptAll(full).isEmpty()


def test_bot_model_beats_the_request_rate(spark, sf001):
    scored = demand_jobs.bot_model_holdout(spark, sf001)
    requests = read_table(spark, sf001, "event_requests").select("event_id", "requests_last_minute")
    both = scored.join(requests, "event_id", "left").select(
        F.col("is_akamaibot").cast("double").alias("label"), "score", F.coalesce("requests_last_minute", F.lit(0)).cast("double").alias("rate"))
    area = lambda column: BinaryClassificationEvaluator(rawPredictionCol=column, labelCol="label", metricName="areaUnderROC", numBins=0).evaluate(both)
    assert area("score") >= area("rate") > 0.5
    assert both.where("score is null or score < 0 or score > 1").isEmpty()
