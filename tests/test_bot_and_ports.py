"""The bot model (every unknown flag scored once; held-out accuracy on a learnable signal) and the
contract ports (an opened port returns the published rows; freshness verdicts match day counts)."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from meshlake.operators import bot_model
from meshlake.plans import demand_jobs, port_jobs


def test_every_unknown_flag_scored_once(spark, sf001):
    scored = demand_jobs.bot_flag_model(spark, sf001)
    unknown = demand_jobs.mapped_events(spark, sf001).where(F.col("is_akamaibot").isNull())
    got = Counter(r.event_id for r in scored.collect())
    assert got == Counter(r.event_id for r in unknown.select("event_id").collect())
    bounds = scored.agg(F.min("bot_score").alias("lo"), F.max("bot_score").alias("hi")).first()
    assert 0.0 <= bounds.lo <= bounds.hi <= 1.0


def test_bot_model_learns_a_held_out_signal(spark):
    # Made-up events: traffic from the "crawler" publisher is bot traffic, arriving at night with
    # long delays; everything else is human. A tenth of the flags are unknown.
    n = 4000
    base = dt.datetime(2024, 6, 1)
    ids = spark.range(n).withColumn("bot", (F.col("id") % 3) == 0)
    hour = F.when(F.col("bot"), F.lit(3)).otherwise(F.lit(14) + F.col("id") % 6)
    ts = F.lit(base) + F.make_interval(days=(F.col("id") % 20).cast("int"), hours=hour.cast("int"))
    events = ids.select(
        F.concat(F.lit("e"), F.col("id").cast("string")).alias("event_id"),
        F.lit("views").alias("topic"), F.lit("ns").alias("namespace"), F.lit("ad_view").alias("demand_type"),
        ts.alias("event_ts"),
        (ts + F.make_interval(secs=F.when(F.col("bot"), F.lit(3600)).otherwise(F.lit(5)))).alias("received_at"),
        F.to_date(ts).alias("date"),
        F.concat(F.lit("s"), (F.col("id") % 50).cast("string")).alias("sellerid"),
        F.concat(F.lit("a"), (F.col("id") % 300).cast("string")).alias("ad_id"),
        F.lit("app").alias("ci_name"),
        F.when(F.col("bot"), F.lit("crawler")).otherwise(F.concat(F.lit("site"), (F.col("id") % 4).cast("string"))).alias("publisher"),
        F.lit(None).cast("string").alias("publisher_wm"),
        F.when(F.col("id") % 10 == 7, F.lit(None)).otherwise(F.col("bot")).alias("is_akamaibot"),
        F.lit("list").alias("feature"),
    )
    features = bot_model.bot_features(events)
    model = bot_model.train_bot_model(features)
    metrics = bot_model.evaluate_bot_model(model, features)
    assert metrics["holdout_rows"] > 300
    assert metrics["auc"] > 0.95
    assert metrics["log_loss"] < metrics["base_rate_log_loss"]
    scored = bot_model.score_unlabelled(model, features)
    assert scored.count() == n // 10
    truth = {r.event_id: r.bot for r in events.where(F.col("is_akamaibot").isNull()).select(
        "event_id", (F.col("publisher") == "crawler").alias("bot")).collect()}
    right = sum(r.is_bot_predicted == truth[r.event_id] for r in scored.collect())
    assert right >= 0.95 * len(truth)


def test_opened_port_returns_published_counts(spark, sf001):
    opened = port_jobs.open_contract_port(spark, sf001)
    counts = demand_jobs.ad_counts_per_day(spark, sf001)
    cols = counts.columns
    assert sorted(opened.columns) == sorted(cols)
    assert Counter(tuple(r) for r in opened.select(*cols).collect()) == Counter(tuple(r) for r in counts.collect())


def test_freshness_verdicts_match_day_counts(spark, sf001):
    run = port_jobs.contract_quality_run(spark, sf001).where(F.col("check_name") == "freshness").collect()
    # A check whose table was not published has one row with the reason and no verdict.
    assert all((r.date, r.n, r.passed) == (None, None, None) for r in run if r.reason)
    run = [r for r in run if not r.reason]
    assert run, "the catalog declares freshness checks"
    per_day = Counter(r.date for r in demand_jobs.mapped_events(spark, sf001).select("date").collect())
    start, end = port_jobs.CHECK_RANGE
    days = {start + dt.timedelta(days=i) for i in range((end - start).days + 1)}
    by_check = {}
    for r in run:
        assert r.n == per_day.get(r.date, 0) and r.passed == (r.n > 0)
        by_check.setdefault((r.dpc_id, r.suite), set()).add(r.date)
    assert all(d == days for d in by_check.values())


def test_quality_summary_agrees_with_daily_run(spark, sf001):
    keys = ("dpc_id", "check_name", "suite", "project_id", "dataset", "table_name")
    days = {}
    for r in port_jobs.contract_quality_run(spark, sf001).collect():
        days.setdefault(tuple(r[k] for k in keys), []).append((r.date, r.passed))
    got = {tuple(r[k] for k in keys): r for r in port_jobs.contract_quality_summary(spark, sf001).collect()}
    assert set(got) == set(days)
    for key, results in days.items():
        failing = sorted(d for d, p in results if p is False)
        undecided = sum(p is None for _, p in results)
        row = got[key]
        assert (row.days, row.days_failed, row.days_undecided) == (len(results), len(failing), undecided)
        assert list(row.failing_days) == failing
        assert row.passed == (None if undecided == len(results) else not failing)
