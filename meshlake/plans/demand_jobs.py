"""Demand jobs: landed events, daily counts, all-time totals, re-runs and demand reports.

``*(spark, base_dir)`` functions run one job over the tables under ``base_dir``.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meshlake.functions.time import as_date, utc_day, utc_timestamp
from meshlake.operators import demand as dm
from meshlake.operators.checks import daily_calendar, level_shifts
from meshlake.plans.storage import cut_lineage, scratch_path
from meshlake.plans.tables import read_back, replace_days, replace_partitions
from meshlake.sources.tables import read_table

RUN_TS = dt.datetime(2025, 1, 1, 7, 0, 0, tzinfo=dt.timezone.utc)
END = dt.date(2024, 12, 31)
RERUN_START, RERUN_END = dt.date(2024, 12, 1), dt.date(2024, 12, 31)


def events_of_days(events: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Every delivery of the events that have some delivery dated in [start, end].

    The range is pushed into the scan to find candidate ids (one column); all deliveries of those
    ids are then kept, so de-duplication still sees the first delivery even when redeliveries carry
    another event time. The caller filters by the de-duplicated event day.
    """
    lo = utc_timestamp(dt.datetime.combine(start, dt.time()))
    hi = utc_timestamp(dt.datetime.combine(end + dt.timedelta(days=1), dt.time()))
    ids = events.where((F.col("event_ts") >= lo) & (F.col("event_ts") < hi)).select("event_id").distinct()
    return events.join(ids, "event_id", "left_semi")


def rerun_counts(
    spark: SparkSession,
    events: DataFrame,
    types: DataFrame,
    table_path: str,
    start: dt.date | str,
    end: dt.date | str,
    run_ts: dt.datetime = RUN_TS,
    dealer: bool = False,
) -> DataFrame:
    """Recompute the daily counts for event days in [start, end] from all events, whatever their
    arrival, and replace exactly those date partitions of the counts table at ``table_path``. A day
    that has no events any more ends up empty."""
    start, end = as_date(start), as_date(end)
    mapped, _ = dm.ingest_events(events_of_days(events, start, end), types)
    mapped = mapped.where(F.col("date").between(F.lit(start), F.lit(end)))
    counts = dm.dealer_visits_per_day(mapped, run_ts) if dealer else dm.ad_counts_per_day(mapped, run_ts)
    keys = dm.DEALER_KEYS if dealer else dm.AD_KEYS
    cluster = ("sellerid",) if dealer else ("ad__sellerid", "ad__id")
    in_range = F.col("date").between(F.lit(start), F.lit(end))
    stored = read_back(spark, table_path, counts.schema).where(in_range).select("date").distinct()
    replace_days(counts, table_path, [r["date"] for r in stored.collect()], "date", cluster)
    written = read_back(spark, table_path, counts.schema).where(in_range)
    return written.select(*keys, "event_count", "last_updated")


# ---- shared inputs ----------------------------------------------------------------------------


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "demand_events")


def _types(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "demand_types")


def mapped_events(spark: SparkSession, base_dir: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """De-duplicated, classified events. With ``columns``, only these event columns are read besides
    those that de-duplication and classification need, so the shuffle by event id stays narrow."""
    events = _events(spark, base_dir)
    if columns is not None:
        events = events.select("event_id", "namespace", "event_ts", "received_at", *columns)
    mapped, _ = dm.ingest_events(events, _types(spark, base_dir))
    return mapped


def _ad_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return dm.ad_counts_per_day(mapped_events(spark, base_dir), RUN_TS)


def _dealer_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    return dm.dealer_visits_per_day(mapped_events(spark, base_dir), RUN_TS)


# ---- registered queries ------------------------------------------------------------------------


def ad_counts_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily ad counts, written to a date-partitioned counts table and read back."""
    path = scratch_path(spark, "ad_counts_per_day")
    counts = _ad_counts(spark, base_dir)
    replace_partitions(counts, path, "date", ("ad__sellerid", "ad__id"))
    return read_back(spark, path, counts.schema).select(*dm.AD_KEYS, "event_count", "last_updated")


def dealer_visits_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily dealer visits, written to a date-partitioned table and read back."""
    path = scratch_path(spark, "dealer_visits_per_day")
    visits = _dealer_visits(spark, base_dir)
    replace_partitions(visits, path, "date", ("sellerid",))
    return read_back(spark, path, visits.schema).select(*dm.DEALER_KEYS, "event_count", "last_updated")


def ad_total_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    return dm.ad_total_demand(_ad_counts(spark, base_dir))


def dealer_total_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    return dm.dealer_total_demand(_dealer_visits(spark, base_dir))


def ad_total_demand_with_opening(spark: SparkSession, base_dir: str) -> DataFrame:
    return dm.add_opening_totals_ads(
        dm.ad_total_demand(_ad_counts(spark, base_dir)), read_table(spark, base_dir, "opening_totals")
    )


def dealer_total_demand_with_opening(spark: SparkSession, base_dir: str) -> DataFrame:
    return dm.add_opening_totals_dealers(
        dm.dealer_total_demand(_dealer_visits(spark, base_dir)), read_table(spark, base_dir, "opening_totals")
    )


def ad_counts_rerun(spark: SparkSession, base_dir: str) -> DataFrame:
    return rerun_counts(
        spark, _events(spark, base_dir), _types(spark, base_dir), scratch_path(spark, "ad_counts_per_day"),
        RERUN_START, RERUN_END,
    )


def dealer_counts_rerun(spark: SparkSession, base_dir: str) -> DataFrame:
    return rerun_counts(
        spark, _events(spark, base_dir), _types(spark, base_dir), scratch_path(spark, "dealer_visits_per_day"),
        RERUN_START, RERUN_END, dealer=True,
    )


def demand_daily_anomaly(spark: SparkSession, base_dir: str) -> DataFrame:
    return dm.demand_daily_anomaly(mapped_events(spark, base_dir, ()), _types(spark, base_dir), END)


def demand_freshness_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return dm.demand_freshness(mapped_events(spark, base_dir, ()), _types(spark, base_dir), END)


def late_event_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return dm.late_event_report(
        dm.dedupe_events(_events(spark, base_dir).select("event_id", "topic", "event_ts", "received_at"))
    )


def bot_share_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return dm.bot_share_daily(mapped_events(spark, base_dir, ("publisher", "is_akamaibot")))


def seller_demand_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    return dm.seller_demand_rank(mapped_events(spark, base_dir, ("sellerid",)))


def seller_daily_reach_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return dm.seller_daily_reach_approx(mapped_events(spark, base_dir, ("sellerid", "ad_id")))


def bot_flag_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train the bot model on landed events with a known flag and score those with a NULL flag."""
    from meshlake.operators import bot_model
    from meshlake.plans.storage import cut_lineage

    features = cut_lineage(bot_model.bot_features(mapped_events(spark, base_dir)))
    model = bot_model.train_bot_model(features)
    return bot_model.score_unlabelled(model, features)


def bot_model_holdout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score the last month's events of known bot flag with a model of the earlier months. Its
    precision, recall and area under the ROC curve are written as a report table and logged."""
    from meshlake.operators import bot_model
    from meshlake.plans.storage import cut_lineage

    known = mapped_events(spark, base_dir, ("is_akamaibot",)).where("is_akamaibot is not null")
    features = cut_lineage(bot_model.request_features(known, read_table(spark, base_dir, "event_requests")))
    last_month = F.col("date").between(F.lit(RERUN_START), F.lit(RERUN_END))
    scored = cut_lineage(bot_model.score_requests(features.where(F.col("date") < F.lit(RERUN_START)), features.where(last_month)))
    report = bot_model.holdout_report(scored)
    path = scratch_path(spark, "bot_model_report")
    spark.createDataFrame([tuple(report.values())], ", ".join(f"{k} double" for k in report)).write.parquet(path)
    logging.getLogger(__name__).info("bot model on the held-out month: %s (%s)", report, path)
    return scored


def demand_level_shifts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The day from which each topic's daily number of events stays at another level."""
    events = dm.dedupe_events(_events(spark, base_dir).select("event_id", "topic", "event_ts", "received_at"))
    counts = cut_lineage(events.groupBy("topic", utc_day("event_ts").alias("date")).agg(F.count("*").alias("n")))
    topics = counts.groupBy("topic").agg(F.min("date").alias("since"))
    return level_shifts(daily_calendar(topics, F.col("since"), END, counts, ["topic"]), ["topic"])
