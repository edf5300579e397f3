"""Demand events: de-duplication, classification by namespace, daily counts and all-time totals.

Events land from several topics, redelivered and late. Redeliveries collapse with one hash
aggregation on ``event_id`` (``min_by`` on ``received_at``, combined map-side), the namespace lookup
is broadcast after a size check, and counts are hash aggregations whose partial aggregation keeps a
hot seller from reaching one reducer with more than one partial row per map task.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meshlake.functions.time import utc_day, utc_timestamp
from meshlake.operators.checks import daily_calendar, weekday_band
from meshlake.operators.topk import top_k
from meshlake.plans.joins import small_side

# Demand types counted per ad, in the column order of the all-time totals.
AD_TYPES = ("ad_view", "precall", "postcall", "email_contact", "parking", "printout")
# Dealer-page types; the external link click is reported under homepage_link_click in the totals.
DEALER_TYPES = ("homepage_visit", "external_homepage_link_click", "homepage_link_click")
LINK_CLICK_TYPES = ("homepage_link_click", "external_homepage_link_click")

EVENT_COLUMNS = (
    "event_id", "topic", "namespace", "demand_type", "event_ts", "received_at", "date", "sellerid",
    "ad_id", "ci_name", "publisher", "publisher_wm", "is_akamaibot", "feature",
)
AD_KEYS = ("date", "ad__sellerid", "ad__id", "ci__name", "publisher", "publisher_wm", "namespace",
           "demand_type", "is_akamaibot", "feature")
DEALER_KEYS = ("date", "sellerid", "ci__name", "publisher", "namespace", "demand_type")
LATE_AFTER_SECONDS = 2 * 86_400


def union_event_sources(frames: list[DataFrame]) -> DataFrame:
    """Combine per-topic event frames (batch or streaming) by column name."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def dedupe_events(events: DataFrame) -> DataFrame:
    """One row per ``event_id``: the delivery that arrived first."""
    payload = [c for c in events.columns if c != "event_id"]
    return (
        events.groupBy("event_id")
        .agg(F.min_by(F.struct(*payload), F.col("received_at")).alias("_e"))
        .select("event_id", *[F.col(f"_e.{c}").alias(c) for c in payload])
    )


def classify_demand(events: DataFrame, types: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(mapped, quarantined): events whose namespace is in the lookup get its ``demand_type`` and
    their UTC ``date``; the others are returned apart, unchanged. Needs namespace and event_ts."""
    lookup, _ = small_side(types.select("namespace", "demand_type"))
    mapped = events.join(lookup, "namespace", "inner").withColumn("date", utc_day("event_ts"))
    quarantined = events.join(lookup.select("namespace"), "namespace", "left_anti")
    return mapped.select(*[c for c in EVENT_COLUMNS if c in mapped.columns]), quarantined


def ingest_events(events: DataFrame, types: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Redeliveries dropped, then classified: (mapped events, quarantined events)."""
    return classify_demand(dedupe_events(events), types)


def ad_counts_per_day(events: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Daily count per ad and every dimension of the ad-count table (NULLs form their own group)."""
    return (
        events.where(F.col("demand_type").isin(*AD_TYPES))
        .select(
            "date",
            F.col("sellerid").alias("ad__sellerid"),
            F.col("ad_id").alias("ad__id"),
            F.col("ci_name").alias("ci__name"),
            "publisher", "publisher_wm", "namespace", "demand_type", "is_akamaibot", "feature",
        )
        .groupBy(*AD_KEYS)
        .agg(F.count("*").alias("event_count"))
        .withColumn("last_updated", utc_timestamp(run_ts))
    )


def dealer_visits_per_day(events: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Daily dealer homepage visits and link clicks per seller and dimension."""
    return (
        events.where(F.col("demand_type").isin(*DEALER_TYPES))
        .select("date", "sellerid", F.col("ci_name").alias("ci__name"), "publisher", "namespace",
                "demand_type")
        .groupBy(*DEALER_KEYS)
        .agg(F.count("*").alias("event_count"))
        .withColumn("last_updated", utc_timestamp(run_ts))
    )


def _sum_of(types: tuple[str, ...], count_col: str = "event_count"):
    return F.coalesce(
        F.sum(F.when(F.col("demand_type").isin(*types), F.coalesce(F.col(count_col), F.lit(0)))),
        F.lit(0),
    ).cast("long")


def ad_total_demand(counts: DataFrame) -> DataFrame:
    """All-time totals per (seller, ad), one column per ad demand type, 0 when none."""
    return counts.groupBy("ad__sellerid", "ad__id").agg(
        *[_sum_of((t,)).alias(t) for t in AD_TYPES], F.max("last_updated").alias("last_updated")
    )


def dealer_total_demand(visits: DataFrame) -> DataFrame:
    """All-time homepage visits and link clicks (both click types) per seller."""
    return visits.groupBy("sellerid").agg(
        _sum_of(("homepage_visit",)).alias("homepage_visit"),
        _sum_of(LINK_CLICK_TYPES).alias("homepage_link_click"),
        F.max("last_updated").alias("last_updated"),
    )


def add_opening_totals_ads(totals: DataFrame, opening: DataFrame) -> DataFrame:
    """Ad totals plus imported opening totals (rows with an ad id and an ad type; NULL counts 0)."""
    imported = (
        opening.where(F.col("ad__id").isNotNull() & F.col("demand_type").isin(*AD_TYPES))
        .groupBy("ad__sellerid", "ad__id")
        .agg(*[_sum_of((t,)).alias(t) for t in AD_TYPES], F.max("imported_at").alias("last_updated"))
    )
    return (
        totals.unionByName(imported)
        .groupBy("ad__sellerid", "ad__id")
        .agg(*[F.sum(t).cast("long").alias(t) for t in AD_TYPES], F.max("last_updated").alias("last_updated"))
    )


def add_opening_totals_dealers(totals: DataFrame, opening: DataFrame) -> DataFrame:
    """Dealer totals plus imported opening totals keyed by seller (NULL counts 0)."""
    imported = (
        opening.where(F.col("demand_type").isin(*DEALER_TYPES))
        .groupBy(F.col("ad__sellerid").alias("sellerid"))
        .agg(
            _sum_of(("homepage_visit",)).alias("homepage_visit"),
            _sum_of(LINK_CLICK_TYPES).alias("homepage_link_click"),
            F.max("imported_at").alias("last_updated"),
        )
    )
    return (
        totals.unionByName(imported)
        .groupBy("sellerid")
        .agg(F.sum("homepage_visit").cast("long").alias("homepage_visit"),
             F.sum("homepage_link_click").cast("long").alias("homepage_link_click"),
             F.max("last_updated").alias("last_updated"))
    )


def latest_calculation(counts: DataFrame, keys: tuple[str, ...] = AD_KEYS) -> DataFrame:
    """One row per key (NULL equal to NULL) from the run with the greatest ``last_updated``."""
    # One value each, not a struct of them: Spark then hashes the keys instead of sorting whole rows.
    others = [c for c in counts.columns if c not in keys]
    return counts.groupBy(*keys).agg(*[F.max_by(c, "last_updated").alias(c) for c in others])


def _type_calendar(events: DataFrame, types: DataFrame, end: dt.date) -> DataFrame:
    counts = events.groupBy("demand_type", "date").agg(F.count("*").alias("n"))
    groups = types.groupBy("demand_type").agg(F.min("added_on").alias("added_on"))
    return daily_calendar(groups, F.col("added_on"), end, counts, ["demand_type"])


def demand_daily_anomaly(events: DataFrame, types: DataFrame, end: dt.date) -> DataFrame:
    """Per demand type and day from its ``added_on`` to ``end``: the same-weekday volume band."""
    checked = weekday_band(_type_calendar(events, types, end), ["demand_type"])
    return checked.select("demand_type", "date", "n", "baseline_days", "mean", "sd", "low", "high", "passed")


def demand_freshness(events: DataFrame, types: DataFrame, end: dt.date) -> DataFrame:
    """Days from a type's ``added_on`` to ``end`` without a single event of that type."""
    return _type_calendar(events, types, end).where(F.col("n") == 0).select("demand_type", "date")


def late_event_report(events: DataFrame, late_after_s: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per topic and event day: events, those arriving more than ``late_after_s`` late, and the
    longest delay in whole seconds (rounded down). ``events`` are already de-duplicated."""
    delay_us = F.unix_micros("received_at") - F.unix_micros("event_ts")
    return (
        events.withColumns({"date": utc_day("event_ts"), "_delay_us": delay_us})
        .groupBy("topic", "date")
        .agg(
            F.count("*").alias("events"),
            F.count_if(F.col("_delay_us") > F.lit(late_after_s * 1_000_000)).alias("late"),
            F.floor(F.max("_delay_us") / F.lit(1_000_000)).cast("long").alias("max_delay_s"),
        )
    )


def bot_share_daily(events: DataFrame) -> DataFrame:
    """Per day and publisher: events, bot events, events of unknown kind and the bot share among
    known ones (NULL when none is known)."""
    agg = events.groupBy("date", "publisher").agg(
        F.count("*").alias("events"),
        F.count_if(F.col("is_akamaibot")).alias("bots"),
        F.count_if(F.col("is_akamaibot").isNull()).alias("unknown"),
    )
    known = F.col("events") - F.col("unknown")
    return agg.withColumn("bot_share", F.when(known > 0, F.col("bots") / known).cast("double"))


def seller_demand_rank(events: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` sellers with most events of each demand type (ties: seller id ascending)."""
    per_seller = events.groupBy("demand_type", "sellerid").agg(F.count("*").alias("events"))
    ranked = top_k(
        per_seller, ["demand_type"], [F.col("events").desc(), F.col("sellerid").asc_nulls_last()], k,
        spread_cols=["sellerid"],
    )
    return ranked.select("demand_type", "rank", "sellerid", "events")


def seller_daily_reach_approx(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct ads viewed per seller and day (HyperLogLog), with exact view counts.

    Most sellers have few ads a day, and a sketch is as small as the values it has seen. ``rsd`` is the relative
    standard deviation of large ones.
    """
    log2_registers = math.ceil(2 * math.log2(1.04 / rsd))
    return (
        events.where((F.col("demand_type") == "ad_view") & F.col("ad_id").isNotNull())
        .groupBy("sellerid", "date")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("ad_id", log2_registers)).alias("ads"), F.count("*").alias("views")
        )
    )


def landing_lag(landed: DataFrame, promised_s: int = 900) -> DataFrame:
    """Per topic and quarter of an hour of arrival: landed events, the longest delay of one, and how
    far the newest event landed so far trails the newest arrival (whole seconds, rounded down)."""
    quarter = F.timestamp_seconds(F.floor(F.unix_micros("received_at") / F.lit(900_000_000)) * 900)
    batches = landed.groupBy("topic", quarter.alias("batch_start")).agg(
        F.count("*").alias("events"),
        F.max(F.unix_micros("received_at") - F.unix_micros("event_ts")).alias("lag"),
        F.max(F.unix_micros("received_at")).alias("arrived"),
        F.max(F.unix_micros("event_ts")).alias("happened"),
    )
    newest = F.max("happened").over(Window.partitionBy("topic").orderBy("batch_start"))
    seconds = lambda micros: F.floor(micros / F.lit(1_000_000)).cast("long")
    return batches.withColumn("behind_s", seconds(F.col("arrived") - newest)).select(
        "topic", "batch_start", "events", seconds(F.col("lag")).alias("max_lag_s"), "behind_s",
        (F.col("behind_s") <= promised_s).alias("in_promise"),
    )
