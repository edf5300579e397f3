"""Listing change logs: de-duplication, latest state, daily history, lifetimes and VIN erasure.

``ad_changes`` holds create/update/re-publish rows and ``ad_deletions`` the deletions. Picking one
row per group is a ``max`` over a struct whose field order is the preference order (Spark orders
structs field by field with NULL lowest), so it is a single aggregation with map-side partial
results instead of a sort of every group. Daily histories are built from intervals clipped to the
requested range before they are expanded, and per-day counts over long ranges use +1/-1 deltas and
a running sum, so work grows with the number of changes rather than listings times days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meshlake.functions.time import as_date, month_start
from meshlake.operators.checks import daily_calendar
from meshlake.plans.joins import small_side

LOG_COLUMNS = ("id", "customerid_hash", "version", "lifecycleStatus", "date", "event_ts", "vin")
VERSION_KEY = ("id", "customerid_hash", "version")
# Preference among change rows of one listing, strongest first (the latest state wins).
LATEST_ORDER = ("version", "is_deleted", "date", "event_ts", "customerid_hash", "lifecycleStatus", "vin")
# Preference among rows of one (listing, seller, version).
DEDUP_ORDER = ("date", "event_ts", "lifecycleStatus", "vin")


def _pick(df: DataFrame, keys: tuple[str, ...], order: tuple[str, ...]) -> DataFrame:
    """One row per ``keys``: the greatest by ``order`` (then by the remaining columns)."""
    rest = [c for c in df.columns if c not in keys and c not in order]
    agg = df.groupBy(*keys).agg(F.max(F.struct(*order, *rest)).alias("_best"))
    return agg.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in (*order, *rest)])


def dedupe_versions(log: DataFrame) -> DataFrame:
    """One row per (id, customerid_hash, version): latest date, then event_ts, then greatest status,
    then greatest vin (NULL lowest). Exact repeats collapse."""
    return _pick(log.select(*LOG_COLUMNS), VERSION_KEY, DEDUP_ORDER).select(*LOG_COLUMNS)


def latest_versions(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One row per ``keys`` by the same order as ``dedupe_versions``."""
    return _pick(rows, tuple(keys), DEDUP_ORDER)


def union_ad_logs(business: DataFrame, deleted: DataFrame) -> DataFrame:
    """All changes with an ``is_deleted`` marker: de-duplicated business rows and deletion rows."""
    return dedupe_versions(business).withColumn("is_deleted", F.lit(False)).unionByName(
        deleted.select(*LOG_COLUMNS).withColumn("is_deleted", F.lit(True))
    )


def latest_ads(changes: DataFrame) -> DataFrame:
    """The latest change of every listing; ``vin`` is NULL when the listing has any deletion."""
    agg = changes.groupBy("id").agg(
        F.max(F.struct(*LATEST_ORDER)).alias("_best"), F.max("is_deleted").alias("_any_deleted")
    )
    return agg.select(
        "id",
        F.col("_best.customerid_hash").alias("customerid_hash"),
        F.col("_best.version").alias("version"),
        F.col("_best.lifecycleStatus").alias("lifecycleStatus"),
        F.col("_best.date").alias("date"),
        F.when(~F.col("_any_deleted"), F.col("_best.vin")).alias("vin"),
        F.col("_best.is_deleted").alias("is_deleted"),
    )


def state_intervals(changes: DataFrame) -> DataFrame:
    """Per listing, each day's chosen change with the day it stops holding (the next change day).

    Columns: id, customerid_hash, version, lifecycleStatus, is_deleted, start, stop (exclusive,
    NULL while still current).
    """
    per_day = changes.groupBy("id", "date").agg(F.max(F.struct(*LATEST_ORDER)).alias("_c"))
    w = Window.partitionBy("id").orderBy("date")
    return per_day.select(
        "id",
        F.col("_c.customerid_hash").alias("customerid_hash"),
        F.col("_c.version").alias("version"),
        F.col("_c.lifecycleStatus").alias("lifecycleStatus"),
        F.col("_c.is_deleted").alias("is_deleted"),
        F.col("date").alias("start"),
        F.lead("date").over(w).alias("stop"),
    )


def _clipped(intervals: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Live intervals cut to [start, end] (inclusive ``lo``/``hi``); empty ones dropped."""
    lo = F.greatest(F.col("start"), F.lit(start))
    hi = F.least(F.coalesce(F.date_sub("stop", 1), F.lit(end)), F.lit(end))
    return (
        intervals.where(~F.col("is_deleted"))
        .withColumns({"lo": lo, "hi": hi})
        .where(F.col("lo") <= F.col("hi"))
    )


def ad_daily_history(changes: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """One row per listing and day in [start, end] on which it existed, with that day's state."""
    start, end = as_date(start), as_date(end)
    live = _clipped(state_intervals(changes), start, end)
    return live.select(
        "id", F.explode(F.sequence("lo", "hi")).alias("date"), "customerid_hash", "version", "lifecycleStatus"
    )


def days_in_state(changes: DataFrame, status: str, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Stretches of days in [start, end] on which a listing's state was ``status``: id, lo and hi, both included.
    Changes that keep the status don't end a stretch."""
    live = _clipped(state_intervals(changes), as_date(start), as_date(end)).where(F.col("lifecycleStatus") == status)
    by_day = Window.partitionBy("id").orderBy("lo")
    fresh = F.coalesce(F.date_add(F.lag("hi").over(by_day), 1) != F.col("lo"), F.lit(True)).cast("int")
    return live.select("id", "lo", "hi", fresh.alias("fresh")).withColumn("stretch", F.sum("fresh").over(by_day)).groupBy("id", "stretch").agg(
        F.min("lo").alias("lo"), F.max("hi").alias("hi")
    ).drop("stretch")


def active_ads_per_day(changes: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Listings per status on every day of [start, end], from interval deltas and a running sum."""
    start, end = as_date(start), as_date(end)
    live = _clipped(state_intervals(changes), start, end)
    deltas = (
        live.select("lifecycleStatus", F.col("lo").alias("date"), F.lit(1).alias("d"))
        .unionByName(live.select("lifecycleStatus", F.date_add("hi", 1).alias("date"), F.lit(-1).alias("d")))
        .groupBy("lifecycleStatus", "date")
        .agg(F.sum("d").alias("n"))
    )
    statuses = deltas.select("lifecycleStatus").distinct()
    days = daily_calendar(statuses, start, end, deltas, ["lifecycleStatus"])
    running = Window.partitionBy("lifecycleStatus").orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        days.withColumn("ads", F.sum("n").over(running).cast("long"))
        .where(F.col("ads") > 0)
        .select("date", "lifecycleStatus", "ads")
    )


def ad_lifetime(business: DataFrame, deleted: DataFrame, as_of: dt.date | str) -> DataFrame:
    """First change day, first deletion day, and days listed (to deletion or ``as_of``) per listing."""
    as_of = as_date(as_of)
    dates = business.select("id", F.col("date").alias("c"), F.lit(None).cast("date").alias("d")).unionByName(
        deleted.select("id", F.lit(None).cast("date").alias("c"), F.col("date").alias("d"))
    )
    agg = dates.groupBy("id").agg(F.min("c").alias("first_date"), F.min("d").alias("deleted_date"))
    return agg.select(
        "id",
        "first_date",
        "deleted_date",
        F.datediff(F.coalesce("deleted_date", F.lit(as_of)), "first_date").cast("int").alias("listed_days"),
        F.col("deleted_date").isNotNull().alias("is_deleted"),
    )


def deleted_ids(deleted: DataFrame) -> DataFrame:
    return deleted.select("id").distinct()


def erase_deleted(log: DataFrame, deleted: DataFrame, columns: tuple[str, ...] = ("vin",)) -> DataFrame:
    """Every row of ``log`` with ``columns`` set to NULL when its listing was ever deleted.

    The distinct deleted ids are broadcast when their count is within the broadcast bound; otherwise
    the join is a shuffle join on ``id``.
    """
    ids, _ = small_side(deleted_ids(deleted).withColumn("_deleted", F.lit(True)))
    flagged = log.join(ids, "id", "left")
    hit = F.coalesce(F.col("_deleted"), F.lit(False))
    return flagged.select(
        *[F.when(~hit, F.col(c)).cast(log.schema[c].dataType).alias(c) if c in columns else F.col(c)
          for c in log.columns]
    )


def minus_years(day: dt.date, years: int) -> dt.date:
    """The same calendar day ``years`` earlier (29 February becomes 28 February)."""
    try:
        return day.replace(year=day.year - years)
    except ValueError:
        return day.replace(year=day.year - years, day=28)


def apply_retention(df: DataFrame, as_of: dt.date | str, years: int = 2) -> DataFrame:
    """Rows dated on or after ``as_of`` minus ``years`` years."""
    return df.where(F.col("date") >= F.lit(minus_years(as_date(as_of), years)))


def completed_days(df: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Rows of days that have ended before ``as_of`` (a day is available the day after)."""
    return df.where(F.col("date") < F.lit(as_date(as_of)))


def status_transitions(changes: DataFrame) -> DataFrame:
    """Monthly counts of status changes between consecutive changes of a listing."""
    order = [F.col("date")] + [F.col(c).asc() for c in LATEST_ORDER if c != "date"]
    w = Window.partitionBy("id").orderBy(*order)
    steps = changes.select(
        "date", F.lag("lifecycleStatus").over(w).alias("from_status"), F.col("lifecycleStatus").alias("to_status")
    )
    return (
        steps.where(F.col("from_status").isNotNull() & (F.col("from_status") != F.col("to_status")))
        .groupBy(month_start("date").alias("month"), "from_status", "to_status")
        .agg(F.count("*").alias("transitions"))
    )


def seller_listing_summary(changes: DataFrame, deleted: DataFrame, on_day: dt.date | str) -> DataFrame:
    """Per seller hash: listings ever seen, listings live on ``on_day``, listings deleted."""
    on_day = as_date(on_day)
    seen = changes.select("customerid_hash", "id").distinct()
    live = (
        ad_daily_history(changes, on_day, on_day).select("customerid_hash", "id").distinct()
        .groupBy("customerid_hash").agg(F.count("*").alias("live_ads"))
    )
    gone = deleted.select("customerid_hash", "id").distinct().groupBy("customerid_hash").agg(
        F.count("*").alias("deleted_ads")
    )
    ads = seen.groupBy("customerid_hash").agg(F.count("*").alias("ads"))
    return (
        ads.join(live, "customerid_hash", "left")
        .join(gone, "customerid_hash", "left")
        .select(
            "customerid_hash", "ads",
            F.coalesce("live_ads", F.lit(0)).cast("long").alias("live_ads"),
            F.coalesce("deleted_ads", F.lit(0)).cast("long").alias("deleted_ads"),
        )
    )


def lifetime_quantiles_approx(lifetime: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of days listed by month of first appearance (deleted
    listings only); ``percentile_approx`` keeps fixed-size summaries per group."""
    return (
        lifetime.where(F.col("is_deleted") & F.col("listed_days").isNotNull())
        .groupBy(month_start("first_date").alias("month"))
        .agg(
            F.count("*").alias("n"),
            F.percentile_approx("listed_days", 0.5, accuracy).cast("int").alias("p50"),
            F.percentile_approx("listed_days", 0.9, accuracy).cast("int").alias("p90"),
        )
    )


def demand_per_listing_day(ad_totals: DataFrame, lifetime: DataFrame) -> DataFrame:
    """Ad views per day listed: all-time views of an ad joined to its listing by decimal id text."""
    views = (
        ad_totals.where(F.col("ad__id").isNotNull())
        .groupBy("ad__id")
        .agg(F.sum("ad_view").cast("long").alias("ad_view"))
    )
    listed = lifetime.where(F.col("listed_days") > 0).select(
        "id", "listed_days", F.col("id").cast("string").alias("ad__id")
    )
    return listed.join(views, "ad__id").select(
        "id", "ad_view", "listed_days", (F.col("ad_view") / F.col("listed_days")).cast("double").alias("views_per_day")
    )


def with_listing_state(events: DataFrame, changes: DataFrame) -> DataFrame:
    """``events`` (ad_id, date and others) with the state their listing was in that day: version,
    lifecycleStatus, is_deleted and state_date, NULL where no change is dated that early.

    States are looked up once per listing and day with events, so a much-viewed listing costs one row
    a day in the sorted step; the events themselves are only joined on (ad_id, date).
    """
    per_day = changes.where("id >= 0").groupBy(F.col("id").cast("string").alias("ad_id"), "date").agg(
        F.max(F.struct(*LATEST_ORDER)).alias("state")
    )
    asked = events.where("ad_id is not null").select("ad_id", "date").distinct()
    both = per_day.withColumn("asked", F.lit(False)).unionByName(asked.withColumn("asked", F.lit(True)), allowMissingColumns=True)
    so_far = Window.partitionBy("ad_id").orderBy("date", "asked").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = both.withColumn("state", F.last("state", ignorenulls=True).over(so_far)).where("asked").select(
        "ad_id", "date", "state.version", "state.lifecycleStatus", "state.is_deleted", F.col("state.date").alias("state_date")
    )
    return events.join(known, ["ad_id", "date"], "left")


def live_ad_interest(changes: DataFrame, events: DataFrame, types: tuple[str, ...], day: dt.date, days: int = 30) -> DataFrame:
    """Listings live on ``day`` with their state and their events of each of ``types`` in the
    ``days`` days that end then; listings without events count 0."""
    recent = F.col("date").between(F.lit(day - dt.timedelta(days=days - 1)), F.lit(day))
    counts = events.where(recent & F.col("ad_id").isNotNull()).groupBy("ad_id").agg(
        *[F.count_if(F.col("demand_type") == t).alias(t) for t in types]
    )
    live = ad_daily_history(changes, day, day).select("id", "customerid_hash", "lifecycleStatus")
    return live.join(counts, live["id"].cast("string") == counts["ad_id"], "left").select(
        "id", "customerid_hash", "lifecycleStatus", *[F.coalesce(t, F.lit(0)).cast("long").alias(t) for t in types]
    )
