"""Listing-log jobs: the daily load of both logs, latest state, histories, checks and reports.

``*(spark, base_dir)`` functions run one job over the tables under ``base_dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meshlake.functions.time import as_date
from meshlake.operators import adlog as al
from meshlake.operators import demand as dm
from meshlake.operators.checks import daily_calendar, freshness, weekday_band
from meshlake.plans.demand_jobs import RUN_TS
from meshlake.plans.storage import cut_lineage, scratch_path
from meshlake.plans.tables import (
    expire_partitions,
    overwrite_table,
    read_back,
    register_table,
    replace_days,
)
from meshlake.plans.vin_erasure import erase_vins, erasure_days, index_rows, index_whole_log, store_log
from meshlake.sources.tables import AD_LOG, read_table

INGEST_AS_OF = dt.date(2024, 12, 31)
LIFETIME_AS_OF = dt.date(2025, 1, 1)
HISTORY_RANGE = (dt.date(2024, 12, 1), dt.date(2024, 12, 7))
LOG_SPAN = (dt.date(2023, 1, 1), dt.date(2024, 12, 31))
RETENTION_YEARS = 2
INGEST_COLUMNS = (*al.LOG_COLUMNS, "is_deleted")


def ad_log_rows(business: DataFrame, deleted: DataFrame, as_of: dt.date | str,
                years: int = RETENTION_YEARS) -> DataFrame:
    """Both logs as one table: one row per (id, seller, version) of each log, completed days inside
    the retention period, VINs erased for every listing that has a deletion."""
    rows = al.dedupe_versions(business).withColumn("is_deleted", F.lit(False)).unionByName(
        al.dedupe_versions(deleted).withColumn("is_deleted", F.lit(True))
    )
    rows = al.apply_retention(al.completed_days(rows, as_of), as_of, years)
    return al.erase_deleted(rows, deleted).select(*INGEST_COLUMNS)


def erase_everywhere(spark: SparkSession, table_path: str, deleted: DataFrame) -> None:
    """Erase the VINs of all deleted listings from every partition of the stored log that still holds one.

    This goes by the folder, not the table: expired days are cleaned as long as their files exist."""
    ids = al.deleted_ids(deleted).withColumn("erased_on", F.lit(dt.date.max))
    erase_vins(spark, table_path, ids)


def ingest_ad_log(
    spark: SparkSession, business: DataFrame, deleted: DataFrame, table_path: str,
    as_of: dt.date | str = INGEST_AS_OF, years: int = RETENTION_YEARS, table_name: str | None = None,
) -> str:
    """Daily load: write the completed days of both logs into their date partitions, erase VINs of
    deleted listings in earlier partitions too, and drop partitions past the retention period.
    A version that an earlier load stored under another day stays only where it is the latest.
    Returns the catalog name of the table."""
    cutoff = al.minus_years(as_date(as_of), years)
    rows = cut_lineage(ad_log_rows(business, deleted, as_of, years))
    key = [*al.VERSION_KEY, "is_deleted"]
    days = [r["date"] for r in rows.select("date").distinct().collect()]
    elsewhere = read_back(spark, table_path, rows.schema).where(
        (F.col("date") >= F.lit(cutoff)) & ~F.col("date").isin(days)
    )
    again = elsewhere.join(rows.select(*key), key, "left_semi")
    moved = [r["date"] for r in again.select("date").distinct().collect()]
    if moved:
        others = elsewhere.where(F.col("date").isin(moved)).join(rows.select(*key), key, "left_anti")
        latest = al.latest_versions(rows.unionByName(again), key).select(*INGEST_COLUMNS)
        rows = cut_lineage(latest.unionByName(others.select(*INGEST_COLUMNS)))
    index_whole_log(spark, table_path)
    replace_days(rows, table_path, [*days, *moved], "date", ("id",))
    index_rows(rows, table_path)
    erase_everywhere(spark, table_path, deleted)
    name = register_table(spark, table_path, table_name, cutoff)
    expire_partitions(spark, name, cutoff, days=0)
    return name


# ---- shared inputs ----------------------------------------------------------------------------


def _business(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ad_changes")


def _deleted(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ad_deletions")


def changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return al.union_ad_logs(_business(spark, base_dir), _deleted(spark, base_dir))


def _latest(spark: SparkSession, base_dir: str) -> DataFrame:
    return al.latest_ads(changes(spark, base_dir))


def _lifetime(spark: SparkSession, base_dir: str) -> DataFrame:
    return al.ad_lifetime(_business(spark, base_dir), _deleted(spark, base_dir), LIFETIME_AS_OF)


def _log_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per day of each log over the span, 0 for empty days."""
    start, end = LOG_SPAN
    out = None
    for label, df in (("business", _business(spark, base_dir)), ("deleted", _deleted(spark, base_dir))):
        counts = df.where(F.col("date").between(F.lit(start), F.lit(end))).groupBy("date").agg(
            F.count("*").alias("n")
        ).withColumn("log", F.lit(label))
        groups = spark.range(1).select(F.lit(label).alias("log"))
        cal = daily_calendar(groups, start, end, counts, ["log"])
        out = cal if out is None else out.unionByName(cal)
    return out


# ---- registered queries ------------------------------------------------------------------------


def ad_log_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    name = ingest_ad_log(
        spark, _business(spark, base_dir), _deleted(spark, base_dir), scratch_path(spark, "ad_log")
    )
    return spark.table(name).select(*INGEST_COLUMNS)


def business_ads_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    return al.dedupe_versions(_business(spark, base_dir))


def latest_ads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest state of every listing, overwriting the latest-state table and reading it back."""
    path = scratch_path(spark, "ad_log_latest")
    overwrite_table(_latest(spark, base_dir), path, cluster_by=("id",))
    return spark.read.parquet(path)


def ad_daily_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return al.ad_daily_history(changes(spark, base_dir), *HISTORY_RANGE)


def active_ads_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return al.active_ads_per_day(changes(spark, base_dir), *LOG_SPAN)


def ad_lifetime(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lifetime(spark, base_dir)


def ad_status_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    return al.status_transitions(changes(spark, base_dir))


def seller_listing_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return al.seller_listing_summary(changes(spark, base_dir), _deleted(spark, base_dir), LOG_SPAN[1])


def ad_lifetime_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return al.lifetime_quantiles_approx(_lifetime(spark, base_dir))


def demand_per_listing_day(spark: SparkSession, base_dir: str) -> DataFrame:
    from meshlake.plans.demand_jobs import mapped_events

    totals = dm.ad_total_demand(dm.ad_counts_per_day(mapped_events(spark, base_dir), RUN_TS))
    return al.demand_per_listing_day(totals, _lifetime(spark, base_dir))


def freshness_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return freshness(_log_counts(spark, base_dir)).select("log", "date", "n", "passed")


def average_count_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return weekday_band(_log_counts(spark, base_dir), ["log"]).select(
        "log", "date", "n", "baseline_days", "mean", "sd", "low", "high", "passed"
    )


def latest_ads_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    start, end = LOG_SPAN
    latest = _latest(spark, base_dir)
    counts = latest.where(F.col("date").between(F.lit(start), F.lit(end))).groupBy("date").agg(
        F.count("*").alias("n")
    ).withColumn("table", F.lit("latest"))
    cal = daily_calendar(spark.range(1).select(F.lit("latest").alias("table")), start, end, counts, ["table"])
    checked = weekday_band(freshness(cal).withColumnRenamed("passed", "fresh"), ["table"])
    return checked.select("date", "n", "fresh", "baseline_days", "mean", "sd", "low", "high", "passed")


def demand_with_listing_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every ad demand event with the state its listing was in that day."""
    from meshlake.plans.demand_jobs import mapped_events

    events = mapped_events(spark, base_dir, ("sellerid", "ad_id")).where(F.col("demand_type").isin(*dm.AD_TYPES) & F.col("ad_id").isNotNull())
    return al.with_listing_state(events, changes(spark, base_dir)).select(
        "event_id", "date", "ad_id", "sellerid", "demand_type", "version", "lifecycleStatus", "is_deleted", "state_date"
    )


def live_ad_interest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live listings with the demand they drew over the last 30 days."""
    from meshlake.plans.demand_jobs import mapped_events

    types = ("ad_view", "parking", "printout", "precall", "postcall", "email_contact")
    return al.live_ad_interest(changes(spark, base_dir), mapped_events(spark, base_dir, ("ad_id",)), types, LOG_SPAN[1])


def vin_erasure_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the change log, then erase the VINs of each day's deletions; one row per day and changed partition."""
    log, deleted = scratch_path(spark, "change_log"), _deleted(spark, base_dir)
    store_log(_business(spark, base_dir), deleted, log)
    return erase_vins(spark, log, erasure_days(deleted))
