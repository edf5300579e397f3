"""Publishing the demand product's results at their contract ports, opening ports, running checks.

The demand product's contracts share one warehouse table of de-duplicated events and publish views over
it. Each job publishes only the result it reads, at every address the catalog declares for it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meshlake.operators import contracts as con
from meshlake.operators import demand as dm
from meshlake.operators.checks import check_summary
from meshlake.plans import catalog_jobs, ports
from meshlake.plans.demand_jobs import RUN_TS, mapped_events
from meshlake.plans.storage import scratch_path
from meshlake.plans.tables import overwrite_table

DEMAND_VIEWS = ("counts_daily", "visits_daily", "totals", "seller_totals")
AD_COUNTS_VIEW = "counts_daily"
CHECK_RANGE = (dt.date(2024, 3, 20), dt.date(2024, 12, 31))


def _publish_at(spark: SparkSession, df: DataFrame, addresses: DataFrame, cluster_by: tuple[str, ...]) -> None:
    """Write ``df`` once, by day, and register it at every complete (project, dataset, name) address."""
    # One entry per address that contracts declare for this result.
    complete = [a for a in addresses.distinct().collect() if all(a)]
    if complete:
        path = scratch_path(spark, "port")
        overwrite_table(df, path, "date", cluster_by)
        for address in complete:
            ports.register_port(spark, *address, path, "date")


def _demand_ports(snapshot: DataFrame, *views: str) -> DataFrame:
    return con.contract_ports(snapshot).where((F.col("system") == "bigquery") & F.col("view_name").isin(*views))


def publish_events(spark: SparkSession, base_dir: str, snapshot: DataFrame) -> None:
    """Publish the landed events as the table behind the demand views."""
    addresses = _demand_ports(snapshot, *DEMAND_VIEWS).select(*ports.ADDRESS)
    _publish_at(spark, mapped_events(spark, base_dir), addresses, ("sellerid", "ad_id"))


def publish_ad_counts(spark: SparkSession, base_dir: str, snapshot: DataFrame) -> None:
    """Publish the daily ad counts as the view of their contract."""
    addresses = _demand_ports(snapshot, AD_COUNTS_VIEW).select("project_id", "dataset", "view_name")
    counts = dm.ad_counts_per_day(mapped_events(spark, base_dir), RUN_TS)
    _publish_at(spark, counts, addresses, ("ad__sellerid", "ad__id"))


def open_contract_port(spark: SparkSession, base_dir: str, dpc_id: str | None = None) -> DataFrame:
    """Publish the daily ad counts, then open a contract's port by its id.

    Without an id this is the contract of the daily ad counts; of several, the smallest id.
    """
    snapshot = catalog_jobs.valid_snapshot(spark, base_dir)
    publish_ad_counts(spark, base_dir, snapshot)
    dpc_id = dpc_id or _demand_ports(snapshot, AD_COUNTS_VIEW).agg(F.min("dpc_id")).first()[0]
    if dpc_id is None:
        return spark.createDataFrame([], "dpc_id string")
    return ports.open_port(spark, snapshot, dpc_id)


def contract_quality_run(spark: SparkSession, base_dir: str,
                         days: tuple[dt.date, dt.date] = CHECK_RANGE) -> DataFrame:
    """Publish the demand events and run every contract's declared checks on the published tables for
    each day from the first to the last of ``days``."""
    snapshot = catalog_jobs.valid_snapshot(spark, base_dir)
    publish_events(spark, base_dir, snapshot)
    checks = con.contract_checks(catalog_jobs.contract_docs(spark, base_dir))
    return ports.quality_run(spark, snapshot, checks, *days)


def contract_quality_summary(spark: SparkSession, base_dir: str,
                             days: tuple[dt.date, dt.date] = CHECK_RANGE) -> DataFrame:
    """One verdict per contract and declared check over ``days``, with its failing days."""
    keys = ["dpc_id", "check_name", "suite", *ports.ADDRESS]
    return check_summary(contract_quality_run(spark, base_dir, days), keys).select(
        *keys, "days", "days_failed", "days_undecided", "passed", "failing_days",
    )
