"""Usage jobs: the daily usage roll-up, its upsert into the usage table, and usage reports.

``*(spark, base_dir)`` functions run one job over the tables under ``base_dir``. The usage jobs read
the quarantined catalog snapshot computed from the catalog files and the warehouse read log.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meshlake.functions.time import as_date, utc_timestamp
from meshlake.operators import contracts as con
from meshlake.operators import usage as us
from meshlake.operators import usage_table as ut
from meshlake.operators.catalog_periods import version_readers
from meshlake.plans.catalog_jobs import RUN_TS, catalog_validity_periods, contract_docs, valid_snapshot
from meshlake.plans.storage import cut_lineage, scratch_path
from meshlake.plans.tables import read_partitions, replace_partitions, write_partitioned
from meshlake.sources.tables import USAGE, read_table, read_usage_log

AS_OF = dt.date(2025, 1, 1)
CLUSTER_BY = ("dp_id", "dpc_id")


def merge_usage(
    spark: SparkSession,
    source: DataFrame,
    table_path: str,
    as_of: dt.date | str = AS_OF,
    start: dt.date | str | None = None,
) -> list[dt.date]:
    """Upsert usage rows into the day-partitioned table at ``table_path``.

    Only the days present in ``source`` (from ``start`` on, up to ``as_of`` when ``start`` is given)
    are read and rewritten; the rest of the table is untouched. Rows are checked against the usage
    schema inside the write, so a NULL date fails the job before anything is committed. Returns the
    rewritten days.
    """
    if start is not None:
        source = source.where(F.col("date").between(F.lit(as_date(start)), F.lit(as_date(as_of))))
    # The source is small (one row per contract and day); checkpointing it fixes the rows that both
    # the partition list and the merge see, and keeps a lost executor from recomputing the log scan.
    source = cut_lineage(source)
    days = sorted(r["date"] for r in source.select("date").distinct().collect())
    if not days:
        return []
    target = spark.read.schema(USAGE).parquet(table_path).where(F.col("date").isin(days))
    merged = ut.upsert_rows(target, source, as_of)
    replace_partitions(ut.conform(merged), table_path, "date", CLUSTER_BY)
    return days


def conformed_write(df: DataFrame, path: str) -> None:
    """Write usage rows day-partitioned and clustered; a row breaking the schema fails the write."""
    write_partitioned(ut.conform(df), path, "date", CLUSTER_BY)


# ---- shared inputs ----------------------------------------------------------------------------


def _log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_usage_log(spark, base_dir)


def _ports(spark: SparkSession, base_dir: str) -> DataFrame:
    return us.table_ports(valid_snapshot(spark, base_dir), AS_OF)


def _attributed(spark: SparkSession, base_dir: str) -> DataFrame:
    return us.attribute_reads(_ports(spark, base_dir), _log(spark, base_dir))


def daily_source(spark: SparkSession, base_dir: str, start: dt.date | None = None) -> DataFrame:
    log = _log(spark, base_dir)
    if start is not None:
        # Pushed into the Parquet scan: only reads from ``start`` on are loaded.
        log = log.where(F.col("query_time") >= utc_timestamp(dt.datetime.combine(start, dt.time())))
    return us.usage_daily(valid_snapshot(spark, base_dir), log, AS_OF)


# ---- registered queries ------------------------------------------------------------------------


def usage_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_source(spark, base_dir)


def usage_reads_attributed(spark: SparkSession, base_dir: str) -> DataFrame:
    return _attributed(spark, base_dir)


def unattributed_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return us.unattributed_tables(_ports(spark, base_dir), _log(spark, base_dir))


def unused_contracts(spark: SparkSession, base_dir: str) -> DataFrame:
    return us.unused_contracts(_ports(spark, base_dir), _log(spark, base_dir), AS_OF)


def principal_footprint(spark: SparkSession, base_dir: str) -> DataFrame:
    return us.principal_footprint(_attributed(spark, base_dir))


def principal_class_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return us.principal_class_conflicts(_log(spark, base_dir))


def product_monthly_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return us.product_monthly_users(_attributed(spark, base_dir))


def product_monthly_users_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return us.product_monthly_users_approx(_attributed(spark, base_dir))


def platform_daily_readers(spark: SparkSession, base_dir: str) -> DataFrame:
    return us.platform_daily_readers(_attributed(spark, base_dir))


def top_contracts_by_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return us.top_contracts_by_users(_attributed(spark, base_dir))


def contract_returning_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return us.contract_returning_users(_attributed(spark, base_dir))


def contract_rolling_7d_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return us.contract_rolling_7d_users(daily_source(spark, base_dir), _attributed(spark, base_dir))


def email_spelling_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    return us.email_spelling_variants(_log(spark, base_dir))


def downstream_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    docs = contract_docs(spark, base_dir)
    closure = con.lineage_closure(con.contract_lineage(docs))
    snap = valid_snapshot(spark, base_dir, keep_file_path=True)
    files = snap.where(F.get_json_object("dpc_output_port", "$.system") == "bigquery").select(
        "file_path", "dpc_id"
    )
    return us.downstream_reach(docs.select("file_path", "dpc_id"), closure, _attributed(spark, base_dir), files)


def usage_total_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    return ut.total_mismatch(read_table(spark, base_dir, "usage_target"))


def usage_duplicate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return ut.duplicate_keys(read_table(spark, base_dir, "usage_target"))


def usage_conform(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the stored usage table that break its schema, checked on the file's own types."""
    raw = spark.read.parquet(f"{base_dir.rstrip('/')}/usage_target.parquet")
    return ut.schema_violations(raw)


def usage_table_rewrite(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rewrite the usage table into day partitions clustered by contract, and read it back."""
    path = scratch_path(spark, "data_products_usage")
    conformed_write(read_table(spark, base_dir, "usage_target"), path)
    return spark.read.schema(USAGE).parquet(path).select(*ut.COLUMNS)


def usage_partition_scan_table(spark: SparkSession, table: str) -> DataFrame:
    """The June 2024 days of a day-partitioned usage table."""
    return read_partitions(spark, table, "2024-06-01", "2024-06-30", schema=USAGE).select(*ut.COLUMNS)


def contract_version_readers(spark: SparkSession, base_dir: str) -> DataFrame:
    return version_readers(catalog_validity_periods(spark, base_dir), _log(spark, base_dir), RUN_TS.date())
