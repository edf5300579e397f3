"""Table policy for day-partitioned Parquet tables: writes, partition replacement, bounded scans,
expiry and clustered rewrites.

Tables are folders of Hive-style ``date=YYYY-MM-DD`` partitions. A job that changes some days writes
only those partitions (dynamic partition overwrite); days it does not produce are left untouched.
Expiry goes through the session catalog (``ALTER TABLE ... DROP PARTITION``), so Spark itself
unregisters, and for managed tables removes, the expired days.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meshlake.functions.time import as_date
from meshlake.plans.storage import cut_lineage

DEFAULT_EXPIRY_DAYS = 720
# Table property with the first day that expiry has kept.
KEPT_FROM = "meshlake.kept_from"
# The folder name of rows without a partition value.
NULL_DAY = "__HIVE_DEFAULT_PARTITION__"


def _writer(df: DataFrame, partition_by: str | None, cluster_by: tuple[str, ...] = ()):
    if partition_by:
        # Range partitioning on (day, cluster keys) spreads a hot day over several tasks, while each
        # task's rows stay sorted by the cluster keys, so files of one day hold disjoint key ranges.
        if cluster_by:
            df = df.repartitionByRange(partition_by, *cluster_by).sortWithinPartitions(
                partition_by, *cluster_by
            )
        return df.write.partitionBy(partition_by)
    if cluster_by:
        df = df.repartitionByRange(*cluster_by).sortWithinPartitions(*cluster_by)
    return df.write


def overwrite_table(df: DataFrame, path: str, partition_by: str | None = None,
                    cluster_by: tuple[str, ...] = ()) -> None:
    """Replace the whole table at ``path`` (static overwrite)."""
    _writer(df, partition_by, cluster_by).mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).parquet(path)


def append_table(df: DataFrame, path: str, partition_by: str | None = "date",
                 cluster_by: tuple[str, ...] = ()) -> None:
    """Append rows; existing files are never rewritten."""
    _writer(df, partition_by, cluster_by).mode("append").parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: str = "date",
                       cluster_by: tuple[str, ...] = ()) -> None:
    """Overwrite exactly the partitions present in ``df``; all other partitions stay as they are."""
    _writer(df, partition_by, cluster_by).mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).parquet(path)


def replace_days(df: DataFrame, path: str, days: Iterable[dt.date], partition_by: str = "date",
                 cluster_by: tuple[str, ...] = ()) -> None:
    """Make the listed days, and any other day of ``df``, hold exactly the rows of ``df``.

    A listed day without rows ends up empty; days that are neither listed nor in ``df`` stay as they
    are. ``df`` is materialised first, so it may read the table it replaces.
    """
    df = cut_lineage(df)
    filled = {r[0] for r in df.select(partition_by).distinct().collect()}
    replace_partitions(df, path, partition_by, cluster_by)
    nothing = df.where(F.lit(False)).drop(partition_by).coalesce(1)
    for day in sorted(set(days) - filled):
        nothing.write.mode("overwrite").parquet(f"{path}/{partition_by}={day}")


def read_back(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path`` in its declared schema; one that was never written has no rows."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def write_partitioned(df: DataFrame, path: str, field: str | None = "date",
                      cluster_by: tuple[str, ...] = ()) -> None:
    """Write a new table with one partition per value of ``field`` (None: unpartitioned) and rows
    clustered by ``cluster_by`` inside each partition."""
    overwrite_table(df, path, field, cluster_by)


def read_partitions(
    spark: SparkSession,
    table: str,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    schema: T.StructType | None = None,
    field: str = "date",
) -> DataFrame:
    """Scan a day-partitioned table between inclusive date bounds; at least one bound is required.

    ``table`` is a catalog table name or a folder path. The bounds become partition filters, so only
    the partitions inside the range are listed and read.
    """
    if start is None and end is None:
        raise ValueError(f"a scan of {table} needs a {field} bound")
    if "/" in table:
        reader = spark.read if schema is None else spark.read.schema(schema)
        df = reader.parquet(table)
    else:
        df = spark.table(table)
    if start is not None:
        df = df.where(F.col(field) >= F.lit(as_date(start)))
    if end is not None:
        df = df.where(F.col(field) <= F.lit(as_date(end)))
    return df


def _stored_days(spark: SparkSession, path: str, field: str) -> list[str]:
    """The partition values that have a folder under ``path``."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{field}=*")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    return [status.getPath().getName().split("=", 1)[1] for status in found or []]


def _add_partitions(spark: SparkSession, table: str, field: str, values: list[str]) -> None:
    if values:
        specs = " ".join(f"PARTITION ({field} = DATE'{v}')" for v in sorted(values))
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {specs}")


def register_table(spark: SparkSession, path: str, name: str | None = None,
                   kept_from: dt.date | str | None = None, field: str = "date") -> str:
    """Register the day-partitioned folder as an external catalog table with the days it holds.

    Days before ``kept_from``, and days that the table itself has expired before, are left out: their
    files may still be in the folder, but readers of the table no longer see them.
    """
    name = name or f"meshlake_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING parquet LOCATION '{path}'")
    properties = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    bound = max(str(kept_from or ""), properties.get(KEPT_FROM, ""))
    days = _stored_days(spark, path, field)
    _add_partitions(spark, name, field, [d for d in days if d != NULL_DAY and d >= bound])
    if NULL_DAY in days:
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS PARTITION ({field} = NULL)")
    return name


def require_external(spark: SparkSession, table: str) -> None:
    """Refuse a managed table. Dropping a table or partition of an external table only unregisters
    it (its files stay for the storage lifecycle); on a managed table it would delete data."""
    kind = spark.catalog.getTable(table).tableType
    if kind != "EXTERNAL":
        raise ValueError(f"{table} is a {kind.lower()} table; only external tables are changed here")


def expire_partitions(
    spark: SparkSession, table: str, as_of: dt.date | str, days: int = DEFAULT_EXPIRY_DAYS,
    field: str = "date",
) -> list[str]:
    """Drop the partitions of catalog table ``table`` dated before ``as_of - days``.

    The partition list is table metadata (one entry per day), so it is read on the driver. Returns
    the dropped partition values. The table remembers the cutoff, so registering its folder again does
    not bring the days back. Only external tables are accepted (``require_external``).
    """
    require_external(spark, table)
    cutoff = as_date(as_of) - dt.timedelta(days=days)
    expired = []
    for row in spark.sql(f"SHOW PARTITIONS {table}").collect():
        spec = dict(part.split("=", 1) for part in row[0].split("/"))
        value = spec.get(field)
        if value is not None and value != NULL_DAY and dt.date.fromisoformat(value) < cutoff:
            expired.append(value)
    if expired:
        specs = ", ".join(f"PARTITION ({field} = DATE'{v}')" for v in expired)
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {specs}")
    properties = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    if str(cutoff) > properties.get(KEPT_FROM, ""):
        spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{KEPT_FROM}' = '{cutoff}')")
    return expired
