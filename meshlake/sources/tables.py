"""Declared schemas of the input tables and a reader that applies them.

Reading with a declared schema keeps every job independent of what a file footer claims and lets a
bad file fail loudly instead of silently changing a column type. Only the columns a job selects are
read from Parquet (column pruning), and filters on them are pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, B, D, TS = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType(), T.DateType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CATALOG_FILES = _schema(
    ("file_path", S), ("dir_name", S), ("file_name", S), ("body", S), ("modified_at", TS)
)

QUERY_LOG = _schema(
    ("job_id", S), ("table_catalog", S), ("table_schema", S), ("table_name", S),
    ("principalEmail", S), ("query_time", TS), ("is_user_flag", B), ("is_sa_self_ref_flag", B),
)

USAGE = _schema(
    ("dp_id", S), ("dpc_id", S), ("date", D),
    ("users", T.ArrayType(S)), ("looker_users", T.ArrayType(S)), ("sas", T.ArrayType(S)),
    ("total_sas", L), ("total_users", L), ("total_looker_users", L),
)

DEMAND_TYPES = _schema(("namespace", S), ("demand_type", S), ("added_on", D), ("topic", S))

DEMAND_EVENTS = _schema(
    ("event_id", S), ("topic", S), ("namespace", S), ("event_ts", TS), ("received_at", TS),
    ("sellerid", S), ("ad_id", S), ("ci_name", S), ("publisher", S), ("publisher_wm", S),
    ("is_akamaibot", B), ("feature", S),
)

OPENING_TOTALS = _schema(
    ("ad__sellerid", S), ("ad__id", S), ("demand_type", S), ("event_count", L), ("imported_at", TS)
)

AD_LOG = _schema(
    ("id", L), ("customerid_hash", S), ("version", I), ("lifecycleStatus", S), ("date", D),
    ("event_ts", TS), ("vin", S),
)

CATALOG_REVISIONS = _schema(
    ("revision_id", S), ("file_path", S), ("dir_name", S), ("file_name", S), ("body", S), ("modified_at", TS)
)

SOURCE_TOPICS = _schema(("service", S), ("topic", S), ("declared_on", D))

TABLE_COLUMNS = _schema(
    ("table_catalog", S), ("table_schema", S), ("table_name", S), ("column_name", S), ("ordinal_position", L),
    ("data_type", S), ("is_nullable", B),
)

TABLE_PARTITIONS = _schema(
    ("table_catalog", S), ("table_schema", S), ("table_name", S), ("partition_date", D), ("total_rows", L), ("last_modified", TS)
)

EVENT_REQUESTS = _schema(
    ("event_id", S), ("client", S), ("requests_last_minute", I), ("session_age_s", I), ("has_referrer", B)
)

# Demand events as they are landed: classified, with their day.
LANDED_EVENTS = T.StructType([*DEMAND_EVENTS.fields, T.StructField("demand_type", S), T.StructField("date", D)])

SCHEMAS: dict[str, T.StructType] = {
    "catalog_files": CATALOG_FILES,
    "query_log": QUERY_LOG,
    "usage_target": USAGE,
    "demand_types": DEMAND_TYPES,
    "demand_events": DEMAND_EVENTS,
    "opening_totals": OPENING_TOTALS,
    "ad_changes": AD_LOG,
    "ad_deletions": AD_LOG,
    "catalog_revisions": CATALOG_REVISIONS,
    "source_topics": SOURCE_TOPICS,
    "table_columns": TABLE_COLUMNS,
    "table_partitions": TABLE_PARTITIONS,
    "event_requests": EVENT_REQUESTS,
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_usage_log(spark: SparkSession, base_dir: str, name: str = "query_log") -> DataFrame:
    """The seven columns of the warehouse read log the usage jobs use, plus the job id."""
    return read_table(spark, base_dir, name).select(
        "job_id", "table_catalog", "table_schema", "table_name", "principalEmail",
        "query_time", "is_user_flag", "is_sa_self_ref_flag",
    )
