"""The day-partitioned usage table: upsert, schema conformance and consistency reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meshlake.functions.time import as_date
from meshlake.sources.tables import USAGE

KEY = ["dp_id", "dpc_id", "date"]
MEASURES = ["users", "looker_users", "sas", "total_sas", "total_users", "total_looker_users"]
COLUMNS = KEY + MEASURES
REQUIRED = ("date",)


def upsert_rows(target: DataFrame, source: DataFrame, as_of: dt.date | str) -> DataFrame:
    """The table after a merge of ``source`` into ``target``.

    A target row matches when dp_id, dpc_id and date equal a source row's (NULL equals nothing) and
    its date is on or before ``as_of``; it keeps its keys and takes the source's six measures. Every
    other target row is kept as it is, and source rows matching no target row are inserted once.
    Nothing is deleted. ``source`` holds at most one row per key.
    """
    as_of = as_date(as_of)
    t, s = target.alias("t"), source.alias("s")
    cond = (
        (F.col("t.dp_id") == F.col("s.dp_id"))
        & (F.col("t.dpc_id") == F.col("s.dpc_id"))
        & (F.col("t.date") == F.col("s.date"))
        & (F.col("t.date") <= F.lit(as_of))
    )
    matched = F.col("s.date").isNotNull()
    updated = t.join(s, cond, "left").select(
        *[F.col(f"t.{k}").alias(k) for k in KEY],
        *[F.when(matched, F.col(f"s.{m}")).otherwise(F.col(f"t.{m}")).alias(m) for m in MEASURES],
    )
    matchable = target.where(F.col("date") <= F.lit(as_of)).select(*KEY)
    inserted = source.join(matchable, KEY, "left_anti").select(*COLUMNS)
    return updated.unionByName(inserted)


def schema_violations(df: DataFrame, schema: T.StructType = USAGE) -> DataFrame:
    """Rows that break the declared usage schema: a NULL required ``date`` (``date_null``) or a value
    its declared type cannot hold (``type``). Columns: dp_id, dpc_id, date, reason."""
    casts = {f.name: F.col(f.name).try_cast(f.dataType) for f in schema.fields if f.name in df.columns}
    bad_type = None
    for f in schema.fields:
        if f.name not in df.columns:
            continue
        e = F.col(f.name).isNotNull() & casts[f.name].isNull()
        bad_type = e if bad_type is None else bad_type | e
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    reason = F.when(F.col("date").isNull(), F.lit("date_null"))
    if bad_type is not None:
        reason = reason.when(bad_type, F.lit("type"))
    if missing:
        reason = reason.otherwise(F.lit("type"))
    return df.select(
        casts.get("dp_id", F.lit(None)).cast("string").alias("dp_id"),
        casts.get("dpc_id", F.lit(None)).cast("string").alias("dpc_id"),
        casts["date"].cast("date").alias("date"),
        reason.alias("reason"),
    ).where(F.col("reason").isNotNull())


def conform(df: DataFrame, schema: T.StructType = USAGE) -> DataFrame:
    """Columns in declared order and type; a row that breaks the schema fails the job that writes it
    (``raise_error`` is evaluated inside the write, so nothing is committed)."""
    cols = []
    for f in schema.fields:
        c = F.col(f.name).cast(f.dataType)
        if f.name in REQUIRED:
            c = F.when(c.isNull(), F.raise_error(F.lit(f"{f.name} is required"))).otherwise(c)
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def _size_or_null(c: str):
    return F.when(F.col(c).isNull(), F.lit(None)).otherwise(F.size(c)).cast("long")


def total_mismatch(usage: DataFrame) -> DataFrame:
    """Rows whose stored totals differ from their array sizes (a NULL on either side differs)."""
    pairs = [("total_users", "users"), ("total_looker_users", "looker_users"), ("total_sas", "sas")]
    sized = usage.select(
        *KEY, *[c for pair in pairs for c in (pair[0], _size_or_null(pair[1]).alias(f"{pair[1]}_size"))]
    )
    differs = None
    for total, arr in pairs:
        size = F.col(f"{arr}_size")
        e = F.col(total).isNull() | size.isNull() | (F.col(total) != size)
        differs = e if differs is None else differs | e
    return sized.where(differs).select(
        *KEY, "total_users", "users_size", "total_looker_users", "looker_users_size", "total_sas", "sas_size"
    )


def duplicate_keys(usage: DataFrame) -> DataFrame:
    """Keys (NULL equal to NULL) held by two or more rows, with row and distinct-version counts.

    Exact repeats are collapsed first, so the second aggregation sees one row per version.
    """
    versions = usage.groupBy(*COLUMNS).agg(F.count("*").alias("n"))
    return (
        versions.groupBy(*KEY)
        .agg(F.sum("n").cast("long").alias("n_rows"), F.count("*").alias("n_versions"))
        .where(F.col("n_rows") >= 2)
    )
