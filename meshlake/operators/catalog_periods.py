"""The catalog's history as validity periods: one row for as long as a contract's catalog row stays the same.

A directory's catalog can change only on a day that follows an edit of one of its files, so the catalog is built
for those days alone, and equal rows of days that follow each other become one period.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meshlake.functions.documents import decode_documents
from meshlake.functions.time import MICROS_PER_DAY, utc_day
from meshlake.operators import catalog as cat
from meshlake.operators.contracts import ADDRESS, PORT_SCHEMA
from meshlake.operators.usage import drop_self_references

RUN_HOUR = 7


def _file_states(revisions: DataFrame, end: dt.date, run_hour: int) -> DataFrame:
    """What each file held from ``since`` until before ``until``: the last revision saved by a day's run."""
    run = F.lit(run_hour * 3_600_000_000)
    since = F.date_from_unix_date(F.ceil((F.unix_micros("modified_at") - run) / F.lit(MICROS_PER_DAY)).cast("int"))
    last = revisions.groupBy("file_path", "dir_name", since.alias("since")).agg(
        F.max_by("body", F.struct("modified_at", "revision_id")).alias("body")
    )
    following = F.lead("since").over(Window.partitionBy("file_path").orderBy("since"))
    after = F.lit(end + dt.timedelta(days=1))
    return last.where(F.col("since") <= F.lit(end)).withColumn("until", F.coalesce(following, after))


def catalog_periods(revisions: DataFrame, end: dt.date, run_hour: int = RUN_HOUR, root: str = cat.DEFAULT_ROOT) -> DataFrame:
    """One row per contract file and unbroken run of days with an unchanged catalog row, up to ``end``.

    ``revisions`` holds every saved version of the catalog's files (file_path, dir_name, body, modified_at,
    revision_id); a NULL body is a deleted file. A day's catalog is what a quarantining load at ``run_hour`` UTC
    makes of the files as they were then. ``valid_to`` is the last day, NULL for rows still valid on ``end``.
    """
    of_day = ("dir_name", "day", "until")
    kinds = cat.file_kinds(_file_states(revisions, end, run_hour), root)
    states = kinds.where((F.col("kind") == cat.PRODUCT) | ((F.col("kind") == cat.CONTRACT) & F.col("is_yaml")))
    # Every day on which a directory may look different, until the next one.
    by_day = Window.partitionBy("dir_name").orderBy("day")
    days = states.select("dir_name", F.explode(F.array("since", "until")).alias("day")).distinct().withColumn(
        "until", F.lead("day").over(by_day)
    ).where("until is not null")
    decoded = cat.validated(decode_documents(states.where("body is not null").withColumnRenamed("until", "gone")))
    docs = decoded.join(days, "dir_name").where("since <= day and day < gone")
    docs = cat.with_eligibility(docs, of_day).where("eligible").withColumn(
        "dir_failed", F.max("failed").over(Window.partitionBy(*of_day))
    ).where("not dir_failed")
    rows = cat.build_catalog(cat.project_products(docs, of_day), cat.project_contracts(docs, of_day), True, of_day)

    row = F.struct(*cat.SNAPSHOT_COLUMNS)
    of_file = Window.partitionBy("file_path").orderBy("day")
    same = F.lag("until").over(of_file).eqNullSafe(F.col("day")) & F.lag(row).over(of_file).eqNullSafe(row)
    periods = rows.withColumn("fresh", (~same).cast("int")).withColumn("period", F.sum("fresh").over(of_file))
    last = F.date_sub(F.max("until"), 1)
    return periods.groupBy("file_path", "period").agg(
        F.first(row).alias("row"), F.min("day").alias("valid_from"), F.when(last < F.lit(end), last).alias("valid_to")
    ).select("file_path", "row.*", "valid_from", "valid_to")


def catalog_on(periods: DataFrame, day: dt.date) -> DataFrame:
    """The catalog of a past day: the rows valid on it."""
    valid = (F.col("valid_from") <= F.lit(day)) & (F.col("valid_to").isNull() | (F.col("valid_to") >= F.lit(day)))
    return periods.where(valid).drop("valid_from", "valid_to")


def version_readers(periods: DataFrame, log: DataFrame, end: dt.date) -> DataFrame:
    """Who read each version of a contract while it was in force.

    One row per contract file and version: its first and last day in the catalog, its distinct readers, and those
    whose first day of reading the contract at all fell on this version. Unread versions have 0.
    """
    periods = periods.withColumns({"valid_to": F.coalesce("valid_to", F.lit(end)), "port": F.from_json("dpc_output_port", PORT_SCHEMA)})
    published = periods.where("port.system = 'bigquery'").select(
        "file_path", "dpc_version", "valid_from", "valid_to", F.col("port.projectId").alias(ADDRESS[0]),
        F.col("port.dataset").alias(ADDRESS[1]), F.col("port.table").alias(ADDRESS[2]),
    )
    # One row per reader, table and day before the log meets the periods.
    reads = drop_self_references(log).where("principalEmail is not null").select(
        *ADDRESS, utc_day("query_time").alias("date"), "principalEmail"
    ).distinct()
    known = reads.join(published, list(ADDRESS)).where("date between valid_from and valid_to")
    firsts = known.groupBy("file_path", "principalEmail", "dpc_version").agg(F.min("date").alias("first_read"))
    earliest = F.min("first_read").over(Window.partitionBy("file_path", "principalEmail"))
    counts = firsts.withColumn("is_new", F.col("first_read") == earliest).groupBy("file_path", "dpc_version").agg(
        F.count("*").alias("readers"), F.count_if("is_new").alias("new_readers")
    )
    in_force = periods.groupBy("file_path", "dpc_version").agg(F.min("valid_from").alias("first_day"), F.max("valid_to").alias("last_day"))
    # Grouping, unlike a join, takes a NULL version for one of its own.
    return in_force.unionByName(counts, allowMissingColumns=True).groupBy("file_path", "dpc_version").agg(
        F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"),
        F.coalesce(F.max("readers"), F.lit(0)).alias("readers"), F.coalesce(F.max("new_readers"), F.lit(0)).alias("new_readers"),
    )
