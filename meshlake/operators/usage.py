"""Usage attribution: warehouse reads matched to the contracts that publish the tables read.

The read log is the largest input. Every job here touches it once and reduces it as early as
possible: the log is filtered in the scan, and jobs that only need distinct readers collapse it to
distinct (table, day, class, email) before any join, so a table read millions of times a day costs
one row per reader. The ports side is catalog-sized and is broadcast after a size check
(``plans.joins.small_side``); past the bound the joins run as shuffle joins with adaptive skew
handling for the hot tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meshlake.functions.principals import LOOKER_USER, SERVICE_ACCOUNT, USER, principal_class
from meshlake.functions.time import as_date, month_start, utc_day
from meshlake.operators.contracts import contract_ports
from meshlake.operators.topk import top_k
from meshlake.plans.joins import small_side

ADDRESS = ["table_catalog", "table_schema", "table_name"]
KEY = ["dp_id", "dpc_id", "date"]
USAGE_COLUMNS = (
    "dp_id", "dpc_id", "date", "users", "looker_users", "sas", "total_sas", "total_users",
    "total_looker_users",
)


def table_ports(snapshot: DataFrame, as_of: dt.date | str, system: str = "bigquery") -> DataFrame:
    """Ports of the given system in catalog rows dated up to ``as_of``, with their table address.

    The snapshot's own ``date`` is dropped here so that later ``date`` columns always mean the day
    of the read.
    """
    ports = contract_ports(snapshot.where(F.col("date") <= F.lit(as_date(as_of))))
    return ports.where(F.col("system") == system).select(
        "dp_id",
        "dpc_id",
        F.col("project_id").alias("table_catalog"),
        F.col("dataset").alias("table_schema"),
        F.col("table_name"),
    )


def drop_self_references(log: DataFrame) -> DataFrame:
    """Reads whose ``is_sa_self_ref_flag`` is false; a NULL flag is dropped too."""
    return log.where(~F.col("is_sa_self_ref_flag"))


def classified_reads(log: DataFrame) -> DataFrame:
    """Kept reads with their UTC day and reader class."""
    return drop_self_references(log).withColumns(
        {"date": utc_day("query_time"), "principal_class": principal_class()}
    )


def attribute_reads(ports: DataFrame, log: DataFrame) -> DataFrame:
    """Every kept read paired with each port publishing its table (repeats kept).

    Columns: job_id, dp_id, dpc_id, date, query_time, principalEmail, principal_class.
    """
    side, _ = small_side(ports)
    return classified_reads(log).join(side, ADDRESS, "inner").select(
        "job_id", "dp_id", "dpc_id", "date", "query_time", "principalEmail", "principal_class"
    )


def distinct_readers(ports: DataFrame, log: DataFrame) -> DataFrame:
    """Distinct (dp_id, dpc_id, date, principal_class, principalEmail) of attributed reads.

    The log is first reduced to distinct readers per table and day (partial aggregation on the map
    side), then joined to the ports, so the join input no longer grows with the read count.
    """
    side, broadcastable = small_side(ports)
    reads = classified_reads(log)
    if broadcastable:
        reads = reads.join(side.select(*ADDRESS).distinct(), ADDRESS, "left_semi")
    readers = reads.select(*ADDRESS, "date", "principal_class", "principalEmail").distinct()
    return readers.join(side, ADDRESS, "inner").select(
        "dp_id", "dpc_id", "date", "principal_class", "principalEmail"
    )


def _class_set(cls: str):
    email = F.when(F.col("principal_class") == cls, F.col("principalEmail"))
    return F.array_sort(F.collect_set(email))


def usage_daily(snapshot: DataFrame, log: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Per contract and read day: sorted distinct users, looker users and service accounts, and
    their counts. A day whose reads all lack a class still gets a row of empty sets."""
    readers = distinct_readers(table_ports(snapshot, as_of), log)
    return (
        readers.groupBy(*KEY)
        .agg(
            _class_set(USER).alias("users"),
            _class_set(LOOKER_USER).alias("looker_users"),
            _class_set(SERVICE_ACCOUNT).alias("sas"),
        )
        .withColumns(
            {
                "total_sas": F.size("sas").cast("long"),
                "total_users": F.size("users").cast("long"),
                "total_looker_users": F.size("looker_users").cast("long"),
            }
        )
        .select(*USAGE_COLUMNS)
    )


def unattributed_tables(ports: DataFrame, log: DataFrame) -> DataFrame:
    """Tables read (kept reads) but published by no port: reads, distinct readers, first and last read."""
    side, _ = small_side(ports.select(*ADDRESS).distinct())
    return (
        drop_self_references(log)
        .join(side, ADDRESS, "left_anti")
        .groupBy(*ADDRESS)
        .agg(
            F.count("*").alias("reads"),
            F.count_distinct("principalEmail").alias("principals"),
            F.min("query_time").alias("first_read"),
            F.max("query_time").alias("last_read"),
        )
    )


def unused_contracts(ports: DataFrame, log: DataFrame, as_of: dt.date | str, days: int = 30) -> DataFrame:
    """Contracts with a port nobody read in the ``days`` days before ``as_of``, with their last read
    day before ``as_of`` (NULL if never)."""
    as_of = as_date(as_of)
    last_read = (
        classified_reads(log)
        .where(F.col("date") < F.lit(as_of))
        .groupBy(*ADDRESS)
        .agg(F.max("date").alias("last_read_date"))
    )
    side, _ = small_side(ports)
    per_contract = (
        side.join(last_read, ADDRESS, "left")
        .groupBy("dp_id", "dpc_id")
        .agg(F.max("last_read_date").alias("last_read_date"))
    )
    cutoff = F.date_sub(F.lit(as_of), days)
    return per_contract.where(F.col("last_read_date").isNull() | (F.col("last_read_date") < cutoff))


def principal_footprint(attributed: DataFrame) -> DataFrame:
    """Per reader email: distinct contracts, distinct days, reads, first and last day."""
    per_day = (
        attributed.where(F.col("principalEmail").isNotNull())
        .groupBy("principalEmail", "dp_id", "dpc_id", "date")
        .agg(F.count("*").alias("n"))
    )
    return per_day.groupBy("principalEmail").agg(
        F.count_distinct(F.struct("dp_id", "dpc_id")).alias("n_contracts"),
        F.count_distinct("date").alias("n_days"),
        F.sum("n").cast("long").alias("n_reads"),
        F.min("date").alias("first_day"),
        F.max("date").alias("last_day"),
    )


def principal_class_conflicts(log: DataFrame) -> DataFrame:
    """Emails flagged as a person on some reads and not on others (all reads, NULL flags ignored)."""
    return (
        log.where(F.col("principalEmail").isNotNull())
        .groupBy("principalEmail")
        .agg(
            F.count_if(F.col("is_user_flag")).alias("user_reads"),
            F.count_if(~F.col("is_user_flag")).alias("non_user_reads"),
        )
        .where((F.col("user_reads") > 0) & (F.col("non_user_reads") > 0))
    )


def _classed(attributed: DataFrame) -> DataFrame:
    return attributed.where(F.col("principal_class").isNotNull() & F.col("principalEmail").isNotNull())


def _count_class(cls: str):
    return F.count_if(F.col("principal_class") == cls).cast("long")


def product_monthly_users(attributed: DataFrame) -> DataFrame:
    """Distinct readers per product and month, by class (exact: distinct first, then counts)."""
    readers = _classed(attributed).select(
        "dp_id", month_start("date").alias("month"), "principal_class", "principalEmail"
    ).distinct()
    return readers.groupBy("dp_id", "month").agg(
        _count_class(USER).alias("users"),
        _count_class(LOOKER_USER).alias("looker_users"),
        _count_class(SERVICE_ACCOUNT).alias("sas"),
    )


def product_monthly_users_approx(attributed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """As ``product_monthly_users`` with HyperLogLog++ sketches: fixed-size partial aggregates, no
    shuffle of distinct emails. ``rsd`` is the sketch's relative standard deviation."""

    def approx(cls: str):
        email = F.when(F.col("principal_class") == cls, F.col("principalEmail"))
        return F.approx_count_distinct(email, rsd).cast("long")

    return (
        _classed(attributed)
        .withColumn("month", month_start("date"))
        .groupBy("dp_id", "month")
        .agg(approx(USER).alias("users"), approx(LOOKER_USER).alias("looker_users"),
             approx(SERVICE_ACCOUNT).alias("sas"))
    )


def platform_daily_readers(attributed: DataFrame) -> DataFrame:
    """Per day: distinct readers of any contract by class, and distinct jobs."""
    classed = _classed(attributed)
    readers = (
        classed.select("date", "principal_class", "principalEmail").distinct()
        .groupBy("date")
        .agg(_count_class(USER).alias("users"), _count_class(LOOKER_USER).alias("looker_users"),
             _count_class(SERVICE_ACCOUNT).alias("sas"))
    )
    jobs = classed.select("date", "job_id").distinct().groupBy("date").agg(F.count("job_id").alias("reads"))
    return readers.join(jobs, "date", "left").select(
        "date", "users", "looker_users", "sas", F.coalesce("reads", F.lit(0)).cast("long").alias("reads")
    )


def top_contracts_by_users(attributed: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` contracts with most distinct human users in each month (ties: dpc_id, dp_id)."""
    per_contract = (
        attributed.where(F.col("principal_class") == USER)
        .select(month_start("date").alias("month"), "dp_id", "dpc_id", "principalEmail")
        .distinct()
        .groupBy("month", "dp_id", "dpc_id")
        .agg(F.count("principalEmail").alias("users"))
    )
    order = [F.col("users").desc(), F.col("dpc_id").asc_nulls_last(), F.col("dp_id").asc_nulls_last()]
    ranked = top_k(per_contract, ["month"], order, k, spread_cols=["dp_id", "dpc_id"])
    return ranked.select("month", "rank", "dp_id", "dpc_id", "users")


def _null_safe(left: DataFrame, right: DataFrame, cols: list[str]):
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    return cond


def contract_returning_users(attributed: DataFrame) -> DataFrame:
    """Per contract and month: distinct human users, those who also read it the month before, and
    the new ones."""
    monthly = (
        attributed.where(F.col("principal_class") == USER)
        .select("dp_id", "dpc_id", month_start("date").alias("month"), "principalEmail")
        .distinct()
    )
    prev = monthly.where(F.col("principalEmail").isNotNull()).select(
        F.col("dp_id").alias("p_dp_id"), F.col("dpc_id").alias("p_dpc_id"),
        F.add_months("month", 1).alias("p_month"), F.col("principalEmail").alias("p_email"),
    )
    cond = (
        monthly.dp_id.eqNullSafe(prev.p_dp_id) & monthly.dpc_id.eqNullSafe(prev.p_dpc_id)
        & (monthly.month == prev.p_month) & (monthly.principalEmail == prev.p_email)
    )
    return (
        monthly.join(prev, cond, "left")
        .groupBy("dp_id", "dpc_id", "month")
        .agg(F.count("principalEmail").alias("users"), F.count("p_email").alias("returning"))
        .withColumn("new_users", F.col("users") - F.col("returning"))
    )


def contract_rolling_7d_users(usage: DataFrame, attributed: DataFrame, days: int = 7) -> DataFrame:
    """Distinct readers per class over the ``days`` days ending on each usage row's date.

    Each distinct reader-day is spread over the days on which it is the reader's latest one in the window. So a
    reader counts once a day without another de-duplication, and only counts per contract and day are shuffled.
    """
    reader_days = _classed(attributed).select(
        "dp_id", "dpc_id", "date", "principal_class", "principalEmail"
    ).distinct()
    reader = Window.partitionBy("dp_id", "dpc_id", "principal_class", "principalEmail").orderBy("date")
    last = F.least(F.date_add("date", days - 1), F.date_sub(F.lead("date").over(reader), 1))
    spread = reader_days.withColumn("last", last).select(
        "dp_id", "dpc_id", "principal_class", F.explode(F.sequence("date", "last")).alias("date")
    )
    windows = spread.groupBy("dp_id", "dpc_id", "date").agg(
        _count_class(USER).alias("users_7d"),
        _count_class(LOOKER_USER).alias("looker_users_7d"),
        _count_class(SERVICE_ACCOUNT).alias("sas_7d"),
    )
    keys = usage.select(*KEY)
    joined = keys.join(windows, _null_safe(keys, windows, KEY), "left")
    return joined.select(
        keys.dp_id, keys.dpc_id, keys.date,
        *[F.coalesce(windows[c], F.lit(0)).cast("long").alias(c)
          for c in ("users_7d", "looker_users_7d", "sas_7d")],
    )


def email_spelling_variants(log: DataFrame) -> DataFrame:
    """Emails spelled several ways that differ only in case or surrounding white space."""
    per_spelling = log.where(F.col("principalEmail").isNotNull()).groupBy("principalEmail").agg(
        F.count("*").alias("n")
    )
    normalized = F.lower(F.regexp_replace("principalEmail", r"(?U)^\s+|\s+$", ""))
    return (
        per_spelling.withColumn("normalized", normalized)
        .groupBy("normalized")
        .agg(
            F.array_sort(F.collect_list("principalEmail")).alias("spellings"),
            F.count("*").alias("n_spellings"),
            F.sum("n").cast("long").alias("reads"),
        )
        .where(F.col("n_spellings") >= 2)
    )


def downstream_reach(
    contracts: DataFrame, closure: DataFrame, attributed: DataFrame, snapshot_files: DataFrame
) -> DataFrame:
    """Per published contract file: distinct human users of the contract, and of it together with
    every contract built on it (its descendants in the lineage closure).

    ``contracts``: (file_path, dpc_id) of contract documents; ``snapshot_files``: (file_path, dpc_id)
    of snapshot rows with a warehouse port.
    """
    users = (
        attributed.where((F.col("principal_class") == USER) & F.col("principalEmail").isNotNull())
        .select("dpc_id", "principalEmail")
        .distinct()
    )
    members = closure.select(F.col("ancestor_file").alias("root"), F.col("file_path").alias("member"))
    roots = snapshot_files.select(F.col("file_path").alias("root")).distinct()
    reach_set = roots.select("root", F.col("root").alias("member")).unionByName(
        members.join(roots, "root", "left_semi")
    ).distinct()
    member_ids = contracts.select(F.col("file_path").alias("member"), F.col("dpc_id").alias("m_id"))
    reach = (
        reach_set.join(member_ids, "member")
        .join(users, F.col("m_id") == users.dpc_id)
        .groupBy("root")
        .agg(F.count_distinct("principalEmail").alias("reach_users"))
    )
    own = users.groupBy("dpc_id").agg(F.count("*").alias("own_users"))
    base = snapshot_files.select("file_path", "dpc_id").distinct()
    return (
        base.join(own, "dpc_id", "left")
        .join(reach, base.file_path == reach.root, "left")
        .select(
            "file_path", "dpc_id",
            F.coalesce("own_users", F.lit(0)).cast("long").alias("own_users"),
            F.coalesce("reach_users", F.lit(0)).cast("long").alias("reach_users"),
        )
    )
