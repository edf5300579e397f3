"""Output ports as catalog tables: publish a job's result at a contract's address, open a
contract's port by id, and run the quality checks contracts declare against their tables.

A warehouse port ``{projectId, dataset, table, view?}`` maps to a Spark catalog table in the database
of its project and dataset (``port_table``); a view port maps to the view's name there.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meshlake.operators import contracts as con
from meshlake.operators.checks import daily_calendar, freshness, weekday_band
from meshlake.plans.tables import overwrite_table, require_external

FRESHNESS, AVERAGE_COUNT = "freshness", "average-count"
ADDRESS = ["project_id", "dataset", "table_name"]


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def port_database(project: str, dataset: str) -> str:
    """The database of a project's dataset. Database names take no hyphens and project ids no
    underscores, so writing one for the other keeps projects apart."""
    return _quote(f"{project.replace('-', '_')}__{dataset}")


def port_table(project: str, dataset: str, name: str) -> str:
    """The quoted catalog name of a warehouse table or view."""
    return f"{port_database(project, dataset)}.{_quote(name)}"


def publish(spark: SparkSession, df: DataFrame, project: str, dataset: str, name: str, path: str,
            partition_by: str | None = None, cluster_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` to ``path`` and register it at a warehouse address; returns the table's name."""
    overwrite_table(df, path, partition_by, cluster_by)
    return register_port(spark, project, dataset, name, path, partition_by)


def register_port(spark: SparkSession, project: str, dataset: str, name: str, path: str,
                  partition_by: str | None = None) -> str:
    """Register the folder at ``path`` at a warehouse address.

    A table already registered under that name is replaced only when it is external (its files are
    left in place); a managed table is refused, so publishing never deletes data it did not write.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {port_database(project, dataset)}")
    table = port_table(project, dataset, name)
    if spark.catalog.tableExists(table):
        require_external(spark, table)
        spark.sql(f"DROP TABLE {table}")
    spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{path}'")
    if partition_by:
        spark.sql(f"MSCK REPAIR TABLE {table}")
    return table


def resolve_port(snapshot: DataFrame, dpc_id: str) -> tuple[str, str, str, str | None]:
    """(project, dataset, table, view) of a contract's warehouse port; the catalog row is looked up by id."""
    rows = (
        con.contract_ports(snapshot.where(F.col("dpc_id") == dpc_id))
        .where(F.col("system") == "bigquery")
        .select("project_id", "dataset", "table_name", "view_name")
        .distinct()
        .limit(2)
        .collect()
    )
    if not rows:
        raise KeyError(f"no warehouse port for contract {dpc_id}")
    if len(rows) > 1:
        raise ValueError(f"contract {dpc_id} has several warehouse ports")
    return tuple(rows[0])


def open_port(spark: SparkSession, snapshot: DataFrame, dpc_id: str) -> DataFrame:
    """The table or view a contract publishes (the view when the port names one)."""
    project, dataset, table, view = resolve_port(snapshot, dpc_id)
    name = view if view and spark.catalog.tableExists(port_table(project, dataset, view)) else table
    return spark.table(port_table(project, dataset, name))


def quality_run(
    spark: SparkSession, snapshot: DataFrame, checks: DataFrame, start: dt.date, end: dt.date,
) -> DataFrame:
    """Run the declared ``freshness`` and ``average-count`` checks of every contract on its port
    table's rows per ``date`` over [start, end]. A check whose table is not in the catalog, or has no
    ``date`` column, gives one row without a day or verdict, and the reason.

    ``checks`` are contract check rows (file_path, dpc_id, name, tool_name, suite, ...). One row per
    contract, check and day: n, passed, and for the volume band its baseline and bounds.
    """
    ports = (
        con.contract_ports(snapshot)
        .where(F.col("system") == "bigquery")
        .select("dpc_id", *ADDRESS)
        .distinct()
    )
    # The list of distinct port tables is catalog metadata (one entry per published table).
    daily = None
    for address in ports.select(*ADDRESS).distinct().collect():
        if not all(address) or not spark.catalog.tableExists(port_table(*address)):
            continue
        table = spark.table(port_table(*address))
        if "date" not in table.columns:
            continue
        counts = table.where(F.col("date").between(F.lit(start), F.lit(end))).groupBy("date").agg(
            F.count("*").alias("n")
        ).withColumns({c: F.lit(address[c]) for c in ADDRESS})
        groups = spark.range(1).select(*[F.lit(address[c]).alias(c) for c in ADDRESS])
        cal = daily_calendar(groups, start, end, counts, ADDRESS)
        daily = cal if daily is None else daily.unionByName(cal)
    declared = checks.where(F.col("name").isin(FRESHNESS, AVERAGE_COUNT)).select(
        "dpc_id", F.col("name").alias("check_name"), "suite"
    ).distinct().join(ports, "dpc_id", "left")
    unchecked = declared if daily is None else declared.join(
        daily.select(*ADDRESS).distinct(), ADDRESS, "left_anti"
    )
    undecided = unchecked.selectExpr(
        "dpc_id", "check_name", "suite", *ADDRESS, "cast(null as date) as date", "cast(null as bigint) as n",
        "cast(null as boolean) as passed", "cast(null as int) as baseline_days", "cast(null as double) as low",
        "cast(null as double) as high", "'no table with dates at the port' as reason",
    )
    if daily is None:
        return undecided
    band = weekday_band(daily, ADDRESS)
    fresh = freshness(daily)
    by_fresh = declared.where(F.col("check_name") == FRESHNESS).join(fresh, ADDRESS).select(
        "dpc_id", "check_name", "suite", *ADDRESS, "date", "n", "passed",
        F.lit(None).cast("int").alias("baseline_days"), F.lit(None).cast("double").alias("low"),
        F.lit(None).cast("double").alias("high"),
    )
    by_band = declared.where(F.col("check_name") == AVERAGE_COUNT).join(band, ADDRESS).select(
        "dpc_id", "check_name", "suite", *ADDRESS, "date", "n", "passed", "baseline_days", "low", "high"
    )
    return by_fresh.unionByName(by_band).withColumn("reason", F.lit(None).cast("string")).unionByName(undecided)
