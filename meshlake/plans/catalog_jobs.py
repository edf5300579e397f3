"""Catalog jobs: load documents into the snapshot and history tables, and the catalog reports.

Each ``*(spark, base_dir)`` function runs one job over the tables stored under ``base_dir`` and
returns its result as a DataFrame; jobs with writes return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meshlake.operators import catalog as cat
from meshlake.operators import contracts as con
from meshlake.operators.catalog_periods import catalog_periods
from meshlake.operators.refresh_order import refresh_order
from meshlake.plans.storage import cut_lineage, scratch_path
from meshlake.plans.tables import append_table, overwrite_table
from meshlake.sources.catalog_tree import read_catalog_tree
from meshlake.sources.tables import read_table

RUN_TS = dt.datetime(2025, 1, 1, 7, 0, 0, tzinfo=dt.timezone.utc)

_S = T.StringType()
SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField(c, T.ArrayType(_S) if c in ("dpc_input_port", "dpc_quality") else _S)
        for c in cat.SNAPSHOT_COLUMNS
    ]
    + [T.StructField("last_updated", T.TimestampType()), T.StructField("date", T.DateType(), False)]
)
HISTORY_COLUMNS = [*cat.SNAPSHOT_COLUMNS, "ingested_timestamp", "date"]


class CatalogValidationError(RuntimeError):
    """Raised before any write when eligible documents are invalid; carries a sample of failures."""

    def __init__(self, failures: list):
        self.failures = failures
        listed = "; ".join(f"{r.file_path}: parse_error={r.parse_error} missing={list(r.missing_keys)}"
                           for r in failures)
        super().__init__(f"catalog documents failed validation: {listed}")


def _conform_snapshot(df: DataFrame) -> DataFrame:
    cols = []
    for f in SNAPSHOT_SCHEMA.fields:
        c = F.col(f.name).cast(f.dataType)
        if not f.nullable:
            c = F.when(c.isNull(), F.raise_error(F.lit(f"{f.name} is required"))).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def _write_snapshot_and_history(
    spark: SparkSession, snapshot: DataFrame, snapshot_path: str, history_path: str
) -> DataFrame:
    overwrite_table(_conform_snapshot(snapshot), snapshot_path)
    # History gets exactly the rows the snapshot holds: they are read back, not recomputed.
    written = spark.read.schema(SNAPSHOT_SCHEMA).parquet(snapshot_path)
    append_table(written.withColumnRenamed("last_updated", "ingested_timestamp"), history_path, "date")
    return written


def load_catalog(
    spark: SparkSession,
    files: DataFrame,
    snapshot_path: str,
    history_path: str,
    run_ts: dt.datetime = RUN_TS,
    root: str = cat.DEFAULT_ROOT,
) -> DataFrame:
    """Strict load: validate every eligible document, and only when all pass overwrite the snapshot
    and append the same rows, with the same ``run_ts``, to the history (partitioned by date)."""
    failures = cat.validation_failures(files, root).collect()
    if failures:
        raise CatalogValidationError(failures)
    snapshot = cat.catalog_snapshot(files, run_ts, root, quarantine=False)
    return _write_snapshot_and_history(spark, snapshot, snapshot_path, history_path)


def load_valid_catalog(
    spark: SparkSession,
    files: DataFrame,
    snapshot_path: str,
    history_path: str,
    quarantine_path: str,
    run_ts: dt.datetime = RUN_TS,
    root: str = cat.DEFAULT_ROOT,
) -> DataFrame:
    """Quarantining load: directories with a failing document are written to ``quarantine_path``
    with their failing files; every other eligible directory is loaded."""
    overwrite_table(cat.quarantined_directories(files, root), quarantine_path)
    snapshot = cat.catalog_snapshot(files, run_ts, root, quarantine=True)
    return _write_snapshot_and_history(spark, snapshot, snapshot_path, history_path)


def _files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "catalog_files")


def valid_snapshot(spark: SparkSession, base_dir: str, keep_file_path: bool = False) -> DataFrame:
    """The quarantined catalog snapshot computed from the catalog files (no write)."""
    return cat.catalog_snapshot(_files(spark, base_dir), RUN_TS, keep_file_path=keep_file_path)


def contract_docs(spark: SparkSession, base_dir: str) -> DataFrame:
    return cat.contract_documents(_files(spark, base_dir))


# ---- registered queries ------------------------------------------------------------------------


def catalog_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strict catalog load; no rows (and no writes) when any eligible document is invalid."""
    try:
        return load_catalog(
            spark, _files(spark, base_dir), scratch_path(spark, "metadata_snapshot"),
            scratch_path(spark, "metadata_history"),
        )
    except CatalogValidationError:
        return spark.createDataFrame([], SNAPSHOT_SCHEMA)


def catalog_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    return cat.validation_failures(_files(spark, base_dir))


def catalog_snapshot_valid(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_valid_catalog(
        spark, _files(spark, base_dir), scratch_path(spark, "metadata_snapshot"),
        scratch_path(spark, "metadata_history"), scratch_path(spark, "catalog_quarantine"),
    )


def catalog_history_append(spark: SparkSession, base_dir: str) -> DataFrame:
    history = scratch_path(spark, "metadata_history")
    written = load_valid_catalog(
        spark, _files(spark, base_dir), scratch_path(spark, "metadata_snapshot"), history,
        scratch_path(spark, "catalog_quarantine"),
    ).withColumnRenamed("last_updated", "ingested_timestamp")
    return spark.read.schema(written.schema).parquet(history).select(*HISTORY_COLUMNS)


def skipped_catalog_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return cat.skipped_files(_files(spark, base_dir))


def duplicate_contract_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return cat.duplicate_contract_ids(_files(spark, base_dir))


def catalog_maturity_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return cat.maturity_summary(valid_snapshot(spark, base_dir))


def contract_ports(spark: SparkSession, base_dir: str) -> DataFrame:
    return con.contract_ports(valid_snapshot(spark, base_dir))


def shared_output_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return con.shared_output_tables(con.contract_ports(valid_snapshot(spark, base_dir)))


def contract_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    return con.contract_fields(contract_docs(spark, base_dir))


def pii_flag_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    return con.pii_flag_mismatch(con.contract_fields(contract_docs(spark, base_dir)))


def contract_slas(spark: SparkSession, base_dir: str) -> DataFrame:
    return con.contract_slas(contract_docs(spark, base_dir))


def contract_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    return con.contract_checks(contract_docs(spark, base_dir))


def contract_lineage(spark: SparkSession, base_dir: str) -> DataFrame:
    return con.contract_lineage(contract_docs(spark, base_dir))


def lineage_closure(spark: SparkSession, base_dir: str) -> DataFrame:
    return con.lineage_closure(con.contract_lineage(contract_docs(spark, base_dir)))


def topic_consumers(spark: SparkSession, base_dir: str) -> DataFrame:
    return con.topic_consumers(con.contract_lineage(contract_docs(spark, base_dir)))


def load_catalog_folder(spark: SparkSession, folder: str, quarantine_path: str, run_ts: dt.datetime = RUN_TS,
                        root: str = cat.DEFAULT_ROOT) -> DataFrame:
    """The catalog of a folder tree of documents: a snapshot row per contract file, with its
    file_path. Directories with a failing document are written to ``quarantine_path`` instead."""
    files = cut_lineage(read_catalog_tree(spark, folder, root))
    overwrite_table(cat.quarantined_directories(files, root), quarantine_path)
    snapshot = cat.catalog_snapshot(files, run_ts, root, keep_file_path=True)
    return snapshot.select("file_path", *[f.name for f in SNAPSHOT_SCHEMA.fields])


def catalog_orphan_inputs(spark: SparkSession, base_dir: str) -> DataFrame:
    return con.orphan_inputs(contract_docs(spark, base_dir), read_table(spark, base_dir, "source_topics"))


def contract_breaking_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return con.breaking_changes(con.compared_revisions(read_table(spark, base_dir, "catalog_revisions")))


def contract_change_notice(spark: SparkSession, base_dir: str) -> DataFrame:
    compared = cut_lineage(con.compared_revisions(read_table(spark, base_dir, "catalog_revisions")))
    return con.change_notice(compared, read_table(spark, base_dir, "query_log"))


def contract_model_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    return con.model_drift(cut_lineage(contract_docs(spark, base_dir)), read_table(spark, base_dir, "table_columns"))


def contract_refresh_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return con.refresh_check(contract_docs(spark, base_dir), read_table(spark, base_dir, "table_partitions"), RUN_TS)


def contract_retention_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Partitions past their declared retention; entries that can't be applied go to a report table."""
    docs = cut_lineage(contract_docs(spark, base_dir))
    overwrite_table(con.unusable_retention(docs), scratch_path(spark, "unusable_retention"))
    return con.expired_partitions(docs, read_table(spark, base_dir, "table_partitions"), RUN_TS.date())


def catalog_validity_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the catalog's history as validity periods; ``catalog_periods.catalog_on`` reads a past day from them."""
    path = scratch_path(spark, "catalog_periods")
    overwrite_table(catalog_periods(read_table(spark, base_dir, "catalog_revisions"), RUN_TS.date()), path)
    return spark.read.parquet(path)


def contract_refresh_order(spark: SparkSession, base_dir: str) -> DataFrame:
    docs = cut_lineage(contract_docs(spark, base_dir))
    return refresh_order(docs, con.contract_lineage(docs))
