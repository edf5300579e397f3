"""Catalog load: product and contract documents to the catalog snapshot.

A catalog tree holds one directory per data product: ``<root><dir>/<dir>.yaml`` is the product document
and ``<root><dir>/contracts/*.yaml`` are its contracts (not recursive; ``.yml`` is not read). A directory
is eligible when it has its product file and at least one contract file; files of other directories
are ignored even when broken. Eligible documents are validated before anything is written.

Input rows have the shape of ``sources.tables.CATALOG_FILES``: (file_path, dir_name, file_name, body,
modified_at), with ``file_path`` relative to the tree.

Plan shape: YAML decoding is one ``mapInPandas`` pass over all files; eligibility and directory-level
verdicts are one window partitioned by ``dir_name``; contracts pick up their product's columns with an
equi-join on ``dir_name`` that adaptive execution turns into a broadcast when the product side is small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meshlake.functions.documents import (
    as_variant,
    decode_documents,
    has_key,
    is_null_value,
    json_at,
    json_list_at,
    text_at,
)
from meshlake.functions.time import run_day, utc_day, utc_timestamp

DEFAULT_ROOT = "products/"
PRODUCT, CONTRACT, OTHER = "product", "contract", "other"

# Keys whose absence stops a load; dotted names as they are reported.
PRODUCT_REQUIRED = ("id", "name", "maturity", "dataProductOwner.dataDomain", "dataProductOwner.contact")
CONTRACT_REQUIRED = ("metadata.contractId", "metadata.contractName", "metadata.version")
# Keys that stop a load when present with the value null.
PRODUCT_NOT_NULL = ("dataAssetOwner",)
CONTRACT_NOT_NULL = ("output",)

SNAPSHOT_COLUMNS = (
    "dp_id", "dp_name", "dp_owner_dataDomain", "dp_owner_contact", "da_owner_dataDomain",
    "da_owner_contact", "dp_maturity", "dpc_id", "dpc_name", "dpc_version", "dpc_input_port",
    "dpc_output_port", "dpc_quality",
)


def file_kinds(files: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """Add ``kind`` (product / contract / other) and ``is_yaml``. Names compare case-sensitively."""
    d = F.col("dir_name")
    product_path = F.concat(F.lit(root), d, F.lit("/"), d, F.lit(".yaml"))
    contract_prefix = F.concat(F.lit(root), d, F.lit("/contracts/"))
    rest = F.expr("substr(file_path, length(_prefix) + 1)")
    kind = (
        F.when(F.col("file_path") == product_path, F.lit(PRODUCT))
        .when(F.col("file_path").startswith(F.col("_prefix")) & ~rest.contains("/") & (rest != ""),
              F.lit(CONTRACT))
        .otherwise(F.lit(OTHER))
    )
    return (
        files.withColumn("_prefix", contract_prefix)
        .withColumn("kind", kind)
        .drop("_prefix")
        .withColumn("is_yaml", F.col("file_path").endswith(".yaml"))
    )


def with_eligibility(files: DataFrame, by: tuple[str, ...] = ("dir_name",)) -> DataFrame:
    """Add ``has_product``, ``has_contract`` and ``eligible`` to classified files, judged among the
    files that share ``by``."""
    by_dir = Window.partitionBy(*by)
    return (
        files
        .withColumn("has_product", F.max(F.col("kind") == PRODUCT).over(by_dir))
        .withColumn("has_contract", F.max((F.col("kind") == CONTRACT) & F.col("is_yaml")).over(by_dir))
        .withColumn(
            "eligible",
            F.col("has_product") & F.col("has_contract")
            & ((F.col("kind") == PRODUCT) | ((F.col("kind") == CONTRACT) & F.col("is_yaml"))),
        )
    )


def classify_files(files: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """Classified files with the eligibility of their directory."""
    return with_eligibility(file_kinds(files, root))


def skipped_files(files: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """Files the load never reads, with the reason: ``no_product_file`` for every file of a directory
    without its product file, ``no_contracts`` for the product file of a directory without a ``.yaml``
    contract, ``not_yaml`` for a contract file with another suffix."""
    c = classify_files(files.select("file_path", "dir_name"), root)
    reason = (
        F.when(~F.col("has_product"), F.lit("no_product_file"))
        .when((F.col("kind") == PRODUCT) & ~F.col("has_contract"), F.lit("no_contracts"))
        .when((F.col("kind") == CONTRACT) & ~F.col("is_yaml"), F.lit("not_yaml"))
    )
    return c.select("file_path", "dir_name", reason.alias("reason")).where(F.col("reason").isNotNull())


def _missing(v: Column, required: tuple[str, ...], not_null: tuple[str, ...]) -> Column:
    checks = [F.when(~has_key(v, k), F.lit(k)) for k in required]
    checks += [F.when(is_null_value(v, k), F.lit(k)) for k in not_null]
    return F.array_sort(F.array_compact(F.array(*checks)))


def decoded_catalog(files: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """Eligible documents decoded and validated, one row per eligible file.

    Columns: file_path, dir_name, kind, doc (JSON text), parse_error, missing_keys, failed,
    dir_failed (some eligible file of the directory failed).
    """
    c = classify_files(files.select("file_path", "dir_name", "body"), root).where("eligible")
    checked = validated(decode_documents(c.select("file_path", "dir_name", "kind", "body")))
    return checked.withColumn("dir_failed", F.max("failed").over(Window.partitionBy("dir_name")))


def validated(decoded: DataFrame) -> DataFrame:
    """Add ``missing_keys`` and ``failed`` to decoded documents."""
    v = as_variant("doc")
    missing = (
        F.when(F.col("parse_error"), F.array().cast("array<string>"))
        .when(F.col("kind") == PRODUCT, _missing(v, PRODUCT_REQUIRED, PRODUCT_NOT_NULL))
        .otherwise(_missing(v, CONTRACT_REQUIRED, CONTRACT_NOT_NULL))
    )
    return decoded.withColumn("missing_keys", missing).withColumn(
        "failed", F.col("parse_error") | (F.size("missing_keys") > 0)
    )


def validation_failures(files: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """Eligible documents that would stop the load: (file_path, parse_error, missing_keys)."""
    return decoded_catalog(files, root).where("failed").select("file_path", "parse_error", "missing_keys")


def project_products(docs: DataFrame, by: tuple[str, ...] = ("dir_name",)) -> DataFrame:
    """Product documents to ``by`` and the seven product columns; an absent asset-owner key gives ``""``."""
    v = as_variant("doc")

    def optional(key: str) -> Column:
        return F.when(has_key(v, key), text_at("doc", key)).otherwise(F.lit(""))

    return docs.where(F.col("kind") == PRODUCT).select(
        *by,
        text_at("doc", "id").alias("dp_id"),
        text_at("doc", "name").alias("dp_name"),
        text_at("doc", "dataProductOwner.dataDomain").alias("dp_owner_dataDomain"),
        text_at("doc", "dataProductOwner.contact").alias("dp_owner_contact"),
        optional("dataAssetOwner.dataDomain").alias("da_owner_dataDomain"),
        optional("dataAssetOwner.contact").alias("da_owner_contact"),
        text_at("doc", "maturity").alias("dp_maturity"),
    )


def project_contracts(docs: DataFrame, by: tuple[str, ...] = ("dir_name",)) -> DataFrame:
    """Contract documents to ``by``, id, name, version and the ports and checks as JSON text.

    ``inputs`` and ``quality``: one element per list item, a single mapping is one item, absent is
    ``[]`` and null is ``["null"]``. ``output.storage`` absent gives ``"{}"``.
    """
    v = as_variant("doc")
    return docs.where(F.col("kind") == CONTRACT).select(
        *by,
        "file_path",
        text_at("doc", "metadata.contractId").alias("dpc_id"),
        text_at("doc", "metadata.contractName").alias("dpc_name"),
        text_at("doc", "metadata.version").alias("dpc_version"),
        json_list_at(v, "inputs").alias("dpc_input_port"),
        json_at(v, "output.storage", default="{}").alias("dpc_output_port"),
        json_list_at(v, "quality").alias("dpc_quality"),
    )


def build_catalog(products: DataFrame, contracts: DataFrame, keep_file_path: bool = False,
                  by: tuple[str, ...] = ("dir_name",)) -> DataFrame:
    """Each contract with its directory's product columns (contracts attach by directory). Further
    columns of ``by``, such as the run, are kept."""
    extra = [*by[1:], *(["file_path"] if keep_file_path else [])]
    return contracts.join(products, list(by), "inner").select(*SNAPSHOT_COLUMNS, *extra)


def stamp(catalog: DataFrame, run_ts: dt.datetime | str, ts_column: str = "last_updated") -> DataFrame:
    """Add the run stamp and its UTC day (``date``); one stamp for the whole run."""
    return catalog.withColumns(
        {ts_column: utc_timestamp(run_ts), "date": F.lit(run_day(run_ts))}
    )


def catalog_snapshot(
    files: DataFrame,
    run_ts: dt.datetime | str,
    root: str = DEFAULT_ROOT,
    quarantine: bool = True,
    keep_file_path: bool = False,
) -> DataFrame:
    """Snapshot rows of every eligible directory.

    With ``quarantine`` a directory whose product or any eligible contract fails validation is left
    out; without it every eligible directory is kept (the strict load checks failures first).
    """
    docs = decoded_catalog(files, root)
    if quarantine:
        docs = docs.where(~F.col("dir_failed"))
    catalog = build_catalog(project_products(docs), project_contracts(docs), keep_file_path)
    return stamp(catalog, run_ts)


def quarantined_directories(files: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """Directories left out of the snapshot, each with its sorted failing files."""
    return (
        decoded_catalog(files, root)
        .where("failed")
        .groupBy("dir_name")
        .agg(F.array_sort(F.collect_list("file_path")).alias("failing_files"))
    )


def contract_documents(files: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """Parseable contract documents of eligible directories, validated or not:
    (file_path, dir_name, dpc_id, doc)."""
    return (
        decoded_catalog(files, root)
        .where((F.col("kind") == CONTRACT) & ~F.col("parse_error"))
        .select("file_path", "dir_name", text_at("doc", "metadata.contractId").alias("dpc_id"), "doc")
    )


def duplicate_contract_ids(files: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """Contract ids declared by two or more contract files, with the files sorted."""
    return (
        contract_documents(files, root)
        .where(F.col("dpc_id").isNotNull())
        .groupBy("dpc_id")
        .agg(F.count("*").alias("n_files"), F.array_sort(F.collect_list("file_path")).alias("files"))
        .where(F.col("n_files") >= 2)
    )


def maturity_summary(snapshot: DataFrame) -> DataFrame:
    """Products (distinct ids) and contracts (rows) per owning domain and maturity."""
    return snapshot.groupBy("dp_owner_dataDomain", "dp_maturity").agg(
        F.count_distinct("dp_id").alias("products"), F.count("*").alias("contracts")
    )


def catalog_history(files: DataFrame, runs: list[dt.datetime], root: str = DEFAULT_ROOT) -> DataFrame:
    """The history rows of several loads, each over the files modified by its time.

    Every document is decoded once and then belongs to each run it was there for. Eligibility and
    failures are judged per directory and run.
    """
    of_run = ("dir_name", "ingested_timestamp")
    times = F.array(*[utc_timestamp(run) for run in runs])
    kinds = file_kinds(files.select("file_path", "dir_name", "body", "modified_at"), root)
    readable = kinds.where((F.col("kind") == PRODUCT) | ((F.col("kind") == CONTRACT) & F.col("is_yaml")))
    docs = validated(decode_documents(readable)).withColumn(
        "ingested_timestamp", F.explode(F.filter(times, lambda run: F.col("modified_at") <= run))
    )
    docs = with_eligibility(docs, of_run).where("eligible").withColumn(
        "dir_failed", F.max("failed").over(Window.partitionBy(*of_run))
    ).where("not dir_failed")
    return build_catalog(project_products(docs, of_run), project_contracts(docs, of_run), by=of_run).withColumn(
        "date", utc_day("ingested_timestamp")
    )


def history_changes(history: DataFrame) -> DataFrame:
    """Contracts added, removed or changed between consecutive runs of the history table.

    Runs are identified by ``ingested_timestamp``. A contract is identified by (dp_id, dpc_id); its
    content is every other catalog column. One row per contract and run where it was ``added`` (absent
    in the previous run), ``removed`` (present in the previous run only) or ``changed`` (content
    differs). The first run reports nothing.
    """
    key = ["dp_id", "dpc_id"]
    content = [c for c in SNAPSHOT_COLUMNS if c not in key]
    rows = history.select(
        *key,
        F.col("ingested_timestamp").alias("run"),
        F.sha2(F.to_json(F.struct(*[F.col(c) for c in content])), 256).alias("fingerprint"),
    )
    # One fingerprint set per contract and run; duplicate ids in one run compare as a sorted set.
    per_run = rows.groupBy(*key, "run").agg(F.array_sort(F.collect_list("fingerprint")).alias("fp"))
    # A struct equals another also where both hold a NULL, so contracts without an id are matched too.
    per_run = per_run.select(F.struct(*key).alias("contract"), "run", "fp")
    # Runs are few (one per load), so ordering them in one partition is cheap.
    ordered = rows.select("run").distinct().withColumn("prev_run", F.lag("run").over(Window.orderBy("run")))
    cur = per_run.join(ordered, "run")
    # The previous run's contracts, re-keyed to the run that followed it.
    shifted = per_run.withColumnRenamed("run", "prev_run").withColumnRenamed("fp", "prev_fp").join(
        ordered.where(F.col("prev_run").isNotNull()), "prev_run"
    ).drop("prev_run")
    paired = cur.join(shifted, ["contract", "run"], "full_outer")
    change = (
        F.when(F.col("fp").isNull(), F.lit("removed"))
        .when(F.col("prev_fp").isNull(), F.lit("added"))
        .when(F.col("fp") != F.col("prev_fp"), F.lit("changed"))
    )
    return paired.where(F.col("fp").isNull() | F.col("prev_run").isNotNull()).select(
        *[F.col(f"contract.{c}").alias(c) for c in key], "run", change.alias("change")
    ).where(F.col("change").isNotNull())
