"""Contract sections as tables: output ports, model fields, SLAs, quality checks and lineage.

The catalog snapshot keeps ports and checks as JSON text; the model and SLAs are only in the
documents, so field and SLA tables read the decoded contract documents
(``operators.catalog.contract_documents``). Lineage edges resolve contract inputs to the files that
declare the named contract id; the transitive closure is a semi-naive breadth-first walk whose
frontier shrinks every round, with lineage cut by reliable checkpoints.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meshlake.functions.cron import last_cron_second
from meshlake.functions.documents import decode_documents, json_items_at, text_at
from meshlake.functions.time import utc_day, utc_timestamp
from meshlake.plans.storage import cut_lineage

PORT_SCHEMA = "system string, projectId string, dataset string, table string, view string, topic string"
# A warehouse table's address, as the read log and the warehouse's own listings name it.
ADDRESS = ("table_catalog", "table_schema", "table_name")
# Warehouse column types of the model's types, and of its logical types.
WAREHOUSE_TYPES = {"string": "STRING", "int": "INT64", "long": "INT64", "boolean": "BOOL"}
LOGICAL_TYPES = {"date": "DATE", "timestamp-column": "TIMESTAMP"}


def contract_ports(snapshot: DataFrame) -> DataFrame:
    """Each catalog row's output port resolved into system and table address (text as written)."""
    port = F.from_json(F.col("dpc_output_port"), PORT_SCHEMA)
    return snapshot.select(
        "dp_id",
        "dpc_id",
        port["system"].alias("system"),
        port["projectId"].alias("project_id"),
        port["dataset"].alias("dataset"),
        port["table"].alias("table_name"),
        port["view"].alias("view_name"),
        port["topic"].alias("topic"),
    )


def shared_output_tables(ports: DataFrame, system: str = "bigquery") -> DataFrame:
    """Warehouse tables claimed as output by two or more distinct (dp_id, dpc_id) pairs."""
    address = ["project_id", "dataset", "table_name"]
    return (
        ports.where((F.col("system") == system) & F.col("project_id").isNotNull()
                    & F.col("dataset").isNotNull() & F.col("table_name").isNotNull())
        .groupBy(*address)
        .agg(
            F.count_distinct(F.struct("dp_id", "dpc_id")).alias("n_contracts"),
            F.array_sort(F.collect_set("dpc_id")).alias("contracts"),
        )
        .where(F.col("n_contracts") >= 2)
    )


def _scalar_text(elem: str, key: str):
    return F.get_json_object(F.col(elem), "$." + key)


def _inline_fields(doc: str) -> Column:
    """The fields of a document's inline Avro record schema; NULL when there is no readable one."""
    return F.try_variant_get(F.try_parse_json(text_at(doc, "model.schema")), "$.fields", "array<variant>")


def _field(f: Column) -> Column:
    """One schema field as (field_name, field_type, nullable, is_pii, logical_type)."""
    members = F.try_variant_get(f, "$.type", "array<variant>")

    def is_null_member(m):
        return F.coalesce(F.try_variant_get(m, "$", "string") == F.lit("null"), F.lit(False))

    member = F.when(members.isNotNull(), F.filter(members, lambda m: ~is_null_member(m))[0]).otherwise(
        F.variant_get(f, "$.type", "variant")
    )
    return F.struct(
        F.try_variant_get(f, "$.name", "string").alias("field_name"),
        F.coalesce(F.try_variant_get(member, "$.type", "string"), F.try_variant_get(member, "$", "string")).alias("field_type"),
        F.when(members.isNotNull(), F.exists(members, is_null_member)).otherwise(F.lit(False)).alias("nullable"),
        F.try_variant_get(f, "$.isPII", "boolean").alias("is_pii"),
        F.coalesce(F.try_variant_get(member, "$.logicalType", "string"), F.try_variant_get(f, "$.logicalType", "string")).alias("logical_type"),
    )


def _model_fields(contracts: DataFrame) -> DataFrame:
    fields = F.coalesce(_inline_fields("doc"), F.array().cast("array<variant>"))
    return contracts.select(
        "file_path",
        "dpc_id",
        F.try_variant_get(F.try_parse_json("doc"), "$.model.containsPII", "boolean").alias("contains_pii"),
        F.posexplode(fields).alias("field_pos", "f"),
    ).withColumn("f", _field(F.col("f"))).select("file_path", "dpc_id", F.col("field_pos").cast("int").alias("field_pos"), "f.*", "contains_pii")


def contract_fields(contracts: DataFrame) -> DataFrame:
    """One row per field of an inline Avro record schema in ``model.schema``.

    ``field_type`` is the non-null member of a ``["null", T]`` union (T when not a union; for a named
    type its ``type``); ``nullable`` tells whether the union holds ``"null"``. A ``local://`` path, an
    absent schema or unparseable JSON gives no rows.
    """
    return _model_fields(contracts).drop("logical_type")


def pii_flag_mismatch(fields: DataFrame) -> DataFrame:
    """Contract files whose ``containsPII`` differs from "some field is PII" (NULL counts as false)."""
    return (
        fields.groupBy("file_path")
        .agg(
            F.first("dpc_id").alias("dpc_id"),
            F.first("contains_pii").alias("contains_pii"),
            F.max(F.coalesce("is_pii", F.lit(False))).alias("any_field_pii"),
        )
        .where(~F.col("contains_pii").eqNullSafe(F.col("any_field_pii")))
    )


def contract_slas(contracts: DataFrame) -> DataFrame:
    """One row per SLA entry: property, value and unit as text."""
    return contracts.select(
        "file_path", "dpc_id", F.posexplode(json_items_at("doc", "slas")).alias("sla_pos", "e")
    ).select(
        "file_path",
        "dpc_id",
        F.col("sla_pos").cast("int").alias("sla_pos"),
        _scalar_text("e", "property").alias("property"),
        _scalar_text("e", "value").alias("value"),
        _scalar_text("e", "unit").alias("unit"),
    )


def contract_checks(contracts: DataFrame) -> DataFrame:
    """One row per declared quality check: name, tool, dimension, checkpoint and suite."""
    return contracts.select(
        "file_path", "dpc_id", F.posexplode(json_items_at("doc", "quality")).alias("check_pos", "e")
    ).select(
        "file_path",
        "dpc_id",
        F.col("check_pos").cast("int").alias("check_pos"),
        _scalar_text("e", "name").alias("name"),
        _scalar_text("e", "toolName").alias("tool_name"),
        _scalar_text("e", "dimension.name").alias("dimension"),
        _scalar_text("e", "toolSpecification.checkpointName").alias("checkpoint"),
        _scalar_text("e", "toolSpecification.expectationSuiteName").alias("suite"),
    )


def contract_lineage(contracts: DataFrame) -> DataFrame:
    """One edge per input: ``topic`` for a storage input, ``contract`` for an upstream contract,
    resolved to every file declaring that id (NULL ``upstream_file`` when none does)."""
    inputs = contracts.select(
        "file_path", "dpc_id", F.posexplode(json_items_at("doc", "inputs")).alias("input_pos", "e")
    )
    keys = F.coalesce(F.json_object_keys("e"), F.array().cast("array<string>"))
    is_contract, is_storage = F.array_contains(keys, "contract"), F.array_contains(keys, "storage")
    upstream = _scalar_text("e", "contract")
    edges = inputs.select(
        "file_path",
        "dpc_id",
        F.col("input_pos").cast("int").alias("input_pos"),
        F.when(is_contract, F.lit("contract")).when(is_storage, F.lit("topic")).alias("kind"),
        F.when(~is_contract, _scalar_text("e", "storage.topic")).alias("topic"),
        F.when(is_contract, upstream).alias("upstream_id"),
    )
    declared = contracts.where(F.col("dpc_id").isNotNull()).select(
        F.col("dpc_id").alias("_up_id"), F.col("file_path").alias("upstream_file")
    )
    return edges.join(declared, edges.upstream_id == declared._up_id, "left").select(
        "file_path", "dpc_id", "input_pos", "kind", "topic", "upstream_id", "upstream_file"
    )


def lineage_closure(lineage: DataFrame, checkpoint_every: int = 4) -> DataFrame:
    """All (file_path, ancestor_file) pairs reachable by one or more contract edges, with the least
    number of edges. Cycles end the walk: a file on a cycle is its own ancestor at the cycle length.

    Semi-naive evaluation: each round extends only the pairs found in the previous round, and keeps
    the ones not seen before, so the number of rounds is the longest shortest path. The walk ends by
    itself, since the set of pairs only grows and is finite.
    """
    # The edge list is read by every round, so it is materialised once.
    edges = cut_lineage(
        lineage.where((F.col("kind") == "contract") & F.col("upstream_file").isNotNull())
        .select(F.col("file_path").alias("src"), F.col("upstream_file").alias("dst"))
        .distinct()
    )
    known = edges.withColumn("depth", F.lit(1))
    frontier = known
    depth = 1
    while True:
        depth += 1
        step = (
            frontier.select(F.col("src"), F.col("dst").alias("mid"))
            .join(edges.withColumnRenamed("src", "mid"), "mid")
            .select("src", "dst")
            .distinct()
        )
        new = step.join(known.select("src", "dst"), ["src", "dst"], "left_anti").withColumn(
            "depth", F.lit(depth)
        )
        # Each round is materialised as a reliable checkpoint: the plan stays short, and a lost
        # executor never forces earlier rounds to be recomputed.
        new = cut_lineage(new)
        if new.isEmpty():
            break
        known = known.unionByName(new)
        if depth % checkpoint_every == 0:
            known = cut_lineage(known)
        frontier = new
    return known.select(
        F.col("src").alias("file_path"), F.col("dst").alias("ancestor_file"),
        F.col("depth").cast("int").alias("depth"),
    )


def topic_consumers(lineage: DataFrame) -> DataFrame:
    """Per input topic: number of distinct reading files and their sorted contract ids."""
    return (
        lineage.where((F.col("kind") == "topic") & F.col("topic").isNotNull())
        .groupBy("topic")
        .agg(
            F.count_distinct("file_path").alias("n_files"),
            F.array_sort(F.collect_set("dpc_id")).alias("contracts"),
        )
    )


def warehouse_tables(contracts: DataFrame) -> DataFrame:
    """The full address of the warehouse table each contract file publishes; other contracts are left out."""
    port = {c: text_at("doc", f"output.storage.{k}") for c, k in zip(ADDRESS, ("projectId", "dataset", "table"))}
    return (
        contracts.where(text_at("doc", "output.storage.system") == "bigquery")
        .select("file_path", "dpc_id", *[v.alias(c) for c, v in port.items()])
        .dropna(subset=list(ADDRESS))
    )


def orphan_inputs(contracts: DataFrame, source_topics: DataFrame) -> DataFrame:
    """Contract inputs naming a topic that neither a contract publishes nor a source declares."""
    published = contracts.where(text_at("doc", "output.storage.system") == "kafka").select(
        text_at("doc", "output.storage.topic").alias("topic")
    )
    declared = published.union(source_topics.select("topic")).distinct()
    inputs = contract_lineage(contracts).where("kind = 'topic' and topic is not null")
    return inputs.join(declared, "topic", "left_anti").select("file_path", "dpc_id", "input_pos", "topic")


def model_drift(contracts: DataFrame, columns: DataFrame) -> DataFrame:
    """Differences between the warehouse tables and the models that contracts declare for them.

    ``columns`` lists the real columns of each table. Findings: ``no_table``, ``missing`` (declared
    only), ``extra`` (listed only), ``type`` and ``nullability`` (never listed as declared). A name
    that a model declares twice counts as it is declared first.
    """
    fields = _model_fields(contracts).where("field_name is not null").groupBy("file_path", F.col("field_name").alias("column_name")).agg(
        F.min_by(F.struct("field_type", "nullable", "logical_type"), "field_pos").alias("declared")
    )
    modelled = warehouse_tables(contracts).join(_model_fields(contracts).select("file_path").distinct(), "file_path", "left_semi")
    listed = columns.groupBy(*ADDRESS, "column_name").agg(
        F.array_sort(F.collect_set("data_type")).alias("found_types"), F.collect_set("is_nullable").alias("found_nullable")
    )
    tables = columns.select(*ADDRESS).distinct()
    absent = modelled.join(tables, list(ADDRESS), "left_anti").select(
        "file_path", "dpc_id", F.lit(None).cast("string").alias("column_name"), F.lit("no_table").alias("finding"),
        F.lit(None).cast("string").alias("declared_type"), F.array().cast("array<string>").alias("found_types"),
    )
    present = modelled.join(tables, list(ADDRESS), "left_semi")
    real = present.join(listed, list(ADDRESS)).select("file_path", "column_name", "found_types", "found_nullable")
    wanted = F.when(F.col("declared.logical_type").isNotNull(), _lookup(LOGICAL_TYPES, F.col("declared.logical_type"))).otherwise(
        _lookup(WAREHOUSE_TYPES, F.col("declared.field_type"))
    )
    both = F.col("declared").isNotNull() & F.col("found_types").isNotNull()
    findings = F.array_compact(F.array(
        F.when(F.col("found_types").isNull(), F.lit("missing")),
        F.when(F.col("declared").isNull(), F.lit("extra")),
        F.when(both & ~F.array_contains("found_types", wanted), F.lit("type")),
        F.when(both & ~F.array_contains("found_nullable", F.col("declared.nullable")), F.lit("nullability")),
    ))
    compared = fields.join(present.select("file_path"), "file_path", "left_semi").join(real, ["file_path", "column_name"], "full")
    return compared.join(present.select("file_path", "dpc_id"), "file_path").select(
        "file_path", "dpc_id", "column_name", F.explode(findings).alias("finding"), F.col("declared.field_type").alias("declared_type"),
        F.coalesce("found_types", F.array().cast("array<string>")).alias("found_types"),
    ).unionByName(absent)


def _lookup(names: dict[str, str], key: Column) -> Column:
    return F.create_map(*[F.lit(x) for pair in names.items() for x in pair])[key]


def compared_revisions(revisions: DataFrame) -> DataFrame:
    """Each revision of a contract beside the one before it, both with their model's fields.

    Revisions that do not parse or have no readable inline schema are passed over; a NULL body is a
    deleted file, which has no fields. The earlier revision's columns start with ``old_``.
    """
    files = revisions.where(F.col("file_path").rlike(r"^products/[^/]+/contracts/[^/]+\.yaml$"))
    docs = decode_documents(files.select("revision_id", "file_path", "modified_at", F.col("body").isNull().alias("deleted"), "body"))
    fields = F.transform(_inline_fields("doc"), _field)
    nothing = F.filter(F.from_json(F.lit("[]"), "array<struct<field_name:string,field_type:string,nullable:boolean,is_pii:boolean,logical_type:string>>"), lambda f: F.lit(True))
    state = docs.select(
        "revision_id", "file_path", "modified_at", F.when(F.col("deleted"), nothing).otherwise(fields).alias("fields"),
        text_at("doc", "metadata.contractId").alias("dpc_id"), text_at("doc", "metadata.version").alias("version"),
        F.when(text_at("doc", "output.storage.system") == "bigquery", F.struct(*[
            text_at("doc", f"output.storage.{k}").alias(c) for c, k in zip(ADDRESS, ("projectId", "dataset", "table"))
        ])).alias("port"),
    ).where("fields is not null")
    order = Window.partitionBy("file_path").orderBy("modified_at", "revision_id")
    return state.select("*", *[F.lag(c).over(order).alias(f"old_{c}") for c in ("fields", "dpc_id", "version", "port")])


def breaking_changes(compared: DataFrame) -> DataFrame:
    """Fields that a revision removed, retyped or made nullable (``compared_revisions``)."""
    old = compared.withColumn("old", F.explode("old_fields")).where("old.field_name is not null")
    now = F.get(F.filter("fields", lambda f: f["field_name"] == F.col("old.field_name")), F.lit(0))
    changes = F.array_compact(F.array(
        F.when(F.col("now").isNull(), F.lit("removed")),
        F.when(F.col("now").isNotNull() & ~F.col("now.field_type").eqNullSafe(F.col("old.field_type")), F.lit("type")),
        F.when(~F.col("old.nullable") & F.col("now.nullable"), F.lit("nullable")),
    ))
    return old.withColumn("now", now).select(
        "revision_id", "file_path", F.col("old_dpc_id").alias("dpc_id"), "modified_at", F.col("old.field_name").alias("field_name"),
        F.explode(changes).alias("change"), "old_version", F.col("version").alias("new_version"),
    ).distinct()


def change_notice(compared: DataFrame, reads: DataFrame, hours: int = 720) -> DataFrame:
    """Who read a table in the ``hours`` before each breaking change of its contract."""
    broken = breaking_changes(compared).select("revision_id").distinct()
    changed = compared.join(broken, "revision_id", "left_semi").select("revision_id", "file_path", "modified_at", "old_port.*")
    kept = reads.where("not is_sa_self_ref_flag and principalEmail is not null").select(*ADDRESS, "principalEmail", "query_time")
    before = (F.col("query_time") < F.col("modified_at")) & (F.col("query_time") >= F.col("modified_at") - F.expr(f"interval {hours} hours"))
    # One row per reader and day leaves the map side, however often a table is read.
    daily = kept.join(changed, list(ADDRESS)).where(before).groupBy(
        "revision_id", "principalEmail", "file_path", "modified_at", utc_day("query_time").alias("day")
    ).agg(F.max("query_time").alias("last_read"))
    return daily.groupBy("revision_id", "principalEmail", "file_path", "modified_at").agg(
        F.count("*").alias("read_days"), F.max("last_read").alias("last_read")
    )


def refresh_check(contracts: DataFrame, partitions: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Whether each published table was written as often as its contract's ``frequency`` entries
    promise: every so many minutes, or at the times of a cron expression (UTC)."""
    now = utc_timestamp(as_of)
    promised = contract_slas(contracts).where("property = 'frequency'").drop("dpc_id").join(warehouse_tables(contracts), "file_path")
    written = partitions.where(F.col("last_modified") <= now).groupBy(*ADDRESS).agg(F.max("last_modified").alias("last_write"))
    minutes = F.when(F.col("value").rlike("^[0-9]{1,9}$"), F.col("value").cast("long"))
    due = F.when(F.col("unit") == "minute", F.timestamp_micros(F.unix_micros(now) - minutes * 60_000_000)).when(
        F.col("unit") == "cron", F.timestamp_seconds(last_cron_second(F.col("value"), as_of))
    )
    return promised.join(written, list(ADDRESS), "left").withColumn("due", due).select(
        "file_path", "dpc_id", "sla_pos", "value", "unit", "last_write", "due",
        F.when(F.col("due").isNotNull(), F.coalesce(F.col("last_write") >= F.col("due"), F.lit(False))).alias("refreshed"),
    )


def _retention(contracts: DataFrame) -> DataFrame:
    """Retention entries of published tables; ``years`` is NULL where value or unit can't be applied."""
    years = F.when((F.col("unit") == "year") & F.col("value").rlike("^[0-9]{1,4}$"), F.col("value").cast("int"))
    return contract_slas(contracts).where("property = 'retention'").drop("dpc_id").join(
        warehouse_tables(contracts), "file_path").withColumn("years", years)


def unusable_retention(contracts: DataFrame) -> DataFrame:
    """Retention entries that no partition can be judged by."""
    return _retention(contracts).where("years is null").select("file_path", "dpc_id", "sla_pos", "value", "unit")


def expired_partitions(contracts: DataFrame, partitions: DataFrame, as_of: dt.date) -> DataFrame:
    """Day partitions older than the retention that contracts declare for their table; where several
    contracts share a table, the shortest one holds."""
    kept = _retention(contracts).where("years is not null").groupBy(*ADDRESS).agg(F.min("years").alias("retention_years"))
    oldest = F.add_months(F.lit(as_of), -12 * F.col("retention_years"))
    return partitions.join(kept, list(ADDRESS)).where(F.col("partition_date") < oldest).groupBy(
        *ADDRESS, "partition_date", "retention_years").agg(F.max("total_rows").alias("total_rows"))
