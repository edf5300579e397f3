"""Demand topics as streams: landing de-duplicated events, and daily counts kept current.

Sources. In deployment each topic is a Kafka topic (``read_kafka_events``); any file directory that
receives Parquet files in arrival order works the same way (``read_event_stream``). Both give a
stream with the declared event schema.

Landing (``start_event_landing``): the stream's state knows every ``event_id`` that has come, so a
redelivery is dropped however late it comes, and a micro-batch costs what it brings, not what has
landed before. Each micro-batch writes its own partitions, (event day, batch), and replaces them when it
is replayed after a failure.

Counts (``start_daily_counts``): a two-day event-time watermark bounds the state. Events repeating
an ``event_id`` within the watermark count once (``dropDuplicatesWithinWatermark``); counts are
grouped by one-day windows plus the table's dimensions and emitted in update mode. Each emitted
count replaces the stored one: ``foreachBatch`` rewrites only the touched date partitions, matching
keys null-safely. Replaying a batch rewrites the same values, so restarts never add twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from meshlake.functions.time import utc_day
from meshlake.operators import demand as dm
from meshlake.plans.joins import small_side
from meshlake.plans.tables import replace_partitions
from meshlake.sources.tables import DEMAND_EVENTS
from meshlake.streaming.deliveries import (
    count_redeliveries, first_deliveries, state_on_disk, with_first_arrivals, with_new_ids,
)

REFRESH = "15 minutes"
WATERMARK = "2 days"


def file_pattern(path: str) -> str:
    """A glob matching exactly ``path``. The file stream source lists a folder or a glob, so a single
    landed file is watched through a pattern that matches only its own name."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_event_stream(
    spark: SparkSession, path: str, schema: T.StructType = DEMAND_EVENTS, fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Files landing under ``path`` as a stream with the declared event schema."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def read_kafka_events(
    spark: SparkSession, bootstrap_servers: str, topics: list[str], schema: T.StructType = DEMAND_EVENTS,
) -> DataFrame:
    """Kafka topics whose values are JSON events, as a stream with the declared schema.

    Needs the Spark Kafka connector on the classpath; the topic name fills ``topic`` when the
    payload lacks it.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", "earliest")
        .load()
    )
    parsed = raw.select(F.col("topic").alias("_topic"), F.from_json(F.col("value").cast("string"), schema).alias("e"))
    return parsed.select(
        *[F.coalesce(F.col("e.topic"), F.col("_topic")).alias("topic") if f.name == "topic" else F.col(f"e.{f.name}")
          for f in schema.fields]
    )


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hpath)


def _trigger(writer, trigger: str | None, available_now: bool):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger or REFRESH)


def land_batch(batch: DataFrame, batch_id: int, types: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Write one micro-batch of first deliveries: mapped rows to ``table_path``, unmapped ones to
    ``quarantine_path``, both partitioned by event day and batch. Writing it again changes nothing."""
    # Kept, so that both writes take the same rows from the stream's state.
    batch = batch.persist()
    try:
        mapped, quarantined = dm.classify_demand(batch, types)
        for rows, path in ((mapped, table_path), (quarantined.withColumn("date", utc_day("event_ts")), quarantine_path)):
            (
                rows.withColumn("batch", F.lit(batch_id))
                .repartitionByRange("date", "event_ts")
                .write.partitionBy("date", "batch")
                .mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .parquet(path)
            )
    finally:
        batch.unpersist()


def start_event_landing(
    events: DataFrame, types: DataFrame, table_path: str, quarantine_path: str, checkpoint: str,
    trigger: str | None = None, available_now: bool = False,
) -> StreamingQuery:
    """Start landing the event stream; resumes from ``checkpoint`` after a stop.

    The checkpoint knows what has landed, so a table that exists already needs the one it was landed with.
    """
    spark = events.sparkSession
    if _path_exists(spark, table_path) and not _path_exists(spark, checkpoint):
        raise ValueError(f"{table_path} has landed events, but {checkpoint} does not exist")
    types = types.select("namespace", "demand_type").persist()

    def process(batch: DataFrame, batch_id: int) -> None:
        land_batch(first_deliveries(batch), batch_id, types, table_path, quarantine_path)

    writer = (
        with_new_ids(events)
        .writeStream.outputMode("append")
        .foreachBatch(process)
        .option("checkpointLocation", checkpoint)
    )
    with state_on_disk(spark):
        return _trigger(writer, trigger, available_now).start()


def start_redelivery_watch(
    events: DataFrame, table_path: str, checkpoint: str, trigger: str | None = None, available_now: bool = False,
) -> StreamingQuery:
    """Count at ``table_path`` what is delivered again (``deliveries.add_up_batches`` reads it); resumes from
    ``checkpoint`` after a stop. A micro-batch writes its own partition and replaces it when it is replayed."""

    def process(batch: DataFrame, batch_id: int) -> None:
        count_redeliveries(batch).write.mode("overwrite").parquet(f"{table_path}/batch={batch_id}")

    writer = (
        with_first_arrivals(events)
        .writeStream.outputMode("update")
        .foreachBatch(process)
        .option("checkpointLocation", checkpoint)
    )
    with state_on_disk(events.sparkSession):
        return _trigger(writer, trigger, available_now).start()


def _null_safe_anti(stored: DataFrame, emitted: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    e = emitted.select(*[F.col(k).alias(f"_k_{k}") for k in keys])
    cond = None
    for k in keys:
        c = stored[k].eqNullSafe(e[f"_k_{k}"])
        cond = c if cond is None else cond & c
    return stored.join(e, cond, "left_anti")


def upsert_counts(
    spark: SparkSession, emitted: DataFrame, table_path: str, keys: tuple[str, ...],
    cluster_by: tuple[str, ...],
) -> None:
    """Replace the stored counts of the emitted keys (null-safe), rewriting only touched days."""
    emitted = emitted.persist()
    try:
        days = sorted(r["date"] for r in emitted.select("date").distinct().collect())
        if not days:
            return
        cols = [*keys, "event_count", "last_updated"]
        merged = emitted.select(*cols)
        if _path_exists(spark, table_path):
            stored = spark.read.parquet(table_path).where(F.col("date").isin(days)).select(*cols)
            merged = _null_safe_anti(stored, emitted, keys).unionByName(merged)
        replace_partitions(merged, table_path, "date", cluster_by)
    finally:
        emitted.unpersist()


def daily_counts_stream(events: DataFrame, types: DataFrame | None, dealer: bool = False,
                        watermark: str = WATERMARK) -> DataFrame:
    """The streaming aggregation behind the ad-count (or dealer-visit) table, in update mode.

    Without ``types`` the events are landed ones: classified, and each there once.
    """
    mapped = events.withWatermark("event_ts", watermark)
    if types is not None:
        lookup, _ = small_side(types.select("namespace", "demand_type"))
        mapped = mapped.dropDuplicatesWithinWatermark(["event_id"]).join(lookup, "namespace", "inner")
    if dealer:
        mapped = mapped.where(F.col("demand_type").isin(*dm.DEALER_TYPES)).select(
            "event_ts", "sellerid", F.col("ci_name").alias("ci__name"), "publisher", "namespace", "demand_type"
        )
        dims = [k for k in dm.DEALER_KEYS if k != "date"]
    else:
        mapped = mapped.where(F.col("demand_type").isin(*dm.AD_TYPES)).select(
            "event_ts", F.col("sellerid").alias("ad__sellerid"), F.col("ad_id").alias("ad__id"),
            F.col("ci_name").alias("ci__name"), "publisher", "publisher_wm", "namespace", "demand_type",
            "is_akamaibot", "feature",
        )
        dims = [k for k in dm.AD_KEYS if k != "date"]
    counts = mapped.groupBy(F.window("event_ts", "1 day").alias("w"), *dims).agg(F.count("*").alias("event_count"))
    return counts.select(utc_day(F.col("w.start")).alias("date"), *dims, "event_count")


def start_daily_counts(
    events: DataFrame, types: DataFrame | None, table_path: str, checkpoint: str, dealer: bool = False,
    trigger: str | None = None, available_now: bool = False, watermark: str = WATERMARK,
) -> StreamingQuery:
    """Keep the daily ad counts (or dealer visits) at ``table_path`` current from the stream of raw
    events, or of landed ones when ``types`` is None. Landed events count by their first delivery."""
    spark = events.sparkSession
    keys = dm.DEALER_KEYS if dealer else dm.AD_KEYS
    cluster = ("sellerid",) if dealer else ("ad__sellerid", "ad__id")

    def process(batch: DataFrame, batch_id: int) -> None:
        upsert_counts(spark, batch.withColumn("last_updated", F.current_timestamp()), table_path, keys, cluster)

    writer = (
        daily_counts_stream(events, types, dealer, watermark)
        .writeStream.outputMode("update")
        .foreachBatch(process)
        .option("checkpointLocation", checkpoint)
    )
    with state_on_disk(spark):
        return _trigger(writer, trigger, available_now).start()


def run_to_end(start: Callable[[], StreamingQuery], timeout_s: float | None = None) -> None:
    """Start a stream with an available-now trigger and wait until it has processed its input."""
    query = start()
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()
