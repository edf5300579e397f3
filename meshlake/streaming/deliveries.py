"""Which delivery of an event was its first, known from a state that keeps a few bytes for each event id.

The state lives in Spark's RocksDB store, on the executors' disks and in the query's checkpoint. It holds no
payload, so its size follows from the number of events alone. What a micro-batch brings travels beside the
state and meets it again inside the batch (``first_deliveries``, ``count_redeliveries``).
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meshlake.functions.time import utc_day

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB; the session's own setting comes back afterwards."""
    before = spark.conf.get(PROVIDER, None)
    spark.conf.set(PROVIDER, ROCKSDB)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(PROVIDER)
        else:
            spark.conf.set(PROVIDER, before)


def with_new_ids(events: DataFrame) -> DataFrame:
    """The deliveries of a stream and, marked ``is_new``, a row with nothing but the id for each event that has not come
    in an earlier micro-batch. For output mode ``append``; the state holds the ids alone."""
    new = events.select("event_id").dropDuplicates(["event_id"]).withColumn("is_new", F.lit(True))
    # Dealt by id as the state is, both meet in a micro-batch without another shuffle.
    return events.repartition("event_id").withColumn("is_new", F.lit(False)).unionByName(new, allowMissingColumns=True)


def first_deliveries(batch: DataFrame) -> DataFrame:
    """The new events of a micro-batch of ``with_new_ids``, each whole as it was received first."""
    # The mark of a new event sorts before its deliveries, so the earliest of them is the row that follows it.
    in_order = Window.partitionBy("event_id").orderBy(F.col("is_new").desc(), F.col("received_at").asc_nulls_last())
    marked = batch.withColumn("_after_mark", F.lag("is_new").over(in_order))
    return marked.where("_after_mark and not is_new").drop("_after_mark", "is_new")


def with_first_arrivals(events: DataFrame) -> DataFrame:
    """The deliveries of a stream and, for each event among them, a row with the number of its deliveries so far
    (``so_far``) and the time of the first (``first_at``). For output mode ``update``."""
    rows = events.select("event_id", "topic", "received_at")
    known = rows.groupBy("event_id").agg(F.count("*").alias("so_far"), F.min("received_at").alias("first_at"))
    return rows.unionByName(known, allowMissingColumns=True)


def count_redeliveries(batch: DataFrame) -> DataFrame:
    """Per topic and day of arrival in a micro-batch of ``with_first_arrivals``: deliveries, repeats and the longest time
    since a first delivery in seconds."""
    # Copies are added up before an event's rows come together, so that one delivered very often stays small.
    groups = batch.groupBy("event_id", "topic", utc_day("received_at").alias("date")).agg(
        F.count_if(F.col("so_far").isNull()).alias("n"), F.min("received_at").alias("earliest"),
        F.max("received_at").alias("latest"), F.max("so_far").alias("so_far"), F.max("first_at").alias("first_at"),
    )
    in_order = Window.partitionBy("event_id").orderBy(F.col("n") == 0, F.col("earliest").asc_nulls_last(), "topic")
    event = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # An event is new if all its deliveries so far are in this batch; the earliest of them is no repeat.
    is_new = F.sum("n").over(event) == F.max("so_far").over(event)
    repeats = F.col("n") - F.when(is_new & (F.row_number().over(in_order) == 1), 1).otherwise(0)
    gap = F.floor((F.unix_micros("latest") - F.unix_micros(F.max("first_at").over(event))) / F.lit(1_000_000)).cast("long")
    counted = groups.select("topic", "date", "n", repeats.alias("repeats"), gap.alias("gap")).where("n > 0")
    return counted.groupBy("topic", "date").agg(
        F.sum("n").alias("deliveries"), F.sum("repeats").alias("repeats"),
        F.max(F.when(F.col("repeats") > 0, F.col("gap"))).alias("max_gap_s"),
    )


def add_up_batches(counts: DataFrame) -> DataFrame:
    """The counts of all micro-batches as one row per topic and day."""
    return counts.groupBy("topic", "date").agg(
        F.sum("deliveries").alias("deliveries"), F.sum("repeats").alias("repeats"), F.max("max_gap_s").alias("max_gap_s")
    )
