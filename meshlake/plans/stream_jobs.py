"""Streaming jobs over the demand topics, run to the end of the available input.

In deployment the same starters run with a 15-minute processing-time trigger against the topics;
here the event table's files are the stream and the jobs stop once everything is processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from meshlake.operators import demand as dm
from meshlake.plans.demand_jobs import RUN_TS
from meshlake.plans.storage import scratch_path
from meshlake.plans.tables import read_back
from meshlake.sources.tables import DEMAND_EVENTS, LANDED_EVENTS, read_table, table_path
from meshlake.streaming import demand_stream as ds
from meshlake.streaming.deliveries import add_up_batches

REDELIVERIES = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("date", T.DateType()), T.StructField("deliveries", T.LongType()),
    T.StructField("repeats", T.LongType()), T.StructField("max_gap_s", T.LongType()), T.StructField("batch", T.IntegerType()),
])

# What landing itself needs of an event, and what the lag and the dealer visits are made of.
LAG_COLUMNS = ("event_id", "topic", "namespace", "event_ts", "received_at")
DEALER_COLUMNS = ("event_id", "namespace", "event_ts", "received_at", "sellerid", "ci_name", "publisher")


def _stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return ds.read_event_stream(spark, ds.file_pattern(table_path(base_dir, "demand_events")))


def _land(spark: SparkSession, base_dir: str, columns: tuple[str, ...] = DEMAND_EVENTS.names) -> str:
    """Land these columns of the event stream; returns the folder of the landed table."""
    out = scratch_path(spark, "demand_events")
    ds.run_to_end(lambda: ds.start_event_landing(
        _stream(spark, base_dir).select(*columns), read_table(spark, base_dir, "demand_types"), out, scratch_path(spark, "demand_quarantine"),
        scratch_path(spark, "demand_events_checkpoint"), available_now=True,
    ))
    return out


def demand_events_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_back(spark, _land(spark, base_dir), LANDED_EVENTS).select(*dm.EVENT_COLUMNS)


def stream_landing_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far landed events trail their arrival, per topic and 15-minute batch."""
    return dm.landing_lag(read_back(spark, _land(spark, base_dir, LAG_COLUMNS), LANDED_EVENTS))


def redelivery_watch(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is delivered again, per topic and day of arrival, counted as the events arrive."""
    out = scratch_path(spark, "redeliveries")
    ds.run_to_end(lambda: ds.start_redelivery_watch(_stream(spark, base_dir), out, scratch_path(spark, "redeliveries_checkpoint"), available_now=True))
    return add_up_batches(read_back(spark, out, REDELIVERIES))


def _counts(spark: SparkSession, base_dir: str, dealer: bool) -> DataFrame:
    """Counts kept from the stream of landed events, so that each event counts by its first delivery."""
    landed = _land(spark, base_dir, DEALER_COLUMNS if dealer else DEMAND_EVENTS.names)
    out = scratch_path(spark, "dealer_visits_stream" if dealer else "ad_counts_stream")
    stored = read_back(spark, landed, LANDED_EVENTS)
    if not stored.isEmpty():
        ds.run_to_end(lambda: ds.start_daily_counts(
            ds.read_event_stream(spark, landed, LANDED_EVENTS), None, out, scratch_path(spark, "counts_checkpoint"),
            dealer=dealer, available_now=True,
        ))
    keys, daily = (dm.DEALER_KEYS, dm.dealer_visits_per_day) if dealer else (dm.AD_KEYS, dm.ad_counts_per_day)
    return read_back(spark, out, daily(stored, RUN_TS).schema).select(*keys, "event_count", "last_updated")


def ad_counts_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return _counts(spark, base_dir, dealer=False)


def dealer_visits_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return _counts(spark, base_dir, dealer=True)
