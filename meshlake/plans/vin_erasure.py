"""Vehicle ids erased from the stored listing log, opening only the days that hold one to erase.

Beside the day-partitioned log lies an index: for every day, bitmaps of the listings that have a VIN in that
day's partition (one bitmap for each range of 32,768 listing ids). A deleted listing is looked up there, so a
daily run reads and rewrites the few partitions that list it and leaves years of others alone. A run appends the
bitmaps of the days it changed; of a day indexed several times, the last index holds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meshlake.functions.time import utc_timestamp
from meshlake.plans.joins import small_side
from meshlake.plans.storage import cut_lineage
from meshlake.plans.tables import read_back, replace_partitions
from meshlake.sources.tables import AD_LOG

INDEX = T.StructType([
    T.StructField("date", T.DateType()), T.StructField("bucket", T.LongType()), T.StructField("listings", T.BinaryType()),
    T.StructField("written", T.TimestampType()),
])


def index_path(table_path: str) -> str:
    """The folder of a stored log's index."""
    return f"{table_path.rstrip('/')}-vins"


def erasure_days(deleted: DataFrame) -> DataFrame:
    """One row per deleted listing: id and erased_on, the day of its first deletion."""
    return deleted.groupBy("id").agg(F.min("date").alias("erased_on"))


def index_rows(rows: DataFrame, table_path: str) -> None:
    """Make the index of the log at ``table_path`` describe ``rows``, which are all rows of their days."""
    # A day without any VIN has one row without a bucket.
    holds = F.when(F.col("vin").isNotNull(), F.bitmap_bucket_number("id")).alias("bucket")
    bitmap = F.bitmap_construct_agg(F.bitmap_bit_position("id")).alias("listings")
    found = rows.groupBy("date", holds).agg(bitmap)
    found.select("date", "bucket", "listings", utc_timestamp(dt.datetime.now(dt.timezone.utc)).alias("written")).write.mode("append").parquet(index_path(table_path))


def listed_days(spark: SparkSession, table_path: str, gone: DataFrame) -> list[dt.date]:
    """The days before ``erased_on`` whose partition holds a VIN of a listing of ``gone`` (id, erased_on)."""
    asked = gone.select(
        "erased_on", F.bitmap_bucket_number("id").alias("bucket"), F.bitmap_bit_position("id").alias("at")
    )
    every = read_back(spark, index_path(table_path), INDEX)
    index = every.join(every.groupBy("date").agg(F.max("written").alias("written")), ["date", "written"])
    byte = F.conv(F.hex(F.substring("listings", F.expr("cast(at div 8 as int) + 1"), F.lit(1))), 16, 10).cast("long")
    found = index.join(asked, "bucket").where((F.col("date") < F.col("erased_on")) & (F.getbit(byte, F.col("at") % 8) == 1))
    return sorted(r["date"] for r in found.select("date").distinct().collect())  # no more rows than the log has days


def index_whole_log(spark: SparkSession, table_path: str) -> None:
    """Index a log that was stored before it had an index; one with an index stays as it is."""
    if read_back(spark, index_path(table_path), INDEX).isEmpty():
        index_rows(read_back(spark, table_path, AD_LOG), table_path)


def store_log(log: DataFrame, deleted: DataFrame, table_path: str) -> None:
    """Store a change log in day partitions with its index. Rows dated on or after their listing's first deletion
    are stored without a VIN."""
    gone, _ = small_side(erasure_days(deleted))
    known = F.col("erased_on").isNull() | (F.col("date") < F.col("erased_on"))
    rows = cut_lineage(log.join(gone, "id", "left").withColumn("vin", F.when(known, F.col("vin"))).select(*AD_LOG.names))
    replace_partitions(rows, table_path, "date", ("id",))
    index_rows(rows, table_path)


def erase_vins(spark: SparkSession, table_path: str, gone: DataFrame) -> DataFrame:
    """Erase the VINs of the listings of ``gone`` (id, erased_on) from all partitions dated before ``erased_on``.

    One day's deletions are a daily run; several days' are caught up in one pass over their partitions. Returns
    one row per erased_on and partition that lost a VIN: erasure_date, partition_date, listings, rows_erased.
    Running it again changes and returns nothing. Repeated log rows all lose their VIN and are counted each.
    """
    days = listed_days(spark, table_path, gone)
    if not days:
        return spark.createDataFrame([], "erasure_date date, partition_date date, listings long, rows_erased long")
    stored = spark.read.option("basePath", table_path).parquet(*[f"{table_path}/date={day}" for day in days])
    ids, _ = small_side(gone.select("id", "erased_on"))
    erased = F.coalesce((F.col("date") < F.col("erased_on")) & F.col("vin").isNotNull(), F.lit(False))
    # Checkpointed first: the partitions read are also the ones written.
    opened = cut_lineage(stored.join(ids, "id", "left").withColumn("erased", erased))
    cleaned = opened.withColumn("vin", F.when(~F.col("erased"), F.col("vin"))).select(*stored.columns)
    replace_partitions(cleaned, table_path, "date", ("id",))
    index_rows(cleaned, table_path)
    return opened.where("erased").groupBy(F.col("erased_on").alias("erasure_date"), F.col("date").alias("partition_date")).agg(
        F.countDistinct("id").alias("listings"), F.count("*").alias("rows_erased")
    )
