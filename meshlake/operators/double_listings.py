"""Vehicles that two listings offered on the same days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meshlake.functions.time import as_date
from meshlake.operators.adlog import days_in_state, deleted_ids, union_ad_logs

# Listings of one vehicle and month that a single task compares with all others of it.
BLOCK = 500


def double_listed_vehicles(business: DataFrame, deleted: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Pairs of listings with one VIN that were both ACTIVE on some day from ``start`` to ``end``.

    One row per pair: id_a (the lesser), id_b, vin, first_day, last_day and common_days. Deleted listings have no
    VIN. Stretches of active days are cut at month ends and meet within a vehicle's month, so each common day is
    counted in one place. A VIN on very many listings is dealt to many tasks and gives all its pairs.
    """
    start, end = as_date(start), as_date(end)
    vins = business.where("vin is not null").select("id", "vin").distinct().join(deleted_ids(deleted), "id", "left_anti")
    # A VIN on a single listing has no pair.
    shared = vins.join(vins.groupBy("vin").agg(F.count("*").alias("listings")).where("listings > 1"), "vin").select("id", "vin")
    active = days_in_state(union_ad_logs(business, deleted), "ACTIVE", start, end)
    months = F.explode(F.sequence(F.trunc("lo", "month"), F.trunc("hi", "month"), F.expr("interval 1 month")))
    cut = active.withColumn("month", months).select(
        "id", "month", F.greatest("lo", "month").alias("lo"), F.least("hi", F.last_day("month")).alias("hi")
    )
    rows = shared.join(cut, "id")
    group = ["vin", "month"]
    blocks = rows.groupBy(*group).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).where("blocks > 0")
    dealt = rows.join(blocks, group)
    a = dealt.select(*group, F.pmod(F.xxhash64("id", "lo"), "blocks").cast("int").alias("block"), *[F.col(c).alias(f"{c}_a") for c in ("id", "lo", "hi")])
    b = dealt.select(*group, F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), *[F.col(c).alias(f"{c}_b") for c in ("id", "lo", "hi")])
    pairs = a.join(b, [*group, "block"]).where("id_a < id_b and lo_a <= hi_b and lo_b <= hi_a")
    first, last = F.greatest("lo_a", "lo_b"), F.least("hi_a", "hi_b")
    return pairs.groupBy("id_a", "id_b", "vin").agg(
        F.min(first).alias("first_day"), F.max(last).alias("last_day"), F.sum(F.datediff(last, first) + 1).cast("int").alias("common_days")
    )
