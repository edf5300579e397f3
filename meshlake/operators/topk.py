"""Top-k per group in two phases, so no single task ranks a whole large group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(
    df: DataFrame, group_cols: list[str], order: list[Column], k: int, spread_cols: list[str],
    buckets: int = 64, rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered 1..k without gaps.

    Rows are first ranked inside (group, hash bucket of ``spread_cols``) and cut to ``k``; the global
    top ``k`` of a group is always among those local winners, so the final ranking sees at most
    ``k * buckets`` rows per group however large the group is. ``order`` must be a total order.
    """
    bucket = F.pmod(F.hash(*[F.col(c) for c in spread_cols]), F.lit(buckets))
    local = (
        df.withColumn("_bucket", bucket)
        .withColumn("_local", F.row_number().over(Window.partitionBy(*group_cols, "_bucket").orderBy(*order)))
        .where(F.col("_local") <= k)
        .drop("_bucket", "_local")
    )
    ranked = local.withColumn(rank_col, F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order)))
    return ranked.where(F.col(rank_col) <= k).withColumn(rank_col, F.col(rank_col).cast("int"))
