"""The two declared quality checks: daily freshness and the same-weekday volume band.

Both work on a complete daily calendar: ``daily_calendar`` expands each group's date range with
``sequence`` (one row per group and day, a bounded calendar, never a cross join) and fills missing
days with 0 before any check looks at them.
"""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meshlake.functions.time import as_date


def daily_calendar(
    groups: DataFrame, start: Column | dt.date | str, end: Column | dt.date | str,
    counts: DataFrame, keys: list[str],
) -> DataFrame:
    """One row per group of ``groups`` and day from ``start`` to ``end`` (inclusive), with ``n`` from
    ``counts`` (columns ``keys`` + date + n), 0 when absent. A group that starts after ``end`` has none."""
    def lit_or_col(x):
        return x if isinstance(x, Column) else F.lit(as_date(x))

    first, last = lit_or_col(start), lit_or_col(end)
    days = groups.select(*keys, F.explode(F.when(first <= last, F.sequence(first, last))).alias("date"))
    joined = days.join(counts, keys + ["date"], "left")
    return joined.select(*keys, "date", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))


def freshness(calendar: DataFrame) -> DataFrame:
    """``passed`` is true on days that hold at least one row."""
    return calendar.withColumn("passed", F.col("n") > 0)


def weekday_band(
    calendar: DataFrame, keys: list[str], weeks: int = 8, k: float = 2.5, min_days: int = 3,
) -> DataFrame:
    """Compare each day's ``n`` with the previous ``weeks`` same weekdays of the calendar.

    Baseline: the days 7, 14, ... 7*weeks days earlier that are in the calendar. With at least
    ``min_days`` of them, ``low``/``high`` are mean -/+ k sample standard deviations and ``passed``
    tells whether low <= n <= high (inclusive); with fewer, mean, sd, low, high and passed are NULL.

    ``passed`` is decided exactly on integers: with m baseline days, s1 = sum and s2 = sum of squares,
    d = s1 - m*n and V = m*s2 - s1^2, the day passes when d^2 * (m-1) <= k^2 * m * V. A count lying
    exactly on a bound therefore passes, whatever rounding the doubles carry.
    """
    day_no = F.unix_date("date")
    w = (
        Window.partitionBy(*keys, F.pmod(day_no, F.lit(7)))
        .orderBy(day_no)
        .rangeBetween(-7 * weeks, -7)
    )
    big = "decimal(38,0)"
    n = F.col("n").cast(big)
    out = calendar.withColumns(
        {
            "baseline_days": F.count("n").over(w).cast("int"),
            "_mean": F.avg(F.col("n").cast("double")).over(w),
            "_sd": F.stddev_samp(F.col("n").cast("double")).over(w),
            "_s1": F.sum(n).over(w).cast(big),
            "_s2": F.sum(n * n).over(w).cast(big),
        }
    )
    enough = F.col("baseline_days") >= min_days
    m = F.col("baseline_days").cast(big)
    ratio = Fraction(k).limit_denominator(10_000) ** 2
    d = F.col("_s1") - m * n
    var = m * F.col("_s2") - F.col("_s1") * F.col("_s1")
    inside = F.lit(ratio.denominator).cast(big) * d * d * (m - F.lit(1)) <= F.lit(ratio.numerator).cast(big) * m * var
    out = out.withColumns({"mean": F.when(enough, F.col("_mean")), "sd": F.when(enough, F.col("_sd"))})
    out = out.withColumns(
        {"low": F.col("mean") - F.lit(k) * F.col("sd"), "high": F.col("mean") + F.lit(k) * F.col("sd")}
    )
    return out.withColumn("passed", F.when(enough, inside)).drop("_mean", "_sd", "_s1", "_s2")


def check_summary(runs: DataFrame, keys: list[str]) -> DataFrame:
    """One verdict per check over its daily results (``keys`` + date + passed).

    ``days`` checked, ``days_failed`` (passed false), ``days_undecided`` (passed NULL, e.g. a volume
    band without enough baseline), ``passed`` (no failed day and at least one decided day; NULL when
    no day was decided) and the sorted ``failing_days``. A day list is bounded by the checked range.
    """
    failed = F.col("passed") == F.lit(False)
    decided = F.col("passed").isNotNull()
    summary = runs.groupBy(*keys).agg(
        F.count("*").alias("days"),
        F.count(F.when(failed, 1)).alias("days_failed"),
        F.count(F.when(~decided, 1)).alias("days_undecided"),
        F.array_sort(F.collect_list(F.when(failed, F.col("date")))).alias("failing_days"),
    )
    verdict = F.when(F.col("days") > F.col("days_undecided"), F.col("days_failed") == 0)
    return summary.withColumn("passed", verdict)


def level_shifts(calendar: DataFrame, keys: list[str], least_days: int = 28, k: float = 4.0) -> DataFrame:
    """The day from which each group's daily count stays at another level: the split of its days into two parts
    of at least ``least_days`` with the least total squared difference from the means of the parts.

    ``shifted`` tells whether the means differ by more than ``k`` standard errors. Of splits that fit equally well
    (to a billionth) the earliest counts. Groups with fewer than twice ``least_days`` days have no row.
    """
    group, days = Window.partitionBy(*keys), F.col("days")
    before = group.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    # Differences from the mean of all days keep the sums of squares small.
    base = calendar.withColumns({"days": F.count("*").over(group), "total": F.sum("n").over(group)}).where(days >= 2 * least_days)
    base = base.withColumn("d", F.col("n") - F.col("total") / days)
    split = base.withColumns({
        "left": F.count("*").over(before), "left_n": F.sum("n").over(before), "left_d": F.sum("d").over(before),
        "all_d": F.sum("d").over(group), "squares": F.sum(F.col("d") * F.col("d")).over(group),
    }).where((F.col("left") >= least_days) & (days - F.col("left") >= least_days))
    right, right_d = days - F.col("left"), F.col("all_d") - F.col("left_d")
    loss = F.col("squares") - F.col("left_d") * F.col("left_d") / F.col("left") - right_d * right_d / right
    split = split.withColumn("loss", F.greatest(loss, F.lit(0.0))).withColumn("least", F.min("loss").over(group))
    ties = split.where(F.col("loss") - F.col("least") < F.greatest(F.lit(1.0), F.col("least")) * 1e-9)
    best = ties.groupBy(*keys).agg(F.min_by(F.struct("date", "left", "left_n", "total", "days", "least"), "date").alias("b")).select(*keys, "b.*")
    right = days - F.col("left")
    best = best.withColumns({
        "mean_before": F.col("left_n") / F.col("left"), "mean_after": (F.col("total") - F.col("left_n")) / right,
        "sd": F.sqrt(F.col("least") / (days - 2)), "error": F.sqrt(1 / F.col("left") + 1 / right),
    })
    shifted = F.abs(F.col("mean_after") - F.col("mean_before")) > k * F.col("sd") * F.col("error")
    return best.select(*keys, F.col("date").alias("shift_date"), "mean_before", "mean_after", "sd", shifted.alias("shifted"))
