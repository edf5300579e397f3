"""The latest time that a cron expression names, for columns of expressions."""

from __future__ import annotations

import datetime as dt
import sys

from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Lowest and highest value of minute, hour, day of month, month and day of week (0 and 7 are Sunday).
RANGES = ((0, 59), (0, 23), (1, 31), (1, 12), (0, 7))
NAMES = {
    3: "JAN FEB MAR APR MAY JUN JUL AUG SEP OCT NOV DEC".split(),
    4: "SUN MON TUE WED THU FRI SAT".split(),
}


def _values(text: str, field: int) -> set[int]:
    """The values one field allows: ``*``, numbers or names, ranges, steps and lists of these."""
    low, high = RANGES[field]
    first = 1 if field == 3 else 0

    def number(name: str) -> int:
        names = NAMES.get(field, [])
        return names.index(name.upper()) + first if name.upper() in names else int(name)

    allowed: set[int] = set()
    for part in text.split(","):
        span, _, step = part.partition("/")
        start, _, end = span.partition("-")
        a, b = (low, high) if span == "*" else (number(start), number(end) if end else high if step else number(start))
        if not low <= a <= b <= high or (step and int(step) < 1):
            raise ValueError(part)
        allowed.update(range(a, b + 1, int(step or 1)))
    return allowed


def last_cron_time(expression: str | None, as_of: dt.datetime) -> dt.datetime | None:
    """The latest minute at or before ``as_of`` that a five-field cron expression names.

    None for an expression that cannot be read or names no time. When both day fields are restricted,
    a day that satisfies either counts.
    """
    fields = (expression or "").split()
    if len(fields) != len(RANGES):
        return None
    try:
        minutes, hours, days, months, weekdays = (_values(f, i) for i, f in enumerate(fields))
    except ValueError:
        return None
    weekdays = {d % 7 for d in weekdays}
    either = not fields[2].startswith("*") and not fields[4].startswith("*")
    # February 29 comes back after eight years at most; on a given weekday, after forty.
    for back in range(41 * 366):
        day = as_of.date() - dt.timedelta(days=back)
        fits = (day.day in days, day.isoweekday() % 7 in weekdays)
        if day.month not in months or not (any(fits) if either else all(fits)):
            continue
        for hour in sorted(hours, reverse=True):
            for minute in sorted(minutes, reverse=True):
                time = dt.datetime.combine(day, dt.time(hour, minute), as_of.tzinfo)
                if time <= as_of:
                    return time
    return None


def last_cron_second(expression: Column, as_of: dt.datetime) -> Column:
    """``last_cron_time`` of every expression as seconds since 1970; ``as_of`` carries its time zone."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    def seconds(text: str | None) -> int | None:
        time = last_cron_time(text, as_of)
        return None if time is None else int(time.timestamp())

    return F.udf(seconds, "long", useArrow=False)(expression)
