"""Clock and calendar expressions that do not depend on the session time zone.

Warehouse timestamps are instants; the jobs bucket them by their UTC day. ``to_date(ts)`` would use the
session zone, so the UTC day is computed from epoch microseconds instead, which stays inside codegen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_timestamp(value: dt.datetime | str) -> Column:
    """A timestamp literal for a UTC wall-clock time such as ``"2025-01-01 07:00:00"``."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value).cast("timestamp")


def as_date(value: dt.date | str) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def run_day(run_ts: dt.datetime | str) -> dt.date:
    """The UTC day of a run timestamp, computed on the driver from the argument itself."""
    if isinstance(run_ts, str):
        run_ts = dt.datetime.fromisoformat(run_ts)
    if run_ts.tzinfo is not None:
        run_ts = run_ts.astimezone(dt.timezone.utc)
    return run_ts.date()


def month_start(date_col: Column | str) -> Column:
    """First day of the month of a date."""
    date_col = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.trunc(date_col, "month")
