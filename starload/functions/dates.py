"""Date keys, calendar parts and day windows.

Timestamps are wall-clock values without a time zone (``timestamp_ntz``).
A day is the half-open range [midnight, next midnight), so rows with a time
of day belong to their calendar day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

CHECKPOINT_FORMAT = "%Y-%m-%d %H:%M:%S"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(ts="order_date") -> Column:
    """The day of a timestamp as an eight-digit ``yyyyMMdd`` string."""
    return F.date_format(_col(ts), "yyyyMMdd")


def month_key(ts="order_date") -> Column:
    """The month of a timestamp as ``yyyy-MM``."""
    return F.date_format(_col(ts), "yyyy-MM")


def date_parts(ts="order_date") -> dict[str, Column]:
    """Integer year, month and day of a timestamp, null for a null input."""
    c = _col(ts)
    return {"year": F.year(c), "month": F.month(c), "day": F.dayofmonth(c)}


def midnight(ts="order_date") -> Column:
    """Midnight that starts the timestamp's day, as ``timestamp_ntz``."""
    return F.to_date(_col(ts)).cast("timestamp_ntz")


def parse_checkpoint(text: str) -> dt.datetime:
    """Read a ``yyyy-MM-dd HH:mm:ss`` checkpoint (a date alone is accepted)."""
    text = text.strip()
    if len(text) == 10:
        text += " 00:00:00"
    return dt.datetime.strptime(text, CHECKPOINT_FORMAT)


def format_checkpoint(value: dt.datetime) -> str:
    return value.strftime(CHECKPOINT_FORMAT)


def ts_literal(value: dt.datetime | str) -> Column:
    """A ``timestamp_ntz`` literal; constant-folded so it reaches the scan."""
    if isinstance(value, dt.datetime):
        value = format_checkpoint(value)
    return F.lit(value).cast("timestamp_ntz")


def in_days(ts, start: dt.datetime, end: dt.datetime) -> Column:
    """``start <= ts < end``: a range of whole days on a timestamp column."""
    c = _col(ts)
    return (c >= ts_literal(start)) & (c < ts_literal(end))


def day_range(start: dt.datetime, days: int = 1) -> tuple[dt.datetime, dt.datetime]:
    start = dt.datetime(start.year, start.month, start.day)
    return start, start + dt.timedelta(days=days)


def day_key(day: dt.datetime | dt.date) -> str:
    return day.strftime("%Y%m%d")
