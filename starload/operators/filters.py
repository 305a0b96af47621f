"""Row filters: exact timestamps, partitions and day slices.

Literals are cast to the column's type, never the column to the literal's,
so the predicate is pushed to the Parquet scan (and to JDBC sources).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions.dates import in_days, parse_checkpoint


def filter_timestamp_equals(df: DataFrame, column: str, text: str) -> DataFrame:
    """Rows whose timestamp equals a ``yyyy-MM-dd HH:mm:ss`` text exactly.

    The text is read as a timestamp of the column's own type; nulls never
    match and a row at another time of the same day is excluded.
    """
    col_type = df.schema[column].dataType.simpleString()
    return df.where(F.col(column) == F.lit(parse_checkpoint(text).strftime(
        "%Y-%m-%d %H:%M:%S")).cast(col_type))


def filter_partition(df: DataFrame, column: str, value) -> DataFrame:
    """Keep one partition value, coercing a text value to the column's type so
    partition pruning applies (``yr == '2015'`` on an int column)."""
    col_type = df.schema[column].dataType.simpleString()
    return df.where(F.col(column) == F.lit(value).cast(col_type))


def slice_days(df: DataFrame, column: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Rows with ``start <= column < end`` (whole days, time of day included)."""
    return df.where(in_days(column, start, end))
