"""Numeric casts used by mappings and exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cast_numeric(value, type_name: str, lenient: bool = False) -> Column:
    """Cast to ``type_name``: doubles narrow toward zero, decimals rescale
    rounding half up. A value that does not fit raises, or becomes null when
    ``lenient`` is set."""
    c = _col(value)
    return c.try_cast(type_name) if lenient else c.cast(type_name)


def whole_id(value) -> Column:
    """An id stored as double (1695.0) as bigint, any fraction dropped."""
    return _col(value).cast("bigint")


def value_text(value) -> Column:
    """A value as text the way the CSV writer prints it: doubles use the
    shortest text that reads back to the same value (1234.0, 1.0E10)."""
    return _col(value).cast("string")
