"""Money measures of the sales fact, computed exactly in decimal.

Both measures ignore discount and tax, are computed from the unrounded
source prices, and round half to even to two places (2.345 gives 2.34).
Any null input gives a null measure.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(10, 2)
WHOLE_MONEY = DecimalType(10, 0)
MONEY_TOTAL = DecimalType(20, 2)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(value, scale: int = 2) -> Column:
    """Round ties to the even digit (banker's rounding)."""
    return F.bround(_col(value), scale)


def money(value) -> Column:
    """A price as ``decimal(10,2)``; extra places round half up."""
    return _col(value).cast(MONEY)


def whole_money(value) -> Column:
    """A price as ``decimal(10,0)``, rounded half up (900.50 gives 901)."""
    return _col(value).cast(WHOLE_MONEY)


def extended_price(quantity="quantity", unit_price="unit_price") -> Column:
    """quantity x unit price, rounded half to even to cents."""
    return round_half_even(_col(quantity) * _col(unit_price)).cast(MONEY)


def profit(quantity="quantity", unit_price="unit_price", supply_cost="supply_cost") -> Column:
    """quantity x (unit price - supply cost), rounded half to even; may be negative."""
    return round_half_even(_col(quantity) * (_col(unit_price) - _col(supply_cost))).cast(MONEY)


def money_sum(value) -> Column:
    """Sum of money, null when every input is null."""
    return F.sum(_col(value)).cast(MONEY_TOTAL)


def money_sum_or_zero(value) -> Column:
    """Sum of money where an all-null (or empty) input counts as 0."""
    return F.coalesce(F.sum(_col(value)), F.lit(0)).cast(MONEY_TOTAL)
