"""Money measures equal exact decimal arithmetic with half-even rounding,
checked against Python's ``decimal`` on random inputs."""

from __future__ import annotations

from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from starload.functions.measures import extended_price, money, profit

PRICE = st.decimals(min_value=Decimal("0.0000"), max_value=Decimal("999.9999"), places=4)
QTY = st.one_of(st.none(), st.integers(min_value=-5, max_value=150))
ROWS = st.lists(st.tuples(QTY, st.one_of(st.none(), PRICE), PRICE), min_size=1, max_size=60)
CENT = Decimal("0.01")


def _expected(q, p, c):
    ext = None if q is None or p is None else (q * p).quantize(CENT, ROUND_HALF_EVEN)
    pro = None if q is None or p is None else (q * (p - c)).quantize(CENT, ROUND_HALF_EVEN)
    price = None if p is None else p.quantize(CENT, ROUND_HALF_UP)
    return ext, pro, price


@settings(max_examples=15, deadline=None)
@given(ROWS)
def test_measures_match_exact_decimal_rounding(spark, rows):
    df = spark.createDataFrame(
        [(i, q, p, c) for i, (q, p, c) in enumerate(rows)],
        "i int, quantity int, unit_price decimal(12,4), supply_cost decimal(12,4)")
    got = {r.i: (r.e, r.p, r.m) for r in df.select(
        "i", extended_price().alias("e"), profit().alias("p"),
        money("unit_price").alias("m")).collect()}
    for i, (q, p, c) in enumerate(rows):
        assert got[i] == _expected(q, p, c)
