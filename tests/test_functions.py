"""Money measures, casts, dates and mappings on small hand-made rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from starload.functions.casts import cast_numeric, value_text, whole_id
from starload.functions.measures import extended_price, money, profit, whole_money
from starload.operators.mapping import align_to, apply_mapping, select_fields
from starload.plans.star import calendar


def test_measures_round_half_even_from_unrounded_inputs(spark):
    # Made-up prices chosen to land exactly on a tie.
    df = spark.createDataFrame(
        [(1, Decimal("2.3450"), Decimal("0.0000")), (1, Decimal("2.3550"), Decimal("0.0000")),
         (3, Decimal("10.0050"), Decimal("12.0000")), (None, Decimal("1.0000"), Decimal("1.0")),
         (2, None, Decimal("1.0"))],
        "quantity int, unit_price decimal(12,4), supply_cost decimal(12,4)")
    rows = df.select(extended_price().alias("e"), profit().alias("p"),
                     money("unit_price").alias("m")).collect()
    assert [r.e for r in rows] == [Decimal("2.34"), Decimal("2.36"), Decimal("30.02"), None, None]
    assert rows[2].p == Decimal("-5.98")
    assert rows[0].m == Decimal("2.35")        # the stored price rounds half up
    assert rows[3].p is None and rows[4].p is None


def test_whole_money_rounds_half_up(spark):
    df = spark.createDataFrame([(Decimal("900.50"),), (Decimal("900.49"),), (None,)],
                               "p decimal(10,2)")
    assert [r[0] for r in df.select(whole_money("p")).collect()] == [
        Decimal("901"), Decimal("900"), None]


def test_ids_narrow_toward_zero_and_overflow_is_strict_or_null(spark):
    df = spark.createDataFrame([(1695.9, Decimal("123456789.00"))], "d double, a decimal(12,2)")
    r = df.select(whole_id("d").alias("i"),
                  cast_numeric("a", "decimal(10,2)", lenient=True).alias("n")).collect()[0]
    assert r.i == 1695 and r.n is None
    with pytest.raises(Exception):
        df.select(cast_numeric("a", "decimal(10,2)")).collect()


def test_double_text_matches_csv_writer(spark):
    df = spark.createDataFrame([(1234.0,), (1.0000000001e10,), (None,)], "d double")
    assert [r[0] for r in df.select(value_text("d")).collect()] == [
        "1234.0", "1.0000000001E10", None]


def test_calendar_conventions(spark):
    rows = {r.date_key: r for r in calendar(spark, dt.date(2015, 1, 1),
                                            dt.date(2016, 12, 31)).collect()}
    assert len(rows) == 731
    sunday = rows["20150104"]
    assert (sunday.weekday, sunday.dayofweek, sunday.weeknumber) == ("Sunday", 1, 1)
    assert rows["20160101"].weeknumber == 53
    assert rows["20160229"].dayofyear == 60 and rows["20160229"].monthname == "February"


def test_apply_mapping_orders_renames_and_checks_sources(spark):
    df = spark.createDataFrame([(1.0, "a", 7)], "SITE_ID double, NAME string, extra int")
    out = apply_mapping(df, [("NAME", "string", "name", "string"),
                             ("site_id", "double", "site_id", "int")])
    assert out.columns == ["name", "site_id"] and out.collect()[0].site_id == 1
    with pytest.raises(ValueError):
        apply_mapping(df, [("missing", "x", "int")])


def test_select_fields_skips_absent_and_align_fills_null(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    assert select_fields(df, ["b", "zz", "a"]).columns == ["b", "a"]
    aligned = align_to(df, ["a", "date_key"], {"date_key": "string"})
    r = aligned.collect()[0]
    assert aligned.columns == ["a", "date_key"] and r.date_key is None


def test_date_parts_null_safe(spark):
    from starload.functions.dates import date_parts
    df = spark.createDataFrame([(dt.datetime(2015, 1, 18, 5),), (None,)], "t timestamp_ntz")
    rows = df.select(*[c.alias(n) for n, c in date_parts("t").items()]).collect()
    assert tuple(rows[0]) == (2015, 1, 18) and tuple(rows[1]) == (None, None, None)


def test_golden_rows_of_the_original_loads(spark):
    """Sample rows printed by the original loads: their inputs give the same
    measures here, and every row gets its date key."""
    from starload.plans.star import build_sales_fact
    golden = [  # line_id, order_id, day, quantity, price, cost, discount, tax, ext, profit
        (22840, 7425, "2015-03-02", 133, "28.00", "13.00", "0.00", "1.00", "3724.00", "1995.00"),
        (28475, 7425, "2015-03-02", 55, "77.00", "35.00", "7.00", "0.00", "4235.00", "2310.00"),
        (131538, 14799, "2015-01-03", 9, "62.00", "21.00", "5.00", "1.00", "558.00", "369.00"),
        (18823, 8489, "2015-01-03", 147, "44.00", "14.00", "0.00", "0.00", "6468.00", "4410.00"),
        (2026763, 26824, "2015-01-18", 120, "14.00", "4.00", "1.00", "0.00", "1680.00", "1200.00"),
        (45324, 6603, "2015-01-18", 113, "61.00", "31.00", "5.00", "2.00", "6893.00", "3390.00"),
    ]
    orders = spark.createDataFrame(
        sorted({(o, 1.0, dt.datetime.strptime(d, "%Y-%m-%d"), "STANDARD",
                 dt.datetime.strptime(d, "%Y-%m-%d")) for _, o, d, *_ in golden}),
        "order_id bigint, site_id double, order_date timestamp_ntz, ship_mode string, "
        "updated_at timestamp_ntz")
    lines = spark.createDataFrame(
        [(lid, 1, o, 1, q, Decimal(p), Decimal(dc), Decimal(c), Decimal(t))
         for lid, o, _, q, p, c, dc, t, _, _ in golden],
        "line_id bigint, line_number int, order_id bigint, product_id bigint, quantity int, "
        "unit_price decimal(12,4), discount decimal(10,2), supply_cost decimal(12,4), "
        "tax decimal(10,2)")
    got = {r.line_id: r for r in build_sales_fact(orders, lines).collect()}
    for lid, _, day, _, _, _, _, _, ext, pro in golden:
        assert got[lid].extended_price == Decimal(ext)
        assert got[lid].profit == Decimal(pro)
        assert got[lid].date_key == day.replace("-", "")
