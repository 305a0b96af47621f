"""Joins, filters, deduplication, ranking, quality checks and estimators."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from starload.operators.approx import bernoulli_sample, frequent_values
from starload.operators.dedupe import latest_version
from starload.operators.filters import filter_timestamp_equals, slice_days
from starload.operators.joins import join_inner_keys, join_using, sized_broadcast
from starload.operators.quality import (LINE_RULES, check_order_lines, constraint_violations,
                                        late_rows)
from starload.operators.ranking import dense_rank_global, top_n_per_group
from starload.schemas import DATE_DIM, ColumnSpec, TableSpec

TS = "order_id bigint, order_date timestamp_ntz"


def test_exact_timestamp_versus_day_range(spark):
    df = spark.createDataFrame([(1, dt.datetime(2016, 3, 1)), (2, dt.datetime(2016, 3, 1, 23, 59, 59)),
                                (3, dt.datetime(2016, 3, 2)), (4, None)], TS)
    exact = filter_timestamp_equals(df, "order_date", "2016-03-01 00:00:00")
    ranged = slice_days(df, "order_date", dt.datetime(2016, 3, 1), dt.datetime(2016, 3, 2))
    assert [r.order_id for r in exact.collect()] == [1]
    assert sorted(r.order_id for r in ranged.collect()) == [1, 2]


def test_day_filter_reaches_the_scan(spark, sf):
    from starload.sources.tables import read_table
    df = slice_days(read_table(spark, sf, "sales_order"), "order_date",
                    dt.datetime(2016, 3, 1), dt.datetime(2016, 3, 2))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date" in plan


def test_inner_join_drops_nulls_multiplies_repeats_and_prefixes_clashes(spark):
    left = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (2, "d")], "ORDER_ID int, x string")
    right = spark.createDataFrame([(1, 10), (1, 11), (None, 12), (3, 13)], "ORDER_ID int, y int")
    out = join_inner_keys(left, right, ["ORDER_ID"], ["ORDER_ID"])
    assert out.columns == ["ORDER_ID", "x", "right_ORDER_ID", "y"]
    assert out.count() == 4
    assert join_using(left, right, "ORDER_ID").columns == ["ORDER_ID", "x", "y"]


def test_sized_broadcast_checks_the_size(spark):
    small = spark.range(10)
    big = spark.range(1000)
    assert "broadcast" in small.join(sized_broadcast(small, 100), "id")._jdf.queryExecution() \
        .optimizedPlan().toString().lower()
    assert "broadcast" not in big.join(sized_broadcast(big, 100), "id")._jdf.queryExecution() \
        .optimizedPlan().toString().lower()


def test_latest_version_keeps_greatest_version_per_key(spark):
    df = spark.createDataFrame(
        [(1, "A", dt.datetime(2016, 1, 1)), (1, "B", dt.datetime(2016, 1, 3)),
         (1, "B", dt.datetime(2016, 1, 3)), (2, "C", dt.datetime(2016, 1, 2)),
         (None, "D", dt.datetime(2016, 1, 9))], "order_id bigint, m string, updated_at timestamp_ntz")
    got = sorted((r.order_id, r.m) for r in latest_version(df, "order_id").collect())
    assert got == [(1, "B"), (2, "C")]


def test_dense_rank_global_equals_window_rank(spark):
    rnd = random.Random(7)
    rows = [(i, Decimal(rnd.choice([0, 5, 5, 7, 100, -3, 42, 42, 42]) + rnd.randint(0, 30)))
            for i in range(500)] + [(999, None)]
    df = spark.createDataFrame(rows, "id int, v decimal(20,2)")
    got = {r.id: r["rank"] for r in dense_rank_global(df, "v", buckets=8).collect()}
    want = {r.id: r.rk for r in df.where("v IS NOT NULL").select(
        "id", F.dense_rank().over(Window.orderBy(F.col("v").desc())).alias("rk")).collect()}
    assert got.pop(999) is None
    assert got == want


def test_top_n_per_group(spark):
    df = spark.createDataFrame([(g, i) for g in (1, 2) for i in range(20)], "g int, v int")
    out = top_n_per_group(df, ["g"], [F.col("v").desc()], 3).collect()
    assert sorted((r.g, r.v, r["rank"]) for r in out) == [
        (1, 17, 3), (1, 18, 2), (1, 19, 1), (2, 17, 3), (2, 18, 2), (2, 19, 1)]


def test_line_checks_report_every_reason_in_order(spark):
    lines = spark.createDataFrame(
        [(1, 1, 10, 100, 1, Decimal("1"), Decimal("1")), (2, 1, None, None, None, None, None),
         (3, 1, 99, 999, 1, Decimal("1"), Decimal("1")), (3, 1, 99, 999, 1, Decimal("1"), Decimal("1"))],
        "line_id bigint, line_number int, order_id bigint, product_id bigint, quantity int, "
        "unit_price decimal(12,4), supply_cost decimal(12,4)")
    orders = spark.createDataFrame([(10,)], "order_id bigint")
    products = spark.createDataFrame([(100,)], "product_id bigint")
    got = sorted((r.line_id, tuple(r.reasons)) for r in check_order_lines(lines, orders, products).collect())
    assert got == [(1, ()),
                   (2, ("missing_order_id", "missing_product_id", "missing_quantity",
                        "missing_unit_price", "missing_supply_cost")),
                   (3, ("unknown_order", "unknown_product")),
                   (3, ("unknown_order", "unknown_product"))]
    assert LINE_RULES[0] == "missing_order_id"


def test_order_ids_meet_all_lines_in_one_join(spark):
    lines = spark.range(9).selectExpr("id AS line_id", "id AS order_id", "id AS product_id", "1 AS quantity",
                                      "nullif(1, id) AS unit_price", "1 AS supply_cost") \
        .selectExpr("line_id", "nullif(order_id, 3) AS order_id", "nullif(product_id, 4) AS product_id",
                    "quantity", "unit_price", "supply_cost")
    checked = check_order_lines(lines, spark.range(7).toDF("order_id"), spark.range(9).toDF("product_id"))
    plan = checked._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join LeftOuter, (order_id") == 1
    assert {r.line_id: r.reasons for r in checked.where("size(reasons) > 0").collect()} == {
        1: ["missing_unit_price"], 3: ["missing_order_id"], 4: ["missing_product_id"],
        7: ["unknown_order"], 8: ["unknown_order"]}


def test_constraint_violations_count_keys_nulls_and_widths(spark):
    spec = TableSpec("t", (ColumnSpec("k", "bigint"), ColumnSpec("s", "string", 3, True)), key="k")
    df = spark.createDataFrame([(1, "abc"), (1, "abcd"), (None, None), (2, " äöü")], "k bigint, s string")
    got = {(r.column_name, r.check_name): r.violations for r in constraint_violations(df, spec).collect()}
    assert got == {("k", "primary_key"): 3, ("s", "not_null"): 1, ("s", "width"): 2}
    assert DATE_DIM.key == "date_key"


def test_late_rows_floor_whole_days(spark):
    df = spark.createDataFrame(
        [(1, dt.datetime(2016, 3, 1, 15), dt.datetime(2016, 3, 3, 0, 0)),
         (2, dt.datetime(2016, 3, 1), dt.datetime(2016, 3, 2, 23, 59)),
         (3, dt.datetime(2016, 3, 1), dt.datetime(2016, 3, 9, 12)),
         (4, None, dt.datetime(2016, 3, 9))],
        "order_id bigint, order_date timestamp_ntz, updated_at timestamp_ntz")
    got = sorted((r.order_id, r.days_late) for r in late_rows(df, 2).collect())
    assert got == [(1, 2), (3, 8)]


def test_sample_is_repeatable_and_near_its_fraction(spark):
    df = spark.range(20000).withColumn("x", F.col("id") % 7)
    a = {r.id for r in bernoulli_sample(df, 0.01, 42).collect()}
    b = {r.id for r in bernoulli_sample(df.repartition(5), 0.01, 42).collect()}
    assert a == b
    assert abs(len(a) - 200) <= 4 * (20000 * 0.01 * 0.99) ** 0.5 + 5


def test_frequent_values_finds_heavy_keys(spark):
    rows = [(1,)] * 300 + [(2,)] * 15 + [(i,) for i in range(100, 800)] + [(None,)] * 50
    df = spark.createDataFrame(rows, "product_id bigint")
    got = {r.product_id: r.est_share for r in frequent_values(df, "product_id", 0.01).collect()}
    assert set(got) == {1, 2} and abs(got[1] - 300 / 1015) < 1e-9
