"""Physical plans: loads stay in the JVM, filters and projections reach the
scans, and bounded dimensions are broadcast."""

from __future__ import annotations

import datetime as dt

import pytest

from starload.operators.filters import slice_days
from starload.plans import extracts, reports
from starload.plans.star import (build_customer_dim, build_date_dim, build_product_dim,
                                 build_sales_fact, build_supplier_dim)
from starload.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def read(spark, tiny):
    def r(name):
        return read_table(spark, tiny, name)
    return r


def test_loads_run_without_python(spark, read):
    frames = [
        build_sales_fact(read("sales_order"), read("sales_order_detail")),
        build_customer_dim(read("customer_site"), read("customer_master")),
        build_product_dim(read("product"), read("product_category")),
        build_supplier_dim(read("supplier_master")),
        build_date_dim(spark, read("sales_order")),
    ]
    for df in frames:
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_daily_slice_prunes_columns_and_pushes_the_range(spark, read):
    lo, hi = dt.datetime(2016, 3, 1), dt.datetime(2016, 3, 2)
    fact = build_sales_fact(slice_days(read("sales_order"), "order_date", lo, hi),
                            read("sales_order_detail"))
    plan = _plan(fact)
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date" in plan
    assert "ReadSchema: struct<order_id:bigint,site_id:double,order_date:timestamp_ntz," \
           "ship_mode:string>" in plan


def test_report_reads_only_the_columns_it_needs(spark, tiny):
    plan = _plan(reports.top_products_by_revenue(spark, tiny))
    assert "ReadSchema: struct<order_id:bigint,product_id:bigint,quantity:int," \
           "unit_price:decimal(12,4)>" in plan
    assert "WindowGroupLimit" in plan


def test_wide_join_broadcasts_bounded_dimensions(spark, tiny):
    plan = _plan(extracts.star_fact_wide(spark, tiny))
    assert plan.count("BroadcastHashJoin") >= 4


def test_user_function_is_vectorised(spark, tiny):
    plan = _plan(extracts.udf_computed_column(spark, tiny))
    assert "ArrowEvalPython" in plan and "BatchEvalPython" not in plan
