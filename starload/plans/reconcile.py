"""Reconciling loaded fact days with a fresh computation from the sources."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions.dates import day_key
from starload.functions.measures import money_sum_or_zero
from starload.operators.filters import slice_days
from starload.plans.star import build_sales_fact


def _per_day(df: DataFrame, prefix: str) -> DataFrame:
    return df.groupBy("date_key").agg(
        F.count(F.lit(1)).alias(f"{prefix}_rows"),
        money_sum_or_zero("extended_price").alias(f"{prefix}_extended_price"))


def reconcile_days(fact_table: DataFrame, orders: DataFrame, lines: DataFrame,
                   start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Per date_key in [start, end): rows and revenue in the loaded fact
    against the same figures computed from the sources, and whether they
    match. Days present on only one side show zeros on the other."""
    keys = [day_key(start + dt.timedelta(days=i)) for i in range((end - start).days)]
    source = _per_day(build_sales_fact(slice_days(orders, "order_date", start, end), lines),
                      "source")
    loaded = _per_day(fact_table.where(F.col("date_key").isin(keys)), "fact")
    both = source.join(loaded, "date_key", "full_outer")
    zero_rows, zero_money = F.lit(0).cast("bigint"), F.lit(0).cast("decimal(20,2)")
    out = both.select(
        "date_key",
        F.coalesce("source_rows", zero_rows).alias("source_rows"),
        F.coalesce("fact_rows", zero_rows).alias("fact_rows"),
        F.coalesce("source_extended_price", zero_money).alias("source_extended_price"),
        F.coalesce("fact_extended_price", zero_money).alias("fact_extended_price"))
    return out.withColumn("matches", (F.col("source_rows") == F.col("fact_rows"))
                          & (F.col("source_extended_price") == F.col("fact_extended_price")))
