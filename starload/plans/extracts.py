"""Row-level extracts of the order data and the wide reporting table:
joins, exact-time filters, user-function columns, latest versions, the
star join, samples and approximate statistics."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.dates import month_key
from starload.functions.text import normalise_code
from starload.operators.approx import (approx_distinct, approx_quantiles, bernoulli_sample,
                                       frequent_values)
from starload.operators.dedupe import latest_version
from starload.operators.filters import filter_timestamp_equals as keep_timestamp
from starload.operators.joins import join_dimension, join_using as join_on_keys
from starload.operators.udf import add_udf_columns
from starload.plans.reports import SALES_FACT_SQL, sales_fact
from starload.plans.star import (build_customer_dim, build_date_dim, build_product_dim,
                                 build_supplier_dim, fact_from_joined, join_orders_lines)
from starload.sources.tables import read_table

# ------------------------------------------------------------- join using

JOIN_USING_SQL = """
SELECT order_id, o.site_id, o.order_date, o.ship_mode, o.updated_at, d.line_id, d.line_number,
       d.product_id, d.quantity, d.unit_price, d.discount, d.supply_cost, d.tax
FROM sales_order o JOIN sales_order_detail d USING (order_id)
"""


def join_using(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order headers joined to lines on order_id, keeping one key column."""
    orders = read_table(spark, source_dir, "sales_order")
    lines = read_table(spark, source_dir, "sales_order_detail")
    joined = join_on_keys(orders, lines, "order_id")
    return joined.select("order_id", "site_id", "order_date", "ship_mode", "updated_at",
                         "line_id", "line_number", "product_id", "quantity", "unit_price",
                         "discount", "supply_cost", "tax")


# ------------------------------------------------------ exact timestamp

FILTER_TIMESTAMP_EQUALS_SQL = """
SELECT * FROM sales_order WHERE order_date = TIMESTAMP '2016-03-01 00:00:00'
"""


def filter_timestamp_equals(spark: SparkSession, source_dir: str,
                            text: str = "2016-03-01 00:00:00") -> DataFrame:
    """Orders whose order_date equals ``text`` exactly."""
    return keep_timestamp(read_table(spark, source_dir, "sales_order"), "order_date", text)


# ---------------------------------------------------- user-function columns

def date_part_functions() -> dict:
    """Vectorised user functions returning the year, month and day of a
    timestamp series as nullable ints.

    They are defined inside this factory so they are shipped to executors
    by value: the Python workers need pandas but not this package.
    """
    def year(ts: pd.Series) -> pd.Series:
        return ts.dt.year.astype("Int32")

    def month(ts: pd.Series) -> pd.Series:
        return ts.dt.month.astype("Int32")

    def day(ts: pd.Series) -> pd.Series:
        return ts.dt.day.astype("Int32")

    return {"year": year, "month": month, "day": day}


UDF_COMPUTED_COLUMN_SQL = """
SELECT *, CAST(year(order_date) AS INT) AS year, CAST(month(order_date) AS INT) AS month,
       CAST(day(order_date) AS INT) AS day
FROM sales_order
"""


def udf_computed_column(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders plus year, month and day of order_date, each computed by a
    user-supplied vectorised function with a declared ``int`` result."""
    orders = read_table(spark, source_dir, "sales_order")
    fns = date_part_functions()
    return add_udf_columns(orders, [(name, fns[name], "int", ["order_date"], True)
                                    for name in ("year", "month", "day")])


# ---------------------------------------------------------- latest version

DEDUPE_ORDERS_LATEST_SQL = """
SELECT order_id, site_id, order_date, ship_mode, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn
  FROM sales_order WHERE order_id IS NOT NULL) WHERE rn = 1
"""


def dedupe_orders_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    return latest_version(read_table(spark, source_dir, "sales_order"), "order_id", "updated_at")


# ---------------------------------------------------------- wide star join

STAR_FACT_WIDE_SQL = f"""
WITH fact AS ({SALES_FACT_SQL}),
cdim AS (SELECT CAST(trunc(s.site_id) AS BIGINT) AS site_id, c.name AS customer_name,
                c.mktsegment, s.city, s.country
         FROM customer_site s JOIN customer_master c ON s.cust_id = c.cust_id),
pdim AS (SELECT p.product_id, p.name AS product_name, p.supplier_id, k.category_name
         FROM product p JOIN product_category k ON p.category_id = k.category_id),
ddim AS (SELECT strftime(d, '%Y%m%d') AS date_key, CAST(year(d) AS INT) AS year,
                CAST(month(d) AS INT) AS month, dayname(d) AS weekday
         FROM (SELECT unnest(generate_series(min(CAST(order_date AS DATE)),
                                             max(CAST(order_date AS DATE)),
                                             INTERVAL 1 DAY)) AS d FROM sales_order))
SELECT f.*, p.product_name, p.category_name, s.name AS supplier_name, c.customer_name,
       c.mktsegment, c.city, c.country, d.year, d.month, d.weekday
FROM fact f
LEFT JOIN cdim c ON f.site_id = c.site_id
LEFT JOIN pdim p ON f.product_id = p.product_id
LEFT JOIN supplier_master s ON p.supplier_id = s.supplier_id
LEFT JOIN ddim d ON f.date_key = d.date_key
"""


def wide_fact(fact: DataFrame, customer_dim: DataFrame, product_dim: DataFrame,
              supplier_dim: DataFrame, date_dim: DataFrame) -> DataFrame:
    """The fact with its dimension attributes; no fact row is lost.

    Product and supplier are joined first (dimension to dimension), then
    each dimension is looked up by the fact: broadcast when its checked size
    allows, otherwise a shuffle join with skewed keys split adaptively.
    """
    product = product_dim.select("product_id", F.col("name").alias("product_name"),
                                 "supplier_id", "category_name")
    supplier = supplier_dim.select("supplier_id", F.col("name").alias("supplier_name"))
    product_supplier = product.join(supplier, "supplier_id", "left").drop("supplier_id")
    customer = customer_dim.select("site_id", F.col("name").alias("customer_name"),
                                   "mktsegment", "city", "country")
    dates = date_dim.select("date_key", "year", "month", "weekday")
    out = join_dimension(fact, customer, "site_id", "left")
    out = join_dimension(out, product_supplier, "product_id", "left")
    out = join_dimension(out, dates, "date_key", "left")
    return out.select(*fact.columns, "product_name", "category_name", "supplier_name",
                      "customer_name", "mktsegment", "city", "country", "year", "month",
                      "weekday")


def star_fact_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    r = table_reader(spark, source_dir)
    orders = r("sales_order")
    return wide_fact(sales_fact(spark, source_dir),
                     build_customer_dim(r("customer_site"), r("customer_master")),
                     build_product_dim(r("product"), r("product_category")),
                     build_supplier_dim(r("supplier_master")),
                     build_date_dim(spark, orders))


def table_reader(spark: SparkSession, source_dir: str):
    def read(name: str) -> DataFrame:
        return read_table(spark, source_dir, name)
    return read


# ------------------------------------------------------------------ sample

def _with_row_identity(df: DataFrame, name: str) -> DataFrame:
    """Tag each row of a file scan with a stable identity: a hash of its
    file and its position in the file."""
    return df.withColumn(name, F.xxhash64(F.col("_metadata.file_path"),
                                          F.col("_metadata.row_index")))


def sample_fact_rows(spark: SparkSession, source_dir: str, fraction: float = 0.01,
                     seed: int = 42) -> DataFrame:
    """A repeatable Bernoulli sample of fact rows, each kept with ``fraction``.

    A fact row is a pair (order row, line row); the draw hashes the seed
    with both source rows' identities, so exact copies are drawn
    independently and the sample does not depend on partitioning or order.
    """
    orders = _with_row_identity(read_table(spark, source_dir, "sales_order"), "__order_row")
    lines = _with_row_identity(read_table(spark, source_dir, "sales_order_detail"),
                               "__line_row")
    keep = ("__order_row", "__line_row")
    fact = fact_from_joined(join_orders_lines(orders, lines, keep[:1], keep[1:]), keep)
    return bernoulli_sample(fact, fraction, seed, list(keep)).drop(*keep)


# ------------------------------------------------------------ approximate

def approx_distinct_sites_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct ordering sites per month (about 1% standard error)."""
    orders = read_table(spark, source_dir, "sales_order").where(F.col("order_date").isNotNull())
    return (orders.groupBy(month_key("order_date").alias("month"))
            .agg(approx_distinct("site_id", 0.01).cast("double").alias("active_sites")))


def approx_line_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated p50, p90 and p99 of line revenue per normalised ship mode."""
    fact = sales_fact(spark, source_dir).where(F.col("extended_price").isNotNull())
    q = approx_quantiles(F.col("extended_price").cast("double"), [0.5, 0.9, 0.99])
    return (fact.groupBy(normalise_code("ship_mode").alias("ship_mode")).agg(q.alias("q"))
            .select("ship_mode", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def approx_top_products(spark: SparkSession, source_dir: str,
                        min_share: float = 0.01) -> DataFrame:
    """Products on at least ``min_share`` of the order lines, with their share."""
    lines = read_table(spark, source_dir, "sales_order_detail")
    return frequent_values(lines, "product_id", min_share)
