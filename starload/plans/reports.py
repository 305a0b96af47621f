"""Sales reports over the fact and the dimensions.

Each report is a plain aggregation plan. Aggregates are computed partially
before the shuffle, so a hot key (one product on a tenth of all lines, one
site placing a twentieth of all orders) only ever ships one partial row per
map task. Where a report joins the fact to a dimension, the fact is first
reduced to one row per dimension key, and the join runs on that.

Each ``*_SQL`` constant states the same report in plain SQL over the source
tables; the test suite runs it on DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.functions.dates import month_key
from starload.functions.measures import money_sum, money_sum_or_zero
from starload.functions.text import normalise_code
from starload.operators.dedupe import latest_version
from starload.operators.joins import sized_broadcast
from starload.operators.ranking import dense_rank_global, top_n_per_group
from starload.plans.star import (SALES_FACT_SQL, build_customer_dim, build_product_dim,
                                 build_sales_fact)
from starload.session import checkpointed
from starload.sources.tables import read_table



def sales_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales fact computed from the extract in ``source_dir``."""
    return build_sales_fact(read_table(spark, source_dir, "sales_order"),
                            read_table(spark, source_dir, "sales_order_detail"))


# ------------------------------------------------------------ daily summary

DAILY_SALES_SUMMARY_SQL = f"""
WITH fact AS ({SALES_FACT_SQL})
SELECT date_key, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(count(*) AS BIGINT) AS lines, CAST(sum(quantity) AS BIGINT) AS quantity,
       CAST(sum(extended_price) AS DECIMAL(20,2)) AS extended_price,
       CAST(sum(profit) AS DECIMAL(20,2)) AS profit
FROM fact GROUP BY date_key
"""


def summarise_days(fact: DataFrame) -> DataFrame:
    """Per date_key: distinct orders, lines, quantity, revenue and profit."""
    return fact.groupBy("date_key").agg(
        F.countDistinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        money_sum("extended_price").alias("extended_price"),
        money_sum("profit").alias("profit"))


def daily_sales_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return summarise_days(sales_fact(spark, source_dir))


# ------------------------------------------------------ ship mode by month

SALES_BY_SHIP_MODE_MONTH_SQL = f"""
WITH fact AS ({SALES_FACT_SQL})
SELECT strftime(order_date, '%Y-%m') AS month, upper(trim(ship_mode)) AS ship_mode,
       CAST(count(*) AS BIGINT) AS lines, CAST(sum(quantity) AS BIGINT) AS quantity,
       CAST(sum(extended_price) AS DECIMAL(20,2)) AS extended_price,
       CAST(sum(profit) AS DECIMAL(20,2)) AS profit
FROM fact GROUP BY 1, 2
"""


def summarise_ship_mode_months(fact: DataFrame) -> DataFrame:
    return (fact.groupBy(month_key("order_date").alias("month"),
                         normalise_code("ship_mode").alias("ship_mode"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("quantity").cast("bigint").alias("quantity"),
                 money_sum("extended_price").alias("extended_price"),
                 money_sum("profit").alias("profit")))


def sales_by_ship_mode_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return summarise_ship_mode_months(sales_fact(spark, source_dir))


# ------------------------------------------------------ category by month

CATEGORY_SALES_BY_MONTH_SQL = f"""
WITH fact AS ({SALES_FACT_SQL}),
pdim AS (SELECT p.product_id, p.category_id, k.category_name
         FROM product p JOIN product_category k ON p.category_id = k.category_id)
SELECT strftime(f.order_date, '%Y-%m') AS month, p.category_id, p.category_name,
       CAST(count(*) AS BIGINT) AS lines, CAST(sum(f.quantity) AS BIGINT) AS quantity,
       CAST(sum(f.extended_price) AS DECIMAL(20,2)) AS extended_price,
       CAST(sum(f.profit) AS DECIMAL(20,2)) AS profit
FROM fact f JOIN pdim p ON f.product_id = p.product_id
WHERE f.order_date IS NOT NULL
GROUP BY 1, 2, 3
"""


def category_sales(fact: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Monthly sales per category. The fact is first reduced to one row per
    (month, product) so the join to the product dimension moves only those
    partial sums, never the fact rows."""
    per_product = (fact.where(F.col("order_date").isNotNull())
                   .groupBy(month_key("order_date").alias("month"), "product_id")
                   .agg(F.count(F.lit(1)).alias("lines"),
                        F.sum("quantity").alias("quantity"),
                        F.sum("extended_price").alias("extended_price"),
                        F.sum("profit").alias("profit")))
    dim = product_dim.select("product_id", "category_id", "category_name")
    joined = per_product.join(sized_broadcast(dim), "product_id", "inner")
    return (joined.groupBy("month", "category_id", "category_name")
            .agg(F.sum("lines").cast("bigint").alias("lines"),
                 F.sum("quantity").cast("bigint").alias("quantity"),
                 money_sum("extended_price").alias("extended_price"),
                 money_sum("profit").alias("profit")))


def category_sales_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    pdim = build_product_dim(read_table(spark, source_dir, "product"),
                             read_table(spark, source_dir, "product_category"))
    return category_sales(sales_fact(spark, source_dir), pdim)


# --------------------------------------------------- top products per year

TOP_PRODUCTS_BY_REVENUE_SQL = f"""
WITH fact AS ({SALES_FACT_SQL}),
rev AS (SELECT CAST(year(order_date) AS INT) AS year, product_id,
               CAST(coalesce(sum(extended_price), 0) AS DECIMAL(20,2)) AS revenue
        FROM fact WHERE product_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT year, CAST(row_number() OVER (PARTITION BY year
                  ORDER BY revenue DESC, product_id) AS INT) AS rank, product_id, revenue FROM rev)
SELECT * FROM ranked WHERE rank <= 10
"""


def top_products(fact: DataFrame, n: int = 10) -> DataFrame:
    rev = (fact.where(F.col("product_id").isNotNull() & F.col("order_date").isNotNull())
           .groupBy(F.year("order_date").alias("year"), "product_id")
           .agg(money_sum_or_zero("extended_price").alias("revenue")))
    ranked = top_n_per_group(rev, ["year"], [F.col("revenue").desc(), F.col("product_id")], n)
    return ranked.select("year", F.col("rank").cast("int"), "product_id", "revenue")


def top_products_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_products(sales_fact(spark, source_dir))


# -------------------------------------------------------- segment revenue

CUSTOMER_SEGMENT_REVENUE_SQL = f"""
WITH fact AS ({SALES_FACT_SQL}),
cdim AS (SELECT DISTINCT CAST(trunc(c.cust_id) AS BIGINT) AS cust_id, c.name, c.mktsegment,
                CAST(trunc(s.site_id) AS BIGINT) AS site_id, s.address, s.city, s.state,
                s.country, s.phone
         FROM customer_site s JOIN customer_master c ON s.cust_id = c.cust_id)
SELECT upper(trim(c.mktsegment)) AS mktsegment,
       CAST(count(DISTINCT c.cust_id) AS BIGINT) AS customers,
       CAST(count(DISTINCT f.order_id) AS BIGINT) AS orders,
       CAST(sum(f.extended_price) AS DECIMAL(20,2)) AS extended_price,
       CAST(sum(f.profit) AS DECIMAL(20,2)) AS profit
FROM fact f JOIN cdim c ON f.site_id = c.site_id
GROUP BY 1
"""


def segment_revenue(fact: DataFrame, customer_dim: DataFrame) -> DataFrame:
    """Revenue per market segment. The fact is reduced to one row per
    (site, order) before it meets the customer dimension."""
    per_order = (fact.groupBy("site_id", "order_id")
                 .agg(F.sum("extended_price").alias("extended_price"),
                      F.sum("profit").alias("profit")))
    cdim = customer_dim.distinct().select("site_id", "cust_id", "mktsegment")
    joined = per_order.join(cdim, "site_id", "inner")
    return (joined.groupBy(normalise_code("mktsegment").alias("mktsegment"))
            .agg(F.countDistinct("cust_id").alias("customers"),
                 F.countDistinct("order_id").alias("orders"),
                 money_sum("extended_price").alias("extended_price"),
                 money_sum("profit").alias("profit")))


def customer_segment_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    cdim = build_customer_dim(read_table(spark, source_dir, "customer_site"),
                              read_table(spark, source_dir, "customer_master"))
    return segment_revenue(sales_fact(spark, source_dir), cdim)


# ------------------------------------------------------- supplier ranking

SUPPLIER_PROFIT_RANKING_SQL = f"""
WITH fact AS ({SALES_FACT_SQL}),
per AS (SELECT s.supplier_id, s.name AS supplier_name, CAST(count(*) AS BIGINT) AS lines,
               CAST(coalesce(sum(f.profit), 0) AS DECIMAL(20,2)) AS profit
        FROM fact f JOIN product p ON f.product_id = p.product_id
        JOIN supplier_master s ON p.supplier_id = s.supplier_id
        GROUP BY 1, 2)
SELECT supplier_id, supplier_name, lines, profit,
       CAST(dense_rank() OVER (ORDER BY profit DESC) AS INT) AS rank
FROM per
"""


def supplier_ranking(fact: DataFrame, products: DataFrame, suppliers: DataFrame) -> DataFrame:
    per_product = (fact.groupBy("product_id")
                   .agg(F.count(F.lit(1)).alias("lines"), F.sum("profit").alias("profit")))
    prod = products.select("product_id", "supplier_id")
    sup = suppliers.select("supplier_id", F.col("name").alias("supplier_name"))
    joined = (per_product.join(prod, "product_id", "inner")
              .join(sized_broadcast(sup), "supplier_id", "inner"))
    per_supplier = (joined.groupBy("supplier_id", "supplier_name")
                    .agg(F.sum("lines").cast("bigint").alias("lines"),
                         money_sum_or_zero("profit").alias("profit")))
    # Ranking reads the per-supplier rows several times (sketch, bucket
    # sizes, ranks, final join); materialise them once in the checkpoint
    # folder instead of recomputing the fact each time.
    return dense_rank_global(checkpointed(per_supplier), "profit", "rank", descending=True)


def supplier_profit_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    return supplier_ranking(sales_fact(spark, source_dir),
                            read_table(spark, source_dir, "product"),
                            read_table(spark, source_dir, "supplier_master"))


# ---------------------------------------------------------- running revenue

RUNNING_REVENUE_BY_DAY_SQL = f"""
WITH fact AS ({SALES_FACT_SQL}),
daily AS (SELECT CAST(order_date AS DATE) AS day,
                 CAST(coalesce(sum(extended_price), 0) AS DECIMAL(20,2)) AS revenue
          FROM fact WHERE order_date IS NOT NULL GROUP BY 1)
SELECT day, revenue,
       CAST(sum(revenue) OVER (ORDER BY day) AS DECIMAL(22,2)) AS cumulative_revenue,
       CAST(sum(revenue) OVER (PARTITION BY year(day) ORDER BY day) AS DECIMAL(22,2))
           AS year_to_date
FROM daily
"""


def running_revenue(fact: DataFrame) -> DataFrame:
    """Daily revenue with running totals.

    Each year's days are summed by a window partitioned by year (at most 366
    rows each); the total of all earlier years, one number per year, is
    added to give the overall running total. No window spans the whole table.
    """
    daily = (fact.where(F.col("order_date").isNotNull())
             .groupBy(F.to_date("order_date").alias("day"))
             .agg(money_sum_or_zero("extended_price").alias("revenue"))
             .withColumn("__year", F.year("day")))
    in_year = Window.partitionBy("__year").orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    yearly = daily.groupBy("__year").agg(F.sum("revenue").alias("__total"))
    before = Window.orderBy("__year").rowsBetween(Window.unboundedPreceding, -1)
    offsets = yearly.select("__year", F.coalesce(F.sum("__total").over(before),
                                                 F.lit(0)).alias("__before"))
    ytd = daily.withColumn("year_to_date", F.sum("revenue").over(in_year))
    # A left join adds no filter to the daily branch, so both branches share
    # one computation of the daily totals (exchange reuse).
    return (ytd.join(F.broadcast(offsets), "__year", "left")
            .select("day", "revenue",
                    (F.col("year_to_date") + F.col("__before")).cast("decimal(22,2)")
                    .alias("cumulative_revenue"),
                    F.col("year_to_date").cast("decimal(22,2)").alias("year_to_date")))


def running_revenue_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return running_revenue(sales_fact(spark, source_dir))


# ---------------------------------------------------------- order recency

CUSTOMER_ORDER_RECENCY_SQL = """
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) rn
                 FROM sales_order WHERE order_id IS NOT NULL) WHERE rn = 1),
sites AS (SELECT DISTINCT * FROM customer_site)
SELECT CAST(trunc(c.cust_id) AS BIGINT) AS cust_id, min(o.order_date) AS first_order,
       max(o.order_date) AS last_order, CAST(count(DISTINCT o.order_id) AS BIGINT) AS orders
FROM latest o JOIN sites s ON o.site_id = s.site_id JOIN customer_master c ON s.cust_id = c.cust_id
GROUP BY 1
"""


def order_recency(orders: DataFrame, sites: DataFrame, customers: DataFrame) -> DataFrame:
    """First and last order per customer over the latest order versions.

    Orders are reduced per site first (one order has one site, so the
    per-site counts add up to distinct orders per customer).
    """
    latest = latest_version(orders, "order_id", "updated_at")
    per_site = (latest.groupBy("site_id")
                .agg(F.min("order_date").alias("first_order"),
                     F.max("order_date").alias("last_order"),
                     F.count(F.lit(1)).alias("orders")))
    site_cust = sites.select("site_id", "cust_id").distinct()
    cust = customers.select("cust_id")
    joined = per_site.join(site_cust, "site_id", "inner").join(cust, "cust_id", "inner")
    return (joined.groupBy(F.col("cust_id").cast("bigint").alias("cust_id"))
            .agg(F.min("first_order").alias("first_order"),
                 F.max("last_order").alias("last_order"),
                 F.sum("orders").cast("bigint").alias("orders")))


def customer_order_recency(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_recency(read_table(spark, source_dir, "sales_order"),
                         read_table(spark, source_dir, "customer_site"),
                         read_table(spark, source_dir, "customer_master"))
