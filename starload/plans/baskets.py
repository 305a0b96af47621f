"""Products that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.session import run_folder
from starload.sources.tables import read_table

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH items AS (
  SELECT DISTINCT d.order_id, d.product_id FROM sales_order_detail d
  SEMI JOIN sales_order o ON d.order_id = o.order_id WHERE d.product_id IS NOT NULL),
pairs AS (
  SELECT a.product_id, b.product_id AS companion_id, count(*) AS orders_together
  FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY 1, 2),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY orders_together DESC, companion_id) AS rank
  FROM pairs)
SELECT r.product_id, CAST(rank AS INT) AS rank, companion_id, CAST(orders_together AS BIGINT) AS orders_together,
       orders_together / (SELECT count(*) FROM items i WHERE i.product_id = r.product_id) AS share
FROM ranked r WHERE rank <= 5
"""


def companions(items: DataFrame, most: int = 5) -> DataFrame:
    """The ``most`` products that share the most orders with each product.

    ``items`` has one row per order and product. Pairs arise within an order,
    which holds a handful of products, and are counted before any product's
    pairs come together. It is read three times, so it should be stored.
    """
    other = items.select("order_id", F.col("product_id").alias("companion_id"))
    pairs = items.join(other, "order_id").where("product_id < companion_id") \
        .groupBy("product_id", "companion_id").agg(F.count("*").alias("orders_together"))
    both = pairs.unionByName(pairs.select(F.col("companion_id").alias("product_id"),
                                          F.col("product_id").alias("companion_id"), "orders_together"))
    best = Window.partitionBy("product_id").orderBy(F.desc("orders_together"), "companion_id")
    top = both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    orders = items.groupBy("product_id").agg(F.count("*").alias("orders"))
    return top.join(orders, "product_id").select(
        "product_id", "rank", "companion_id", "orders_together",
        (F.col("orders_together") / F.col("orders")).alias("share"))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five products most often bought in the same orders as each product."""
    lines = read_table(spark, source_dir, "sales_order_detail").where("product_id IS NOT NULL")
    orders = read_table(spark, source_dir, "sales_order").select("order_id")
    path = run_folder(spark, "order-items")
    lines.select("order_id", "product_id").distinct().join(orders, "order_id", "left_semi") \
        .write.parquet(path)
    return companions(spark.read.parquet(path))
