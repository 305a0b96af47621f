"""Customer sites as they were: a dimension with periods of validity.

The change log of delivery sites becomes one row per site and unbroken run of days
with the same attributes. Facts can then be joined to the customer and place their
site had on the day of the order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.operators.joins import sized_broadcast
from starload.plans.reports import sales_fact
from starload.plans.star import SALES_FACT_SQL
from starload.schemas import ColumnSpec, TableSpec
from starload.session import run_database
from starload.sources.tables import read_table
from starload.sources.warehouse import read_declared, replace_table

SITE_ATTRIBUTES = ("cust_id", "address", "city", "state", "country", "phone")

CUSTOMER_HISTORY = TableSpec("customer_dim_history", tuple(ColumnSpec(*c) for c in (
    ("cust_id", "bigint"), ("name", "string"), ("mktsegment", "string"), ("site_id", "bigint"),
    ("address", "string"), ("city", "string"), ("state", "string"), ("country", "string"),
    ("phone", "string"), ("valid_from", "date"), ("valid_to", "date"))))

CUSTOMER_DIM_HISTORY_SQL = f"""
SELECT CAST(trunc(r.cust_id) AS BIGINT) AS cust_id, c.name, c.mktsegment,
       CAST(trunc(r.site_id) AS BIGINT) AS site_id, r.address, r.city, r.state, r.country, r.phone,
       r.day AS valid_from, r.until AS valid_to
FROM (
  SELECT *, lead(day) OVER (PARTITION BY site_id ORDER BY day) AS until
  FROM (
    SELECT *, lag(attributes) OVER (PARTITION BY site_id ORDER BY day) AS earlier
    FROM (
      SELECT *, CAST(updated_at AS DATE) AS day,
             concat_ws('|', {", ".join(f"coalesce('=' || {c}, '')" for c in SITE_ATTRIBUTES)}) AS attributes
      FROM customer_site_version
      QUALIFY row_number() OVER (PARTITION BY site_id, CAST(updated_at AS DATE)
                                 ORDER BY updated_at DESC, version_id DESC) = 1))
  WHERE earlier IS NULL OR attributes <> earlier) r
JOIN customer_master c ON r.cust_id = c.cust_id
"""

FACT_SITE_AS_OF_ORDER_SQL = f"""
WITH history AS ({CUSTOMER_DIM_HISTORY_SQL})
SELECT f.*, h.cust_id, h.name AS customer_name, h.mktsegment, h.city, h.state, h.country
FROM ({SALES_FACT_SQL}) f LEFT JOIN history h
  ON f.site_id = h.site_id AND CAST(f.order_date AS DATE) >= h.valid_from
  AND (h.valid_to IS NULL OR CAST(f.order_date AS DATE) < h.valid_to)
"""


def site_periods(versions: DataFrame) -> DataFrame:
    """One row per site and run of days with equal attributes.

    A site's state on a day is its newest version of that day. Versions that
    change nothing, and those replaced the same day, add no row.
    """
    newest = F.struct("updated_at", "version_id")
    state = F.struct(*SITE_ATTRIBUTES)
    days = versions.groupBy("site_id", F.to_date("updated_at").alias("valid_from")) \
        .agg(F.max_by(state, newest).alias("state"))
    by_day = Window.partitionBy("site_id").orderBy("valid_from")
    runs = days.withColumn("before", F.lag("state").over(by_day)) \
        .where("before IS NULL OR NOT state <=> before")
    return runs.select("site_id", "state.*", "valid_from",
                       F.lead("valid_from").over(by_day).alias("valid_to"))


def build_customer_history(versions: DataFrame, customers: DataFrame) -> DataFrame:
    """The periods of all sites with their customer's name and segment."""
    joined = site_periods(versions).join(customers.select("cust_id", "name", "mktsegment"), "cust_id")
    return joined.select(*[F.col(c.name).cast(c.type).alias(c.name) for c in CUSTOMER_HISTORY.columns])


def store_customer_history(spark: SparkSession, source_dir: str, database: str) -> DataFrame:
    """Bring the stored history up to the change log.

    The log keeps every version, so building the periods again closes open
    rows, keeps earlier ones, and changes nothing if nothing is new.
    """
    replace_table(build_customer_history(read_table(spark, source_dir, "customer_site_version"),
                                         read_table(spark, source_dir, "customer_master")),
                  database, CUSTOMER_HISTORY)
    return read_declared(spark, database, CUSTOMER_HISTORY)


def customer_dim_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return store_customer_history(spark, source_dir, run_database(spark, "star"))


def site_as_of_order(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Each fact row with the customer and place its site had on the order day.

    Rows whose day lies in no period of their site keep nulls there.
    """
    periods = history.select(F.col("site_id").alias("period_site"), "cust_id",
                             F.col("name").alias("customer_name"), "mktsegment", "city", "state",
                             "country", "valid_from", "valid_to")
    day = F.to_date("order_date")
    within = (F.col("site_id") == F.col("period_site")) & (day >= F.col("valid_from")) \
        & (F.col("valid_to").isNull() | (day < F.col("valid_to")))
    return fact.join(sized_broadcast(periods), within, "left") \
        .drop("period_site", "valid_from", "valid_to")


def fact_site_as_of_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return site_as_of_order(sales_fact(spark, source_dir), build_customer_history(
        read_table(spark, source_dir, "customer_site_version"),
        read_table(spark, source_dir, "customer_master")))
