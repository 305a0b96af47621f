"""Single-operator jobs over the extract.

Each job exercises one building block of the loads on the real tables (a
scan, a sink, a mapping, a join, a scalar function, a slice or a state
update) so it can be run, timed and checked on its own. The ``*_SQL``
constants state each result in SQL over the source tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.casts import cast_numeric as narrow
from starload.functions.dates import date_key as date_key_of
from starload.functions.dates import date_parts as date_parts_of
from starload.functions.dates import day_range
from starload.functions.measures import extended_price as extended_price_of
from starload.functions.measures import profit as profit_of
from starload.functions.measures import round_half_even as bround_of
from starload.operators.filters import filter_partition as keep_partition
from starload.operators.filters import slice_days
from starload.operators.joins import join_inner_keys as join_keeping_keys
from starload.operators.joins import sized_broadcast
from starload.operators.mapping import add_computed_columns as add_columns
from starload.operators.mapping import apply_mapping as map_columns
from starload.operators.mapping import select_fields as pick_fields
from starload.plans.incremental import FACT_TARGET, checkpoint_store, run_daily_fact_load
from starload.plans.reports import sales_fact
from starload.plans.star import (ORDER_TABLES, SALES_FACT_SQL, build_customer_dim, build_date_dim,
                                 build_product_dim, build_supplier_dim, run_customer_dim_load, run_date_dim_load,
                                 run_fact_load, run_product_dim_load, run_supplier_dim_load,
                                 source_database)
from starload.schemas import PRODUCT_DIM, STAR_TABLES
from starload.session import run_database, run_folder
from starload.sources.files import read_csv_text, read_parquet, write_csv, write_parquet
from starload.sources.tables import read_table, scan_catalog_table as scan_by_name
from starload.sources.warehouse import create_star_tables as declare_star_tables
from starload.sources.warehouse import create_table, insert_rows, qualified

# ------------------------------------------------------------------ scans

SCAN_CATALOG_TABLE_SQL = "SELECT * FROM sales_order"


def scan_catalog_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the order headers by catalog name."""
    return scan_by_name(spark, source_database(spark, source_dir, ("sales_order",)),
                        "sales_order")


# ------------------------------------------------------------------ sinks

SINK_PARQUET_PARTITIONED_SQL = "SELECT * FROM flight_csv"


def sink_parquet_partitioned(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append the flight rows as Snappy Parquet partitioned by yr, a large year
    in several files, and read them back."""
    flights = read_table(spark, source_dir, "flight_csv")
    out = run_folder(spark, "flights-by-year")
    write_parquet(flights, out, ["yr"], mode="append", compression="snappy",
                  files_per_partition=None)
    return read_parquet(spark, out).select(*flights.columns)


SINK_CSV_SINGLE_FILE_SQL = """
SELECT CAST(cust_id AS VARCHAR) AS cust_id, name, mktsegment FROM customer_master
"""


def sink_csv_single_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append customers as one header CSV file and read it back as text."""
    customers = read_table(spark, source_dir, "customer_master")
    out = run_folder(spark, "customers-csv")
    write_csv(customers, out, files=1, mode="append")
    return read_csv_text(spark, out, customers.columns)


SINK_CATALOG_TABLE_SQL = """
SELECT product_id, name, supplier_id, category_id, quantity_per_unit,
       CAST(unit_price AS DECIMAL(10,0)) AS unit_price, NULL AS category_name,
       NULL AS description, NULL AS image_url
FROM product
"""


def sink_catalog_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append products to product_dim by column name; the category columns
    have no input and are filled with NULL."""
    db = run_database(spark, "star")
    table = create_table(spark, db, PRODUCT_DIM)
    insert_rows(read_table(spark, source_dir, "product"), table)
    return spark.table(table)


REPARTITION_BY_COLUMNS_SQL = SALES_FACT_SQL


def repartition_by_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the fact by ship mode and read it back. Rows of a mode are brought
    together first, so each folder gets few files; a large mode is split."""
    fact, out = sales_fact(spark, source_dir), run_folder(spark, "fact-by-mode")
    write_parquet(fact, out, ["ship_mode"], files_per_partition=None)
    return read_parquet(spark, out, fact.schema).select(*fact.columns)


# --------------------------------------------------------- star tables

CREATE_STAR_TABLES_SQL = """
SELECT 'product_dim' AS table_name, 9 AS column_count, CAST(count(*) AS BIGINT) AS row_count
FROM product p JOIN product_category k ON p.category_id = k.category_id
UNION ALL SELECT 'supplier_dim', 7, CAST(count(*) AS BIGINT) FROM supplier_master
UNION ALL SELECT 'customer_dim', 9, CAST(count(*) AS BIGINT)
FROM customer_site s JOIN customer_master c ON s.cust_id = c.cust_id
UNION ALL SELECT 'sales_order_fact', 15, CAST(count(*) AS BIGINT)
FROM sales_order o JOIN sales_order_detail d ON o.order_id = d.order_id
UNION ALL SELECT 'date_dim', 9, CAST(date_diff('day', min(CAST(order_date AS DATE)),
                                               max(CAST(order_date AS DATE))) + 1 AS BIGINT)
FROM sales_order
"""


def create_star_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recreate the five star tables and load them; report each table's
    column and row counts as read through the catalog."""
    src = source_database(spark, source_dir)
    db = run_database(spark, "star")
    declare_star_tables(spark, db, "plain")
    run_supplier_dim_load(spark, src, db)
    run_product_dim_load(spark, src, db)
    run_customer_dim_load(spark, src, db)
    run_date_dim_load(spark, src, db, replace=False)
    run_fact_load(spark, src, db)
    frames = []
    for spec in STAR_TABLES:
        t = spark.table(qualified(db, spec.name))
        frames.append(t.agg(F.lit(spec.name).alias("table_name"),
                            F.lit(len(t.columns)).cast("int").alias("column_count"),
                            F.count(F.lit(1)).alias("row_count")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ----------------------------------------------------- mapping and columns

APPLY_MAPPING_SQL = """
SELECT CAST(trunc(site_id) AS BIGINT) AS site_id, CAST(trunc(cust_id) AS BIGINT) AS cust_id,
       city AS site_city, phone
FROM customer_site
"""


def apply_mapping(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sites renamed and narrowed by a mapping; unmapped columns dropped."""
    return map_columns(read_table(spark, source_dir, "customer_site"), [
        ("SITE_ID", "double", "site_id", "bigint"),
        ("CUST_ID", "double", "cust_id", "bigint"),
        ("CITY", "string", "site_city", "string"),
        ("PHONE", "string", "phone", "string"),
    ])


SELECT_FIELDS_SQL = "SELECT ship_mode, order_id, order_date FROM sales_order"


def select_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listed columns in list order; the absent date_key is skipped."""
    return pick_fields(read_table(spark, source_dir, "sales_order"),
                       ["ship_mode", "order_id", "date_key", "order_date"])


ADD_COMPUTED_COLUMNS_SQL = """
SELECT *, CAST(round_even(quantity * unit_price, 2) AS DECIMAL(10,2)) AS extended_price,
       CAST(round_even(quantity * (unit_price - supply_cost), 2) AS DECIMAL(10,2)) AS profit
FROM sales_order_detail
"""


def add_computed_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines with both money measures appended."""
    return add_columns(read_table(spark, source_dir, "sales_order_detail"), {
        "extended_price": extended_price_of(), "profit": profit_of()})


FILTER_PARTITION_SQL = "SELECT * FROM flight_csv WHERE yr = 2015"


def filter_partition(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flights of one year, the year given as text."""
    return keep_partition(read_table(spark, source_dir, "flight_csv"), "yr", "2015")


SQL_TRANSFORM_SQL = SALES_FACT_SQL

# The fact's columns, from order lines that carry their order's columns.
FACT_DERIVATION = """
SELECT order_id,
       CAST(site_id AS BIGINT) AS site_id,
       order_date,
       date_format(order_date, 'yyyyMMdd') AS date_key,
       ship_mode,
       line_id,
       line_number,
       quantity,
       product_id,
       CAST(unit_price AS DECIMAL(10,2)) AS unit_price,
       CAST(discount AS DECIMAL(10,2)) AS discount,
       CAST(supply_cost AS DECIMAL(10,2)) AS supply_cost,
       CAST(tax AS DECIMAL(10,2)) AS tax,
       CAST(bround(quantity * unit_price, 2) AS DECIMAL(10,2)) AS extended_price,
       CAST(bround(quantity * (unit_price - supply_cost), 2) AS DECIMAL(10,2)) AS profit
FROM {lines}
"""


def run_sql(sql_text: str, **frames: DataFrame) -> DataFrame:
    """Run SQL over DataFrames passed by name (``{name}`` in the text)."""
    spark = next(iter(frames.values())).sparkSession
    return spark.sql(sql_text, **frames)


def sql_transform(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order lines joined to their orders, then derived by SQL text."""
    orders = read_table(spark, source_dir, "sales_order")
    lines = read_table(spark, source_dir, "sales_order_detail")
    return run_sql(FACT_DERIVATION, lines=orders.join(lines, "order_id"))


# ------------------------------------------------------------------ joins

JOIN_INNER_KEYS_SQL = """
SELECT o.*, d.line_id, d.line_number, d.order_id AS right_order_id, d.product_id, d.quantity,
       d.unit_price, d.discount, d.supply_cost, d.tax
FROM sales_order o JOIN sales_order_detail d ON o.order_id = d.order_id
"""


def join_inner_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders joined to lines keeping both keys (the line's as right_order_id)."""
    return join_keeping_keys(read_table(spark, source_dir, "sales_order"),
                             read_table(spark, source_dir, "sales_order_detail"),
                             ["order_id"], ["order_id"])


JOIN_STAR_BROADCAST_SQL = f"""
WITH fact AS ({SALES_FACT_SQL})
SELECT f.order_id, f.line_id, f.product_id, f.site_id, f.date_key, f.extended_price,
       c.mktsegment, p.category_name, p.supplier_name, d.weekday
FROM fact f
JOIN (SELECT CAST(trunc(s.site_id) AS BIGINT) AS site_id, c.mktsegment
      FROM customer_site s JOIN customer_master c ON s.cust_id = c.cust_id) c
  ON f.site_id = c.site_id
JOIN (SELECT p.product_id, k.category_name, s.name AS supplier_name FROM product p
      JOIN product_category k ON p.category_id = k.category_id
      JOIN supplier_master s ON p.supplier_id = s.supplier_id) p ON f.product_id = p.product_id
JOIN (SELECT strftime(d, '%Y%m%d') AS date_key, dayname(d) AS weekday
      FROM (SELECT unnest(generate_series(min(CAST(order_date AS DATE)),
            max(CAST(order_date AS DATE)), INTERVAL 1 DAY)) AS d FROM sales_order)) d
  ON f.date_key = d.date_key
"""


def join_star_broadcast(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact joined to its dimensions with each dimension copied to every
    task (after a size check), so the fact itself is never shuffled."""
    fact = sales_fact(spark, source_dir)
    cdim = build_customer_dim(read_table(spark, source_dir, "customer_site"),
                              read_table(spark, source_dir, "customer_master"))
    pdim = build_product_dim(read_table(spark, source_dir, "product"),
                             read_table(spark, source_dir, "product_category"))
    sdim = build_supplier_dim(read_table(spark, source_dir, "supplier_master")) \
        .select("supplier_id", F.col("name").alias("supplier_name"))
    ddim = build_date_dim(spark, read_table(spark, source_dir, "sales_order"))
    products = pdim.select("product_id", "category_name", "supplier_id") \
        .join(sized_broadcast(sdim), "supplier_id").drop("supplier_id")
    out = (fact.join(sized_broadcast(cdim.select("site_id", "mktsegment")), "site_id")
           .join(sized_broadcast(products), "product_id")
           .join(sized_broadcast(ddim.select("date_key", "weekday")), "date_key"))
    return out.select("order_id", "line_id", "product_id", "site_id", "date_key",
                      "extended_price", "mktsegment", "category_name", "supplier_name", "weekday")


# ------------------------------------------------------------- aggregates

COUNT_ROWS_SQL = "SELECT CAST(count(*) AS BIGINT) AS row_count FROM sales_order_detail"


def count_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "sales_order_detail").agg(
        F.count(F.lit(1)).alias("row_count"))


# -------------------------------------------------------- scalar functions

EXTENDED_PRICE_SQL = """
SELECT line_id, CAST(round_even(quantity * unit_price, 2) AS DECIMAL(10,2)) AS extended_price
FROM sales_order_detail
"""


def extended_price(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "sales_order_detail").select(
        "line_id", extended_price_of().alias("extended_price"))


PROFIT_SQL = """
SELECT line_id, CAST(round_even(quantity * (unit_price - supply_cost), 2) AS DECIMAL(10,2))
       AS profit
FROM sales_order_detail
"""


def profit(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "sales_order_detail").select(
        "line_id", profit_of().alias("profit"))


ROUND_HALF_EVEN_SQL = """
SELECT line_id, CAST(round_even(unit_price, 2) AS DECIMAL(13,2)) AS unit_price_cents,
       CAST(round_even(supply_cost, 2) AS DECIMAL(13,2)) AS supply_cost_cents
FROM sales_order_detail
"""


def round_half_even(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prices rounded to cents with ties going to the even digit."""
    lines = read_table(spark, source_dir, "sales_order_detail")
    return lines.select("line_id",
                        bround_of("unit_price").cast("decimal(13,2)").alias("unit_price_cents"),
                        bround_of("supply_cost").cast("decimal(13,2)").alias("supply_cost_cents"))


CAST_NUMERIC_SQL = """
SELECT CAST(trunc(site_id) AS BIGINT) AS site_id, CAST(trunc(cust_id) AS BIGINT) AS cust_id
FROM customer_site
"""


def cast_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    """Site and customer ids narrowed from double to whole numbers."""
    sites = read_table(spark, source_dir, "customer_site")
    return sites.select(narrow("site_id", "bigint").alias("site_id"),
                        narrow("cust_id", "bigint").alias("cust_id"))

DATE_KEY_SQL = "SELECT order_id, strftime(order_date, '%Y%m%d') AS date_key FROM sales_order"


def date_key(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "sales_order").select(
        "order_id", date_key_of("order_date").alias("date_key"))


DATE_PARTS_SQL = """
SELECT order_id, CAST(year(order_date) AS INT) AS year, CAST(month(order_date) AS INT) AS month,
       CAST(day(order_date) AS INT) AS day
FROM sales_order
"""


def date_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "sales_order").select(
        "order_id", *[c.alias(n) for n, c in date_parts_of("order_date").items()])


# ------------------------------------------------------------ incremental

INCREMENTAL_SLICE_SQL = """
SELECT * FROM sales_order
WHERE order_date >= TIMESTAMP '2016-03-01' AND order_date < TIMESTAMP '2016-03-02'
"""


def incremental_slice(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order rows of the stored checkpoint day."""
    store = checkpoint_store(spark, run_database(spark, "state"), source_dir)
    lo, hi = day_range(store.next_day(FACT_TARGET))
    return slice_days(read_table(spark, source_dir, "sales_order"), "order_date", lo, hi)


INCREMENTAL_ADVANCE_SQL = """
SELECT table_name,
       CASE WHEN table_name = 'sales_order_fact' THEN '2016-03-02 00:00:00' ELSE checkpoint END
         AS checkpoint,
       CASE WHEN table_name = 'sales_order_fact' THEN '2016-03-01 00:00:00'
            ELSE last_checkpoint END AS last_checkpoint,
       status
FROM etl_checkpoint
"""


def incremental_advance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the checkpoint day, then show every target's current checkpoint."""
    src = source_database(spark, source_dir, ORDER_TABLES)
    db = run_database(spark, "star")
    store = checkpoint_store(spark, db, source_dir)
    run_daily_fact_load(spark, src, db, store)
    return store.current()
