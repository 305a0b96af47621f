"""Building the star schema: the sales fact and the four dimensions.

``build_*`` functions are pure DataFrame transforms over source DataFrames.
The ``load_*`` jobs read the operational tables by catalog name, run the
transform, append to the target table and report rows read, joined and
written.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starload.functions.dates import date_key
from starload.functions.measures import extended_price, profit
from starload.operators.joins import sized_broadcast
from starload.operators.mapping import add_computed_columns, apply_mapping
from starload.schemas import (CUSTOMER_DIM, DATE_DIM, PRODUCT_DIM, SALES_ORDER_FACT,
                              SOURCE_TABLES, SUPPLIER_DIM)
from starload.session import run_database
from starload.sources.tables import register_source_tables, scan_catalog_table
from starload.sources.warehouse import (create_table, insert_rows, observed_count,
                                        read_declared, replace_table)

log = logging.getLogger(__name__)

# The sales fact in SQL (DuckDB dialect), shared by the checks of every job
# built on the fact.
SALES_FACT_SQL = """
SELECT o.order_id,
       CAST(trunc(o.site_id) AS BIGINT) AS site_id,
       o.order_date,
       strftime(o.order_date, '%Y%m%d') AS date_key,
       o.ship_mode,
       d.line_id, d.line_number, d.quantity, d.product_id,
       CAST(d.unit_price AS DECIMAL(10,2)) AS unit_price,
       CAST(d.discount AS DECIMAL(10,2)) AS discount,
       CAST(d.supply_cost AS DECIMAL(10,2)) AS supply_cost,
       CAST(d.tax AS DECIMAL(10,2)) AS tax,
       CAST(round_even(d.quantity * d.unit_price, 2) AS DECIMAL(10,2)) AS extended_price,
       CAST(round_even(d.quantity * (d.unit_price - d.supply_cost), 2) AS DECIMAL(10,2)) AS profit
FROM sales_order o JOIN sales_order_detail d ON o.order_id = d.order_id
"""

CUSTOMER_DIM_SQL = """
SELECT CAST(trunc(c.cust_id) AS BIGINT) AS cust_id, c.name, c.mktsegment,
       CAST(trunc(s.site_id) AS BIGINT) AS site_id, s.address, s.city, s.state, s.country, s.phone
FROM customer_site s JOIN customer_master c ON s.cust_id = c.cust_id
"""

PRODUCT_DIM_SQL = """
SELECT p.product_id, p.name, p.supplier_id, p.category_id, p.quantity_per_unit,
       CAST(p.unit_price AS DECIMAL(10,0)) AS unit_price, k.category_name, k.description,
       k.image_url
FROM product p JOIN product_category k ON p.category_id = k.category_id
"""

SUPPLIER_DIM_SQL = """
SELECT supplier_id, name, address, city, state, country, phone FROM supplier_master
"""

DATE_DIM_SQL = """
SELECT strftime(d, '%Y%m%d') AS date_key, CAST(year(d) AS INT) AS year,
       CAST(month(d) AS INT) AS month, CAST(day(d) AS INT) AS day,
       strftime(d, '%B') AS monthname, strftime(d, '%A') AS weekday,
       CAST(dayofyear(d) AS INT) AS dayofyear, CAST(weekofyear(d) AS INT) AS weeknumber,
       CAST(dayofweek(d) + 1 AS INT) AS dayofweek
FROM (SELECT unnest(generate_series(min(CAST(order_date AS DATE)),
                                    max(CAST(order_date AS DATE)), INTERVAL 1 DAY)) AS d
      FROM sales_order)
"""


# Source column -> fact column and type, in the fact's declared order. Ids
# stored as double narrow toward zero; prices round half up to cents.
FACT_MAPPING = [
    ("order_id", "order_id", "bigint"),
    ("site_id", "site_id", "bigint"),
    ("order_date", "order_date", "timestamp_ntz"),
    ("date_key", "date_key", "string"),
    ("ship_mode", "ship_mode", "string"),
    ("line_id", "line_id", "bigint"),
    ("line_number", "line_number", "int"),
    ("quantity", "quantity", "int"),
    ("product_id", "product_id", "bigint"),
    ("unit_price", "unit_price", "decimal(10,2)"),
    ("discount", "discount", "decimal(10,2)"),
    ("supply_cost", "supply_cost", "decimal(10,2)"),
    ("tax", "tax", "decimal(10,2)"),
    ("extended_price", "extended_price", "decimal(10,2)"),
    ("profit", "profit", "decimal(10,2)"),
]

CUSTOMER_MAPPING = [
    ("cust_id", "cust_id", "bigint"),
    ("name", "name", "string"),
    ("mktsegment", "mktsegment", "string"),
    ("site_id", "site_id", "bigint"),
    ("address", "address", "string"),
    ("city", "city", "string"),
    ("state", "state", "string"),
    ("country", "country", "string"),
    ("phone", "phone", "string"),
]

PRODUCT_MAPPING = [
    ("product_id", "product_id", "bigint"),
    ("name", "name", "string"),
    ("supplier_id", "supplier_id", "bigint"),
    ("category_id", "category_id", "bigint"),
    ("quantity_per_unit", "quantity_per_unit", "int"),
    ("unit_price", "unit_price", "decimal(10,0)"),
    ("category_name", "category_name", "string"),
    ("description", "description", "string"),
    ("image_url", "image_url", "string"),
]

SUPPLIER_MAPPING = [
    ("supplier_id", "supplier_id", "bigint"),
    ("name", "name", "string"),
    ("address", "address", "string"),
    ("city", "city", "string"),
    ("state", "state", "string"),
    ("country", "country", "string"),
    ("phone", "phone", "string"),
]

ORDER_COLUMNS = ("order_id", "site_id", "order_date", "ship_mode")
LINE_COLUMNS = ("order_id", "line_id", "line_number", "quantity", "product_id",
                "unit_price", "discount", "supply_cost", "tax")


def join_orders_lines(orders: DataFrame, lines: DataFrame, keep_orders: tuple = (),
                      keep_lines: tuple = ()) -> DataFrame:
    """Order headers joined to their lines on ``order_id`` (inner).

    Unmatched and null keys drop; repeated rows on either side multiply.
    Both sides are projected to the columns the fact needs (plus any
    ``keep_*`` columns) before the shuffle, and the null-key filter Catalyst
    infers reaches both scans.
    """
    o = orders.select(*ORDER_COLUMNS, *keep_orders)
    d = lines.select(*LINE_COLUMNS, *keep_lines)
    return o.join(d, "order_id", "inner")


def fact_from_joined(joined: DataFrame, keep: tuple = ()) -> DataFrame:
    """Derive both measures and the date key, then map to the fact columns
    (followed by the ``keep`` columns, unchanged)."""
    derived = add_computed_columns(joined, {
        "extended_price": extended_price("quantity", "unit_price"),
        "profit": profit("quantity", "unit_price", "supply_cost"),
        "date_key": date_key("order_date"),
    })
    extra = [(k, k, derived.schema[k].dataType.simpleString()) for k in keep]
    return apply_mapping(derived, FACT_MAPPING + extra)


def build_sales_fact(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """The sales fact: one row per (order row, line row) with equal order_id."""
    return fact_from_joined(join_orders_lines(orders, lines))


def build_customer_dim(sites: DataFrame, customers: DataFrame) -> DataFrame:
    """Customer dimension at site grain: each site joined to its customer.

    Sites and customers both grow with the data, so they are joined by a
    shuffle on ``cust_id`` (or a broadcast, if adaptive execution finds the
    customer side small at run time).
    """
    s = sites.select("site_id", "cust_id", "address", "city", "state", "country", "phone")
    c = customers.select("cust_id", "name", "mktsegment")
    return apply_mapping(s.join(c, "cust_id", "inner"), CUSTOMER_MAPPING)


def build_product_dim(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product dimension: products joined to their category; price in whole units."""
    p = products.select("product_id", "name", "supplier_id", "category_id",
                        "quantity_per_unit", "unit_price")
    k = categories.select("category_id", "category_name", "description", "image_url")
    return apply_mapping(p.join(sized_broadcast(k), "category_id", "inner"), PRODUCT_MAPPING)


def build_supplier_dim(suppliers: DataFrame) -> DataFrame:
    """Supplier dimension: the supplier rows under target names."""
    return apply_mapping(suppliers, SUPPLIER_MAPPING)


def order_day_bounds(orders: DataFrame) -> tuple[dt.date, dt.date] | None:
    """Earliest and latest calendar day of any non-null order_date."""
    row = orders.agg(F.min(F.to_date("order_date")).alias("lo"),
                     F.max(F.to_date("order_date")).alias("hi")).collect()[0]
    return None if row["lo"] is None else (row["lo"], row["hi"])


def calendar(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    """One row per day from ``first`` to ``last`` inclusive, in date_dim form.

    Days are generated by ``spark.range`` so the rows are produced in
    parallel; week numbers are ISO-8601, ``dayofweek`` counts Sunday as 1.
    """
    n = (last - first).days + 1
    d = F.date_add(F.lit(first), F.col("id").cast("int"))
    days = spark.range(n).select(d.alias("d"))
    return days.select(
        F.date_format("d", "yyyyMMdd").alias("date_key"),
        F.year("d").alias("year"),
        F.month("d").alias("month"),
        F.dayofmonth("d").alias("day"),
        F.date_format("d", "MMMM").alias("monthname"),
        F.date_format("d", "EEEE").alias("weekday"),
        F.dayofyear("d").alias("dayofyear"),
        F.weekofyear("d").alias("weeknumber"),
        F.dayofweek("d").alias("dayofweek"),
    )


def build_date_dim(spark: SparkSession, orders: DataFrame) -> DataFrame:
    """Date dimension over the order period, with no gaps."""
    bounds = order_day_bounds(orders)
    if bounds is None:
        return spark.createDataFrame([], DATE_DIM.struct)
    return calendar(spark, *bounds)


# ---------------------------------------------------------------- load jobs


@dataclass
class LoadReport:
    """Row counts of one load, gathered while it ran."""
    target: str
    counts: dict[str, int] = field(default_factory=dict)

    def as_rows(self) -> list[tuple[str, int]]:
        return list(self.counts.items())


def observe_count(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def source_database(spark: SparkSession, source_dir: str,
                    names: tuple[str, ...] = SOURCE_TABLES) -> str:
    """Register the operational extract under ``source_dir`` (the tables in
    ``names``) as a new catalog database and return its name."""
    db = run_database(spark, "salesdb")
    register_source_tables(spark, source_dir, db, names)
    return db


ORDER_TABLES = ("sales_order", "sales_order_detail")


def run_fact_load(spark: SparkSession, source_db: str, target_db: str) -> LoadReport:
    """Full load: append every fact row to ``target_db.sales_order_fact``."""
    lines, lines_obs = observe_count(scan_catalog_table(spark, source_db, "sales_order_detail"),
                                      "lines_read")
    orders, orders_obs = observe_count(scan_catalog_table(spark, source_db, "sales_order"),
                                        "orders_read")
    joined, joined_obs = observe_count(join_orders_lines(orders, lines), "rows_joined")
    fact = fact_from_joined(joined)
    target = create_table(spark, target_db, SALES_ORDER_FACT, replace=False)
    written = insert_rows(fact, target)
    report = LoadReport("sales_order_fact", {
        "lines_read": observed_count(lines_obs),
        "orders_read": observed_count(orders_obs),
        "rows_joined": observed_count(joined_obs),
        "rows_written": observed_count(written),
    })
    log.info("sales_order_fact load: %s", report.counts)
    return report


def _dimension_load(spark: SparkSession, target_db: str, spec, df: DataFrame,
                    replace: bool) -> LoadReport:
    if replace:
        written = replace_table(df, target_db, spec)
    else:
        written = insert_rows(df, create_table(spark, target_db, spec, replace=False))
    report = LoadReport(spec.name, {"rows_written": observed_count(written)})
    log.info("%s load: %s", spec.name, report.counts)
    return report


def run_customer_dim_load(spark, source_db, target_db, replace=False) -> LoadReport:
    sites, s_obs = observe_count(scan_catalog_table(spark, source_db, "customer_site"),
                                  "sites_read")
    cust, c_obs = observe_count(scan_catalog_table(spark, source_db, "customer_master"),
                                 "customers_read")
    dim, j_obs = observe_count(build_customer_dim(sites, cust), "rows_joined")
    report = _dimension_load(spark, target_db, CUSTOMER_DIM, dim, replace)
    report.counts = {"sites_read": observed_count(s_obs),
                     "customers_read": observed_count(c_obs),
                     "rows_joined": observed_count(j_obs), **report.counts}
    return report


def run_product_dim_load(spark, source_db, target_db, replace=False) -> LoadReport:
    dim = build_product_dim(scan_catalog_table(spark, source_db, "product"),
                            scan_catalog_table(spark, source_db, "product_category"))
    return _dimension_load(spark, target_db, PRODUCT_DIM, dim, replace)


def run_supplier_dim_load(spark, source_db, target_db, replace=False) -> LoadReport:
    dim = build_supplier_dim(scan_catalog_table(spark, source_db, "supplier_master"))
    return _dimension_load(spark, target_db, SUPPLIER_DIM, dim, replace)


def run_date_dim_load(spark, source_db, target_db, replace=True) -> LoadReport:
    dim = build_date_dim(spark, scan_catalog_table(spark, source_db, "sales_order"))
    return _dimension_load(spark, target_db, DATE_DIM, dim, replace)


# ------------------------------------------------- jobs over a source folder


def load_sales_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full fact load from the extract in ``source_dir``; returns the table."""
    src = source_database(spark, source_dir, ORDER_TABLES)
    tgt = run_database(spark, "star")
    run_fact_load(spark, src, tgt)
    return read_declared(spark, tgt, SALES_ORDER_FACT)


def load_customer_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    src = source_database(spark, source_dir, ("customer_site", "customer_master"))
    tgt = run_database(spark, "star")
    run_customer_dim_load(spark, src, tgt)
    return read_declared(spark, tgt, CUSTOMER_DIM)


def load_product_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    src = source_database(spark, source_dir, ("product", "product_category"))
    tgt = run_database(spark, "star")
    run_product_dim_load(spark, src, tgt)
    return read_declared(spark, tgt, PRODUCT_DIM)


def load_supplier_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    src = source_database(spark, source_dir, ("supplier_master",))
    tgt = run_database(spark, "star")
    run_supplier_dim_load(spark, src, tgt)
    return read_declared(spark, tgt, SUPPLIER_DIM)


def build_date_dim_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace ``date_dim`` with the calendar of the order period."""
    src = source_database(spark, source_dir, ("sales_order",))
    tgt = run_database(spark, "star")
    run_date_dim_load(spark, src, tgt)
    return read_declared(spark, tgt, DATE_DIM)
