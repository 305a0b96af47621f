"""Data-quality checks: declared constraints, bad rows, copies, profiles, skew.

Every check is an aggregation computed in one pass per table, with partial
aggregation before the shuffle. Per-column results are produced by turning
columns into rows (``unpivot``) so a table of any width costs one job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.functions.casts import value_text
from starload.functions.dates import midnight
from starload.operators.joins import sized_broadcast
from starload.schemas import TableSpec

CHECK_SCHEMA = "table_name string, column_name string, check_name string, violations bigint"


def constraint_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows breaking ``spec``'s declared rules, one row per rule (zeros kept).

    * ``primary_key``: rows whose key is null or shared with another row;
    * ``not_null``: null values in a ``NOT NULL`` column;
    * ``width``: non-null text longer than the declared ``varchar(n)``,
      counted in characters, spaces included.
    """
    spark = df.sparkSession
    aggs, labels = [], []
    for c in spec.columns:
        if c.not_null:
            aggs.append(F.count_if(F.col(c.name).isNull()))
            labels.append((c.name, "not_null"))
        if c.width is not None:
            aggs.append(F.count_if(F.length(F.col(c.name)) > c.width))
            labels.append((c.name, "width"))
    parts = []
    if aggs:
        row = df.agg(*[a.alias(f"c{i}") for i, a in enumerate(aggs)])
        stacked = row.select(F.explode(F.array(*[
            F.struct(F.lit(col).alias("column_name"), F.lit(check).alias("check_name"),
                     F.col(f"c{i}").cast("bigint").alias("violations"))
            for i, (col, check) in enumerate(labels)])).alias("s")).select("s.*")
        parts.append(stacked)
    if spec.key:
        per_key = df.groupBy(spec.key).agg(F.count(F.lit(1)).alias("n"))
        dup = per_key.agg(F.coalesce(F.sum(F.when(F.col(spec.key).isNull() | (F.col("n") > 1),
                                                  F.col("n"))), F.lit(0))
                          .cast("bigint").alias("violations"))
        parts.append(dup.select(F.lit(spec.key).alias("column_name"),
                                F.lit("primary_key").alias("check_name"), "violations"))
    if not parts:
        return spark.createDataFrame([], CHECK_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(F.lit(spec.name).alias("table_name"), "column_name", "check_name",
                      "violations")


# ---------------------------------------------------------- bad order lines

LINE_RULES = ("missing_order_id", "unknown_order", "missing_product_id", "unknown_product",
              "missing_quantity", "missing_unit_price", "missing_supply_cost")


def check_order_lines(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Every line row with ``reasons``: the rules it fails, in rule order.

    Lines with a null key skip the lookup join entirely, so a mass of null
    keys never lands in one join task; the order lookup shuffles on the key
    and the product lookup is broadcast when the product list is small.
    Orders come last, so that their ids meet all lines in one join: beside a
    few lines alone, many millions of ids would share a task.
    """
    order_ids = (orders.select("order_id").where(F.col("order_id").isNotNull()).distinct()
                 .withColumn("__order_found", F.lit(True)))
    product_ids = (products.select("product_id").where(F.col("product_id").isNotNull())
                   .distinct().withColumn("__product_found", F.lit(True)))
    cols = lines.columns
    with_product = (lines.where(F.col("product_id").isNotNull())
                    .join(sized_broadcast(product_ids), "product_id", "left")
                    .unionByName(lines.where(F.col("product_id").isNull())
                                 .withColumn("__product_found", F.lit(None).cast("boolean"))))
    with_both = (with_product.where(F.col("order_id").isNotNull())
                 .join(order_ids, "order_id", "left")
                 .unionByName(with_product.where(F.col("order_id").isNull())
                              .withColumn("__order_found", F.lit(None).cast("boolean"))))
    rules = [
        F.col("order_id").isNull(),
        F.col("order_id").isNotNull() & F.col("__order_found").isNull(),
        F.col("product_id").isNull(),
        F.col("product_id").isNotNull() & F.col("__product_found").isNull(),
        F.col("quantity").isNull(),
        F.col("unit_price").isNull(),
        F.col("supply_cost").isNull(),
    ]
    reasons = F.array_compact(F.array(*[F.when(r, F.lit(name))
                                        for r, name in zip(rules, LINE_RULES)]))
    return with_both.select(*cols, reasons.alias("reasons"))


def split_order_lines(lines: DataFrame, orders: DataFrame, products: DataFrame
                      ) -> tuple[DataFrame, DataFrame]:
    """(lines passing every rule, failing lines with reasons)."""
    checked = check_order_lines(lines, orders, products)
    bad = checked.where(F.size("reasons") > 0)
    good = checked.where(F.size("reasons") == 0).drop("reasons")
    return good, bad


# ----------------------------------------------------- orders without lines

def orders_lacking_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Order ids (non-null) named by no line, with their number of order rows."""
    per_order = (orders.where(F.col("order_id").isNotNull())
                 .groupBy("order_id").agg(F.count(F.lit(1)).alias("order_rows")))
    # Deduplicated before the shuffle: one row per order id and map task.
    line_orders = lines.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    return per_order.join(line_orders, "order_id", "left_anti")


# --------------------------------------------------------- late order rows

def late_rows(orders: DataFrame, min_days: int = 2) -> DataFrame:
    """Order rows written at least ``min_days`` after midnight of their day.

    ``days_late`` is the whole days from that midnight to ``updated_at``.
    """
    days_late = F.timestamp_diff("DAY", midnight("order_date"), F.col("updated_at"))
    return (orders.where(F.col("order_date").isNotNull())
            .select("order_id", "order_date", "updated_at",
                    days_late.cast("int").alias("days_late"))
            .where(F.col("days_late") >= min_days))


# ------------------------------------------------------- copies and keys

def copy_report(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, distinct whole rows (nulls equal), distinct and null first-column keys."""
    key = df.columns[0]
    return df.agg(
        F.lit(table_name).alias("table_name"),
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct(F.struct(*df.columns)).alias("distinct_rows"),
        F.countDistinct(F.col(key)).alias("distinct_keys"),
        F.count_if(F.col(key).isNull()).alias("null_keys"))


# ------------------------------------------------------------ column profile

def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: rows, nulls, distinct non-null values and empty strings.

    Columns become rows of (column, value as text, is-text flag), so the
    distinct counts of every column come out of one two-level aggregation;
    text is compared exactly. A value's text form is unique to its value for
    each type, so counting distinct texts counts distinct values.
    """
    text_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    cells = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 value_text(F.col(f"`{c}`")).alias("value"),
                 F.lit(c in text_cols).alias("is_text"))
        for c in df.columns])).alias("cell")).select("cell.*")
    prof = (cells.groupBy("column_name")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_if(F.col("value").isNull()).alias("null_count"),
                 F.countDistinct("value").alias("distinct_count"),
                 F.count_if(F.col("is_text") & (F.col("value") == "")).alias("empty_count")))
    return prof.select(F.lit(table_name).alias("table_name"), "column_name", "row_count",
                       "null_count", "distinct_count", "empty_count")


# ------------------------------------------------------------- key skew

def heaviest_keys(df: DataFrame, column: str, label: str, n: int = 5) -> DataFrame:
    """The ``n`` most frequent non-null values of a key column.

    Counting is a partial aggregation; picking the top ``n`` is a
    distributed top-k (each partition keeps its best ``n``), and the table's
    row count is a scalar subquery evaluated once.
    """
    counts = (df.where(F.col(column).isNotNull()).groupBy(column)
              .agg(F.count(F.lit(1)).alias("rows")))
    top = counts.orderBy(F.col("rows").desc(), F.col(column).asc()).limit(n)
    total = df.agg(F.count(F.lit(1))).scalar()
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("rows").desc(), F.col(column).asc())))
    return ranked.select(F.lit(label).alias("key_column"), F.col("rank").cast("int"),
                         value_text(F.col(column)).alias("key_value"), "rows",
                         (F.col("rows") / total).alias("share"))
