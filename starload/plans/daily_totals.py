"""Stored daily sales totals, kept right by adding changes.

The totals are a log: a base, then for each set of order changes what it adds to each
day it touches. What changed orders had contributed is subtracted and their new
contribution added, so no day is recounted and no stored total rewritten; the totals of
a day are the sums of its entries. Each set of changes has a name and enters once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.measures import MONEY_TOTAL
from starload.operators.dedupe import latest_version
from starload.plans.incremental import changed_fact_rows, merge_order_changes

#: Sums that are null where no row has a value, and the types they are reported in.
MEASURES = {"quantity": "bigint", "extended_price": MONEY_TOTAL, "profit": MONEY_TOTAL}
COUNTS = ("orders", "lines", *[f"{m}_values" for m in MEASURES])


def contributions(fact: DataFrame, sign: int = 1) -> DataFrame:
    """What the fact's rows add to each day, or take from it with a ``sign`` of -1."""
    # An order's rows of a day are reduced first, which leaves one row per order to count.
    orders = fact.groupBy("date_key", "order_id").agg(
        F.count("*").alias("lines"),
        *[F.sum(m).alias(m) for m in MEASURES], *[F.count(m).alias(f"{m}_values") for m in MEASURES])
    days = orders.groupBy("date_key").agg(
        F.count("order_id").alias("orders"), *[F.sum(c).alias(c) for c in COUNTS[1:]],
        *[F.coalesce(F.sum(m), F.lit(0)).cast("decimal(38,2)").alias(m) for m in MEASURES])
    return days.select("date_key", *[(F.col(c) * sign).cast("bigint").alias(c) for c in COUNTS],
                       *[(F.col(m) * sign).cast("decimal(38,2)").alias(m) for m in MEASURES])


def _added(entries: DataFrame) -> DataFrame:
    return entries.groupBy("date_key").agg(
        *[F.sum(c).alias(c) for c in COUNTS],
        *[F.sum(m).cast("decimal(38,2)").alias(m) for m in MEASURES])


def read_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, lines, quantity, revenue and profit per ``date_key``, from the log."""
    days = _added(spark.read.parquet(folder)).where("lines > 0")
    return days.select("date_key", "orders", "lines", *[
        F.when(F.col(f"{m}_values") > 0, F.col(m)).cast(kind).alias(m) for m, kind in MEASURES.items()])


def enter(spark: SparkSession, folder: str, name: str, entries: DataFrame) -> None:
    """Add the entries of one set of changes, unless the log has them already."""
    path = f"{folder.rstrip('/')}/entry={name}"
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    if not mark.getFileSystem(spark._jsc.hadoopConfiguration()).exists(mark):
        entries.write.mode("overwrite").parquet(path)


def apply_order_changes(spark: SparkSession, table: str, folder: str, changed_orders: DataFrame,
                        lines: DataFrame, name: str) -> None:
    """Merge changed orders into the fact in ``table`` and into the totals in ``folder``.

    ``name`` stands for this set of changes. The totals get their entry before the fact
    is touched, so a run that stopped in between goes on with the fact, and repeating
    the whole changes nothing.
    """
    latest = latest_version(changed_orders, "order_id", "updated_at")
    current = spark.table(table)
    ids = latest.select("order_id")
    # Only two narrow columns of the whole fact are read to find the days concerned.
    days = [r[0] for r in current.select("order_id", "date_key").join(ids, "order_id", "left_semi")
            .select("date_key").distinct().collect()]
    held = F.col("date_key").isin([d for d in days if d is not None])
    if None in days:
        held = held | F.col("date_key").isNull()
    before = current.where(held).join(ids, "order_id", "left_semi")
    after = changed_fact_rows(latest, lines)
    changes = _added(contributions(before, -1).unionByName(contributions(after)))
    moved = F.lit(False)
    for column in (*COUNTS, *MEASURES):
        moved = moved | (F.col(column) != 0)
    enter(spark, folder, name, changes.where(moved))
    merge_order_changes(spark, table, changed_orders, lines, after)
