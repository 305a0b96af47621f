"""Checkpointed daily loads of the sales fact.

The checkpoint of a target is the next day to load. A daily load slices the
order headers to [day, day + 1) (rows with a time of day included), joins
the slice to the lines, and replaces that day's partition of the fact, so a
rerun after a stop never duplicates rows and other days stay untouched. Only
after the write succeeds is the checkpoint moved on by one day.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.dates import day_key, day_range, parse_checkpoint
from starload.operators.dedupe import latest_version
from starload.operators.filters import slice_days
from starload.operators.joins import sized_broadcast
from starload.plans import layout
from starload.plans.star import (CUSTOMER_DIM_SQL, DATE_DIM_SQL, ORDER_TABLES,
                                 PRODUCT_DIM_SQL, SALES_FACT_SQL, SUPPLIER_DIM_SQL, LoadReport,
                                 fact_from_joined, join_orders_lines, observe_count,
                                 run_customer_dim_load, run_date_dim_load, run_product_dim_load,
                                 run_supplier_dim_load, source_database)
from starload.schemas import SALES_ORDER_FACT
from starload.session import checkpointed, run_database, run_folder
from starload.sources.checkpoints import CheckpointStore
from starload.sources.claims import LEASE_SECONDS, Claim, Claimed
from starload.sources.tables import read_table, scan_catalog_table
from starload.sources.warehouse import (ensure_fact_table, observed_count, read_declared,
                                        replace_day, replace_days)

log = logging.getLogger(__name__)

FACT_TARGET = "sales_order_fact"
#: Days that a range load writes together. A stop repeats this many at most.
DAYS_PER_WRITE = 56

# Expected rows of the daily jobs for the stored checkpoint 2016-03-01, as SQL
# over the source tables.
DAILY_FACT_SQL = f"""
SELECT * FROM ({SALES_FACT_SQL})
WHERE order_date >= TIMESTAMP '2016-03-01 00:00:00' AND order_date < TIMESTAMP '2016-03-02 00:00:00'
"""

BACKFILL_FACT_SQL = f"""
SELECT * FROM ({SALES_FACT_SQL})
WHERE order_date >= TIMESTAMP '2016-03-01 00:00:00' AND order_date < TIMESTAMP '2016-03-15 00:00:00'
"""

STAGE_COUNTS_SQL = f"""
SELECT 'lines_read' AS stage, CAST(count(*) AS BIGINT) AS row_count FROM sales_order_detail
UNION ALL
SELECT 'orders_in_slice', CAST(count(*) AS BIGINT) FROM sales_order
WHERE order_date >= TIMESTAMP '2016-03-01' AND order_date < TIMESTAMP '2016-03-02'
UNION ALL SELECT 'rows_joined', CAST(count(*) AS BIGINT) FROM ({DAILY_FACT_SQL})
UNION ALL SELECT 'rows_written', CAST(count(*) AS BIGINT) FROM ({DAILY_FACT_SQL})
"""

RELOAD_LATE_DAYS_SQL = f"""
SELECT * FROM ({SALES_FACT_SQL})
WHERE CAST(order_date AS DATE) IN (
  SELECT DISTINCT CAST(order_date AS DATE) FROM sales_order
  WHERE updated_at > TIMESTAMP '2016-02-01 00:00:00'
    AND order_date < TIMESTAMP '2016-03-01 00:00:00')
"""

NIGHTLY_COUNTS_SQL = f"""
SELECT 'supplier_dim' AS target, CAST(count(*) AS BIGINT) AS rows_written
FROM ({SUPPLIER_DIM_SQL})
UNION ALL SELECT 'product_dim', CAST(count(*) AS BIGINT) FROM ({PRODUCT_DIM_SQL})
UNION ALL SELECT 'customer_dim', CAST(count(*) AS BIGINT) FROM ({CUSTOMER_DIM_SQL})
UNION ALL SELECT 'date_dim', CAST(count(*) AS BIGINT) FROM ({DATE_DIM_SQL})
UNION ALL SELECT 'sales_order_fact', CAST(count(*) AS BIGINT) FROM ({DAILY_FACT_SQL})
"""

MERGED_FACT_SQL = SALES_FACT_SQL.replace(
    "FROM sales_order o",
    "FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id "
    "ORDER BY updated_at DESC) AS rn FROM sales_order WHERE order_id IS NOT NULL) "
    "WHERE rn = 1) o")


def checkpoint_store(spark: SparkSession, database: str, source_dir: str | None = None
                     ) -> CheckpointStore:
    """The checkpoint store of ``database``, seeded from the extract's
    ``etl_checkpoint`` table the first time."""
    store = CheckpointStore(spark, database)
    if source_dir is not None:
        store.seed(read_table(spark, source_dir, "etl_checkpoint"))
    return store


def lines_of_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """``lines`` between the lowest and highest id of a slice of orders.

    No line of the slice lies outside, and the bounds reach the scan, which
    skips the files and row groups of other orders.
    """
    low, high = orders.agg(F.min("order_id"), F.max("order_id")).first()
    return lines.where(F.col("order_id").between(F.lit(low), F.lit(high)))


def run_daily_fact_load(spark: SparkSession, source_db: str, target_db: str,
                        store: CheckpointStore, target: str = FACT_TARGET,
                        start: str | dt.datetime | None = None,
                        compact: bool = True) -> LoadReport:
    """Load one day of the fact and advance the checkpoint.

    The day is ``start`` if given, else the stored checkpoint of ``target``.
    Stage counts (lines read, orders in the slice, rows joined and written)
    are gathered by the load itself.
    """
    day = store.next_day(target, start)
    lo, hi = day_range(day)
    all_lines = scan_catalog_table(spark, source_db, "sales_order_detail")
    orders = slice_days(scan_catalog_table(spark, source_db, "sales_order"), "order_date", lo, hi)
    lines = lines_of_orders(orders, all_lines)
    # A day's orders are few: copied to every task, they spare the lines a shuffle.
    orders, slice_obs = observe_count(sized_broadcast(orders), "orders_in_slice")
    joined, joined_obs = observe_count(join_orders_lines(orders, lines), "rows_joined")
    fact = fact_from_joined(joined).hint("rebalance")
    table = ensure_fact_table(spark, target_db, "by_day")
    written = replace_day(fact, table, day_key(lo))
    counts = {
        # Answered from the file footers.
        "lines_read": all_lines.count(),
        "orders_in_slice": observed_count(slice_obs),
        "rows_joined": observed_count(joined_obs),
        "rows_written": observed_count(written),
    }
    if compact:
        layout.compact_days(spark, table, [day_key(lo)])
    store.advance(target, lo)
    log.info("%s daily load of %s: %s", target, lo.date(), counts)
    return LoadReport(target, counts)


def fact_days(spark: SparkSession, target_db: str, start: dt.datetime, end: dt.datetime
              ) -> DataFrame:
    """Rows of the by-day fact table with order_date in [start, end)."""
    keys = [day_key(start + dt.timedelta(days=i)) for i in range((end - start).days)]
    return (read_declared(spark, target_db, SALES_ORDER_FACT)
            .where(F.col("date_key").isin(keys)))


# ------------------------------------------------- jobs over a source folder

def load_sales_fact_incremental(spark: SparkSession, source_dir: str,
                                target: str = FACT_TARGET,
                                start: str | None = None) -> DataFrame:
    """Load the checkpoint day of the fact; return the rows loaded for it."""
    src = source_database(spark, source_dir, ORDER_TABLES)
    tgt = run_database(spark, "star")
    store = checkpoint_store(spark, tgt, source_dir)
    day = store.next_day(target, start)
    run_daily_fact_load(spark, src, tgt, store, target, start)
    lo, hi = day_range(day)
    return fact_days(spark, tgt, lo, hi)


def load_sales_fact_range(spark: SparkSession, source_dir: str, start: str | None = None,
                          end: str | None = None) -> DataFrame:
    """Load all days from the checkpoint (or ``start``) up to ``end``, by default
    the day after the latest order, in one pass; return the rows loaded."""
    src = source_database(spark, source_dir, ORDER_TABLES)
    tgt = run_database(spark, "star")
    store = checkpoint_store(spark, tgt, source_dir)
    first = day_range(store.next_day(FACT_TARGET, start))[0]
    if end is None:
        latest = read_table(spark, source_dir, "sales_order").agg(F.max("order_date")).first()[0]
        last = first if latest is None else day_range(latest)[1]
    else:
        last = parse_checkpoint(end)
    ensure_fact_table(spark, tgt, "by_day")
    load_day_range(spark, src, tgt, store, last, start=first)
    return read_declared(spark, tgt, SALES_ORDER_FACT).where(
        F.col("date_key").between(day_key(first), day_key(last - dt.timedelta(days=1))))


def load_day_range(spark: SparkSession, source_db: str, target_db: str,
                   store: CheckpointStore, end: str | dt.datetime,
                   target: str = FACT_TARGET, start: str | dt.datetime | None = None
                   ) -> LoadReport:
    """Load every day from the checkpoint (or ``start``) up to ``end`` with one
    scan of the lines.

    The range is joined once and set aside in order of its days. Then some weeks at a
    time replace their days in the fact, and after each such write the checkpoint moves
    on day by day. A run that stops is resumed from the first day not yet written. The
    rows are those of loading the days one by one.
    """
    end = end if isinstance(end, dt.datetime) else parse_checkpoint(end)
    first = day_range(store.next_day(target, start))[0]
    if first >= end:
        return LoadReport(target, {"days": 0})
    orders = slice_days(scan_catalog_table(spark, source_db, "sales_order"), "order_date",
                        first, end)
    lines = lines_of_orders(orders, scan_catalog_table(spark, source_db, "sales_order_detail"))
    aside = run_folder(spark, "fact-range")
    fact_from_joined(join_orders_lines(orders, lines)) \
        .repartitionByRange("date_key", "line_id").sortWithinPartitions("date_key").write.parquet(aside)
    fact = spark.read.parquet(aside)
    table = ensure_fact_table(spark, target_db, "by_day")
    day = first
    while day < end:
        stop = min(end, day + dt.timedelta(days=DAYS_PER_WRITE))
        keys = [day_key(day + dt.timedelta(days=i)) for i in range((stop - day).days)]
        replace_days(fact.where(F.col("date_key").between(keys[0], keys[-1])), table, keys)
        day = store.advance_days(target, day, stop)
    return LoadReport(target, {"days": (end - first).days})


def run_claimed_fact_load(spark: SparkSession, source_db: str, target_db: str,
                          store: CheckpointStore, claims: str, day: dt.datetime | None = None,
                          target: str = FACT_TARGET, lease: float = LEASE_SECONDS) -> LoadReport:
    """Load the checkpoint day unless another run is at it.

    ``claims`` is a folder that all runs share. Of runs started at once, one loads the
    day; the others raise ``Claimed``, which names the day, and load nothing. That
    includes a run that read the checkpoint (``day``) before another run moved it. The
    claim of a run that broke off can be taken over after ``lease`` seconds.
    """
    day = store.next_day(target, day)
    with Claim(spark, claims, f"{target}-{day:%Y-%m-%d}", lease) as claim:
        if store.next_day(target) != day:
            raise Claimed(f"{claim.name} was loaded by another run")
        return run_daily_fact_load(spark, source_db, target_db, store, target, day)


def backfill_days(spark: SparkSession, source_db: str, target_db: str, store: CheckpointStore,
                  end: str | dt.datetime, target: str = FACT_TARGET,
                  start: str | dt.datetime | None = None,
                  one_pass: bool = False) -> list[LoadReport]:
    """Load day after day from the checkpoint (or ``start``) up to ``end``
    (exclusive). A restart resumes from the stored checkpoint. With
    ``one_pass`` the whole range is loaded by ``load_day_range``."""
    end = end if isinstance(end, dt.datetime) else parse_checkpoint(end)
    if one_pass:
        return [load_day_range(spark, source_db, target_db, store, end, target, start)]
    day = store.next_day(target, start)
    reports = []
    while day < end:
        reports.append(run_daily_fact_load(spark, source_db, target_db, store, target, day))
        day = store.next_day(target)
    return reports


def backfill_sales_fact_days(spark: SparkSession, source_dir: str,
                             end: str = "2016-03-15 00:00:00", start: str | None = None
                             ) -> DataFrame:
    """Catch the fact up from the stored checkpoint to ``end``; return the
    rows loaded over that range."""
    src = source_database(spark, source_dir, ORDER_TABLES)
    tgt = run_database(spark, "star")
    store = checkpoint_store(spark, tgt, source_dir)
    first = store.next_day(FACT_TARGET, start)
    backfill_days(spark, src, tgt, store, end, FACT_TARGET, start)
    return fact_days(spark, tgt, day_range(first)[0], parse_checkpoint(end))


def stage_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows read, sliced, joined and written by one daily load, as reported
    by the load itself."""
    src = source_database(spark, source_dir, ORDER_TABLES)
    tgt = run_database(spark, "star")
    store = checkpoint_store(spark, tgt, source_dir)
    report = run_daily_fact_load(spark, src, tgt, store)
    return spark.createDataFrame(report.as_rows(), "stage string, row_count bigint")


# --------------------------------------------------------- late-day reload

def affected_days(orders: DataFrame, previous_run: dt.datetime, checkpoint: dt.datetime
                  ) -> list[dt.date]:
    """Calendar days already loaded (before ``checkpoint``) that received
    order rows after ``previous_run``. At most one per day of the calendar."""
    rows = (orders.where((F.col("updated_at") > F.lit(previous_run.strftime(
        "%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz"))
        & (F.col("order_date") < F.lit(checkpoint.strftime("%Y-%m-%d %H:%M:%S"))
           .cast("timestamp_ntz")))
        .select(F.to_date("order_date").alias("day")).distinct().collect())
    return sorted(r["day"] for r in rows)


def reload_days(spark: SparkSession, orders: DataFrame, lines: DataFrame, table: str,
                days: list[dt.date]) -> DataFrame:
    """Recompute the fact for ``days`` and replace exactly those partitions
    in one write; returns the new rows of those days."""
    day_df = spark.createDataFrame([(d,) for d in days], "day date")
    sliced = orders.join(F.broadcast(day_df), F.to_date(orders["order_date"]) == day_df["day"],
                         "left_semi")
    fact = fact_from_joined(join_orders_lines(sliced, lines))
    replace_days(fact, table, [day_key(d) for d in days])
    return spark.table(table).where(F.col("date_key").isin([day_key(d) for d in days]))


def reload_late_order_days(spark: SparkSession, source_dir: str,
                           previous_run: str = "2016-02-01 00:00:00") -> DataFrame:
    """Reload the loaded days that received late order rows; the checkpoint
    is not moved."""
    tgt = run_database(spark, "star")
    store = checkpoint_store(spark, tgt, source_dir)
    checkpoint = store.next_day(FACT_TARGET)
    orders = read_table(spark, source_dir, "sales_order")
    lines = read_table(spark, source_dir, "sales_order_detail")
    days = affected_days(orders, parse_checkpoint(previous_run), checkpoint)
    table = ensure_fact_table(spark, tgt, "by_day")
    reload_days(spark, orders, lines, table, days)
    return (read_declared(spark, tgt, SALES_ORDER_FACT)
            .where(F.col("date_key").isin([day_key(d) for d in days])))


# ------------------------------------------------------ change merge (upsert)

def changed_fact_rows(latest: DataFrame, lines: DataFrame) -> DataFrame:
    """The fact rows of the latest versions of changed orders, stored: they are read several
    times, and each time all lines would be shuffled to find the few concerned."""
    return checkpointed(fact_from_joined(join_orders_lines(latest, lines)))


def merge_order_changes(spark: SparkSession, table: str, changed_orders: DataFrame,
                        lines: DataFrame, new_rows: DataFrame | None = None) -> None:
    """Bring the fact in ``table`` up to date with changed order headers.

    ``changed_orders`` holds new order versions. For every changed order the
    fact rows are rebuilt from its latest version, in place: only the day
    partitions that held the order before or hold it now are read and
    rewritten.
    Orders first seen here are inserted. Running the merge twice changes
    nothing. ``new_rows`` are those that ``changed_fact_rows`` gives, if the
    caller has them already.
    """
    latest = latest_version(changed_orders, "order_id", "updated_at")
    current = spark.table(table)
    changed_ids = latest.select("order_id")
    old_days = (current.join(changed_ids, "order_id", "left_semi")
                .select("date_key").distinct())
    if new_rows is None:
        new_rows = changed_fact_rows(latest, lines)
    new_days = new_rows.select("date_key").distinct()
    days = [r["date_key"] for r in old_days.unionByName(new_days).distinct().collect()]
    dated = [d for d in days if d is not None]
    # The partition of undated orders changes like any day.
    # A literal list of days (bounded by the calendar) prunes the table's
    # partitions at planning time, so only affected days are read.
    kept = current.where(F.col("date_key").isin(dated))
    if None in days:
        kept = kept.unionByName(current.where(F.col("date_key").isNull()))
    kept = kept.join(changed_ids, "order_id", "left_anti")
    merged = kept.unionByName(new_rows.select(*current.columns))
    # The new partitions are computed from the table itself: cut the lineage
    # before overwriting what it reads.
    merged = checkpointed(merged)
    replace_days(merged, table, days)


# ----------------------------------------------------------- nightly batch

def run_nightly(spark: SparkSession, source_db: str, target_db: str,
                store: CheckpointStore, compact: bool = True) -> list[tuple[str, int]]:
    """Rebuild every dimension (replacing it), then load the next fact day.

    Steps run in order and the first failure stops the batch, so the fact
    checkpoint only moves after the fact write has succeeded.
    """
    out = []
    for step in (run_supplier_dim_load, run_product_dim_load, run_customer_dim_load):
        r = step(spark, source_db, target_db, replace=True)
        out.append((r.target, r.counts["rows_written"]))
    r = run_date_dim_load(spark, source_db, target_db, replace=True)
    out.append((r.target, r.counts["rows_written"]))
    r = run_daily_fact_load(spark, source_db, target_db, store, compact=compact)
    out.append((r.target, r.counts["rows_written"]))
    return out


def run_nightly_star_load(spark: SparkSession, source_dir: str) -> DataFrame:
    src = source_database(spark, source_dir)
    tgt = run_database(spark, "star")
    store = checkpoint_store(spark, tgt, source_dir)
    rows = run_nightly(spark, src, tgt, store)
    return spark.createDataFrame(rows, "target string, rows_written bigint")
