"""Exports: CSV to Parquet conversion, fact unloads and table exports.

Each export is one lazy plan and one write. Daily exports replace their own
folder (dynamic partition overwrite), register the partition in an external
table and only then advance the export checkpoint; a failure at any step
leaves the checkpoint where it was.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.functions.dates import date_parts, day_key, day_range, parse_checkpoint
from starload.functions.fingerprints import compare_groups, fingerprint
from starload.operators.filters import filter_partition, slice_days
from starload.plans.incremental import checkpoint_store, reload_days
from starload.plans.star import ORDER_TABLES, SALES_FACT_SQL, run_fact_load, source_database
from starload.schemas import SALES_ORDER_FACT, SOURCE_SCHEMAS_DDL, SOURCE_TABLES, struct_of
from starload.session import run_database, run_folder
from starload.sources.checkpoints import CheckpointStore
from starload.sources.files import (read_csv_header, read_csv_text, read_parquet, write_csv,
                                    write_parquet, write_single_parquet)
from starload.sources.partitions import (add_partition, add_partitions, create_external_table,
                                         partition_row_counts)
from starload.sources.tables import read_table, scan_catalog_table, table_location
from starload.sources.warehouse import (empty_partition, ensure_fact_table, observed_count,
                                        read_declared)

EXPORT_TARGET = "sales_order_fact_export"

# Expected export rows for the stored export checkpoint 2015-06-14, as SQL.
DAY_EXPORT_SQL = f"""
SELECT *, CAST(year(order_date) AS INT) AS year, CAST(month(order_date) AS INT) AS month,
       CAST(day(order_date) AS INT) AS day
FROM ({SALES_FACT_SQL})
WHERE order_date >= TIMESTAMP '2015-06-14 00:00:00' AND order_date < TIMESTAMP '2015-06-15 00:00:00'
"""

BACKFILL_EXPORT_SQL = DAY_EXPORT_SQL.replace("2015-06-15 00:00:00", "2015-06-28 00:00:00")

SINGLE_FILE_SQL = "SELECT * FROM product"
EXPORT_SCHEMA = T.StructType(SALES_ORDER_FACT.struct.fields + [
    T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType())])


# -------------------------------------------------------- CSV to Parquet

def convert_csv_table(spark: SparkSession, database: str, table: str, output: str,
                      year: int | None = None, partition_column: str = "yr"
                      ) -> tuple[DataFrame, int]:
    """Convert a CSV table to Snappy Parquet partitioned by ``yr``.

    The CSV folder is found through the table's catalog entry and read by
    header (files whose headers disagree fail the read). With ``year`` only
    that partition is read. Each run writes one file per year folder and
    appends. Returns the rows read back from the output and their count.
    """
    location = table_location(spark, f"`{database}`.`{table}`")
    df = read_csv_header(spark, location)
    if year is not None:
        df = filter_partition(df, partition_column, str(year))
    write_parquet(df, output, [partition_column], mode="append")
    back = read_parquet(spark, output)
    if year is not None:
        back = filter_partition(back, partition_column, str(year))
    back = back.select(*df.columns)
    return back, back.count()


# ------------------------------------------------------------ full unload

def unload_partitioned(fact: DataFrame, output: str, column: str = "ship_mode",
                       files_per_partition: int | None = 1) -> DataFrame:
    """Append the fact as Snappy Parquet under ``column=value`` folders and
    return it read back. A null value goes to the default-partition folder
    and reads back as null; text values keep case and spaces."""
    write_parquet(fact, output, [column], mode="append",
                  files_per_partition=files_per_partition)
    back = read_parquet(fact.sparkSession, output, fact.schema)
    return back.select(*fact.columns)


def unload_fact_partitioned(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the fact into the warehouse, then unload it by ship mode."""
    src = source_database(spark, source_dir, ORDER_TABLES)
    tgt = run_database(spark, "star")
    run_fact_load(spark, src, tgt)
    fact = read_declared(spark, tgt, SALES_ORDER_FACT)
    return unload_partitioned(fact, run_folder(spark, "fact-by-ship-mode"))


# ----------------------------------------------------------- daily unload

def export_day(spark: SparkSession, fact: DataFrame, day: dt.datetime, output: str,
               table: str) -> int:
    """Write one day of the fact under ``year=Y/month=M/day=D`` (unpadded),
    replacing that day's folder, and register the partition in ``table``.

    ``fact`` is the stored fact table; of one stored by day only that day's
    partition is read. A day without rows registers nothing, and rows that an
    earlier run exported for it go. Returns the rows written.
    """
    lo, hi = day_range(day)
    rows = slice_days(fact.where(F.col("date_key") == day_key(lo)), "order_date", lo, hi) \
        .withColumns(date_parts("order_date"))
    obs = Observation(f"export_{lo:%Y%m%d}")
    observed = rows.observe(obs, F.count(F.lit(1)).alias("rows"))
    write_parquet(observed, output, ["year", "month", "day"], mode="overwrite", dynamic=True,
                  files_per_partition=None)
    written = observed_count(obs)
    values = {"year": lo.year, "month": lo.month, "day": lo.day}
    if not written and not rows.isEmpty():
        raise RuntimeError(f"the export of {lo:%Y-%m-%d} reported no rows, but the fact has some")
    if not written:
        empty_partition(spark, table, values)
    else:
        folder = f"{output.rstrip('/')}/year={lo.year}/month={lo.month}/day={lo.day}"
        add_partition(spark, table, values, folder)
    return written


def export_days(spark: SparkSession, fact: DataFrame, store: CheckpointStore, output: str,
                table: str, end: str | dt.datetime | None = None,
                target: str = EXPORT_TARGET) -> list[dt.datetime]:
    """Export from the stored export checkpoint, one day per step, up to
    ``end`` (exclusive; default: one day). The checkpoint advances after each
    day is written and registered."""
    day = store.next_day(target)
    stop = (day + dt.timedelta(days=1)) if end is None else (
        end if isinstance(end, dt.datetime) else parse_checkpoint(end))
    done = []
    while day < stop:
        export_day(spark, fact, day, output, table)
        store.advance(target, day)
        done.append(day)
        day = store.next_day(target)
    return done


def _day_values(date_key: str) -> dict[str, int]:
    """The export's partition of a ``yyyyMMdd`` day."""
    return {"year": int(date_key[:4]), "month": int(date_key[4:6]), "day": int(date_key[6:])}


def _exported_days(exported: DataFrame, days: list[str]) -> DataFrame:
    """Rows of the given days, by conditions on the partition columns alone."""
    months: dict[tuple[int, int], list[int]] = {}
    for value in map(_day_values, days):
        months.setdefault((value["year"], value["month"]), []).append(value["day"])
    wanted = F.lit(False)
    for (year, month), numbers in months.items():
        wanted |= (F.col("year") == year) & (F.col("month") == month) & F.col("day").isin(numbers)
    return exported.where(wanted)


def sync_export(spark: SparkSession, fact: DataFrame, output: str, table: str,
                days: list[str] | None = None) -> DataFrame:
    """Make the daily export hold the stored fact's dated rows again, after any changes.

    Both are compared day by day through fingerprints, and only days that differ are
    written: changed days replace their folder, new ones are registered, and days that
    the fact no longer has are emptied and unregistered. The files of all other days
    stay as they are. ``days`` (``yyyyMMdd``) limits the comparison, where it is known
    which days can differ. Returns (date_key, rows_before, rows_after, status) per day.
    """
    stored = fact.where(F.col("date_key").isNotNull())
    exported = spark.table(table)
    if days is not None:
        stored, exported = stored.where(F.col("date_key").isin(days)), _exported_days(exported, days)
    # One row per calendar day.
    compared = compare_groups(exported, stored, "date_key", SALES_ORDER_FACT.names).collect()
    coming = [r["date_key"] for r in compared if r["status"] in ("added", "changed")]
    if coming:
        rows = stored.where(F.col("date_key").isin(coming))
        # Of a fact stored by day, each file has one day's rows already.
        by_day = all("/date_key=" in file for file in rows.inputFiles())
        write_parquet(rows.withColumns(date_parts("order_date")), output, ["year", "month", "day"],
                      mode="overwrite", dynamic=True, files_per_partition=None, gathered=by_day)
        add_partitions(spark, table, [
            (v, f"{output.rstrip('/')}/year={v['year']}/month={v['month']}/day={v['day']}")
            for v in map(_day_values, coming)])
    for row in compared:
        if row["status"] == "removed":
            empty_partition(spark, table, _day_values(row["date_key"]))
    spark.catalog.refreshTable(table)
    return spark.createDataFrame(compared, "date_key string, rows_before long, rows_after long, "
                                           "status string")


def stored_days(spark: SparkSession, source_dir: str, database: str, first: dt.datetime,
                days: int) -> DataFrame:
    """The fact table of ``database`` with ``days`` days loaded from the extract."""
    table = ensure_fact_table(spark, database, "by_day")
    reload_days(spark, read_table(spark, source_dir, "sales_order"),
                read_table(spark, source_dir, "sales_order_detail"), table,
                [(first + dt.timedelta(days=i)).date() for i in range(days)])
    return read_declared(spark, database, SALES_ORDER_FACT)


def _export_setup(spark: SparkSession, source_dir: str):
    db = run_database(spark, "export")
    store = checkpoint_store(spark, db, source_dir)
    output = run_folder(spark, "fact-by-day")
    table = create_external_table(spark, f"`{db}`.`sales_order_fact_export`", EXPORT_SCHEMA,
                                  ["year", "month", "day"], output)
    return db, store, output, table


def unload_fact_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the checkpoint day of the stored fact; return the day read back."""
    db, store, output, table = _export_setup(spark, source_dir)
    first = store.next_day(EXPORT_TARGET)
    export_days(spark, stored_days(spark, source_dir, db, first, 1), store, output, table)
    lo, hi = day_range(first)
    return slice_days(spark.table(table), "order_date", lo, hi).select(*EXPORT_SCHEMA.names)


def backfill_export_days(spark: SparkSession, source_dir: str,
                         end: str = "2015-06-28 00:00:00") -> DataFrame:
    """Export every day from the export checkpoint to ``end``; return the
    export read back through the external table."""
    db, store, output, table = _export_setup(spark, source_dir)
    first = store.next_day(EXPORT_TARGET)
    days = max(0, (parse_checkpoint(end) - first).days)
    export_days(spark, stored_days(spark, source_dir, db, first, days), store, output, table, end)
    return spark.table(table).select(*EXPORT_SCHEMA.names)


# ----------------------------------------------------------- table export

def export_table_csv(spark: SparkSession, database: str, table: str, root: str,
                     files: int = 1) -> DataFrame:
    """Write a catalog table as header CSV under ``root/database/table``
    (appending one file per run) and read it back with every column as text."""
    df = scan_catalog_table(spark, database, table)
    path = f"{root.rstrip('/')}/{database}/{table}"
    write_csv(df, path, files=files, mode="append")
    return read_csv_text(spark, path, df.columns)


def export_table(spark: SparkSession, source_dir: str, table: str = "customer_site"
                 ) -> DataFrame:
    src = source_database(spark, source_dir, (table,))
    return export_table_csv(spark, src, table, run_folder(spark, "table-export"))


def export_database(spark: SparkSession, database: str, pattern: str, root: str) -> DataFrame:
    """Write every table of a database whose name is like ``pattern`` as header CSV
    under ``root/database/table``, and check each by reading it back.

    Each table's folder must be new. Values are written in their text form; line breaks,
    quotes and commas stay inside their value, and nulls differ from empty texts. The
    rows read back are compared with the source's, copies counted, and a difference
    fails the export. Returns (table_name, column_count, row_count, null_count).
    """
    tables = spark.sql(f"SHOW TABLES IN `{database}`").where(
        ~F.col("isTemporary") & F.col("tableName").like(pattern)).collect()
    out = []
    for table in sorted(row["tableName"] for row in tables):
        source = scan_catalog_table(spark, database, table)
        texts = source.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in source.columns])
        path = f"{root.rstrip('/')}/{database}/{table}"
        write_csv(texts, path, files=None, mode="errorifexists")
        back = read_csv_text(spark, path, source.columns, multiline=True)
        written, found = _content(texts), _content(back)
        if written != found:
            raise RuntimeError(f"the export of {database}.{table} differs from it: {written} -> {found}")
        out.append((table, len(source.columns), found["rows"], found["nulls"]))
    return spark.createDataFrame(out, "table_name string, column_count int, row_count long, "
                                      "null_count long")


def _content(df: DataFrame) -> dict:
    """Rows, null values and fingerprint of a table, in one pass."""
    nulls = sum((F.col(f"`{c}`").isNull().cast("long") for c in df.columns), F.lit(0))
    return df.agg(F.count("*").alias("rows"), F.coalesce(F.sum(nulls), F.lit(0)).alias("nulls"), *[
        total.alias(name) for name, total in fingerprint(df.columns).items()]).first().asDict()


#: Columns, rows and null values of every source table.
EXPORT_SOURCE_DATABASE_SQL = "\nUNION ALL\n".join(f"""
SELECT '{table}' AS table_name, {len(columns)}::INT AS column_count, count(*)::BIGINT AS row_count,
       ({' + '.join(f'count(*) - count({c})' for c in columns)})::BIGINT AS null_count FROM {table}
""" for table, columns in ((t, struct_of(SOURCE_SCHEMAS_DDL[t]).names) for t in SOURCE_TABLES))


def export_source_database(spark: SparkSession, source_dir: str, pattern: str = "%") -> DataFrame:
    """Export all tables of the operational extract, checked."""
    return export_database(spark, source_database(spark, source_dir), pattern,
                           run_folder(spark, "database-export"))


def sink_parquet_single_file(spark: SparkSession, source_dir: str, table: str = "product"
                             ) -> DataFrame:
    """Write a whole table as exactly one Parquet file and read it back."""
    out = run_folder(spark, f"{table}-single-file")
    df = read_table(spark, source_dir, table)
    write_single_parquet(df, out)
    return read_parquet(spark, out).select(*df.columns)


PARTITION_ADD_SQL = """
SELECT 2015 AS year, 6 AS month, 14 AS day, CAST(count(*) AS BIGINT) AS rows
FROM sales_order o JOIN sales_order_detail d ON o.order_id = d.order_id
WHERE o.order_date >= TIMESTAMP '2015-06-14' AND o.order_date < TIMESTAMP '2015-06-15'
HAVING count(*) > 0
"""


def partition_add(spark: SparkSession, source_dir: str,
                  day: str = "2015-06-14 00:00:00") -> DataFrame:
    """Write one day of the fact to its year/month/day folder and register
    that partition; report the rows the table then shows per partition."""
    db, _store, output, table = _export_setup(spark, source_dir)
    lo = parse_checkpoint(day)
    export_day(spark, stored_days(spark, source_dir, db, lo, 1), lo, output, table)
    return partition_row_counts(spark, table)
