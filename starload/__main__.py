"""Run a starload job from the command line.

    spark-submit -m starload <job> [options]
    python -m starload <job> [options]

Jobs on the star schema kept under --folder, where each run goes on from the last,
whichever session it runs in:

  history        build the dimensions and load every day before the checkpoint
  nightly        replace the dimensions and load the next fact day
  day            load the next fact day, or --start; refuse if another run is at it
  backfill       load every day up to --end (exclusive; --one-pass joins them once)
  export-day     export the next day of the fact, or every day up to --end
  sync-export    rewrite the exported days that differ from the fact
  sync-database  bring fact, dimensions and export up to date with an operational
                 database: --url, --tables schema/pattern, --driver, --user; the
                 password comes from the variable STARLOAD_PASSWORD

Jobs on the tables under --source alone: fact (count a full fact load), export-table
(write --table as header CSV under --folder), export-database (write every table whose
name is like --table, checked), reload-late (--previous-run), check (declared-constraint
report).

The session comes from spark-submit; --master sets one for a local run. Jobs print the
rows they report.
"""

from __future__ import annotations

import argparse
import datetime as dt
import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.dates import parse_checkpoint
from starload.plans import audits, database_sync, exports, incremental, scheduled, star
from starload.schemas import SALES_ORDER_FACT
from starload.session import build_session
from starload.sources import jdbc
from starload.sources.tables import read_table
from starload.sources.warehouse import read_declared

STORED = ("history", "nightly", "day", "backfill", "export-day", "sync-export", "sync-database")
PLAIN = ("fact", "export-table", "export-database", "reload-late", "check")
#: What a job can't do without, beside --folder for the stored jobs and --source for the rest.
NEEDS = {"backfill": ("end",), "sync-database": ("url",), "export-table": ("table", "folder"),
         "export-database": ("folder",), "reload-late": ("previous_run",)}


def run_stored(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a job on the star schema under ``args.folder``."""
    store = scheduled.open_star(spark, args.database, args.folder)
    if args.source:
        source = star.source_database(spark, args.source)
        store.seed(read_table(spark, args.source, "etl_checkpoint"))
    end = parse_checkpoint(args.end) if args.end else None
    start = parse_checkpoint(args.start) if args.start else None
    if args.job == "history":
        scheduled.load_history(spark, source, args.database, store.next_day(incremental.FACT_TARGET))
    elif args.job == "nightly":
        rows = scheduled.run_night(spark, source, args.database, args.folder)
        return spark.createDataFrame(rows, "target string, rows_written long")
    elif args.job == "day":
        report = incremental.run_claimed_fact_load(spark, source, args.database, store,
                                                   f"{args.folder}/claims", start)
        return spark.createDataFrame(report.as_rows(), "stage string, row_count long")
    elif args.job == "backfill":
        incremental.backfill_days(spark, source, args.database, store, end, start=start,
                                  one_pass=args.one_pass)
    elif args.job == "export-day":
        days = scheduled.export_next_days(spark, args.database, args.folder, end)
        return spark.createDataFrame([(day.date(),) for day in days], "exported date")
    elif args.job == "sync-export":
        output, table = scheduled.open_export(spark, args.database, args.folder)
        return exports.sync_export(spark, read_declared(spark, args.database, SALES_ORDER_FACT),
                                   output, table).where("status <> 'unchanged'")
    else:
        login = jdbc.jdbc_options(args.user, os.environ.get("STARLOAD_PASSWORD"), args.driver)
        source = f"{args.database}_source"
        jdbc.discover_tables(spark, args.url, args.tables, source, login)
        midnight = dt.datetime.combine(dt.date.today(), dt.time())
        changed = database_sync.sync_database(spark, source, args.database, args.folder, end or midnight)
        return spark.createDataFrame([(changed,)], "days_changed long")
    return store.current()


def run_plain(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a job that keeps nothing for the next one."""
    if args.job == "fact":
        return star.load_sales_fact(spark, args.source).agg(F.count("*").alias("rows"))
    if args.job == "export-table":
        database = star.source_database(spark, args.source, (args.table,))
        return exports.export_table_csv(spark, database, args.table, args.folder) \
            .agg(F.count("*").alias("rows"))
    if args.job == "export-database":
        return exports.export_database(spark, star.source_database(spark, args.source),
                                       args.table or "%", args.folder)
    if args.job == "reload-late":
        return incremental.reload_late_order_days(spark, args.source, args.previous_run) \
            .groupBy("date_key").count()
    return audits.check_constraints(spark, args.source)


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="starload", description=__doc__,
                                formatter_class=argparse.RawDescriptionHelpFormatter)
    p.add_argument("job", choices=[*STORED, *PLAIN])
    p.add_argument("--source", help="folder with one Parquet dataset per source table")
    p.add_argument("--folder", help="shared folder of the star schema, or of an export")
    p.add_argument("--database", default="star", help="catalog name of the star schema")
    p.add_argument("--master", help="Spark master of a local run")
    p.add_argument("--table", help="source table to export, or a pattern such as customer%%")
    p.add_argument("--start", help="day to load instead of the checkpoint")
    p.add_argument("--end", help="first day not to load or export")
    p.add_argument("--one-pass", action="store_true", help="backfill the range in one pass")
    p.add_argument("--previous-run", help="time of the previous run")
    p.add_argument("--url", help="JDBC address of the operational database, without login")
    p.add_argument("--tables", default="%/%", help="schema/pattern of its tables")
    p.add_argument("--driver", help="JDBC driver class")
    p.add_argument("--user", help="database user")
    args = p.parse_args(argv)
    stored = args.job in STORED
    for name in ("folder" if stored else "source", *NEEDS.get(args.job, ())):
        if not getattr(args, name):
            p.error(f"{args.job} needs --{name.replace('_', '-')}")
    if args.job in ("history", "nightly", "day", "backfill") and not args.source:
        p.error(f"{args.job} needs --source")
    spark = build_session(f"starload-{args.job}", master=args.master)
    (run_stored if stored else run_plain)(spark, args).show(1000, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
