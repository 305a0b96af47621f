"""Star-schema tables in the session catalog and the writes into them.

``create_star_tables`` declares the five targets as Parquet tables in a
catalog database. The fact has two layouts: ``plain`` (one folder, for full
loads) and ``by_day`` (partitioned by ``date_key``), which lets a daily load
replace exactly its own day. Readers always select the declared column
order, since partition columns are stored last.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starload.operators.mapping import align_to
from starload.schemas import SALES_ORDER_FACT, STAR_TABLES, TableSpec

FACT_LAYOUTS = ("plain", "by_day")


def qualified(database: str, table: str) -> str:
    return f"`{database}`.`{table}`"


def create_table(spark: SparkSession, database: str, spec: TableSpec,
                 partition_by: Iterable[str] = (), replace: bool = True,
                 location: str | None = None) -> str:
    """(Re)create one target table with its declared columns and types."""
    name = qualified(database, spec.name)
    parts = list(partition_by)
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    cols = spec.ddl_columns(skip=tuple(parts)) if parts else spec.ddl_columns()
    part_cols = ", ".join(f"`{c.name}` {c.type}" for c in spec.columns if c.name in parts)
    ddl = f"CREATE TABLE IF NOT EXISTS {name} ({cols}"
    ddl += f", {part_cols})" if parts else ")"
    ddl += " USING parquet"
    if parts:
        ddl += f" PARTITIONED BY ({', '.join(f'`{p}`' for p in parts)})"
    if location:
        ddl += f" LOCATION '{location}'"
    spark.sql(ddl)
    return name


def create_star_tables(spark: SparkSession, database: str, fact_layout: str = "plain",
                       replace: bool = True) -> list[str]:
    """Create the five star tables; ``fact_layout`` is ``plain`` or ``by_day``."""
    if fact_layout not in FACT_LAYOUTS:
        raise ValueError(f"fact_layout must be one of {FACT_LAYOUTS}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    out = []
    for spec in STAR_TABLES:
        parts = ("date_key",) if spec is SALES_ORDER_FACT and fact_layout == "by_day" else ()
        out.append(create_table(spark, database, spec, parts, replace))
    return out


def ensure_fact_table(spark: SparkSession, database: str, layout: str = "by_day") -> str:
    name = qualified(database, SALES_ORDER_FACT.name)
    if not spark.catalog.tableExists(f"{database}.{SALES_ORDER_FACT.name}"):
        create_table(spark, database, SALES_ORDER_FACT,
                     ("date_key",) if layout == "by_day" else (), replace=False)
    return name


def read_declared(spark: SparkSession, database: str, spec: TableSpec) -> DataFrame:
    """A star table with its columns in declared order."""
    return spark.table(qualified(database, spec.name)).select(*spec.names)


def insert_rows(df: DataFrame, table: str, overwrite: bool = False,
                observation: Observation | None = None) -> Observation:
    """Write ``df`` into ``table`` matching columns by name.

    Target columns missing from ``df`` are filled with NULL of the target
    type. The written row count is gathered while writing (``Observation``),
    with no second pass over the data.
    """
    spark = df.sparkSession
    target = spark.table(table)
    types = {f.name: f.dataType.simpleString() for f in target.schema.fields}
    aligned = align_to(df, target.columns, types)
    obs = observation or Observation(f"written_{abs(hash(table)) % 10**8}")
    aligned.observe(obs, F.count(F.lit(1)).alias("rows")).write.insertInto(table, overwrite=overwrite)
    return obs


def replace_day(df: DataFrame, table: str, date_key: str,
                observation: Observation | None = None) -> Observation:
    """Replace one ``date_key`` partition of a ``by_day`` table with ``df``.

    Only that day's folder is rewritten; every other day is untouched, so a
    rerun after a stop adds no duplicates. An empty ``df`` empties the day.
    """
    spark = df.sparkSession
    target = spark.table(table)
    cols = [c for c in target.columns if c != "date_key"]
    types = {f.name: f.dataType.simpleString() for f in target.schema.fields}
    aligned = align_to(df, cols, types)
    obs = observation or Observation(f"day_{date_key}_{abs(hash(table)) % 10**6}")
    observed = aligned.observe(obs, F.count(F.lit(1)).alias("rows"))
    spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (date_key = '{date_key}') "
              f"SELECT {', '.join(f'`{c}`' for c in cols)} FROM {{src}}", src=observed)
    return obs


def empty_partition(spark: SparkSession, table: str, values: dict[str, object]) -> None:
    """Replace one partition by no rows, then take it out of the catalog.

    The rows go with the overwrite, so they don't come back when the folder is
    discovered again. A partition that doesn't exist stays so.
    """
    spec = ", ".join(f"`{k}` = {'NULL' if v is None else repr(v)}" for k, v in values.items())
    if not spark.sql(f"SHOW PARTITIONS {table} PARTITION ({spec})").limit(1).count():
        return
    schema = StructType([f for f in spark.table(table).schema if f.name not in values])
    spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({spec}) SELECT * FROM {{nothing}}",
              nothing=spark.createDataFrame([], schema))
    spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({spec})")


def replace_days(df: DataFrame, table: str, days: Iterable[str | None]) -> None:
    """Replace several ``date_key`` partitions in one write.

    ``df`` holds the new rows of exactly those days; None is the day of rows
    without a date. Days in ``days`` with no row in ``df`` are emptied;
    partitions of other days are untouched.
    """
    spark = df.sparkSession
    days = set(days)
    if not days:
        return
    target = spark.table(table)
    types = {f.name: f.dataType.simpleString() for f in target.schema.fields}
    aligned = align_to(df, target.columns, types)
    # Dynamic overwrite replaces only partitions present in the written rows;
    # the set of days written is gathered during the write (bounded by the
    # number of days), so the rows are not computed a second time.
    obs = Observation(f"days_{uuid.uuid4().hex}")
    observed = aligned.observe(obs, F.collect_set(F.coalesce("date_key", F.lit(""))).alias("days"))
    # Rows of a day gather in few tasks (one file each); a day too large
    # for one task is split by adaptive rebalancing.
    overwrite_partitions(observed.hint("rebalance", "date_key"), table)
    missing = days - {day or None for day in observed_days(obs)}
    if not missing:
        return
    # The observation may be lost with the write's result; only days that
    # really have no new rows are emptied.
    dates = [d for d in missing if d is not None]
    held = aligned.where(F.col("date_key").isin(dates) | (F.lit(None in missing)
                                                          & F.col("date_key").isNull()))
    full = {r[0] for r in held.select("date_key").distinct().collect()}
    for day in sorted(missing - full, key=str):
        empty_partition(spark, table, {"date_key": day})


def overwrite_partitions(df: DataFrame, table: str) -> None:
    """Replace the partitions that ``df`` has rows of, and no others. Columns are
    those of the table, in its order."""
    spark, key = df.sparkSession, "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        df.write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set(key, previous)


def observed_days(obs: Observation) -> list[str]:
    """The days that a write reported, none if its report is missing."""
    try:
        return obs.get.get("days") or []
    except Exception:   # the observed branch was pruned because it was empty
        return []


def replace_table(df: DataFrame, database: str, spec: TableSpec) -> Observation:
    """Replace a whole table by ``df``; a failure leaves the old one in place.

    The rows go to a new folder next to the old one, under the declared types,
    and only then is the table pointed there.
    """
    spark = df.sparkSession
    version = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    location = f"{database_location(spark, database)}/{spec.name}/{version}"
    coming = TableSpec(f"{spec.name}_{uuid.uuid4().hex[:8]}", spec.columns, spec.key)
    name = create_table(spark, database, coming, replace=False, location=location)
    try:
        written = insert_rows(df, name)
    finally:
        spark.sql(f"DROP TABLE {name}")
    point_table(spark, database, spec, location)
    return written


def database_location(spark: SparkSession, database: str) -> str:
    return spark.catalog.getDatabase(database).locationUri.rstrip("/")


def point_table(spark: SparkSession, database: str, spec: TableSpec, location: str) -> None:
    """Let a table show the files in ``location``, creating it if need be."""
    if spark.catalog.tableExists(f"{database}.{spec.name}"):
        spark.sql(f"ALTER TABLE {qualified(database, spec.name)} SET LOCATION '{location}'")
        spark.catalog.refreshTable(f"{database}.{spec.name}")
    else:
        create_table(spark, database, spec, replace=False, location=location)


def observed_count(obs: Observation, default: int = 0) -> int:
    """Read a row count gathered by ``insert_rows``/``replace_day``."""
    try:
        value = obs.get.get("rows")
    except Exception:   # the observed branch was pruned because it was empty
        return default
    return default if value is None else int(value)
