"""Source tables: one Parquet dataset per table under a source folder.

``read_table`` reads a dataset directly; ``register_source_tables`` exposes
the operational extract as catalog tables so jobs can read them by name,
as a database of source tables.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from starload.schemas import SOURCE_TABLES


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one source table from ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(source_dir, name))


def register_source_tables(spark: SparkSession, source_dir: str, database: str,
                           names: Iterable[str] = SOURCE_TABLES) -> list[str]:
    """Register each ``<source_dir>/<name>.parquet`` as ``database.name``.

    The tables are external: the catalog points at the files and never
    copies or deletes them.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    out = []
    for name in names:
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` USING parquet "
                  f"LOCATION '{table_path(source_dir, name)}'")
        out.append(f"{database}.{name}")
    return out


def scan_catalog_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Read a whole table by catalog name, whichever store holds it."""
    return spark.table(f"`{database}`.`{table}`")


def table_location(spark: SparkSession, qualified_name: str) -> str:
    """The storage location recorded in the catalog for a table."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified_name}").collect()
    for r in rows:
        if r["col_name"] == "Location":
            return r["data_type"]
    raise ValueError(f"table {qualified_name} has no location")
