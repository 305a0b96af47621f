"""Discovering file datasets: infer column types and register a table.

A header CSV tree is read with every value as text; one aggregation pass
decides each column's type as the first of int, bigint, double and string
that every non-empty value parses as. The folder is then registered as an
external table with those types and its ``col=value`` partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.functions.text import SIGNED_DECIMAL_TEXT, SIGNED_INTEGER_TEXT
from starload.schemas import data_type
from starload.sources.files import CSV_READ_OPTIONS, read_csv_header
from starload.sources.partitions import create_external_table, repair_partitions


def infer_text_types(df: DataFrame, columns: list[str]) -> dict[str, str]:
    """The narrowest of int, bigint, double, string per text column."""
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(f"`{c}`")
        empty = v.isNull() | (v == "")
        integer = v.rlike(SIGNED_INTEGER_TEXT)
        aggs += [
            F.bool_and(empty | (integer & v.try_cast("int").isNotNull())).alias(f"i{i}"),
            F.bool_and(empty | (integer & v.try_cast("bigint").isNotNull())).alias(f"b{i}"),
            F.bool_and(empty | v.rlike(SIGNED_DECIMAL_TEXT)).alias(f"d{i}"),
            F.bool_or(~empty).alias(f"n{i}"),
        ]
    row = df.agg(*aggs).collect()[0]
    types = {}
    for i, c in enumerate(columns):
        if not row[f"n{i}"]:
            types[c] = "string"
        elif row[f"i{i}"]:
            types[c] = "int"
        elif row[f"b{i}"]:
            types[c] = "bigint"
        elif row[f"d{i}"]:
            types[c] = "double"
        else:
            types[c] = "string"
    return types


def discover_csv_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Scan a partitioned header-CSV folder, infer types, register ``table``
    over it with every partition found, and describe its columns."""
    text = read_csv_header(spark, path)
    part_cols = [f for f in text.schema.fields
                 if f.name not in set(_header_columns(spark, path))]
    data_cols = [c for c in text.columns if c not in {f.name for f in part_cols}]
    types = infer_text_types(text, data_cols)
    schema = T.StructType([T.StructField(c, data_type(types[c])) for c in data_cols]
                          + list(part_cols))
    opts = {k: v for k, v in CSV_READ_OPTIONS.items() if k != "enforceSchema"}
    create_external_table(spark, table, schema, [f.name for f in part_cols], path,
                          fmt="csv", options=opts)
    repair_partitions(spark, table)
    cols = spark.catalog.listColumns(table)
    return spark.createDataFrame(
        [(c.name, c.dataType, bool(c.isPartition)) for c in cols],
        "column_name string, data_type string, is_partition boolean")


def _header_columns(spark: SparkSession, path: str) -> list[str]:
    """Column names from the CSV header alone (no partition columns)."""
    return (spark.read.option("header", "true").option("basePath", path)
            .option("recursiveFileLookup", "true").csv(path).columns)
