"""CSV datasets whose files don't all have the same header.

Files are grouped by their header line. Each group is read with its own columns, and
the groups are joined by name, so it doesn't matter which columns a file has or in
which order they stand.
"""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.sources.files import CSV_READ_OPTIONS


def header_kinds(spark: SparkSession, path: str) -> DataFrame:
    """(columns, files, missing, added) for each kind of header under ``path``.

    ``columns`` are lower-cased, in the files' order; ``missing`` are those that only
    other files have, ``added`` those that not every file has. Finding the headers is a
    pass over the plain lines, which parses nothing and keeps one line per file.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(path) \
        .select("value", F.col("_metadata.file_path").alias("file"),
                F.col("_metadata.file_block_start").alias("start"),
                F.monotonically_increasing_id().alias("place"))
    # A file's first block is read by one task, in order.
    first = lines.where("start = 0").groupBy("file").agg(F.min_by("value", "place").alias("header"))
    kinds = first.groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files")).collect()
    parsed = []
    for kind in kinds:
        columns = [c.lower() for c in next(csv.reader([kind["header"].lstrip("\ufeff")]))]
        if len(set(columns)) < len(columns):
            raise ValueError(f"{kind['files'][0]} has a column twice: {columns}")
        parsed.append((columns, kind["files"]))
    every = {c for columns, _ in parsed for c in columns}
    common = every.intersection(*[columns for columns, _ in parsed])
    return spark.createDataFrame(
        [(columns, files, sorted(every - set(columns)), sorted(set(columns) - common))
         for columns, files in sorted(parsed)],
        "columns array<string>, files array<string>, missing array<string>, added array<string>")


def read_csv_by_name(spark: SparkSession, path: str, kinds: DataFrame | None = None) -> DataFrame:
    """All rows of a header CSV tree as text, with every column that any file has.

    A value stands under its own column's name, in lower case; it is null where the
    row's file lacks the column, and an empty text stays one. ``col=value`` folders
    give typed columns at the end. Line breaks may stand inside quoted values, so a file
    is read by one task. ``kinds`` is the result of ``header_kinds``, if known.
    """
    out = None
    for kind in (header_kinds(spark, path) if kinds is None else kinds).collect():
        schema = T.StructType([T.StructField(c, T.StringType()) for c in kind["columns"]])
        rows = spark.read.options(**CSV_READ_OPTIONS | {"enforceSchema": "true"}, multiLine=True,
                                  basePath=path).schema(schema).csv(kind["files"])
        out = rows if out is None else out.unionByName(rows, allowMissingColumns=True)
    if out is None:
        raise FileNotFoundError(f"no CSV file with a header under {path}")
    texts = [f.name for f in out.schema if isinstance(f.dataType, T.StringType)]
    return out.select(*texts, *[c for c in out.columns if c not in texts])
