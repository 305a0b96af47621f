"""File sources and sinks: header CSV, partitioned Parquet, single files.

CSV is read by header with every value as text. Writers keep text exact:
surrounding spaces are not trimmed, an empty string stays an empty string
(written as ``""``) and null stays null (written as nothing).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A null marker that never occurs in data, so an empty quoted field reads
# back as an empty string rather than null.
_NO_NULL_TEXT = "\u0001\u0001"

CSV_WRITE_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": "\\",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "nullValue": _NO_NULL_TEXT,
    "escape": "\\",
    "enforceSchema": "false",
}

#: Folders that a writing task fills side by side. The rows of any others are sorted first.
OPEN_FOLDERS = 16
#: The same for rows that come folder by folder: a task reads no more files than this at once,
#: as Spark counts each as 4 MB at least.
READ_FOLDERS = 80


@contextmanager
def unsorted_folders(spark: SparkSession, folders: int = OPEN_FOLDERS) -> Iterator[None]:
    """Write into ``col=value`` folders without sorting each task's rows by folder, so a
    task's memory doesn't grow with its rows."""
    key = "spark.sql.maxConcurrentOutputFileWriters"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(folders))
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def read_csv_header(spark: SparkSession, path: str, schema: T.StructType | None = None,
                    multiline: bool = False) -> DataFrame:
    """Read a CSV tree by header: names from the header, values as text,
    ``col=value`` folders as typed partition columns.

    With ``enforceSchema`` off, every file's header is checked against the
    schema, so files whose columns differ in name or order fail the read.
    ``multiline`` keeps line breaks inside quotes; a file is then read by one task.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS, multiLine=multiline)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_csv_text(spark: SparkSession, path: str, columns: Sequence[str],
                  multiline: bool = False) -> DataFrame:
    """Read header CSV with the given columns, all as text."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return read_csv_header(spark, path, schema, multiline)


def write_csv(df: DataFrame, path: str, files: int | None = 1, mode: str = "append",
              partition_by: Sequence[str] = ()) -> None:
    """Write header CSV. ``files`` output files per run (None: one per task);
    the shuffle before the write keeps the upstream scan parallel."""
    out = df.repartition(files) if files else df
    writer = out.write.mode(mode).options(**CSV_WRITE_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with unsorted_folders(df.sparkSession):
        writer.csv(path)


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                  mode: str = "append", compression: str = "snappy",
                  files_per_partition: int | None = 1, dynamic: bool = False,
                  gathered: bool = False) -> None:
    """Write Parquet, optionally partitioned by ``partition_by`` folders.

    ``files_per_partition=1`` brings each partition value to one task, so a
    run writes one file per folder; ``None`` rebalances rows into
    advisory-size tasks instead, which splits a large value over several
    files. ``dynamic`` replaces only the folders being written. ``gathered`` rows come
    from files that hold one folder's rows each: the tasks that read them write them,
    without a shuffle, and a folder gets no more files than it was read from, unless
    large ones are split.
    """
    cols = list(partition_by)
    if gathered:
        out = df
    elif cols and files_per_partition == 1:
        out = df.repartition(*cols)
    elif cols and files_per_partition:
        salt = (F.abs(F.xxhash64(*df.columns)) % files_per_partition)
        out = df.repartition(*cols, salt)
    elif cols:
        out = df.hint("rebalance", *cols)
    elif files_per_partition:
        out = df.repartition(files_per_partition)
    else:
        out = df
    writer = out.write.mode(mode).option("compression", compression)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if cols:
        writer = writer.partitionBy(*cols)
    with unsorted_folders(df.sparkSession, READ_FOLDERS if gathered else OPEN_FOLDERS):
        writer.parquet(path)


def write_single_parquet(df: DataFrame, path: str, mode: str = "append") -> None:
    """Write exactly one Parquet file for the whole DataFrame."""
    df.repartition(1).write.mode(mode).parquet(path)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None
                 ) -> DataFrame:
    """Read (partitioned) Parquet; a schema fixes partition column types."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
