"""Helpers shared by the corpus operators: working tables and column names."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Iterable, Iterator
from io import BytesIO
from pathlib import Path
from zipfile import ZipFile

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from starload.session import run_folder

_SHIPPED: set[str] = set()
#: Whether a query's shuffle files go as soon as it ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers.

    Functions that run there are sent by the name of their module. The first
    call of an application writes the package's sources to the shared folder,
    from where every executor fetches them.
    """
    context, package = spark.sparkContext, Path(__file__).resolve().parent.parent
    if context.applicationId in _SHIPPED or not package.is_dir():
        return
    archive = BytesIO()
    with ZipFile(archive, "w") as files:
        for source in sorted(package.rglob("*.py")):
            files.write(source, source.relative_to(package.parent))
    target = spark._jvm.org.apache.hadoop.fs.Path(f"{run_folder(spark, 'package')}/sources.zip")
    storage = target.getFileSystem(spark._jsc.hadoopConfiguration())
    stream = storage.create(target)
    stream.write(bytearray(archive.getvalue()))
    stream.close()
    context.addPyFile(storage.makeQualified(target).toString())
    _SHIPPED.add(context.applicationId)


class WorkTables:
    """Intermediate tables of one run, as Parquet in the shared folder.

    A kept table cuts the lineage: a lost executor costs a re-read, never a
    re-run of everything before it. ``drop`` frees a table that later steps
    no longer read; it deletes only folders this object wrote.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.folder = run_folder(spark, name)
        self._written: set[str] = set()

    def path(self, label: str) -> str:
        if label in self._written:
            raise ValueError(f"{label} is already written")
        self._written.add(label)
        return f"{self.folder}/{label}"

    def keep(self, df: DataFrame, label: str, free_shuffles: bool = False) -> DataFrame:
        """Write a table and read it back. With ``free_shuffles`` the shuffle files behind it
        go at once; otherwise they stay until Spark notices that nothing refers to them."""
        path, conf = self.path(label), self.spark.conf
        previous = conf.get(FREE_SHUFFLES, "false")
        conf.set(FREE_SHUFFLES, str(free_shuffles or previous == "true").lower())
        try:
            df.write.parquet(path)
        finally:
            conf.set(FREE_SHUFFLES, previous)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *labels: str) -> None:
        for label in labels:
            self._written.remove(label)
            target = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{label}")
            conf = self.spark._jsc.hadoopConfiguration()
            target.getFileSystem(conf).delete(target, True)


def release_memory() -> None:
    """Give a Python worker's freed memory back to the system.

    Workers live on between tasks. Without this, what an earlier step had used stays
    with them and is missing in the next.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)   # the GNU C library has it
    if trim:
        trim(0)


def fresh(df: DataFrame, *names: str) -> list[str]:
    """Column names like ``names`` that no column of ``df`` has already."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        taken.add(name.lower())
        out.append(name)
    return out


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often the body
    (or a lambda inside it) refers to it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def text_chunks(batches: Iterable[pa.RecordBatch], column: str,
                max_bytes: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that the texts of a piece hold about ``max_bytes``
    at most (a single longer text is a piece of its own)."""
    for batch in batches:
        texts = batch.column(column)
        if batch.num_rows == 0:
            continue
        sizes = pa.compute.fill_null(pa.compute.binary_length(texts), 0).to_numpy(
            zero_copy_only=False)
        start, held = 0, 0
        for i, size in enumerate(sizes.tolist()):
            if held and held + size > max_bytes:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        yield batch.slice(start)


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """One table of a folder that holds one Parquet dataset per table."""
    return spark.read.parquet(f"{source}/{name}.parquet")
