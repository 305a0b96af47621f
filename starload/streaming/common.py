"""Shared pieces of the streaming jobs.

Every job reads files as they arrive (declared schema, a bounded number of
files per micro-batch), keeps its progress and state in a checkpoint folder,
and runs with ``availableNow``: it processes everything present and stops,
so a scheduler can run it repeatedly and a restart resumes from the stored
progress without losing or repeating input.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

#: How queries keep what they remember between batches: on local disk, with a bound on
#: the memory beside it, and all of a join's part in one store.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}
#: Parts of that state at most. Every batch opens and saves each part, however few rows it
#: has. A query keeps the number of its first run; raise it for larger clusters.
STATE_PARTS = 24


@contextmanager
def state_settings(spark: SparkSession) -> Iterator[None]:
    """The settings above for queries that start meanwhile."""
    parts = "spark.sql.shuffle.partitions"
    wanted = {**STATE_CONF, parts: str(min(STATE_PARTS, int(spark.conf.get(parts))))}
    previous = {key: spark.conf.get(key, None) for key in wanted}
    try:
        for key, value in wanted.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def read_parquet_stream(spark: SparkSession, path: str, schema: T.StructType,
                        max_files_per_trigger: int | None = 1,
                        max_bytes_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def run_until_caught_up(spark: SparkSession, writer: DataStreamWriter, checkpoint: str,
                        timeout_s: float | None = None) -> StreamingQuery:
    """Start with ``availableNow`` and wait until all present input is done."""
    with state_settings(spark):
        query = (writer.option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()
    return query
