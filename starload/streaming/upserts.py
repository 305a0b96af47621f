"""A latest-version snapshot of orders maintained from the change stream.

The snapshot is a folder with a base and the changes since. A micro-batch is
reduced to its latest version per order and stored as a change set under its own
number; nothing that is there already is touched, so a small batch costs what it
holds. Readers combine base and changes. Now and then the change sets are folded
into a new base, which counts only once it is written whole.

A batch that is replayed after a stop replaces its own change set and nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starload.operators.dedupe import latest_version
from starload.schemas import SALES_ORDER_SCHEMA
from starload.streaming.common import read_parquet_stream, run_until_caught_up

#: Change sets after which a new base is written.
CHANGES_PER_BASE = 20


def _complete(spark: SparkSession, folder: str) -> list[int]:
    """The numbers of the ``n=<number>`` folders that were written whole."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/n=*/_SUCCESS")
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(int(s.getPath().getParent().getName()[2:]) for s in found or [])


def store_changes(batch: DataFrame, batch_id: int, snapshot: str) -> None:
    """Store the latest versions of one micro-batch as its change set."""
    latest_version(batch, "order_id", "updated_at").write.mode("overwrite") \
        .parquet(f"{snapshot}/changes/n={batch_id}")


def read_snapshot(spark: SparkSession, snapshot: str) -> DataFrame:
    """The latest version of every order, as of the last whole change set."""
    base, rows = _complete(spark, f"{snapshot}/base"), spark.createDataFrame([], SALES_ORDER_SCHEMA)
    paths = [f"{snapshot}/base/n={base[-1]}"] if base else []
    paths += [f"{snapshot}/changes/n={n}" for n in _complete(spark, f"{snapshot}/changes")
              if not base or n > base[-1]]
    if paths:
        rows = spark.read.schema(SALES_ORDER_SCHEMA).parquet(*paths)
    return latest_version(rows, "order_id", "updated_at")


def fold_changes(spark: SparkSession, snapshot: str, most: int = CHANGES_PER_BASE) -> bool:
    """Write a new base if there are more than ``most`` change sets since the
    last one. Older folders stay for readers that have them open."""
    base, changes = (_complete(spark, f"{snapshot}/{kind}") for kind in ("base", "changes"))
    if len([n for n in changes if not base or n > base[-1]]) <= most:
        return False
    read_snapshot(spark, snapshot).write.mode("overwrite").parquet(f"{snapshot}/base/n={changes[-1]}")
    return True


def merge_into_snapshot(batch: DataFrame, batch_id: int, snapshot: str) -> None:
    store_changes(batch, batch_id, snapshot)
    fold_changes(batch.sparkSession, snapshot)


def stream_order_upserts(spark: SparkSession, orders_path: str, snapshot: str,
                         checkpoint: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    orders = read_parquet_stream(spark, orders_path, SALES_ORDER_SCHEMA, max_files_per_trigger)
    writer = orders.writeStream.foreachBatch(
        lambda batch, number: merge_into_snapshot(batch, number, snapshot))
    run_until_caught_up(spark, writer, checkpoint)
    return read_snapshot(spark, snapshot)
