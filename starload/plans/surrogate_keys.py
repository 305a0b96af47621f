"""Whole-number keys for the members of dimensions, the same from load to load.

The keys are a stored table. A load gives the members that it sees for the first time
the next numbers, without gaps, and no key ever changes. Numbering takes no sort and no
window over all members: each task numbers its own rows, and the tasks' row counts say
where each one starts.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.session import checkpointed

KEYS_SCHEMA = "member_id bigint, member_key bigint, first_load int, dimension string"
#: Spark's increasing ids hold the row's place within its partition in these low bits.
PLACE_BITS = 33


def numbered(rows: DataFrame, column: str, after: int = 0) -> DataFrame:
    """``rows`` with the numbers ``after`` + 1, ``after`` + 2, ... in ``column``."""
    rows = checkpointed(rows)   # both passes below have to see the same partitions
    sizes = {r[0]: r[1] for r in rows.groupBy(F.spark_partition_id()).count().collect()}
    parts = sorted(sizes)
    starts = accumulate((sizes[p] for p in parts), initial=after)
    offsets = rows.sparkSession.createDataFrame(list(zip(parts, starts)), "__part int, __start long")
    place = F.monotonically_increasing_id().bitwiseAND(F.lit(2 ** PLACE_BITS - 1))
    return rows.withColumns({"__part": F.spark_partition_id(), "__place": place}) \
        .join(F.broadcast(offsets), "__part") \
        .withColumn(column, F.col("__start") + F.col("__place") + 1).drop("__part", "__place", "__start")


def read_keys(spark: SparkSession, folder: str) -> DataFrame:
    """(dimension, member_id, member_key, first_load) of every member seen so far."""
    return spark.read.schema(KEYS_SCHEMA).parquet(folder) \
        .select("dimension", "member_id", "member_key", "first_load")


def assign_keys(spark: SparkSession, members: dict[str, DataFrame], folder: str, load: int) -> None:
    """Give keys to members that have none yet.

    ``members`` names the dimensions, each with a DataFrame whose first column is the
    member's id; repeated ids count once and null ones not at all. ``folder`` holds the
    keys, empty at first. Repeating a load, or going on after a stop, changes no key.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(path)
    for dimension, seen in members.items():
        known = read_keys(spark, folder).where(F.col("dimension") == dimension)
        last = known.agg(F.max("member_key")).first()[0] or 0
        ids = seen.select(F.col(seen.columns[0]).cast("bigint").alias("member_id")) \
            .where("member_id IS NOT NULL").distinct()
        fresh = ids.join(known, "member_id", "left_anti")
        numbered(fresh, "member_key", last) \
            .select("member_id", "member_key", F.lit(load).alias("first_load"),
                    F.lit(dimension).alias("dimension")) \
            .write.mode("append").partitionBy("dimension").parquet(folder)
