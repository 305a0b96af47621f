"""Ranking without funnelling all rows into one task.

A window with no partition key runs in a single task. ``dense_rank_global``
instead range-buckets the distinct values (bucket bounds come from an
approximate quantile sketch), ranks inside each bucket in parallel and adds
the number of distinct values in the buckets ahead, which is a handful of
numbers known on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.operators.joins import sized_broadcast


def dense_rank_global(df: DataFrame, value: str, rank_col: str = "rank",
                      descending: bool = True, buckets: int = 64) -> DataFrame:
    """Add a dense rank of ``value`` over the whole DataFrame.

    Equal values share a rank and ranks have no gaps; null values get a null
    rank. Highest first when ``descending``.
    """
    vals = df.select(F.col(value).alias("__v")).where(F.col("__v").isNotNull()).distinct()
    probs = [i / buckets for i in range(1, buckets)]
    bounds = sorted(set(vals.select(F.col("__v").cast("double").alias("__v"))
                        .approxQuantile("__v", probs, 0.001))) if buckets > 1 else []
    if bounds:
        arr = F.array(*[F.lit(float(b)) for b in bounds])
        bucket = F.size(F.filter(arr, lambda b: b < F.col("__v").cast("double")))
    else:
        bucket = F.lit(0)
    vals = vals.withColumn("__b", bucket)
    counts = {r["__b"]: r["n"] for r in vals.groupBy("__b").agg(F.count("*").alias("n")).collect()}
    order = sorted(counts, reverse=descending)
    offsets, running = {}, 0
    for b in order:
        offsets[b] = running
        running += counts[b]
    offset_col = F.lit(0)
    for b, off in offsets.items():
        offset_col = F.when(F.col("__b") == b, F.lit(off)).otherwise(offset_col)
    w = Window.partitionBy("__b").orderBy(F.col("__v").desc() if descending else F.col("__v"))
    ranked = vals.select("__v", (F.row_number().over(w) + offset_col).cast("int").alias(rank_col))
    return df.join(sized_broadcast(ranked), df[value] == ranked["__v"], "left").drop("__v")


def top_n_per_group(df: DataFrame, group: list[str], order: list, n: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group by ``order`` (row_number 1..n).

    Spark applies the ``rank <= n`` limit inside each partition before the
    shuffle, so every group ships at most ``n`` rows per partition.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= n))
