"""Approximate statistics with bounded error, and repeatable sampling.

All estimators are mergeable sketches that Spark combines partially on each
executor: HyperLogLog++ for distinct counts and the Greenwald-Khanna sketch
behind ``percentile_approx`` for quantiles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(value, relative_sd: float = 0.01) -> Column:
    """Estimated number of distinct non-null values (relative std. error
    ``relative_sd``)."""
    return F.approx_count_distinct(value, rsd=relative_sd)


def approx_quantiles(value, probs: list[float], accuracy: int = 10_000) -> Column:
    """Estimated quantiles; rank error at most n / ``accuracy``."""
    return F.percentile_approx(value, probs, accuracy)


def frequent_values(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Values of ``column`` (non-null) on at least ``min_share`` of its rows,
    with their share.

    Counting is a partial aggregation per executor, so even a value on a
    third of all rows costs one partial count per task; the denominator is a
    scalar subquery over the same rows.
    """
    rows = df.where(F.col(column).isNotNull())
    total = rows.agg(F.count(F.lit(1))).scalar()
    counts = rows.groupBy(column).agg(F.count(F.lit(1)).alias("__n"))
    return (counts.select(column, (F.col("__n") / total).alias("est_share"))
            .where(F.col("est_share") >= min_share))


def bernoulli_sample(df: DataFrame, fraction: float, seed: int,
                     identity: list[str] | None = None) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The decision is a hash of the seed and the row's identity columns (all
    columns by default), so the same seed and input give the same sample no
    matter how the rows are partitioned or ordered.
    """
    cols = identity or df.columns
    h = F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in cols])
    u = (F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53))
    return df.where(u < F.lit(fraction))
