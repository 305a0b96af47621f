"""Mix sources to target weights by Poisson replication.

Every source gets a target repetition rate: the bytes it should contribute
divided by the bytes it has. Each document is then repeated a
Poisson-distributed number of times with that mean. The draw inverts the
distribution at a uniform number hashed from a seed and the document, so a
rerun (or a task retried on another executor) makes the same copies without
any coordination, and the copies are spread in a random global order.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, functions as F

from starload.llm.common import WorkTables, fresh, read_table

#: A Poisson draw with a larger mean is the sum of several draws of at most this mean.
MAX_MEAN = 8.0
#: Counts tabulated per draw; beyond them a mean of 8 leaves less than 1e-30.
TABLE_LENGTH = 64


def source_rates(docs: DataFrame, weights: dict[str, float] | None = None,
                 exponent: float = 0.7, epochs: float = 1.0, source: str = "source",
                 text: str = "text") -> DataFrame:
    """One row per source with its repetition rate and Poisson table.

    ``weights`` are the target shares of bytes by source (they are scaled to
    sum to one; a source without a weight is left out). Without them a
    source's target is its size to the power ``exponent``, which flattens the
    mix. The target size is ``epochs`` times the input. A null source is a
    source of its own, named by the key ``None``. A source that holds no bytes
    keeps rate 1.
    """
    spark = docs.sparkSession
    sizes = docs.groupBy(_key(source).alias("mix_key"), F.col(source).alias("mix_source")).agg(
        F.sum(F.coalesce(F.octet_length(text), F.lit(0))).alias("mix_bytes"))
    if weights is None:
        weighted = sizes.withColumn("mix_weight", F.pow("mix_bytes", F.lit(float(exponent))))
    else:
        rows = [("" if s is None else f"={s}", float(w)) for s, w in weights.items()]
        given = spark.createDataFrame(rows, "mix_key string, mix_weight double")
        weighted = sizes.join(given, "mix_key")
    weighted = WorkTables(spark, "mixing").keep(weighted, "sources")
    present = weighted.agg(F.sum("mix_bytes"), F.sum("mix_weight")).first()
    total = sizes.agg(F.sum("mix_bytes")).first()[0] if weights else present[0]
    target = float(epochs) * float(total or 0) / float(present[1] or 1)
    rate = F.when(F.col("mix_bytes") > 0, F.col("mix_weight") * target / F.col("mix_bytes")) \
        .otherwise(F.lit(1.0))
    rates = weighted.withColumn("mix_rate", rate) \
        .withColumn("mix_draws", F.greatest(F.ceil(F.col("mix_rate") / MAX_MEAN), F.lit(1)))
    mean = F.col("mix_rate") / F.col("mix_draws")
    mass = F.transform(F.array(*[F.lit(math.lgamma(k + 1)) for k in range(TABLE_LENGTH)]),
                       lambda log_factorial, k: F.when(mean > 0, F.exp(
                           k * F.log(mean) - mean - log_factorial))
                       .otherwise(F.when(k == 0, 1.0).otherwise(0.0)))
    return rates.withColumn("mix_mass", mass).withColumn("mix_cdf", F.transform(
        "mix_mass", lambda _, k: F.aggregate(F.slice("mix_mass", F.lit(1), k + 1),
                                             F.lit(0.0), lambda a, p: a + p))) \
        .drop("mix_mass", "mix_weight")


def _key(source: str):
    """A non-null join key under which a null source equals itself."""
    return F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None,
                exponent: float = 0.7, epochs: float = 1.0, seed: int = 17,
                source: str = "source", text: str = "text", doc_id: str = "doc_id",
                copy_column: str | None = None) -> DataFrame:
    """``docs`` with each row repeated by its Poisson count, globally shuffled.

    Returns the columns of ``docs``; ``copy_column`` adds the number of the
    copy, from 1. Rows that repeat both id and text draw the same count. Null
    ids and null or empty texts take part like any other row. An empty table
    stays empty. See ``source_rates`` for the targets.
    """
    rates = source_rates(docs, weights, exponent, epochs, source, text)
    key, count, copy, order, rate_key, draws, cdf = fresh(
        docs, "mix_row_key", "mix_count", "mix_copy", "mix_order", "mix_key_", "mix_draws_",
        "mix_cdf_")
    table = rates.select(F.col("mix_key").alias(rate_key), F.col("mix_draws").alias(draws),
                         F.col("mix_cdf").alias(cdf))
    identity = [F.col(doc_id), F.col(text)]

    def draw(number):
        """How many counts have a cumulative probability below a hashed uniform."""
        uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), number, *identity), 11)
                   + F.lit(0.5)) / F.lit(float(2 ** 53))
        return F.size(F.filter(F.col(cdf), lambda p: p < uniform)).cast("long")

    counted = docs.withColumn(key, _key(source)) \
        .join(table, F.col(key) == F.col(rate_key)) \
        .withColumn(count, F.aggregate(F.sequence(F.lit(1).cast("long"), F.col(draws)),
                                       F.lit(0).cast("long"), lambda a, j: a + draw(j)))
    copies = counted.where(F.col(count) > 0) \
        .withColumn(copy, F.explode(F.sequence(F.lit(1).cast("long"), F.col(count)))) \
        .withColumn(order, F.xxhash64(F.lit(seed + 1), F.col(copy), *identity))
    columns = [F.col(f"`{c}`") for c in docs.columns]
    if copy_column:
        columns.append(F.col(copy).alias(copy_column))
    return copies.repartition(order).sortWithinPartitions(order).select(*columns)


def mix_documents(spark: SparkSession, source: str) -> DataFrame:
    """The document table mixed so that large sources weigh less than their size."""
    return mix_sources(read_table(spark, source, "documents"), copy_column="copy")
