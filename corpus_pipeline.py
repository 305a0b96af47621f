"""Prepare a document table for language-model training, stage by stage.

Each stage takes the session, the documents so far and the folder of source
tables. Between stages the documents are written as Parquet in the shared
folder, so a stage reads exactly what the one before it kept, and a lost
executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from starload.llm import bpe, line_dedup, mixing, ngram_join, quality
from starload.llm.common import WorkTables, read_table


#: Documents handed to a Python worker at once. Spark's usual 10,000 are too much text.
DOCUMENTS_AT_ONCE = 500


def _hand_over_little(spark: SparkSession) -> None:
    """Bound the memory that texts take on their way to Python, for this session."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", DOCUMENTS_AT_ONCE)


def reject_poor_texts(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keep the documents that the quality model scores as good."""
    _hand_over_little(spark)
    return quality.keep_good(docs, read_table(spark, source, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Remove lines that a document with a smaller id holds too."""
    kept = line_dedup.drop_shared_lines(docs)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return ngram_join.keep_one_per_group(docs)


def mix(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Repeat documents so that the sources reach their target weights."""
    return mixing.mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Replace the texts by their token ids."""
    _hand_over_little(spark)
    encoded = bpe.encode_texts(docs.select("doc_id", "lang", "source", "text"),
                               bpe.default_vocabulary())
    return encoded.select("doc_id", "lang", "source",
                          F.size("token_ids").cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("reject poor texts", reject_poor_texts),
    ("drop repeated lines", drop_repeated_lines),
    ("drop near copies", drop_near_copies),
    ("mix sources", mix),
    ("encode", encode),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """Apply all stages to the document table and return the encoded documents."""
    work = WorkTables(spark, "pipeline")
    docs = read_table(spark, source, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = work.keep(stage(spark, docs, source), f"stage-{number}")
        if number:
            work.drop(f"stage-{number - 1}")
    return docs
