"""Source mixing: Poisson counts, target shares and odd rows."""

import math

import pytest
from pyspark.sql import functions as F

from starload.llm import mixing

SCHEMA = "doc_id long, text string, source string, mix_count int"


def _docs(spark, sizes):
    rows = [(i, "x" * 10, source, 7) for source, n in sizes.items() for i in range(n)]
    return spark.createDataFrame(rows, SCHEMA)


def test_sources_reach_their_weights(spark):
    docs = _docs(spark, {"big": 9000, "small": 1000})
    got = {r["source"]: r["count"] for r in mixing.mix_sources(
        docs, {"big": 1, "small": 1}).groupBy("source").count().collect()}
    assert got["big"] == pytest.approx(5000, rel=0.06)
    assert got["small"] == pytest.approx(5000, rel=0.06)


def test_counts_follow_the_poisson_distribution(spark):
    docs = _docs(spark, {"a": 20000})
    counts = mixing.mix_sources(docs, {"a": 1.0}, epochs=2.0).groupBy("doc_id").count() \
        .groupBy("count").agg(F.count("*").alias("n")).collect()
    share = {r["count"]: r["n"] / 20000 for r in counts}
    for k in range(1, 6):
        assert share[k] == pytest.approx(math.exp(-2) * 2 ** k / math.factorial(k), abs=0.012)


def test_high_rates_are_sums_of_draws(spark):
    docs = _docs(spark, {"a": 300})
    total = mixing.mix_sources(docs, {"a": 1.0}, epochs=50.0).count()
    assert total == pytest.approx(15000, rel=0.05)


def test_same_seed_same_copies_and_other_order(spark):
    docs = _docs(spark, {"a": 200, "b": 50})
    first = mixing.mix_sources(docs, copy_column="copy").collect()
    again = mixing.mix_sources(docs.repartition(5), copy_column="copy").collect()
    assert sorted(first) == sorted(again)
    assert [r["doc_id"] for r in first] != sorted(r["doc_id"] for r in first)


def test_odd_rows(spark):
    rows = [(None, "a b", None, 1), (1, None, None, 2), (1, "", "s", None), (2, "t" * 100, "s", 3),
            (2, "t" * 100, "s", 3)]
    out = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA), epochs=20.0)
    assert out.columns == ["doc_id", "text", "source", "mix_count"]
    assert {r["source"] for r in out.collect()} == {None, "s"}
    empty = spark.createDataFrame([], SCHEMA)
    assert mixing.mix_sources(empty).count() == 0
    assert mixing.mix_sources(empty, {"s": 1.0}).count() == 0
