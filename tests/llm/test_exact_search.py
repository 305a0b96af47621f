"""Exact search by inner product against brute force."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from starload.llm import exact_search


def brute(rows, asks, k):
    """Every product, in Python integers."""
    usable = [(i, [math.floor(256 * x) for x in v]) for i, v, *_ in rows
              if i is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for query, q in usable:
        if asks(query):
            scores = [(-sum(a * b for a, b in zip(q, x)), i) for i, x in usable
                      if i != query and len(x) == len(q)]
            out |= {(query, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)}
    return out


@pytest.mark.parametrize("step,block", [(64, 262_144), (4, 60)])
def test_best_products(spark, monkeypatch, step, block):
    """Large groups of copies (ties), vectors of several lengths, unusable ones, and a
    column named like a result."""
    monkeypatch.setattr(exact_search, "FIRST_STEP", step)
    monkeypatch.setattr(exact_search, "BLOCK_VECTORS", block)
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(20, 10))
    vectors = centres[rng.integers(0, 20, 400)] + rng.normal(size=(400, 10)) * 0.2
    vectors[100:250] = vectors[0]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    rows += [(1000, None, 1), (1020, [math.nan] * 10, 1), (1040, [None] + [1.0] * 9, 1), (1060, [], 1),
             (1080, [2.0, 1.0], 1), (1081, [1.0, 1.0], 1), (1100, [1.0], 1), (None, vectors[3].tolist(), 1),
             (1120, [0.0] * 10, 1), (1140, [1e6] * 10, 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score int").repartition(7)
    got = exact_search.nearest_by_product(df, F.col("vec_id") % 20 == 0).collect()
    assert len(got) == len(set(got))
    assert set(map(tuple, got)) == brute(rows, lambda i: i % 20 == 0, 5)


def test_repeated_rows_and_huge_products(spark):
    """A copy is a candidate of its own, a repeated query is answered once, and products
    beyond 64 bits count as the largest one."""
    rows = [(0, [1.0]), (0, [1.0]), (1, [2.0]), (1, [2.0]), (2, [1.0])]
    schema = "vec_id long, embedding array<double>"
    got = exact_search.nearest_by_product(spark.createDataFrame(rows, schema), F.col("vec_id") == 0)
    assert [tuple(r) for r in got.orderBy("rank").collect()] == [
        (0, 1, 1, 131072), (0, 2, 1, 131072), (0, 3, 2, 65536)]
    huge = spark.createDataFrame([(0, [2.0 ** 30]), (1, [2.0 ** 30]), (2, [-(2.0 ** 30)])], schema)
    got = exact_search.nearest_by_product(huge, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [r["score"] for r in got] == [2 ** 63 - 1, -2 ** 63]


def test_limits_never_fall_short():
    rng = np.random.default_rng(1)
    numbers = rng.integers(-300, 300, size=(500, 16))
    block = exact_search.Block(np.arange(500), numbers, exact_search.choose_pivots(numbers[:100].astype(float)))
    assert (block.limits(numbers[:50]) >= numbers[:50] @ numbers.T).all()


def test_no_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    for rows in ([], [(0, None)], [(0, [1.0])]):
        found = exact_search.nearest_by_product(spark.createDataFrame(rows, schema), F.lit(True))
        assert found.count() == 0


def test_embeddings_table(spark, sf):
    import duckdb
    rows = duckdb.sql(f"SELECT vec_id, embedding FROM read_parquet('{sf}/embeddings.parquet')").fetchall()
    got = exact_search.search_embeddings(spark, sf).collect()
    assert set(map(tuple, got)) == brute(rows, lambda i: i % 50 == 0, 5)
