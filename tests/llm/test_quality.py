"""The additive quality model: held-out accuracy, interactions and odd rows."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from starload.llm import quality


def _rows(n=600):
    """Made-up prose, shouting and symbol noise."""
    rng = random.Random(8)
    words = ["the", "river", "runs", "past", "old", "mills", "and", "quiet", "fields", "where",
             "people", "walk", "on", "summer", "evenings", "with", "their", "dogs"]
    rows = []
    for i in range(n):
        text = " ".join(rng.choice(words) for _ in range(rng.randrange(5, 120)))
        good = i % 4 != 0
        if not good:
            text = text.upper().replace(" ", "!! ") if i % 8 else " ".join(
                w + "###" for w in text.split())
        rows.append((i, text, int(good)))
    return rows


def test_held_out_documents_are_told_apart(spark):
    rows = _rows()
    docs = spark.createDataFrame([(i, t, 0.5) for i, t, _ in rows], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows] + [(None, 1), (3, None), (5, 1)],
                                   "doc_id long, quality int")
    scored = quality.score_texts(docs, quality.train(docs, labels)) \
        .withColumn("held", quality.held_out("doc_id")).collect()
    truth = {i: q for i, _, q in rows}
    held = [r for r in scored if r["held"]]
    assert {r["doc_id"] for r in held} == {i for i, *_ in rows if zlib.crc32(str(i).encode()) % 5 == 0}
    right = sum((r["_score"] >= quality.THRESHOLD) == truth[r["doc_id"]] for r in held)
    assert right / len(held) > 0.95
    kept = quality.keep_good(docs, labels)
    assert kept.columns == docs.columns
    assert 0.7 < kept.count() / len(rows) < 0.8


def test_pairs_learn_what_single_features_cannot():
    rng = np.random.default_rng(1)
    x = rng.random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = quality.AdditiveModel.fit(x[:3000], y[:3000], rounds=60, n_pairs=2)
    assert (1, 0) in model.pairs
    assert ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.9


def test_shallow_tree_splits_where_the_labels_change():
    gradient, weight = np.array([-4., -4, -4, 5, 5]), np.full(5, 5.0)
    leaves = quality.shallow_tree(gradient, weight, depth=1, smooth=0.0)
    assert leaves.tolist() == pytest.approx([-0.8, -0.8, -0.8, 1, 1])


def test_odd_texts_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, " \n "), (3, "x" * 300_000), (3, "a b")],
                                 "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    scores = [r["score"] for r in quality.score_texts(docs, quality.train(docs, none)).collect()]
    assert len(scores) == 5 and all(0 <= s <= 1 for s in scores)
    assert quality.keep_good(docs.where(F.lit(False)), none).count() == 0
