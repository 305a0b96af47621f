"""Winnowing against a plain version, and the order of neighbours."""

import random

import pytest
from pyspark.sql import functions as F

from starload.llm import winnowing


def _words(rng, n, vocabulary=40):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def test_selects_the_rightmost_smallest_hash_of_each_window(spark):
    rng = random.Random(3)
    texts = [_words(rng, n, v) for n, v in ((1, 9), (4, 9), (5, 9), (12, 9), (13, 2), (60, 3), (300, 40))]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, text string")
    k, w = 5, 8
    grams = winnowing._sliding(F.transform(F.split("text", " "), lambda x: F.xxhash64(x)), k,
                               lambda a, b: F.xxhash64(a, b))
    got = rows.select("id", grams.alias("grams"), winnowing.gram_positions(
        winnowing.winnow(F.col("text"), k, w)).alias("positions")).collect()
    for row in got:
        n_words = len(texts[row["id"]].split())
        hashes = [h >> winnowing.POSITION_BITS for h in row["grams"]]
        assert len(hashes) == max(1, n_words - k + 1)
        expected = []
        for start in range(max(1, len(hashes) - w + 1)):
            window = range(start, min(start + w, len(hashes)))
            best = min(window, key=lambda i: (hashes[i], -i))
            if best not in expected:
                expected.append(best)
        assert row["positions"] == expected


def test_shared_passage_is_always_found(spark):
    rng = random.Random(5)
    passage = _words(rng, winnowing.WORDS_PER_GRAM + winnowing.WINDOW - 1, 10_000)
    rows = [(f"{_words(rng, a)} {passage} {_words(rng, b)}", f"{_words(rng, b)} {passage}")
            for a, b in ((1, 40), (17, 3), (90, 90))]
    shared = spark.createDataFrame(rows, "a string, b string").select(F.size(F.array_intersect(
        winnowing.gram_hashes(winnowing.winnow(F.col("a"))),
        winnowing.gram_hashes(winnowing.winnow(F.col("b"))))).alias("n")).collect()
    assert all(r["n"] >= 1 for r in shared)


@pytest.mark.parametrize("rows_per_range", [1, 3, 1000])
def test_next_text_goes_round_in_descending_order(spark, rows_per_range):
    ids = [5, 9, -3, 40, 41, 7, 100, 12, None, 9]
    rows = [(i, f"text {i} {n}") for n, i in enumerate(ids)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = winnowing.with_next_text(docs, rows_per_range=rows_per_range).collect()
    order = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0), r[1]))
    expected = {(i, t, order[(n + 1) % len(order)][1]) for n, (i, t) in enumerate(order)}
    assert {(r["doc_id"], r["text"], r["next_text"]) for r in got} == expected
    assert len(got) == len(rows)


def test_text_without_spaces_is_recognised_behind_an_insertion(spark):
    rng = random.Random(9)
    text, other = ("".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(3000)) for _ in range(2))
    rows = spark.createDataFrame([(text, "x" + text), (text, text[:1500] + "yz" + text[1500:]),
                                  (text, other)], "a string, b string")
    same, inserted, different = [r[0] for r in rows.select(winnowing.likeness(
        winnowing.winnow(F.col("a")), winnowing.winnow(F.col("b")))).collect()]
    assert same > 0.98 and inserted > 0.98 and different == 0


def test_likeness_and_odd_texts(spark):
    rows = [("", None, 1.0), ("a b c", "a  b\nc", 1.0), ("a b c", "x y z", 0.0), ("x", "", 0.0),
            ("z" * 50_000, "z" * 50_000, 1.0)]
    got = spark.createDataFrame(rows, "a string, b string, expected double").select(
        "expected", winnowing.likeness(winnowing.winnow(F.col("a")),
                                       winnowing.winnow(F.col("b"))).alias("got")).collect()
    assert [r["got"] for r in got] == [r["expected"] for r in got]
    docs = spark.createDataFrame([(1, "a b", 5)], "doc_id long, text string, fingerprint int")
    assert winnowing.fingerprint_documents(docs).columns[-1] == "_fingerprint"
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert winnowing.with_next_text(empty).count() == 0
