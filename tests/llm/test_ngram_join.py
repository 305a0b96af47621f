"""The n-gram join and connected components against plain versions."""

import random
from itertools import combinations

import pytest

from starload.llm import ngram_join
from starload.llm.components import connected_components


def _components(nodes, links):
    name = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(name[a], name[b])
            if name[a] != low or name[b] != low:
                name[a] = name[b] = low
                changed = True
    return name


def test_components_of_random_links(spark):
    rng = random.Random(6)
    links = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)]
    links += [(i, i + 1) for i in range(1000, 1100)] + [(2000, i) for i in range(2001, 2400)]
    rows = [*links, (5, None), (None, None), (7, 7), links[0]]
    got = {r["node"]: r["component"] for r in connected_components(
        spark.createDataFrame(rows, "a long, b long")).collect()}
    expected = _components({n for link in links for n in link}, links)
    linked = {n for a, b in links if a != b for n in (a, b)}
    assert got == {n: c for n, c in expected.items() if n in linked}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def _shingles(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\r\x0b\x0c":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10 ** 6)}"
    return " ".join(words)


@pytest.mark.parametrize("fragment_bytes,segment", [(2_000, 16), (24_000_000, 4096)])
def test_equals_the_comparison_of_all_pairs(spark, monkeypatch, fragment_bytes, segment):
    monkeypatch.setattr(ngram_join, "SEGMENT_GRAMS", segment)
    rng = random.Random(9)
    texts = []
    common = [f"common{i}" for i in range(60)]
    for group in range(12):
        words = [f"g{group}w{rng.randrange(500)}" for _ in range(rng.choice([6, 9, 30, 120, 300]))]
        texts += [_edited(rng, words, rng.randrange(4)) for _ in range(rng.randrange(1, 9))]
        texts.append(" ".join(words[:10] + common + words[10:]))
    texts += ["", None, " \n\t", "one", "ONE ", "one two", "one two three four",
              "a b c d e f g h", "a b c d e f g h i", "é É", "é é", "A b c", "x" * 40_000]
    rows = [(i * 3, t) for i, t in enumerate(texts)]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.similar_sets(
        spark.createDataFrame(rows, "doc_id long, text string"), fragment_bytes).collect()}
    sets = {i: _shingles(t) for i, t in rows}
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and
             100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    assert len(links) > 40
    name = _components(sets, links)
    assert got == {i: (len(s), name[i]) for i, s in sets.items()}


def test_one_document_of_each_group_stays(spark):
    rows = [(4, "a b c d e f", "x"), (2, "a b c d e F", "y"), (3, None, "z"), (None, "a b c d e f", "n"),
            (9, "something else entirely", None), (10, "", None), (11, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component string")
    kept = ngram_join.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {2, 3, None, 9, 10, 11}
    assert ngram_join.keep_one_per_group(docs.limit(0)).count() == 0
