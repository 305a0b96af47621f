"""Suffix arrays, anchors and the removal of repeated passages."""

import random

import numpy as np
import pytest

from starload.llm import anchors, repeat_removal
from starload.llm.suffix_array import suffix_array


@pytest.mark.parametrize("letters", [b"a", b"ab", b"abc", bytes(range(256))])
def test_suffix_array_is_sorted(letters):
    rng = random.Random(len(letters))
    for n in [*range(12), *[rng.randrange(12, 200) for _ in range(150)]]:
        text = bytes(rng.choice(letters) for _ in range(n))
        assert suffix_array(text).tolist() == sorted(range(n), key=lambda i: text[i:])


def test_every_window_has_an_anchor_that_depends_on_its_bytes_alone(monkeypatch):
    rng = random.Random(7)
    window = bytes(rng.randrange(97, 101) for _ in range(anchors.MATCH))
    seen = set()
    for _ in range(30):
        left = rng.randrange(200)
        text = bytes(rng.randrange(97, 101) for _ in range(left)) + window + b"z" * rng.randrange(90)
        found = anchors.find(text)
        mine = np.flatnonzero((found.start <= left) & (found.start + found.length >= left + anchors.MATCH))
        assert len(mine) == 1
        seen.add(int(found.gram[mine[0]]))
    assert len(seen) == 1
    whole = anchors.find(text)
    monkeypatch.setattr(anchors, "LONGEST", 1 << 6)
    cut = anchors.find(text)
    covered = lambda f: {s + i for s, n in zip(f.start, f.length) for i in range(n - anchors.MATCH + 1)}
    assert covered(cut) == covered(whole) == set(range(len(text) - anchors.MATCH + 1))


def _expected(rows):
    """Mark the bytes under every window that was seen at an earlier place."""
    order = lambda r: (r[0] is None, r[0] or 0)
    first, out = {}, {}
    for doc_id, text in sorted(rows, key=order):
        raw = (text or "").encode()
        for i in range(len(raw) - 99):
            first.setdefault(raw[i:i + 100], (order((doc_id,)), i))
    for doc_id, text in rows:
        raw, gone = (text or "").encode(), set()
        for i in range(len(raw) - 99):
            if first[raw[i:i + 100]] < (order((doc_id,)), i):
                gone.update(range(i, i + 100))
        runs = sum(i - 1 not in gone for i in gone)
        out[doc_id, text] = bytes(c for i, c in enumerate(raw) if i not in gone), len(gone), runs
    return out


@pytest.mark.parametrize("bytes_each", [(4_000, 3_000, 2_000), (16_000_000, 32_000_000, 400_000)])
def test_equals_the_plain_version(spark, monkeypatch, bytes_each):
    for name, value in zip(("PART_BYTES", "RANGE_BYTES", "ARRAY_BYTES"), bytes_each):
        monkeypatch.setattr(repeat_removal, name, value)
    rng = random.Random(11)
    words = [f"{rng.choice('bcdfgé')}{rng.choice('aeiou')}{i % 37}" for i in range(300)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared = [prose(n) for n in (15, 40, 120)]
    texts = []
    for _ in range(60):
        parts = [prose(rng.randrange(40)) for _ in range(3)]
        parts.insert(rng.randrange(4), rng.choice(shared))
        text = " ".join(parts)
        if rng.random() < 0.5:
            at = rng.randrange(len(text))
            text = text[:at] + "#" + text[at + 1:]
        texts.append(text)
    texts += [texts[0], texts[0], shared[2] * 3, "x" * 700, "x" * 99, "x" * 100, "ab" * 300, "", None]
    rows = [(i * 2 - 30, t) for i, t in enumerate(texts)] + [(None, texts[5]), (4, texts[17]), (4, texts[17])]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, part int")
    out = repeat_removal.remove_repeats(docs)
    assert out.columns == ["doc_id", "text", "part", "kept", "n_removed", "n_spans"]
    got = out.collect()
    expected = _expected(rows)
    assert len(got) == len(rows)
    for row in got:
        assert (bytes(row["kept"]), row["n_removed"], row["n_spans"]) == expected[row["doc_id"], row["text"]]


def test_empty_table(spark):
    assert repeat_removal.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
