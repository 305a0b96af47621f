"""Line deduplication against a plain version, and the perfect hash."""

import random
from collections import defaultdict

import numpy as np
import pytest

from starload.llm import line_dedup, perfect_hash

SPACE = " \t\n\r\x0b\x0c"


def _key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))


def _expected(rows):
    holders = defaultdict(set)
    order = lambda i: (i is None, i or 0)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[_key(line)].add(doc_id)
    out = []
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(_key(x)) < 10 or len(holders[_key(x)]) < 2
                or min(holders[_key(x)], key=order) == doc_id]
        out.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("chunk_bytes", [300, 16_000_000])
def test_equals_the_plain_version(spark, monkeypatch, chunk_bytes):
    monkeypatch.setattr(line_dedup, "CHUNK_BYTES", chunk_bytes)
    monkeypatch.setattr(line_dedup, "SHARD_BYTES", chunk_bytes * 2)
    rng = random.Random(2)
    pool = ["A common line here", "a COMMON line here  ", "\tanother shared line\r", "short", "",
            "ÄÖÜäöüßéè", "ÄÖÜäöüßéèx", "x" * 5000, " padded by no-break", "tenletters"]
    rows = [(i, "\n".join(rng.choice([*pool, f"own line number {i}"]) for _ in range(rng.randrange(1, 9))), i)
            for i in range(60)]
    rows += [(7, rows[7][1], 1), (None, "A common line here", 2), (None, "tenletters", 3),
             (100, None, 4), (101, "", 5), (102, "only line of its own\nonly line of its own", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, chunk int")
    out = line_dedup.drop_shared_lines(docs)
    assert out.columns == ["doc_id", "text", "chunk", "n_lines", "n_dropped"]
    got = sorted(((r["doc_id"], r["text"], r["n_lines"], r["n_dropped"]) for r in out.collect()), key=repr)
    assert got == _expected(rows)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert line_dedup.drop_shared_lines(docs).count() == 0


def test_perfect_hash_numbers_every_key_once():
    keys = np.unique(np.random.default_rng(4).integers(0, 2 ** 64, 50_000, dtype=np.uint64))
    levels = perfect_hash.build(keys)
    assert sorted(perfect_hash.number(levels, keys).tolist()) == list(range(len(keys)))
    assert sum(map(len, levels)) < len(keys)
    assert perfect_hash.build(keys[:0]) == []
    assert perfect_hash.number([], keys[:3]).tolist() == [-1, -1, -1]
