"""Vector links against brute force."""

import math

import numpy as np
import pytest

from starload.llm import vector_dedup


@pytest.mark.parametrize("list_vectors,block", [(500, 4096), (40, 32)])
def test_links_and_groups(spark, monkeypatch, list_vectors, block):
    monkeypatch.setattr(vector_dedup, "LIST_VECTORS", list_vectors)
    monkeypatch.setattr(vector_dedup, "BLOCK", block)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(250, 32))
    near = centres[rng.integers(0, 60, 500)]
    near = near + rng.normal(size=near.shape) * 0.3
    vectors = np.concatenate([centres, near, np.repeat(centres[:1], 80, 0)]).astype(np.float32)
    rows = [(int(i), v.tolist(), 1) for i, v in enumerate(vectors)]
    odd = [None, [0.0] * 32, [math.nan] * 32, [math.inf] + [1.0] * 31, [None] + [1.0] * 31, [1.0, 2.0], []]
    rows += [(10_000 + i, v, None) for i, v in enumerate(odd)]
    got = {r["vec_id"]: r for r in vector_dedup.link_vectors(spark.createDataFrame(
        rows, "vec_id long, embedding array<float>, node int")).collect()}
    assert len(got) == len(rows)
    units = vector_dedup.unit(vectors)
    true = (units @ units.T >= 0.9).sum(1) - 1
    found = np.array([got[i]["n_links"] for i in range(len(vectors))])
    assert (found <= true).all()
    assert found.sum() >= 0.95 * true.sum() > 5000
    for i, row in got.items():
        assert row["kept"] == (row["component_id"] == i)
        assert (row["n_links"] > 0) or row["kept"]
        assert got[row["component_id"]]["component_id"] == row["component_id"]
    assert all(got[10_000 + i]["n_links"] == 0 and got[10_000 + i]["kept"] for i in range(len(odd)))


def test_probed_lists_reach_rare_pairs_at_the_threshold():
    """The sample's only links are those of a tight group."""
    rng = np.random.default_rng(8)
    tight = rng.normal(size=64) + rng.normal(size=(300, 64)) * 0.001
    quantiser = vector_dedup.Quantiser.fit(np.concatenate([rng.normal(size=(19_700, 64)), tight]), 2048)
    one, aside = (vector_dedup.unit(rng.normal(size=(2_000, 64))) for _ in range(2))
    aside = vector_dedup.unit(aside - (aside * one).sum(1, keepdims=True) * one)
    other = 0.9 * one + math.sqrt(1 - 0.9 ** 2) * aside
    a, b = (vector_dedup.closest(x, quantiser.centroids, quantiser.probes) for x in (one, other))
    reached = ((a == b[:, :1]).any(1) | (b == a[:, :1]).any(1)).mean()
    assert reached >= 0.93, (quantiser.probes, reached)


def test_every_vector_length_is_compared_with_its_own(spark):
    rng = np.random.default_rng(6)
    rows, groups = [], {}
    for size, pairs in ((16, 300), (3, 1), (40, 25), (1, 1)):
        for _ in range(pairs):
            vector = rng.normal(size=size)
            for copy in (vector, vector * 2 + rng.normal(size=size) * 0.01 * (size > 1)):
                groups[len(rows)] = len(rows) // 2 * 2
                rows.append((len(rows), copy.tolist()))
    got = {r["vec_id"]: r for r in vector_dedup.link_vectors(spark.createDataFrame(
        rows, "vec_id long, embedding array<double>")).collect()}
    assert {i: r["component_id"] for i, r in got.items()} == groups
    assert all(r["n_links"] == 1 for r in got.values())


def test_no_usable_vector(spark):
    schema = "vec_id long, embedding array<double>"
    assert vector_dedup.link_vectors(spark.createDataFrame([], schema)).count() == 0
    row = vector_dedup.link_vectors(spark.createDataFrame([(4, None)], schema)).first()
    assert tuple(row) == (4, 0, 4, True)
