"""Near-duplicate vectors against the cosines of all pairs."""

import numpy as np
import pytest

from salesmart.llm import embeddings


def _vectors():
    rng = np.random.default_rng(4)
    centre = rng.normal(size=16)
    close = [centre + rng.normal(size=16) * s for s in np.linspace(0.05, 0.6, 40)]
    return [*rng.normal(size=(60, 16)), *close, centre, centre, centre * 3, -centre]


@pytest.mark.parametrize("block", [1024, 8])
def test_links_and_groups_equal_those_of_all_pairs(spark, block):
    vectors = [v.tolist() for v in _vectors()]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, vectors[-2][:8]]
    rows = [(i, v, 1) for i, v in enumerate(vectors + odd)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, n_links int").repartition(4)
    got = {r.vec_id: r for r in embeddings.near_duplicates(frame, block=block).collect()}
    units = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = units @ units.T >= 0.9
    group = np.arange(len(units))
    for _ in group:
        group = np.array([group[row].min() for row in near])
    assert [got[i].n_links for i in range(len(units))] == (near.sum(1) - 1).tolist()
    assert [got[i].component_id for i in range(len(units))] == group.tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(len(vectors), len(rows)))


def test_small_batches_give_the_same_links(spark, monkeypatch):
    """Chains reach across the parts in which buckets are compared."""
    turns = np.arange(0, 3, 0.3)
    circle = np.stack([np.cos(turns), np.sin(turns), *np.zeros((6, len(turns)))], 1)
    frame = spark.createDataFrame([(i, v) for i, v in enumerate(circle.tolist())], "vec_id long, embedding array<double>")
    monkeypatch.setattr(embeddings, "MEMBERS", 3)
    got = sorted(embeddings.near_duplicates(frame).collect())
    assert [r.n_links for r in got] == [1, *[2] * 8, 1] and {r.component_id for r in got} == {0}


def test_smallest_linked_place():
    a, b = np.array([5, 3, 9, 8, 7]), np.array([3, 1, 8, 7, 6])
    assert embeddings.smallest_linked(a, b, 10).tolist() == [0, 1, 2, 1, 4, 1, 6, 6, 6, 6]


def test_recall_at_the_least_cosine():
    rng = np.random.default_rng(0)
    a, step = rng.normal(size=(2, 2000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    step -= (step * a).sum(1, keepdims=True) * a
    b = 0.9 * a + np.sqrt(0.19) * step / np.linalg.norm(step, axis=1, keepdims=True)
    met = [bool(set(x) & set(y)) for x, y in zip(embeddings.bucket_keys(a).tolist(), embeddings.bucket_keys(b).tolist())]
    assert np.mean(met) > 0.995


def test_no_rows(spark):
    assert embeddings.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []
