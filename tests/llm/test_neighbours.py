"""Search for the greatest inner products against all scores, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from gaugeflow.llm import neighbours
from gaugeflow.llm.storage import package_on_workers


@pytest.fixture(scope="module")
def clustered() -> np.ndarray:
    """Groups of close vectors, some of them equal, with lengths that differ."""
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 8)) * rng.uniform(0.5, 4, (12, 1))
    x = np.repeat(centres, 60, axis=0) + rng.normal(scale=0.02, size=(720, 8))
    x[100:180] = x[100]
    return np.round(x, 3)


def test_best_scores_equal_a_full_comparison(spark, clustered):
    package_on_workers(spark)
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(clustered)]
    odd = [None, [], [None] * 8, [float("nan")] * 8, [float("inf")] * 8]
    rows += [(1000 + 50 * i, v, "clash") for i, v in enumerate(odd)] + [(None, [1.0] * 8, "clash")]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, node string")
    whole = neighbours.whole_vectors(vectors, 256)
    got = neighbours.most_similar(whole, whole.filter("vec_id % 20 = 0"), k=5, block=50).collect()
    x = np.floor(clustered * 256).astype(np.int64)
    expected = set()
    for query in range(0, len(x), 20):
        scores = x @ x[query]
        best = [i for i in np.lexsort((np.arange(len(x)), -scores)) if i != query][:5]
        expected |= {(query, rank, int(i), int(scores[i])) for rank, i in enumerate(best, 1)}
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_few_or_no_vectors(spark):
    package_on_workers(spark)
    few = spark.createDataFrame([(0, [1.0, 2.0]), (7, [1.0]), (9, [0.0, 0.0])], "vec_id long, embedding array<double>")
    whole = neighbours.whole_vectors(few, 1)
    assert [tuple(r) for r in neighbours.most_similar(whole, whole.filter("vec_id = 0"), k=5).orderBy("rank").collect()] == [
        (0, 1, 7, 1), (0, 2, 9, 0)
    ]
    none = neighbours.whole_vectors(few.limit(0), 1)
    assert neighbours.most_similar(none, none, k=5).count() == 0


def test_trees_leave_far_groups_uncompared(clustered):
    x = np.floor(np.repeat(clustered, 20, axis=0) * 256)
    best = neighbours.Best(5, np.full(len(x), -(2**63)))
    compared = neighbours.search(x, x, np.arange(len(x)), best)
    assert compared < len(x) ** 2 / 2
    for query in range(0, len(x), 997):
        assert best.scores[query].tolist() == sorted((x @ x[query]).tolist(), reverse=True)[:5]


def test_no_inner_product_exceeds_its_bound():
    rng = np.random.default_rng(0)
    a, b = rng.normal(size=(2, 200, 5))
    a_radius, b_radius = rng.uniform(0, 2, (2, 200))
    step = rng.normal(size=(2, 200, 5))
    step /= np.sqrt((step**2).sum(axis=2, keepdims=True))
    inside = (a + step[0] * a_radius[:, None]) @ (b + step[1] * b_radius[:, None]).T
    assert (inside <= neighbours.bound(a, a_radius, b, b_radius)).all()
