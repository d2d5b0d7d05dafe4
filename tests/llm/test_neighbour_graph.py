"""Near-duplicate vectors against all pairs, on invented vectors."""

import numpy as np
import pytest

from staymart.llm.neighbour_graph import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, component long, v int"


def brute_force(vectors, similarity=0.9):
    """{vec_id: (links, smallest id reached)} from the whole similarity matrix."""
    ids = [i for i, *_ in vectors]
    x = np.array([v for _, v, *_ in vectors], np.float32).astype(np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = x @ x.T >= similarity
    np.fill_diagonal(linked, False)
    least = np.array(ids)
    while True:
        new = np.minimum(least, np.where(linked, least[None], max(ids)).min(1))
        if (new == least).all():
            return {i: (int(n), int(c)) for i, n, c in zip(ids, linked.sum(1), least, strict=True)}
        least = new


@pytest.mark.parametrize("spread", [0.01, 0.05, 0.3])
def test_groups_equal_brute_force(spark, spread):
    rng = np.random.default_rng(int(spread * 100))
    centres = rng.standard_normal((300, 32))
    rows = [c for k, c in enumerate(centres) for _ in range(1 if k > 40 else 400 if k == 0 else 10)]
    rows = np.array(rows) + spread * rng.standard_normal((len(rows), 32)) * (rng.random((len(rows), 1)) < 0.9)
    vectors = [(int(i), v.astype(np.float32).tolist(), 1, 2) for i, v in zip(rng.permutation(len(rows)), rows, strict=True)]
    want = brute_force(vectors)
    got = {r["vec_id"]: r for r in near_duplicate_vectors(spark.createDataFrame(vectors, SCHEMA).repartition(4)).collect()}
    assert set(got) == set(want)
    assert all(got[i]["n_links"] <= n for i, (n, _) in want.items())
    assert sum(r["n_links"] for r in got.values()) >= 0.95 * sum(n for n, _ in want.values())
    assert sum(got[i]["component_id"] == c for i, (_, c) in want.items()) >= 0.97 * len(want)
    if spread < 0.1:
        assert {i: (r["n_links"], r["component_id"]) for i, r in got.items()} == want
    assert all(r["kept"] == (i == r["component_id"]) for i, r in got.items())


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0, 0.0], [None, 1.0], [nan, 1.0], [inf, 1.0], [1.0], [1.0, 0.0], [2.0, 0.0], [3e38, 1e30], [0.0, 1.0], [0.0, 1.0]]
    rows = [(i, v, 1, 2) for i, v in enumerate(odd)]
    got = near_duplicate_vectors(spark.createDataFrame([*rows, rows[-1]], SCHEMA)).collect()
    expected = [(i, 0, i, True) for i in range(7)] + [(7, 2, 7, True), (8, 2, 7, False), (9, 2, 7, False)]
    assert sorted(tuple(r) for r in got) == [*expected, (10, 2, 10, True), (11, 2, 10, False), (11, 2, 10, False)]
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
