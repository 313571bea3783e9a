"""Vector operators against brute force and a library's eigenvectors, with odd rows and several kinds of tables."""

import numpy as np
import pytest

from tessera.llm import near_vectors, whitening

ODD = [(9000, None, 1), (9001, [0.0] * 6, 1), (9002, [float("nan")] * 6, 1), (9003, [None] * 6, 1), (9004, [], 1), (9005, [1.0] * 6, None), (9006, [1.0] * 6, None),
       (9007, [1.0, 2.0], 1), (9008, [2.0, 4.0], 1)]
SCHEMA = "vec_id long, embedding array<double>, label int"


def expected_groups(rows, least=0.98):
    good = [(k, np.array(v, float) / np.linalg.norm(v), g) for k, v, g in rows
            if v and g is not None and None not in v and np.isfinite(v).all() and np.any(v)]
    links = {k: set() for k, *_ in rows}
    for i, (a, u, g) in enumerate(good):
        for b, v, h in good[i + 1 :]:
            if g == h and len(u) == len(v) and u @ v >= least:
                links[a].add(b)
                links[b].add(a)
    found = {}
    for start in sorted(links):
        front = [start]
        while front:
            at = front.pop()
            if at not in found:
                found[at] = start
                front += links[at]
    return {k: (len(links[k]), found[k], found[k] == k) for k in links}


@pytest.mark.parametrize("width", [6, 64])
def test_near_vectors_equal_brute_force(spark, monkeypatch, width):
    monkeypatch.setattr(near_vectors, "SIDE", 40)  # families are longer than a side
    rng = np.random.default_rng(width)
    base = rng.normal(size=(60, width))
    near = base[rng.integers(0, 20, 300)] + rng.normal(size=(300, width)) * 0.12
    family = rng.normal(size=width) + rng.normal(size=(150, width)) * 0.12
    vectors = np.concatenate([base, near, family, family[:30] * 3, np.repeat(family[:1], 25, 0)])
    rows = [(int(k), v.tolist(), int(g)) for k, v, g in zip(rng.permutation(len(vectors)), vectors, rng.integers(0, 3, len(vectors)) % 2)] + ODD
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA + ", node int, points string")
    found = near_vectors.near_vector_groups(table)
    assert found.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert {r["vec_id"]: tuple(r)[1:] for r in found.collect()} == expected_groups(rows)


def test_near_vectors_of_repeated_rows_and_empty_tables(spark):
    rows = [(1, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [1.0, 0.0], 1), (3, [0.0, 1.0], 1), (None, [1.0, 0.0], 1)]
    found = near_vectors.near_vector_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found), key=str) == [(1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False), (3, 0, 3, True), (None, 0, None, True)]
    assert near_vectors.near_vector_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_pairs_at_the_limit_share_reference_points():
    rng = np.random.default_rng(1)
    for width, count in ((2, 256), (64, 256), (64, 2048)):
        x, other = rng.normal(size=(2, 4000, width))
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        other -= (other * x).sum(axis=1, keepdims=True) * x
        y = 0.98 * x + np.sqrt(1 - 0.98**2) * other / np.linalg.norm(other, axis=1, keepdims=True)
        points = near_vectors.reference_points(count, width)
        a, b = near_vectors.nearest_points(x, points), near_vectors.nearest_points(y, points)
        shared = (a[:, :, None] == b[:, None]).any(axis=2).sum(axis=1)
        assert (shared >= near_vectors.SHARED).mean() >= 0.999


def symmetric(rng, values):
    turn, _ = np.linalg.qr(rng.normal(size=(len(values), len(values))))
    return turn * np.array(values, float) @ turn.T


@pytest.mark.parametrize("values", [
    np.arange(40), [5, 5, 5, 1, 1], [1e8, 3, 2, 1e-3], [0] * 6, [7], [3, 3], np.geomspace(1e-9, 1e5, 30), [2, 1, 0], [1 + 1e-10, 1, 1 - 1e-10, 4], [-3, -1, 2, 5]])
def test_divide_and_conquer_finds_eigenvectors(values):
    matrix = symmetric(np.random.default_rng(len(values)), values)
    scale = max(1e-300, np.abs(values).max())
    for wanted in (1, 3, len(values)):
        own, vectors = whitening.eigenvectors(matrix, wanted)
        assert np.allclose(own / scale, np.sort(values)[::-1][:wanted] / scale, atol=1e-13)
        assert np.allclose(vectors.T @ vectors, np.eye(len(own)), atol=1e-12)
        assert np.abs(matrix @ vectors - vectors * own).max(initial=0) <= 1e-12 * scale


def test_whitened_vectors_equal_direct_calculation(spark):
    rng = np.random.default_rng(5)
    x = (rng.normal(size=(400, 12)) @ rng.normal(size=(12, 12)) * 500).astype(int) + 100_000
    x[50:80] = x[50]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)] + [(999, None, 1)]
    found = whitening.whiten(spark.createDataFrame(rows, "vec_id long, vector array<long>, n int").repartition(5), components=8).collect()
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    expected = (x - x.mean(axis=0)) @ vectors / np.sqrt(values)
    got = np.zeros((400, 8))
    for r in found:
        got[r["vec_id"], r["component"] - 1] = r["whitened"]
        assert r["n"] == 400 and r["deviation"] == sum((400 * int(a) - int(s)) ** 2 for a, s in zip(x[r["vec_id"]], x.sum(axis=0)))
        assert r["explained"] == pytest.approx(values[r["component"] - 1] / values.sum(), rel=1e-10) and r["identity_error"] < 1e-10
    assert len(found) == 3200 and np.allclose(np.abs(got), np.abs(expected[:, :8]), atol=1e-9)
    assert np.allclose(got.T @ got / 400, np.eye(8), atol=1e-9)


def test_whitening_without_variance(spark):
    def rows(*vectors):
        return spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, vector array<long>")

    assert whitening.whiten(rows()).count() == 0
    for r in whitening.whiten(rows([3, 4], [3, 4])).collect():
        assert (r["deviation"], r["whitened"], r["explained"], r["identity_error"]) == (0, None, None, None)
    found = whitening.whiten(rows([0, 7], [2 * 10**9, 7])).orderBy("component", "vec_id").collect()
    assert [(r["component"], r["deviation"], r["whitened"] and abs(r["whitened"])) for r in found] == [(1, 4 * 10**18, 1), (1, 4 * 10**18, 1), (2, 4 * 10**18, None), (2, 4 * 10**18, None)]
