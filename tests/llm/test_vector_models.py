"""Clusters and whitened components against plain NumPy versions."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripstats.llm import centroid_clusters, spectrum, whitening

UNUSABLE = [(5000, None), (5001, [math.nan] * 6), (5002, [None] * 6), (5003, [math.inf] * 6), (5004, [])]


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors in four heaps, with copies, a repeated row and an all-zero vector."""
    random = np.random.default_rng(1)
    heaps = random.normal(size=(4, 6)) * 3
    rows = [(i, (heaps[i % 4] + random.normal(size=6) * 0.2).tolist()) for i in range(3000)]
    return rows + [(4000 + i, rows[0][1]) for i in range(900)] + [rows[7], (4999, [0.0] * 6)]


@pytest.fixture(scope="module")
def vectors(spark, rows):
    found = [(*row, 1, "x") for row in rows + UNUSABLE + [(5005, [1.0] * 5), (None, [1.0] * 6)]]
    return spark.createDataFrame(found, "vec_id long, embedding array<double>, cluster int, x string")


def plain_clusters(rows, k, rounds):
    ids = [i for i, _ in rows]
    x = np.floor(np.array([v for _, v in rows]) * 1024).astype(np.int64)
    start = sorted(range(len(rows)), key=lambda r: hashlib.sha256(f"3:{ids[r]}".encode()).hexdigest())[:k]
    centroids = x[start]
    for step in range(rounds + 1):
        squares = ((x[:, None] - centroids[None])**2).sum(axis=2)
        cluster = squares.argmin(axis=1)
        if step < rounds:
            centroids = np.array([x[cluster == c].sum(axis=0) // (cluster == c).sum() if (cluster == c).any() else centroids[c] for c in range(k)])
    return sorted(zip(ids, cluster.tolist(), squares.min(axis=1).tolist())), centroids


def test_clusters_equal_plain_k_means(vectors, rows):
    order = F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256)
    found, centroids, spread = centroid_clusters.cluster_vectors(vectors, 6, order, rounds=4)
    wanted, middles = plain_clusters(rows, 8, 4)
    assert sorted(map(tuple, found.collect())) == wanted and (centroids == middles).all()
    assert spread.tolist() == [sum(d for _, c, d in wanted if c == n) for n in range(8)]


def test_few_or_no_vectors(spark, vectors):
    few = centroid_clusters.cluster_vectors(vectors.where("vec_id < 3"), 6, F.col("vec_id"))[0]
    assert sorted(map(tuple, few.collect())) == [(0, 0, 0), (1, 1, 0), (2, 2, 0)]
    assert centroid_clusters.cluster_vectors(vectors.limit(0), 6, F.col("vec_id"))[0].count() == 0


def test_boxes_spare_comparisons_and_lose_no_centroid():
    random = np.random.default_rng(2)
    centroids, left = random.integers(-500, 500, (8, 5)), 0
    for _ in range(200):
        block = random.integers(-500, 500, 5) + random.integers(-90, 90, (40, 5))
        chosen = centroid_clusters.candidates(centroids, block.min(axis=0), block.max(axis=0))
        all_of_them = centroid_clusters.nearest(block, centroids, np.arange(8))
        assert all((a == b).all() for a, b in zip(centroid_clusters.nearest(block, centroids, chosen), all_of_them))
        left += len(chosen)
    assert left < 200 * 4


@pytest.mark.parametrize("dims, bits", [(2, 4), (3, 3), (4, 2)])
def test_curve_visits_neighbours_one_after_another(dims, bits):
    cells = np.stack(np.meshgrid(*[np.arange(2**bits)] * dims), axis=-1).reshape(-1, dims)
    keys = centroid_clusters.hilbert_keys(cells, bits)
    assert sorted(keys.tolist()) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("matrix", [np.diag([3.0, 3, 3, 1, 0]), np.zeros((3, 3)), np.array([[0.0, 1], [1, 0]]), np.eye(1) * 1e-9,
                                    np.ones((6, 6)), np.diag([1.0, 1 - 1e-9, 0.5, 1e-12])])
def test_spectrum_of_special_matrices(matrix):
    values, vectors = spectrum.leading_eigenpairs(matrix, 4)
    wanted = np.sort(np.linalg.eigvalsh(matrix))[::-1][:4]
    assert np.allclose(values, wanted, atol=1e-13) and np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-9)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-12)


def test_spectrum_of_random_matrices():
    random = np.random.default_rng(5)
    for size in (2, 7, 40):
        rows = random.normal(size=(3 * size, size)) * np.geomspace(1, 1e-3, size)
        matrix = rows.T @ rows
        exact = np.sort(np.linalg.eigvalsh(matrix))[::-1]
        assert [spectrum.eigenvalues_above(matrix, (a + b) / 2) for a, b in zip(exact, exact[1:])] == list(range(1, size))
        values, vectors = spectrum.leading_eigenpairs(matrix, 16)
        assert np.allclose(values, exact[:16], rtol=1e-9) and np.allclose(matrix @ vectors, vectors * values, atol=1e-11)


def test_whitened_vectors(vectors, rows):
    found = whitening.integer_vectors(vectors)
    distinct = found.select("x").distinct()
    model = whitening.fit_whitening(distinct, most=4)
    x = {i: np.floor(np.array(v) * 64).astype(np.int64) + 1_000_000 for i, v in rows}
    fit = np.unique(np.array(list(x.values())), axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert model.n == len(fit) and np.allclose(model.values, values[::-1][:4]) and whitening.identity_error(distinct, model) < 1e-9
    signs = np.sign((axes[:, ::-1][:, :4] * model.vectors).sum(axis=0))
    result = whitening.whiten(found, model).collect()
    assert len(result) == 4 * len(rows)
    for row in result[::37]:
        centred, c = x[row.vec_id] - fit.mean(axis=0), row.component - 1
        assert row.deviation == int(((len(fit) * x[row.vec_id] - fit.sum(axis=0))**2).sum())
        assert math.isclose(row.whitened, centred @ axes[:, ::-1][:, c] * signs[c] / values[::-1][c]**0.5, abs_tol=1e-7)


def test_whitening_without_spread(spark, vectors):
    one = vectors.where("vec_id in (0, 4000, 4001)")
    model = whitening.fit_whitening(whitening.integer_vectors(one).select("x").distinct())
    assert model.n == 1 and whitening.whiten(whitening.integer_vectors(one), model).count() == 0
    assert whitening.fit_whitening(whitening.integer_vectors(vectors.limit(0)).select("x")) is None
