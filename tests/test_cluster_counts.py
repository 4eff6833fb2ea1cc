"""Fits for several numbers of clusters: fixed points whose sizes and quality follow from the centres."""

import numpy as np
import pytest

from encore.operators.cluster_counts import compare_cluster_counts
from encore.plans import model


def _check(rows, vectors, counts):
    vectors = vectors[np.linalg.norm(vectors, axis=1) > 0]
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for k in counts:
        own = sorted((r for r in rows if r["k"] == k), key=lambda r: r["cluster"])
        centers = np.array([r["center"] for r in own])
        assert [r["cluster"] for r in own] == list(range(k)) and np.allclose(np.linalg.norm(centers, axis=1), 1)
        cosine = np.round(units @ centers.T, 12)
        nearest = cosine.argmax(axis=1)
        assert [r["n_tracks"] for r in own] == np.bincount(nearest, minlength=k).tolist()
        for c in set(nearest.tolist()):
            mean = units[nearest == c].sum(axis=0)
            assert np.abs(mean / np.linalg.norm(mean) - centers[c]).max() < 1e-3
        b, a = 1 - np.sort(cosine, axis=1)[:, -2:].T
        quality = np.where(np.maximum(a, b) > 1e-12, (b - a) / np.maximum(np.maximum(a, b), 1e-12), 0).mean()
        assert len({r["quality"] for r in own}) == 1 and own[0]["quality"] == pytest.approx(quality, abs=1e-6)


def _frame(spark, vectors):
    return spark.createDataFrame([(v.tolist(),) for v in vectors], "v array<double>")


def test_fits_are_fixed_points_also_from_a_small_sample(spark):
    rng = np.random.default_rng(6)
    groups = np.eye(5)[:4] * 5
    vectors = np.concatenate([groups[rng.integers(4, size=1500)] + rng.normal(size=(1500, 5)), np.zeros((3, 5))])
    rows = compare_cluster_counts(_frame(spark, vectors).repartition(3), range(2, 8), sample=100).collect()
    _check(rows, vectors, range(2, 8))
    quality = {r["k"]: r["quality"] for r in rows}
    assert max(quality, key=quality.get) == 4


def test_few_vectors_and_none(spark):
    vectors = np.array([[1.0, 0.0], [2.0, 0.0], [0.0, 3.0]])
    rows = compare_cluster_counts(_frame(spark, vectors), [2, 4]).collect()
    _check(rows, vectors, [2, 4])
    assert compare_cluster_counts(_frame(spark, np.zeros((2, 2)))).count() == 0


def test_catalog_fits(spark, sf001):
    rows = model.run_cluster_count_review(spark, sf001).collect()
    catalog = model.run_standard_scale(spark, sf001).collect()
    _check(rows, np.array([r["scaled_features"] for r in catalog]), range(2, 11))
    assert len({sum(r["n_tracks"] for r in rows if r["k"] == k) for k in range(2, 11)}) == 1
