"""Cosine k-means for several numbers of clusters at once, to compare the fits.

Each round is one pass over the vectors that serves every model: a task sums
the members of all clusters of all models, and a few dozen rows come back. The
models start from fits on a bounded sample, so few rounds are left for the
whole catalog, and a model that has settled no longer takes part.
"""

from __future__ import annotations

import logging
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore import spec as S

# Python workers get the functions below by value, so they need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Vectors of the sample that the starting centres are fitted on.
SAMPLE = 20_000

_SUMS = "k int, cluster int, n long, quality double, total array<double>"
_FITS = "k int, cluster int, center array<double>, n_tracks long, quality double"


def _cosines(units: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Summed feature by feature, equal centres get equal values, so that ties go to the first."""
    return sum(units[:, i, None] * centers[None, :, i] for i in range(units.shape[1]))


def _scored(units: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centre, and how much nearer it is than the second: 0 on the border, 1 at the centre."""
    cosine = _cosines(units, centers)
    nearest = cosine.argmax(axis=1)
    two = np.partition(cosine, -2, axis=1)[:, -2:]
    b, a = np.maximum(1 - two, 0).T
    return nearest, np.divide(b - a, b, out=np.zeros(len(b)), where=b > 0)


def _sums(units: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per cluster: members, their added quality and the sum of their vectors."""
    nearest, quality = _scored(units, centers)
    k = len(centers)
    total = np.stack([np.bincount(nearest, units[:, i], k) for i in range(units.shape[1])], axis=1)
    return np.bincount(nearest, minlength=k), np.bincount(nearest, quality, k), total


def _moved(centers: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Centres moved to the direction of their members' sum; those without members stay."""
    length = np.sqrt((total * total).sum(axis=1, keepdims=True))
    return np.divide(total, length, out=centers.copy(), where=length > 0)


def _start(units: np.ndarray, k: int, seed: int, rounds: int, tol: float) -> np.ndarray:
    """Centres fitted on a sample, first spread out by k-means++."""
    rng = np.random.default_rng(seed)
    centers = units[rng.integers(len(units))][None]
    while len(centers) < k:
        apart = np.maximum(1 - _cosines(units, centers).max(axis=1), 0)
        weights = apart / apart.sum() if apart.sum() > 1e-9 else None
        centers = np.concatenate([centers, units[rng.choice(len(units), p=weights)][None]])
    for _ in range(rounds):
        before, centers = centers, _moved(centers, _sums(units, centers)[2])
        if np.abs(centers - before).max() <= tol:
            break
    return centers


def _one_pass(units: DataFrame, models: dict[int, np.ndarray]) -> dict[int, tuple[np.ndarray, float, np.ndarray]]:
    """For each model, members per cluster, mean quality and the vector sums."""
    width = next(iter(models.values())).shape[1]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        added = None
        for batch in batches:
            if len(batch):
                rows = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), width)
                sums = {k: _sums(rows, centers) for k, centers in models.items()}
                added = {k: tuple(a + b for a, b in zip(added[k], sums[k], strict=True)) for k in sums} if added else sums
        for k, (n, quality, total) in (added or {}).items():
            columns = [pa.array(np.full(len(n), k), pa.int32()), pa.array(np.arange(len(n)), pa.int32()), pa.array(n, pa.int64()),
                       pa.array(quality), pa.array(total.tolist(), pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["k", "cluster", "n", "quality", "total"])

    totals = [F.sum(F.get("total", F.lit(i))).alias(f"t{i}") for i in range(width)]
    rows = units.mapInArrow(add, _SUMS).groupBy("k", "cluster").agg(F.sum("n").alias("n"), F.sum("quality").alias("quality"), *totals).collect()
    found = {}
    for k in models:
        own = sorted((r for r in rows if r["k"] == k), key=lambda r: r["cluster"])
        n = np.array([r["n"] for r in own])
        found[k] = n, sum(r["quality"] for r in own) / n.sum(), np.array([[r[f"t{i}"] for i in range(width)] for r in own])
    return found


def compare_cluster_counts(
    vectors: DataFrame, counts: Iterable[int] = range(2, 11), seed: int = S.KMEANS_SEED,
    max_rounds: int = S.KMEANS_MAX_ITER, tol: float = S.KMEANS_TOL, sample: int = SAMPLE,
) -> DataFrame:
    """(k, cluster, center, n_tracks, quality) of a cosine k-means fit for each number of clusters.

    ``vectors`` has an array column ``v``, read once a round, so store it before;
    zero vectors take no part. ``quality`` is the mean of (b - a) / b, with a and
    b the cosine distances to the nearest and the second nearest centre. Every fit
    is a fixed point: each centre has the direction of its members' sum. With
    fewer different vectors than clusters, some clusters have no tracks. Without
    nonzero vectors there are no rows.
    """
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    units = vectors.select("v", length.alias("_length")).filter("_length > 0").select(F.transform("v", lambda x: x / F.col("_length")).alias("u"))
    first = units.orderBy(F.xxhash64("u"), "u").limit(sample).collect()
    if not first:
        return vectors.sparkSession.createDataFrame([], _FITS)
    start = np.array([r["u"] for r in first])
    models = {k: _start(start, k, seed, max_rounds, tol) for k in counts}

    fits, moving = {}, dict(models)
    for _ in range(max_rounds):
        for k, (n, quality, total) in _one_pass(units, moving).items():
            fits[k] = moving[k], n, quality
            centers = _moved(moving[k], total)
            if np.abs(centers - moving[k]).max() <= tol:
                del moving[k]
            else:
                moving[k] = centers
        if not moving:
            break
    if moving:
        logging.getLogger(__name__).warning("centres still moved after %d rounds for k = %s", max_rounds, sorted(moving))
    rows = [(k, c, center.tolist(), int(n[c]), float(quality)) for k, (centers, n, quality) in sorted(fits.items()) for c, center in enumerate(centers)]
    return vectors.sparkSession.createDataFrame(rows, _FITS)
