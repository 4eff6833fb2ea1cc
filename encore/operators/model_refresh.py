"""Carrying cluster labels over to a refitted model."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.clustering import ClusterModel


def _unit(model: ClusterModel) -> np.ndarray:
    centers = np.array([model.centers[c] for c in model.ids], float)
    return centers / np.linalg.norm(centers, axis=1, keepdims=True)


def best_pairs(gain: np.ndarray) -> list[int]:
    """For each row of a square matrix its own column, so that the summed gain is highest.

    Starts from any pairing and moves rows round in circles for as long as a
    circle gains. A circle that gains is found as a path (Floyd and Warshall),
    and a pairing without one is the best.
    """
    n = len(gain)
    pair = list(range(n))
    while True:
        # Gain if row i takes the column that row j has now.
        moved = gain[:, pair] - np.diag(gain[:, pair])[:, None]
        following = np.tile(np.arange(n), (n, 1))
        for k in range(n):
            through = moved[:, k, None] + moved[None, k, :]
            better = through > moved + 1e-12
            moved = np.where(better, through, moved)
            following = np.where(better, following[:, k, None], following)
            winners = np.flatnonzero(np.diag(moved) > 1e-12)
            if len(winners):
                break
        else:
            return pair
        circle = [int(winners[0])]
        while (step := int(following[circle[-1], winners[0]])) not in circle:
            circle.append(step)
        circle = circle[circle.index(step):]
        columns = [pair[i] for i in circle[1:] + circle[:1]]
        for i, column in zip(circle, columns, strict=True):
            pair[i] = column


def carry_labels(fitted: ClusterModel, stored: ClusterModel) -> ClusterModel:
    """``fitted`` with the ids and labels of ``stored``, paired one to one for the highest sum of cosines."""
    new = _unit(fitted)
    pairs = best_pairs(_unit(stored) @ new.T)
    return ClusterModel({c: tuple(new[j].tolist()) for c, j in zip(stored.ids, pairs, strict=True)}, stored.labels)


def refreshed_clusters(assigned: DataFrame, model: ClusterModel, stored: ClusterModel) -> DataFrame:
    """Per cluster the new center, its cosine with the stored one, its tracks and how many of them were there before.

    ``assigned`` has each track's ``cluster`` in ``model`` and ``stored_cluster``.
    """
    counts = assigned.filter(F.col("cluster").isNotNull()).groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n_tracks"), F.count_if(F.col("cluster") == F.col("stored_cluster")).alias("n_kept"))
    cosines = (_unit(model) * _unit(stored)).sum(axis=1)
    rows = [(c, stored.labels[c], list(model.centers[c]), float(cosine)) for c, cosine in zip(stored.ids, cosines, strict=True)]
    table = assigned.sparkSession.createDataFrame(rows, "cluster int, label string, center array<double>, cosine double")
    return table.join(counts, "cluster", "left").na.fill(0, ["n_tracks", "n_kept"])
