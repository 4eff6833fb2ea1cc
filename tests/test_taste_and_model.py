"""Scoring against a model, cluster assignment, k-means, silhouette and PCA."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from encore.operators import clustering, taste
from encore.operators.clustering import ClusterModel
from encore.spec import FEATURES

D = len(FEATURES)


def _basis_model(k: int = 5) -> ClusterModel:
    centers = {}
    for c in range(k):
        v = [0.0] * D
        v[c] = 1.0
        centers[c] = tuple(v)
    return ClusterModel(centers, {c: f"label {c}" for c in range(k)})


def _profiles(spark, vectors: dict[str, list[float]]):
    rows = [(lid, *[float(x) for x in vec]) for lid, vec in vectors.items()]
    schema = "listener_id string, " + ", ".join(f"{f} double" for f in FEATURES)
    return spark.createDataFrame(rows, schema)


def test_size_factor_example():
    assert taste.size_factor(9, 99) == pytest.approx(0.925)
    assert taste.size_factor(0, 99) == pytest.approx(0.85)


def test_rank_and_dominant_follow_signed_and_absolute_order(spark):
    values = [0.7, -0.8, 0.4, 0.2, 0.0] + [0.0] * (D - 5)
    length = math.sqrt(sum(v * v for v in values))
    model = _basis_model()
    scored = taste.score_profiles(_profiles(spark, {"L": values}), model, {c: length for c in model.ids})
    row = scored.first()
    assert [a["cluster"] for a in row["affinities"]] == [1, 0, 2, 3, 4]
    assert [a["rank"] for a in row["affinities"]] == [1, 2, 3, 4, 5]
    assert row["dominant"]["cluster"] == 0


def test_affinity_rows_compute_affinities_once_for_every_listener(spark):
    model = _basis_model()
    profiles = _profiles(spark, {"L": [0.7] * D, "zero": [0.0] * D}).unionByName(
        spark.range(1).select(F.lit("null").alias("listener_id"), *[F.lit(None).cast("double").alias(f) for f in FEATURES]))
    rows = taste.affinity_rows(taste.score_profiles(profiles, model, {c: 1.0 for c in model.ids}), "listener_id")
    found = {(r["listener_id"], r["cluster"]): r["cosine"] for r in rows.collect()}
    assert len(found) == 15 and all(found[who, c] == 0 for who in ("zero", "null") for c in model.ids)
    assert "Filter" not in rows._jdf.queryExecution().optimizedPlan().toString()


def test_tiers_and_percent_are_strict(spark):
    scored = spark.createDataFrame(
        [("L", [(1, 1, "b", -0.8, -0.8), (2, 0, "a", 0.7, 0.7), (3, 2, "c", 0.4, 0.4), (4, 3, "d", 0.2, 0.2),
                (5, 4, "e", 0.0, 0.0)], (0, "a", 0.7))],
        "listener_id string, affinities array<struct<rank:int,cluster:int,label:string,cosine:double,score:double>>,"
        " dominant struct<cluster:int,label:string,score:double>",
    )
    rows = taste.tier_rows(scored, "listener_id").orderBy("rank").collect()
    assert [(r["cluster"], r["tier"], r["percent"]) for r in rows] == [(1, 3, "80.0"), (0, 2, "70.0"), (2, 1, "40.0")]


def test_zero_profile_scores_zero_and_keeps_one_report_row(spark):
    model = _basis_model()
    scored = taste.score_profiles(_profiles(spark, {"Z": [0.0] * D}), model, {c: 0.9 for c in model.ids})
    row = scored.first()
    assert all(a["score"] == 0.0 for a in row["affinities"])
    assert row["dominant"]["cluster"] == 0
    report = taste.tier_rows(scored, "listener_id", outer=True).collect()
    assert len(report) == 1 and report[0]["rank"] is None and report[0]["percent"] is None


def test_assignment_ties_go_to_lowest_id_and_zero_vector_is_null(spark):
    model = _basis_model()
    vec = [1.0, 1.0] + [0.0] * (D - 2)
    df = _profiles(spark, {"tie": vec, "zero": [0.0] * D, "three": [0, 0, 0, 2.0] + [0.0] * (D - 4)})
    got = {r["listener_id"]: (r["cluster"], r["cosine"]) for r in clustering.assign_clusters(df, model).collect()}
    assert got["tie"][0] == 0 and got["tie"][1] == pytest.approx(1 / math.sqrt(2))
    assert got["zero"] == (None, None)
    assert got["three"] == (3, pytest.approx(1.0))


def test_cluster_story_lists_dominant_then_positive_labels(spark):
    scored = spark.createDataFrame(
        [("L", [(1, 1, "Chill & Acoustic", -0.9, -0.9), (2, 0, "Pop & Dance", 0.5, 0.5),
                (3, 2, "Urban & Hip-Hop", 0.3, 0.3), (4, 3, "x", 0.1, 0.1), (5, 4, "y", 0.0, 0.0)],
          (0, "Pop & Dance", 0.5))],
        "listener_id string, affinities array<struct<rank:int,cluster:int,label:string,cosine:double,score:double>>,"
        " dominant struct<cluster:int,label:string,score:double>",
    )
    row = taste.cluster_story(scored).first()
    assert row["genres"] == ["Pop & Dance", "Urban & Hip-Hop"]
    assert row["caption"] == "Pop & Dance, Urban & Hip-Hop"


def _points(spark, xs: np.ndarray, clusters: list[int]):
    rows = [(i, int(c), *[float(v) for v in x]) for i, (x, c) in enumerate(zip(xs, clusters))]
    schema = "track_id long, cluster int, " + ", ".join(f"{f} double" for f in FEATURES)
    return spark.createDataFrame(rows, schema)


def _numpy_silhouette(xs: np.ndarray, labels: np.ndarray) -> float:
    dist = np.sqrt(((xs[:, None, :] - xs[None, :, :]) ** 2).sum(-1))
    values = []
    for i in range(len(xs)):
        own = labels == labels[i]
        if own.sum() == 1:
            values.append(0.0)
            continue
        a = dist[i, own].sum() / (own.sum() - 1)
        b = min(dist[i, labels == c].mean() for c in set(labels) if c != labels[i])
        values.append((b - a) / max(a, b))
    return float(np.mean(values))


def test_kmeans_reaches_a_fixed_point_on_planted_groups(spark):
    rng = np.random.default_rng(2)
    directions = rng.normal(size=(5, D))
    xs = np.vstack([d * 3 + rng.normal(scale=0.3, size=(60, D)) for d in directions])
    df = spark.createDataFrame([(list(map(float, x)),) for x in xs], "v array<double>")
    from pyspark.ml.functions import array_to_vector

    model = clustering.kmeans_fit(df.select(array_to_vector("v").alias("scaled_features")), k=5)
    centers = np.array([model.centers[c] for c in model.ids])
    assert np.allclose(np.linalg.norm(centers, axis=1), 1.0)
    units = xs / np.linalg.norm(xs, axis=1, keepdims=True)
    assign = np.argmax(units @ centers.T, axis=1)
    for c in range(len(centers)):
        members = units[assign == c]
        if len(members):
            mean = members.sum(axis=0)
            assert np.allclose(centers[c], mean / np.linalg.norm(mean), atol=1e-3)
    assert len(set(assign)) == 5


def test_kmeans_gives_five_centres_for_three_distinct_vectors(spark):
    from pyspark.ml.functions import array_to_vector

    points = [[1.0, 0.0, 0.0], [0.0, 1.0, 0.0], [0.0, 0.0, 1.0]]
    df = spark.createDataFrame([(p,) for p in points for _ in range(4)], "v array<double>")
    model = clustering.kmeans_fit(df.select(array_to_vector("v").alias("scaled_features")), k=5)
    assert sorted(model.ids) == [0, 1, 2, 3, 4]
    assigned = clustering.with_assignment(df, clustering.vector_columns(F.col("v"), 3), model)
    assert sorted(r["n_tracks"] for r in clustering.cluster_sizes(assigned, model).collect()) == [0, 0, 4, 4, 4]
