"""Taste profiles and reports, plain and weighted, on small made-up listeners."""

from __future__ import annotations

from dataclasses import replace

import pytest

from encore.operators import clustering, taste
from encore.operators.clustering import ClusterModel
from encore.plans.common import Scored, report_rows, weighted_report
from encore.spec import DEFAULT_SPEC, FEATURES, MISSING_EMAIL

D = len(FEATURES)
COLUMNS = ", ".join(f"{f} double" for f in FEATURES)
# Cluster c points along feature c.
MODEL = ClusterModel({c: tuple(float(i == c) for i in range(D)) for c in range(5)}, {c: f"label {c}" for c in range(5)})


def _features(*values: float) -> list[float]:
    return [*map(float, values), *[0.0] * (D - len(values))]


@pytest.fixture(scope="module")
def scored(spark):
    """ann leans to cluster 0, bo is just ahead in cluster 0, and cy's taste lies outside all clusters."""
    rows = [("ann", *_features(3, -1)), ("bo", *_features(1.05, 1)), ("cy", *_features(0, 0, 0, 0, 0, 1))]
    profiles = spark.createDataFrame(rows, f"listener_id string, {COLUMNS}")
    distinct = spark.createDataFrame([("ann", "sun"), ("ann", "moon"), ("bo", "sun"), ("cy", "moon")], "listener_id string, matched_key string")
    return Scored(taste.score_profiles(profiles, MODEL, {c: 1.0 for c in MODEL.ids}), distinct)


def test_profile_is_the_mean_over_all_rows_of_the_matched_titles(spark):
    catalog = spark.createDataFrame(
        [("Sun", *_features(1)), ("Sun", *_features(3)), ("Moon", *_features(8)), ("Rain", *_features(50)), (None, *_features(70))], f"track_name string, {COLUMNS}")
    dictionary = spark.createDataFrame([("sun", "Sun"), ("moon", "Moon"), ("rain", "Rain")], "title_key string, track_name string")
    distinct = spark.createDataFrame([("ann", "sun"), ("ann", "moon"), ("bo", "moon")], "listener_id string, matched_key string")
    found = taste.taste_profile(distinct, dictionary, taste.title_feature_sums(catalog)).select("listener_id", "n_rows", *FEATURES[:2])
    assert sorted(map(tuple, found.collect())) == [("ann", 3, 4.0, 0.0), ("bo", 1, 8.0, 0.0)]


def test_report_has_a_row_for_a_listener_without_a_significant_cluster(spark, scored):
    docs = spark.createDataFrame([("ann", "ann@example.com"), ("bo", None), ("cy", "cy@example.com"), ("di", None)], "listener_id string, email string")
    found = report_rows(scored, docs).select("listener_id", "email", "matched_count", "dominant_label", "rank", "label", "tier", "percent")
    assert sorted(map(tuple, found.collect()), key=str) == [
        ("ann", "ann@example.com", 2, "label 0", 1, "label 0", 3, "94.9"),
        ("ann", "ann@example.com", 2, "label 0", 2, "label 1", 1, "31.6"),
        ("bo", MISSING_EMAIL, 1, "label 0", 1, "label 0", 3, "72.4"),
        ("bo", MISSING_EMAIL, 1, "label 0", 2, "label 1", 2, "69.0"),
        ("cy", "cy@example.com", 1, "label 0", None, None, None, None),
    ]


def _weighted(spark, scored, factor: float = 1.0, equal: bool = False):
    catalog = spark.createDataFrame([(i, *_features(*[float(i % 5 == c) for c in range(5)])) for i in range(10)], f"track_id long, {COLUMNS}")
    spec = replace(DEFAULT_SPEC, weights={f: factor * (1.0 if equal else w) for f, w in DEFAULT_SPEC.weights.items()})
    rows = weighted_report(scored, catalog, MODEL, 10, spec).collect()
    return sorted(((r["listener_id"], r["rank"], r["dominant_label"], r["plain_label"], r["label"], r["percent"]) for r in rows), key=str)


def test_weights_take_effect(spark, scored):
    """The second feature weighs more than the first, which moves bo to cluster 1."""
    found = _weighted(spark, scored)
    assert {r[0]: (r[2], r[3]) for r in found} == {"ann": ("label 0", "label 0"), "bo": ("label 1", "label 0"), "cy": ("label 0", "label 0")}
    assert _weighted(spark, scored, factor=2.0) == found
    assert all(r[2] == r[3] for r in _weighted(spark, scored, equal=True))


def test_weighted_vectors_are_not_rescaled(spark):
    catalog = spark.createDataFrame([(1, *_features(1, 2)), (2, *_features(-1, 5))], f"track_id long, {COLUMNS}")
    found = {r["track_id"]: list(r["scaled_features"]) for r in clustering.weighted_vectors(catalog).collect()}
    assert found[1][:3] == pytest.approx([1.3, 3.0, 0.0]) and found[2][:3] == pytest.approx([-1.3, 7.5, 0.0])
