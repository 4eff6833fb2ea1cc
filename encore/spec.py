"""Fixed parameters of the listening analysis.

The feature order, valid ranges, weights, cluster labels and card titles
below must keep these exact values: the stored model, the listener report
and the year-in-review page all depend on them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The ten audio features, in vector order.
FEATURES: tuple[str, ...] = (
    "acousticness",
    "danceability",
    "duration_ms",
    "energy",
    "instrumentalness",
    "liveness",
    "loudness",
    "speechiness",
    "tempo",
    "valence",
)

# Valid range of each feature; both ends count as valid.
FEATURE_RANGES: dict[str, tuple[float, float]] = {
    "acousticness": (0.0, 1.0),
    "danceability": (0.0, 1.0),
    "duration_ms": (30000.0, 600000.0),
    "energy": (0.0, 1.0),
    "instrumentalness": (0.0, 1.0),
    "liveness": (0.0, 1.0),
    "loudness": (-40.0, 5.0),
    "speechiness": (0.0, 1.0),
    "tempo": (40.0, 220.0),
    "valence": (0.0, 1.0),
}

# Importance weight applied to each z-scored feature.
FEATURE_WEIGHTS: dict[str, float] = {
    "acousticness": 1.3,
    "danceability": 1.5,
    "duration_ms": 0.8,
    "energy": 1.5,
    "instrumentalness": 1.3,
    "liveness": 1.0,
    "loudness": 1.0,
    "speechiness": 1.4,
    "tempo": 1.2,
    "valence": 1.2,
}

# Display name of each cluster id. Names go by index, not by cluster content.
CLUSTER_LABELS: dict[int, str] = {
    0: "Pop & Dance",
    1: "Chill & Acoustic",
    2: "Urban & Hip-Hop",
    3: "Alternative & Indie",
    4: "Electronic & Modern",
}

# Year-in-review card titles and the placeholder for a missing email.
TOP_TRACK_TITLE = "Bu Yıl En Çok Dinlediğin Şarkı"
TOP_ARTIST_TITLE = "Dinlemeye Doyamadığın Sanatçı"
MISSING_EMAIL = "Email bulunamadı"

# Card type tags used by the year-in-review page.
TOP_TRACK_TYPE = "topTrack"
TOP_ARTIST_TYPE = "topArtist"
CLUSTER_TYPE = "mlCluster"

# Affinity report: significance and tier thresholds on |score| (all strict).
SIGNIFICANT_AFFINITY = 0.2
TIER_2_AFFINITY = 0.4
TIER_3_AFFINITY = 0.7

# Cluster-size adjustment: score = cosine * (BASE + SPAN * ln(1+n)/ln(1+N)).
SIZE_FACTOR_BASE = 0.85
SIZE_FACTOR_SPAN = 0.15

# Fuzzy title matching keeps a best match scoring at least this (0-100).
FUZZY_THRESHOLD = 80

# Ranked lists hold at most this many items.
LIST_LIMIT = 20

# Evaluation sample and clustering settings.
SAMPLE_SIZE = 10000
SAMPLE_SEED = 42
KMEANS_K = 5
KMEANS_SEED = 42
KMEANS_MAX_ITER = 300
KMEANS_INIT_STEPS = 50
KMEANS_TOL = 1e-6


@dataclass(frozen=True)
class FeatureSpec:
    """Ordered features with their valid ranges and weights."""

    names: tuple[str, ...] = FEATURES
    ranges: dict[str, tuple[float, float]] = field(default_factory=lambda: dict(FEATURE_RANGES))
    weights: dict[str, float] = field(default_factory=lambda: dict(FEATURE_WEIGHTS))

    def low(self, name: str) -> float:
        return self.ranges[name][0]

    def high(self, name: str) -> float:
        return self.ranges[name][1]


DEFAULT_SPEC = FeatureSpec()
