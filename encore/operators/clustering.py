"""Vectors, cosine k-means and cluster assignment.

The model is a handful of unit-length centres, so it travels as literals:
assignment is one projection with unrolled dot products, and every
clustering step after the MLlib fit is one aggregate with ``k`` groups.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore import spec as S
from encore.storage import checkpointed
from encore.functions.vectors import array_elements, cosine_literal, norm
from encore.spec import DEFAULT_SPEC, FeatureSpec


@dataclass(frozen=True)
class ClusterModel:
    """Cluster centres by id, with display labels."""

    centers: dict[int, tuple[float, ...]]
    labels: dict[int, str]

    @property
    def ids(self) -> list[int]:
        return sorted(self.centers)

    @property
    def width(self) -> int:
        return len(next(iter(self.centers.values())))


def load_model(centroids: DataFrame) -> ClusterModel:
    """Bring a stored centroid table (a few rows) to the driver."""
    rows = centroids.select("cluster", "label", "center").collect()
    return ClusterModel(
        centers={int(r["cluster"]): tuple(float(x) for x in r["center"]) for r in rows},
        labels={int(r["cluster"]): r["label"] for r in rows},
    )


def model_table(spark, model: ClusterModel) -> DataFrame:
    rows = [(c, model.labels.get(c), list(model.centers[c])) for c in model.ids]
    return spark.createDataFrame(rows, "cluster int, label string, center array<double>")


def weighted_model(model: ClusterModel, spec: FeatureSpec = DEFAULT_SPEC) -> ClusterModel:
    """The model's centres in the space of weighted features."""
    weights = [spec.weights[f] for f in spec.names]
    centers = {c: tuple(x * w for x, w in zip(center, weights)) for c, center in model.centers.items()}
    return ClusterModel(centers, model.labels)


def assemble_vectors(weighted: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Pack features in spec order into ``features_vec``; rows with null or NaN are skipped."""
    assembler = VectorAssembler(inputCols=list(spec.names), outputCol="features_vec", handleInvalid="skip")
    return assembler.transform(weighted)


def standard_scale(assembled: DataFrame):
    """Fit centring and unit sample variance on ``features_vec``; returns (scaled, model)."""
    scaler = StandardScaler(inputCol="features_vec", outputCol="scaled_features", withMean=True, withStd=True)
    model = scaler.fit(assembled)
    return model.transform(assembled), model


def vector_columns(array_col: Column, width: int) -> list[Column]:
    return array_elements(array_col, width)


def with_assignment(
    df: DataFrame, cols: Sequence[Column], model: ClusterModel,
    cluster: str = "cluster", cosine: str = "cosine",
) -> DataFrame:
    """Add the most similar centre and its cosine; ties to the lowest id; zero vector gives nulls.

    The best centre is the largest ``(cosine, -cluster)`` pair, so each
    cosine appears once in the expression; a later filter on the cluster
    stays small when Spark pushes it down into the scan stage.
    """
    staged = df.withColumn("_norm", norm(list(cols)))
    vec_norm = F.col("_norm")
    pairs = [
        F.struct(cosine_literal(list(cols), vec_norm, model.centers[c]).alias("cos"), F.lit(-c).alias("neg"))
        for c in model.ids
    ]
    best = F.array_max(F.array(*pairs))
    assigned = staged.withColumns(
        {
            cluster: F.when(vec_norm != 0, -best["neg"]).cast("int"),
            cosine: F.when(vec_norm != 0, best["cos"]),
        }
    )
    return assigned.drop("_norm")


def assign_clusters(vectors: DataFrame, model: ClusterModel, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Add ``cluster`` and ``cosine`` to rows holding the feature columns."""
    return with_assignment(vectors, [F.col(f) for f in spec.names], model)


def cluster_sizes(assigned: DataFrame, model: ClusterModel) -> DataFrame:
    """Tracks per model cluster (0 for an empty one), ordered by cluster id."""
    counts = assigned.filter(F.col("cluster").isNotNull()).groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n_tracks")
    )
    clusters = model_table(assigned.sparkSession, model).select("cluster", "label")
    return (
        clusters.join(counts, "cluster", "left")
        .select("cluster", "label", F.coalesce(F.col("n_tracks"), F.lit(0).cast("long")).alias("n_tracks"))
        .orderBy("cluster")
    )


def collect_sizes(sizes: DataFrame) -> dict[int, int]:
    return {int(r["cluster"]): int(r["n_tracks"]) for r in sizes.collect()}


def _normalise(values: Sequence[float]) -> tuple[float, ...] | None:
    length = math.sqrt(sum(v * v for v in values))
    if length == 0.0:
        return None
    return tuple(v / length for v in values)


def refine_centers(
    vectors: DataFrame, model: ClusterModel, max_rounds: int = S.KMEANS_MAX_ITER, tol: float = S.KMEANS_TOL
) -> ClusterModel:
    """Lloyd steps for cosine k-means until the centres stop moving.

    ``vectors`` holds an array column ``v``. Each round assigns every nonzero
    vector to its most similar centre and replaces each centre by the unit
    mean of its members' unit vectors, as one aggregate with ``k`` groups.
    The result is a fixed point: each centre is the normalised sum of the
    unit vectors assigned to it. Empty clusters keep their centre.
    """
    width = model.width
    cols = vector_columns(F.col("v"), width)
    vec_norm = norm(cols)
    unit = vectors.filter(vec_norm > 0).select(
        "v", *[(c / vec_norm).alias(f"u{i}") for i, c in enumerate(cols)]
    )
    unit_cols = [F.col(f"u{i}") for i in range(width)]
    current = model
    for _ in range(max_rounds):
        sums = (
            with_assignment(unit, unit_cols, current)
            .groupBy("cluster")
            .agg(*[F.sum(f"u{i}").alias(f"s{i}") for i in range(width)])
            .collect()
        )
        centers = dict(current.centers)
        for row in sums:
            normalised = _normalise([row[f"s{i}"] for i in range(width)])
            if normalised is not None:
                centers[int(row["cluster"])] = normalised
        moved = max(
            max(abs(a - b) for a, b in zip(centers[c], current.centers[c])) for c in current.ids
        )
        current = ClusterModel(centers, current.labels)
        if moved <= tol:
            return current
    logging.getLogger(__name__).warning("k-means centres still moved after %d rounds", max_rounds)
    return current


def kmeans_fit(
    scaled: DataFrame,
    k: int = S.KMEANS_K,
    seed: int = S.KMEANS_SEED,
    max_iter: int = S.KMEANS_MAX_ITER,
    tol: float = S.KMEANS_TOL,
    init_steps: int = S.KMEANS_INIT_STEPS,
    labels: dict[int, str] | None = None,
) -> ClusterModel:
    """Cosine k-means on ``scaled_features``; zero vectors are left out of the fit.

    MLlib's fit gives the centres; a few exact Lloyd rounds then settle them
    on a fixed point of the cosine objective. Both together take at most
    ``max_iter`` rounds. There are always ``k`` centres: with fewer distinct
    vectors, the rest repeat the first centre and get no tracks.
    """
    labels = dict(S.CLUSTER_LABELS if labels is None else labels)
    arr = scaled.select(vector_to_array("scaled_features").alias("v"))
    width = len(arr.first()["v"])
    # The fit and the refinement rounds each scan the vectors; checkpoint them once.
    nonzero = checkpointed(arr.filter(norm(vector_columns(F.col("v"), width)) > 0))
    train = nonzero.select(array_to_vector("v").alias("features"))
    fitted = KMeans(
        featuresCol="features",
        k=k,
        seed=seed,
        maxIter=max_iter,
        tol=tol,
        initSteps=init_steps,
        distanceMeasure="cosine",
    ).fit(train)
    centers = {
        i: _normalise([float(x) for x in c]) or tuple(float(x) for x in c)
        for i, c in enumerate(fitted.clusterCenters())
    }
    centers |= {i: centers[0] for i in range(len(centers), k)}
    model = ClusterModel(centers, {i: labels.get(i) for i in centers})
    return refine_centers(nonzero, model, max(1, max_iter - fitted.summary.numIter), tol)


def scaled_vectors(prepared_z: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """The model-space vector of every catalog row: weight, assemble, scale.

    Returns track_id and ``scaled_features`` as a vector column.
    """
    from encore.operators.features import weight_features

    weighted = weight_features(prepared_z, spec)
    assembled = assemble_vectors(weighted, spec)
    scaled, _ = standard_scale(assembled)
    return scaled


def weighted_vectors(prepared_z: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Weighted catalog vectors as ``scaled_features``, not rescaled, so that the weights count."""
    from encore.operators.features import weight_features

    return assemble_vectors(weight_features(prepared_z, spec), spec).withColumnRenamed("features_vec", "scaled_features")


def cluster_feature_means(assigned_imputed: DataFrame, model: ClusterModel,
                          spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Per model cluster: size and the mean repaired raw value of each feature.

    ``assigned_imputed`` holds the repaired feature columns and ``cluster``.
    """
    means = assigned_imputed.filter(F.col("cluster").isNotNull()).groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n_tracks"), *[F.avg(f).alias(f) for f in spec.names]
    )
    clusters = model_table(assigned_imputed.sparkSession, model).select("cluster", "label")
    return clusters.join(means, "cluster", "left").select(
        "cluster",
        "label",
        F.coalesce(F.col("n_tracks"), F.lit(0).cast("long")).alias("n_tracks"),
        *spec.names,
    ).orderBy("cluster")


def cluster_genres(assigned: DataFrame, model: ClusterModel) -> DataFrame:
    """Per model cluster, the genres of its tracks from most to least common, next to its label.

    ``share`` is the genre's part of the cluster's tracks with a genre and
    ``catalog_share`` its part of all such tracks. A cluster without any keeps
    one row with ``n_tracks`` 0.
    """
    with_genre = assigned.filter(F.col("genre").isNotNull())
    total = with_genre.count()
    counts = with_genre.groupBy("cluster", "genre").agg(F.count(F.lit(1)).alias("n"))
    in_cluster, of_genre = Window.partitionBy("cluster"), Window.partitionBy("genre")
    shares = counts.select(
        "cluster",
        F.row_number().over(in_cluster.orderBy(F.desc("n"), F.asc("genre"))).alias("rank"),
        "genre",
        "n",
        (F.col("n") / F.sum("n").over(in_cluster)).alias("share"),
        (F.sum("n").over(of_genre) / F.lit(max(total, 1))).alias("catalog_share"),
    )
    labels = model_table(assigned.sparkSession, model).select("cluster", "label")
    return labels.join(shares, "cluster", "left").select(
        "cluster", "label", "rank", "genre", F.coalesce("n", F.lit(0).cast("long")).alias("n_tracks"), "share", "catalog_share"
    )
