"""Listener taste profiles and their affinity to each cluster.

After the profile aggregate, all scoring is per-row: the five affinities of
a listener are built, ranked and tiered as one small array inside the
listener's row, so ranking, the dominant cluster and the report need no
further shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore import spec as S
from encore.functions.formatting import one_decimal
from encore.functions.vectors import dot_literal, literal_norm, norm
from encore.operators.clustering import ClusterModel
from encore.spec import DEFAULT_SPEC, FeatureSpec


def title_feature_sums(prepared: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Per raw catalog title: row count and the sum of each standardised feature.

    Summing per title before joining to listeners means a popular title
    contributes one row per listener instead of one per catalog row.
    """
    return prepared.filter(F.col("track_name").isNotNull()).groupBy("track_name").agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.sum(f).alias(f) for f in spec.names]
    )


def taste_profile(distinct: DataFrame, dictionary: DataFrame, title_sums: DataFrame,
                  spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Plain mean of each standardised feature over a listener's matched catalog rows."""
    titles = dictionary.select(F.col("title_key").alias("matched_key"), "track_name")
    joined = distinct.select("listener_id", "matched_key").join(titles, "matched_key").join(
        title_sums, "track_name"
    )
    totals = joined.groupBy("listener_id").agg(
        F.sum("n_rows").alias("n_rows"), *[F.sum(f).alias(f) for f in spec.names]
    )
    return totals.select(
        "listener_id", "n_rows", *[(F.col(f) / F.col("n_rows")).alias(f) for f in spec.names]
    )


def track_profile(track_ids: DataFrame, prepared: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Mean standardised features over listed catalog tracks (``listener_id, track_id``)."""
    joined = track_ids.select("listener_id", "track_id").join(
        prepared.select("track_id", *spec.names), "track_id"
    )
    return joined.groupBy("listener_id").agg(
        F.count(F.lit(1)).alias("n_tracks"), *[F.avg(f).alias(f) for f in spec.names]
    )


def profile_vector_columns(profile: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> list[Column]:
    """Profile features with null or NaN set to 0, in vector order."""
    return [F.coalesce(F.nanvl(F.col(f), F.lit(0.0)), F.lit(0.0)) for f in spec.names]


def project_profiles(profile: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """The profile as a model-space vector.

    Profiles are already means of z-scores; re-standardising and weighting
    them against the catalog and then rescaling by the fitted scaler cancel
    exactly, so the vector is the mean z-score with null or NaN set to 0.
    """
    return profile.select("listener_id", F.array(*profile_vector_columns(profile, spec)).alias("vector"))


def size_factor(n_tracks: int, n_catalog: int) -> float:
    """``0.85 + 0.15 * ln(1 + n_tracks) / ln(1 + n_catalog)``."""
    if n_catalog <= 0:
        return S.SIZE_FACTOR_BASE
    return S.SIZE_FACTOR_BASE + S.SIZE_FACTOR_SPAN * math.log1p(n_tracks) / math.log1p(n_catalog)


def size_factor_table(spark, sizes: dict[int, int], n_catalog: int, model: ClusterModel) -> DataFrame:
    rows = [(c, sizes.get(c, 0), n_catalog, size_factor(sizes.get(c, 0), n_catalog)) for c in model.ids]
    return spark.createDataFrame(rows, "cluster int, n_tracks long, n_catalog long, size_factor double")


def score_profiles(vectors: DataFrame, model: ClusterModel, factors: dict[int, float],
                   spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Add the ranked affinities and the dominant cluster of every listener.

    ``vectors`` holds the profile feature columns. Adds ``affinities``: an
    array of (rank, cluster, label, cosine, score) ordered by rank (absolute
    score descending, then signed score descending, then cluster), and
    ``dominant``: (cluster, label, score) with the highest signed score, ties
    to the lowest cluster id. Intermediate values are staged as columns so
    each is computed once.
    """
    width = len(spec.names)
    xs = [F.col(f"_x{i}") for i in range(width)]
    staged = vectors.withColumns({f"_x{i}": c for i, c in enumerate(profile_vector_columns(vectors, spec))})
    staged = staged.withColumn("_norm", norm(xs))
    cosines = {}
    for c in model.ids:
        center = model.centers[c]
        c_norm = literal_norm(center)
        if c_norm == 0.0:
            cosines[f"_cos{c}"] = F.lit(0.0)
        else:
            cosines[f"_cos{c}"] = F.when(F.col("_norm") == 0, F.lit(0.0)).otherwise(
                dot_literal(xs, center) / (F.col("_norm") * F.lit(c_norm))
            )
    staged = staged.withColumns(cosines)
    staged = staged.withColumns(
        {f"_score{c}": F.col(f"_cos{c}") * F.lit(float(factors[c])) for c in model.ids}
    )
    entries = F.array(
        *[
            F.struct(
                (-F.abs(F.col(f"_score{c}")) + F.lit(0.0)).alias("k_abs"),
                (-F.col(f"_score{c}") + F.lit(0.0)).alias("k_signed"),
                F.lit(c).cast("int").alias("cluster"),
                F.lit(model.labels.get(c)).cast("string").alias("label"),
                F.col(f"_cos{c}").alias("cosine"),
                F.col(f"_score{c}").alias("score"),
            )
            for c in model.ids
        ]
    )
    staged = staged.withColumn("_entries", entries)
    ranked = F.transform(
        F.sort_array(F.col("_entries")),
        lambda x, i: F.struct(
            (i + 1).cast("int").alias("rank"),
            x["cluster"].alias("cluster"),
            x["label"].alias("label"),
            x["cosine"].alias("cosine"),
            x["score"].alias("score"),
        ),
    )
    by_signed = F.array_min(
        F.transform(
            F.col("_entries"),
            lambda x: F.struct(
                x["k_signed"].alias("k"), x["cluster"].alias("cluster"),
                x["label"].alias("label"), x["score"].alias("score"),
            ),
        )
    )
    staged = staged.withColumn("_dominant", by_signed)
    dominant = F.struct(
        F.col("_dominant.cluster").alias("cluster"),
        F.col("_dominant.label").alias("label"),
        F.col("_dominant.score").alias("score"),
    )
    temps = [f"_x{i}" for i in range(width)] + ["_norm", "_entries", "_dominant"]
    temps += [f"_cos{c}" for c in model.ids] + [f"_score{c}" for c in model.ids]
    return staged.withColumns({"affinities": ranked, "dominant": dominant}).drop(*temps)


def tier(abs_score: Column) -> Column:
    return (
        F.when(abs_score > S.TIER_3_AFFINITY, F.lit(3))
        .when(abs_score > S.TIER_2_AFFINITY, F.lit(2))
        .otherwise(F.lit(1))
    )


def significant(affinities: Column) -> Column:
    return F.filter(affinities, lambda x: F.abs(x["score"]) > S.SIGNIFICANT_AFFINITY)


def affinity_rows(scored: DataFrame, *keep: str) -> DataFrame:
    """One row per listener and cluster: rank, cluster, label, cosine, score.

    Every listener has affinities. For a plain ``inline``, Spark would first
    compute them all once more, to leave out listeners without any.
    """
    return scored.select(*keep, F.inline_outer("affinities"))


def tier_rows(scored: DataFrame, *keep: str, outer: bool = False) -> DataFrame:
    """Significant affinities with tier and percent; ``outer`` keeps one null row when none."""
    explode = F.explode_outer if outer else F.explode
    exploded = scored.select(*keep, F.col("dominant"), explode(significant(F.col("affinities"))).alias("a"))
    abs_score = F.abs(F.col("a.score"))
    return exploded.select(
        *keep,
        F.col("dominant"),
        F.col("a.rank").alias("rank"),
        F.col("a.cluster").alias("cluster"),
        F.col("a.label").alias("label"),
        F.col("a.score").alias("score"),
        F.when(F.col("a.score").isNotNull(), tier(abs_score)).alias("tier"),
        F.when(F.col("a.score").isNotNull(), one_decimal(F.lit(100.0) * abs_score)).alias("percent"),
    )


def cluster_story(scored: DataFrame) -> DataFrame:
    """Music-style card: the dominant label, then other positive significant labels by rank."""
    positive = F.transform(
        F.filter(F.col("affinities"), lambda x: x["score"] > S.SIGNIFICANT_AFFINITY), lambda x: x["label"]
    )
    genres = F.array_distinct(F.concat(F.array(F.col("dominant.label")), positive))
    return scored.select(
        "listener_id",
        F.lit(S.CLUSTER_TYPE).alias("type"),
        genres.alias("genres"),
        F.array_join(genres, ", ").alias("caption"),
    )
