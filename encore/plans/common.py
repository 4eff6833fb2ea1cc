"""Building blocks shared by the jobs: the prepared catalog, the model, matches."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore import storage
from encore.operators import clustering, features, matching, taste, titles
from encore.sources.tables import catalog_scan, read_table
from encore.spec import DEFAULT_SPEC, MISSING_EMAIL, FeatureSpec


def materialize_prepared(prepared: features.PreparedCatalog, out_dir: str) -> features.PreparedCatalog:
    """Write the standardised rows with their repaired raw values, and read them back.

    Later stages then scan a narrow Parquet table instead of re-running the
    text parsing and repair, and the plan below them stays small.
    """
    spec = DEFAULT_SPEC
    stats = prepared.stats
    rows = prepared.imputed.select(
        "track_id",
        "track_name",
        "artist_name",
        "genre",
        *[
            ((F.col(f) - F.lit(float(stats.mean[f]))) / F.lit(float(stats.divisor(f)))).alias(f)
            for f in spec.names
        ],
        F.struct(*[F.col(f) for f in spec.names]).alias("repaired"),
    )
    table = storage.write_table(rows, f"{out_dir}/prepared_catalog")
    return features.PreparedCatalog(
        zscored=table.drop("repaired"),
        imputed=table.select("track_id", "track_name", "artist_name", "genre", "repaired.*"),
        means=prepared.means,
        stats=prepared.stats,
    )


def prepared_catalog(spark: SparkSession, data_dir: str) -> features.PreparedCatalog:
    """The standardised catalog of ``data_dir``, written once for this run."""
    prepared = features.prepare_catalog(catalog_scan(spark, data_dir))
    return materialize_prepared(prepared, storage.new_run_dir(spark, "prepared_catalog"))


def stored_model(spark: SparkSession, data_dir: str) -> clustering.ClusterModel:
    return clustering.load_model(read_table(spark, data_dir, "centroids"))


def assigned_catalog(prepared: features.PreparedCatalog, model: clustering.ClusterModel) -> DataFrame:
    """Every catalog row's z-scores with its most similar model cluster."""
    return clustering.assign_clusters(prepared.zscored, model)


def size_factors(assigned: DataFrame, model: clustering.ClusterModel, n_catalog: int) -> dict[int, float]:
    sizes = clustering.collect_sizes(clustering.cluster_sizes(assigned, model))
    return {c: taste.size_factor(sizes.get(c, 0), n_catalog) for c in model.ids}


@dataclass(frozen=True)
class Matches:
    dictionary: DataFrame
    tracks: DataFrame
    matches: DataFrame
    distinct: DataFrame


def listener_matches(spark: SparkSession, data_dir: str, listeners: DataFrame | None = None) -> Matches:
    catalog = catalog_scan(spark, data_dir)
    # Exact and fuzzy search and the profiles all read the dictionary; its keys are costly to make.
    dictionary = storage.checkpointed(titles.title_dictionary(catalog))
    docs = listeners if listeners is not None else read_table(spark, data_dir, "listener_docs")
    tracks = matching.listener_tracks(docs)
    matched = matching.match_tracks(tracks, dictionary)
    return Matches(dictionary, tracks, matched, matching.distinct_matches(matched))


@dataclass(frozen=True)
class Scored:
    """Listeners with matched tracks, scored against a model."""

    scored: DataFrame
    distinct: DataFrame


def score_listeners(
    spark: SparkSession,
    data_dir: str,
    model: clustering.ClusterModel | None = None,
    prepared: features.PreparedCatalog | None = None,
    listeners: DataFrame | None = None,
) -> Scored:
    """Profile every matched listener and score it against ``model`` (stored one by default)."""
    prepared = prepared or prepared_catalog(spark, data_dir)
    model = model or stored_model(spark, data_dir)
    factors = size_factors(assigned_catalog(prepared, model), model, prepared.stats.n_rows)
    m = listener_matches(spark, data_dir, listeners)
    profile = taste.taste_profile(m.distinct, m.dictionary, taste.title_feature_sums(prepared.zscored))
    return Scored(taste.score_profiles(profile, model, factors), m.distinct)


def matched_counts(distinct: DataFrame) -> DataFrame:
    """Distinct catalog keys matched per listener."""
    return distinct.groupBy("listener_id").agg(F.count(F.lit(1)).alias("matched_count"))


def weighted_report(
    plain: Scored, catalog: DataFrame, model: clustering.ClusterModel, n_catalog: int, spec: FeatureSpec = DEFAULT_SPEC
) -> DataFrame:
    """The listener report with weights on tracks, profiles and centres alike, next to the unweighted label.

    ``plain`` holds the unweighted scores and ``catalog`` the z-scores. Nothing
    is rescaled after weighting, so the weights take effect.
    """
    weighted = clustering.weighted_model(model, spec)
    assigned = clustering.assign_clusters(features.weight_features(catalog, spec), weighted, spec)
    profiles = plain.scored.select("listener_id", F.col("dominant.label").alias("plain_label"), *spec.names)
    scored = taste.score_profiles(
        features.weight_features(profiles, spec), weighted, size_factors(assigned, weighted, n_catalog), spec
    )
    base = scored.join(matched_counts(plain.distinct), "listener_id")
    return taste.tier_rows(base, "listener_id", "matched_count", "plain_label", outer=True).select(
        "listener_id", "matched_count", F.col("dominant.label").alias("dominant_label"), "plain_label",
        "rank", "label", "score", "tier", "percent",
    )


def report_rows(scored: Scored, listeners: DataFrame) -> DataFrame:
    """The listener report: dominant label and significant affinities, one null row when none."""
    emails = listeners.select("listener_id", F.coalesce(F.col("email"), F.lit(MISSING_EMAIL)).alias("email"))
    base = scored.scored.join(matched_counts(scored.distinct), "listener_id").join(emails, "listener_id")
    rows = taste.tier_rows(base, "listener_id", "email", "matched_count", outer=True)
    return rows.select(
        "listener_id",
        "email",
        "matched_count",
        F.col("dominant.label").alias("dominant_label"),
        "rank",
        "label",
        "score",
        "tier",
        "percent",
    )


FEATURE_NAMES = list(DEFAULT_SPEC.names)
