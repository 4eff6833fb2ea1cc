"""Taste jobs: profiles, affinities, the listener report and the full analysis run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore import storage
from encore.operators import features, matching, plays as play_ops, taste, titles
from encore.operators.clustering import ClusterModel
from encore.operators.label_history import document_versions, version_at_play
from encore.operators.nearest import nearest_songs
from encore.operators.year_review import year_review
from encore.plans.catalog import prepare_and_write
from encore.plans.common import (
    FEATURE_NAMES,
    assigned_catalog,
    listener_matches,
    prepared_catalog,
    report_rows,
    score_listeners,
    size_factors,
    stored_model,
    weighted_report,
)
from encore.plans.model import labelled_tracks, run_label_clusters, train_and_write
from encore.plans.plays import plays_of_year
from encore.sources import payloads
from encore.sources.tables import catalog_scan, read_table
from encore.storage import checkpointed


def run_taste_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean standardised features over each matched listener's catalog rows."""
    prepared = prepared_catalog(spark, data_dir)
    m = listener_matches(spark, data_dir)
    return taste.taste_profile(m.distinct, m.dictionary, taste.title_feature_sums(prepared.zscored))


def run_project_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listener profile as a vector in the model's space."""
    return taste.project_profiles(run_taste_profile(spark, data_dir))


def run_centroid_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine of every listener vector with every stored centre."""
    scored = score_listeners(spark, data_dir).scored
    return taste.affinity_rows(scored, "listener_id").select("listener_id", "cluster", "cosine")


def run_listener_affinities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every matched listener's size-adjusted affinity to each stored cluster."""
    scored = score_listeners(spark, data_dir).scored
    return taste.affinity_rows(scored, "listener_id").select("listener_id", "cluster", "label", "cosine", "score")


def run_dominant_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each matched listener's cluster with the highest signed affinity."""
    scored = score_listeners(spark, data_dir).scored
    return scored.select(
        "listener_id",
        F.col("dominant.cluster").alias("cluster"),
        F.col("dominant.label").alias("label"),
        F.col("dominant.score").alias("score"),
    )


def run_rank_affinities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listener's five affinities ranked by absolute strength."""
    scored = score_listeners(spark, data_dir).scored
    return taste.affinity_rows(scored, "listener_id").select("listener_id", "cluster", "rank", "score")


def run_affinity_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Significant affinities with their display tier and percentage."""
    scored = score_listeners(spark, data_dir).scored
    return taste.tier_rows(scored, "listener_id").select("listener_id", "cluster", "rank", "score", "tier", "percent")


def run_taste_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dominant cluster and ranked significant affinities per matched listener; written as a table."""
    docs = read_table(spark, data_dir, "listener_docs")
    report = report_rows(score_listeners(spark, data_dir, listeners=docs), docs)
    out = storage.new_run_dir(spark, "taste_report")
    return storage.write_table(report, f"{out}/report")


def run_weighted_taste_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The taste report with feature weights that take effect, next to the unweighted label; written as a table."""
    prepared = prepared_catalog(spark, data_dir)
    model = stored_model(spark, data_dir)
    plain = score_listeners(spark, data_dir, model=model, prepared=prepared)
    report = weighted_report(plain, prepared.zscored, model, prepared.stats.n_rows)
    return storage.write_table(report, f"{storage.new_run_dir(spark, 'weighted_taste_report')}/report")


def run_cluster_story(spark: SparkSession, data_dir: str) -> DataFrame:
    """Music-style card per matched listener: dominant and other positive cluster labels."""
    return taste.cluster_story(score_listeners(spark, data_dir).scored)


def _score_plays(plays: DataFrame, prepared: features.PreparedCatalog, model: ClusterModel) -> DataFrame:
    """Listeners scored by their 20 most played catalog tracks."""
    factors = size_factors(assigned_catalog(prepared, model), model, prepared.stats.n_rows)
    return taste.score_profiles(taste.track_profile(play_ops.top_tracks(plays), prepared.zscored), model, factors)


def run_play_taste_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taste from each listener's 20 most played catalog tracks instead of the stored list."""
    plays = play_ops.plays_dedup(read_table(spark, data_dir, "plays"))
    scored = _score_plays(plays, prepared_catalog(spark, data_dir), stored_model(spark, data_dir))
    rows = taste.tier_rows(scored, "listener_id", "n_tracks", outer=True)
    report = rows.select(
        "listener_id", "n_tracks", F.col("dominant.label").alias("dominant_label"),
        "rank", "label", "score", "tier", "percent",
    )
    out = storage.new_run_dir(spark, "play_taste_report")
    return storage.write_table(report, f"{out}/report")


def run_taste_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole analysis: prepare, fit, evaluate, match and report against the fitted model.

    Writes the prepared catalog, its statistics, the fitted model, the track
    assignments, the silhouette and the report under one run folder, and
    returns the report.
    """
    out = storage.new_run_dir(spark, "taste_analysis")
    catalog_table, stats_table = prepare_and_write(spark, catalog_scan(spark, data_dir), out)
    stats = features.stats_from_table(stats_table)
    # Scoring reads only the standardised rows and the row count, both from
    # the written tables.
    prepared = features.PreparedCatalog(zscored=catalog_table, imputed=catalog_table, means={}, stats=stats)
    model, _ = train_and_write(spark, prepared, out)
    docs = read_table(spark, data_dir, "listener_docs")
    scored = score_listeners(spark, data_dir, model=model, prepared=prepared, listeners=docs)
    report = report_rows(scored, docs)
    return storage.write_table(report, f"{out}/report")


def run_taste_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster that most of each listener's plays fell into, month by month."""
    plays = play_ops.plays_dedup(read_table(spark, data_dir, "plays"))
    return play_ops.taste_by_month(plays, run_label_clusters(spark, data_dir))


def run_play_year_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listener's 2025 from the play log: minutes, favourites, fan rank, longest session and streak, taste label."""
    out = storage.new_run_dir(spark, "play_year_review")
    plays = storage.write_table(plays_of_year(spark, data_dir, 2025), f"{out}/plays")
    prepared = prepared_catalog(spark, data_dir)
    labels = _score_plays(plays, prepared, stored_model(spark, data_dir)).select("listener_id", F.col("dominant.label").alias("taste_label"))
    names = read_table(spark, data_dir, "listener_docs").select("listener_id", "display_name")
    return storage.write_table(year_review(plays, prepared.imputed, names, labels), f"{out}/reviews")


def run_track_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 catalog songs most like each listener's taste that are neither in their list nor among their plays."""
    prepared = prepared_catalog(spark, data_dir)
    m = listener_matches(spark, data_dir)
    distinct = checkpointed(m.distinct.select("listener_id", "matched_key"))
    profiles = taste.project_profiles(taste.taste_profile(distinct, m.dictionary, taste.title_feature_sums(prepared.zscored)))

    catalog = catalog_scan(spark, data_dir)
    songs = checkpointed(titles.catalog_songs(features.cast_features(catalog), FEATURE_NAMES).drop("genres"))
    vectors = prepared.zscored.select(F.col("track_id").alias("song_id"), F.array(*FEATURE_NAMES).alias("vector"))
    nonzero = F.exists("vector", lambda x: x != 0)
    named = songs.filter("track_name != ''").join(vectors, "song_id").filter(nonzero)

    matched = matching.matched_catalog_rows(distinct, m.dictionary, catalog).select("listener_id", "track_id")
    played = read_table(spark, data_dir, "plays").select("listener_id", "track_id")
    tracks = songs.select("song_id", F.explode("track_ids").alias("track_id"))
    known = matched.union(played).distinct().join(tracks, "track_id").select("listener_id", "song_id").distinct()

    near = nearest_songs(profiles.filter(nonzero), named, known)
    return near.join(songs, "song_id").select("listener_id", "rank", "song_id", "track_name", "artist_name", "cosine")


def run_label_at_play(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every play with the taste label its listener had at that moment and the track's own label; written as a table.

    Each version of a listener's document is scored as if it were a listener.
    """
    prepared, model = prepared_catalog(spark, data_dir), stored_model(spark, data_dir)
    accepted, _ = payloads.snapshot_ingest(read_table(spark, data_dir, "listener_payloads"))
    versions = checkpointed(document_versions(read_table(spark, data_dir, "listener_docs"), accepted))
    as_listeners = versions.select(F.col("version").alias("listener_id"), F.lit(None).cast("string").alias("email"), "top_tracks")
    scored = score_listeners(spark, data_dir, model, prepared, as_listeners).scored
    labels = scored.select(F.col("listener_id").alias("version"), F.col("dominant.label").alias("label"))
    labelled = checkpointed(versions.drop("top_tracks").join(labels, "version", "left"))

    plays = read_table(spark, data_dir, "plays")
    tracks = labelled_tracks(prepared, model).select("track_id", F.col("label").alias("track_label"))
    rows = version_at_play(plays, labelled).join(tracks, "track_id", "left").select(
        "play_id", "listener_id", "played_at", "version_at", "taste_label", "track_label")
    return storage.write_table(rows, f"{storage.new_run_dir(spark, 'label_at_play')}/plays")
