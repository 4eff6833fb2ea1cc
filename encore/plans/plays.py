"""Play-log jobs: deduplication, ranked lists and yearly and daily summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from encore import storage
from encore.functions.timeutil import in_utc_year, utc_date
from encore.operators import audience, features, plays as ops, titles
from encore.operators.companions import song_companions
from encore.operators.listening_model import fit_vectors, suitable_songs
from encore.operators.session_runs import longest_runs, repeated_runs
from encore.plans.common import FEATURE_NAMES
from encore.sources.tables import catalog_scan, read_table


def _plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.plays_dedup(read_table(spark, data_dir, "plays"))


def plays_of_year(spark: SparkSession, data_dir: str, year: int) -> DataFrame:
    """Distinct plays of one UTC year.

    Copies of a play are identical rows, so the year filter runs before
    deduplication, where it reaches the Parquet scan.
    """
    raw = read_table(spark, data_dir, "plays").filter(in_utc_year(F.col("played_at"), year))
    return ops.plays_dedup(raw).select("play_id", "listener_id", "track_id", "played_at")


def run_plays_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The play log with repeated deliveries removed; written as a table."""
    out = storage.new_run_dir(spark, "plays_dedup")
    dedup = _plays(spark, data_dir).select("play_id", "listener_id", "track_id", "played_at", "logged_at")
    return storage.write_table(dedup, f"{out}/plays")


def run_top_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listener's 20 most played tracks."""
    return ops.top_tracks(_plays(spark, data_dir))


def run_top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listener's 20 most played artists (catalog tracks with an artist name)."""
    return ops.top_artists(_plays(spark, data_dir), catalog_scan(spark, data_dir))


def run_latest_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listener's 20 most recent plays by play time."""
    return ops.latest_plays(_plays(spark, data_dir))


def run_listeners_from_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """One document per listener with top tracks, top artists and latest plays.

    The distinct plays are written once, since every list reads them.
    """
    distinct = _plays(spark, data_dir).select("play_id", "listener_id", "track_id", "played_at")
    plays = storage.write_table(distinct, f"{storage.new_run_dir(spark, 'listeners_from_plays')}/plays")
    return ops.listeners_from_plays(plays, catalog_scan(spark, data_dir))


def run_yearly_listening_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listener year-in-review figures for 2025; the year's distinct plays are written once."""
    out = storage.new_run_dir(spark, "yearly_listening_summary")
    plays = storage.write_table(plays_of_year(spark, data_dir, 2025), f"{out}/plays")
    return ops.yearly_listening_summary(plays, catalog_scan(spark, data_dir), 2025)


def run_track_play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and listeners of every played track, with catalog title and artist."""
    return ops.track_play_counts(_plays(spark, data_dir), catalog_scan(spark, data_dir))


def run_late_play_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late arrivals and duplicate deliveries per day of play."""
    return ops.late_play_report(read_table(spark, data_dir, "plays"))


def run_daily_play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct plays and listeners per UTC day of play, over the deduplicated log."""
    return ops.daily_play_counts(_plays(spark, data_dir))


def run_listener_genre_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listener's 2025 plays by catalog genre, with shares and ranks, for a genre card."""
    return ops.listener_genre_mix(plays_of_year(spark, data_dir, 2025), catalog_scan(spark, data_dir), 2025)


def run_listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listener's sessions, split at pauses of 30 minutes, for a "your longest session" card."""
    return ops.listening_sessions(_plays(spark, data_dir))


def run_session_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of tracks that several sessions play in the same order, to build queues; written as a table."""
    out = storage.new_run_dir(spark, "session_patterns")
    runs = repeated_runs(ops.plays_in_sessions(read_table(spark, data_dir, "plays")), f"{out}/levels")
    return storage.write_table(longest_runs(runs), f"{out}/runs")


def run_artist_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every artist's different listeners in the 28 days up to each date.

    The sketches per artist and date are written as a table, from which
    :func:`encore.operators.audience.audience_between` tells any other range.
    """
    plays = read_table(spark, data_dir, "plays")
    out = storage.new_run_dir(spark, "artist_audience")
    daily = storage.write_table(audience.daily_audience(plays, catalog_scan(spark, data_dir)), f"{out}/daily")
    last = plays.agg(F.max(utc_date(F.col("played_at")))).first()[0]
    return audience.rolling_audience(daily, last)


def _songs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The songs of the catalog, and (song_id, track_id) of all their catalog rows."""
    parsed = features.cast_features(catalog_scan(spark, data_dir))
    songs = storage.checkpointed(titles.catalog_songs(parsed, FEATURE_NAMES).drop("genres"))
    return songs, songs.select("song_id", F.explode("track_ids").alias("track_id"))


def run_track_companions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every song, the 20 whose listeners overlap most with its own; written as a table."""
    songs, tracks = _songs(spark, data_dir)
    played = read_table(spark, data_dir, "plays").select("listener_id", "track_id").distinct()
    near = song_companions(played.join(tracks, "track_id").select("listener_id", "song_id").distinct())
    names = songs.select(F.col("song_id").alias("companion_id"), "track_name", "artist_name")
    named = near.join(names, "companion_id").select(
        "song_id", "rank", "companion_id", "track_name", "artist_name", "n_shared", "likeness")
    return storage.write_table(named, f"{storage.new_run_dir(spark, 'track_companions')}/companions")


def run_shared_listening_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """A vector for every listener and played song, learned from who plays what, and 20 new songs for each listener.

    Vectors and recommendations are written as tables.
    """
    out = storage.new_run_dir(spark, "shared_listening_model")
    _, tracks = _songs(spark, data_dir)
    played = ops.track_counts(_plays(spark, data_dir)).join(tracks, "track_id")
    counts = storage.checkpointed(played.groupBy("listener_id", "song_id").agg(F.sum("n_plays").alias("n")))
    listeners, songs = fit_vectors(counts)
    vectors = listeners.select(F.lit("listener").alias("kind"), F.col("listener_id").alias("id"), "vector").unionByName(
        songs.select(F.lit("song").alias("kind"), F.col("song_id").cast("string").alias("id"), "vector"))
    vectors = storage.write_table(vectors, f"{out}/vectors")
    suited = storage.write_table(suitable_songs(listeners, songs, counts.drop("n")), f"{out}/recommendations")
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("rank", "song_id"))), lambda x: x["song_id"])
    lists = suited.groupBy(F.lit("listener").alias("kind"), F.col("listener_id").alias("id")).agg(in_order.alias("song_ids"))
    none = F.when(F.col("kind") == "listener", F.array().cast("array<bigint>"))
    return vectors.join(lists, ["kind", "id"], "left").select("kind", "id", "vector", F.coalesce("song_ids", none).alias("song_ids"))
