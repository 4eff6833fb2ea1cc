"""The year in review of every listener, from one year's deduplicated plays."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.timeutil import utc_date
from encore.operators.plays import artist_counts, listening_sessions, top_tracks, track_counts

MILLIS_PER_MINUTE = 60_000


def fan_ranks(artist_plays: DataFrame) -> DataFrame:
    """(artist_name, n_plays, fan_rank, n_fans) for every play count that an artist's fans reach.

    Fans with equal counts share a rank. They are first counted per play
    count, so a famous artist's window orders a few counts and not all fans.
    """
    counts = artist_plays.groupBy("artist_name", "n_plays").agg(F.count(F.lit(1)).alias("n"))
    artist = Window.partitionBy("artist_name")
    ahead = artist.orderBy(F.desc("n_plays")).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(
        "artist_name",
        "n_plays",
        (F.coalesce(F.sum("n").over(ahead), F.lit(0)) + 1).cast("long").alias("fan_rank"),
        F.sum("n").over(artist).alias("n_fans"),
    )


def longest_streaks(plays: DataFrame) -> DataFrame:
    """Per listener, the most consecutive UTC dates with a play."""
    days = plays.select("listener_id", utc_date(F.col("played_at")).alias("day")).distinct()
    # Consecutive dates less their position give the same date.
    start = F.date_sub("day", F.row_number().over(Window.partitionBy("listener_id").orderBy("day")))
    streaks = days.withColumn("start", start).groupBy("listener_id", "start").agg(F.count(F.lit(1)).alias("n"))
    return streaks.groupBy("listener_id").agg(F.max("n").alias("longest_streak_days"))


def year_review(plays: DataFrame, catalog: DataFrame, names: DataFrame, taste_labels: DataFrame) -> DataFrame:
    """One row per listener with a play.

    ``plays`` holds one year's distinct plays, ``catalog`` track and artist names
    with the repaired ``duration_ms``, ``names`` (listener_id, display_name) and
    ``taste_labels`` (listener_id, taste_label), each listener once. Plays of
    unknown tracks count for sessions and streaks but add no minutes.
    """
    minutes = (
        track_counts(plays)
        .join(catalog.select("track_id", "duration_ms"), "track_id")
        .groupBy("listener_id")
        .agg((F.sum(F.col("n_plays") * F.col("duration_ms")) / MILLIS_PER_MINUTE).alias("minutes"))
    )
    known = catalog.select("track_id", F.col("track_name").alias("top_track_name"), F.col("artist_name").alias("top_track_artist"))
    track = top_tracks(plays, 1).join(known, "track_id", "left").select("listener_id", "top_track_name", "top_track_artist")
    artist_plays = artist_counts(plays, catalog)
    first = F.min_by(F.struct("artist_name", "n_plays"), F.struct(-F.col("n_plays"), F.col("artist_name")))
    artist = (
        artist_plays.groupBy("listener_id").agg(first.alias("first")).select("listener_id", "first.*")
        .join(fan_ranks(artist_plays), ["artist_name", "n_plays"])
        .select("listener_id", F.col("artist_name").alias("top_artist"), "fan_rank", "n_fans")
    )
    sessions = listening_sessions(plays).select("listener_id", F.col("longest_seconds").alias("longest_session_seconds"))
    review = sessions.join(longest_streaks(plays), "listener_id")
    for part in (minutes, track, artist, names, taste_labels):
        review = review.join(part, "listener_id", "left")
    return review.select(
        "listener_id", "display_name", F.coalesce("minutes", F.lit(0.0)).alias("minutes"), "top_track_name", "top_track_artist",
        "top_artist", "fan_rank", "n_fans", "longest_session_seconds", "longest_streak_days", "taste_label",
    )
