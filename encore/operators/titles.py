"""Catalog title keys and the dictionary that listener titles are matched against."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.text import title_key


def normalize_titles(catalog: DataFrame, col: str = "track_name") -> DataFrame:
    """Add ``title_key``, the normalised matching key of ``col``."""
    return catalog.withColumn("title_key", title_key(F.col(col)))


def title_dictionary(catalog: DataFrame) -> DataFrame:
    """One raw title per non-empty key: the title of the key's highest ``track_id``.

    Rows with a null or empty title, and titles whose key is empty (only
    brackets or white space), are left out. ``n_rows`` counts the key's rows.
    """
    keyed = (
        catalog.select("track_id", "track_name")
        .filter(F.col("track_name").isNotNull() & (F.col("track_name") != ""))
        .withColumn("title_key", title_key(F.col("track_name")))
        .filter(F.col("title_key") != "")
    )
    return keyed.groupBy("title_key").agg(
        F.max_by("track_name", "track_id").alias("track_name"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def title_collisions(catalog: DataFrame) -> DataFrame:
    """Keys with several distinct raw spellings: the one kept and those lost."""
    keyed = (
        catalog.select("track_id", "track_name")
        .filter(F.col("track_name").isNotNull() & (F.col("track_name") != ""))
        .withColumn("title_key", title_key(F.col("track_name")))
        .filter(F.col("title_key") != "")
    )
    per_title = keyed.groupBy("title_key", "track_name").agg(F.max("track_id").alias("last_id"))
    grouped = per_title.groupBy("title_key").agg(
        F.max_by("track_name", "last_id").alias("kept_title"),
        F.collect_list("track_name").alias("titles"),
        F.count(F.lit(1)).alias("n_titles"),
    )
    return grouped.filter(F.col("n_titles") >= 2).select(
        "title_key",
        "kept_title",
        F.array_sort(F.array_remove(F.col("titles"), F.col("kept_title"))).alias("lost_titles"),
        "n_titles",
    )


def catalog_songs(parsed: DataFrame, features: list[str]) -> DataFrame:
    """One row per song: catalog rows with equal title, artist and parsed ``features``.

    ``song_id`` is the lowest track id. The genre plays no part, since a song is
    often listed again under another one; all its genres are gathered.
    """
    songs = parsed.groupBy("track_name", "artist_name", *features).agg(
        F.min("track_id").alias("song_id"),
        F.array_sort(F.collect_list("track_id")).alias("track_ids"),
        F.array_sort(F.collect_set("genre")).alias("genres"),
    )
    return songs.select("song_id", "track_name", "artist_name", "track_ids", "genres")
