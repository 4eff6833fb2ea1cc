"""Year-in-review cards built from listener documents.

Every card is a projection of one document row (first list elements,
nested first images and artists), so building stories needs no shuffle.
Missing levels give null fields instead of errors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore import spec as S

CARD_COLUMNS = (
    "listener_id", "position", "display_name", "email", "type", "title",
    "image", "artist", "track_name", "artist_name", "genres",
)


def _first_track():
    return F.get(F.col("top_tracks"), 0)


def _first_artist():
    return F.get(F.col("top_artists"), 0)


def top_track_story(listeners: DataFrame) -> DataFrame:
    t = _first_track()
    return listeners.select(
        "listener_id",
        F.lit(S.TOP_TRACK_TYPE).alias("type"),
        F.lit(S.TOP_TRACK_TITLE).alias("title"),
        t["name"].alias("track_name"),
        F.get(t["artists"], 0)["name"].alias("artist"),
        F.get(t["album"]["images"], 0)["url"].alias("image"),
    )


def top_artist_story(listeners: DataFrame) -> DataFrame:
    a = _first_artist()
    return listeners.select(
        "listener_id",
        F.lit(S.TOP_ARTIST_TYPE).alias("type"),
        F.lit(S.TOP_ARTIST_TITLE).alias("title"),
        a["name"].alias("artist_name"),
        F.get(a["images"], 0)["url"].alias("image"),
        a["genres"].alias("genres"),
    )


def _cards():
    t = _first_track()
    a = _first_artist()
    null_text = F.lit(None).cast("string")
    track_card = F.struct(
        F.lit(1).alias("position"),
        F.lit(S.TOP_TRACK_TYPE).alias("type"),
        F.lit(S.TOP_TRACK_TITLE).alias("title"),
        F.get(t["album"]["images"], 0)["url"].alias("image"),
        F.get(t["artists"], 0)["name"].alias("artist"),
        t["name"].alias("track_name"),
        null_text.alias("artist_name"),
        F.lit(None).cast("array<string>").alias("genres"),
        F.to_json(t).alias("data"),
    )
    artist_card = F.struct(
        F.lit(2).alias("position"),
        F.lit(S.TOP_ARTIST_TYPE).alias("type"),
        F.lit(S.TOP_ARTIST_TITLE).alias("title"),
        F.get(a["images"], 0)["url"].alias("image"),
        null_text.alias("artist"),
        null_text.alias("track_name"),
        a["name"].alias("artist_name"),
        a["genres"].alias("genres"),
        F.to_json(a).alias("data"),
    )
    return F.array(track_card, artist_card)


def listener_stories(listeners: DataFrame) -> DataFrame:
    """Two cards per listener: top track (position 1) and top artist (position 2)."""
    return listeners.select("listener_id", "display_name", "email", F.inline(_cards())).select(
        *CARD_COLUMNS, "data"
    )


def story_captions(listeners: DataFrame) -> DataFrame:
    """Headline and caption text of each card, as the page shows them."""
    t = _first_track()
    a = _first_artist()
    has_name = t["name"].isNotNull() & (t["name"] != "")
    artists = F.array_join(F.transform(t["artists"], lambda x: F.coalesce(x["name"], F.lit(""))), ", ")
    track = F.struct(
        F.lit(1).alias("position"),
        F.lit(S.TOP_TRACK_TYPE).alias("type"),
        F.when(has_name, t["name"]).alias("headline"),
        F.when(has_name, artists).alias("caption"),
    )
    artist = F.struct(
        F.lit(2).alias("position"),
        F.lit(S.TOP_ARTIST_TYPE).alias("type"),
        a["name"].alias("headline"),
        F.lit(None).cast("string").alias("caption"),
    )
    return listeners.select("listener_id", F.inline(F.array(track, artist)))


def story_envelopes(listeners: DataFrame) -> DataFrame:
    """The page's JSON document per listener, camelCase names, null fields left out."""
    t = _first_track()
    a = _first_artist()
    null_text = F.lit(None).cast("string")
    no_genres = F.lit(None).cast("array<string>")
    track_card = F.struct(
        F.lit(S.TOP_TRACK_TYPE).alias("type"),
        F.lit(S.TOP_TRACK_TITLE).alias("title"),
        F.try_parse_json(F.to_json(t)).alias("data"),
        F.get(t["album"]["images"], 0)["url"].alias("image"),
        F.get(t["artists"], 0)["name"].alias("artist"),
        t["name"].alias("trackName"),
        null_text.alias("artistName"),
        no_genres.alias("genres"),
    )
    artist_card = F.struct(
        F.lit(S.TOP_ARTIST_TYPE).alias("type"),
        F.lit(S.TOP_ARTIST_TITLE).alias("title"),
        F.try_parse_json(F.to_json(a)).alias("data"),
        F.get(a["images"], 0)["url"].alias("image"),
        null_text.alias("artist"),
        null_text.alias("trackName"),
        a["name"].alias("artistName"),
        a["genres"].alias("genres"),
    )
    envelope = F.struct(
        F.struct(F.col("display_name").alias("displayName"), F.col("email").alias("email")).alias("user"),
        F.array(track_card, artist_card).alias("stories"),
    )
    return listeners.select("listener_id", F.to_json(envelope).alias("json"))


def story_lookup(requests: DataFrame, listeners: DataFrame) -> DataFrame:
    """Answer each page request: found flag and the card fields of known listeners."""
    t = _first_track()
    a = _first_artist()
    answers = listeners.select(
        "listener_id",
        F.lit(True).alias("found"),
        "display_name",
        "email",
        t["name"].alias("track_name"),
        F.get(t["artists"], 0)["name"].alias("track_artist"),
        a["name"].alias("artist_name"),
        a["genres"].alias("genres"),
    )
    return requests.select("request_id", "listener_id").join(answers, "listener_id", "left").select(
        "request_id",
        "listener_id",
        F.coalesce(F.col("found"), F.lit(False)).alias("found"),
        "display_name",
        "email",
        "track_name",
        "track_artist",
        "artist_name",
        "genres",
    )


def cluster_cards(listeners: DataFrame, cluster_stories: DataFrame) -> DataFrame:
    """Position-3 music-style card for each listener with a cluster story."""
    null_text = F.lit(None).cast("string")
    return listeners.select("listener_id", "display_name", "email").join(
        cluster_stories.select("listener_id", "genres"), "listener_id"
    ).select(
        "listener_id",
        F.lit(3).alias("position"),
        "display_name",
        "email",
        F.lit(S.CLUSTER_TYPE).alias("type"),
        null_text.alias("title"),
        null_text.alias("image"),
        null_text.alias("artist"),
        null_text.alias("track_name"),
        null_text.alias("artist_name"),
        "genres",
    )
