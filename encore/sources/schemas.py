"""Explicit schemas of every input table and of the derived listener tables.

Every reader applies these instead of inferring a schema, so a drifted file
fails loudly or yields nulls instead of silently changing column types.
"""

from __future__ import annotations

from pyspark.sql import types as T

from encore.spec import FEATURES

IMAGE = T.StructType([T.StructField("url", T.StringType())])

TRACK = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("album", T.StructType([T.StructField("images", T.ArrayType(IMAGE))])),
        T.StructField("artists", T.ArrayType(T.StructType([T.StructField("name", T.StringType())]))),
    ]
)

ARTIST = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("images", T.ArrayType(IMAGE)),
        T.StructField("genres", T.ArrayType(T.StringType())),
    ]
)

PLAY = T.StructType(
    [
        T.StructField("track", TRACK),
        T.StructField("played_at", T.TimestampType()),
    ]
)

CATALOG_RAW = T.StructType(
    [
        T.StructField("track_id", T.LongType()),
        T.StructField("track_name", T.StringType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("genre", T.StringType()),
    ]
    + [T.StructField(name, T.StringType()) for name in FEATURES]
)

PLAYS = T.StructType(
    [
        T.StructField("play_id", T.LongType()),
        T.StructField("listener_id", T.StringType()),
        T.StructField("track_id", T.LongType()),
        T.StructField("played_at", T.TimestampType()),
        T.StructField("logged_at", T.TimestampType()),
    ]
)

PAYLOADS = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("profile", T.StringType()),
        T.StructField("top_artists", T.StringType()),
        T.StructField("top_tracks", T.StringType()),
        T.StructField("recently_played", T.StringType()),
    ]
)

LISTENERS = T.StructType(
    [
        T.StructField("listener_id", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("display_name", T.StringType()),
        T.StructField("top_artists", T.ArrayType(ARTIST)),
        T.StructField("top_tracks", T.ArrayType(TRACK)),
        T.StructField("recently_played", T.ArrayType(PLAY)),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("first_snapshot_id", T.LongType()),
        T.StructField("last_snapshot_id", T.LongType()),
    ]
)

SNAPSHOTS = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("listener_id", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("display_name", T.StringType()),
        T.StructField("top_artists", T.ArrayType(ARTIST)),
        T.StructField("top_tracks", T.ArrayType(TRACK)),
        T.StructField("recently_played", T.ArrayType(PLAY)),
    ]
)

STORY_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("listener_id", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

CENTROIDS = T.StructType(
    [
        T.StructField("cluster", T.IntegerType()),
        T.StructField("label", T.StringType()),
        T.StructField("center", T.ArrayType(T.DoubleType())),
    ]
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "track_catalog": CATALOG_RAW,
    "plays": PLAYS,
    "listener_payloads": PAYLOADS,
    "listener_docs": LISTENERS,
    "story_requests": STORY_REQUESTS,
    "centroids": CENTROIDS,
}

#: Rejected login deliveries as stored: the delivery unchanged, with its reason.
QUARANTINE = T.StructType([*TABLE_SCHEMAS["listener_payloads"].fields, T.StructField("reason", T.StringType())])
