"""Raw login payloads to typed listener snapshots, with a quarantine.

A delivery holds four JSON documents: the profile and three list
responses. It is accepted when the profile is a JSON object whose ``id`` is
a string that is not blank, and each list response is an object with an
``items`` array. JSON types are checked on the parsed variant value, so a
numeric id or a non-array ``items`` is caught; the typed fields are then
read with ``from_json`` and an explicit schema (missing fields become null,
extra fields are dropped).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.functions.text import strip_space
from encore.functions.timeutil import iso_instant
from encore.sources.schemas import ARTIST, TRACK
from encore.spec import LIST_LIMIT

LIST_COLUMNS = ("top_artists", "top_tracks", "recently_played")

PROFILE_FIELDS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("display_name", T.StringType()),
    ]
)

RECENT_TEXT = T.StructType([T.StructField("track", TRACK), T.StructField("played_at", T.StringType())])

ITEM_SCHEMAS = {
    "top_artists": T.StructType([T.StructField("items", T.ArrayType(ARTIST))]),
    "top_tracks": T.StructType([T.StructField("items", T.ArrayType(TRACK))]),
    "recently_played": T.StructType([T.StructField("items", T.ArrayType(RECENT_TEXT))]),
}


def _json_type(variant: Column) -> Column:
    return F.schema_of_variant(variant)


def _is_object(variant: Column) -> Column:
    return F.coalesce(_json_type(variant).startswith("OBJECT"), F.lit(False))


def _field_type(variant: Column, path: str) -> Column:
    return _json_type(F.try_variant_get(variant, path, "variant"))


def rejection_reason(payloads: DataFrame) -> Column:
    """First failing check, or null when the delivery is usable."""
    profile = F.try_parse_json(F.col("profile"))
    id_is_string = F.coalesce(_field_type(profile, "$.id") == "STRING", F.lit(False))
    id_text = F.try_variant_get(profile, "$.id", "string")
    key_ok = id_is_string & (strip_space(id_text) != "")
    missing_list = F.lit(False)
    bad_list = F.lit(False)
    for name in LIST_COLUMNS:
        missing_list = missing_list | F.col(name).isNull()
        parsed = F.try_parse_json(F.col(name))
        items_array = F.coalesce(_field_type(parsed, "$.items").startswith("ARRAY"), F.lit(False))
        bad_list = bad_list | ~(_is_object(parsed) & items_array)
    return (
        F.when(~_is_object(profile), F.lit("bad_profile"))
        .when(~F.coalesce(key_ok, F.lit(False)), F.lit("missing_key"))
        .when(missing_list, F.lit("missing_list"))
        .when(bad_list, F.lit("bad_list"))
    )


def classify_payloads(payloads: DataFrame) -> DataFrame:
    """Distinct deliveries (replays collapse on ``snapshot_id``) with a ``reason`` column."""
    return payloads.dropDuplicates(["snapshot_id"]).withColumn("reason", rejection_reason(payloads))


def rejected_payloads(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNotNull()).select(
        "snapshot_id", "fetched_at", "received_at", "reason"
    )


def parse_snapshots(accepted: DataFrame, limit: int = LIST_LIMIT) -> DataFrame:
    """Typed snapshot rows from accepted deliveries; each list keeps its first ``limit`` items."""
    profile = F.from_json(F.col("profile"), PROFILE_FIELDS)
    lists = {
        name: F.slice(F.from_json(F.col(name), ITEM_SCHEMAS[name])["items"], 1, limit)
        for name in LIST_COLUMNS
    }
    recent = F.transform(
        lists["recently_played"],
        lambda x: F.when(
            x.isNotNull(),
            F.struct(x["track"].alias("track"), iso_instant(x["played_at"]).alias("played_at")),
        ),
    )
    return accepted.select(
        "snapshot_id",
        "fetched_at",
        profile["id"].alias("listener_id"),
        profile["email"].alias("email"),
        profile["display_name"].alias("display_name"),
        lists["top_artists"].alias("top_artists"),
        lists["top_tracks"].alias("top_tracks"),
        recent.alias("recently_played"),
    )


def snapshot_ingest(payloads: DataFrame, limit: int = LIST_LIMIT) -> tuple[DataFrame, DataFrame]:
    """(accepted snapshots, rejected deliveries with a reason) from raw payload rows."""
    classified = classify_payloads(payloads)
    accepted = parse_snapshots(classified.filter(F.col("reason").isNull()), limit)
    return accepted, rejected_payloads(classified)


def recent_plays_projection(snapshots: DataFrame) -> DataFrame:
    """One row per non-null recently-played item of each snapshot, in payload order."""
    exploded = snapshots.select("snapshot_id", "listener_id", F.posexplode("recently_played").alias("pos", "item"))
    return exploded.filter(F.col("item").isNotNull()).select(
        "snapshot_id",
        "listener_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("item.track.name").alias("track_name"),
        F.get(F.col("item.track.artists"), 0)["name"].alias("first_artist"),
        F.col("item.played_at").alias("played_at"),
    )
