"""What was known about a listener at the moment of each play."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.timeutil import utc_date
from encore.operators.plays import plays_dedup

VERSION = "struct<at: timestamp, has_id: boolean, id: bigint, label: string>"


def document_versions(docs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """(version, listener_id, at, has_id, id, top_tracks): the stored documents and the snapshots that came after.

    ``version`` is unique. Versions of one listener follow each other by
    (at, has_id, id), the order in which the document merge applies them.
    """
    stored = docs.select(
        F.concat(F.lit("stored "), "listener_id").alias("version"), "listener_id", F.col("updated_at").alias("at"),
        F.col("last_snapshot_id").isNotNull().alias("has_id"), F.col("last_snapshot_id").alias("id"), "top_tracks")
    captured = snapshots.select(
        F.concat(F.lit("captured "), "snapshot_id").alias("version"), "listener_id", F.col("fetched_at").alias("at"),
        F.lit(True).alias("has_id"), F.col("snapshot_id").alias("id"), "top_tracks")
    return stored.unionByName(captured)


def version_at_play(plays: DataFrame, versions: DataFrame) -> DataFrame:
    """Every distinct play with ``version_at`` and ``taste_label`` of the listener's latest version at or before it.

    ``plays`` may hold repeated deliveries. ``versions`` has (listener_id, at,
    has_id, id, label). Plays meet the versions of their own UTC date, and the
    last one of earlier dates is carried over to each date with plays. So at most
    one listener's date is ordered together, not all of the plays of a very active one.
    """
    version = F.struct("at", "has_id", "id", "label").cast(VERSION).alias("version")
    changes = versions.select("listener_id", utc_date(F.col("at")).alias("day"), version)
    asked = plays.select("listener_id", utc_date(F.col("played_at")).alias("day"), F.col("played_at").alias("at"), "play_id", "track_id")

    # A date counts its own versions below, so its row comes before them here.
    dates = asked.select("listener_id", "day").distinct().withColumn("version", F.lit(None).cast(VERSION))
    last_of_date = changes.groupBy("listener_id", "day").agg(F.max("version").alias("version"))
    earlier = Window.partitionBy("listener_id").orderBy("day", "version").rowsBetween(Window.unboundedPreceding, 0)
    carried = dates.unionByName(last_of_date).select(
        "listener_id", "day", F.col("version").isNull().alias("is_date"), F.last("version", ignorenulls=True).over(earlier).alias("version"))
    carried = carried.filter(F.col("is_date") & F.col("version").isNotNull()).drop("is_date")

    # A version counts for plays at its own time: without a play_id, it comes before them.
    known = carried.unionByName(changes).select("listener_id", "day", F.col("version.at").alias("at"), "version")
    so_far = Window.partitionBy("listener_id", "day").orderBy("at", "play_id", "version").rowsBetween(Window.unboundedPreceding, 0)
    rows = known.unionByName(asked, allowMissingColumns=True).withColumn("version", F.last("version", ignorenulls=True).over(so_far))
    # The window leaves copies of a play next to each other, in the order of these columns.
    return plays_dedup(rows.filter("play_id IS NOT NULL"), "listener_id", "day", "at").select(
        "play_id", "listener_id", "track_id", F.col("at").alias("played_at"), F.col("version.at").alias("version_at"),
        F.col("version.label").alias("taste_label"))
