"""Listener documents: merging login snapshots, and key lookups.

The merge is one grouped aggregate over the union of stored documents and
snapshots. Every input row is an event with two ordering keys:

* identity (email, display name, created time, first snapshot) comes from
  the stored document when there is one, else from the earliest snapshot
  by ``(fetched_at, snapshot_id)``;
* lists, updated time and last snapshot come from the latest event, a stored
  document counting as ``(updated_at, last_snapshot_id)`` with a null id
  lowest.

``min_by`` / ``max_by`` over struct keys are plain aggregates with map-side
partial aggregation, so a listener with very many snapshots costs one
partial row per partition. The result does not depend on input order, and
replayed snapshots change nothing.

A merged table carries ``identity_from_doc``: whether its identity came
from a stored document. Merging a merged table again with new snapshots
then gives the same result as merging everything at once, which is what
the streaming job relies on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.text import strip_space
from encore.sources.schemas import LISTENERS

LISTENER_COLUMNS = LISTENERS.fieldNames()
FROM_DOC = "identity_from_doc"


def _order_key(ts: Column, ident: Column) -> Column:
    return F.struct(ts.alias("ts"), ident.isNotNull().alias("has_id"), ident.alias("id"))


def _doc_events(docs: DataFrame) -> DataFrame:
    from_doc = F.col(FROM_DOC) if FROM_DOC in docs.columns else F.lit(True)
    return docs.select(
        "listener_id",
        F.struct(
            F.when(from_doc, F.lit(0)).otherwise(F.lit(1)).alias("priority"),
            _order_key(F.col("created_at"), F.col("first_snapshot_id")).alias("at"),
        ).alias("identity_key"),
        F.struct(
            F.col("email"), F.col("display_name"), F.col("created_at"), F.col("first_snapshot_id")
        ).alias("identity"),
        _order_key(F.col("updated_at"), F.col("last_snapshot_id")).alias("lists_key"),
        F.struct(
            F.col("top_artists"), F.col("top_tracks"), F.col("recently_played"),
            F.col("updated_at"), F.col("last_snapshot_id"),
        ).alias("lists"),
    )


def _snapshot_events(snapshots: DataFrame) -> DataFrame:
    key = _order_key(F.col("fetched_at"), F.col("snapshot_id"))
    return snapshots.select(
        "listener_id",
        F.struct(F.lit(1).alias("priority"), key.alias("at")).alias("identity_key"),
        F.struct(
            F.col("email"), F.col("display_name"),
            F.col("fetched_at").alias("created_at"), F.col("snapshot_id").alias("first_snapshot_id"),
        ).alias("identity"),
        key.alias("lists_key"),
        F.struct(
            F.col("top_artists"), F.col("top_tracks"), F.col("recently_played"),
            F.col("fetched_at").alias("updated_at"), F.col("snapshot_id").alias("last_snapshot_id"),
        ).alias("lists"),
    )


def valid_key(col: Column) -> Column:
    return col.isNotNull() & (strip_space(col) != "")


def merge_listeners(docs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Upsert snapshots into documents; returns documents plus ``identity_from_doc``."""
    events = _doc_events(docs).unionByName(
        _snapshot_events(snapshots.filter(valid_key(F.col("listener_id"))))
    )
    merged = events.groupBy("listener_id").agg(
        F.min_by("identity", "identity_key").alias("identity"),
        F.min("identity_key.priority").alias("priority"),
        F.max_by("lists", "lists_key").alias("lists"),
    )
    return merged.select(
        "listener_id",
        F.col("identity.email").alias("email"),
        F.col("identity.display_name").alias("display_name"),
        F.col("lists.top_artists").alias("top_artists"),
        F.col("lists.top_tracks").alias("top_tracks"),
        F.col("lists.recently_played").alias("recently_played"),
        F.col("identity.created_at").alias("created_at"),
        F.col("lists.updated_at").alias("updated_at"),
        F.col("identity.first_snapshot_id").alias("first_snapshot_id"),
        F.col("lists.last_snapshot_id").alias("last_snapshot_id"),
        (F.col("priority") == 0).alias(FROM_DOC),
    )


def upsert_changes(docs: DataFrame, snapshots: DataFrame, merged: DataFrame) -> DataFrame:
    """Per listener with snapshots: insert or update, snapshot count, ignored identity changes."""
    valid = snapshots.filter(valid_key(F.col("listener_id")))
    kept = merged.select(
        "listener_id", F.col("email").alias("kept_email"), F.col("display_name").alias("kept_name")
    )
    known = docs.select("listener_id", F.lit(True).alias("known"))
    differs = ~F.col("email").eqNullSafe(F.col("kept_email")) | ~F.col("display_name").eqNullSafe(
        F.col("kept_name")
    )
    per_listener = valid.join(kept, "listener_id").groupBy("listener_id").agg(
        F.countDistinct("snapshot_id").alias("n_snapshots"),
        F.max(differs).alias("identity_changed"),
    )
    return per_listener.join(known, "listener_id", "left").select(
        "listener_id",
        F.when(F.col("known"), F.lit("update")).otherwise(F.lit("insert")).alias("action"),
        "n_snapshots",
        "identity_changed",
    )


def listener_lookup(requests: DataFrame, docs: DataFrame) -> DataFrame:
    """Per distinct requested id (null included): request count and whether it is known."""
    counts = requests.groupBy("listener_id").agg(F.count(F.lit(1)).alias("n_requests"))
    found = docs.select("listener_id", "display_name", "email", F.lit(True).alias("found"))
    return counts.join(found, "listener_id", "left").select(
        "listener_id",
        "n_requests",
        F.coalesce(F.col("found"), F.lit(False)).alias("found"),
        "display_name",
        "email",
    )
