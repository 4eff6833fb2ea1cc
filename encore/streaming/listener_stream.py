"""Streaming ingest of login payloads: snapshots, the listener table and cards.

Payload files are read as a stream. Each micro-batch is validated like the
batch ingest; accepted snapshots and quarantined rows go to folders named
by batch id, and the listener table and the card table get a new complete
version per batch. A re-run batch rewrites the same folders, so a restart
from the checkpoint neither loses nor repeats rows.

The listener merge is idempotent and order-free (see
``encore.operators.listeners``), so late and replayed snapshots need no
streaming state: merging a batch into the previous version equals merging
everything at once. Only listeners touched by the batch go through the
merge; the rest are copied into the new version unchanged.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore import storage
from encore.operators import listeners as listener_ops
from encore.operators import stories
from encore.sources import payloads
from encore.sources.schemas import LISTENERS, QUARANTINE, SNAPSHOTS


@dataclass(frozen=True)
class ListenerStreamPaths:
    """Folders of one streaming deployment."""

    root: str

    @property
    def snapshots(self) -> str:
        return f"{self.root}/snapshots"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def listeners(self) -> str:
        return f"{self.root}/listeners"

    @property
    def cards(self) -> str:
        return f"{self.root}/cards"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def _write_ingest(batch: DataFrame, batch_id: int, paths: ListenerStreamPaths) -> DataFrame:
    classified = payloads.classify_payloads(batch).persist()
    accepted = payloads.parse_snapshots(classified.filter(F.col("reason").isNull()))
    accepted.write.mode("overwrite").parquet(f"{paths.snapshots}/batch={batch_id}")
    rejected = classified.filter(F.col("reason").isNotNull())
    rejected.write.mode("overwrite").partitionBy("reason").parquet(
        f"{paths.quarantine}/batch={batch_id}"
    )
    classified.unpersist()
    spark = batch.sparkSession
    return spark.read.schema(SNAPSHOTS).parquet(f"{paths.snapshots}/batch={batch_id}")


def _merge_version(spark: SparkSession, snapshots: DataFrame, batch_id: int, paths: ListenerStreamPaths,
                   refresh_cards: bool) -> None:
    version = batch_id + 1
    previous = storage.latest_version(spark, paths.listeners, below=version)
    prev = storage.read_version(spark, paths.listeners, previous)
    touched = snapshots.select("listener_id").filter(listener_ops.valid_key(F.col("listener_id"))).distinct()
    untouched = prev.join(touched, "listener_id", "left_anti")
    merged = listener_ops.merge_listeners(prev.join(touched, "listener_id", "left_semi"), snapshots)
    storage.write_version(untouched.unionByName(merged), paths.listeners, version)
    if refresh_cards:
        prev_cards = storage.read_version(spark, paths.cards, storage.latest_version(spark, paths.cards, below=version))
        current = storage.read_version(spark, paths.listeners, version)
        fresh = stories.listener_stories(current.join(touched, "listener_id", "left_semi"))
        kept = prev_cards.join(touched, "listener_id", "left_anti")
        storage.write_version(kept.unionByName(fresh), paths.cards, version)


def bootstrap(spark: SparkSession, docs: DataFrame, paths: ListenerStreamPaths, with_cards: bool) -> None:
    """Write the start state as version 0 unless a previous run already did."""
    if storage.latest_version(spark, paths.listeners) is None:
        storage.write_version(docs.withColumn(listener_ops.FROM_DOC, F.lit(True)), paths.listeners, 0)
    if with_cards and storage.latest_version(spark, paths.cards) is None:
        storage.write_version(stories.listener_stories(docs), paths.cards, 0)


def start_listener_stream(
    spark: SparkSession,
    payload_stream: DataFrame,
    docs: DataFrame,
    paths: ListenerStreamPaths,
    merge: bool = True,
    cards: bool = False,
    available_now: bool = True,
    on_change: Callable[[DataFrame, int], None] | None = None,
):
    """Start the payload stream; returns the ``StreamingQuery``.

    Files may land in any order. Replayed deliveries need no state: the merge
    ignores them, and readers return each snapshot once.
    With ``merge`` the listener table is kept current, with ``cards`` also
    the year-in-review cards. After each merge, ``on_change`` gets the current
    documents of the listeners in the batch and the table's version, twice if a
    batch is done again after a stop. ``available_now`` drains what has landed and
    stops; otherwise the query keeps running.
    """
    if merge:
        bootstrap(spark, docs, paths, cards)

    def process(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        snapshots = _write_ingest(batch, batch_id, paths)
        if merge:
            _merge_version(spark, snapshots, batch_id, paths, cards)
            if on_change:
                current = storage.read_version(spark, paths.listeners, batch_id + 1)
                on_change(current.join(snapshots.select("listener_id"), "listener_id", "left_semi"), batch_id + 1)

    writer = payload_stream.writeStream.foreachBatch(process).option("checkpointLocation", paths.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_snapshots(spark: SparkSession, paths: ListenerStreamPaths) -> DataFrame:
    """Accepted snapshots so far, one row per snapshot id."""
    if not storage.path_exists(spark, paths.snapshots):
        return spark.createDataFrame([], SNAPSHOTS)
    rows = spark.read.schema(SNAPSHOTS).option("basePath", paths.snapshots).parquet(paths.snapshots)
    return rows.dropDuplicates(["snapshot_id"]).select(*SNAPSHOTS.fieldNames())


def read_quarantine(spark: SparkSession, paths: ListenerStreamPaths) -> DataFrame:
    """Rejected deliveries so far, one row per snapshot id, with the reason."""
    cols = ["snapshot_id", "fetched_at", "received_at", "reason"]
    if not storage.path_exists(spark, paths.quarantine):
        return spark.createDataFrame([], "snapshot_id long, fetched_at timestamp, received_at timestamp, reason string")
    rows = spark.read.schema(QUARANTINE).option("basePath", paths.quarantine).parquet(paths.quarantine)
    return rows.select(*cols).dropDuplicates(["snapshot_id"])


def read_listeners(spark: SparkSession, paths: ListenerStreamPaths) -> DataFrame:
    version = storage.latest_version(spark, paths.listeners)
    return storage.read_version(spark, paths.listeners, version).select(*LISTENERS.fieldNames())


def read_cards(spark: SparkSession, paths: ListenerStreamPaths) -> DataFrame:
    return storage.read_version(spark, paths.cards, storage.latest_version(spark, paths.cards))
