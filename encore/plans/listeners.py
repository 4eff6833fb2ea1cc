"""Listener jobs: payload ingest and quarantine, the document merge, lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore import storage
from encore.operators import listeners as ops
from encore.sources import payloads
from encore.sources.schemas import LISTENERS, QUARANTINE, SNAPSHOTS
from encore.sources.tables import read_table


def ingest_and_write(raw: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Append accepted snapshots and quarantine rejected raw rows under ``out_dir``.

    Rejected deliveries are written unchanged, one folder per reason.
    Returns (snapshot table, rejection table), read back from the files.
    """
    classified = payloads.classify_payloads(raw)
    accepted = payloads.parse_snapshots(classified.filter(F.col("reason").isNull()))
    snapshots = storage.write_table(accepted, f"{out_dir}/snapshots")
    quarantine = classified.filter(F.col("reason").isNotNull())
    quarantine.write.mode("errorifexists").partitionBy("reason").parquet(f"{out_dir}/quarantine")
    spark = raw.sparkSession
    rejected = spark.read.schema(QUARANTINE).parquet(f"{out_dir}/quarantine").select(
        "snapshot_id", "fetched_at", "received_at", "reason"
    )
    return snapshots, rejected


def run_snapshot_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed listener snapshots from raw login payloads; rejected ones are quarantined."""
    out = storage.new_run_dir(spark, "snapshot_ingest")
    snapshots, _ = ingest_and_write(read_table(spark, data_dir, "listener_payloads"), out)
    return snapshots.select(*SNAPSHOTS.fieldNames())


def run_rejected_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries that cannot be ingested, one row per snapshot with its reason."""
    out = storage.new_run_dir(spark, "rejected_payloads")
    _, rejected = ingest_and_write(read_table(spark, data_dir, "listener_payloads"), out)
    return rejected


def run_recent_plays_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recently-played items of every accepted snapshot as a flat, ordered table."""
    accepted, _ = payloads.snapshot_ingest(read_table(spark, data_dir, "listener_payloads"))
    return payloads.recent_plays_projection(accepted)


def merge_and_write(spark: SparkSession, docs: DataFrame, snapshots: DataFrame, table: str, version: int) -> DataFrame:
    """Merge and write a new complete version of the listener table."""
    merged = ops.merge_listeners(docs, snapshots)
    storage.write_version(merged, table, version)
    return storage.read_version(spark, table, version)


def run_listener_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored documents merged with accepted snapshots, written as a new table version."""
    out = storage.new_run_dir(spark, "listener_upsert")
    docs = read_table(spark, data_dir, "listener_docs")
    table = f"{out}/listeners"
    storage.write_version(docs.withColumn(ops.FROM_DOC, F.lit(True)), table, 0)
    accepted, _ = payloads.snapshot_ingest(read_table(spark, data_dir, "listener_payloads"))
    previous = storage.read_version(spark, table, 0)
    merged = merge_and_write(spark, previous, accepted, table, 1)
    return merged.select(*LISTENERS.fieldNames())


def run_upsert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the merge did per touched listener: insert or update, snapshots, ignored identity."""
    docs = read_table(spark, data_dir, "listener_docs")
    accepted, _ = payloads.snapshot_ingest(read_table(spark, data_dir, "listener_payloads"))
    merged = ops.merge_listeners(docs, accepted)
    return ops.upsert_changes(docs, accepted, merged)


def run_listener_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every requested listener id checked against the stored documents."""
    return ops.listener_lookup(
        read_table(spark, data_dir, "story_requests"), read_table(spark, data_dir, "listener_docs")
    )
