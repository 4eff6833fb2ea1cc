"""Streaming ingest of the play log: deduplicated plays, top tracks, daily counts.

Files may land in any order and no play is ever too late. Copies of a play
share its ``logged_at``, so the play table is kept by that day, and a batch is
compared with the earlier plays of its own days only.

Each micro-batch of first copies then updates:

* the play table: appended under a folder named by batch id;
* per (listener, track) play counts and the top-20 ranking, as new
  versions; only listeners touched by the batch are re-ranked;
* per-day counts: plays are added, and a day's listener count grows by the
  (date, listener) pairs not seen before. Pairs are kept in folders by
  batch and month, so looking up earlier pairs reads only touched months.

Re-running a batch after a failure rewrites the same folders and versions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore import storage
from encore.functions.timeutil import utc_date
from encore.operators import plays as play_ops
from encore.sources.schemas import PLAYS
from encore.spec import LIST_LIMIT

PLAY_COLUMNS = PLAYS.fieldNames()


@dataclass(frozen=True)
class PlayStreamPaths:
    root: str

    @property
    def plays(self) -> str:
        return f"{self.root}/plays"

    @property
    def counts(self) -> str:
        return f"{self.root}/track_counts"

    @property
    def ranking(self) -> str:
        return f"{self.root}/top_tracks"

    @property
    def pairs(self) -> str:
        return f"{self.root}/listener_days"

    @property
    def days(self) -> str:
        return f"{self.root}/daily_counts"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


COUNTS_SCHEMA = "listener_id string, track_id long, n_plays long"
RANKING_SCHEMA = "listener_id string, rank int, track_id long, n_plays long"
DAYS_SCHEMA = "play_date date, n_plays long, n_listeners long"
PLAYS_SCHEMA = T.StructType([*PLAYS.fields, T.StructField("batch", T.LongType()), T.StructField("logged_day", T.StringType())])
PAIRS_SCHEMA = "listener_id string, play_date date"


def _previous(spark: SparkSession, table: str, version: int, schema: str) -> DataFrame:
    found = storage.latest_version(spark, table, below=version)
    if found is None:
        return spark.createDataFrame([], schema)
    return storage.read_version(spark, table, found)


def _rank(counts: DataFrame, limit: int) -> DataFrame:
    order = Window.partitionBy("listener_id").orderBy(F.desc("n_plays"), F.asc("track_id"))
    return (
        counts.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= limit)
        .select("listener_id", "rank", "track_id", "n_plays")
    )


def _update_top_tracks(spark: SparkSession, batch: DataFrame, version: int, paths: PlayStreamPaths, limit: int):
    fresh = play_ops.track_counts(batch)
    prev = _previous(spark, paths.counts, version, COUNTS_SCHEMA)
    counts = prev.unionByName(fresh).groupBy("listener_id", "track_id").agg(F.sum("n_plays").alias("n_plays"))
    storage.write_version(counts, paths.counts, version)
    touched = fresh.select("listener_id").distinct()
    current = storage.read_version(spark, paths.counts, version)
    ranked = _rank(current.join(touched, "listener_id", "left_semi"), limit)
    kept = _previous(spark, paths.ranking, version, RANKING_SCHEMA).join(touched, "listener_id", "left_anti")
    storage.write_version(kept.unionByName(ranked), paths.ranking, version)


def _update_daily(spark: SparkSession, batch: DataFrame, batch_id: int, version: int, paths: PlayStreamPaths):
    dated = batch.select("listener_id", utc_date(F.col("played_at")).alias("play_date"))
    pairs = dated.distinct()
    dates = [r["play_date"] for r in pairs.select("play_date").distinct().collect()]
    months = sorted({d.strftime("%Y-%m") for d in dates})
    if storage.path_exists(spark, paths.pairs) and dates:
        earlier = (
            spark.read.schema(PAIRS_SCHEMA + ", batch long, play_month string").option("basePath", paths.pairs)
            .parquet(paths.pairs)
            .filter((F.col("batch") < batch_id) & F.col("play_month").isin(months) & F.col("play_date").isin(dates))
            .select("listener_id", "play_date")
        )
        new_pairs = pairs.join(earlier, ["listener_id", "play_date"], "left_anti")
    else:
        new_pairs = pairs
    # Folders by month keep the file count low; lookups prune by month and
    # filter by day inside.
    by_month = new_pairs.withColumn("play_month", F.date_format("play_date", "yyyy-MM"))
    by_month.hint("rebalance", "play_month").write.mode("overwrite").partitionBy("play_month").parquet(
        f"{paths.pairs}/batch={batch_id}"
    )
    written = spark.read.schema(PAIRS_SCHEMA).parquet(f"{paths.pairs}/batch={batch_id}")
    delta = (
        dated.groupBy("play_date").agg(F.count(F.lit(1)).alias("n_plays"), F.lit(0).cast("long").alias("n_listeners"))
        .unionByName(
            written.groupBy("play_date").agg(
                F.lit(0).cast("long").alias("n_plays"), F.count(F.lit(1)).alias("n_listeners")
            )
        )
    )
    prev = _previous(spark, paths.days, version, DAYS_SCHEMA)
    days = prev.unionByName(delta).groupBy("play_date").agg(
        F.sum("n_plays").cast("long").alias("n_plays"), F.sum("n_listeners").cast("long").alias("n_listeners")
    )
    storage.write_version(days, paths.days, version)


def _write_first_copies(spark: SparkSession, batch: DataFrame, batch_id: int, paths: PlayStreamPaths) -> DataFrame:
    """Append the plays that no earlier batch has, and return them."""
    fresh = batch.select(*PLAY_COLUMNS, utc_date(F.col("logged_at")).cast("string").alias("logged_day")).dropDuplicates(["play_id"])
    if storage.path_exists(spark, paths.plays):
        days = [r["logged_day"] for r in fresh.select("logged_day").distinct().collect()]
        stored = spark.read.schema(PLAYS_SCHEMA).option("basePath", paths.plays).parquet(paths.plays)
        earlier = stored.filter((F.col("batch") < batch_id) & F.col("logged_day").isin(days))
        fresh = fresh.join(earlier.select("play_id"), "play_id", "left_anti")
    out = f"{paths.plays}/batch={batch_id}"
    fresh.hint("rebalance", "logged_day").write.mode("overwrite").partitionBy("logged_day").parquet(out)
    return spark.read.schema(PLAYS).parquet(out)


def start_play_stream(
    spark: SparkSession,
    play_stream: DataFrame,
    paths: PlayStreamPaths,
    top_tracks: bool = False,
    daily: bool = False,
    limit: int = LIST_LIMIT,
    available_now: bool = True,
):
    """Start the play stream; returns the ``StreamingQuery``."""
    def process(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        written = _write_first_copies(spark, batch, batch_id, paths)
        if top_tracks:
            _update_top_tracks(spark, written, batch_id, paths, limit)
        if daily:
            _update_daily(spark, written, batch_id, batch_id, paths)

    writer = play_stream.writeStream.foreachBatch(process).option("checkpointLocation", paths.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_plays(spark: SparkSession, paths: PlayStreamPaths) -> DataFrame:
    if not storage.path_exists(spark, paths.plays):
        return spark.createDataFrame([], PLAYS)
    return spark.read.schema(PLAYS).option("basePath", paths.plays).parquet(paths.plays).select(*PLAY_COLUMNS)


def read_latest(spark: SparkSession, table: str, schema: str) -> DataFrame:
    found = storage.latest_version(spark, table)
    if found is None:
        return spark.createDataFrame([], schema)
    return storage.read_version(spark, table, found)
