"""Streaming jobs over the input tables: drain what has landed, return the result table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore import storage
from encore.operators import taste, titles
from encore.plans import common
from encore.sources.tables import catalog_scan, read_table, stream_table
from encore.streaming import listener_stream as ls
from encore.streaming import play_stream as ps
from encore.streaming import taste_stream as ts


def _listener_run(spark: SparkSession, data_dir: str, job: str, merge: bool, cards: bool) -> ls.ListenerStreamPaths:
    paths = ls.ListenerStreamPaths(storage.new_run_dir(spark, job))
    docs = read_table(spark, data_dir, "listener_docs")
    query = ls.start_listener_stream(
        spark, stream_table(spark, data_dir, "listener_payloads"), docs, paths, merge=merge, cards=cards
    )
    query.awaitTermination()
    return paths


def run_streaming_snapshot_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Login payloads parsed as a stream into a snapshot table and a quarantine."""
    paths = _listener_run(spark, data_dir, "streaming_snapshot_ingest", merge=False, cards=False)
    return ls.read_snapshots(spark, paths)


def run_streaming_listener_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listener documents kept current from the payload stream."""
    paths = _listener_run(spark, data_dir, "streaming_listener_upsert", merge=True, cards=False)
    return ls.read_listeners(spark, paths)


def run_streaming_story_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-in-review cards refreshed for listeners changed by the payload stream."""
    paths = _listener_run(spark, data_dir, "streaming_story_refresh", merge=True, cards=True)
    return ls.read_cards(spark, paths)


def taste_scorer(spark: SparkSession, data_dir: str, out_dir: str) -> ts.TasteScorer:
    """Scoring against the catalog and the stored model of ``data_dir``; its tables are written under ``out_dir``."""
    prepared, model = common.prepared_catalog(spark, data_dir), common.stored_model(spark, data_dir)
    factors = common.size_factors(common.assigned_catalog(prepared, model), model, prepared.stats.n_rows)
    dictionary = storage.write_table(titles.title_dictionary(catalog_scan(spark, data_dir)), f"{out_dir}/dictionary")
    sums = storage.write_table(taste.title_feature_sums(prepared.zscored), f"{out_dir}/title_sums")
    return ts.TasteScorer(dictionary, sums, model, factors)


def run_streaming_taste_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listener's taste label after the payload stream, next to the one before it."""
    paths = ls.ListenerStreamPaths(storage.new_run_dir(spark, "streaming_taste_refresh"))
    docs = read_table(spark, data_dir, "listener_docs")
    payloads = stream_table(spark, data_dir, "listener_payloads")
    ts.start_taste_stream(spark, payloads, docs, taste_scorer(spark, data_dir, paths.root), paths).awaitTermination()
    return ts.read_labels(spark, paths)


def _play_run(spark: SparkSession, data_dir: str, job: str, top: bool, daily: bool) -> ps.PlayStreamPaths:
    paths = ps.PlayStreamPaths(storage.new_run_dir(spark, job))
    query = ps.start_play_stream(spark, stream_table(spark, data_dir, "plays"), paths, top_tracks=top, daily=daily)
    query.awaitTermination()
    return paths


def run_streaming_play_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The play log ingested as a stream, repeated deliveries dropped."""
    return ps.read_plays(spark, _play_run(spark, data_dir, "streaming_play_dedup", False, False))


def run_streaming_top_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listener's top-20 tracks maintained from the play stream."""
    paths = _play_run(spark, data_dir, "streaming_top_tracks", True, False)
    return ps.read_latest(spark, paths.ranking, ps.RANKING_SCHEMA)


def run_streaming_daily_play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily play and listener counts from the play stream, corrected by late plays."""
    paths = _play_run(spark, data_dir, "streaming_daily_play_counts", False, True)
    return ps.read_latest(spark, paths.days, ps.DAYS_SCHEMA)
