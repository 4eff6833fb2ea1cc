"""Taste labels kept current while login payloads stream in.

Catalog and model stay fixed, so everything about them is computed once. After
each merge only the listeners of that batch are scored again; all others keep
their row. A title that some listener had before is not matched again: each
batch resolves the titles that are new in it and stores them for later ones.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore import storage
from encore.operators import matching, taste
from encore.operators.clustering import ClusterModel
from encore.streaming.listener_stream import ListenerStreamPaths, start_listener_stream

_LABELS = "listener_id string, matched_count long, dominant_label string, score double"
_TITLES = "title_key string, method string, matched_key string, match_score double"


@dataclass(frozen=True)
class TasteScorer:
    """What scoring needs of catalog and model: ``title_sums`` and ``factors`` as the taste operators make them."""

    dictionary: DataFrame
    title_sums: DataFrame
    model: ClusterModel
    factors: dict[int, float]

    def labels(self, keyed: DataFrame, resolved: DataFrame) -> DataFrame:
        """(listener_id, matched_count, dominant_label, score) of listeners with matched tracks."""
        distinct = matching.distinct_matches(matching.with_resolution(keyed, resolved))
        profiles = taste.taste_profile(distinct, self.dictionary, self.title_sums)
        scored = taste.score_profiles(profiles, self.model, self.factors)
        counts = distinct.groupBy("listener_id").agg(F.count(F.lit(1)).alias("matched_count"))
        return scored.join(counts, "listener_id").select(
            "listener_id", "matched_count", F.col("dominant.label").alias("dominant_label"), F.col("dominant.score").alias("score"))


def _labels_path(paths: ListenerStreamPaths) -> str:
    return f"{paths.root}/taste"


def _resolved_titles(spark: SparkSession, paths: ListenerStreamPaths, below: int) -> DataFrame:
    """Titles that batches before version ``below`` resolved."""
    table = f"{paths.root}/titles"
    versions = [storage.version_path(table, v) for v in storage.committed_versions(spark, table) if v < below]
    return spark.read.schema(_TITLES).parquet(*versions) if versions else spark.createDataFrame([], _TITLES)


def _rescore(scorer: TasteScorer, changed: DataFrame, version: int, paths: ListenerStreamPaths) -> None:
    """Write version ``version`` of the labels, with new ones for the ``changed`` listener documents."""
    spark = changed.sparkSession
    keyed = storage.checkpointed(matching.keyed_tracks(matching.listener_tracks(changed)))
    keys = keyed.filter("title_key != ''").select("title_key").distinct()
    known = _resolved_titles(spark, paths, version)
    new = matching.resolve_title_keys(keys.join(known, "title_key", "left_anti"), scorer.dictionary)
    storage.write_version(new.select(*known.columns), f"{paths.root}/titles", version)
    labels = scorer.labels(keyed, _resolved_titles(spark, paths, version + 1))

    previous = storage.latest_version(spark, _labels_path(paths), below=version)
    if previous is not None:
        before = storage.read_version(spark, _labels_path(paths), previous, _LABELS)
        labels = labels.unionByName(before.join(changed.select("listener_id"), "listener_id", "left_anti"))
    storage.write_version(labels, _labels_path(paths), version)


def start_taste_stream(spark: SparkSession, payload_stream: DataFrame, docs: DataFrame, scorer: TasteScorer,
                       paths: ListenerStreamPaths, available_now: bool = True):
    """Merge payloads into the listener documents and keep the taste labels current; returns the ``StreamingQuery``.

    The labels of ``docs`` are version 0. After a stop, the same call continues
    from the checkpoint; a batch that was cut off is done again.
    """
    if storage.latest_version(spark, _labels_path(paths)) is None:
        _rescore(scorer, docs, 0, paths)
    return start_listener_stream(
        spark, payload_stream, docs, paths, available_now=available_now,
        on_change=lambda changed, version: _rescore(scorer, changed, version, paths))


def read_labels(spark: SparkSession, paths: ListenerStreamPaths) -> DataFrame:
    """Current labels next to those from before the stream; ``changed`` also marks listeners that had none."""
    table = _labels_path(paths)
    current = storage.read_version(spark, table, storage.latest_version(spark, table), _LABELS)
    before = storage.read_version(spark, table, 0, _LABELS).select("listener_id", F.col("dominant_label").alias("previous_label"))
    return current.join(before, "listener_id", "left").withColumn("changed", ~F.col("dominant_label").eqNullSafe(F.col("previous_label")))
