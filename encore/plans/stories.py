"""Story jobs: year-in-review cards, captions, JSON export and page lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore import storage
from encore.operators import stories, taste
from encore.plans.common import score_listeners
from encore.sources.tables import read_table


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listener_docs")


def run_listener_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two cards per listener document: top track and top artist."""
    return stories.listener_stories(_docs(spark, data_dir))


def run_top_track_story(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listener's top-track card."""
    return stories.top_track_story(_docs(spark, data_dir))


def run_top_artist_story(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listener's top-artist card."""
    return stories.top_artist_story(_docs(spark, data_dir))


def run_story_captions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible headline and caption of every card."""
    return stories.story_captions(_docs(spark, data_dir))


def run_story_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """One JSON envelope per listener, written as JSON lines to a folder."""
    envelopes = stories.story_envelopes(_docs(spark, data_dir))
    out = storage.new_run_dir(spark, "story_json_export")
    envelopes.select("json").write.mode("errorifexists").text(f"{out}/json")
    return storage.write_table(envelopes, f"{out}/envelopes")


def run_story_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page request answered: found flag and the card fields of known listeners."""
    return stories.story_lookup(read_table(spark, data_dir, "story_requests"), _docs(spark, data_dir))


def run_listener_stories_with_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards plus the music-style card for listeners whose tracks matched the catalog."""
    docs = _docs(spark, data_dir)
    base = stories.listener_stories(docs).drop("data")
    cluster = taste.cluster_story(score_listeners(spark, data_dir, listeners=docs).scored)
    return base.unionByName(stories.cluster_cards(docs, cluster))
