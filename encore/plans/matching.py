"""Matching jobs: listener scan, track names, exact and fuzzy title matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.operators import matching, titles
from encore.plans.common import listener_matches
from encore.sources.tables import catalog_scan, listener_scan, read_table


def run_listener_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored listener document: key, email and ranked top tracks as stored."""
    return listener_scan(spark, data_dir)


def run_listener_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked, stripped top-track names of every listener, blank entries dropped."""
    return matching.listener_tracks(read_table(spark, data_dir, "listener_docs"))


def run_exact_title_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listener tracks whose normalised title is a dictionary key."""
    tracks = matching.listener_tracks(read_table(spark, data_dir, "listener_docs"))
    return matching.exact_title_match(tracks, titles.title_dictionary(catalog_scan(spark, data_dir)))


def run_fuzzy_title_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best token-sort match (score >= 80) for listener titles without an exact hit."""
    return matching.fuzzy_title_match(listener_matches(spark, data_dir).matches)


def run_title_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct listener-side key resolved once: exact, fuzzy or none."""
    return matching.title_resolution(listener_matches(spark, data_dir).matches)


def run_distinct_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listener's first track per matched key, with the count of distinct keys."""
    return listener_matches(spark, data_dir).distinct


def run_matched_catalog_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listener, every catalog row carrying the dictionary title of a matched key."""
    m = listener_matches(spark, data_dir)
    return matching.matched_catalog_rows(m.distinct, m.dictionary, catalog_scan(spark, data_dir))


def run_match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listener: named, exactly matched, fuzzily matched and unmatched top tracks."""
    docs = read_table(spark, data_dir, "listener_docs")
    m = listener_matches(spark, data_dir, docs)
    return matching.match_coverage(docs, m.matches, m.distinct)


def run_unmatched_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listener titles with no catalog match, by how many listeners hold them."""
    return matching.unmatched_titles(listener_matches(spark, data_dir).matches)


def run_title_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fuzzy title match with both raw titles, to review the threshold by hand."""
    m = listener_matches(spark, data_dir)
    return matching.title_match_audit(matching.fuzzy_title_match(m.matches), m.dictionary)
