"""Every play-log result on a small made-up log, with the expected rows written by hand."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

import pytest

from encore.operators import plays as ops
from encore.operators.year_review import fan_ranks, year_review

# play_id, listener, track, time of play, seconds until it was logged
LOG = [
    (1, "ann", 10, "2025-01-01T00:00:00", 10),
    (1, "ann", 10, "2025-01-01T00:00:00", 10),
    (2, "ann", 10, "2025-01-01T12:00:00", 10),
    (3, "ann", 11, "2025-01-02T00:00:00", 10),
    (4, "ann", 11, "2025-01-02T00:01:00", 10),
    (5, "ann", 99, "2025-01-04T00:00:00", 10),
    (6, "ann", None, "2025-01-04T01:00:00", 10),
    (7, "ann", 12, "2024-12-31T23:59:59.999999", 10),
    (8, "ann", 12, "2026-01-01T00:00:00", 3600),
    (9, "bo", 12, "2025-06-01T00:00:00", 7200),
    (10, "cy", None, "2025-06-02T00:00:00", 10),
]
CATALOG = [(10, "Sun", "Ada", "folk", 60000.0), (11, "Moon", "Bea", "pop", 120000.0), (12, "Rain", "Ada", None, 180000.0), (13, "Snow", None, "pop", 60000.0)]


@pytest.fixture(scope="module")
def raw(spark):
    rows = []
    for play, listener, track, at, delay in LOG:
        at = datetime.fromisoformat(at).replace(tzinfo=timezone.utc)
        rows.append((play, listener, track, at, at + timedelta(seconds=delay)))
    return spark.createDataFrame(rows, "play_id long, listener_id string, track_id long, played_at timestamp, logged_at timestamp")


@pytest.fixture(scope="module")
def plays(raw):
    return ops.plays_dedup(raw)


@pytest.fixture(scope="module")
def catalog(spark):
    return spark.createDataFrame(CATALOG, "track_id long, track_name string, artist_name string, genre string, duration_ms double")


def _rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, v) for v in r[:2]))


def test_copies_count_once(plays):
    assert sorted(r["play_id"] for r in plays.collect()) == list(range(1, 11))


def test_equal_counts_rank_by_track_id_and_unknown_tracks_stay(plays):
    assert _rows(ops.top_tracks(plays)) == [("ann", 1, 10, 2), ("ann", 2, 11, 2), ("ann", 3, 12, 2), ("ann", 4, 99, 1), ("bo", 1, 12, 1)]
    assert _rows(ops.top_tracks(plays, 1)) == [("ann", 1, 10, 2), ("bo", 1, 12, 1)]


def test_artists_gather_their_tracks(plays, catalog):
    assert _rows(ops.top_artists(plays, catalog)) == [("ann", 1, "Ada", 4), ("ann", 2, "Bea", 2), ("bo", 1, "Ada", 1)]


def test_latest_plays_come_newest_first(plays):
    found = ops.latest_plays(plays, 3).select("listener_id", "rank", "play_id", "track_id")
    assert _rows(found) == [("ann", 1, 8, 12), ("ann", 2, 6, None), ("ann", 3, 5, 99), ("bo", 1, 9, 12), ("cy", 1, 10, None)]


def test_listener_documents_have_empty_lists_where_nothing_is_known(plays, catalog):
    assert _rows(ops.listeners_from_plays(plays, catalog)) == [
        ("ann", 8, [10, 11, 12, 99], ["Ada", "Bea"], [8, 6, 5, 4, 3, 2, 1, 7]),
        ("bo", 1, [12], ["Ada"], [9]),
        ("cy", 1, [], [], [10]),
    ]


def test_track_counts_tell_unknown_tracks(plays, catalog):
    assert _rows(ops.track_play_counts(plays, catalog)) == [
        (10, 2, 1, "Sun", "Ada", True), (11, 2, 1, "Moon", "Bea", True), (12, 3, 2, "Rain", "Ada", True), (99, 1, 1, None, None, False)]


def test_a_play_is_late_after_more_than_an_hour(raw):
    assert _rows(ops.late_play_report(raw)) == [
        (date(2024, 12, 31), 1, 0, 10, 0), (date(2025, 1, 1), 2, 0, 10, 1), (date(2025, 1, 2), 2, 0, 10, 0), (date(2025, 1, 4), 2, 0, 10, 0),
        (date(2025, 6, 1), 1, 1, 7200, 0), (date(2025, 6, 2), 1, 0, 10, 0), (date(2026, 1, 1), 1, 0, 3600, 0)]


def test_daily_counts(plays):
    assert _rows(ops.daily_play_counts(plays)) == [
        (date(2024, 12, 31), 1, 1), (date(2025, 1, 1), 2, 1), (date(2025, 1, 2), 2, 1), (date(2025, 1, 4), 2, 1),
        (date(2025, 6, 1), 1, 1), (date(2025, 6, 2), 1, 1), (date(2026, 1, 1), 1, 1)]


def test_yearly_summary_keeps_to_its_year(plays, catalog):
    found = ops.yearly_listening_summary(plays, catalog).selectExpr(
        "listener_id", "n_plays", "n_tracks", "n_artists", "active_days", "string(first_played_at)", "string(last_played_at)", "top_track_id", "top_artist")
    assert _rows(found) == [
        ("ann", 6, 3, 2, 3, "2025-01-01 00:00:00", "2025-01-04 01:00:00", 10, "Ada"),
        ("bo", 1, 1, 1, 1, "2025-06-01 00:00:00", "2025-06-01 00:00:00", 12, "Ada"),
        ("cy", 1, 0, 0, 1, "2025-06-02 00:00:00", "2025-06-02 00:00:00", None, None)]


def test_genre_mix_skips_tracks_without_genre(plays, catalog):
    assert _rows(ops.listener_genre_mix(plays, catalog)) == [("ann", "folk", 2, 0.5, 1), ("ann", "pop", 2, 0.5, 2)]


def test_year_review(spark, plays, catalog):
    year = plays.filter("year(played_at) = 2025")
    names = spark.createDataFrame([("ann", "Ann A."), ("ANN", "other"), ("cy", None)], "listener_id string, display_name string")
    labels = spark.createDataFrame([("ann", "calm"), ("bo", "loud")], "listener_id string, taste_label string")
    assert _rows(year_review(year, catalog, names, labels)) == [
        ("ann", "Ann A.", 6.0, "Sun", "Ada", "Ada", 1, 2, 60.0, 2, "calm"),
        ("bo", None, 3.0, "Rain", "Ada", "Ada", 2, 2, 0.0, 1, "loud"),
        ("cy", None, 0.0, None, None, None, None, None, 0.0, 1, None)]


def test_equal_fans_share_a_rank(spark):
    counts = spark.createDataFrame([("a", "Ada", 5), ("b", "Ada", 3), ("c", "Ada", 3), ("d", "Ada", 1), ("a", "Bea", 1)],
                                   "listener_id string, artist_name string, n_plays long")
    assert sorted(map(tuple, fan_ranks(counts).collect())) == [("Ada", 1, 4, 4), ("Ada", 3, 2, 4), ("Ada", 5, 1, 4), ("Bea", 1, 1, 1)]
