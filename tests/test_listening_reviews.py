"""Sessions, monthly taste, songs, cluster genres and the title audit on small made-up rows."""

from __future__ import annotations

from datetime import date, datetime, timezone

from encore.operators import clustering, matching, plays, titles
from encore.operators.clustering import ClusterModel


def _at(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def _rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_a_pause_of_thirty_minutes_opens_a_session(spark):
    played = [("ann", t) for t in ("2025-03-01T10:00:00", "2025-03-01T10:20:00", "2025-03-01T10:49:00", "2025-03-01T11:19:00")]
    played += [("bo", t) for t in ("2025-03-01T23:50:00", "2025-03-02T00:10:00.500000", "2025-03-05T08:00:00", "2025-03-05T08:20:00.500000")]
    df = spark.createDataFrame([(k, _at(t)) for k, t in played], "listener_id string, played_at timestamp")
    found = plays.listening_sessions(df).selectExpr(
        "listener_id", "n_sessions", "mean_seconds", "longest_seconds", "unix_seconds(longest_started_at)", "longest_plays")
    assert _rows(found) == [
        ("ann", 2, 1470.0, 2940.0, int(_at("2025-03-01T10:00:00").timestamp()), 3),
        ("bo", 2, 1200.5, 1200.5, int(_at("2025-03-01T23:50:00").timestamp()), 2),
    ]


def test_monthly_taste_takes_the_lowest_cluster_on_a_tie_and_skips_silent_months(spark):
    log = [("ann", 1, "2025-01-31T23:59:59"), ("ann", 2, "2025-01-01T00:00:00"), ("ann", 2, "2025-04-01T00:00:00"),
           ("ann", 3, "2025-02-10T00:00:00"), ("ann", 9, "2025-02-10T00:00:00"), ("ann", None, "2025-02-10T00:00:00")]
    df = spark.createDataFrame([(k, t, _at(at)) for k, t, at in log], "listener_id string, track_id long, played_at timestamp")
    labels = spark.createDataFrame([(1, 4, "loud"), (2, 0, "calm"), (3, None, None)], "track_id long, cluster int, label string")
    assert _rows(plays.taste_by_month(df, labels)) == [
        ("ann", date(2025, 1, 1), 2, 0, "calm", 0.5, None),
        ("ann", date(2025, 4, 1), 1, 0, "calm", 1.0, "calm"),
    ]


def test_songs_gather_rows_that_differ_in_genre_alone(spark):
    nan = float("nan")
    rows = [(5, "Sun", "Ada", "pop", 0.5), (2, "Sun", "Ada", "folk", 0.5), (3, "Sun", "Ada", None, 0.6), (7, None, None, "pop", nan),
            (8, None, None, "pop", nan), (9, None, None, "pop", None)]
    df = spark.createDataFrame(rows, "track_id long, track_name string, artist_name string, genre string, tempo double")
    assert _rows(titles.catalog_songs(df, ["tempo"])) == [
        (2, "Sun", "Ada", [2, 5], ["folk", "pop"]),
        (3, "Sun", "Ada", [3], []),
        (7, None, None, [7, 8], ["pop"]),
        (9, None, None, [9], ["pop"]),
    ]


def test_cluster_genres_are_ranked_and_an_empty_cluster_stays(spark):
    model = ClusterModel({0: (1.0,), 1: (1.0,)}, {0: "calm", 1: "loud"})
    rows = [(0, "rock"), (0, "jazz"), (0, "rock"), (0, None), (None, "jazz"), (1, None)]
    df = spark.createDataFrame(rows, "cluster int, genre string")
    assert _rows(clustering.cluster_genres(df, model)) == [
        (0, "calm", 1, "rock", 2, 2 / 3, 0.5),
        (0, "calm", 2, "jazz", 1, 1 / 3, 0.5),
        (1, "loud", None, None, 0, None, None),
    ]


def test_title_audit_has_a_row_per_spelling(spark):
    fuzzy = spark.createDataFrame(
        [("ann", 1, "Sumer Rain", "summer rain", 95.0), ("ann", 2, "Sumer Rain", "summer rain", 95.0),
         ("bo", 1, "Sumer Rain", "summer rain", 95.0), ("bo", 2, "SUMER rain", "summer rain", 94.9)],
        "listener_id string, rank int, name string, matched_key string, match_score double")
    dictionary = spark.createDataFrame([("summer rain", "Summer Rain (Live)", 4)], "title_key string, track_name string, n_rows long")
    assert _rows(matching.title_match_audit(fuzzy, dictionary)) == [
        (90, 94.9, "SUMER rain", "Summer Rain (Live)", 1, 1),
        (95, 95.0, "Sumer Rain", "Summer Rain (Live)", 2, 3),
    ]
