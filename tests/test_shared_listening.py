"""Session runs, companions, audiences, labels at play and refreshed labels against plain recomputation."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime, timedelta, timezone
from itertools import permutations

import numpy as np
import pytest

from encore.operators import audience, label_history, model_refresh, plays, session_runs
from encore.operators.clustering import ClusterModel

START = datetime(2025, 3, 1, tzinfo=timezone.utc)


def _runs(spark, scratch, sessions, deliveries=1):
    """Runs found in ``sessions``: (listener, tracks), each a day after the one before; all plays come ``deliveries`` times."""
    log, play_id = [], 0
    for day, (listener, tracks) in enumerate(sessions):
        for minute, track in enumerate(tracks):
            play_id += 1
            log.append((play_id, listener, track, START + timedelta(days=day, minutes=7 * (minute // 2))))
    rows = spark.createDataFrame(log[::-1] * deliveries, "play_id long, listener_id string, track_id long, played_at timestamp")
    found = session_runs.longest_runs(session_runs.repeated_runs(plays.plays_in_sessions(rows), f"{scratch}/levels"))
    return sorted(tuple(r) for r in found.collect())


def _expected_runs(sessions):
    holders = defaultdict(set)
    for i, (listener, tracks) in enumerate(sessions):
        for a in range(len(tracks)):
            for b in range(a + 2, len(tracks) + 1):
                if None not in tracks[a:b]:
                    holders[tuple(tracks[a:b])].add((i, listener))
    repeated = {run: held for run, held in holders.items() if len(held) > 1}

    def inside(run, longer):
        return len(longer) > len(run) and any(longer[i : i + len(run)] == run for i in range(len(longer)))

    return sorted((list(run), len(held), len({who for _, who in held})) for run, held in repeated.items()
                  if not any(len(other) == len(held) and inside(run, longer) for longer, other in repeated.items()))


def test_session_runs_leave_out_parts_of_longer_ones(spark, scratch):
    assert _runs(spark, scratch, [("ann", [1, 2, 3]), ("bo", [1, 2, 3]), ("ann", [2, 3])]) == [([1, 2, 3], 2, 2), ([2, 3], 3, 2)]


def test_session_runs_equal_brute_force(spark, scratch):
    rng = np.random.default_rng(3)
    sessions = [(f"l{rng.integers(4)}", [None if t == 3 else int(t) for t in rng.integers(0, 4, rng.integers(1, 12))]) for _ in range(25)]
    assert _runs(spark, scratch, sessions) == _expected_runs(sessions)


def test_repeated_deliveries_change_no_session_run(spark, scratch):
    sessions = [("ann", [1, 1, 2, 3, 4, 5, 6, 7, 8, 9, 1]), ("bo", [1, 2, 3, 4, 5, 6, None, 8, 9, 1]), ("ann", [5]), ("cy", [8, 9])]
    assert _runs(spark, scratch, sessions, deliveries=3) == _expected_runs(sessions)


def test_each_play_knows_the_next_one_of_its_session(spark):
    minutes = {1: 0, 2: 29, 3: 31, 4: 59, 5: 89, 6: 89, 7: 150}
    log = [(i, "ann", None if i == 3 else i * 10, START + timedelta(minutes=m)) for i, m in minutes.items()]
    rows = spark.createDataFrame(log * 2, "play_id long, listener_id string, track_id long, played_at timestamp")
    found = plays.plays_in_sessions(rows)
    assert sorted(map(tuple, found.select("place", "session", "track_id", "next_track_id").collect())) == [
        (1, 1, 10, 20), (2, 1, 20, None), (3, 1, None, 40), (4, 1, 40, None), (5, 2, 50, 60), (6, 2, 60, None), (7, 3, 70, None)]
    assert "hashpartitioning(play_id" not in found._jdf.queryExecution().executedPlan().toString()


def test_no_repeated_run_gives_no_rows(spark, scratch):
    assert _runs(spark, scratch, [("ann", [1, 2]), ("ann", [2, 1]), ("bo", [None, None])]) == []


def test_audience_counts_each_listener_once_in_28_days(spark):
    rng = np.random.default_rng(6)
    log = [(f"l{rng.integers(30)}", int(rng.integers(0, 5)), START + timedelta(days=int(d))) for d in rng.choice([0, 1, 5, 27, 28, 60, 61, 99], 80)]
    log += [("l1", None, START), ("l1", 9, START + timedelta(days=110)), log[0]]
    artists = {0: "Ada", 1: "Ada", 2: "ada", 3: None, 4: "Bo"}
    frame = spark.createDataFrame(log, "listener_id string, track_id long, played_at timestamp")
    catalog = spark.createDataFrame(list(artists.items()), "track_id long, artist_name string")
    last = date(2025, 3, 1) + timedelta(days=110)

    expected = defaultdict(set)
    for listener, track, at in log:
        for behind in range(28):
            day = at.date() + timedelta(days=behind)
            if artists.get(track) and day <= last:
                expected[artists[track], day].add(listener)
    daily = audience.daily_audience(frame, catalog).cache()
    found = {(r.artist_name, r.day): r.n_listeners for r in audience.rolling_audience(daily, last).collect()}
    assert found == {key: len(who) for key, who in expected.items()}

    whole_year = {r.artist_name: r.n_listeners for r in audience.audience_between(daily, date(2025, 1, 1), date(2025, 12, 31)).collect()}
    assert whole_year == {name: len({who for who, track, _ in log if artists.get(track) == name}) for name in ("Ada", "ada", "Bo")}


def test_large_audiences_stay_within_their_error(spark):
    log = spark.range(60_000).selectExpr("cast(id % 20000 as string) listener_id", "id % 2 track_id", "timestamp_seconds(1740800000 + 86400 * (id % 3)) played_at")
    catalog = spark.createDataFrame([(0, "Ada"), (1, "Ada")], "track_id long, artist_name string")
    rows = audience.rolling_audience(audience.daily_audience(log, catalog), date(2025, 4, 30)).collect()
    assert max(abs(r.n_listeners / 20_000 - 1) for r in rows if r.day > date(2025, 3, 3) and r.day < date(2025, 3, 29)) < 0.05


def test_plays_take_the_latest_version_by_then(spark):
    rng = np.random.default_rng(7)
    versions = [(f"l{rng.integers(3)}", START + timedelta(hours=int(h)), bool(i % 5), int(i) if i % 5 else None, f"v{i}" if i % 4 else None)
                for i, h in enumerate(rng.integers(24, 400, 40) // 6 * 6)]
    log = [(i, f"l{rng.integers(4)}", None, START + timedelta(hours=int(h))) for i, h in enumerate(rng.integers(0, 500, 200) // 6 * 6)]
    expected = []
    for play_id, listener, _, at in log:
        by_then = [(v[1], v[2], v[3] or 0, v[4] or "") for v in versions if v[0] == listener and v[1] <= at]
        latest = max(by_then, default=(None, None, None, ""))
        expected.append((play_id, latest[0] and int(latest[0].timestamp()), latest[3] or None))
    found = label_history.version_at_play(
        spark.createDataFrame(log, "play_id long, listener_id string, track_id long, played_at timestamp"),
        spark.createDataFrame(versions, "listener_id string, at timestamp, has_id boolean, id long, label string"))
    assert sorted(tuple(r) for r in found.selectExpr("play_id", "unix_seconds(version_at)", "taste_label").collect()) == expected


def _labels_at_play(spark, log):
    versions = [("ann", START, True, 1, "calm"), ("ann", START + timedelta(days=3), True, 2, None), ("bo", START + timedelta(days=9), False, None, "loud")]
    return label_history.version_at_play(
        spark.createDataFrame(log, "play_id long, listener_id string, track_id long, played_at timestamp"),
        spark.createDataFrame(versions, "listener_id string, at timestamp, has_id boolean, id long, label string"))


def test_a_play_that_was_delivered_again_gets_one_label(spark):
    log = [(1, "ann", 7, START), (2, "ann", None, START), (3, "ann", 7, START + timedelta(days=2)), (4, "ann", 7, START + timedelta(days=4)),
           (5, "bo", 7, START), (6, "cy", 7, START)]
    found = _labels_at_play(spark, log + log[::-1] + log[:1]).select("play_id", "track_id", "taste_label").collect()
    assert sorted(map(tuple, found)) == [(1, 7, "calm"), (2, None, "calm"), (3, 7, "calm"), (4, 7, None), (5, 7, None), (6, 7, None)]
    assert _labels_at_play(spark, []).count() == 0


def test_labels_at_play_shuffle_whole_plays_once(spark):
    found = _labels_at_play(spark, [(1, "ann", 7, START)])
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(play_id" not in plan
    # Dates of plays, the versions of a date, both by listener, and plays with their versions.
    assert plan.count("Exchange hashpartitioning") == 4


@pytest.mark.parametrize("n", [1, 2, 5, 6])
def test_labels_are_paired_for_the_highest_sum(n):
    rng = np.random.default_rng(n)
    for digits in (0, 1, 9) * 15:
        gain = np.round(rng.normal(size=(n, n)), digits)
        pair = model_refresh.best_pairs(gain)
        assert sorted(pair) == list(range(n))
        assert gain[range(n), pair].sum() == pytest.approx(max(gain[range(n), list(p)].sum() for p in permutations(range(n))))


def test_labels_follow_clusters_that_were_numbered_anew(spark):
    stored = ClusterModel({0: (1.0, 0.0), 3: (0.0, 1.0)}, {0: "calm", 3: "loud"})
    model = model_refresh.carry_labels(ClusterModel({0: (0.0, 2.0), 1: (3.0, 4.0)}, {}), stored)
    assert model == ClusterModel({0: (0.6, 0.8), 3: (0.0, 1.0)}, stored.labels)
    assigned = spark.createDataFrame([(1, 0, 0), (2, 0, 3), (3, None, None)], "track_id long, cluster int, stored_cluster int")
    rows = model_refresh.refreshed_clusters(assigned, model, stored).orderBy("cluster").collect()
    assert [tuple(r) for r in rows] == [(0, "calm", [0.6, 0.8], 0.6, 2, 1), (3, "loud", [0.0, 1.0], 1.0, 0, 0)]
