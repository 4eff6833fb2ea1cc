"""Payload validation, the listener merge, lookups and year-in-review cards."""

from __future__ import annotations

import json
import os
import random
from datetime import datetime, timezone

from encore.operators import listeners as ops
from encore.operators import stories
from encore.plans.listeners import ingest_and_write
from encore.sources import payloads
from encore.sources.schemas import LISTENERS, PAYLOADS, SNAPSHOTS

UTC = timezone.utc


def _t(day: int, hour: int = 0) -> datetime:
    return datetime(2025, 1, day, hour, tzinfo=UTC)


def _listing(items):
    return json.dumps({"href": None, "items": items, "limit": 20, "total": len(items), "next": None})


def _payload(snapshot_id, fetched, profile, artists=(), tracks=(), recent=()):
    """A made-up login delivery for the test."""
    return (
        snapshot_id, fetched, fetched,
        profile if isinstance(profile, str) else json.dumps(profile),
        _listing(list(artists)), _listing(list(tracks)), _listing(list(recent)),
    )


def test_ingest_without_any_rejected_payload(spark, scratch):
    rows = [_payload(n, _t(1), {"id": f"listener {n}"}) for n in (1, 2)]
    snapshots, rejected = ingest_and_write(spark.createDataFrame(rows, PAYLOADS), os.path.join(scratch, "ingest"))
    assert snapshots.count() == 2 and rejected.count() == 0


def test_payload_reasons_and_parsing(spark):
    # A made-up song by two artists, with two sizes of its cover.
    track = {"name": "Harbour Lights", "album": {"images": [{"url": "https://covers.test/64"}, {"url": "https://covers.test/640"}]},
             "artists": [{"name": "The Tides"}, {"name": "Mira Ost"}], "id": "hl-9", "duration_ms": 201000}
    rows = [
        _payload(1, _t(1), {"id": "north-wind", "email": "nw@mail.test", "display_name": "North Wind", "followers": {"total": 4}},
                 tracks=[track] * 25 + [None],
                 recent=[{"track": track, "played_at": "2025-03-09T21:14:05.250Z"}, {"track": track, "played_at": "junk"}]),
        _payload(2, _t(1), "{truncated"),
        _payload(3, _t(1), {"id": 5}),
        _payload(4, _t(1), {"id": "   "}),
        (5, _t(1), _t(1), json.dumps({"id": "ok"}), None, _listing([]), _listing([])),
        (6, _t(1), _t(1), json.dumps({"id": "ok"}), json.dumps({"items": None}), _listing([]), _listing([])),
    ]
    raw = spark.createDataFrame(rows + rows[:2], PAYLOADS)
    accepted, rejected = payloads.snapshot_ingest(raw)
    reasons = {r["snapshot_id"]: r["reason"] for r in rejected.collect()}
    assert reasons == {2: "bad_profile", 3: "missing_key", 4: "missing_key", 5: "missing_list", 6: "bad_list"}
    snap = accepted.collect()
    assert len(snap) == 1
    s = snap[0]
    assert s["listener_id"] == "north-wind" and s["email"] == "nw@mail.test"
    assert len(s["top_tracks"]) == 20 and [a["name"] for a in s["top_tracks"][0]["artists"]] == ["The Tides", "Mira Ost"]
    assert s["recently_played"][0]["played_at"] == datetime(2025, 3, 9, 21, 14, 5, 250000)
    assert s["recently_played"][1]["played_at"] is None
    projected = payloads.recent_plays_projection(accepted).orderBy("position").collect()
    assert [(r["position"], r["first_artist"]) for r in projected] == [(1, "The Tides"), (2, "The Tides")]


def _doc(lid, email, updated, last_id, tracks=()):
    tracks = [{"name": n, "album": {"images": [{"url": "u"}]}, "artists": [{"name": "a"}]} for n in tracks]
    return (lid, email, "Stored", [], tracks, [], _t(1), updated, 10, last_id)


def _snap(sid, fetched, lid, email, tracks=()):
    tracks = [{"name": n, "album": None, "artists": []} for n in tracks]
    return (sid, fetched, lid, email, "Shown", [], tracks, [])


def _merged(spark, docs, snaps):
    merged = ops.merge_listeners(spark.createDataFrame(docs, LISTENERS), spark.createDataFrame(snaps, SNAPSHOTS))
    return {r["listener_id"]: r.asDict(recursive=True) for r in merged.collect()}


def test_merge_keeps_identity_and_takes_latest_lists(spark):
    docs = [_doc("known", "first@x", _t(2), None, ["Old"])]
    snaps = [
        _snap(100, _t(5), "known", "new@x", ["Newer"]),
        _snap(101, _t(6), "known", "newest@x", []),
        _snap(102, _t(3), "fresh", "late@x", ["Late"]),
        _snap(103, _t(4), "fresh", "later@x", ["Later"]),
        _snap(104, _t(4), " ", "blank@x", ["x"]),
    ]
    got = _merged(spark, docs, snaps)
    assert set(got) == {"known", "fresh"}
    known = got["known"]
    assert known["email"] == "first@x" and known["display_name"] == "Stored"
    assert known["top_tracks"] == [] and known["updated_at"] == datetime(2025, 1, 6) and known["last_snapshot_id"] == 101
    fresh = got["fresh"]
    assert fresh["email"] == "late@x" and fresh["created_at"] == datetime(2025, 1, 3) and fresh["first_snapshot_id"] == 102
    assert [t["name"] for t in fresh["top_tracks"]] == ["Later"] and fresh["identity_from_doc"] is False


def test_merge_ignores_order_and_replays_and_is_incremental(spark):
    docs = [_doc(f"L{i}", f"{i}@x", _t(2), i if i % 2 else None) for i in range(4)]
    snaps = [_snap(200 + j, _t(3 + j % 5, j % 24), f"L{j % 6}", f"s{j}@x", [f"t{j}"]) for j in range(30)]
    base = _merged(spark, docs, snaps)
    shuffled = snaps + snaps[:7]
    random.Random(4).shuffle(shuffled)
    assert _merged(spark, docs, shuffled) == base
    first, second = snaps[::2], snaps[1::2]
    step = ops.merge_listeners(spark.createDataFrame(docs, LISTENERS), spark.createDataFrame(first, SNAPSHOTS))
    again = ops.merge_listeners(step, spark.createDataFrame(second, SNAPSHOTS))
    assert {r["listener_id"]: r.asDict(recursive=True) for r in again.collect()} == base


def test_upsert_changes_reports_action_and_ignored_identity(spark):
    docs = spark.createDataFrame([_doc("known", "first@x", _t(2), None)], LISTENERS)
    snaps = spark.createDataFrame(
        [_snap(1, _t(5), "known", "first@x"), _snap(2, _t(6), "known", "other@x"), _snap(3, _t(4), "fresh", "f@x")],
        SNAPSHOTS,
    )
    merged = ops.merge_listeners(docs, snaps)
    got = {r["listener_id"]: (r["action"], r["n_snapshots"], r["identity_changed"])
           for r in ops.upsert_changes(docs, snaps, merged).collect()}
    assert got == {"known": ("update", 2, True), "fresh": ("insert", 1, False)}


def _story_doc(spark, tracks, artists, name="User"):
    return spark.createDataFrame([("u1", "u@x", name, artists, tracks, [], _t(1), _t(1), None, None)], LISTENERS)


def test_two_cards_from_first_track_and_artist(spark):
    docs = _story_doc(
        spark,
        [{"name": "Glass Stairs", "album": {"images": [{"url": "https://covers.test/gs"}, {"url": "https://covers.test/gs2"}]}, "artists": [{"name": "Lowland Choir"}]},
         {"name": "Second Best", "album": None, "artists": []}],
        [{"name": "Paper Comet", "images": [{"url": "https://faces.test/pc"}], "genres": ["dream pop", "folk"]}],
        name="Ines",
    )
    cards = stories.listener_stories(docs).orderBy("position").collect()
    assert [c["type"] for c in cards] == ["topTrack", "topArtist"]
    assert cards[0]["display_name"] == "Ines"
    assert (cards[0]["track_name"], cards[0]["artist"], cards[0]["image"]) == ("Glass Stairs", "Lowland Choir", "https://covers.test/gs")
    assert (cards[1]["artist_name"], cards[1]["image"], cards[1]["genres"]) == ("Paper Comet", "https://faces.test/pc", ["dream pop", "folk"])
    assert json.loads(cards[0]["data"])["name"] == "Glass Stairs"


def test_empty_lists_give_cards_with_only_type_and_title(spark):
    docs = _story_doc(spark, [], [])
    envelope = json.loads(stories.story_envelopes(docs).first()["json"])
    assert envelope["user"] == {"displayName": "User", "email": "u@x"}
    assert [sorted(card) for card in envelope["stories"]] == [["title", "type"], ["title", "type"]]


def test_caption_joins_all_artist_names(spark):
    docs = _story_doc(
        spark,
        [{"name": "Şarkı", "album": None, "artists": [{"name": "Sanatçı 1"}, {"name": "Sanatçı 2"}]}],
        [{"name": "Artist", "images": None, "genres": None}],
    )
    rows = stories.story_captions(docs).orderBy("position").collect()
    assert (rows[0]["headline"], rows[0]["caption"]) == ("Şarkı", "Sanatçı 1, Sanatçı 2")
    assert (rows[1]["headline"], rows[1]["caption"]) == ("Artist", None)
    assert stories.listener_stories(docs).orderBy("position").collect()[0]["image"] is None


def test_lookup_reports_unknown_ids(spark):
    docs = _story_doc(spark, [], [])
    requests = spark.createDataFrame([(1, "u1", _t(1)), (2, "999", _t(1)), (3, None, _t(1)), (4, " u1", _t(1))],
                                     "request_id long, listener_id string, requested_at timestamp")
    found = {r["request_id"]: r["found"] for r in stories.story_lookup(requests, docs).collect()}
    assert found == {1: True, 2: False, 3: False, 4: False}
    lookup = {r["listener_id"]: (r["n_requests"], r["found"]) for r in ops.listener_lookup(requests, docs).collect()}
    assert lookup[None] == (1, False) and lookup["u1"] == (1, True)
