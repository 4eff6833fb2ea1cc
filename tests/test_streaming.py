"""Streams equal their batch jobs, across micro-batches and a restart."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from encore.operators import listeners as listener_ops
from encore.operators import plays as play_ops
from encore.operators import stories
from encore.plans import common
from encore.sources import payloads
from encore.sources.tables import read_table, stream_folder
from encore.streaming import jobs
from encore.streaming import listener_stream as ls
from encore.streaming import play_stream as ps
from encore.streaming import taste_stream as ts
from tests.compare import assert_same_rows, rows_of


def _land_in_parts(df, order_col: str, parts: int, folder: str) -> list[str]:
    """Split a table into ``parts`` files by arrival order, one folder per part."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    paths = []
    for i in range(1, parts + 1):
        path = os.path.join(folder, f"part{i}")
        ranked.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _land(src_dir: str, landing: str, index: int) -> None:
    os.makedirs(landing, exist_ok=True)
    for name in os.listdir(src_dir):
        if name.endswith(".parquet"):
            shutil.copy(os.path.join(src_dir, name), os.path.join(landing, f"{index:03d}-{name}"))


def _rows(df):
    return rows_of([r.asDict(recursive=True) for r in df.collect()], df.columns)


@pytest.mark.parametrize("cards", [False, True])
def test_payload_stream_equals_batch_after_restart(spark, sf001, scratch, cards):
    raw = read_table(spark, sf001, "listener_payloads")
    docs = read_table(spark, sf001, "listener_docs")
    parts = _land_in_parts(raw, "received_at", 3, os.path.join(scratch, "parts"))
    landing = os.path.join(scratch, "landing")
    paths = ls.ListenerStreamPaths(os.path.join(scratch, "out"))
    _land(parts[0], landing, 0)
    query = ls.start_listener_stream(spark, stream_folder(spark, landing, "listener_payloads", 1), docs, paths, cards=cards)
    query.awaitTermination()
    for i, part in enumerate(parts[1:], start=1):
        _land(part, landing, i)
    query = ls.start_listener_stream(spark, stream_folder(spark, landing, "listener_payloads", 1), docs, paths, cards=cards)
    query.awaitTermination()

    accepted, rejected = payloads.snapshot_ingest(raw)
    assert_same_rows(_rows(ls.read_snapshots(spark, paths)), _rows(accepted))
    assert_same_rows(_rows(ls.read_quarantine(spark, paths)), _rows(rejected))
    merged = listener_ops.merge_listeners(docs, accepted).drop(listener_ops.FROM_DOC)
    assert_same_rows(_rows(ls.read_listeners(spark, paths)), _rows(merged))
    if cards:
        expected_cards = stories.listener_stories(merged)
        assert_same_rows(_rows(ls.read_cards(spark, paths).select(*expected_cards.columns)), _rows(expected_cards))


def _as_folders(spark, source: str, target: str, tables: list[str]) -> str:
    """The tables of a folder, each as a folder of three part files."""
    for name in tables:
        read_table(spark, source, name).repartition(3).write.parquet(os.path.join(target, f"{name}.parquet"))
    return target


def test_streams_read_tables_stored_as_folders(spark, sf0001, scratch):
    data = _as_folders(spark, sf0001, os.path.join(scratch, "data"), ["plays", "listener_payloads", "listener_docs"])
    dedup = play_ops.plays_dedup(read_table(spark, sf0001, "plays"))
    accepted, _ = payloads.snapshot_ingest(read_table(spark, sf0001, "listener_payloads"))
    assert dedup.count() > 0 and accepted.count() > 0
    assert_same_rows(_rows(jobs.run_streaming_play_dedup(spark, data)), _rows(dedup))
    assert_same_rows(_rows(jobs.run_streaming_top_tracks(spark, data)), _rows(play_ops.top_tracks(dedup)))
    assert_same_rows(_rows(jobs.run_streaming_snapshot_ingest(spark, data)), _rows(accepted))


def test_files_landing_newest_first_lose_nothing(spark, sf0001, scratch):
    landing = {}
    for name, order in (("plays", "logged_at"), ("listener_payloads", "received_at")):
        parts = _land_in_parts(read_table(spark, sf0001, name), order, 4, os.path.join(scratch, name))
        landing[name] = os.path.join(scratch, f"{name}-landing")
        for i, part in enumerate(reversed(parts)):
            _land(part, landing[name], i)
            for file in os.listdir(landing[name]):
                if file.startswith(f"{i:03d}-"):
                    os.utime(os.path.join(landing[name], file), (1_700_000_000 + i, 1_700_000_000 + i))
    plays, logins = ps.PlayStreamPaths(os.path.join(scratch, "p")), ls.ListenerStreamPaths(os.path.join(scratch, "l"))
    ps.start_play_stream(spark, stream_folder(spark, landing["plays"], "plays", 1), plays, daily=True).awaitTermination()
    docs = read_table(spark, sf0001, "listener_docs")
    ls.start_listener_stream(spark, stream_folder(spark, landing["listener_payloads"], "listener_payloads", 1), docs, logins).awaitTermination()
    dedup = play_ops.plays_dedup(read_table(spark, sf0001, "plays"))
    assert_same_rows(_rows(ps.read_plays(spark, plays)), _rows(dedup))
    assert_same_rows(_rows(ps.read_latest(spark, plays.days, ps.DAYS_SCHEMA)), _rows(play_ops.daily_play_counts(dedup)))
    accepted, _ = payloads.snapshot_ingest(read_table(spark, sf0001, "listener_payloads"))
    assert_same_rows(_rows(ls.read_snapshots(spark, logins)), _rows(accepted))


def test_play_stream_equals_batch_after_restart(spark, sf001, scratch):
    raw = read_table(spark, sf001, "plays")
    parts = _land_in_parts(raw, "logged_at", 3, os.path.join(scratch, "parts"))
    landing = os.path.join(scratch, "landing")
    paths = ps.PlayStreamPaths(os.path.join(scratch, "out"))
    _land(parts[0], landing, 0)
    q = ps.start_play_stream(spark, stream_folder(spark, landing, "plays", 1), paths, top_tracks=True, daily=True)
    q.awaitTermination()
    for i, part in enumerate(parts[1:], start=1):
        _land(part, landing, i)
    q = ps.start_play_stream(spark, stream_folder(spark, landing, "plays", 1), paths, top_tracks=True, daily=True)
    q.awaitTermination()

    dedup = play_ops.plays_dedup(raw)
    assert_same_rows(_rows(ps.read_plays(spark, paths)), _rows(dedup))
    assert_same_rows(
        _rows(ps.read_latest(spark, paths.ranking, ps.RANKING_SCHEMA)), _rows(play_ops.top_tracks(dedup))
    )
    assert_same_rows(
        _rows(ps.read_latest(spark, paths.days, ps.DAYS_SCHEMA)), _rows(play_ops.daily_play_counts(dedup))
    )


def test_taste_labels_equal_the_report_on_merged_documents(spark, sf0001, scratch):
    docs = read_table(spark, sf0001, "listener_docs")
    raw = read_table(spark, sf0001, "listener_payloads")
    parts = _land_in_parts(raw, "received_at", 3, os.path.join(scratch, "parts"))
    landing = os.path.join(scratch, "landing")
    paths = ls.ListenerStreamPaths(os.path.join(scratch, "out"))
    scorer = jobs.taste_scorer(spark, sf0001, os.path.join(scratch, "scorer"))
    # Files land late and out of order, with a stop after the first.
    for index, part in enumerate([parts[2], parts[0], parts[1], parts[2]]):
        _land(part, landing, index)
        if index != 1:
            ts.start_taste_stream(spark, stream_folder(spark, landing, "listener_payloads", 1), docs, scorer, paths).awaitTermination()

    accepted, _ = payloads.snapshot_ingest(raw)
    merged = listener_ops.merge_listeners(docs, accepted)

    def labels(listeners):
        scored = common.score_listeners(spark, sf0001, listeners=listeners)
        rows = common.report_rows(scored, listeners).select("listener_id", "matched_count", "dominant_label").distinct().collect()
        scores = {r["listener_id"]: r["dominant"]["score"] for r in scored.scored.select("listener_id", "dominant").collect()}
        return {r["listener_id"]: (r["matched_count"], r["dominant_label"], scores[r["listener_id"]]) for r in rows}

    now, before = labels(merged.select(*docs.columns)), labels(docs)
    found = {r["listener_id"]: r for r in ts.read_labels(spark, paths).collect()}
    assert found.keys() == now.keys()
    for name, r in found.items():
        previous = before[name][1] if name in before else None
        assert (r["matched_count"], r["dominant_label"], r["previous_label"]) == (*now[name][:2], previous)
        assert r["score"] == pytest.approx(now[name][2]) and r["changed"] == (r["dominant_label"] != previous)
    assert any(r["changed"] for r in found.values())
    # Only titles that were new in a batch were resolved in it.
    resolved = spark.read.parquet(*[f"{paths.root}/titles/{v}" for v in os.listdir(f"{paths.root}/titles") if v.startswith("v=")])
    assert resolved.count() == resolved.select("title_key").distinct().count()
