"""Physical-plan properties: group limits, pushed filters, no all-pairs joins, fixed job counts."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import functions as F

from encore.functions.timeutil import in_utc_year
from encore.operators import plays as play_ops
from encore.operators import taste
from encore.operators.clustering import ClusterModel
from encore.plans.common import listener_matches
from encore.sources.tables import read_table
from encore.spec import FEATURES


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_lists_limit_each_group_before_the_shuffle(spark, sf001):
    plays = play_ops.plays_dedup(read_table(spark, sf001, "plays"))
    for df in (play_ops.top_tracks(plays), play_ops.latest_plays(plays)):
        df.write.format("noop").mode("overwrite").save()
        assert "WindowGroupLimit" in _plan(df)


def test_year_filter_reaches_the_parquet_scan(spark, sf001):
    raw = read_table(spark, sf001, "plays").filter(in_utc_year(F.col("played_at"), 2025))
    plan = _plan(raw.select("play_id"))
    assert "PushedFilters: [IsNotNull(played_at), GreaterThanOrEqual(played_at" in plan
    assert "ReadSchema: struct<play_id:bigint,played_at:timestamp>" in plan


def test_title_matches_do_not_normalise_the_catalog_again(spark, sf0001):
    found = listener_matches(spark, sf0001)
    assert not [f for df in (found.distinct, found.dictionary) for f in df.inputFiles() if "track_catalog" in f]


def _profiles(spark, n: int):
    rows = [(f"L{i}", *[float((i * 7 + j) % 5 - 2) for j in range(len(FEATURES))]) for i in range(n)]
    return spark.createDataFrame(rows, "listener_id string, " + ", ".join(f"{f} double" for f in FEATURES))


def _model() -> ClusterModel:
    centers = {c: tuple(1.0 if j == c else 0.0 for j in range(len(FEATURES))) for c in range(5)}
    return ClusterModel(centers, {c: str(c) for c in range(5)})


def _jobs_for(spark, df, group: str) -> int:
    sc = spark.sparkContext
    sc.setJobGroup(group, group)
    try:
        df.write.format("noop").mode("overwrite").save()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(group))


def test_scoring_plan_has_no_pair_join_and_fixed_job_count(spark):
    model = _model()
    small = taste.tier_rows(taste.score_profiles(_profiles(spark, 5), model, {c: 1.0 for c in range(5)}),
                            "listener_id", outer=True)
    large = taste.tier_rows(taste.score_profiles(_profiles(spark, 500), model, {c: 1.0 for c in range(5)}),
                            "listener_id", outer=True)
    plan = _plan(large)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert _jobs_for(spark, small, "score-small") == _jobs_for(spark, large, "score-large")


def test_utc_year_bounds_are_instants():
    start = datetime(2025, 1, 1, tzinfo=timezone.utc)
    assert start.timestamp() == 1735689600
