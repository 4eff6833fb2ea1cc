"""Runs of tracks that several listening sessions play in the same order.

Runs grow by one track a level, from pairs of tracks on. Only places where a repeated run starts and
another one starts right behind it can hold a longer one, so the rows shrink
from level to level. There are as many levels as the longest repeated run has
tracks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.storage import checkpointed

RUNS = "track_ids array<bigint>, n_sessions bigint, n_listeners bigint"


def _repeated(starts: DataFrame) -> DataFrame:
    """Runs in two or more sessions; a session counts once, however often it holds the run."""
    per_listener = starts.groupBy("track_ids", "listener_id").agg(F.countDistinct("session").alias("n"))
    counts = per_listener.groupBy("track_ids").agg(F.sum("n").alias("n_sessions"), F.count(F.lit(1)).alias("n_listeners"))
    return counts.filter(F.col("n_sessions") >= 2)


def _grown(starts: DataFrame) -> DataFrame:
    """Each run with the track behind it, where the run that starts one place later is repeated too."""
    behind = starts.select("listener_id", "session", (F.col("place") - 1).alias("place"), F.element_at("track_ids", -1).alias("track_id"))
    return starts.join(behind, ["listener_id", "session", "place"]).select(
        "listener_id", "session", "place", F.concat("track_ids", F.array("track_id")).alias("track_ids"))


def repeated_runs(placed: DataFrame, levels_dir: str) -> DataFrame:
    """(track_ids, n_sessions, n_listeners) of every run of two or more tracks in two or more sessions.

    ``placed`` has (listener_id, session, place, track_id, next_track_id); a null
    track ends a run. Each level is written to a folder of its own below ``levels_dir``.
    """
    spark = placed.sparkSession
    pairs = placed.filter("track_id IS NOT NULL AND next_track_id IS NOT NULL")
    starts = checkpointed(pairs.select("listener_id", "session", "place", F.array("track_id", "next_track_id").alias("track_ids")))
    length = 2
    while True:
        path = f"{levels_dir}/length={length}"
        _repeated(starts).write.parquet(path)
        repeated = spark.read.schema(RUNS).parquet(path)
        if repeated.isEmpty():
            return spark.read.schema(RUNS).parquet(*[f"{levels_dir}/length={n}" for n in range(2, length + 1)])
        starts = checkpointed(_grown(starts.join(repeated, "track_ids", "left_semi")))
        length += 1


def longest_runs(runs: DataFrame) -> DataFrame:
    """Leave out runs that are part of a longer one with equally many sessions.

    A longer run never has more sessions, so it is enough to look at runs that
    are one track longer.
    """
    n = F.size("track_ids") - 1
    parts = F.array(F.slice("track_ids", 1, n), F.slice("track_ids", 2, n))
    longer = runs.filter(F.size("track_ids") > 2).select(F.explode(parts).alias("track_ids"), "n_sessions")
    most = longer.groupBy("track_ids").agg(F.max("n_sessions").alias("in_longer"))
    kept = F.col("in_longer").isNull() | (F.col("in_longer") < F.col("n_sessions"))
    return runs.join(most, "track_ids", "left").filter(kept).select("track_ids", "n_sessions", "n_listeners")
