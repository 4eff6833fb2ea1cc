"""How many different people played an artist, over any range of dates.

Listeners per artist and date are kept as distinct-count sketches. Sketches can
be merged, so a range of dates reads a few of them instead of the play log.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.timeutil import utc_date

#: Binary logarithm of a sketch's size. Its standard error is about 1.2 percent; small audiences are exact.
SKETCH_SIZE = 13


def daily_audience(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """(artist_name, day, listeners): a sketch of each artist's listeners per UTC date of play.

    Plays of null or unknown tracks and of tracks without an artist are left
    out. Copies of a play change nothing, so ``plays`` may hold them.
    """
    artists = catalog.filter(F.col("artist_name").isNotNull()).select("track_id", "artist_name")
    days = plays.select("listener_id", "track_id", utc_date(F.col("played_at")).alias("day"))
    return days.join(artists, "track_id").groupBy("artist_name", "day").agg(
        F.hll_sketch_agg("listener_id", SKETCH_SIZE).alias("listeners"))


def audience_between(daily: DataFrame, first: date, last: date) -> DataFrame:
    """(artist_name, n_listeners): different listeners from ``first`` to ``last``, both included."""
    merged = daily.filter(F.col("day").between(F.lit(first), F.lit(last))).groupBy("artist_name").agg(
        F.hll_union_agg("listeners").alias("listeners"))
    return merged.select("artist_name", F.hll_sketch_estimate("listeners").alias("n_listeners"))


def rolling_audience(daily: DataFrame, last: date | None, days: int = 28) -> DataFrame:
    """(artist_name, day, n_listeners): different listeners in the ``days`` dates up to each date.

    An artist has a row for each date up to ``last`` with a play in that time.
    Only dates with plays carry a sketch; the dates behind them, up to the next
    play, are filled in. An artist's rows are ordered together, at most one a date.
    """
    in_order = Window.partitionBy("artist_name").orderBy("number")
    following = F.coalesce(F.lead("number").over(in_order) - 1, F.unix_date(F.lit(last)))
    until = F.least(following, F.col("number") + days - 1)
    numbered = daily.withColumn("number", F.unix_date("day")).withColumn("until", until)
    dates = numbered.select("artist_name", "listeners", F.col("number").alias("played"), F.explode(F.sequence("number", "until")).alias("number"))
    sketch = F.when(F.col("number") == F.col("played"), F.col("listeners"))
    merged = F.hll_union_agg(sketch).over(in_order.rangeBetween(1 - days, 0))
    return dates.select("artist_name", F.date_from_unix_date("number").alias("day"), F.hll_sketch_estimate(merged).alias("n_listeners"))
