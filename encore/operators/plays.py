"""Ranked lists and summaries from the play log.

Repeated deliveries are removed first (rows sharing a ``play_id`` are
identical). Counts are aggregated per (listener, track) before anything is
joined or ranked, so the hot listener and the hit tracks reach the later
stages as a few pre-summed rows. Top-k filters on ``row_number`` let Spark
apply a per-partition group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.timeutil import MICROS_PER_HOUR, MICROS_PER_SECOND, delay_micros, in_utc_year, utc_date
from encore.spec import LIST_LIMIT


def plays_dedup(plays: DataFrame, *within: str) -> DataFrame:
    """One row per distinct ``play_id`` with all its columns.

    Copies of a play are identical, so they also agree in the columns
    ``within``. Naming those by which rows already lie together saves a shuffle.
    """
    return plays.dropDuplicates([*within, "play_id"])


def track_counts(plays: DataFrame) -> DataFrame:
    """Distinct plays per (listener, track) over deduplicated plays with a track id."""
    return plays.filter(F.col("track_id").isNotNull()).groupBy("listener_id", "track_id").agg(
        F.count(F.lit(1)).alias("n_plays")
    )


def top_tracks(plays: DataFrame, limit: int = LIST_LIMIT) -> DataFrame:
    """Each listener's most played tracks: count descending, then track id."""
    counts = track_counts(plays)
    order = Window.partitionBy("listener_id").orderBy(F.desc("n_plays"), F.asc("track_id"))
    return (
        counts.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= limit)
        .select("listener_id", "rank", "track_id", "n_plays")
    )


def artist_counts(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct plays per (listener, artist name) of catalog tracks with an artist."""
    artists = catalog.select("track_id", "artist_name").filter(F.col("artist_name").isNotNull())
    return (
        track_counts(plays)
        .join(artists, "track_id")
        .groupBy("listener_id", "artist_name")
        .agg(F.sum("n_plays").alias("n_plays"))
    )


def top_artists(plays: DataFrame, catalog: DataFrame, limit: int = LIST_LIMIT) -> DataFrame:
    """Each listener's most played artists: count descending, then name by code point."""
    counts = artist_counts(plays, catalog)
    order = Window.partitionBy("listener_id").orderBy(F.desc("n_plays"), F.asc("artist_name"))
    return (
        counts.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= limit)
        .select("listener_id", "rank", "artist_name", "n_plays")
    )


def latest_plays(plays: DataFrame, limit: int = LIST_LIMIT) -> DataFrame:
    """Each listener's most recent plays by play time (then play id), newest first."""
    order = Window.partitionBy("listener_id").orderBy(F.desc("played_at"), F.desc("play_id"))
    return (
        plays.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= limit)
        .select("listener_id", "rank", "play_id", "track_id", "played_at")
    )


def _ranked_list(ranked: DataFrame, value: str, name: str) -> DataFrame:
    return ranked.groupBy("listener_id").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("rank", value))), lambda x: x[value]
        ).alias(name)
    )


def listeners_from_plays(plays: DataFrame, catalog: DataFrame, limit: int = LIST_LIMIT) -> DataFrame:
    """One document per listener: play count and the three ranked lists (at most ``limit`` each)."""
    counts = plays.groupBy("listener_id").agg(F.count(F.lit(1)).alias("play_count"))
    tracks = _ranked_list(top_tracks(plays, limit), "track_id", "top_track_ids")
    artists = _ranked_list(top_artists(plays, catalog, limit), "artist_name", "top_artist_names")
    latest = _ranked_list(latest_plays(plays, limit), "play_id", "latest_play_ids")
    joined = counts.join(tracks, "listener_id", "left").join(artists, "listener_id", "left").join(
        latest, "listener_id", "left"
    )
    return joined.select(
        "listener_id",
        "play_count",
        F.coalesce("top_track_ids", F.array().cast("array<bigint>")).alias("top_track_ids"),
        F.coalesce("top_artist_names", F.array().cast("array<string>")).alias("top_artist_names"),
        F.coalesce("latest_play_ids", F.array().cast("array<bigint>")).alias("latest_play_ids"),
    )


def track_play_counts(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Plays and distinct listeners of every played track, with catalog title and artist."""
    counts = plays.filter(F.col("track_id").isNotNull()).groupBy("track_id").agg(
        F.count(F.lit(1)).alias("n_plays"), F.countDistinct("listener_id").alias("n_listeners")
    )
    known = catalog.select("track_id", "track_name", "artist_name", F.lit(True).alias("known"))
    return counts.join(known, "track_id", "left").select(
        "track_id",
        "n_plays",
        "n_listeners",
        "track_name",
        "artist_name",
        F.coalesce(F.col("known"), F.lit(False)).alias("in_catalog"),
    )


def late_play_report(raw_plays: DataFrame) -> DataFrame:
    """Per UTC play date: plays, late plays (> 1 hour), longest delay, extra copies.

    Deduplication and the copy count come from the same grouping by
    ``play_id``, so the raw log is shuffled once.
    """
    per_play = raw_plays.groupBy("play_id").agg(
        F.first("played_at").alias("played_at"),
        F.first("logged_at").alias("logged_at"),
        F.count(F.lit(1)).alias("copies"),
    )
    delay = delay_micros(F.col("logged_at"), F.col("played_at"))
    return per_play.groupBy(utc_date(F.col("played_at")).alias("play_date")).agg(
        F.count(F.lit(1)).alias("n_plays"),
        F.count_if(delay > F.lit(MICROS_PER_HOUR)).alias("n_late"),
        F.max(F.floor(delay / F.lit(MICROS_PER_SECOND))).cast("long").alias("max_delay_seconds"),
        F.sum(F.col("copies") - 1).cast("long").alias("n_duplicates"),
    )


def yearly_listening_summary(plays: DataFrame, catalog: DataFrame, year: int = 2025) -> DataFrame:
    """Per listener year-in-review figures over plays in ``year`` (UTC).

    One aggregate per (listener, track, day) feeds everything: plays, first
    and last play, distinct tracks, top track, active days, and (joined to
    the catalog) distinct artists and top artist.
    """
    in_year = plays.filter(in_utc_year(F.col("played_at"), year))
    per_day = in_year.groupBy("listener_id", "track_id", utc_date(F.col("played_at")).alias("d")).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("played_at").alias("first_at"),
        F.max("played_at").alias("last_at"),
    )
    per_track = per_day.groupBy("listener_id", "track_id").agg(
        F.sum("n").alias("n"), F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
    )
    listener = per_track.groupBy("listener_id").agg(
        F.sum("n").alias("n_plays"),
        F.count("track_id").alias("n_tracks"),
        F.min("first_at").alias("first_played_at"),
        F.max("last_at").alias("last_played_at"),
        F.min_by("track_id", F.when(F.col("track_id").isNotNull(), F.struct(-F.col("n"), F.col("track_id")))).alias(
            "top_track_id"
        ),
    )
    artists = catalog.select("track_id", "artist_name").filter(F.col("artist_name").isNotNull())
    per_artist = (
        per_track.filter(F.col("track_id").isNotNull())
        .join(artists, "track_id")
        .groupBy("listener_id", "artist_name")
        .agg(F.sum("n").alias("n"))
        .groupBy("listener_id")
        .agg(
            F.count(F.lit(1)).alias("n_artists"),
            F.min_by("artist_name", F.struct(-F.col("n"), F.col("artist_name"))).alias("top_artist"),
        )
    )
    days = per_day.select("listener_id", "d").distinct().groupBy("listener_id").agg(
        F.count(F.lit(1)).alias("active_days")
    )
    joined = listener.join(per_artist, "listener_id", "left").join(days, "listener_id", "left")
    return joined.select(
        "listener_id",
        "n_plays",
        "n_tracks",
        F.coalesce(F.col("n_artists"), F.lit(0).cast("long")).alias("n_artists"),
        "active_days",
        "first_played_at",
        "last_played_at",
        "top_track_id",
        "top_artist",
    )


def daily_play_counts(plays: DataFrame) -> DataFrame:
    """Per UTC play date: distinct plays and distinct listeners."""
    return plays.groupBy(utc_date(F.col("played_at")).alias("play_date")).agg(
        F.count(F.lit(1)).alias("n_plays"), F.countDistinct("listener_id").alias("n_listeners")
    )


def listener_genre_mix(plays: DataFrame, catalog: DataFrame, year: int = 2025) -> DataFrame:
    """Per listener and catalog genre: plays in ``year``, share of the listener's genred plays, rank.

    Plays are summed per (listener, track) before the catalog join, so a hit
    track reaches the join as one row per listener. Shares are over plays
    whose track has a genre; ranks go by plays descending, then genre.
    """
    in_year = plays.filter(in_utc_year(F.col("played_at"), year))
    genres = catalog.select("track_id", "genre").filter(F.col("genre").isNotNull())
    per_genre = (
        track_counts(in_year)
        .join(genres, "track_id")
        .groupBy("listener_id", "genre")
        .agg(F.sum("n_plays").alias("n_plays"))
    )
    listener = Window.partitionBy("listener_id")
    order = listener.orderBy(F.desc("n_plays"), F.asc("genre"))
    return per_genre.select(
        "listener_id",
        "genre",
        "n_plays",
        (F.col("n_plays") / F.sum("n_plays").over(listener)).alias("share"),
        F.row_number().over(order).alias("rank"),
    )


def _slot(at: Column, gap_minutes: int) -> Column:
    """Start of the clock slot, ``gap_minutes`` wide, that a time in microseconds falls into."""
    return at - F.pmod(at, F.lit(gap_minutes * 60 * MICROS_PER_SECOND))


def _session_slots(plays: DataFrame, gap_minutes: int) -> DataFrame:
    """Clock slots with plays, each with its session and the listener's number of plays before it.

    A play ``gap_minutes`` or more after the previous one opens a session. Two
    plays in one clock slot of that width are always closer, so each slot is
    first summed up to one row. What is then ordered per listener grows with
    the time covered, not with the number of plays.
    """
    at = F.unix_micros("played_at")
    slots = plays.groupBy("listener_id", _slot(at, gap_minutes).alias("slot")).agg(
        F.min(at).alias("first"), F.max(at).alias("last"), F.count(F.lit(1)).alias("n")
    )
    return _number_sessions(slots, gap_minutes)


def _number_sessions(slots: DataFrame, gap_minutes: int) -> DataFrame:
    """Add ``session`` and ``before`` to clock slots that have the time of their ``first`` and ``last`` play and their number ``n``."""
    in_order = Window.partitionBy("listener_id").orderBy("slot")
    gap = F.col("first") - F.lag("last").over(in_order)
    opened = slots.withColumn("opens", F.when(gap < gap_minutes * 60 * MICROS_PER_SECOND, 0).otherwise(1))
    return opened.withColumns({"session": F.sum("opens").over(in_order), "before": F.sum("n").over(in_order) - F.col("n")})


def plays_in_sessions(plays: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """(listener_id, session, place, track_id, next_track_id): every distinct play with its session and its place among the listener's plays.

    ``plays`` may hold repeated deliveries. Plays are ordered by time, then
    ``play_id``; ``next_track_id`` is the track of the session's next play. Only
    the plays of one clock slot are sorted together, so a listener with very many
    plays is spread out.
    """
    slot = _slot(F.unix_micros("played_at"), gap_minutes).alias("slot")
    in_slot = Window.partitionBy("listener_id", "slot").orderBy("played_at", "play_id")
    # With the filter of the join below, both its sides read the same shuffled plays.
    timed = plays.select("listener_id", slot, "played_at", "play_id", "track_id").filter("listener_id IS NOT NULL AND slot IS NOT NULL")
    # Copies of a play share a rank and lie next to each other, in the order of these columns.
    ranked = timed.withColumn("within", F.dense_rank().over(in_slot)).withColumn("track", F.struct("track_id")).drop("track_id")
    placed = plays_dedup(ranked, "listener_id", "slot", "played_at").withColumns({
        "opening": F.first(F.struct("played_at", "track")).over(in_slot), "next": F.lead("track").over(in_slot)})

    # The last play of a slot tells how many there are; the next one is in a later slot.
    slots = placed.filter("next IS NULL").select(
        "listener_id", "slot", F.unix_micros("opening.played_at").alias("first"), F.unix_micros("played_at").alias("last"),
        F.col("within").alias("n"), "opening.track")
    later = Window.partitionBy("listener_id").orderBy("slot")
    goes_on = F.lead("session").over(later) == F.col("session")
    slots = _number_sessions(slots, gap_minutes).select(
        "listener_id", "slot", "session", "before", F.when(goes_on, F.lead("track").over(later)).alias("next_slot"))
    return placed.join(slots, ["listener_id", "slot"]).select(
        "listener_id", "session", (F.col("before") + F.col("within")).alias("place"), "track.track_id",
        F.coalesce("next", "next_slot")["track_id"].alias("next_track_id"))


def listening_sessions(plays: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Per listener: number and mean length of listening sessions, and the longest one."""
    sessions = _session_slots(plays, gap_minutes).groupBy("listener_id", "session").agg(
        F.min("first").alias("first"), (F.max("last") - F.min("first")).alias("length"), F.sum("n").alias("n")
    )
    longest = F.max_by(F.struct("first", "length", "n"), F.struct(F.col("length"), -F.col("first")))
    per_listener = sessions.groupBy("listener_id").agg(
        F.count(F.lit(1)).alias("n_sessions"), F.avg("length").alias("mean"), longest.alias("longest")
    )
    return per_listener.select(
        "listener_id",
        "n_sessions",
        (F.col("mean") / MICROS_PER_SECOND).alias("mean_seconds"),
        (F.col("longest.length") / MICROS_PER_SECOND).alias("longest_seconds"),
        F.timestamp_micros("longest.first").alias("longest_started_at"),
        F.col("longest.n").alias("longest_plays"),
    )


def taste_by_month(plays: DataFrame, track_labels: DataFrame) -> DataFrame:
    """Per listener and UTC month of play: the cluster that most plays fell into.

    ``track_labels`` holds (track_id, cluster, label); plays of tracks without a
    cluster are left out. Ties go to the lowest cluster. ``previous_label`` is
    that of the listener's latest earlier month with such plays. Plays are
    summed per track and month before they meet the catalog.
    """
    per_track = plays.filter(F.col("track_id").isNotNull()).groupBy(
        "listener_id", F.trunc(utc_date(F.col("played_at")), "month").alias("month"), "track_id"
    ).agg(F.count(F.lit(1)).alias("n"))
    clustered = track_labels.filter(F.col("cluster").isNotNull()).select("track_id", "cluster", "label")
    per_cluster = per_track.join(clustered, "track_id").groupBy("listener_id", "month", "cluster", "label").agg(F.sum("n").alias("n"))
    months = per_cluster.groupBy("listener_id", "month").agg(
        F.sum("n").alias("n_plays"), F.min_by(F.struct("cluster", "label", "n"), F.struct(-F.col("n"), F.col("cluster"))).alias("top")
    )
    return months.select(
        "listener_id",
        "month",
        "n_plays",
        "top.cluster",
        "top.label",
        (F.col("top.n") / F.col("n_plays")).alias("share"),
        F.lag("top.label").over(Window.partitionBy("listener_id").orderBy("month")).alias("previous_label"),
    )
