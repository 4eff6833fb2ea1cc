"""Linking listeners' top tracks to catalog titles.

Every distinct listener-side key is resolved once, for all listeners: an
equi-join finds exact hits, and only the remaining keys go to the fuzzy
similarity join. Results are joined back to the listener rows.

A fuzzy match is the most similar dictionary key by the longest common
subsequence of token-sorted titles. For lengths m and n and a subsequence of
length L, m + n - 2 L letters are in one title only, and a score of at least
``t`` allows that number to be at most (1 - t / 100) (m + n). Equal texts are
joined. For all others, both sides are dealt into bands of similar length, and
large blocks of a band are compared as a whole. A title's letters are written
as bits, so that the bits in which two titles differ are a lower bound of the
letters they do not share. Only pairs within the bound are compared letter by
letter, many at once, and a title that has found a match looks only for better
ones. No pair becomes a row, and nothing is capped.
"""

from __future__ import annotations

import sys
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.blocks import deal_blocks, repeat_for
from encore.functions.similarity import lcs_of_pairs, letter_masks
from encore.functions.text import strip_space, title_key, token_sort
from encore.spec import FUZZY_THRESHOLD, MISSING_EMAIL
from encore.storage import checkpointed

# Python workers get the functions below by value, so they need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Titles of up to 64 letters on either side that are compared as one group (about twice as many at most).
BLOCK = 32768
#: Titles are dealt into bands in which the longest is so many times as long as the shortest.
BAND_RATIO = 1.25
LETTER_CLASSES = 64
#: Words of 64 bits that tell the letters of a title.
WORDS = 4
#: Titles of either side that are compared in one step, and those whose bits fit a processor's cache together.
ASKED, OFFERED, CACHED = 512, 4096, 64


def listener_tracks(listeners: DataFrame) -> DataFrame:
    """Ranked, stripped top-track names of every listener; blank entries are dropped.

    ``rank`` is the 1-based position in the stored list, so dropped entries
    leave gaps. A null email becomes the placeholder text.
    """
    exploded = listeners.select(
        "listener_id",
        F.coalesce(F.col("email"), F.lit(MISSING_EMAIL)).alias("email"),
        F.posexplode("top_tracks").alias("pos", "track"),
    )
    named = exploded.select(
        "listener_id",
        "email",
        (F.col("pos") + 1).alias("rank"),
        strip_space(F.col("track.name")).alias("name"),
    )
    return named.filter(F.col("name").isNotNull() & (F.col("name") != ""))


def keyed_tracks(tracks: DataFrame) -> DataFrame:
    return tracks.withColumn("title_key", title_key(F.col("name")))


def _letters(texts: list[str]) -> np.ndarray:
    return np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)


def _letter_counts(texts: list[str]) -> np.ndarray:
    """How often each class of characters occurs in each text; different letters of ``a`` to ``z`` are in different classes."""
    row = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    counts = np.bincount(row * LETTER_CLASSES + _letters(texts) % LETTER_CLASSES, minlength=len(texts) * LETTER_CLASSES)
    return counts.reshape(len(texts), -1)


def _letter_bits(asked: list[str], offered: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Each text's letters as ``WORDS`` words of bits.

    A bit says whether a class of letters occurs more than so many times. Each
    letter that only one of two texts has changes one bit at most. The most
    telling bits, those that about half of the texts have, come first.
    """
    counts = _letter_counts(asked), _letter_counts(offered)
    levels = max(WORDS, min(64, int(counts[1].max())))
    often = np.minimum(counts[1], levels) * LETTER_CLASSES + np.arange(LETTER_CLASSES)
    texts = np.bincount(often.ravel(), minlength=(levels + 1) * LETTER_CLASSES).reshape(-1, LETTER_CLASSES)
    share = 1 - texts.cumsum(axis=0)[:levels] / len(offered)
    level, letter = np.divmod(np.argsort(np.abs(share - 0.5), axis=None, kind="stable")[: 64 * WORDS], LETTER_CLASSES)
    left, right = (np.packbits(np.ascontiguousarray(c[:, letter] > level), axis=1).view(np.uint64).T.copy() for c in counts)
    return left, right


def _true_places(flags: np.ndarray) -> np.ndarray:
    """``flatnonzero`` for flags that are hardly ever true: looks at eight at a time first."""
    whole = len(flags) // 8 * 8
    eight = np.flatnonzero(flags[:whole].view(np.uint64))
    place = np.concatenate([(eight[:, None] * 8 + np.arange(8)).ravel(), np.arange(whole, len(flags))])
    return place[flags[place]]


def _near_pairs(left: np.ndarray, right: np.ndarray, most: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that differ in at most ``most`` bits, a number for each row of the left side."""
    first = np.minimum(most, 64).astype(np.uint8)[:, None]
    found = []
    for begin in range(0, left.shape[1], CACHED):
        rows = slice(begin, begin + CACHED)
        differ = np.bitwise_count(left[0, rows, None] ^ right[0])
        pair = _true_places((differ <= first[rows]).ravel())
        i, j = np.divmod(pair, differ.shape[1])
        i, bits = i + begin, differ.ravel()[pair].astype(np.int64)
        for a, b in zip(left[1:], right[1:], strict=True):
            bits += np.bitwise_count(a[i] ^ b[j])
            near = bits <= most[i]
            i, j, bits = i[near], j[near], bits[near]
        found.append((i, j))
    i, j = (np.concatenate(side) for side in zip(*found, strict=True))
    return i, j


def _letter_numbers(texts: list[str], alphabet: np.ndarray, missing: int) -> np.ndarray:
    """One row per text with the place of each letter in ``alphabet``; ``missing`` for others and after the end."""
    lengths = np.array([len(t) for t in texts])
    letters = _letters(texts)
    place = np.minimum(np.searchsorted(alphabet, letters), len(alphabet) - 1)
    rows = np.full((len(texts), lengths.max()), missing)
    rows[np.arange(lengths.max()) < lengths[:, None]] = np.where(alphabet[place] == letters, place, missing)
    return rows


def _best_of_blocks(threshold: Fraction):
    """Group function: each candidate's best key in a block of the dictionary."""

    def best(candidates: pa.Table, dictionary: pa.Table) -> pa.Table:
        texts, matched, scores = [], [], []
        if len(candidates) and len(dictionary):
            asked = sorted(candidates["sorted"].to_pylist(), key=len)
            # Numbers in the order of keys tell which of equally good ones to take.
            pairs = sorted(zip(dictionary["matched_key"].to_pylist(), dictionary["sorted"].to_pylist(), strict=True))
            number = np.argsort([len(text) for _, text in pairs], kind="stable")
            offered = [pairs[i][1] for i in number]
            left, right = _letter_bits(asked, offered)
            alphabet = np.unique(_letters(offered))
            shelves = []
            for at in range(0, len(offered), OFFERED):
                own = offered[at : at + OFFERED]
                shelves.append((np.array([len(t) for t in own]), number[at : at + OFFERED], right[:, at : at + OFFERED].copy(),
                                _letter_numbers(own, alphabet, len(alphabet))))
            at = 0
            while at < len(asked):
                # Fewer long titles at once, since each needs more room.
                own = asked[at : at + max(1, ASKED * 64 // max(len(asked[min(at + ASKED, len(asked)) - 1]), 64))]
                bits = left[:, at : at + len(own)]
                at += len(own)
                m = np.array([len(t) for t in own])
                masks = letter_masks(_letter_numbers(own, alphabet, -1), len(alphabet) + 1)
                score, key = np.full(len(own), float(threshold)), np.full(len(own), len(pairs))
                for n, numbers, shelf, letters in sorted(shelves, key=lambda s: abs(s[0].mean() - m.mean())):
                    # Letters that a pair may differ in to be as good as the best so far.
                    most = np.floor((1 - score / 100) * (m + n[-1]) + 1e-6).astype(np.int64)
                    rows = np.flatnonzero(np.maximum(n[0] - m, m - n[-1]) <= most)
                    if not len(rows):
                        continue
                    i, j = _near_pairs(bits[:, rows], shelf, most[rows])
                    i = rows[i]
                    # Good pairs leave out at most so many letters of either title.
                    apart = int((most[i] + np.abs(m[i] - n[j])).max(initial=0)) // 2
                    new = 200 * lcs_of_pairs(masks, i, letters, j, apart) / (m[i] + n[j])
                    order = np.lexsort((numbers[j], -new, i))
                    i, first = np.unique(i[order], return_index=True)
                    new, found = new[order][first], numbers[j[order][first]]
                    better = (new > score[i]) | (new == score[i]) & (found < key[i])
                    score[i[better]], key[i[better]] = new[better], found[better]
                hit = np.flatnonzero(key < len(pairs))
                texts += [own[i] for i in hit]
                matched += [pairs[k][0] for k in key[hit]]
                scores += score[hit].tolist()
        return pa.table({"sorted": pa.array(texts, pa.string()), "matched_key": pa.array(matched, pa.string()), "match_score": pa.array(scores, pa.float64())})

    return best


def _band(length: Column) -> Column:
    return F.floor(F.log(BAND_RATIO, F.greatest(length, F.lit(1)))).cast("int")


def _block_size(band: Column) -> Column:
    """Titles of a band in one block: fewer long ones, since each pair of them takes longer to compare."""
    words = F.ceil(F.pow(F.lit(BAND_RATIO), band + 1) / 64)
    return BLOCK / F.least(words * words, F.lit(64))


def best_fuzzy_keys(candidates: DataFrame, dictionary_keys: DataFrame, threshold=FUZZY_THRESHOLD) -> DataFrame:
    """Best dictionary key for each candidate key, kept when it reaches ``threshold``.

    Inputs hold distinct keys in a column ``title_key``. The best score wins,
    ties going to the smallest key by code point. Returns ``title_key``,
    ``matched_key`` and ``match_score`` (0-100).
    """
    limit = Fraction(str(threshold))
    if not 0 < limit <= 100:
        raise ValueError("the fuzzy threshold must be above 0 and at most 100")
    left, right = (
        keys.select("title_key", token_sort(F.col("title_key")).alias("sorted")).filter("sorted != ''") for keys in (candidates, dictionary_keys))
    left = checkpointed(left)
    right = checkpointed(right.groupBy("sorted").agg(F.min("title_key").alias("matched_key")))
    equal = left.join(right, "sorted").select("title_key", "matched_key", F.lit(100.0).alias("match_score"))
    others = left.join(right, "sorted", "left_anti")

    # The other title's length is at most this many times longer or shorter.
    longest = F.lit(float((200 - limit) / limit))
    length = F.length("sorted")
    bands = F.sequence(_band(F.floor(length / longest)), _band(F.ceil(length * longest)))
    asked = others.select("sorted").distinct().withColumn("band", F.explode(bands))
    asked = checkpointed(deal_blocks(asked, "band", "sorted", _block_size(F.col("band")), "share", "shares"))
    offered = checkpointed(deal_blocks(right.withColumn("band", _band(length)), "band", "sorted", _block_size(F.col("band")), "block", "blocks"))
    sizes = asked.select("band", "shares").distinct().join(offered.select("band", "blocks").distinct(), "band")
    groups = sizes.agg(F.sum(F.col("shares") * F.col("blocks"))).first()[0] or 1
    # A group is little data but much work, so tasks are not merged by size.
    group = ["band", "block", "share"]
    left_blocks = repeat_for(asked, offered, "band", "block", "blocks").repartition(groups, *group).groupBy(*group)
    right_blocks = repeat_for(offered, asked, "band", "share", "shares").repartition(groups, *group).groupBy(*group)
    found = left_blocks.cogroup(right_blocks).applyInArrow(_best_of_blocks(limit), "sorted string, matched_key string, match_score double")
    best = F.min_by(F.struct("matched_key", "match_score"), F.struct(-F.col("match_score"), F.col("matched_key"))).alias("best")
    near = found.groupBy("sorted").agg(best).select("sorted", "best.*")
    return equal.unionByName(others.join(near, "sorted").select("title_key", "matched_key", "match_score"))


def resolve_title_keys(keys: DataFrame, dictionary: DataFrame, threshold=FUZZY_THRESHOLD) -> DataFrame:
    """Resolve distinct non-empty keys: exact hit, fuzzy hit, or none.

    Returns ``title_key, method, matched_key, match_score``; exact hits score 100.
    """
    dict_keys = dictionary.select("title_key").withColumn("exact", F.lit(True))
    # Read for the fuzzy search and again for the result.
    flagged = checkpointed(keys.select("title_key").join(dict_keys, "title_key", "left"))
    misses = flagged.filter(F.col("exact").isNull()).select("title_key")
    fuzzy = best_fuzzy_keys(misses, dictionary.select("title_key"), threshold)
    joined = flagged.join(fuzzy, "title_key", "left")
    return joined.select(
        "title_key",
        F.when(F.col("exact"), F.lit("exact"))
        .when(F.col("matched_key").isNotNull(), F.lit("fuzzy"))
        .otherwise(F.lit("none"))
        .alias("method"),
        F.when(F.col("exact"), F.col("title_key")).otherwise(F.col("matched_key")).alias("matched_key"),
        F.when(F.col("exact"), F.lit(100.0)).otherwise(F.col("match_score")).alias("match_score"),
    )


def match_tracks(tracks: DataFrame, dictionary: DataFrame, threshold=FUZZY_THRESHOLD) -> DataFrame:
    """Every named listener track with its key and resolution.

    Columns: listener_id, email, rank, name, title_key, method, matched_key,
    match_score. Empty keys get method ``none``.
    """
    keyed = keyed_tracks(tracks)
    keys = keyed.filter(F.col("title_key") != "").select("title_key").distinct()
    return with_resolution(keyed, resolve_title_keys(keys, dictionary, threshold))


def with_resolution(keyed: DataFrame, resolved: DataFrame) -> DataFrame:
    """Tracks with their key, joined with how that key was resolved."""
    joined = keyed.join(resolved, "title_key", "left")
    return joined.select(
        "listener_id",
        "email",
        "rank",
        "name",
        "title_key",
        F.coalesce(F.col("method"), F.lit("none")).alias("method"),
        "matched_key",
        "match_score",
    )


def exact_title_match(tracks: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Listener tracks whose key is a dictionary key, by an equi-join alone."""
    keyed = keyed_tracks(tracks).filter(F.col("title_key") != "")
    return keyed.join(dictionary.select("title_key"), "title_key").select(
        "listener_id", "rank", "name", F.col("title_key").alias("matched_key"))


def fuzzy_title_match(matches: DataFrame) -> DataFrame:
    return matches.filter(F.col("method") == "fuzzy").select(
        "listener_id", "rank", "name", "title_key", "matched_key", "match_score"
    )


def distinct_matches(matches: DataFrame) -> DataFrame:
    """Each listener's first track per matched key, and the count of distinct keys."""
    hits = matches.filter(F.col("matched_key").isNotNull())
    per_key = hits.groupBy("listener_id", "matched_key").agg(
        F.min("rank").alias("rank"),
        F.min_by("name", "rank").alias("name"),
    )
    return per_key.withColumn(
        "matched_count", F.count(F.lit(1)).over(Window.partitionBy("listener_id"))
    )


def matched_catalog_rows(distinct: DataFrame, dictionary: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per listener, every catalog row whose raw title is the dictionary title of a matched key."""
    titles = dictionary.select(F.col("title_key").alias("matched_key"), "track_name")
    return (
        distinct.select("listener_id", "matched_key")
        .join(titles, "matched_key")
        .join(catalog.select("track_id", "track_name"), "track_name")
        .select("listener_id", "track_id", "matched_key")
    )


def title_resolution(matches: DataFrame) -> DataFrame:
    """One row per distinct non-empty listener key with its resolution and usage."""
    keyed = matches.filter(F.col("title_key") != "")
    return keyed.groupBy("title_key").agg(
        F.first("method").alias("method"),
        F.first("matched_key").alias("matched_key"),
        F.first("match_score").alias("match_score"),
        F.countDistinct("listener_id").alias("n_listeners"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def unmatched_titles(matches: DataFrame) -> DataFrame:
    """Listener keys with no catalog match (the empty key included), by usage."""
    misses = matches.filter(F.col("method") == "none")
    return misses.groupBy("title_key").agg(
        F.countDistinct("listener_id").alias("n_listeners"),
        F.count(F.lit(1)).alias("n_rows"),
        F.min("name").alias("example_name"),
    )


def match_coverage(listeners: DataFrame, matches: DataFrame, distinct: DataFrame) -> DataFrame:
    """Per listener: list length, named, exact, fuzzy and unmatched counts, distinct keys."""
    counts = matches.groupBy("listener_id").agg(
        F.count(F.lit(1)).alias("n_named"),
        F.count_if(F.col("method") == "exact").alias("n_exact"),
        F.count_if(F.col("method") == "fuzzy").alias("n_fuzzy"),
    )
    keys = distinct.groupBy("listener_id").agg(F.count(F.lit(1)).alias("matched_count"))
    base = listeners.select("listener_id", F.size("top_tracks").cast("long").alias("n_tracks"))
    joined = base.join(counts, "listener_id", "left").join(keys, "listener_id", "left")
    zero = F.lit(0).cast("long")
    named = F.coalesce(F.col("n_named"), zero)
    exact = F.coalesce(F.col("n_exact"), zero)
    fuzzy = F.coalesce(F.col("n_fuzzy"), zero)
    return joined.select(
        "listener_id",
        "n_tracks",
        named.alias("n_named"),
        exact.alias("n_exact"),
        fuzzy.alias("n_fuzzy"),
        (named - exact - fuzzy).alias("n_unmatched"),
        F.coalesce(F.col("matched_count"), zero).alias("matched_count"),
    )


def title_match_audit(fuzzy: DataFrame, dictionary: DataFrame, band: int = 5) -> DataFrame:
    """Every listener spelling that was matched by similarity, next to the catalog title it got.

    ``band`` groups the scores by their largest multiple not above them.
    """
    names = fuzzy.groupBy(F.col("name").alias("listener_title")).agg(
        F.first("matched_key").alias("title_key"),
        F.first("match_score").alias("match_score"),
        F.countDistinct("listener_id").alias("n_listeners"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    return names.join(dictionary.select("title_key", "track_name"), "title_key").select(
        (F.floor(F.col("match_score") / band) * band).cast("int").alias("band"),
        "match_score",
        "listener_title",
        F.col("track_name").alias("catalog_title"),
        "n_listeners",
        "n_rows",
    )
