"""Removal of long passages that stand elsewhere before, found on a Burrows-Wheeler transform.

Sorting all suffixes of a corpus at once is no work for a cluster, so equal
passages are first brought to one place. The smallest hash among a passage's
20-byte runs is its anchor; equal passages have equal anchors. One pass over the
texts writes all anchors with a hash of their surroundings, the bytes of all
passages that have this anchor. Only anchors that occur again count. If all its
surroundings are equal, the first one survives; otherwise the first of each kind
sends its bytes on.

An anchor within a common phrase can have as many different surroundings as
there are documents. Above :data:`SURROUNDINGS` they are not sorted together:
each of their passages goes by a hash of its own to where its equals are, and
only the first is held.

Where an anchor has several different surroundings, suffixes are sorted and the common prefixes of neighbours derived by
increasing length: intervals of equal prefixes are extended backwards on the
transform, breadth first, and each boundary gets the length at which it first
appears. The search stops at the length of a passage; boundaries not reached by
then part suffixes that share a whole passage. Of equal passages the first in
(doc_id, position) survives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore import storage
from encore.llm.text import Chunk, chunks, range_hash, rolling_sums, run_hashes

#: Bytes of a passage.
LENGTH = 100
#: Bytes of the runs that anchors are chosen from.
RUN = 20
#: Bytes of surroundings whose suffixes are sorted together, unless one anchor alone has more.
SORTED_BYTES = 1 << 18
#: Different surroundings of one anchor whose suffixes are sorted together, at most.
SURROUNDINGS = 5000
#: Texts are hashed in pieces of about this size, which fit a processor's cache.
CHUNK_BYTES = 1 << 18

_BYTE_HASH = np.random.default_rng(23).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_MARK_HASH = np.random.default_rng(29).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_POSITION_BITS = np.uint64(30)


def anchors(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, first, last): every anchor with the starts of the passages that it stands for."""
    n = len(chunk.data) - LENGTH
    lengths = np.diff(chunk.offsets) - 1
    inside = np.zeros(max(n, 0) + 1, np.int8)
    fits = lengths >= LENGTH
    if n <= 0 or not fits.any():
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside[chunk.offsets[:-1][fits]] += 1
    inside[chunk.offsets[:-1][fits] + lengths[fits] - LENGTH + 1] -= 1
    inside = np.cumsum(inside, dtype=np.int8)[:n].astype(bool)
    hashes = run_hashes(chunk.data, RUN, _BYTE_HASH)
    # The position in the low bits makes the leftmost of equal hashes the smallest.
    least = (hashes >> _POSITION_BITS << _POSITION_BITS) | np.arange(len(hashes), dtype=np.uint64)
    width, window = 1, LENGTH - RUN + 1
    while width < window:
        step = min(width, window - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    chosen = (least[:n] & ((np.uint64(1) << _POSITION_BITS) - np.uint64(1))).astype(np.int64)
    chosen[~inside] = -1
    edge = np.flatnonzero(np.diff(chosen, prepend=-2, append=-2))
    first, last = edge[:-1], edge[1:] - 1
    real = chosen[first] >= 0
    return hashes[chosen[first[real]]], first[real], last[real]


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every anchor with a hash of its surrounding and the ``n`` starts of passages it stands for, from ``start`` on."""
    for batch in batches:
        for chunk in chunks(batch.column(1), CHUNK_BYTES):
            hashes, first, last = anchors(chunk)
            marks = range_hash(rolling_sums(chunk.data, _MARK_HASH), first, last + LENGTH) if len(first) else hashes
            doc = np.searchsorted(chunk.offsets, first, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), pa.array(marks.view(np.int64)), batch.column(0).take(pa.array(doc + chunk.first)),
                 pa.array(first - chunk.offsets[doc]), pa.array(last - first + 1)],
                names=["anchor", "mark", "doc_id", "start", "n"],
            )


def _listed(lists: pa.Array, chunk: Chunk, ends: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """What is listed for the texts of a chunk, and where in the chunk each listed ``start`` is."""
    rows = lists.flatten().slice(ends[chunk.first], ends[chunk.first + len(chunk)] - ends[chunk.first])
    counts = np.diff(ends[chunk.first : chunk.first + len(chunk) + 1])
    return rows, rows.field("start").to_numpy(zero_copy_only=False).astype(np.int64) + np.repeat(chunk.offsets[:-1], counts)


def _ends(lists: pa.Array) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))]).astype(np.int64)


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the surroundings at the listed ``places``.

    Where an anchor is ``crowded``, having too many surroundings, each passage
    gives a row instead, with its own hash as the anchor and with the anchor in
    place of the bytes.
    """
    for batch in batches:
        places = batch.column("places")
        ends = _ends(places)
        for chunk in chunks(batch.column("text"), CHUNK_BYTES):
            rows, first = _listed(places, chunk, ends)
            hashes, n = (rows.field(name).to_numpy(zero_copy_only=False).astype(np.int64) for name in ("anchor", "n"))
            crowded = rows.field("crowded").to_numpy(zero_copy_only=False).astype(bool)
            if crowded.any():
                sizes = n[crowded]
                at = np.arange(int(sizes.sum())) + np.repeat(first[crowded] - (np.cumsum(sizes) - sizes), sizes)
                marks = range_hash(rolling_sums(chunk.data, _MARK_HASH), at, at + LENGTH).view(np.int64)
                yield _byte_rows(batch, chunk, marks, np.repeat(hashes[crowded], sizes).view(np.uint8), np.full(len(at), 8), at)
            first, sizes = first[~crowded], n[~crowded] + LENGTH - 1
            total = np.cumsum(sizes)
            data = chunk.data[np.arange(int(total[-1]) if len(total) else 0) + np.repeat(first - (total - sizes), sizes)]
            yield _byte_rows(batch, chunk, hashes[~crowded], data, sizes, first)


def _byte_rows(batch: pa.RecordBatch, chunk: Chunk, keys: np.ndarray, data: np.ndarray, sizes: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
    doc = np.searchsorted(chunk.offsets, at, "right") - 1
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    values = pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(data)]).cast(pa.binary())
    return pa.RecordBatch.from_arrays(
        [pa.array(keys), values, batch.column("doc_id").take(pa.array(doc + chunk.first)), pa.array(at - chunk.offsets[doc])],
        names=["anchor", "bytes", "doc_id", "start"],
    )


def _order_of(major: np.ndarray, minor: np.ndarray) -> np.ndarray:
    """Positions sorted by two keys below 2**21 each."""
    n, bits = len(major), np.uint64(21)
    if n >= 1 << 21:
        return np.lexsort((minor, major))
    # Sorting values with their position inside is several times faster than sorting positions.
    packed = np.sort((major << bits | minor) << bits | np.arange(n, dtype=np.uint64))
    return (packed & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``text`` sorted by at least the next ``depth`` values; its last value must be a unique 0."""
    n = len(text)
    values, rank = np.unique(text, return_inverse=True)
    rank = one = rank.astype(np.uint64)
    reach = 1
    while len(values) ** (reach + 1) < 1 << 21:  # as many values as fit into one key
        rank = rank * np.uint64(len(values)) + np.append(one, np.zeros(reach, np.uint64))[reach:]
        reach += 1
    while True:
        further = np.zeros(n, np.uint64)
        further[: max(0, n - reach)] = rank[reach:]
        order = _order_of(rank, further)
        a, b = rank[order], further[order]
        ranks = np.cumsum(np.append(False, (a[1:] != a[:-1]) | (b[1:] != b[:-1])), dtype=np.uint64)
        rank[order] = ranks
        reach *= 2
        if reach >= depth or int(ranks[-1]) == n - 1:
            return order


def shared_prefixes(text: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """Length of the prefix that each suffix shares with the one sorted before it, or ``limit`` if that long.

    Backward extension: all occurrences of a prefix form one interval of the
    order. The suffixes one position further left, split by their first value,
    form the intervals of the prefixes one longer. A boundary first met at some
    length parts suffixes that agree on just that many values.
    """
    n = len(text)
    before = text[order - 1]
    left = np.empty(n, np.int64)
    left[np.argsort(before, kind="stable")] = np.arange(n)
    heads = text[order]
    shared = np.full(n + 1, limit, np.int32)
    shared[[0, n]] = 0
    start, end = np.array([0]), np.array([n])
    for length in range(limit):
        if not len(start):
            break
        sizes = end - start
        at = np.arange(sizes.sum()) + np.repeat(start - (np.cumsum(sizes) - sizes), sizes)
        origin = np.repeat(np.arange(len(start)), sizes)
        both = np.sort(left[at] << 32 | origin)
        moved, origin = both >> 32, both & 0xFFFFFFFF
        new = np.ones(len(moved), bool)
        new[1:] = (np.diff(moved) != 1) | (np.diff(origin) != 0) | (np.diff(heads[moved]) != 0)
        first = np.flatnonzero(new)
        start, end = moved[first], moved[np.append(first[1:], len(moved)) - 1] + 1
        fresh = (shared[end] == limit) | ((length == 0) & (end == n))
        shared[end[fresh]] = np.where(end[fresh] < n, length, 0)
        start, end = start[fresh], end[fresh]
    return shared[:n]


def first_passages(pieces: list[bytes], docs: np.ndarray, starts: np.ndarray, length: int = LENGTH) -> list[np.ndarray]:
    """For every piece, the positions where a passage starts that no earlier place has."""
    sizes = np.array([len(p) for p in pieces])
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    text = np.append(np.frombuffer(b"".join(pieces), np.uint8).astype(np.int16) + 1, 0)
    order = suffix_order(text, length)
    group = np.cumsum(shared_prefixes(text, order, length) < length)
    piece = np.repeat(np.arange(len(pieces)), sizes)
    within = np.arange(offsets[-1]) - offsets[piece]
    whole = np.append(within + length <= sizes[piece], False)[order]
    order, group = order[whole], group[whole]
    doc, place = docs[piece[order]], starts[piece[order]] + within[order]
    ranked = np.lexsort((place, doc, group))
    least = ranked[np.flatnonzero(np.diff(group[ranked], prepend=-1))]
    found = np.sort(order[least])
    return np.split(within[found], np.searchsorted(found, offsets[1:-1]))


def _survivors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of surviving starts by document, from surroundings that arrive sorted by anchor."""

    def solve(rows: list[tuple[int, bytes, int, int]]) -> pa.RecordBatch:
        out, docs, starts = [], np.array([r[2] for r in rows]), np.array([r[3] for r in rows], np.int64)
        for r, kept in zip(rows, first_passages([r[1] for r in rows], docs, starts), strict=True):
            out += [(r[2], r[3] + int(run[0]), len(run)) for run in np.split(kept, np.flatnonzero(np.diff(kept) != 1) + 1) if len(run)]
        a, b, c = zip(*out, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b, pa.int64()), pa.array(c, pa.int64())], names=["doc_id", "start", "n"])

    def passages(places: list[tuple[int, int]]) -> pa.RecordBatch:
        a, b = zip(*places, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b, pa.int64()), pa.array([1] * len(a), pa.int64())], names=["doc_id", "start", "n"])

    rows, size = [], 0
    # The first place of each single passage with the current hash, and those of hashes before.
    mark, least, done = None, {}, []
    for batch in batches:
        for row in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            if len(row[1]) < LENGTH:
                if row[0] != mark:
                    done += least.values()
                    mark, least = row[0], {}
                least[row[1]] = min(least.get(row[1], row[2:]), row[2:])
                continue
            if size >= SORTED_BYTES and row[0] != rows[-1][0]:
                yield solve(rows)
                rows, size = [], 0
            rows.append(row)
            size += len(row[1])
        if len(done) >= 10_000:
            yield passages(done)
            done = []
    if rows:
        yield solve(rows)
    done += least.values()
    if done:
        yield passages(done)


def _covered(starts: np.ndarray, sizes: np.ndarray, length: int) -> np.ndarray:
    """Which of ``length`` positions the ranges cover."""
    edges = np.zeros(length + LENGTH + 1, np.int32)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + sizes, -1)
    return np.cumsum(edges)[:length] > 0


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove each passage that starts where an anchor occurs again, unless the passage survives there."""
    for batch in batches:
        turns = batch.column("turns")
        ends = _ends(turns)
        spans, kept = [], []
        for chunk in chunks(batch.column("text"), CHUNK_BYTES):
            rows, at = _listed(turns, chunk, ends)
            n = rows.field("n").to_numpy(zero_copy_only=False).astype(np.int64)
            survives = rows.field("survives").to_numpy(zero_copy_only=False).astype(bool)
            again, first = (_covered(at[own], n[own], len(chunk.data)) for own in (~survives, survives))
            places = np.flatnonzero(again & ~first)
            removed = _covered(places, np.full(len(places), LENGTH), len(chunk.data))
            for a, b in zip(chunk.offsets[:-1], chunk.offsets[1:] - 1, strict=True):
                own = removed[a:b]
                edges = np.flatnonzero(np.diff(own.view(np.int8), prepend=np.int8(0), append=np.int8(0)))
                spans.append([{"start": int(x), "end": int(y)} for x, y in edges.reshape(-1, 2)])
                kept.append(chunk.data[a:b][~own].tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary())],
            names=["doc_id", "removed", "kept"],
        )


def remove_repeats(docs: DataFrame, surroundings: int = SURROUNDINGS) -> DataFrame:
    """(doc_id, removed, kept): byte spans that repeat an earlier passage, and the bytes left.

    A byte goes if any passage of :data:`LENGTH` bytes over it also starts
    earlier, in a document with a smaller doc_id or further up in the same one.
    All is judged on the texts as given. Passages never cross documents; null
    texts are empty, and texts shorter than a passage stay whole. doc_id must
    be unique; rows without one have no place in the order and are left out.
    """
    spark = docs.sparkSession
    out = storage.new_run_dir(spark, "repeats")
    rows = docs.select("doc_id", "text").filter("doc_id is not null")
    id_type = rows.dtypes[0][1]
    found = storage.write_table(rows.mapInArrow(_anchor_rows, f"anchor long, mark long, doc_id {id_type}, start long, n long"), f"{out}/anchors")
    again = found.groupBy("anchor").agg(F.count(F.lit(1)).alias("_times")).filter("_times > 1").select("anchor")
    again = storage.write_table(found.join(again, "anchor", "left_semi"), f"{out}/again")

    # The first of every kind of surrounding, with how many kinds its anchor has.
    firsts = again.groupBy("anchor", "mark").agg(F.min(F.struct("doc_id", "start", "n")).alias("first"))
    firsts = storage.write_table(firsts.select("anchor", "first.*"), f"{out}/firsts")
    kinds = firsts.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).filter("kinds > 1")
    firsts = storage.write_table(firsts.join(kinds, "anchor", "left"), f"{out}/kinds")

    # Both uses have the same exchange of texts, which Spark then runs once.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = rows.repartition(parts, "doc_id")
    place = F.struct("anchor", "start", "n", (F.col("kinds") > surroundings).alias("crowded"))
    places = firsts.filter("kinds is not null").groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_list(place).alias("places"))
    places = texts.join(places, F.col("doc_id") == F.col("_doc")).select("doc_id", "text", "places")
    places = places.mapInArrow(_surroundings, f"anchor long, bytes binary, doc_id {id_type}, start long")
    survivors = places.repartition(parts, "anchor").sortWithinPartitions("anchor").mapInArrow(_survivors, f"doc_id {id_type}, start long, n long")
    # A surrounding without another kind has no passage in common with an earlier place.
    survivors = survivors.union(firsts.filter("kinds is null").select("doc_id", "start", "n"))

    turns = again.select("doc_id", "start", "n", F.lit(False).alias("survives")).union(survivors.withColumn("survives", F.lit(True)))
    turns = turns.groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_list(F.struct("start", "n", "survives")).alias("turns"))
    cut = texts.join(turns, F.col("doc_id") == F.col("_doc"), "left").select("doc_id", "text", "turns")
    return cut.mapInArrow(_cut, f"doc_id {id_type}, removed array<struct<start: long, end: long>>, kept binary")
