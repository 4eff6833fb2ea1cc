"""Word sequences that repeat back to back, found by catching squares.

Words are appended to a sequence one after the other. Whenever a block of
2**k words is complete, it becomes a catcher: the words that follow are watched
for the same block again, at a distance of at least its length and less than
twice that. Every appended word thus moves one comparison on each level. A
catch means that the words since the block repeat with this distance as their
period; catches that stand next to each other merge into one run.

NumPy compares all words of one ``append`` at once, level by level. Hashes
only propose; the extent of every run is measured on the words themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from encore.llm.text import chunks, mix, range_hash, rolling_sums, words

#: Words that a run has at least.
LEAST_WORDS = 6
#: How often a run repeats its period at least. Catchers are sure to find runs from four times on.
LEAST_TIMES = 4

_BYTE_HASH = np.random.default_rng(37).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_LEFT, _RIGHT = np.uint64(0x9FB21C651E98DF25), np.uint64(0xA24BAED4963EE407)
_RESULT = "doc_id {}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def _agreeing(x: np.ndarray, y: np.ndarray) -> int:
    """How many values two arrays share from their beginning on."""
    most, done, step = min(len(x), len(y)), 0, 32
    while done < most:
        differ = x[done : min(done + step, most)] != y[done : min(done + step, most)]
        if differ.any():
            return done + int(differ.argmax())
        done += len(differ)
        step *= 4
    return most


class Catchers:
    """Runs of a growing sequence of word hashes. ``longest`` is the most words that a run can have."""

    def __init__(self, longest: int) -> None:
        self._longest = longest
        self._words = np.zeros(0, np.uint64)
        self._runs: list[tuple[int, int, int]] = []
        #: For each level, the hashes of the last blocks: at most two blocks' length of starts.
        self._tails: list[np.ndarray] = []

    def append(self, added: np.ndarray) -> None:
        before = len(self._words)
        self._words = np.concatenate([self._words, added])
        self._runs = [self._extended(a, b, q) if b == before else (a, b, q) for a, b, q in self._runs]
        size, fresh = 1, added
        for level in range(max(1, self._longest // LEAST_TIMES).bit_length()):
            if level == len(self._tails):
                self._tails.append(np.zeros(0, np.uint64))
            tail = self._tails[level]
            hashes = np.concatenate([tail, fresh])
            offset = len(self._words) - size + 1 - len(hashes)
            self._catch(hashes, offset, len(tail), size)
            self._tails[level] = hashes[-2 * size :].copy()
            # A block of twice the length that ends with an added word.
            left = hashes[max(0, len(tail) - size) : -size]
            fresh = mix(left * _LEFT ^ hashes[max(0, len(tail) - size) + size :] * _RIGHT)
            size *= 2
            if not len(fresh) and len(self._words) < size:
                break

    def _catch(self, hashes: np.ndarray, offset: int, old: int, size: int) -> None:
        """Compare the blocks that end with an added word with their level's catcher."""
        at = np.arange(offset + old, offset + len(hashes))
        caught = (at // size - 1) * size
        at, caught = at[caught >= 0], caught[caught >= 0]
        same = hashes[at - offset] == hashes[caught - offset]
        at, caught = at[same], caught[same]
        if not len(at):
            return
        shorter = sorted(run for run in self._runs if run[2] < size)
        if shorter:
            # A catch inside a run of a shorter period has the extent of that run and a multiple of its period.
            starts, ends, _ = np.array(shorter).T
            inside = np.searchsorted(starts, caught, "right") - 1
            new = (inside < 0) | (np.maximum.accumulate(ends)[inside] < at + size)
            at, caught = at[new], caught[new]
        period = at - caught
        reach = {q: b for _, b, q in sorted(self._runs, key=lambda run: run[1]) if q >= size}
        for i in np.lexsort((caught, period)):
            a, b, q = int(caught[i]), int(at[i]) + size, int(period[i])
            if b <= reach.get(q, 0):
                continue
            run = self._extended(a, a + q, q)
            if run[1] >= b:  # else two different blocks had one hash
                self._runs.append(run)
                reach[q] = run[1]

    def _extended(self, start: int, end: int, period: int) -> tuple[int, int, int]:
        """The longest stretch around ``start`` .. ``end`` in which words ``period`` apart are the same."""
        text = self._words
        forward = _agreeing(text[end:], text[end - period :])
        back = _agreeing(text[:start][::-1], text[: start + period][::-1])
        return start - back, end + forward, period

    def runs(self, least_words: int = LEAST_WORDS, least_times: int = LEAST_TIMES) -> list[tuple[int, int, int]]:
        """(start, length, period) of every run by start and period, each with its shortest period."""
        shortest: dict[tuple[int, int], int] = {}
        for a, b, q in self._runs:
            if b - a >= max(least_words, least_times * q):
                shortest[a, b] = min(q, shortest.get((a, b), q))
        return sorted(((a, b - a, q) for (a, b), q in shortest.items()), key=lambda run: (run[0], run[2]))


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    for batch in batches:
        for chunk in chunks(batch.column(1)):
            starts, ends, first = words(chunk)
            counts = np.diff(first)
            doc = np.repeat(np.arange(len(chunk)), counts)
            # One value of its own after each text keeps runs within texts.
            sequence = mix(np.arange(len(starts) + len(chunk), dtype=np.uint64))
            sequence[np.arange(len(starts)) + doc] = range_hash(rolling_sums(chunk.data, _BYTE_HASH), starts, ends)
            catchers = Catchers(int(counts.max()))
            catchers.append(sequence)

            runs: list[list[tuple[int, int, int]]] = [[] for _ in range(len(chunk))]
            edges = np.zeros(len(starts) + 1, np.int64)
            bounds = first + np.arange(len(chunk) + 1)
            for start, length, period in catchers.runs():
                text = int(np.searchsorted(bounds, start, "right")) - 1
                runs[text].append((start - int(bounds[text]), length, period))
                edges[start - text + period] += 1
                edges[start - text + length] -= 1
            kept = np.flatnonzero(np.cumsum(edges[:-1]) == 0)

            # A kept word takes the byte after it along, made a space, unless it is the last one of its text.
            data = chunk.data.copy()
            data[ends] = 0x20
            last = np.diff(doc[kept], append=-1) != 0
            marks = np.zeros(len(data) + 1, np.int8)
            marks[starts[kept]] += 1
            marks[ends[kept] + ~last] -= 1
            taken = np.cumsum(marks[:-1], dtype=np.int8).astype(bool)
            offsets = np.concatenate([[0], np.cumsum(taken)])[chunk.offsets]
            collapsed = pa.Array.from_buffers(pa.large_string(), len(chunk), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[taken])])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(chunk.first, len(chunk)), pa.array(counts), pa.array([[dict(zip(("start", "length", "period"), r, strict=True)) for r in own] for own in runs], pa.list_(run_type)),
                 collapsed.cast(pa.string())],
                names=["doc_id", "n_words", "runs", "collapsed"],
            )


def collapse_repetitions(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, runs, collapsed) for every document.

    A run is a stretch of at least :data:`LEAST_WORDS` words that repeats its
    first ``period`` words at least :data:`LEAST_TIMES` times (the last time
    perhaps in part) and that no neighbouring word continues. Runs are sorted by
    ``start``, which counts words from 0, and ``period``. ``collapsed`` holds the words that are not a repetition within
    any run, joined by one space. Words are compared as they are, case included.
    Null and empty texts have no words and no runs. Rows are independent of each
    other, so repeated rows and rows without a doc_id each get their result.
    """
    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(_collapse, _RESULT.format(rows.dtypes[0][1]))
