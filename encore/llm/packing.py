"""Documents packed into full training sequences, related ones next to each other.

Texts become token ids once, in a table of their own. How many documents hold
each token is counted over all of them and sent to every task: one number for
each entry of the vocabulary, however large the corpus is.

Each task reads its part of the table in shards and builds an inverted BM25
index of each. The document that a window begins with is the query; the best
neighbours that are still unused fill the window. The last of them is cut at
the window's end, and what is left of it begins the next window and is its
query. So no window has padding. What remains in a task at the very end goes
into shorter sequences whose lengths are powers of two.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore import storage

WINDOW = 1024
#: The id that ends every document.
END = 0
#: Ids that are indexed together, unless one document alone has more.
SHARD_IDS = 1 << 22
#: A query is a document's most telling terms, so many at most.
QUERY_TERMS = 32
#: BM25's usual constants: how fast repeated terms stop counting, and how much long documents are held back.
K1, B = 1.2, 0.75
#: Rows leave a task in groups of about so many ids.
GROUP_IDS = 1 << 20

#: How the tokenizer splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"

_PIECES = "doc_id {}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


@lru_cache(maxsize=2)
def tokenizer(ranks_file: str) -> tiktoken.Encoding:
    """Byte-level BPE from a file of ``base64 rank`` lines; the end-of-text marker has the next free id."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(ranks_file, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def _binary(pieces: list[np.ndarray]) -> pa.Array:
    """Rows of little-endian 4-byte ids."""
    offsets = np.concatenate([[0], np.cumsum([4 * len(p) for p in pieces])]).astype(np.int64)
    data = np.concatenate(pieces).astype("<u4")
    return pa.Array.from_buffers(pa.large_binary(), len(pieces), [None, pa.py_buffer(offsets), pa.py_buffer(data)]).cast(pa.binary())


def _rows_of(ids: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(value.as_buffer(), "<u4") for value in ids]


def tokenized(docs: DataFrame, ranks_file: str) -> DataFrame:
    """(doc_id, ids): every text's token ids as little-endian 4-byte numbers, with :data:`END` after them."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, end = tokenizer(ranks_file), np.array([END], np.uint32)
        for batch in batches:
            begin, size, rows = 0, 0, []
            for i, text in enumerate(batch.column(1)):
                rows.append(np.concatenate([encoding.encode_to_numpy(text.as_py() or "", allowed_special="all"), end]))
                size += len(rows[-1])
                if size >= GROUP_IDS or i == len(batch) - 1:
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(begin, i + 1 - begin), _binary(rows)], names=["doc_id", "ids"])
                    begin, size, rows = i + 1, 0, []

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(encode, f"doc_id {rows.dtypes[0][1]}, ids binary")


def _postings(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(term, document, count) of every term of every document, by term."""
    doc = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    both = np.sort(np.concatenate(rows).astype(np.int64) * len(rows) + doc)
    first = np.flatnonzero(np.diff(both, prepend=-1))
    return both[first] // len(rows), both[first] % len(rows), np.diff(first, append=len(both))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(term, n): in how many documents each term is; the term -1 stands for all ids."""
    for batch in batches:
        if len(batch):
            rows = _rows_of(batch.column(0))
            terms, n = np.unique(_postings(rows)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(np.append(terms, -1)), pa.array(np.append(n, sum(map(len, rows))))], names=["term", "n"])


class Shard:
    """Inverted BM25 index of some documents, which hands out each of them once."""

    def __init__(self, rows: list[np.ndarray], rarity: np.ndarray, mean_length: float) -> None:
        lengths = np.array([len(r) for r in rows])
        terms, self._docs, counts = _postings(rows)
        self._starts = np.searchsorted(terms, np.arange(len(rarity) + 1))
        damping = K1 * (1 - B + B * lengths / mean_length)
        self._weights = (rarity[terms] * counts * (K1 + 1) / (counts + damping[self._docs])).astype(np.float32)
        self._rarity = rarity
        self._unused = np.ones(len(rows), bool)
        self._next = 0

    def scores(self, query: np.ndarray) -> np.ndarray:
        """How well each unused document fits a text's ids; -1 for used ones."""
        terms, counts = np.unique(query, return_counts=True)
        telling = self._rarity[terms] * counts / (counts + K1)
        if len(terms) > QUERY_TERMS:
            terms = terms[np.argpartition(-telling, QUERY_TERMS)[:QUERY_TERMS]]
        found = np.zeros(len(self._unused), np.float32)
        for a, b in zip(self._starts[terms].tolist(), self._starts[terms + 1].tolist(), strict=True):
            found[self._docs[a:b]] += self._weights[a:b]
        found[~self._unused] = -1
        return found

    def take(self, scores: np.ndarray | None = None) -> int | None:
        """The best unused document by ``scores``, or the next one in order if none fits at all."""
        doc = int(scores.argmax()) if scores is not None else -1
        if doc < 0 or scores[doc] <= 0:
            while self._next < len(self._unused) and not self._unused[self._next]:
                self._next += 1
            if self._next == len(self._unused):
                return None
            doc = self._next
        self._unused[doc] = False
        if scores is not None:
            scores[doc] = -1
        return doc


class Sequences:
    """Cuts a stream of documents into sequences of ``window`` ids."""

    def __init__(self, window: int, first_id: int) -> None:
        self._window, self._id = window, first_id
        self._open: list[tuple] = []
        self.filled = 0
        self.done: list[tuple] = []

    def add(self, doc_id: object, ids: np.ndarray, start: int = 0, total: int | None = None) -> None:
        total = len(ids) if total is None else total
        while len(ids):
            piece, ids = ids[: self._window - self.filled], ids[self._window - self.filled :]
            self._open.append((doc_id, start, len(piece), total, self._id, self.filled, piece))
            self.filled += len(piece)
            start += len(piece)
            if self.filled == self._window:
                self.done += self._open
                self._open, self.filled, self._id = [], 0, self._id + 1

    def finish(self) -> None:
        """Spread what is left over sequences whose lengths are powers of two."""
        left, rest = self.filled, self._open
        self._open, self.filled = [], 0
        while left:
            self._window = 1 << (left.bit_length() - 1)
            left -= self._window
            room, later = self._window, []
            for doc_id, start, length, total, _, _, ids in rest:
                if room:
                    self.add(doc_id, ids[:room], start, total)
                if length > room:
                    later.append((doc_id, start + room, length - room, total, 0, 0, ids[room:]))
                room = max(0, room - length)
            rest = later


def _shards(batches: Iterator[pa.RecordBatch], most_ids: int) -> Iterator[tuple[pa.DataType, list, list[np.ndarray]]]:
    """(type of doc_id, its values, ids) of consecutive documents."""
    keys, rows, size = [], [], 0
    for batch in batches:
        for key, ids in zip(batch.column(0).to_pylist(), _rows_of(batch.column(1)), strict=True):
            if rows and size + len(ids) > most_ids:
                yield batch.column(0).type, keys, rows
                keys, rows, size = [], [], 0
            keys.append(key)
            rows.append(ids)
            size += len(ids)
    if rows:
        yield batch.column(0).type, keys, rows


def pack(docs: DataFrame, ranks_file: str, window: int = WINDOW, shard_ids: int = SHARD_IDS) -> DataFrame:
    """(doc_id, start, length, doc_tokens, sequence_id, offset, ids): every document's pieces in their sequences.

    A piece holds ``length`` ids of its document from ``start`` on (little-endian
    4-byte numbers) and stands at ``offset`` in its sequence, where pieces follow
    each other without gaps. ``doc_tokens`` counts all ids of the document. Every
    id, with the one that ends a document, is in exactly one piece. Sequences
    have ``window`` ids; at the end of each task, a few have a smaller power of
    two. Null and empty texts have only the ending id. Repeated rows are packed
    each, and rows without a doc_id too. Near copies attract each other, so
    remove them before.
    """
    spark = docs.sparkSession
    out = storage.new_run_dir(spark, "packing")
    table = storage.write_table(tokenized(docs, ranks_file), f"{out}/tokens")
    counted = table.select("ids").mapInArrow(_count_terms, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    holds = {r["term"]: r["n"] for r in counted.collect()}
    size = tokenizer(ranks_file).max_token_value + 1
    with_term = np.array([holds.get(term, 0) for term in range(size)], np.float64)
    n_docs = with_term[END]
    mean_length = holds.get(-1, 0) / max(1, n_docs)
    rarity = np.log1p((n_docs - with_term + 0.5) / (with_term + 0.5))

    def arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = Sequences(window, TaskContext.get().partitionId() << 33)
        last = None

        def rows() -> Iterator[pa.RecordBatch]:
            if sequences.done:
                *columns, ids = zip(*sequences.done, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0], id_type), *[pa.array(c, pa.int64()) for c in columns[1:]], _binary(ids)],
                    names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
                sequences.done = []

        id_type = None
        for id_type, keys, texts in _shards(batches, shard_ids):
            shard, waiting = Shard(texts, rarity, mean_length), 0
            scores = shard.scores(last) if sequences.filled else None
            while (doc := shard.take(scores)) is not None:
                began = sequences.filled
                sequences.add(keys[doc], texts[doc])
                last = texts[doc]
                if not sequences.filled:
                    scores = None
                elif not began or began + len(last) > window:
                    scores = shard.scores(last)
                waiting += len(last)
                if waiting >= GROUP_IDS:
                    yield from rows()
                    waiting = 0
            yield from rows()
        sequences.finish()
        yield from rows()

    return table.mapInArrow(arrange, _PIECES.format(table.dtypes[0][1]))
