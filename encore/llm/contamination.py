"""Benchmark passages in documents, found by greedy string tiling.

Five-word seeds that a document shares with a benchmark item are joined in
Spark; a rolling hash gives them, so texts themselves are never shuffled.
Seeds that follow each other in both texts form matches. The longest match is
marked first and its words are used up, then the longest of what is left, and
so on. The share of the item's words that end up marked tells whether the
document holds the item, also when its passages stand in another order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore import storage
from encore.llm.text import SHINGLE_WORDS, chunks, shingles, word_hashes

#: Share of an item's words that a document must cover to count as containing it.
COVERAGE = 0.6
#: Benchmark seeds are sent to every executor up to this many (about 30 MB), and shuffled beyond.
BROADCAST_SEEDS = 1_000_000

_SEEDS = "id {}, n_words int, seed long, at int"


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every run of five words with its position; shorter texts give one run."""
    for batch in batches:
        for chunk in chunks(batch.column(1)):
            hashes, first = word_hashes(chunk)
            seeds, offsets = shingles(hashes, first)
            n = np.diff(offsets)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(chunk.first, len(chunk)).take(pa.array(np.repeat(np.arange(len(chunk)), n))),
                 pa.array(np.repeat(np.diff(first), n).astype(np.int32)), pa.array(seeds.view(np.int64)),
                 pa.array((np.arange(len(seeds)) - np.repeat(offsets[:-1], n)).astype(np.int32))],
                names=["id", "n_words", "seed", "at"],
            )


def seeds(texts: DataFrame, key: str, text: str = "text") -> DataFrame:
    rows = texts.select(F.col(key), F.col(text))
    return rows.mapInArrow(_seeds, _SEEDS.format(rows.dtypes[0][1]))


def tile(at: np.ndarray, item_at: np.ndarray, n_words: int, seed_words: int = SHINGLE_WORDS) -> tuple[int, int]:
    """(words of the item that tiles cover, number of tiles) from the positions of shared seeds."""
    order = np.lexsort((at, item_at - at))
    a, b = at[order], item_at[order]
    new = np.flatnonzero(np.diff(a, prepend=-9) != 1) if len(a) else np.zeros(0, int)
    new = np.union1d(new, np.flatnonzero(np.diff(b - a, prepend=b[0] - a[0] if len(a) else 0)))
    lengths = np.diff(np.append(new, len(a))) + seed_words - 1
    matches = [(int(n), int(x), int(y)) for n, x, y in zip(lengths, a[new], b[new], strict=True)]
    used_doc: set[int] = set()
    used_item = np.zeros(n_words + seed_words, bool)
    tiles = 0
    by_length: dict[int, list[tuple[int, int]]] = {}
    for n, x, y in matches:
        by_length.setdefault(n, []).append((x, y))
    for n in range(int(max(lengths, default=0)), seed_words - 1, -1):
        for x, y in sorted(by_length.pop(n, ())):
            free = [not used_item[y + i] and x + i not in used_doc for i in range(n)]
            if all(free):
                used_item[y : y + n] = True
                used_doc.update(range(x, x + n))
                tiles += 1
                continue
            start = 0
            for i in range(n + 1):  # what earlier tiles left of this match waits for its own length
                if i == n or not free[i]:
                    if i - start >= seed_words:
                        by_length.setdefault(i - start, []).append((x + start, y + start))
                    start = i + 1
    return int(used_item[:n_words].sum()), tiles


def _tile_group(hits: pd.DataFrame) -> pd.DataFrame:
    n = int(hits["n_words"].iloc[0])
    covered, tiles = tile(hits["at"].to_numpy(), hits["item_at"].to_numpy(), n, min(n, SHINGLE_WORDS))
    return pd.DataFrame({"doc_id": hits["doc_id"].iloc[:1], "item_id": hits["item_id"].iloc[:1], "n_words": [n], "n_covered": [covered], "n_tiles": [tiles]})


def contaminated(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE, broadcast_seeds: int = BROADCAST_SEEDS) -> DataFrame:
    """(doc_id, item_id, n_words, n_covered, n_tiles, coverage) of every benchmark item that a document holds.

    An item counts from ``coverage`` of its words on. Words are compared with
    A-Z lower-cased. An item shorter than five words only matches a document
    that consists of it. Null and empty texts and rows without an id match
    nothing; repeated rows of either table count once.
    """
    spark = docs.sparkSession
    out = storage.new_run_dir(spark, "contamination")
    wanted = storage.write_table(
        seeds(benchmark.filter("item_id is not null"), "item_id").select(F.col("id").alias("item_id"), "n_words", "seed", F.col("at").alias("item_at")).distinct(), f"{out}/benchmark")
    small = wanted.count() <= broadcast_seeds
    found = seeds(docs.filter("doc_id is not null"), "doc_id").select(F.col("id").alias("doc_id"), "seed", "at")
    hits = found.join(F.broadcast(wanted) if small else wanted, "seed")
    hits = storage.write_table(hits.select("doc_id", "item_id", "n_words", "at", "item_at"), f"{out}/hits")
    # Each shared seed covers five words at most, so pairs with too few seeds are out.
    shared = hits.groupBy("doc_id", "item_id").agg(F.count_distinct("item_at").alias("_seeds"), F.first("n_words").alias("_words"))
    likely = shared.filter(F.col("_seeds") * SHINGLE_WORDS >= F.col("_words") * coverage).select("doc_id", "item_id")
    hits = hits.join(likely, ["doc_id", "item_id"], "left_semi").distinct()
    types = dict(hits.dtypes)
    schema = f"doc_id {types['doc_id']}, item_id {types['item_id']}, n_words int, n_covered int, n_tiles int"
    tiled = hits.groupBy("doc_id", "item_id").applyInPandas(_tile_group, schema)
    return tiled.withColumn("coverage", F.col("n_covered") / F.col("n_words")).filter(F.col("coverage") >= coverage)
