"""Text quality by a small convolutional network over bytes, in NumPy.

Learned filters slide over the bytes of overlapping chunks that cover the
whole document. Each chunk keeps every filter's highest response; their mean
and their maximum over all chunks feed one logistic output.

A filter adds a learned value for the byte at each of its positions. For
scoring, the values of two neighbouring positions are added up in advance for
every pair of bytes, which halves the look-ups.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore import storage
from encore.llm.text import chunks

FILTERS = 8
WIDTH = 6
CHUNK = 256
STEP = 192
#: Labelled documents that the network learns from, half of each label, chosen by a hash of doc_id.
SAMPLE_TEXTS = 1600
EPOCHS = 10
#: Of a longer training text, this many chunks are learned from, evenly spaced. Scores always use all.
TRAINING_CHUNKS = 24


@dataclass(frozen=True)
class QualityModel:
    """``filters``: position by byte by filter; ``output``: weights of means, maxima and a constant."""

    filters: np.ndarray
    output: np.ndarray


def _chunk_starts(length: int) -> np.ndarray:
    """Starts of chunks that together cover ``length`` bytes; the last one ends with the text."""
    starts = np.arange(0, max(1, length - CHUNK + STEP), STEP)
    return np.minimum(starts, max(0, length - CHUNK))


def _as_chunks(text: bytes) -> np.ndarray:
    data = np.frombuffer(text.ljust(CHUNK + WIDTH, b" ") + b" " * WIDTH, np.uint8)
    starts = _chunk_starts(len(text))
    if len(starts) > TRAINING_CHUNKS:
        starts = starts[np.linspace(0, len(starts) - 1, TRAINING_CHUNKS).astype(int)]
    return data[starts[:, None] + np.arange(CHUNK + WIDTH - 1)]


def train(texts: list[str], labels: np.ndarray, prior: float, epochs: int = EPOCHS, rate: float = 0.02, seed: int = 3) -> QualityModel:
    """Fit the network by Adam on the texts; ``prior`` is the share of label 1 that scores should assume.

    Without texts, the network stays untrained and leans on ``prior`` alone.
    """
    rng = np.random.default_rng(seed)
    filters = rng.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32)
    output = np.concatenate([rng.normal(0, 0.1, 2 * FILTERS), [0.0]])
    parts = [_as_chunks(t.encode("utf-8", "replace")) for t in texts]
    state = [np.zeros_like(filters), np.zeros_like(filters), np.zeros_like(output), np.zeros_like(output)]
    step = 0
    for _ in range(epochs if parts else 0):
        order = rng.permutation(len(parts))
        for some in np.array_split(order, max(1, len(order) // 64)):
            step += 1
            x = np.concatenate([parts[i] for i in some])
            first = np.concatenate([[0], np.cumsum([len(parts[i]) for i in some])])
            n = np.diff(first)
            response = sum(filters[w][x[:, w : w + CHUNK]] for w in range(WIDTH))
            at = response.argmax(1)
            best = np.tanh(np.take_along_axis(response, at[:, None], 1)[:, 0] / 2)
            mean = np.add.reduceat(best, first[:-1]) / n[:, None]
            peak = np.maximum.reduceat(best, first[:-1])
            inputs = np.concatenate([mean, peak, np.ones((len(some), 1))], 1)
            miss = (1 / (1 + np.exp(-inputs @ output)) - labels[some]) / len(some)
            owner = np.repeat(np.arange(len(some)), n)
            to_best = (miss[:, None] * output[:FILTERS] / n[:, None])[owner] + (miss[:, None] * output[FILTERS:-1])[owner] * (best == peak[owner])
            to_best *= (1 - best**2) / 2
            grads = [np.zeros_like(filters), inputs.T @ miss + 1e-4 * output]
            rows, kind = np.arange(len(x))[:, None], np.arange(FILTERS)[None]
            for w in range(WIDTH):
                np.add.at(grads[0][w], (x[rows, at + w], kind), to_best)
            for k, value in enumerate((filters, output)):
                m, v = state[2 * k], state[2 * k + 1]
                m += 0.1 * (grads[k] - m)
                v += 0.01 * (grads[k] ** 2 - v)
                value -= (rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)).astype(value.dtype)
    share = min(max(float(labels.mean()) if len(labels) else 0.5, 1e-3), 1 - 1e-3)
    prior = min(max(prior, 1e-3), 1 - 1e-3)
    output[-1] += np.log(prior / (1 - prior)) - np.log(share / (1 - share))
    return QualityModel(filters, output)


def fit(docs: DataFrame, labels: DataFrame, label: str = "label", sample: int = SAMPLE_TEXTS) -> QualityModel:
    """Learn from the texts of ``docs`` that ``labels`` (doc_id, ``label``) marks 0 or 1, on at most about ``sample`` of them.

    The chosen ids are written first: Spark then knows how few they are, and
    shuffles no texts to find theirs. Null texts and labels teach nothing.
    """
    rows = labels.filter(F.col(label).isin(0, 1)).select("doc_id", F.col(label).alias("label"))
    totals = {r["label"]: r["n"] for r in rows.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    share = F.when(F.col("label") == 1, sample / 2 / max(1, totals.get(1, 0))).otherwise(sample / 2 / max(1, totals.get(0, 0)))
    chosen = rows.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003).repartition(1)
    chosen = storage.write_table(chosen, f"{storage.new_run_dir(docs.sparkSession, 'quality_sample')}/labels")
    picked = docs.select("doc_id", "text").filter(F.col("text").isNotNull()).join(chosen, "doc_id").toPandas().sort_values("doc_id")
    return train(list(picked["text"]), picked["label"].to_numpy(float), totals.get(1, 0) / max(1, sum(totals.values())))


@lru_cache(maxsize=2)
def _pair_tables(pickled: bytes) -> tuple[list[np.ndarray], np.ndarray]:
    model: QualityModel = pickle.loads(pickled)
    pairs = [(model.filters[w][:, None] + model.filters[w + 1][None]).reshape(1 << 16, FILTERS) for w in range(0, WIDTH, 2)]
    return pairs, model.output


def _scorer(pickled: bytes):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, output = _pair_tables(pickled)
        for batch in batches:
            scores = []
            for chunk in chunks(batch.column("text"), 1 << 20):
                lengths = np.maximum(np.diff(chunk.offsets) - 1, 0)
                # Every text gets room for a whole chunk and the filters' width, filled with spaces.
                room = np.maximum(lengths, CHUNK) + WIDTH
                first = np.concatenate([[0], np.cumsum(room)])
                data = np.full(first[-1] + WIDTH, 32, np.uint8)
                inside = np.ones(len(chunk.data), bool)
                inside[chunk.offsets[1:] - 1] = False
                data[np.arange(len(chunk.data))[inside] + np.repeat(first[:-1] - chunk.offsets[:-1], lengths)] = chunk.data[inside]
                pair = data[:-1].astype(np.uint16) << 8 | data[1:]
                n = first[-1]
                response = tables[0][pair[:n]]
                for k in range(1, len(tables)):
                    response += tables[k][pair[2 * k : n + 2 * k]]
                starts = [_chunk_starts(int(length)) for length in lengths]
                counts = np.array([len(s) for s in starts])
                begin = np.concatenate(starts) + np.repeat(first[:-1], counts)
                edges = np.stack([begin, begin + CHUNK], 1).reshape(-1)
                best = np.tanh(np.maximum.reduceat(response, edges)[::2] / 2)
                at = np.concatenate([[0], np.cumsum(counts)])[:-1]
                inputs = np.concatenate([np.add.reduceat(best, at) / counts[:, None], np.maximum.reduceat(best, at)], 1)
                scores.append(1 / (1 + np.exp(-(inputs @ output[:-1] + output[-1]))))
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(i) for i in range(batch.num_columns - 1)], pa.array(np.concatenate(scores or [np.zeros(0)]), pa.float64())],
                names=[*batch.schema.names[:-1], "score"],
            )

    return score


def score_quality(docs: DataFrame, model: QualityModel, also: dict[str, Column] | None = None) -> DataFrame:
    """(doc_id, ``also``..., score) for every whole text: how likely its label is 1.

    A null or empty text is scored like one of spaces. Repeated rows are scored each.
    """
    rows = docs.select("doc_id", *[c.alias(k) for k, c in (also or {}).items()], F.col("text").alias("text"))
    return rows.mapInArrow(_scorer(pickle.dumps(model)), rows.drop("text").withColumn("score", F.lit(0.0)).schema)
