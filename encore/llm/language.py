"""Language identification by prediction by partial matching.

Each language has a byte context tree up to three bytes deep. A byte's cost
is its code length in the deepest known context; a byte never seen there
pays the escape probability (method C: distinct successors over total plus
distinct) and is looked up one context shorter, down to a uniform code. The
language that codes the whole text in the fewest bits wins.

All code lengths are resolved when the model is built, because its counts
are frozen. Scoring a text is then one lookup per byte.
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

from encore.llm.text import chunks, sum_by_text

#: About so many training texts are taken of each language, chosen by a hash of doc_id.
SAMPLE_TEXTS = 400
#: Contexts of three bytes seen less often than this leave their bytes to shorter ones.
MIN_CONTEXT = 16
UNKNOWN = "und"

_GRAM = "language string, gram long, n long"


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the four-byte runs of each language's texts, each text led in by three zero bytes."""
    for batch in batches:
        langs = np.array(batch.column("language").to_pylist(), object)
        for chunk in chunks(batch.column("text")):
            own = langs[chunk.first : chunk.first + len(chunk)]
            for lang in sorted(set(own)):
                texts = [chunk.data[chunk.offsets[i] : chunk.offsets[i + 1] - 1] for i in np.flatnonzero(own == lang)]
                lead = np.zeros(3, np.uint8)
                flat = np.concatenate([x for t in texts for x in (lead, t)]).astype(np.int64)
                grams = flat[:-3] << 24 | flat[1:-2] << 16 | flat[2:-1] << 8 | flat[3:]
                grams, n = np.unique(grams[flat[3:] > 0], return_counts=True)
                yield pa.RecordBatch.from_pydict({"language": [lang] * len(grams), "gram": grams, "n": n})


@dataclass(frozen=True)
class LanguageModel:
    """Four-byte counts of every language: all that the context trees hold."""

    languages: tuple[str, ...]
    grams: np.ndarray
    counts: np.ndarray


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", sample: int = SAMPLE_TEXTS) -> LanguageModel:
    """Count byte contexts on about ``sample`` texts of each language.

    Rows without text or language are ignored. The bound keeps the model and
    its fitting time the same however large the corpus is.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("language"), F.xxhash64(F.col(key)).alias("h"))
    rows = rows.filter("text is not null and language is not null")
    totals = {r["language"]: r["n"] for r in rows.groupBy("language").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not totals:
        return LanguageModel((), np.zeros(0, np.int64), np.zeros((0, 0)))
    share = F.coalesce(*[F.when(F.col("language") == k, F.lit(min(1.0, sample / n))) for k, n in sorted(totals.items())])
    picked = rows.filter((F.pmod("h", F.lit(1_000_003)) / 1_000_003.0 < share) | (share >= 1)).select("language", "text")
    found = picked.mapInArrow(_gram_counts, _GRAM).groupBy("language", "gram").agg(F.sum("n").alias("n")).toPandas()
    languages = tuple(sorted(found["language"].unique()))
    grams, row = np.unique(found["gram"].to_numpy(np.int64), return_inverse=True)
    counts = np.zeros((len(grams), len(languages)))
    counts[row, found["language"].map({k: i for i, k in enumerate(languages)}).to_numpy(int)] = found["n"]
    return LanguageModel(languages, grams, counts)


@lru_cache(maxsize=2)
def _tables(pickled: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(symbol of each byte, context of each three symbols, cost in bits by context and symbol)."""
    model: LanguageModel = pickle.loads(pickled)
    chain = [(model.grams >> s) & 255 for s in (24, 16, 8, 0)]
    seen = np.unique(np.concatenate([chain[3], [0, 32]]))
    symbol = np.zeros(256, np.int64)
    symbol[seen] = np.arange(1, len(seen) + 1)
    size, langs = len(seen) + 1, len(model.languages)
    a, b, c, d = (symbol[x] for x in chain)

    def level(context, successor, counts, shorter, shorter_row):
        """Each context's costs; ``shorter[shorter_row]`` are those that its escapes lead to."""
        ids, at, row = np.unique(context, return_index=True, return_inverse=True)
        n = np.zeros((len(ids), size, langs))
        np.add.at(n, (row, successor), counts)
        total, kinds = n.sum(1, keepdims=True), (n > 0).sum(1, keepdims=True)
        with np.errstate(divide="ignore", invalid="ignore"):
            own = -np.log2(n / (total + kinds))
            escape = np.where(total > 0, -np.log2(kinds / (total + kinds)), 0.0)
        return ids, np.where(n > 0, own, escape + shorter[shorter_row[at]]), row

    uniform = np.full((1, size, langs), np.log2(256.0))
    _, zero, row = level(np.zeros_like(d), d, model.counts, uniform, np.zeros_like(d))
    one_ids, one, row = level(c, d, model.counts, zero, row)
    two_ids, two, row = level(b * size + c, d, model.counts, one, row)
    three = (a * size + b) * size + c
    _, of = np.unique(three, return_inverse=True)
    often = np.bincount(of, model.counts.sum(1))[of] >= MIN_CONTEXT
    three_ids, deep, _ = level(three[often], d[often], model.counts[often], two, row[often])

    context = np.zeros((size, size, size), np.int32)
    context[:, :, one_ids] = 1 + np.arange(len(one_ids))
    context[:, two_ids // size, two_ids % size] = 1 + len(one_ids) + np.arange(len(two_ids))
    context.reshape(-1)[three_ids] = 1 + len(one_ids) + len(two_ids) + np.arange(len(three_ids))
    costs = np.concatenate([zero, one, two, deep]).astype(np.float32)
    return symbol.astype(np.int32), context, costs.reshape(-1, langs)


def _scorer(pickled: bytes, languages: tuple[str, ...]):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbol, context, costs = _tables(pickled)
        size = len(context)
        for batch in batches:
            texts, best, sure = batch.column("text"), [], []
            for chunk in chunks(texts):
                s = symbol[chunk.data]
                back = []
                for k in (3, 2, 1):
                    before = np.concatenate([np.zeros(k, np.int32), s])[: len(s)]
                    for j in range(k):
                        before[np.minimum(chunk.offsets[:-1] + j, len(s) - 1)] = symbol[0]
                    back.append(before)
                node = context.reshape(-1)[(back[0] * size + back[1]) * size + back[2]]
                bits = sum_by_text(costs[node * size + s], chunk.offsets).astype(np.float64)
                lead = bits - bits.min(1, keepdims=True)
                best.append(bits.argmin(1))
                sure.append(1 / np.exp2(-np.minimum(lead, 1000)).sum(1))
            known = np.array([x is True for x in batch.column("has_letter").to_pylist()], bool)
            pred = np.array(languages, object)[np.concatenate(best)] if best else np.zeros(0, object)
            sure = np.concatenate(sure) if sure else np.zeros(0)
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(i) for i in range(batch.num_columns - 2)],
                 pa.array(np.where(known, pred, UNKNOWN), pa.string()), pa.array(np.where(known, sure, 0.0), pa.float64())],
                names=[*batch.schema.names[:-2], "lang_pred", "score"],
            )

    return score


def identify(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text", also: dict[str, Column] | None = None) -> DataFrame:
    """The predicted language of every whole text, as (key, ``also``..., lang_pred, score).

    ``score`` is the winner's share of the probability that all languages
    give the text. A null text, or one without a letter, is ``und`` with score 0,
    and so is every text if the model has learned no language. Repeated rows
    are scored each; ties go to the language first in code-point order.
    """
    also = also or {}
    rows = docs.select(F.col(key), *[c.alias(k) for k, c in also.items()], F.col(text).alias("text"), F.col(text).rlike(r"\p{L}").alias("has_letter"))
    head = rows.drop("text", "has_letter")
    if not model.languages:
        return head.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    schema = head.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    return rows.mapInArrow(_scorer(pickle.dumps(model), model.languages), schema)
