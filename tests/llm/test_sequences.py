"""Fill-in-the-middle, repetitions and packing against plain versions on small made-up rows."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from encore.llm import packing, queries
from encore.llm.fill_in_middle import LineIndex, fill_in_middle, restored
from encore.llm.repetitions import Catchers, collapse_repetitions
from encore.llm.text import mix

DOCS = "doc_id long, text string"
LINE = re.compile(r"[^\n]*\n|[^\n]+")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [(0, None), (1, ""), (2, "\n"), (3, "one line"), (4, "\n\n\n"), (5, "İki\r\n🎵 satır\n"), (6, "with <P> inside\nand more"), (7, "a\n" * 5000 + "b"), (8, "word " * 9000), (None, "no\nid"), (5, "İki\r\n🎵 satır\n")]


def _rearranged(doc_id, text):
    text = text or ""
    lines = LINE.findall(text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return len(lines), "plain", None, None, text
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (lines[:a], lines[a:b], lines[b:]))
    if h[3] % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_rearranged_texts_equal_slices_between_lines(spark):
    rng = random.Random(2)
    docs = ODD + [(n, "".join(rng.choices("abç 😀\n\n", k=rng.randint(1, 400)))) for n in range(10, 150)]
    frame = spark.createDataFrame(docs, DOCS).withColumn("output", F.lit("clash")).withColumn("form", F.lit(1))
    rows = fill_in_middle(frame).withColumn("again", restored(F.col("output"), F.col("form"))).collect()
    found = sorted((str(r["doc_id"]), r["n"], r["form"], str(r["prefix_chars"]), str(r["middle_chars"]), r["output"], r["again"]) for r in rows)
    expected = []
    for doc_id, text in docs:
        n, form, prefix, middle, output = _rearranged(doc_id, text)
        expected.append((str(doc_id), n, form, str(prefix), str(middle), output, text or ""))
    assert found == sorted(expected)
    assert {f[2] for f in found} == {"plain", "psm", "spm"}
    assert {r["form"] for r in fill_in_middle(frame, rate=0).collect()} == {"plain"}


def test_a_line_index_knows_where_every_line_starts():
    text = "".join("x" * (i % 7) + "\n" for i in range(5000)) + "end"
    index, at = LineIndex(text), 0
    for i, line in enumerate(LINE.findall(text)):
        assert index.start_of(i) == at
        at += len(line)
    assert index.n == 5001 and index.start_of(5001) == len(text)


def _runs(words):
    """Every run by its definition: for each period, the stretches in which words that far apart agree."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = q
        while i < len(words):
            begin = i
            while i < len(words) and words[i] == words[i - q]:
                i += 1
            if i - begin + q >= max(6, 4 * q):
                found.setdefault((begin - q, i), q)
            i += 1
    return sorted(((a, b - a, q) for (a, b), q in found.items()), key=lambda r: (r[0], r[2]))


def _repeating_words(rng, size):
    words, letters = [], rng.choice([1, 2, 2, 3, 5])
    while len(words) < size:
        part = [f"w{rng.randrange(letters)}" for _ in range(rng.choice([1, 2, 3, 5, 7, 12, 20]))]
        words += (part * rng.choice([1, 1, 2, 5, 6]))[: rng.randint(1, 200)]
    return words


def test_catchers_find_the_same_runs_however_words_arrive():
    rng = random.Random(5)
    for _ in range(400):
        words = _repeating_words(rng, rng.choice([5, 30, 100, 300]))
        hashes = mix(np.array([int(w[1:]) + 7 for w in words], np.uint64))
        catchers, at = Catchers(len(words)), 0
        while at < len(words):
            step = rng.choice([1, 1, 2, 9, 40, 1000])
            catchers.append(hashes[at : at + step])
            at += step
        assert catchers.runs() == _runs(words)


def test_repetitions_equal_a_search_for_every_period(spark):
    rng = random.Random(6)
    docs = ODD + [(n, rng.choice([" ", "\t\n", "  "]).join(_repeating_words(rng, rng.randint(1, 300)))) for n in range(10, 200)]
    docs += [(300, "La la la la la la"), (301, "é é é é é"), (302, " x y x y x y x y "), (303, "\v\f")]
    frame = spark.createDataFrame(docs, DOCS).withColumn("runs", F.lit("clash")).repartition(3)
    found = sorted((str(r["doc_id"]), r["n_words"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in collapse_repetitions(frame).collect())
    expected = []
    for doc_id, text in docs:
        words = WORD.findall(text or "")
        # The one text of 9,000 equal words would take the plain search minutes.
        runs = [(0, 9000, 1)] if len(words) == 9000 else [(0, 5000, 1)] if len(words) == 5001 else _runs(words)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        expected.append((str(doc_id), len(words), runs, " ".join(w for i, w in enumerate(words) if i not in gone)))
    assert found == sorted(expected)


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def encode():
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return lambda text: [*plain.encode(text or "", add_special_tokens=False).ids, 0]


def _check_packing(rows, texts, encode, window):
    by_doc, by_sequence = {}, {}
    for r in rows:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"] > 0
        by_doc.setdefault(r["doc_id"], []).append((r["start"], ids, r["doc_tokens"]))
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert set(by_doc) == set(texts)
    for doc_id, pieces in by_doc.items():
        ids = []
        for start, piece, total in sorted(pieces):
            assert start == len(ids)
            ids += piece
        assert ids == encode(texts[doc_id]) and total == len(ids)
    for pieces in by_sequence.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end == window or (end < window and end & (end - 1) == 0)
    return by_sequence


def test_every_token_is_packed_once_and_sequences_are_full(spark, ranks, encode):
    rng = random.Random(7)
    texts = {i: t for i, t in ODD if i not in (None, 5)} | {9: "a marker <|endoftext|> in a text"}
    texts |= {n: " ".join(rng.choices(["the", "Ärger", "of", "1999", "\n\n", "run", "!?"], k=rng.randint(1, 300))) for n in range(20, 200)}
    frame = spark.createDataFrame(list(texts.items()), DOCS).withColumn("ids", F.lit("clash")).repartition(3)
    rows = packing.pack(frame, ranks, window=64).collect()
    _check_packing(rows, texts, encode, 64)
    assert packing.pack(frame.limit(0), ranks).count() == 0
    without = packing.pack(spark.createDataFrame([(None, "no id"), (None, None), (3, "twice"), (3, "twice")], DOCS), ranks)
    assert without.agg(F.sum("length")).first()[0] == len(encode("no id")) + 1 + 2 * len(encode("twice"))


def test_a_sequence_continues_from_shard_to_shard(spark, ranks, encode):
    texts = {n: f"text {n} " * (n % 40) for n in range(300)}
    frame = spark.createDataFrame(list(texts.items()), DOCS).coalesce(1)
    sequences = _check_packing(packing.pack(frame, ranks, window=256, shard_ids=700).collect(), texts, encode, 256)
    assert sum(max(a + n for a, n in pieces) < 256 for pieces in sequences.values()) <= 8


def test_related_documents_share_windows(spark, ranks):
    rng = random.Random(8)
    topics = [[f"{topic}{i}" for i in range(60)] for topic in ("music", "river", "engine", "bread")]
    docs = [(n, " ".join(rng.choices(topics[n % 4], k=60))) for n in range(400)]
    rng.shuffle(docs)
    rows = packing.pack(spark.createDataFrame(docs, DOCS).coalesce(1), ranks).withColumn("topic", F.col("doc_id") % 4)
    mixed = rows.groupBy("sequence_id").agg(F.count_distinct("topic").alias("topics"))
    assert mixed.filter("topics = 1").count() > 0.8 * mixed.count()


def test_queries_give_digests(spark, sf0001, encode):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(os.path.join(sf0001, "documents.parquet")).collect()}
    for r in queries.run_packing(spark, sf0001).collect():
        piece = np.array(encode(texts[r["doc_id"]])[r["start"] : r["start"] + r["length"]], "<u4")
        assert r["ids_crc32"] == zlib.crc32(piece.tobytes())
    for r in queries.run_fill_in_middle(spark, sf0001).collect():
        text = texts[r["doc_id"]] or ""
        assert r["restored_sha256"] == hashlib.sha256(text.encode()).hexdigest()
        assert r["output_sha256"] == hashlib.sha256(_rearranged(r["doc_id"], text)[4].encode()).hexdigest()
