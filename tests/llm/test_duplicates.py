"""Near duplicates, repeated passages and benchmark items against brute force on small made-up rows."""

import hashlib
import os
import random
import re
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from encore.llm import contamination, near_duplicates, queries, repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string"


def _shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _components(docs):
    name = {i: i for i, _ in docs}
    sets = {i: _shingles(t) for i, t in docs}
    changed = True
    links = [(a, b) for a, b in combinations(sorted(sets), 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            if name[a] != name[b]:
                name[a] = name[b] = min(name[a], name[b])
                changed = True
    return name, sets


def test_near_duplicates_equal_all_pairs_comparison(spark):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(300)]
    base = [rng.choices(vocabulary, k=rng.randint(30, 400)) for _ in range(12)]
    docs = [(0, None), (1, ""), (2, " \t\n"), (3, "one two"), (4, "ONE  two"), (5, "one two three"), (6, "İstanbul é")]
    for n in range(7, 130):
        words = list(rng.choice(base))
        for _ in range(rng.choice([0, 0, 1, 1, 2, 3, 8])):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        docs.append((n, " ".join(words)))
    rng.shuffle(docs)
    frame = spark.createDataFrame(docs, DOCS).withColumn("component_id", F.lit("clash"))
    found = {r["doc_id"]: r for r in near_duplicates.near_duplicates(frame).collect()}
    names, sets = _components(docs)
    assert {i: r["component_id"] for i, r in found.items()} == names
    assert all(found[i]["n_shingles"] == len(s) and found[i]["kept"] == (names[i] == i) for i, s in sets.items())


def test_near_duplicates_of_no_documents(spark):
    assert near_duplicates.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def _cut(docs, length=100):
    seen, out = set(), {}
    for i, text in sorted(docs):
        data = (text or "").encode()
        gone = [False] * len(data)
        for at in range(len(data) - length + 1):
            piece = data[at : at + length]
            if piece in seen:
                gone[at : at + length] = [True] * length
            seen.add(piece)
        out[i] = (bytes(b for b, g in zip(data, gone, strict=True) if not g), sum(gone))
    return out


def test_removed_passages_equal_a_search_for_every_string(spark):
    rng = random.Random(8)
    blocks = ["".join(rng.choices("ab cé", k=rng.randint(60, 400))) for _ in range(8)]
    docs = [(0, None), (1, ""), (2, "short"), (3, "x" * 100), (4, "x" * 101), (5, "x" * 5000), (6, "ab" * 700)]
    docs += [(n, "".join(rng.choices(blocks + ["-", "?"], k=rng.randint(1, 9)))) for n in range(7, 60)]
    found = repeats.remove_repeats(spark.createDataFrame(docs, DOCS).repartition(5)).collect()
    expected = _cut(docs)
    assert len(found) == len(docs)
    for r in found:
        assert (bytes(r["kept"]), sum(s["end"] - s["start"] for s in r["removed"])) == expected[r["doc_id"]]


@pytest.mark.parametrize("surroundings", [1, 20])
def test_a_phrase_with_other_text_around_it_everywhere(spark, surroundings):
    rng = random.Random(9)
    letters = lambda n: "".join(rng.choices("abcdefgh é", k=n))
    phrase, passage = letters(60), letters(130)
    docs = [(n, letters(150) + rng.choice([phrase, passage, phrase + passage]) + letters(150)) for n in range(80)]
    found = repeats.remove_repeats(spark.createDataFrame(docs, DOCS).repartition(5), surroundings).collect()
    expected = _cut(docs)
    assert {r["doc_id"]: (bytes(r["kept"]), sum(s["end"] - s["start"] for s in r["removed"])) for r in found} == expected
    assert any(n for _, n in expected.values())


def test_single_passages_are_not_gathered(monkeypatch):
    monkeypatch.setattr(repeats, "first_passages", None)
    columns = [[5, 5, 5, 6], [b"anchor_1", b"anchor_1", b"anchor_2", b"anchor_1"], [3, 2, 9, 4], [0, 7, 1, 1]]
    batch = pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["anchor", "bytes", "doc_id", "start"])
    assert sorted(tuple(r.values()) for b in repeats._survivors(iter([batch])) for r in b.to_pylist()) == [(2, 7, 1), (4, 1, 1), (9, 1, 1)]


def test_repeats_query_gives_digests(spark, sf0001):
    row = queries.run_repeats(spark, sf0001).orderBy("doc_id").first()
    text = spark.read.parquet(os.path.join(sf0001, "documents.parquet")).filter(F.col("doc_id") == row["doc_id"]).first()["text"]
    assert row["n_bytes"] == len(text.encode()) and row["n_removed"] == 0
    assert row["kept_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_reordered_benchmark_passages_are_found(spark):
    item = [f"q{i}" for i in range(40)]
    prose = [f"p{i}" for i in range(60)]
    docs = [
        (1, " ".join(prose + item + prose)),
        (2, " ".join(item[20:] + prose + item[:20]).upper()),
        (3, " ".join(prose + item[:12])),
        (4, " ".join(prose)),
        (5, None),
        (6, ""),
        (7, "only four words here"),
        (8, "not only four words here"),
    ]
    items = [("a", " ".join(item)), ("b", "only four words here"), ("c", None), (None, " ".join(prose))]
    frames = spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id string, text string")
    expected = {(1, "a"): (40, 1), (2, "a"): (40, 2), (7, "b"): (4, 1)}
    for limit in (contamination.BROADCAST_SEEDS, 0):
        rows = contamination.contaminated(*frames, broadcast_seeds=limit).collect()
        assert {(r["doc_id"], r["item_id"]): (r["n_covered"], r["n_tiles"]) for r in rows} == expected
