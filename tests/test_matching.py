"""Title dictionary and the exact and fuzzy title joins."""

from __future__ import annotations

import random

import numpy as np
import pytest

from encore.functions.similarity import lcs_length_table, lcs_of_pairs, letter_masks
from encore.operators import matching, titles
from encore.sources.schemas import CATALOG_RAW, LISTENERS
from encore.spec import FEATURES


def _keys(spark, values):
    return spark.createDataFrame([(v,) for v in values], "title_key string")


def _token_sort(text: str) -> str:
    return " ".join(sorted(text.split()))


def brute_force_best(candidate: str, keys: list[str], threshold: int = 80):
    """Score against every key: the definition the pruned join must reproduce."""
    best = None
    a = _token_sort(candidate)
    for key in keys:
        b = _token_sort(key)
        total = len(a) + len(b)
        if total == 0:
            continue
        lcs = lcs_length_table(a, b)
        if 200 * lcs >= threshold * total:
            score = 200 * lcs / total
            if best is None or score > best[1] or (score == best[1] and key < best[0]):
                best = (key, score)
    return best


def _best(spark, candidates, keys):
    return {r["title_key"]: (r["matched_key"], r["match_score"])
            for r in matching.best_fuzzy_keys(_keys(spark, candidates), _keys(spark, keys)).collect()}


def test_fuzzy_examples(spark):
    got = _best(spark, ["moon blue", "blue mon", "zzzz"], ["blue moon"])
    assert got["moon blue"] == ("blue moon", 100.0)
    assert got["blue mon"][0] == "blue moon" and got["blue mon"][1] == pytest.approx(94.1176470588)
    assert "zzzz" not in got
    assert _best(spark, ["abcd"], ["abcdef"]) == {"abcd": ("abcdef", 80.0)}
    assert _best(spark, ["abcd"], ["abcx"]) == {}
    assert _best(spark, ["abcde"], ["abcdy", "abcdx"]) == {"abcde": ("abcdx", 80.0)}


@pytest.mark.parametrize("seed,block", [(1, 2048), (2, 2048), (3, 20)])
def test_pruned_fuzzy_join_equals_brute_force(spark, seed, block, monkeypatch):
    monkeypatch.setattr(matching, "BLOCK", block)
    rng = random.Random(seed)

    def word():
        return "".join(rng.choice("abcdeş日") for _ in range(rng.randint(1, 5)))

    def title():
        return " ".join(word() for _ in range(rng.randint(1, 3)))

    # Long titles repeat letters more often than the quick comparison has levels for.
    long = [" ".join(title() for _ in range(12)) for _ in range(5)]
    keys = sorted({title() for _ in range(250)} | {*long, "a" * 400, "日"})
    cands = sorted(({title() for _ in range(150)} | {t[:-20] for t in long} | {"a" * 390, "b" * 400}) - set(keys))
    got = {r["title_key"]: (r["matched_key"], r["match_score"])
           for r in matching.best_fuzzy_keys(_keys(spark, cands), _keys(spark, keys)).collect()}
    for cand in cands:
        want = brute_force_best(cand, keys)
        if want is None:
            assert cand not in got
        else:
            assert got[cand][0] == want[0]
            assert got[cand][1] == pytest.approx(want[1])


def test_rows_are_repeated_for_few_blocks(spark, monkeypatch):
    """A title is sent to one group per band and large block, not to one for every thousand titles of the other side."""
    rows = spark.sparkContext.accumulator(0)
    search = matching._best_of_blocks

    def counted(threshold):
        best = search(threshold)

        def count(candidates, dictionary):
            rows.add(len(candidates) + len(dictionary))
            return best(candidates, dictionary)

        return count

    monkeypatch.setattr(matching, "_best_of_blocks", counted)
    titles_of = spark.range(6000).selectExpr("substr(sha2(cast(id as string), 256), 1, 14) AS title_key")
    asked = spark.range(6000).selectExpr("substr(sha2(concat('other', id), 256), 1, 14) AS title_key")
    matching.best_fuzzy_keys(asked, titles_of).collect()
    assert 0 < rows.value <= 2 * 12000


def test_many_pairs_equal_single_comparisons():
    rng = np.random.default_rng(5)
    for m, n in ((3, 9), (64, 50), (65, 80), (200, 130)):
        a, b = rng.integers(0, 4, (20, m)), rng.integers(0, 4, (30, n))
        i, j = rng.integers(0, 20, 50), rng.integers(0, 30, 50)
        got = lcs_of_pairs(letter_masks(a, 4), i, b, j)
        text = ["".join("abcd"[x] for x in row) for row in (*a, *b)]
        assert got.tolist() == [lcs_length_table(text[x], text[20 + y]) for x, y in zip(i, j, strict=True)]


def test_letters_far_apart_are_skipped_only_where_they_cannot_matter():
    rng = np.random.default_rng(6)
    a = rng.integers(0, 4, (20, 300))
    b = np.array([np.delete(row, rng.choice(300, 40, replace=False)) for row in a])
    same, full = np.arange(20), lcs_of_pairs(letter_masks(a, 4), np.arange(20), b, np.arange(20))
    assert full.tolist() == [260] * 20
    assert lcs_of_pairs(letter_masks(a, 4), same, b, same, 40).tolist() == full.tolist()
    other = np.roll(same, 1)
    assert (lcs_of_pairs(letter_masks(a, 4), same, b, other, 40) <= lcs_of_pairs(letter_masks(a, 4), same, b, other)).all()


def test_long_titles_are_compared_in_smaller_groups(spark, monkeypatch):
    """One comparison of long titles takes long, so their groups must not hold as many as those of short ones."""
    pairs = spark.sparkContext.accumulator(0)
    search = matching._best_of_blocks

    def counted(threshold):
        best = search(threshold)

        def count(candidates, dictionary):
            pairs.add(len(candidates) * len(dictionary))
            assert len(candidates) <= 60 and len(dictionary) <= 60
            return best(candidates, dictionary)

        return count

    monkeypatch.setattr(matching, "BLOCK", 640)
    monkeypatch.setattr(matching, "_best_of_blocks", counted)
    long = "concat_ws('', transform(sequence(1, 4), i -> sha2(concat('{}', id, ' ', i), 256))) AS title_key"
    asked, offered = (spark.range(100).selectExpr(long.format(side)) for side in ("asked", "offered"))
    assert matching.best_fuzzy_keys(asked, offered).count() == 0
    assert pairs.value >= 100 * 100


def _catalog(spark, names):
    rows = [(i, n, "artist", "pop", *["0.5"] * len(FEATURES)) for i, n in enumerate(names)]
    return spark.createDataFrame(rows, CATALOG_RAW)


def _listener(spark, listener_id, names, email="x@example.com"):
    tracks = [None if n is None else {"name": n, "album": None, "artists": []} for n in names]
    row = (listener_id, email, "Name", [], tracks, [], None, None, None, None)
    return spark.createDataFrame([row], LISTENERS)


def test_dictionary_keeps_last_row_and_matches_use_its_title(spark):
    catalog = _catalog(spark, ["Home", "Home", "Home (Live)", None, "", "(Intro)"])
    dictionary = titles.title_dictionary(catalog)
    rows = {r["title_key"]: r for r in dictionary.collect()}
    assert set(rows) == {"home"}
    assert rows["home"]["track_name"] == "Home (Live)" and rows["home"]["n_rows"] == 3
    docs = _listener(spark, "L1", ["Home", "Home!", "  ", None, "Nothing Like It"])
    matched = matching.match_tracks(matching.listener_tracks(docs), dictionary)
    distinct = matching.distinct_matches(matched)
    d = distinct.collect()
    assert len(d) == 1 and d[0]["matched_count"] == 1 and d[0]["rank"] == 1 and d[0]["name"] == "Home"
    rows = matching.matched_catalog_rows(distinct, dictionary, catalog).collect()
    assert [r["track_id"] for r in rows] == [2]


def test_listener_tracks_drops_blanks_and_keeps_gaps(spark):
    docs = _listener(spark, "L1", ["  A  ", None, "\t", "B"], email=None)
    got = [(r["rank"], r["name"], r["email"]) for r in matching.listener_tracks(docs).orderBy("rank").collect()]
    assert got == [(1, "A", "Email bulunamadı"), (4, "B", "Email bulunamadı")]


def test_title_collisions_lists_lost_spellings(spark):
    catalog = _catalog(spark, ["Home", "home!", "HOME", "Other"])
    rows = titles.title_collisions(catalog).collect()
    assert len(rows) == 1
    assert rows[0]["kept_title"] == "HOME" and rows[0]["lost_titles"] == ["Home", "home!"] and rows[0]["n_titles"] == 3


def test_fuzzy_plan_has_no_cartesian_product(spark):
    cands = _keys(spark, ["abc", "abd"])
    plan = matching.best_fuzzy_keys(cands, _keys(spark, ["abce"]))._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_title_key_column_on_catalog(spark):
    catalog = _catalog(spark, ["Blue Moon (Live) [2011]!"])
    assert titles.normalize_titles(catalog).select("title_key").first()[0] == "blue moon"


def test_resolution_unmatched_and_coverage_reports(spark):
    catalog = _catalog(spark, ["Blue Moon", "River Song", "Home"])
    dictionary = titles.title_dictionary(catalog)
    docs = _listener(spark, "L1", ["Blue Moon", "blue mon", "(Intro)", "Nothing Like It", "Home", "  "])
    matched = matching.match_tracks(matching.listener_tracks(docs), dictionary)
    resolution = {r["title_key"]: (r["method"], r["matched_key"], r["match_score"], r["n_rows"])
                  for r in matching.title_resolution(matched).collect()}
    assert resolution["blue moon"] == ("exact", "blue moon", 100.0, 1)
    assert resolution["blue mon"][:2] == ("fuzzy", "blue moon")
    assert resolution["nothing like it"] == ("none", None, None, 1)
    assert "" not in resolution
    unmatched = {r["title_key"]: (r["n_listeners"], r["n_rows"], r["example_name"])
                 for r in matching.unmatched_titles(matched).collect()}
    assert unmatched == {"nothing like it": (1, 1, "Nothing Like It"), "": (1, 1, "(Intro)")}
    distinct = matching.distinct_matches(matched)
    coverage = matching.match_coverage(docs, matched, distinct).first()
    assert (coverage["n_tracks"], coverage["n_named"], coverage["n_exact"], coverage["n_fuzzy"],
            coverage["n_unmatched"], coverage["matched_count"]) == (6, 5, 2, 1, 2, 2)
