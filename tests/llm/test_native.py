"""Fingerprints, URL verdicts, source mixing and the whole pipeline."""

import hashlib
import os
import sys

import pytest
from pyspark.sql import functions as F

from encore.llm import fingerprints, mixing, queries, url_trust

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))


@pytest.mark.parametrize("n", [0, 1, 2, 57])
def test_next_document_is_found_across_parts(spark, n):
    docs = spark.createDataFrame([(i * 7, f"t{i}") for i in range(n)], "doc_id long, text string").repartition(3)
    found = {r["doc_id"]: r["next_text"] for r in fingerprints.with_next(docs, ["text"]).collect()}
    assert found == {i * 7: f"t{(i + 1) % n}" for i in range(n)}


def test_fingerprint_query_edits_and_compares(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").orderBy("doc_id").collect()
    rows = queries.run_fingerprints(spark, sf0001).orderBy("doc_id").collect()
    by_text = {}
    for i, r in enumerate(rows):
        text, other = docs[i]["text"], docs[(i + 1) % len(docs)]["text"]
        half = len(text) // 2
        assert r["edited_sha256"] == hashlib.sha256((text[: len(text) - half] + other[:half]).encode()).hexdigest()
        assert by_text.setdefault(text, r["fingerprint"]) == r["fingerprint"]
    assert sum(r["near_edited"] for r in rows) > 20 * sum(r["near_next"] for r in rows)


def test_a_long_text_contains_the_short_one(spark):
    short = " ".join(f"w{i}" for i in range(400))
    long = short + " " + " ".join(f"v{i}" for i in range(4000))
    row = spark.createDataFrame([(short, long, "", None)], "a string, b string, c string, d string")
    a, b, c, d = (fingerprints.fingerprint(F.col(x)) for x in "abcd")
    got = row.select(fingerprints.containment(a, b), fingerprints.containment(a, c), fingerprints.containment(c, d), F.size(fingerprints.merged([a, b])) == F.size(b)).first()
    assert got[0] > 0.9 and got[1] == 0 and got[2] == 1 and got[3]


@pytest.mark.parametrize("url,host,path,rule,verdict", [
    ("http://Www.Example.COM/en/1?q", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
    ("http://a.example.com/en/", "a.example.com", "/en/", "example.com/en/", "block"),
    ("http://example.com", "example.com", "", None, None),
    ("x://net/fr/#a", "net", "/fr/", "net/fr/", "block"),
    ("http://badnet/fr/", "badnet", "/fr/", None, None),
    ("a://b://c/d", "b:", "//c/d", None, None),
    ("no scheme", "", "", None, None),
    (None, "", "", None, None),
])
def test_url_rules(spark, url, host, path, rule, verdict):
    h, p = url_trust.url_host(F.col("url")), url_trust.url_path(F.col("url"))
    row = spark.createDataFrame([(url,)], "url string").select(h.alias("h"), p.alias("p"), url_trust.matching_rule(h, p, queries.URL_RULES).alias("r")).first()
    assert (row["h"], row["p"]) == (host, path)
    assert (row["r"] and tuple(row["r"])) == (rule and (rule, verdict))


def test_distrust_flows_back_to_those_who_link(spark):
    page = lambda i, host, *links: (i, f"http://{host}/x", "".join(f'<a href="http://{x}/y">z</a>' for x in links))
    rows = [page(1, "bad.test"), page(2, "fan.example", "bad.test"), page(3, "good.test", "friend.example"), page(4, "friend.example"), page(5, "alone.example"), (6, None, None)]
    rules = [url_trust.Rule("bad.test", "/", "block"), url_trust.Rule("good.test", "/", "allow")]
    found = url_trust.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), rules)
    assert {r["page_id"]: r["verdict"] for r in found.collect()} == {1: "block", 2: "block", 3: "allow", 4: "allow", 5: "allow", 6: "allow"}


def test_distrust_stays_with_the_host_that_earned_it(spark):
    urls = ["http://mixed.shared.test/es/1", *[f"http://mixed.shared.test/en/{i}" for i in range(3)], "http://sibling.shared.test/en/", "http://shared.test/en/"]
    urls += [*[f"http://mostly.shared.test/es/{i}" for i in range(3)], "http://mostly.shared.test/en/", "http://below.mostly.shared.test/en/"]
    pages = spark.createDataFrame([(i, u, "") for i, u in enumerate(urls)], "page_id long, url string, html string")
    found = url_trust.judge_urls(pages, [url_trust.Rule("test", "/es/", "block")]).collect()
    blocked = {urls[r["page_id"]] for r in found if r["verdict"] == "block" and r["rule"] is None}
    assert blocked == {"http://mostly.shared.test/en/", "http://below.mostly.shared.test/en/"}


def test_many_hosts_that_link_to_a_blocked_one_are_all_blocked(spark):
    rows = [(0, "http://bad.test/", "")] + [(i, f"http://fan{i}.example/", '<a href="http://bad.test/">z</a>') for i in range(1, 30)]
    found = url_trust.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), [url_trust.Rule("bad.test", "/", "block")])
    assert {r["verdict"] for r in found.collect()} == {"block"}


def _targets(sizes, weights=(1, 2, 3)):
    """Share by weight, cut what is above three times the source, and share the excess again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    full, total = set(), sum(sizes.values())
    while True:
        left = total - sum(3 * sizes[s] for s in full)
        share = {s: left * weight[s] / sum(weight[x] for x in names if x not in full) for s in names if s not in full}
        above = {s for s in share if share[s] > 3 * sizes[s]}
        if not above:
            return share | {s: 3.0 * sizes[s] for s in full}
        full |= above


def test_mix_meets_every_target(spark):
    rows = [(i, s, n) for i, (s, n) in enumerate([("a", 5), ("a", 0), ("b", 900), ("b", 40), ("c", 3), ("c", 3), (None, 60), (None, 1), ("d", 200)] * 9)]
    frame = spark.createDataFrame(rows, "doc_id long, source string, size long")
    found = mixing.mix_sources(frame).collect()
    assert sorted(map(tuple, found)) == sorted(map(tuple, mixing.mix_sources(frame.repartition(7)).collect()))
    sizes, taken = {}, {}
    for r in found:
        sizes[r["source"]] = sizes.get(r["source"], 0) + r["size"]
        taken[r["source"]] = taken.get(r["source"], 0) + r["taken"]
        assert 0 <= r["taken"] <= 3 * r["size"]
    expected = _targets(sizes)
    for r in found:
        assert r["target"] == pytest.approx(expected[r["source"]]) and abs(taken[r["source"]] - r["target"]) <= 1


def test_mix_of_nothing_and_word_counts(spark):
    assert mixing.mix_sources(spark.createDataFrame([], "doc_id long, source string, size long")).count() == 0
    rows = spark.createDataFrame([(" a\tb\u00a0c \n",), (None,), ("",)], "text string")
    assert [r[0] for r in rows.coalesce(1).select(mixing.word_count("text")).collect()] == [2, 0, 0]


def test_pipeline_keeps_one_of_documents_that_share_four_fifths(spark, sf0001):
    import corpus_pipeline

    # 86 of 106 shingles are shared, or 84 of 108.
    words = lambda n, own, name: " ".join([f"w{n}_{i}" for i in range(100 - own)] + [f"{name}{n}_{i}" for i in range(own)])
    docs = [(4 * n + k, words(n + 100 * (k // 2), 10 + 2 * (k // 2), "ab"[k % 2])) for n in range(15) for k in range(4)]
    kept = corpus_pipeline.one_of_each(spark, spark.createDataFrame(docs, "doc_id long, text string"), sf0001)
    assert sorted(r["doc_id"] for r in kept.collect()) == [i for i, _ in docs if i % 4 != 1]


def test_pipeline_stages_keep_the_table(spark, sf0001):
    import corpus_pipeline

    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf0001)
        assert kept.columns == docs.columns
    mixed = corpus_pipeline.run(spark, sf0001)
    assert 0 < mixed.count() < docs.count() and mixed.filter("taken <= 0").count() == 0
