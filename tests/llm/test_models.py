"""Language, quality, licences and personal data on small made-up rows, and held-out accuracy on the sample tables."""

import itertools
import random
import re
import textwrap

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from encore.llm import language, licences, personal_data, quality, queries


def test_language_of_held_out_documents(spark, sf001):
    found = queries.run_language_id(spark, sf001)
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    hits = found.filter("held_out").join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert hits > 0.97


def test_language_of_odd_texts(spark):
    rows = [("xx", "xo xo lixo"), ("yy", "umba yumba rumba"), (None, "umba"), ("xx", None)]
    model = language.fit(spark.createDataFrame(rows, "lang string, text string").withColumn("doc_id", F.monotonically_increasing_id()))
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "123 !?"), (4, "lixo"), (5, "yumba"), (5, "yumba"), (6, "é" * 300_000)], "doc_id long, text string")
    found = [(r["doc_id"], r["lang_pred"]) for r in language.identify(docs, model).orderBy("doc_id").collect()]
    assert found[:6] == [(1, "und"), (2, "und"), (3, "und"), (4, "xx"), (5, "yy"), (5, "yy")]
    nothing = language.fit(docs.filter("false").withColumn("lang", F.lit("xx")))
    assert {r["lang_pred"] for r in language.identify(docs, nothing).collect()} == {"und"}


def test_quality_separates_held_out_documents(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "quality")
    rows = queries.run_quality(spark, sf001).filter("held_out").join(labels, "doc_id").toPandas()
    good, bad = rows.score[rows.quality == 1], rows.score[rows.quality == 0]
    assert sum((g > b) + 0.5 * (g == b) for g in good for b in bad) / (len(good) * len(bad)) > 0.9


def test_quality_learns_from_labelled_texts_alone(spark):
    docs = spark.createDataFrame([(i, "plain words here" if i % 2 else "### $$$ ###") for i in range(200)] + [(200, None), (201, "unlabelled")], "doc_id long, text string")
    labels = docs.select("doc_id", F.when(F.col("doc_id") < 201, F.col("doc_id") % 2).alias("label"))
    model = quality.fit(docs, labels)
    scores = {r["doc_id"]: r["score"] for r in quality.score_quality(docs.filter("doc_id < 2"), model).collect()}
    assert scores[1] > 0.7 > 0.3 > scores[0]
    assert 0 <= quality.score_quality(docs, quality.fit(docs, labels.filter("false"))).first()["score"] <= 1


def test_quality_scores_every_text_the_same_in_any_batch(spark):
    model = quality.train(["plain words here"] * 20 + ["### $$$ ###"] * 20, quality.np.array([1.0] * 20 + [0.0] * 20), 0.5, epochs=3)
    texts = [None, "", "a", "plain words", "### $$$" * 400]
    alone = [quality.score_quality(spark.createDataFrame([(1, t)], "doc_id long, text string"), model).first()["score"] for t in texts]
    together = quality.score_quality(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1), model)
    assert [r["score"] for r in together.orderBy("doc_id").collect()] == alone
    assert alone[0] == alone[1] and all(0 <= s <= 1 for s in alone)


def test_licence_statements_are_told_from_prose(spark):
    prose = ["The river was high that spring.", "Nobody had a license to fish, she said.", "A general public meeting was held."]
    docs = [(1, "\n".join([*prose, "Released under the MIT License.", ""])), (2, "\n".join(prose)), (3, None), (4, "")]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    rows = licences.licence_statements(frame, licences.train(prose[:1] + prose[2:])).collect()
    assert [(r["doc_id"], r["paragraph"], r["family"]) for r in rows] == [(1, 3, "mit")]


def test_other_licences_are_no_known_family(spark):
    others = ["Licensed under the ISC License.", "Released under the zlib License.", "Licensed under the Acme Commercial License.", "Distributed under the terms of the Foo License 2.0.",
              "Licensed under the Eclipse Public License, version 2.0.", "Use of this source code is governed by a Foo-style license.", "Released under the Boost Software License.",
              "This file is subject to the Common Public License, version 1.0.", "SPDX-License-Identifier: ISC"]
    known = {"mit": "Licensed under the MIT license", "apache": "Distributed under the Apache License, Version 2.0.", "gpl": "Licensed under the GNU General Public License, version 2."}
    frame = spark.createDataFrame(list(enumerate([*others, *known.values(), None, ""])), "doc_id long, text string").withColumn("family", F.lit("clash"))
    prose = ["The river was high that spring.", "Nobody came to the meeting, she said.", "In the evening all of them went home by the old road."]
    model = licences.train(prose * 20)
    rows = licences.licence_statements(frame, model).orderBy("doc_id").collect()
    assert [(r["doc_id"], r["family"]) for r in rows] == [(len(others) + i, family) for i, family in enumerate(known)]
    assert licences.licence_statements(frame.limit(0), model).count() == 0


def test_wrapped_notices_and_licence_texts_are_found_whole(spark):
    prose = ["The river was high that spring.", "Nobody came to the meeting, she said.", "In the evening all of them went home by the old road."]
    notices = {
        "gpl": " * This program is free software: you can redistribute it and/or modify\n * it under the terms of the GNU General Public License as published by\n"
        " * the Free Software Foundation, either version 3 of the License, or\n * (at your option) any later version.",
        "mozilla": "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed with this\n"
        "file, You can obtain one at https://mozilla.org/MPL/2.0/.",
        "mit": "Released under the\nMIT License.",
        "bsd": "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:",
    }
    grant = next(t for t in licences.STATEMENTS["mit"] if t.startswith("Permission"))
    texts = [(f, n) for f, n in notices.items()] + [("mit", "\n".join(textwrap.wrap(grant, width))) for width in (20, 72, 1000)]
    docs = [(i, "\n".join([*prose, notice, *prose])) for i, (_, notice) in enumerate(texts)]
    docs.append((len(docs), "Released under the\n\nMIT License.\nLicensed under the MIT License.\nLicensed under the Apache License, Version 2.0."))
    rows = licences.licence_statements(spark.createDataFrame(docs, "doc_id long, text string"), licences.train(prose * 20)).collect()
    found = sorted((r["doc_id"], r["paragraph"], r["family"], r["statement"]) for r in rows)
    assert found[:-2] == [(i, 3, family, notice.strip()) for i, (family, notice) in enumerate(texts)]
    assert [r[1:3] for r in found[-2:]] == [(3, "mit"), (4, "apache")]


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _valid(kind, found):
    digits = [int(d) for d in re.sub("[^0-9]", "", found)]
    if kind == "ip":
        return all(int(p) <= 255 for p in found.split("."))
    if kind == "card":
        total = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
        return 13 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_pattern_spans_equal_plain_searches():
    # Made-up fragments: a test card number, documentation addresses and phone digits.
    parts = ["@", "a", ".", "b@c.d", "1", "255", "256", "4111111111111111", "-", " ", "+", "(", ")", "+49 30 1234567", "é", "%", "1.2.3.4", "\n"]
    rng = random.Random(5)
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 14)))
        plain = {k: [m.span() for m in re.finditer(p, text) if _valid(k, m[0])] for k, p in PLAIN.items()}
        assert personal_data.pattern_spans(text) == plain


def test_field_adds_what_no_pattern_finds():
    # Made-up texts with fictional numbers.
    texts = ["please call 555-0123 today", "it was 1987 and page 12 of 300", "mail a@b.example now", ""]
    found = personal_data.find_spans(texts)
    assert found[0][0]["phone"] == [] and found[0][1]["phone"] == [(12, 20)]
    assert not any(found[1][1].values()) and found[2][1]["email"] == [(5, 16)]


# Made-up sentences that the field does not learn from, with fictional data in braces.
HELD_OUT = """
Please call {phone:555-0161} before noon.
You can phone me at {phone:555-0127}, or come by.
Her office number is {phone:(040) 555-0188} as far as I know.
Dial {phone:0800 555 0141} for a taxi.
My mobile is {phone:0170/5550136} now.
Tel. {phone:555-0104}, ask for Maria.
Fax {phone:030-5550172} or write a letter.
We ring {phone:555.0129} every week.
Mail {email:peter(at)example.org} about it.
Contact {email:lena[at]example.net} if it breaks.
Write to {email:sam@devbox} today.
Ask {email:nora at example dot com} for the key.
The email of Ben is {email:ben@intranet} since May.
The server {ip:10.20.x.x} is blocked.
His ip was {ip:192.168.12.x} last night.
They moved host {ip:2001:db8::42} in March.
My card {card:4000-99XX-XXXX-4321} was lost.
The visa {card:5100-****-****-0077} expired.
Call 1968 what you like, it was a wild year.
They phone 12 people a day.
In 1954 the number of 300 workers fell by half.
A mobile home costs 45000 or more.
The server of 2009 had 16 cores.
Visa rules changed in 2011 and 2014.
Write 20 lines on page 7.
She wrote version 2.4.1 of the text.
The card game of 1890 needs 52 cards.
He was at home at 10:15 on 2020-03-01.
Contact sports in 1996 drew 1,200 fans.
Between 1939 and 1945 nobody rang the 8 bells.
The host served 120 guests at 19:00.
Order 4711 was sent to 3 shops.
"""


def test_field_on_sentences_it_has_not_seen():
    found = expected = right = 0
    for line in HELD_OUT.strip().splitlines():
        text, gold = "", set()
        for part in re.split(r"(\{[^}]*\})", line):
            kind, _, value = part[1:-1].partition(":") if part.startswith("{") else ("", "", part)
            if kind:
                gold.add((kind, len(text), len(text) + len(value)))
            text += value
        spans = {(kind, *span) for kind, own in personal_data.find_spans([text])[0][1].items() for span in own}
        found, expected, right = found + len(spans), expected + len(gold), right + len(spans & gold)
    assert right / found >= 0.9 and right / expected >= 0.85


def test_years_after_cue_words_and_spelled_out_addresses():
    texts = ["call 1987 a good year", "phone 2019 was the year", "the ip address is 192.168.7.x", "anna(at)example.org", "x" * 70 + " call " + " " * 40 + "555-0123"]
    kinds = [{k: [t[a:b] for a, b in v] for k, v in found.items() if v} for t, (_, found) in zip(texts, personal_data.find_spans(texts), strict=True)]
    assert kinds == [{}, {}, {"ip": ["192.168.7.x"]}, {"email": ["anna(at)example.org"]}, {"phone": ["555-0123"]}]


def test_viterbi_equals_all_paths():
    rng = np.random.default_rng(3)
    moves = rng.normal(size=(3, 3))
    scores = [rng.normal(size=(n, 3)) for n in (1, 5, 3, 6, 1, 2)]
    total = lambda own, path: sum(own[i, k] for i, k in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:]))
    for own, path in zip(scores, personal_data.viterbi(scores, moves), strict=True):
        assert tuple(path) == max(itertools.product(range(3), repeat=len(own)), key=lambda p: total(own, p))


def test_personal_data_of_odd_tables(spark):
    docs = spark.createDataFrame([(1, None), (1, None), (None, "call 555-0123"), (2, "1 " * 30_000)], "doc_id long, text string").withColumn("spans", F.lit(3))
    rows = personal_data.personal_spans(docs).collect()
    assert sorted(r["spans"] for r in rows) == ["", "", "", "phone:5:13"]
    assert personal_data.personal_spans(docs.limit(0)).count() == 0


def test_masking_keeps_the_rest(spark):
    rows = spark.createDataFrame([(1, "é a@b.example, 192.0.2.7!"), (2, None), (3, "")], "doc_id long, text string")
    got = [r[0] for r in rows.orderBy("doc_id").select(personal_data.masked("text")).collect()]
    assert got == ["é <email>, <ip>!", None, ""]


def test_empty_columns_give_empty_results():
    assert personal_data.find_spans([]) == [] and list(licences.chunks(pa.array([], pa.string()))) == []
