"""Licence statements in documents, by a trained passage classifier.

A passage is a line or several lines in a row without a blank one between, so
that notices wrapped at any width are read whole. Its word pairs and single words, hashed to slots, feed a multinomial
logistic regression over licence families and "none". It learns from the
statements in :data:`STATEMENTS`, from damaged copies of them, and from
ordinary lines of a bounded sample of the corpus and notices of other licences. A probability is
calibrated by one temperature on copies kept aside. A predicted family counts
only if the passage also shares enough words with one of its statements, the
family's name among them where the statement has it. Of
passages that overlap, the one that holds most of a statement is reported.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.text import Chunk, chunks, mix, sum_by_text, word_hashes

#: How licences of each family are usually named in running text, their usual notices, and how their own texts begin.
STATEMENTS = {
    "apache": (
        "Licensed under the Apache License, Version 2.0.",
        "Distributed under the terms of the Apache License 2.0.",
        "SPDX-License-Identifier: Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    ),
    "bsd": (
        "Released under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license.",
        "SPDX-License-Identifier: BSD-3-Clause",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    ),
    "creative-commons": (
        "Licensed under CC BY 4.0.",
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
        "To view a copy of this license, visit http://creativecommons.org/licenses/by/4.0/ or send a letter to Creative Commons, PO Box 1866, Mountain View, CA 94042, USA.",
        "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of this Creative Commons Attribution 4.0 International Public License",
    ),
    "gpl": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software under the terms of the GNU General Public License, version 2 or later.",
        "Licensed under the GNU Lesser General Public License.",
        "SPDX-License-Identifier: GPL-3.0-only",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by "
        "the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
        "You should have received a copy of the GNU General Public License along with this program. If not, see <https://www.gnu.org/licenses/>.",
        "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
        "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
        "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    ),
    "mit": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "SPDX-License-Identifier: MIT",
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), '
        "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
        "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    "mozilla": (
        "This file is subject to the Mozilla Public License, version 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, "
        "You can obtain one at https://mozilla.org/MPL/2.0/.",
        "Mozilla Public License Version 2.0",
    ),
}
#: How a family's name shows in a text. A passage like a statement that has the name must have it too.
NAMES = {
    "apache": r"\bapache\b",
    "bsd": r"\bbsd\b",
    "creative-commons": r"\bcreative\s*commons\b|\bcc[ -]by\b",
    "gpl": r"\bgnu\b|\b[al]?gpl\b",
    "mit": r"\bmit\b",
    "mozilla": r"\bmozilla\b|\bmpl\b",
}
#: Licences of no known family. They teach "none", with made-up names in place of theirs too.
OTHER_LICENCES = (
    "ISC", "zlib", "Eclipse Public", "Boost Software", "Artistic", "Python Software Foundation", "Common Public", "European Union Public", "Microsoft Public", "Academic Free", "Commercial", "Open Font",
)
NOTICES = (
    "Licensed under the {} License.", "Released under the {} License.", "Distributed under the terms of the {} License 2.0.", "Licensed under the {} License, version 2.0.",
    "This work is licensed under the {} License, version 3.", "This file is subject to the {} License, version 2.0.", "Use of this source code is governed by a {} license.", "SPDX-License-Identifier: {}",
)
FAMILIES = ("none", *STATEMENTS)
SLOTS = 1 << 14
#: Lines of the corpus that stand for "none" in training, at most.
SAMPLE_PARAGRAPHS = 2000
MIN_PROBABILITY = 0.5
#: Share of a statement's words that the passage must hold.
MIN_LIKENESS = 0.7
#: Words between the first and the last line of a passage, at most, for each word of the statement. Comment marks count as words.
SLACK = 1.5


@dataclass(frozen=True)
class LicenceModel:
    weights: np.ndarray
    temperature: float


def _lines(chunk: Chunk) -> Chunk:
    """The chunk with every line as a text of its own."""
    ends = np.flatnonzero(chunk.data == 10) + 1
    return Chunk(0, chunk.data, np.union1d(chunk.offsets, ends))


def _slots(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slot of every word and of every word with the next one in its text."""
    following = np.append(hashes[1:], np.uint64(0))
    last = first[1:][np.diff(first) > 0] - 1
    following[last] = 0
    return (hashes % SLOTS).astype(np.int64), (mix(hashes * np.uint64(3) + following) % SLOTS).astype(np.int64)


def _scores(weights: np.ndarray, hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Family scores of every text, scaled by the root of its length."""
    one, two = _slots(hashes, first)
    total = sum_by_text(weights[one] + weights[two], first)
    return total / np.sqrt(np.maximum(np.diff(first), 1))[:, None]


def train(others: list[str], seed: int = 7, copies: int = 30, steps: int = 150, rate: float = 1.0) -> LicenceModel:
    """Fit on damaged copies of the statements against ``others``, then set the temperature on copies kept aside."""
    rng = np.random.default_rng(seed)
    texts, labels = list(others), [0] * len(others)
    spare = [w for t in others for w in t.split()][:5000] or ["and"]
    for label, family in enumerate(FAMILIES[1:], 1):
        for statement in STATEMENTS[family]:
            for _ in range(copies):
                words = [w for w in statement.split() if rng.random() > 0.1 or re.search(NAMES[family], w, re.IGNORECASE)]
                around = [list(rng.choice(spare, rng.integers(0, 5))) for _ in range(2)]
                texts.append(" ".join([*around[0], *words, *around[1]]))
                labels.append(label)
    for notice in NOTICES:
        made_up = [" ".join(rng.choice(spare, rng.integers(1, 3))).title() for _ in OTHER_LICENCES]
        texts += [notice.format(name) for name in (*OTHER_LICENCES, *made_up)]
    labels += [0] * (len(texts) - len(labels))
    gold = np.eye(len(FAMILIES))[labels]
    chunk = next(chunks(pa.array(texts), 1 << 30, len(texts)))
    hashes, first = word_hashes(chunk)
    one, two = _slots(hashes, first)
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    scale = 1 / np.sqrt(np.maximum(np.diff(first), 1))[:, None]
    aside = rng.random(len(texts)) < 0.2
    weights = np.zeros((SLOTS, len(FAMILIES)))
    share = lambda z: (e := np.exp(z - z.max(1, keepdims=True))) / e.sum(1, keepdims=True)
    for _ in range(steps):
        miss = (share(_scores(weights, hashes, first)) - gold) * scale * ~aside[:, None] / np.sqrt(len(texts))
        step = np.zeros_like(weights)
        np.add.at(step, one, miss[owner])
        np.add.at(step, two, miss[owner])
        weights -= rate * (step + 1e-5 * weights)
    kept = _scores(weights, hashes, first)[aside], gold[aside]
    loss = lambda t: -np.log((share(kept[0] / t) * kept[1]).sum(1) + 1e-12).mean()
    return LicenceModel(weights.astype(np.float32), min((0.25, 0.5, 1.0, 2.0, 4.0), key=loss))


def fit(docs: DataFrame, sample: int = SAMPLE_PARAGRAPHS) -> LicenceModel:
    """Train against lines of the corpus from paragraphs that do not speak of licences."""
    texts = docs.filter("text is not null").select("text", F.xxhash64("text").alias("h"))
    some = texts.filter(F.pmod("h", F.lit(1_000_003)) < 1_000_003 * min(1.0, sample / max(1, texts.count())))
    parts = some.select("h", F.explode(F.split("text", r"\n\s*\n")).alias("part")).filter(~F.lower("part").rlike("licen[cs]|copyright|spdx|redistribut"))
    lines = parts.select("h", F.explode(F.split("part", "\n")).alias("line")).filter(F.length("line") > 0)
    found = lines.select(F.xxhash64("h", "line").alias("h"), "line").distinct().orderBy("h", "line").limit(sample)
    return train([r["line"] for r in found.collect()])


@lru_cache(maxsize=2)
def _loaded(pickled: bytes) -> LicenceModel:
    return pickle.loads(pickled)


@dataclass(frozen=True)
class _Statement:
    words: np.ndarray
    length: int
    named: bool


@lru_cache(maxsize=1)
def _statements() -> tuple[dict[str, list[_Statement]], np.ndarray]:
    """The statements' distinct words by family, and words of which every passage like a statement holds one."""
    found, telling = {}, set()
    for family, texts in STATEMENTS.items():
        found[family] = []
        for text in texts:
            hashes, _ = word_hashes(next(chunks(pa.array([text]))))
            by_word = dict(zip(text.split(), hashes.tolist(), strict=True))
            found[family].append(_Statement(np.unique(hashes), len(hashes), bool(re.search(NAMES[family], text, re.IGNORECASE))))
            # Whoever lacks all of these lacks too many; long words are the rarest.
            spare = len(set(by_word.values())) - int(np.ceil(MIN_LIKENESS * len(set(by_word.values())) - 1e-9))
            longest = dict.fromkeys(by_word[w] for w in sorted(by_word, key=len, reverse=True))
            telling |= set(list(longest)[: spare + 1])
    return found, np.array(sorted(telling), np.uint64)


def _passages(hashes: np.ndarray, first: np.ndarray, owner: np.ndarray, weights: np.ndarray) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
    """(first lines, number of lines, family scores) of all passages that may hold a statement, by number of lines.

    ``owner`` is the text of each line. Scores are sums over lines and over the word pairs across their breaks.
    """
    statements, telling = _statements()
    reach = SLACK * max(s.length for own in statements.values() for s in own)
    one, two = _slots(hashes, first)
    sums = sum_by_text(weights[one] + weights[two], first).astype(np.float64)
    n = np.diff(first)
    tells = np.concatenate([[0], np.cumsum(telling[np.minimum(np.searchsorted(telling, hashes), len(telling) - 1)] == hashes)])[first]
    # Whether a line goes on in the next one.
    on = np.append((n[:-1] > 0) & (n[1:] > 0) & (owner[:-1] == owner[1:]), False)
    across = np.zeros_like(sums)
    ends = first[1:][on]
    across[on] = weights[(mix(hashes[ends - 1] * np.uint64(3) + hashes[ends]) % SLOTS).astype(np.int64)]
    total = np.concatenate([np.zeros((1, sums.shape[1])), np.cumsum(sums + across, axis=0)])
    start, lines = np.flatnonzero(n > 0), 1
    while len(start):
        last = start + lines - 1
        held = tells[last + 1] > tells[start]
        a, b = start[held], last[held]
        if len(a):
            yield a, lines, (total[b + 1] - total[a] - across[b]) / np.sqrt(first[b + 1] - first[a])[:, None]
        start = start[on[last] & (first[last + 1] - first[start + 1] <= reach)]
        lines += 1


_FOUND = "doc_id {}, paragraph int, family string, probability double, likeness double, statement string"


def _scanner(pickled: bytes):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, (statements, _) = _loaded(pickled), _statements()
        for batch in batches:
            rows: list[tuple] = []
            for chunk in chunks(batch.column(1)):
                lines = _lines(chunk)
                hashes, first = word_hashes(lines)
                owner = np.searchsorted(chunk.offsets, lines.offsets[:-1], "right") - 1
                found = []
                for starts, size, z in _passages(hashes, first, owner, model.weights):
                    e = np.exp((z - z.max(1, keepdims=True)) / model.temperature)
                    sure = e / e.sum(1, keepdims=True)
                    best = sure.argmax(1)
                    for k in np.flatnonzero((best > 0) & (sure.max(1) >= MIN_PROBABILITY)):
                        i, j, family = int(starts[k]), int(starts[k]) + size, FAMILIES[best[k]]
                        own, between = hashes[first[i] : first[j]], first[max(i + 1, j - 1)] - first[i + 1]
                        text = chunk.data[lines.offsets[i] : lines.offsets[j]].tobytes().decode("utf-8", "replace")
                        named = bool(re.search(NAMES[family], text, re.IGNORECASE))
                        held = [(int(np.isin(s.words, own).sum()), len(s.words)) for s in statements[family] if between <= SLACK * s.length and named >= s.named]
                        held = [(h, h / m) for h, m in held if h / m >= MIN_LIKENESS]
                        if held:
                            most, likeness = max(held)
                            found.append((-most, len(own), i, j, family, float(sure[k].max()), likeness))
                taken = np.zeros(len(lines), bool)
                chosen = []
                for _, _, i, j, *rest in sorted(found):
                    if not taken[i:j].any():
                        taken[i:j] = True
                        chosen.append((i, j, *rest))
                for i, j, *rest in sorted(chosen):
                    before = int(np.searchsorted(lines.offsets, chunk.offsets[owner[i]]))
                    text = chunk.data[lines.offsets[i] : lines.offsets[j]].tobytes().decode("utf-8", "replace").strip()
                    rows.append((chunk.first + int(owner[i]), i - before, *rest, text))
            columns = list(zip(*rows, strict=True)) or [[]] * 6
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(columns[0], pa.int64())), pa.array(columns[1], pa.int32()), pa.array(columns[2], pa.string()),
                 pa.array(columns[3], pa.float64()), pa.array(columns[4], pa.float64()), pa.array(columns[5], pa.string())],
                names=["doc_id", "paragraph", "family", "probability", "likeness", "statement"],
            )

    return scan


def licence_statements(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """(doc_id, paragraph, family, probability, likeness, statement) for every passage that names a licence.

    ``paragraph`` is the line that the passage begins with, counted from 0, and
    ``statement`` its text with the line breaks. Null and empty texts have none.
    Every repeated row and every repeated statement is reported.
    """
    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(_scanner(pickle.dumps(model)), _FOUND.format(rows.dtypes[0][1]))
