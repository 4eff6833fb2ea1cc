"""Personal data in running text: exact patterns, and a conditional random field for the rest.

E-mail addresses, IP addresses, card numbers and phone numbers in their usual
form follow patterns with a check (IP parts, Luhn digits, digit counts). Forms
that no pattern fixes, such as a local phone number after "call" or an address
with "(at)", are found by a linear-chain conditional random field. It sees the
shape of each word, the words on both sides and the last cue word before it, and
is trained on :data:`EXAMPLES`.

All these forms hold a digit, an at sign or a spelled-out one, so only sentences
with one of them are decoded, each as a whole and all of a batch together.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

KINDS = ("email", "ip", "card", "phone")
#: Labels of the field: nothing, or a word of the kind.
LABELS = ("other", *KINDS)

_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_EMAIL_PART = re.compile(r"[A-Za-z0-9._%+@-]+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: What a sentence with personal data holds at least one of.
_POSSIBLE = re.compile(r"[0-9@]|[(\[{]at[)\]}]|\sat\s+\S+\s+dot\s", re.IGNORECASE)
#: What the field finds as an address must hold an at sign, or one in brackets, or both "at" and a dot in words.
_ADDRESS = re.compile(r"@|[(\[{]at[)\]}]|\S\s+at\s+\S+\s+dot\s+\S", re.IGNORECASE)
_SENTENCE_END = re.compile(r"(?<=[.!?])\s+(?=[^\s0-9a-z])|\n")
_WORD = re.compile(r"\S+")

#: Made-up training sentences. Words are separated by spaces; a word's label follows a
#: bar, none meaning "other".
EXAMPLES = """
call 555-0134|phone now
call me at 555-0109|phone after six
please phone (030)|phone 555-0177|phone after noon
you can reach us on 0151|phone 5550|phone 123|phone any day
tel. 030/5550148|phone or write
tel: 020|phone 5550|phone 0162|phone today
her number is 555-0183|phone
my new number is 0171-5550164|phone and the old one is dead
mobile 0151-5550123|phone please
fax (212)|phone 555-0190|phone
telefon 089|phone 5550114|phone
ring 555.0156|phone or 555.0171|phone
phone: 555-0102|phone
phone number 5550118|phone works
text 555-0142|phone for help
dial 0800|phone 555|phone 0199|phone free of charge
call 1987 a good year
call 2003 the year of the flood
phone 2019 was the year of the fold
phones sold 2015 in all of 12 shops
the phone of 1998 had 3 buttons
they call 1914 the end of an age
call 3 friends and 12 neighbours
we got 250 calls in 2021
ring 12 bells at 10:30
fax machines of 1992 and 1993
mobile games earned 400 million in 2012
number 42 is the answer
the number of 1200 people
text 14 of the series
mail anna(at)example.org|email soon
write to otto[at]example.net|email today
ask rosa(at)mailhost|email or nobody
contact jan(at)example(dot)com|email first
jan(at)example.com|email
see rosa(at)example.net|email there
eva[at]example.org|email wrote it
anna|email at|email example|email dot|email org|email is her address
reach me via max|email at|email mailhost|email dot|email net|email please
mail otto|email (at)|email example.org|email now
write rosa|email [at]|email example|email [dot]|email com|email today
email otto@localhost|email today
e-mail: rosa@intranet|email
write to team@mailhost|email or call 555-0119|phone
contact max@server1|email
send it to info@office|email by noon
we met at noon and left at dawn
she looked at the dot on the wall
he was at example number 4
stay at home said the man at 9
it came to at least 20
write to them at 12 or at 14
he had to at 10:30
@home with friends
follow @example now
thanks to @reader for 20 comments
card 4000-12XX-XXXX-1234|card expired
card: 5100-****-****-0042|card
visa 4111-XXXX-XXXX-0007|card
card ending XXXX-0029|card
my card 4000|card 12XX|card XXXX|card 1234|card was stolen
credit card number 5500-****-****-0019|card declined
card 12 of 52 is red
a visa for 90 days in 2018
the credit of 2008 ran out
host 10.0.0.0/8|ip is private
ip 192.168.7.x|ip was blocked
ip address is 192.168.7.x|ip today
the address is 10.1.2.x|ip or so
blocked the ip 172.16.x.x|ip again
address 2001:db8::17|ip answered
server fe80::1|ip is down
from host 2001:db8:0:5::2|ip at 10:30
server 3 of 12 failed in 2020
address 12 on page 7
host of 200 guests
in 1998 we moved
born in 1987 and raised
it was 1975 when they met
page 12 of 300
version 3.11.2 is out
version 2.0.x of the server is old
chapter 7 begins on page 112
on 2021-05-04 at 10:30
from 9:00 to 17:30
it costs 19.99 or $25
about 1,250,000 people
a town of 48000 people
the ratio was 3:1
won 21-14 in 2019
between 1914-1918 and 1939-1945
section 4.2.1 says
room 101 on floor 3
50% of 200
order 100-200 units
order number 20394 has shipped
ISBN 978-3-16 is listed
3rd and 4th place
item A4 and B12
token = "9f8e7d6c5b4a39281706f5e4d3c2b1a0"
secret = "1a2b3c4d5e6f708192a3b4c5d6e7f809"
license version 2.0.
General Public License, version 3.
CC BY-NC 4.0.
"""
_CUES = {
    "phone": ("call", "phone", "tel", "telephone", "telefon", "mobile", "fax", "ring", "dial", "number", "reach", "text"),
    "email": ("mail", "email", "e-mail", "write", "contact", "to", "ask"),
    "card": ("card", "visa", "mastercard", "ending"),
    "ip": ("ip", "host", "server", "address"),
}
_CUE_OF = {word: kind for kind, found in _CUES.items() for word in found}
#: Words that a cue reaches ahead.
_CUE_REACH = 6
_SHAPE = str.maketrans({**{chr(c): "X" for c in range(65, 91)}, **{chr(c): "x" for c in range(97, 123)}, **{str(d): "9" for d in range(10)}})
_REPEATS = re.compile(r"([Xx])\1+")
_LONG_DIGITS = re.compile(r"9{5,}")
_EDGE = '.,;:!?"'

Words = list[tuple[int, int, str]]


def _own_features(word: str, cue: str) -> list[str]:
    """The word's shape, punctuation and digits, alone and with the cue before it."""
    word = word.strip(_EDGE)
    shape = _LONG_DIGITS.sub("9+", _REPEATS.sub(r"\1", word.translate(_SHAPE)))
    marks = "".join(sorted({c for c in word if not c.isalnum()}))
    digits = min(sum(c.isdigit() for c in word), 12)
    year = len(word) == digits == 4 and word[:2] in ("17", "18", "19", "20")
    looks = (f"shape {shape}", f"marks {marks}", f"digits {digits} {marks}", f"year {year}")
    spelled = re.findall(r"[(\[{](?:at|dot)[)\]}]|^(?:at|dot)$", word.lower())
    return ["all", f"cue {cue}", *looks, *[f"cue {cue} {look}" for look in looks[1:]], *[f"spelled {s}" for s in spelled]]


def _side_features(word: str, side: str) -> list[str]:
    """What a neighbour says: the word itself, and its kind of shape."""
    word = word.strip(_EDGE).lower()
    kind = "digits" if any(c.isdigit() for c in word) else "letters" if word.isalpha() else "marks"
    return [f"{side} {word}", f"{side} is {kind}"]


def _cues(words: Words) -> list[str]:
    """For each word, the kind of the last cue among the words shortly before it."""
    found, last, at = [], "none", -_CUE_REACH - 1
    for i, (_, _, word) in enumerate(words):
        found.append(last if i - at <= _CUE_REACH else "none")
        kind = _CUE_OF.get(word.lower().strip(_EDGE))
        if kind:
            last, at = kind, i
    return found


class Field:
    """A trained field: a row of label weights for every feature, and weights for label pairs."""

    def __init__(self, weights: dict[str, np.ndarray], moves: np.ndarray) -> None:
        self.weights, self.moves = weights, moves
        self._known: dict[tuple[str, str], np.ndarray] = {}

    def _sum(self, make, word: str, other: str) -> np.ndarray:
        found = self._known.get((word, other))
        if found is None:
            if len(self._known) > 20_000:
                self._known.clear()
            rows = [self.weights[name] for name in make(word, other) if name in self.weights]
            found = self._known[word, other] = np.sum(rows, axis=0) if rows else np.zeros(len(LABELS))
        return found

    def scores(self, words: Words) -> np.ndarray:
        """Label scores of every word of a sentence."""
        total = np.array([self._sum(_own_features, word, cue) for (_, _, word), cue in zip(words, _cues(words), strict=True)])
        total[1:] += np.array([self._sum(_side_features, word, "before") for _, _, word in words[:-1]]).reshape(-1, len(LABELS))
        total[:-1] += np.array([self._sum(_side_features, word, "after") for _, _, word in words[1:]]).reshape(-1, len(LABELS))
        return total


def _sentences(text: str) -> Iterator[Words]:
    """The words, with start and end, of every sentence that may hold personal data."""
    start = 0
    while possible := _POSSIBLE.search(text, start):
        # The sentence around the place: from the last end before it to the next one after it.
        for end in _SENTENCE_END.finditer(text, start, possible.start() + 1):
            start = end.end()
        after = _SENTENCE_END.search(text, possible.end() - 1)
        stop = after.start() if after else len(text)
        words = [(*m.span(), m[0]) for m in _WORD.finditer(text, start, stop)]
        if words:
            yield words
        if not after:
            return
        start = max(after.end(), possible.end())


@lru_cache(maxsize=1)
def train(epochs: int = 40, rate: float = 0.2, decay: float = 2e-3) -> Field:
    """The weights that make the labels of the examples likeliest."""
    names: dict[str, int] = {}
    rows = []
    for line in EXAMPLES.strip().splitlines():
        items = [item.partition("|") for item in line.split()]
        words = [(0, 0, word) for word, _, _ in items]
        features = [_own_features(word, cue) for (_, _, word), cue in zip(words, _cues(words), strict=True)]
        for i in range(len(words) - 1):
            features[i + 1] += _side_features(words[i][2], "before")
            features[i] += _side_features(words[i + 1][2], "after")
        rows.append(([np.array([names.setdefault(f, len(names)) for f in own]) for own in features], np.array([LABELS.index(label or "other") for _, _, label in items])))
    weights, moves = np.zeros((len(names), len(LABELS))), np.zeros((len(LABELS), len(LABELS)))
    for _ in range(epochs):
        for slots, gold in rows:
            score = np.array([weights[own].sum(0) for own in slots])
            n = len(score)
            ahead, back = score.copy(), np.zeros_like(score)
            for t in range(1, n):
                ahead[t] += np.logaddexp.reduce(ahead[t - 1][:, None] + moves, axis=0)
            for t in range(n - 2, -1, -1):
                back[t] = np.logaddexp.reduce(moves + (score[t + 1] + back[t + 1])[None], axis=1)
            total = np.logaddexp.reduce(ahead[-1])
            miss = -np.exp(ahead + back - total)
            miss[np.arange(n), gold] += 1
            for t in range(1, n):
                moves -= rate * np.exp(ahead[t - 1][:, None] + moves + (score[t] + back[t])[None] - total)
                moves[gold[t - 1], gold[t]] += rate
            for own, change in zip(slots, miss, strict=True):
                np.add.at(weights, own, rate * change)
        weights *= 1 - decay
        moves *= 1 - decay
    return Field({name: weights[i] for name, i in names.items()}, moves)


def viterbi(scores: list[np.ndarray], moves: np.ndarray) -> list[np.ndarray]:
    """The likeliest labels of every sentence, all sentences stepped together, longest first."""
    order = sorted(range(len(scores)), key=lambda i: -len(scores[i]))
    lengths = np.array([len(scores[i]) for i in order])
    if not order:
        return []
    best = np.stack([scores[i][0] for i in order])
    came, ends = [], [None] * len(order)
    for t in range(1, lengths[0] + 1):
        going = int((lengths > t).sum())
        for r in range(going, len(best)):
            ends[r] = int(best[r].argmax())
        best = best[:going]
        if going:
            step = best[:, :, None] + moves
            came.append(step.argmax(1))
            best = step.max(1) + np.stack([scores[i][t] for i in order[:going]])
    out: list[np.ndarray] = [np.zeros(0, int)] * len(order)
    for r, i in enumerate(order):
        path = [ends[r]]
        for t in range(lengths[r] - 1, 0, -1):
            path.append(int(came[t - 1][r, path[-1]]))
        out[i] = np.array(path[::-1])
    return out


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def pattern_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    """Start and end of what the patterns find, by kind; a match that fails its check is dropped."""
    emails, at = [], text.find("@")
    while at >= 0:
        # An address holds no other characters than these, so each such stretch is searched on its own.
        start = at
        while start and _EMAIL_PART.match(text, start - 1, start):
            start -= 1
        end = _EMAIL_PART.match(text, start).end()
        emails += [m.span() for m in _EMAIL.finditer(text, start, end)]
        at = text.find("@", end)
    digits = lambda s: re.sub(r"[^0-9]", "", s)
    return {
        "email": emails,
        "ip": [m.span() for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))],
        "card": [m.span() for m in _CARD.finditer(text) if 13 <= len(d := digits(m[0])) <= 19 and _luhn(d)] if len(text) > 12 else [],
        "phone": [m.span() for m in _PHONE.finditer(text) if 9 <= len(digits(m[0])) <= 15],
    }


def find_spans(texts: list[str], field: Field | None = None) -> list[tuple[dict[str, list[tuple[int, int]]], dict[str, list[tuple[int, int]]]]]:
    """For every text, what the patterns find, and that together with what the field adds elsewhere."""
    field = field or train()
    exact = [pattern_spans(t) for t in texts]
    every = [{k: list(v) for k, v in spans.items()} for spans in exact]
    owner, sentences = [], []
    for i, text in enumerate(texts):
        for words in _sentences(text):
            owner.append(i)
            sentences.append(words)
    taken = [sorted(s for spans in found.values() for s in spans) for found in exact]
    for i, words, path in zip(owner, sentences, viterbi([field.scores(words) for words in sentences], field.moves), strict=True):
        previous = 0
        for k in np.flatnonzero(path):
            start, end, word = words[k]
            before = bisect_left(taken[i], (end, 0)) - 1
            if before >= 0 and taken[i][before][1] > start:
                previous = 0
                continue
            start, end = start + len(word) - len(word.lstrip('"')), end - len(word) + len(word.rstrip(_EDGE))
            spans = every[i][LABELS[path[k]]]
            if previous == path[k] and path[k - 1] == path[k]:
                start = spans.pop()[0]
            if end > start:
                spans.append((start, end))
            previous = path[k] if end > start else 0
    for text, found, spans in zip(texts, exact, every, strict=True):
        spans["email"] = found["email"] + [(a, b) for a, b in spans["email"][len(found["email"]) :] if _ADDRESS.search(text, a, b)]
    return list(zip(exact, [{k: sorted(v) for k, v in spans.items()} for spans in every], strict=True))


def _joined(spans: dict[str, list[tuple[int, int]]]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for kind in KINDS for a, b in spans[kind])


def _batches(texts: pa.Array, limit: int = 1 << 19) -> Iterator[list[str]]:
    part, size = [], 0
    for text in texts:
        part.append(text.as_py() or "")
        size += len(part[-1])
        if size >= limit:
            yield part
            part, size = [], 0
    if part:
        yield part


_FOUND = "doc_id {}, n_email long, n_ip long, n_card long, n_phone long, exact_spans string, spans string"


def _finder(field: Field):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [x for part in _batches(batch.column(1)) for x in find_spans(part, field)]
            columns = [[len(exact[kind]) for exact, _ in found] for kind in KINDS]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, pa.int64()) for c in columns], *[pa.array([_joined(x[k]) for x in found], pa.string()) for k in (0, 1)]],
                names=["doc_id", *[f"n_{k}" for k in KINDS], "exact_spans", "spans"],
            )

    return find


def personal_spans(docs: DataFrame) -> DataFrame:
    """Personal data of every whole text as ``kind:start:end`` items, joined by commas.

    ``n_email`` to ``n_phone`` count and ``exact_spans`` lists what the patterns
    find; ``spans`` adds what the field finds elsewhere. Positions count code
    points, the end exclusive. A null or empty text has none. Every input row
    gives one row, repeated ones too.
    """
    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(_finder(train()), _FOUND.format(rows.schema["doc_id"].dataType.simpleString()))


def masked(text: str) -> Column:
    """The text with each piece of personal data replaced by its kind in angle brackets; null stays null."""
    field = train()

    @F.arrow_udf(StringType())
    def mask(texts: pa.Array) -> pa.Array:
        out: list[str] = []
        for part in _batches(texts):
            for one, (_, spans) in zip(part, find_spans(part, field), strict=True):
                made, at = [], 0
                for start, end, kind in sorted((a, b, kind) for kind, found in spans.items() for a, b in found):
                    if end > at:
                        made += [one[at : max(at, start)], f"<{kind}>"]
                        at = end
                out.append("".join([*made, one[at:]]))
        return pa.array([o if v else None for o, v in zip(out, texts.is_valid().to_pylist(), strict=True)], pa.string())

    return mask(text)
