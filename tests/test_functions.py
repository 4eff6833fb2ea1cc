"""Column helpers: title keys, token sort, exact percent text, ISO instants, LCS."""

from __future__ import annotations

import random
import struct

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from encore.functions.similarity import lcs_length, lcs_length_table
from encore.functions.text import strip_space, title_key, token_sort
from encore.functions.timeutil import iso_instant, utc_date


def _apply(spark, fn, values, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_title_key_examples(spark):
    values = [
        "Blue Moon (Live) [2011]!",
        "Şarkı çok!",
        "Song - Remix",
        "(Intro)",
        None,
        "İSTANBUL",
        "  Tab\tend\t",
        "Open (paren",
        "[a(b]c)",
        "日本の歌 ♪",
        "Emoji 🎵 title",
    ]
    got = _apply(spark, title_key, values)
    want = [
        "blue moon",
        "şarkı çok",
        "song  remix",
        "",
        "",
        "i̇stanbul",
        "tab\tend",
        "open paren",
        "a",
        "日本の歌",
        "emoji  title",
    ]
    assert got == want


def test_strip_space_keeps_inner_text(spark):
    got = _apply(spark, strip_space, ["  a  b \t", "　x ", "", None])
    assert got == ["a  b", "x", "", None]


def test_token_sort(spark):
    got = _apply(spark, token_sort, ["moon blue", "b  a\tc", "single", "zeta Alpha éclair"])
    assert got == ["blue moon", "a b c", "single", "Alpha zeta éclair"]


def _bits_double(rng: random.Random) -> float:
    while True:
        value = struct.unpack("<d", struct.pack("<Q", rng.getrandbits(64)))[0]
        if value == value and abs(value) < 1e4:
            return abs(value)


def test_iso_instant_forms(spark):
    got = _apply(
        spark,
        iso_instant,
        ["2024-01-01T00:00:00Z", "2024-01-01T00:00:00.123Z", "2024-01-01T03:00:00+03:00", "yesterday", ""],
    )
    assert [g.isoformat() if g else None for g in got] == [
        "2024-01-01T00:00:00",
        "2024-01-01T00:00:00.123000",
        "2024-01-01T00:00:00",
        None,
        None,
    ]


def test_utc_date_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.sql("SELECT TIMESTAMP '2025-01-01 02:00:00 UTC' AS t")
        assert str(df.select(utc_date(F.col("t"))).first()[0]) == "2025-01-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="abcş日 ", max_size=14), st.text(alphabet="abcş日 ", max_size=14))
def test_bit_parallel_lcs_equals_table(a, b):
    assert lcs_length(a, b) == lcs_length_table(a, b)
