"""Title keys and white-space handling as JVM column expressions.

Java's ``\\w`` and ``\\s`` only cover ASCII, so the classes below spell out
the Unicode-aware sets: word characters are letters, numbers and ``_``;
white space is the separator categories plus the control characters that
count as spaces (tab to carriage return, the four information separators
and NEL).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_CLASS = r"\p{L}\p{N}_"
SPACE_CLASS = r"\p{Z}\x09-\x0D\x1C-\x1F\x85"

_PARENS = r"\([^)]*\)"
_BRACKETS = r"\[[^\]]*\]"
_NOT_WORD_OR_SPACE = f"[^{WORD_CLASS}{SPACE_CLASS}]"
_EDGE_SPACE = f"^[{SPACE_CLASS}]+|[{SPACE_CLASS}]+$"
_SPACE_RUN = f"[{SPACE_CLASS}]+"


def strip_space(col: Column) -> Column:
    """Remove Unicode white space from both ends; inner text is unchanged."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def title_key(col: Column) -> Column:
    """Matching key of a title.

    In order: drop each ``(`` up to the next ``)``, then each ``[`` up to the
    next ``]``, then every character that is neither a word character nor
    white space; strip white space from both ends; lower-case with full
    Unicode rules. Inner white space is kept. Null gives the empty key.
    """
    text = F.coalesce(col, F.lit(""))
    text = F.regexp_replace(text, _PARENS, "")
    text = F.regexp_replace(text, _BRACKETS, "")
    text = F.regexp_replace(text, _NOT_WORD_OR_SPACE, "")
    return F.lower(strip_space(text))


def token_sort(col: Column) -> Column:
    """Split on runs of white space, sort tokens by code point, join with one space."""
    tokens = F.array_remove(F.split(col, _SPACE_RUN), "")
    return F.array_join(F.array_sort(tokens), " ")
