"""Token-sort similarity: the longest common subsequence of two strings.

``score = 200 * L / (len(a) + len(b))`` on token-sorted strings, with ``L``
the LCS length in code points. Pairs are pruned before this runs.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

# Ship these helpers to Python workers by value, so executors need not have
# the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Pairs that are compared in one step; their bits fit a processor's cache.
PAIRS = 8192


def lcs_length(a: str, b: str) -> int:
    """LCS length by the bit-parallel method of Allison and Dix (1986).

    Bit ``i`` of ``v`` tracks row ``i`` of the dynamic-programming table for
    ``a``; each character of ``b`` updates all rows with a few word
    operations. The LCS length is the number of cleared bits.
    """
    if len(a) < len(b):
        a, b = b, a
    if not b:
        return 0
    masks: dict[str, int] = {}
    for i, ch in enumerate(a):
        masks[ch] = masks.get(ch, 0) | (1 << i)
    full = (1 << len(a)) - 1
    v = full
    for ch in b:
        u = v & masks.get(ch, 0)
        v = ((v + u) | (v - u)) & full
    return len(a) - bin(v).count("1")


def letter_masks(texts: np.ndarray, n_letters: int) -> np.ndarray:
    """Where each letter stands in each text, as bits: an array of (word of 64 places, text, letter).

    ``texts`` has one row of letter numbers per text, all of one length; -1 is a letter without a number.
    """
    masks = np.zeros((-(-texts.shape[1] // 64), len(texts), n_letters), np.uint64)
    text, place = np.nonzero(texts >= 0)
    np.bitwise_or.at(masks, (place // 64, text, texts[text, place]), np.uint64(1) << (place % 64).astype(np.uint64))
    return masks


def lcs_of_pairs(masks: np.ndarray, a: np.ndarray, texts: np.ndarray, b: np.ndarray, apart: int = sys.maxsize) -> np.ndarray:
    """``lcs_length`` of many pairs at once: text ``a[i]`` of ``masks`` with row ``b[i]`` of ``texts``.

    Letters whose places are more than ``apart`` from each other may be left
    unmatched, which saves work on long texts. A subsequence that leaves out at
    most ``apart`` letters of either text is always found.
    """
    words, found = masks.reshape(len(masks), -1), np.zeros(len(a), np.int64)
    for begin in range(0, len(a), PAIRS):
        some = slice(begin, begin + PAIRS)
        # The place of each letter's mask, letter by letter, so that the steps below read memory in order.
        places = (texts[b[some]] + a[some, None] * masks.shape[2]).T.copy()
        rows = np.full((len(masks), places.shape[1]), ~np.uint64(0))
        for at, place in enumerate(places):
            first, last = max(at - apart, 0) // 64, min((at + apart) // 64, len(words) - 1)
            for word in range(first, last + 1):
                v = rows[word]
                u = v & words[word].take(place)
                total = v + u
                if word > first:
                    total += carry
                if word < last:
                    # The sum of a word, ``u`` and a carry is too large if it is below ``v``, or equal to it with any ``u``.
                    carry = ((total < v) | (total == v) & (u > 0)).astype(np.uint64)
                np.bitwise_or(total, v ^ u, out=v)
        found[some] = 64 * len(masks) - np.bitwise_count(rows).sum(axis=0, dtype=np.int64)
    return found


def lcs_length_table(a: str, b: str) -> int:
    """Plain dynamic-programming LCS, kept as the check for ``lcs_length``."""
    prev = [0] * (len(b) + 1)
    for ch in a:
        cur = [0]
        for j, other in enumerate(b):
            cur.append(prev[j] + 1 if ch == other else max(prev[j + 1], cur[j]))
        prev = cur
    return prev[-1]
