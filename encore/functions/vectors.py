"""Unrolled vector arithmetic over fixed-width feature columns.

Vectors are short (ten features) and the model has few centres, so dot
products against a centre are written out term by term with the centre as
literals. That keeps the work inside whole-stage code generation, where
higher-order array functions would be interpreted.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot_literal(cols: Sequence[Column], center: Sequence[float]) -> Column:
    terms = [c * F.lit(float(w)) for c, w in zip(cols, center)]
    total = terms[0]
    for term in terms[1:]:
        total = total + term
    return total


def squared_norm(cols: Sequence[Column]) -> Column:
    total = cols[0] * cols[0]
    for c in cols[1:]:
        total = total + c * c
    return total


def norm(cols: Sequence[Column]) -> Column:
    return F.sqrt(squared_norm(cols))


def literal_norm(center: Sequence[float]) -> float:
    return math.sqrt(sum(float(x) * float(x) for x in center))


def cosine_literal(cols: Sequence[Column], vec_norm: Column, center: Sequence[float]) -> Column:
    """Cosine with a literal centre; null when either norm is zero."""
    c_norm = literal_norm(center)
    if c_norm == 0.0:
        return F.lit(None).cast("double")
    return F.when(vec_norm != 0, dot_literal(cols, center) / (vec_norm * F.lit(c_norm)))


def array_elements(array_col: Column, width: int) -> list[Column]:
    return [F.get(array_col, i) for i in range(width)]
