"""Document fingerprints: a sketch whose size follows the document's.

A fingerprint retains every hash of a five-word shingle below a fixed share
of the hash range. Fingerprints of two texts therefore sample the same
shingles, can be merged by union, and tell how much of a short text a much
longer one contains.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.text import SHINGLE_WORDS

#: Share of all shingle hashes that a fingerprint retains.
RETAINED = 1 / 8


def fingerprint(text: Column, retained: float = RETAINED) -> Column:
    """Ascending distinct hashes of the text's shingles below the threshold.

    A text with words always has at least its smallest hash; one without, or a
    null one, has an empty fingerprint. Letter case does not count.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    last = SHINGLE_WORDS - 1
    starts = lambda h: F.slice(h, F.lit(1), F.greatest(F.lit(1), F.size(h) - last))
    # A one-element array binds the word hashes once, so they are not computed for every shingle again.
    runs = F.flatten(F.transform(F.array(hashes), lambda h: F.transform(starts(h), lambda x, i: F.xxhash64(x, *[F.get(h, i + k) for k in range(1, last + 1)]))))
    below = int(-(2**63) + retained * 2**64)
    kept = F.transform(F.array(runs), lambda r: F.when(F.exists(r, lambda h: h < below), F.filter(r, lambda h: h < below)).otherwise(F.filter(F.array(F.array_min(r)), lambda h: h.isNotNull())))
    return F.array_sort(F.array_distinct(F.flatten(kept)))


def containment(a: Column, b: Column) -> Column:
    """Share of the smaller fingerprint that the other one holds; 1 for two empty ones."""
    least = F.least(F.size(a), F.size(b))
    return F.when(least > 0, F.size(F.array_intersect(a, b)) / least).otherwise((F.size(a) == F.size(b)).cast("double"))


def as_text(prints: Column) -> Column:
    return F.array_join(F.transform(prints, lambda h: F.hex(h)), " ")


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next_<column>``: the value in the document next by doc_id; the last one's next is the first.

    The id range is cut at quantiles into as many parts as there are shuffle
    partitions. The first document of each part also goes to the part before,
    so each part finds all its neighbours and every text is shuffled once.
    Rows without doc_id come first, in no given order.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [k / parts for k in range(1, parts)]
    found = docs.agg(F.min("doc_id").alias("least"), F.percentile_approx("doc_id", shares or [0.5], 20 * parts).alias("cuts")).first()
    firsts = sorted({found["least"], *(found["cuts"] if shares else [])} - {None}) if found["least"] is not None else []
    n = max(1, len(firsts))
    bounds = F.array(*[F.lit(x) for x in firsts]) if firsts else F.array().cast("array<bigint>")
    own = F.greatest(F.lit(0), F.size(F.filter(bounds, lambda b: b <= F.col("doc_id"))) - 1)
    before = F.struct(F.pmod(own - 1, F.lit(n)).alias("part"), F.lit(True).alias("guest"))
    here = F.array(F.struct(own.alias("part"), F.lit(False).alias("guest")))
    places = F.when(F.coalesce(F.array_contains(bounds, F.col("doc_id")), F.lit(False)), F.concat(here, F.array(before))).otherwise(here)
    order = Window.partitionBy("_place.part").orderBy("_place.guest", "doc_id")
    spread = docs.withColumn("_place", F.explode(places))
    return spread.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns}).filter("not _place.guest").drop("_place")


def edited_text(text: Column, other: Column) -> Column:
    """``text`` with its last half replaced by as many leading characters of ``other``, or all it has."""
    half = F.floor(F.length(text) / 2).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.length(text) - half), F.substring(other, F.lit(1), half))


def merged(prints: list[Column]) -> Column:
    """The fingerprint of several texts taken together."""
    return F.array_sort(reduce(F.array_union, prints))
