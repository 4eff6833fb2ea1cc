"""Near-duplicate documents by MinHash with tensored banding.

A document's set holds its distinct five-word shingles. Two small collections
of hashes are drawn from it, each hash made of a few minima; a table key is
one hash of the first collection with one of the second. ``n + n`` hashes thus
serve ``n * n`` tables, and two documents meet in a table as soon as they
share any hash of each collection.

Documents that meet are compared on their full sets. Large groups never
expand into all pairs:

* equal sets are one class from the start;
* a document with too many shingles that no other candidate has cannot reach
  the threshold with any of them, and drops out;
* in each table group, all are first compared with its most typical member;
* only groups that are then still in several parts compare the documents
  outside their largest part with the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore import storage
from encore.llm.graph import components
from encore.llm.text import chunks, distinct_sets, mix, shingles, word_hashes

#: Percent of the union that two linked documents share.
THRESHOLD = 85
#: Hashes in each of the two collections. At the threshold itself, two
#: documents miss each other in all tables about once in 7,000 times.
COLLECTION = 10
#: Minima that make up a hash.
ROWS = 3

_SIGNATURE = "doc_id {}, n_shingles long, set_a long, set_b long, hashes array<long>"


def _long_lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values.view(np.int64)))


def _signatures(batches: Iterator[pa.RecordBatch], collection: int) -> Iterator[pa.RecordBatch]:
    factors = np.random.default_rng(5).integers(0, 2**63, 2 * collection * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    for batch in batches:
        for chunk in chunks(batch.column(1)):
            values, offsets = distinct_sets(*shingles(*word_hashes(chunk)))
            sizes, full = np.diff(offsets), np.diff(offsets) > 0
            at = offsets[:-1][full]
            hashes = np.zeros((len(chunk), 2 * collection), np.uint64)
            ids = np.zeros((2, len(chunk)), np.uint64)
            if full.any():
                for i, factor in enumerate(factors):
                    least = np.minimum.reduceat(mix_cheaply(values, factor), at)
                    hashes[full, i // ROWS] = mix(hashes[full, i // ROWS] + least)
                ids[0, full] = np.add.reduceat(values, at)
                ids[1, full] = np.add.reduceat(mix(values), at)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(chunk.first, len(chunk)), pa.array(sizes), *[pa.array(i.view(np.int64)) for i in ids],
                 _long_lists(hashes.reshape(-1), np.arange(len(chunk) + 1) * 2 * collection)],
                names=["doc_id", "n_shingles", "set_a", "set_b", "hashes"],
            )


def mix_cheaply(values: np.ndarray, factor: np.uint64) -> np.ndarray:
    """A reordering of hashes that are already well spread."""
    return (values ^ (factor >> np.uint64(7))) * factor


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunks(batch.column(1)):
            values, offsets = distinct_sets(*shingles(*word_hashes(chunk)))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(chunk.first, len(chunk)), _long_lists(values, offsets)], names=["doc_id", "shingles"])


def _table_keys(classes: DataFrame, collection: int) -> DataFrame:
    """(key, doc, f, s) for every table (f, s) in which a class representative meets another.

    Hashes that only one document has are left out before keys are formed.
    """
    parts = classes.select("doc", F.posexplode("hashes").alias("part", "hash"))
    shared = parts.groupBy("part", "hash").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").drop("_n")
    own = parts.join(shared, ["part", "hash"]).groupBy("doc").agg(F.collect_list(F.struct("part", "hash")).alias("own"))
    first, second = F.filter("own", lambda x: x.part < collection), F.filter("own", lambda x: x.part >= collection)
    pairs = own.select("doc", F.explode(first).alias("f"), second.alias("second")).select("doc", "f", F.explode("second").alias("s"))
    keyed = pairs.select(F.xxhash64("f.part", "f.hash", "s.part", "s.hash").alias("key"), "doc", F.col("f.part").alias("f"), F.col("s.part").alias("s"))
    met = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select("key")
    return keyed.join(met, "key")


def _linked(pairs: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """The pairs (a, b) whose full sets reach the threshold."""
    left = sets.select(F.col("doc").alias("a"), F.col("shingles").alias("_x"))
    right = sets.select(F.col("doc").alias("b"), F.col("shingles").alias("_y"))
    both = F.size(F.array_intersect("_x", "_y"))
    return pairs.join(left, "a").join(right, "b").filter(both * 100 >= (F.size("_x") + F.size("_y") - both) * threshold).select("a", "b")


def _first_equal(x: str, y: str, parts: range) -> Column:
    """The first of the ``parts`` in which two documents have the same hash."""
    return F.coalesce(*[F.when(F.get(F.col(x), F.lit(i)) == F.get(F.col(y), F.lit(i)), F.lit(i)) for i in parts])


def near_duplicates(docs: DataFrame, threshold: int = THRESHOLD, collection: int = COLLECTION) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every document.

    Documents are linked when they share at least ``threshold`` percent of the
    union of their sets; ``component_id`` is the smallest doc_id reachable over
    links and ``kept`` marks the one document that stands for its group. A text
    with fewer than five words is one shingle; a null text or one without words
    has none and is linked with nothing. doc_id must be unique; a row without
    one is kept and has no component. Other columns are not read. A lower
    threshold needs a larger ``collection`` of hashes to miss as few pairs.
    """
    spark = docs.sparkSession
    out = storage.new_run_dir(spark, "near_duplicates")
    rows = docs.select("doc_id", "text")
    id_type = rows.schema["doc_id"].dataType.simpleString()
    signed = storage.write_table(rows.mapInArrow(lambda batches: _signatures(batches, collection), _SIGNATURE.format(id_type)), f"{out}/signatures")
    classes = signed.filter("n_shingles > 0 and doc_id is not null").groupBy("set_a", "set_b", "n_shingles").agg(
        F.min("doc_id").alias("doc"), F.first("hashes").alias("hashes"))
    keys = storage.write_table(_table_keys(classes, collection), f"{out}/keys")

    candidates = keys.select("doc").distinct()
    texts = rows.join(candidates, F.col("doc_id") == F.col("doc"), "left_semi")
    sets = storage.write_table(texts.mapInArrow(_sets, f"doc_id {id_type}, shingles array<long>"), f"{out}/sets").withColumnRenamed("doc_id", "doc")
    alone = sets.select("doc", F.explode("shingles").alias("h")).groupBy("h").agg(F.count(F.lit(1)).alias("n"), F.first("doc").alias("doc"))
    alone = alone.filter("n = 1").groupBy("doc").agg(F.count(F.lit(1)).alias("alone"))
    common = sets.select("doc", F.size("shingles").alias("n")).join(alone, "doc", "left").select(
        "doc", "n", (F.col("n") - F.coalesce("alone", F.lit(0))).alias("common"))
    able = storage.checkpointed(common.filter(F.col("common") * 100 >= F.col("n") * threshold))
    keys = storage.checkpointed(keys.join(able, "doc"))
    sets = sets.join(able.select("doc"), "doc", "left_semi")

    typical = F.min(F.struct((-F.col("common") / F.col("n")).alias("rank"), "doc"))["doc"].alias("a")
    stars = keys.join(keys.groupBy("key").agg(typical), "key").filter("a != doc").select("a", F.col("doc").alias("b")).distinct()
    links = storage.checkpointed(_linked(stars, sets, threshold))
    names = components(links)

    keys = keys.join(names.withColumnRenamed("node", "doc"), "doc", "left").withColumn("part", F.coalesce("component", "doc"))
    parts = keys.groupBy("key", "part").agg(F.count(F.lit(1)).alias("n"))
    largest = parts.groupBy("key").agg(F.max(F.struct("n", "part"))["part"].alias("largest"), F.count(F.lit(1)).alias("parts"))
    split = keys.join(largest.filter("parts > 1"), "key").join(classes.select("doc", "hashes"), "doc")
    split = storage.checkpointed(split.select("key", "doc", "f", "s", "part", "largest", "n", "common", "hashes"))
    x, y = split.filter("part != largest").alias("x"), split.alias("y")
    # Two sets share at most what each has in common with any other candidate.
    most = F.least("x.common", "y.common")
    likely = most * 100 >= (F.col("x.n") + F.col("y.n") - most) * threshold
    # Of all tables in which two documents meet, only the first gives the pair.
    first = (F.col("x.f") == _first_equal("x.hashes", "y.hashes", range(collection))) & (F.col("x.s") == _first_equal("x.hashes", "y.hashes", range(collection, 2 * collection)))
    rest = x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.part") != F.col("y.part")) & likely & first)
    rest = rest.select(F.least("x.doc", "y.doc").alias("a"), F.greatest("x.doc", "y.doc").alias("b")).distinct()
    more = storage.checkpointed(_linked(rest, sets, threshold))
    if not more.isEmpty():
        names = components(links.union(more))

    named = classes.select("set_a", "set_b", "n_shingles", "doc").join(names.withColumnRenamed("node", "doc"), "doc", "left").select(
        "set_a", "set_b", "n_shingles", F.coalesce("component", "doc").alias("component_id"))
    result = signed.drop("hashes").join(named, ["set_a", "set_b", "n_shingles"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    component = F.when(F.col("doc_id").isNotNull(), component)
    return result.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))
