"""Mixing sources to target weights.

Every source is put in a random but repeatable order and cut at its exact
word budget. The running word count that the cut needs is distributed: a
source's hash range is split into about the square root of its document
count, so neither one range nor the list of ranges gets long, however large
a source is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from encore.llm.text import chunks, words
from encore.storage import checkpointed

#: Weights that sources get in code-point order of their names, repeating.
WEIGHTS = (1, 2, 3)
#: No source is repeated more often than this.
MAX_EPOCHS = 3
SEED = 17


@F.arrow_udf(LongType())
def word_count(text: pa.Array) -> pa.Array:
    """Number of words of a whole text; 0 for a null one."""
    return pa.array(np.concatenate([np.diff(words(chunk)[2]) for chunk in chunks(text)] or [np.zeros(0, np.int64)]))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.0, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add each source's ``target`` to (source, source_size), one row per source.

    The sources share ``share`` of all words by weight. A target stops at
    ``max_epochs`` times its source; the excess goes to the others by weight
    until none is above. That is one water level: with sources ordered by how
    early they fill up, the first one that the level leaves unfilled fixes it.
    """
    everything = Window.partitionBy()
    named = sizes.withColumns({
        "_weight": F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (
            F.pmod(F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(len(weights))) + 1).cast("int")),
        "_cap": F.col("source_size") * F.lit(float(max_epochs)),
    })
    filling = everything.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    rest = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))
    level = left / F.sum("_weight").over(rest)
    unfilled = named.withColumn("_level", F.when(level * F.col("_weight") <= F.col("_cap"), level))
    target = F.least("_cap", F.coalesce(F.max("_level").over(everything), F.lit(float("inf"))) * F.col("_weight"))
    return unfilled.withColumn("target", target).drop("_weight", "_cap", "_level")


def mix_sources(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.0, max_epochs: int = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """How many words the mix takes of every document.

    ``sized`` has doc_id, source and size (in words); the result adds
    source_size, target and ``taken``. A source's documents are all taken as
    often as the target holds the whole source; the rest of the target is
    filled in hash order, and the last document that it reaches is taken in
    part. Taken words of a source thus add up to its target, rounded down.

    A null source is a source like any other, last in order. Documents
    without words take none. Repeated rows count each; equal hashes are
    ordered by doc_id. Runs agree whatever the partitions are.
    """
    rows = checkpointed(sized.select("doc_id", "source", "size", F.xxhash64(F.lit(seed), "doc_id").alias("_order")))
    totals = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("_docs"))
    targets = source_targets(totals, weights, share, max_epochs).withColumnRenamed("source", "_source")
    part = F.floor((F.col("_order") / F.lit(2.0**64) + 0.5) * F.ceil(F.sqrt("_docs"))).cast("long")
    rows = rows.join(targets, F.col("source").eqNullSafe(F.col("_source"))).withColumn("_part", part)

    ranges = rows.groupBy("_source", "_part").agg(F.sum("size").alias("_words"))
    earlier = Window.partitionBy("_source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(F.col("_source").alias("_s"), F.col("_part").alias("_p"), F.coalesce(F.sum("_words").over(earlier), F.lit(0)).alias("_start"))
    within = Window.partitionBy("_source", "_part").orderBy("_order", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_before", F.coalesce(F.sum("size").over(within), F.lit(0)))
    rows = rows.join(ranges, F.col("_source").eqNullSafe(F.col("_s")) & (F.col("_part") == F.col("_p")))

    budget = F.floor("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("long")
    open_words = budget - epochs * F.col("source_size") - F.col("_start") - F.col("_before")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least("size", open_words))
    return rows.select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"))
