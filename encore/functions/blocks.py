"""Large groups dealt into blocks, so that no task holds a whole one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deal_blocks(rows: DataFrame, group: str, key: str, size: int | Column, block: str, blocks: str) -> DataFrame:
    """Give each row the number of its ``block`` and the number of ``blocks`` in its group.

    Blocks hold about ``size`` rows, a number or a column made from ``group``.
    A row's block follows from ``key`` and the size of its group alone.
    """
    counts = rows.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / size).cast("int").alias(blocks))
    return rows.join(counts, group).withColumn(block, F.pmod(F.xxhash64(key), F.col(blocks)).cast("int"))


def repeat_for(rows: DataFrame, other: DataFrame, group: str, block: str, blocks: str) -> DataFrame:
    """Repeat each row for every block that the same group has in ``other``; groups missing there are left out."""
    sizes = other.select(group, blocks).distinct()
    return rows.join(sizes, group).withColumn(block, F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))).drop(blocks)
