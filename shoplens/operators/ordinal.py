"""Distributed row numbering in a total order, without a global window.

A window ``row_number() over (order by ...)`` without a partition sorts the
whole input in one task. Here the order is cut into coarse blocks (every
order column but the last, plus the last divided by ``block``), so:

1. rows per block are counted with a partial aggregate;
2. the block counts (about ``rows / block`` of them) get prefix sums;
3. each row's number is its block start plus its rank inside the block,
   a window over one block at a time.

Only the small table of block counts is ordered globally. Work per task is
bounded by one block, however skewed the leading order columns are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _blocks(order: list[str], block: int):
    *lead, last = order
    return [F.col(c) for c in lead] + [F.floor(F.col(last) / F.lit(block)).alias("_blk")]


def block_starts(df: DataFrame, order: list[str], partition_by: list[str] | None = None,
                 block: int = 100_000) -> DataFrame:
    """First ordinal of each non-empty block, per ``partition_by`` group."""
    partition_by = list(partition_by or [])
    *lead, _ = order
    coarse = [*lead, "_blk"]
    counts = df.groupBy(*partition_by, *_blocks(order, block)).agg(
        F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*partition_by).orderBy(*coarse) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.withColumn("_start", F.sum("_n").over(w) - F.col("_n"))


def with_ordinal(df: DataFrame, order: list[str], name: str = "ordinal",
                 partition_by: list[str] | None = None, block: int = 100_000,
                 starts: DataFrame | None = None) -> DataFrame:
    """``df`` with a 0-based ordinal in ``order`` (restarting per ``partition_by``).

    ``starts`` (from ``block_starts``) may be pre-filtered to the blocks of
    interest; rows of other blocks are then dropped by the join.
    """
    partition_by = list(partition_by or [])
    *lead, _ = order
    coarse = [*lead, "_blk"]
    starts = block_starts(df, order, partition_by, block) if starts is None else starts
    keyed = df.withColumn("_blk", F.floor(F.col(order[-1]) / F.lit(block)))
    joined = keyed.join(starts.select(*partition_by, *coarse, "_start"),
                        [*partition_by, *coarse])
    w = Window.partitionBy(*partition_by, *coarse).orderBy(*order)
    return joined.withColumn(name, (F.col("_start") + F.row_number().over(w) - 1).cast("bigint")) \
        .drop("_blk", "_start")
