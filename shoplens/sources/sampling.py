"""Contiguous samples of the ordered log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.ordinal import block_starts, with_ordinal

ORDER = ["source_partition", "source_offset"]


def default_starts(n_rows: int, k: int = 5, spacing: float = 0.10) -> list[int]:
    """Slice starts at 0, 10 %, 20 % ... of the rows, rounded down."""
    return [int(n_rows * spacing * i) for i in range(k)] if n_rows else []


def default_size(n_rows: int, share: float = 0.02) -> int:
    """Slice length: 2 % of the rows, at least 1."""
    return max(1, int(n_rows * share))


def sample_chunks(log: DataFrame, starts: list[int] | None = None, size: int | None = None,
                  block: int = 100_000) -> DataFrame:
    """Messages whose ordinal in (partition, offset) order lies in a slice.

    Slices are ``[start, start + size)``; overlapping slices give a row once.
    Only blocks of the order that overlap a slice are numbered, so the cost
    beyond one counting pass is proportional to the sample.
    """
    starts_tbl = block_starts(log, ORDER, block=block).cache()
    n_rows = starts_tbl.agg(F.coalesce(F.sum("_n"), F.lit(0))).first()[0]
    starts = default_starts(n_rows) if starts is None else list(starts)
    size = default_size(n_rows) if size is None else int(size)
    if not starts:
        return log.limit(0).select(F.lit(0).cast("bigint").alias("ordinal"),
                                   "source_partition", "source_offset", "message_value")
    ranges = [(int(s), int(s) + size) for s in starts]

    def in_slices(lo_col, hi_col):
        cond = F.lit(False)
        for lo, hi in ranges:
            cond = cond | ((lo_col < F.lit(hi)) & (hi_col > F.lit(lo)))
        return cond

    wanted = starts_tbl.filter(in_slices(F.col("_start"), F.col("_start") + F.col("_n")))
    numbered = with_ordinal(log, ORDER, starts=wanted, block=block)
    ordv = F.col("ordinal")
    keep = F.lit(False)
    for lo, hi in ranges:
        keep = keep | ((ordv >= F.lit(lo)) & (ordv < F.lit(hi)))
    return numbered.filter(keep).select("ordinal", "source_partition", "source_offset",
                                        "message_value")
