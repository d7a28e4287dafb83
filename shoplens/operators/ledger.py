"""Batch signatures and the batch ledger: what each load contributed.

A batch is signed by the offset range it covers in each log partition, so a
replayed batch (same ranges) is recognised and skipped. The ledger holds one
row of counters per non-empty batch with the balance
``total = valid + quarantined + duplicates``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.cleaning import dedup_batch, valid_events

LEDGER_COUNTERS = ["total_rows", "valid_rows", "quarantined_rows", "duplicates_removed"]


def batch_signature(messages: DataFrame, by: list[str] | None = None) -> DataFrame:
    """``p:min-max`` per log partition, ascending partition order, joined by ';'.

    ``by`` groups messages into batches (one signature per group); without it
    the whole frame is one batch. Only one row per (batch, partition) is
    collected into the signature, never the messages themselves.
    """
    by = list(by or [])
    ranges = messages.groupBy(*by, "source_partition").agg(
        F.min("source_offset").alias("lo"), F.max("source_offset").alias("hi"))
    entry = F.struct(F.col("source_partition").alias("p"),
                     F.format_string("%d:%d-%d", "source_partition", "lo", "hi").alias("s"))
    signed = ranges.groupBy(*by).agg(F.sort_array(F.collect_list(entry)).alias("_e"))
    return signed.select(*by, F.array_join(F.col("_e.s"), ";").alias("signature"))


def file_signature(rows: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Sign a batch of file rows by its sorted ``name:size:mtime`` file list."""
    by = list(by or [])
    files = rows.select(*by, "file_name", "file_size", "file_modification_time").distinct()
    entry = F.format_string("%s:%d:%d", F.col("file_name"), F.col("file_size"),
                            F.unix_micros(F.col("file_modification_time")))
    return files.groupBy(*by).agg(
        F.array_join(F.sort_array(F.collect_list(entry)), ";").alias("signature"))


def ledger_counts(scored: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Counters per batch: total, valid after in-batch dedup, quarantined, duplicates."""
    by = list(by or [])
    totals = scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("quarantined_rows"),
        F.count_if(F.col("reject_reason").isNull()).alias("_valid_all"))
    keep = dedup_batch(valid_events(scored), keys=[*by, "event_time", "event_type", "product_id",
                                                   "user_id", "user_session"])
    kept = keep.groupBy(*by).agg(F.count(F.lit(1)).alias("valid_rows"))
    joined = totals.join(kept, by, "left") if by else totals.crossJoin(kept)
    return joined.select(
        *by, "total_rows", F.coalesce("valid_rows", F.lit(0)).cast("bigint").alias("valid_rows"),
        "quarantined_rows",
        (F.col("_valid_all") - F.coalesce("valid_rows", F.lit(0))).cast("bigint")
        .alias("duplicates_removed"))


def ledger_entry(scored: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Signature and counters of each batch (one row per batch)."""
    by = list(by or [])
    sig = batch_signature(scored, by)
    counts = ledger_counts(scored, by)
    if by:
        return sig.join(counts, by)
    return sig.crossJoin(counts)


def skip_replayed(batches: DataFrame, ledger: DataFrame, query_name: str | None = None
                  ) -> DataFrame:
    """Batches whose signature is not in the ledger; only exact matches skip."""
    seen = ledger
    if query_name is not None and "query_name" in ledger.columns:
        seen = seen.filter(F.col("query_name") == query_name)
    return batches.join(seen.select("signature").distinct(), "signature", "left_anti")


def ledger_totals(ledger: DataFrame) -> DataFrame:
    """The four counters summed over all batches; 0 for an empty ledger."""
    return ledger.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
                        for c in LEDGER_COUNTERS])
