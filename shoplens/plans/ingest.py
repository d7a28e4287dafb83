"""Idempotent loading of the message log and of dropped CSV files.

One micro-batch is loaded by ``load_batch``:

1. score every message (one narrow projection), persisted for reuse;
2. sign the batch by its position ranges; skip it if the ledger has the
   signature already (a replay);
3. deduplicate valid rows by event identity inside the batch;
4. write facts by ``event_date``, rejects to quarantine and what the batch
   changes in each of the seven rollups, all keyed by the batch key so a
   retry overwrites them;
5. append the ledger row last.

A crash anywhere before step 5 leaves only rows that readers ignore (no
ledger row yet) and that the retried batch overwrites. The stream
checkpoint is committed by Spark after the batch function returns, so a
restart re-runs exactly the unfinished batch.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.cleaning import (
    ENVELOPE_POSITION,
    dedup_batch,
    fact_inputs,
    fact_rows,
    quarantined_events,
    score_csv_rows,
    score_events,
    valid_events,
)
from shoplens.operators.ledger import file_signature
from shoplens.operators.rollup_state import ROLLUPS, changes, repeated_marks, signed
from shoplens.plans.store import Store, batch_key
from shoplens.schemas import FACT_SCHEMA, IDENTITY_KEYS, RAW_FIELDS
from shoplens.session import use_utc
from shoplens.sources.files import align_to_schema, spread
from shoplens.sources.inbox import BLOCK_BYTES, file_blocks, file_listing, read_records, stream_event_csv

log = logging.getLogger("shoplens.ingest")

def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


# Target rows per fact file and day; a batch's valid rows are spread over
# ceil(rows / this) identity-hash groups per day, each written by one task.
ROWS_PER_FILE = 1_000_000


def load_scored(scored: DataFrame, store: Store, batch_id: int, query_name: str,
                signature: str, position: list[str], total: int, rejected: int,
                before_ledger: Callable[[int, str], None] | None = None,
                clock: dt.datetime | None = None,
                rows_per_file: int = ROWS_PER_FILE) -> dict | None:
    """Write one scored, signed batch; returns its ledger row, or None if skipped.

    ``total`` and ``rejected`` are the batch's message counts. Valid rows are
    shuffled once, on (event_date, a hash of the identity modulo
    ``ceil(valid / rows_per_file)``): the dedup window is partitioned by
    those columns plus the identity, so it needs no second exchange, and each
    task writes whole (day, group) slices, one file each, instead of one
    file per task and day.
    """
    if store.is_replayed(query_name, signature):
        log.info("batch %s skipped: %s is already in the ledger", batch_id, signature)
        return None
    key = batch_key(query_name, signature)
    clock = clock or _now()
    stamp = F.lit(clock).cast("timestamp")

    groups = max(1, -(-(total - rejected) // rows_per_file))
    inputs = fact_inputs(valid_events(scored), position) \
        .withColumn("event_date", F.to_date("event_time")) \
        .withColumn("_group", F.pmod(F.xxhash64(*IDENTITY_KEYS), F.lit(groups)))
    laid_out = inputs.repartition("event_date", "_group")
    valid = dedup_batch(laid_out, order_by=position,
                        keys=["event_date", "_group", *IDENTITY_KEYS]).drop("_group")
    facts = fact_rows(valid, position, ingested_at=stamp)
    if position == ENVELOPE_POSITION[:2]:
        facts = align_to_schema(facts, FACT_SCHEMA)
    facts = facts.withColumn("batch_key", F.lit(key)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # one row per day of the batch
        days = {r["event_date"]: r["count"] for r in facts.groupBy("event_date").count().collect()}
        valid_rows = sum(days.values())
        rejects = quarantined_events(scored, stamp).withColumn("batch_key", F.lit(key))
        with rollup_changes(facts, store, list(days), position) as counted:
            run_together(facts.sparkSession, [
                lambda: store.write_quarantine(rejects),
                *[partial(store.write_partial, name, state.build(counted).withColumn("batch_key", F.lit(key)))
                  for name, state in ROLLUPS.items()]])
        # last, as the changes are found among the facts stored before
        store.write_facts(facts)
    finally:
        facts.unpersist()
    if before_ledger is not None:
        before_ledger(batch_id, signature)
    row = {
        "query_name": query_name, "batch_id": int(batch_id), "batch_key": key,
        "signature": signature, "total_rows": int(total),
        "valid_rows": int(valid_rows), "quarantined_rows": int(rejected),
        "duplicates_removed": int(total - rejected - valid_rows),
        "processed_at": clock,
    }
    store.append_ledger(row)
    log.info("batch %s written: %s", batch_id, row)
    return row


@contextmanager
def kept(rows: DataFrame) -> Iterator[DataFrame]:
    """Rows that several jobs read, stored until the block ends."""
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def rollup_changes(facts: DataFrame, store: Store, days: list[dt.date], position: list[str]) -> Iterator[DataFrame]:
    """What a batch changes in the rollups, given what is stored for its days."""
    if not store.has_facts():
        with kept(signed(facts)) as counted:
            yield counted
        return
    stored = store.facts(position).where(F.col("event_date").isin(days))
    with kept(repeated_marks(facts, stored)) as marks:
        # Once they are counted Spark knows their size, and broadcasts them if they are few.
        marks.count()
        with kept(changes(facts, stored, position, marks)) as counted:
            yield counted


def run_together(spark: SparkSession, jobs: list[Callable[[], object]]) -> None:
    """Run independent small jobs side by side; the first error is raised once all have ended."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    for job in running:
        job.result()


def keep_payload_of_rejects(scored: DataFrame) -> DataFrame:
    """Drop the payload text of valid rows (only the quarantine stores it).

    The persisted batch then holds typed fields for every message but the
    raw JSON only for the few rejected ones.
    """
    return scored.withColumn("raw_value",
                             F.when(F.col("reject_reason").isNotNull(), F.col("raw_value")))


def profile_batch(scored: DataFrame) -> tuple[str, int, int] | None:
    """Signature, message count and rejected count of a scored batch, in one pass.

    One row per log partition is collected (its offset range and counts);
    an empty batch gives None.
    """
    parts = scored.groupBy("source_partition").agg(
        F.min("source_offset").alias("lo"), F.max("source_offset").alias("hi"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("bad")).collect()
    if not parts:
        return None
    parts = sorted(parts, key=lambda r: r["source_partition"])
    signature = ";".join(f"{r['source_partition']}:{r['lo']}-{r['hi']}" for r in parts)
    return signature, sum(r["n"] for r in parts), sum(r["bad"] for r in parts)


def load_batch(batch: DataFrame, batch_id: int, store: Store, query_name: str = "clean",
               before_ledger: Callable[[int, str], None] | None = None,
               min_partitions: int | None = None) -> dict | None:
    """Load one micro-batch of log envelopes; empty batches are ignored.

    A batch with fewer splits than ``min_partitions`` (default: the
    cluster's parallelism) is spread first, so parsing uses every core.
    """
    use_utc(batch.sparkSession)
    scored = keep_payload_of_rejects(score_events(spread(batch.drop("message_key"), min_partitions))) \
        .drop("json_malformed").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        profile = profile_batch(scored)
        if profile is None:
            return None
        signature, total, rejected = profile
        return load_scored(scored, store, batch_id, query_name, signature,
                           ["source_partition", "source_offset"], total, rejected,
                           before_ledger)
    finally:
        scored.unpersist()


def drain_and_resume(stream: DataFrame, handler: Callable[[DataFrame, int], object],
                     checkpoint: str, trigger_seconds: int = 0, query_name: str | None = None,
                     timeout: float | None = None):
    """Start a ``foreachBatch`` stream; trigger 0 drains what is there and stops.

    With ``trigger_seconds > 0`` the stream fires every N seconds and keeps
    running; the caller stops it. One checkpoint per query; a restart with
    the same checkpoint resumes after the last committed batch.
    """
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if trigger_seconds and trigger_seconds > 0:
        return writer.trigger(processingTime=f"{int(trigger_seconds)} seconds").start()
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination(timeout)
    return q


def ingest_event_log(stream: DataFrame, store: Store, query_name: str = "clean",
                     trigger_seconds: int = 0,
                     before_ledger: Callable[[int, str], None] | None = None,
                     min_partitions: int | None = None):
    """Load a stream of log envelopes into the store (see module doc)."""
    def handler(df: DataFrame, batch_id: int) -> None:
        load_batch(df, batch_id, store, query_name, before_ledger, min_partitions)
    return drain_and_resume(stream, handler, store.checkpoint(query_name), trigger_seconds)


def batch_summary(scored: DataFrame) -> DataFrame:
    """Debug view of one scored batch: totals repeated on one row per reject reason.

    ``valid`` counts valid messages before dedup (unlike the ledger);
    ``duplicates`` are the valid messages the identity dedup would remove;
    ``balanced`` checks ``total = valid + quarantined``. The row with a NULL
    reason counts the valid messages.
    """
    totals = scored.agg(F.count(F.lit(1)).alias("total"),
                        F.count_if(F.col("reject_reason").isNull()).alias("valid"),
                        F.count_if(F.col("reject_reason").isNotNull()).alias("quarantined"))
    kept = dedup_batch(valid_events(scored).select(*IDENTITY_KEYS, "source_partition",
                                                   "source_offset")) \
        .agg(F.count(F.lit(1)).alias("_kept"))
    reasons = scored.groupBy("reject_reason").agg(F.count(F.lit(1)).alias("reason_count"))
    return reasons.crossJoin(totals.crossJoin(kept)).select(
        "reject_reason", "reason_count", "total", "valid", "quarantined",
        (F.col("valid") - F.col("_kept")).alias("duplicates"),
        (F.col("total") == F.col("valid") + F.col("quarantined")).alias("balanced"))


def debug_sink(batch: DataFrame, batch_id: int, path: str | None = None,
               sample: int = 5) -> DataFrame:
    """The debug sink: summarise a batch, log a few rejected payloads, write nothing else.

    The summary is appended to ``path`` when given. Only ``sample`` rejected
    rows are taken for the log.
    """
    scored = score_events(batch).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        summary = batch_summary(scored).withColumn("batch_id", F.lit(int(batch_id)))
        summary = summary.persist(StorageLevel.MEMORY_AND_DISK)
        for r in summary.orderBy(F.col("reason_count").desc()).collect():
            log.info("batch %s: %s", batch_id, r.asDict())
        for r in scored.filter(F.col("reject_reason").isNotNull()) \
                .select("reject_reason", "raw_value").limit(sample).collect():
            log.info("batch %s sample reject: %s", batch_id, r.asDict())
        if path:
            summary.coalesce(1).write.mode("append").parquet(path)
        return summary
    finally:
        scored.unpersist()


def noop_sink(batch: DataFrame, batch_id: int) -> None:
    """The throughput sink: the whole cleaning of the batch, nothing written."""
    dry_run(batch)


def clean_stream(stream: DataFrame, sink: str = "load", store: Store | None = None,
                 checkpoint: str | None = None, trigger_seconds: int = 0,
                 query_name: str = "clean", summary_path: str | None = None):
    """Stateless cleaning of a log stream into one of three sinks.

    ``load`` writes facts, quarantine, rollup partials and the ledger
    (``load_batch``); ``debug`` logs a per-batch summary (``debug_sink``);
    ``noop`` runs everything and writes nothing (``dry_run``). Each mode and
    sink keeps its own checkpoint, so switching sinks never skips data.
    """
    if sink == "load":
        if store is None:
            raise ValueError("the load sink needs a store")
        return ingest_event_log(stream, store, query_name, trigger_seconds)
    if checkpoint is None:
        if store is None:
            raise ValueError("a checkpoint folder or a store is needed")
        checkpoint = store.checkpoint(f"{query_name}-{sink}")
    handlers = {"debug": lambda df, i: debug_sink(df, i, summary_path), "noop": noop_sink}
    return drain_and_resume(stream, handlers[sink], checkpoint, trigger_seconds)


def current_facts(store: Store, position: list[str] | None = None) -> DataFrame:
    """Committed facts with one row per identity: the earliest loaded position wins.

    Cross-batch repeats of an identity are collapsed on read (merge on read);
    the window includes ``event_date`` so date filters reach the scan.
    """
    facts = store.facts(position)
    if position is None:
        position = [c for c in ("source_partition", "source_offset", "file_name", "line_number")
                    if c in facts.columns]
    return dedup_batch(facts, order_by=position, keys=["event_date", *IDENTITY_KEYS]) \
        .drop("batch_key")


# ---- dropped CSV files ------------------------------------------------------------------

FILE_POSITION = ["file_name", "line_number"]


def load_csv_rows(rows: DataFrame, store: Store, batch_id: int = 0,
                  query_name: str = "csv_load", signature: str | None = None,
                  before_ledger: Callable[[int, str], None] | None = None) -> dict | None:
    """Load a batch of CSV rows (file position plus nine strings) like log messages.

    Rows of files ending in ``.tmp`` are unfinished uploads and ignored.
    Without an explicit signature the batch is signed by its sorted file
    names and row counts.
    """
    use_utc(rows.sparkSession)
    rows = rows.filter(~F.col("file_name").endswith(".tmp"))
    payload = F.to_json(F.struct(*[F.col(n) for n in RAW_FIELDS]), {"ignoreNullFields": "false"})
    scored = score_csv_rows(rows.select(*FILE_POSITION, *RAW_FIELDS, payload.alias("raw_value"))) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # One row per file of the batch: its row count, last line and rejects.
        files = scored.groupBy("file_name").agg(
            F.count(F.lit(1)).alias("n"), F.max("line_number").alias("last"),
            F.count_if(F.col("reject_reason").isNotNull()).alias("bad")).collect()
        if not files:
            return None
        if signature is None:
            signature = ";".join(sorted(f"{r['file_name']}:{r['n']}:{r['last']}" for r in files))
        total, rejected = sum(r["n"] for r in files), sum(r["bad"] for r in files)
        return load_scored(scored, store, batch_id, query_name, signature, FILE_POSITION,
                           total, rejected, before_ledger)
    finally:
        scored.unpersist()


def load_dropped_csv(spark: SparkSession, inbox: str, store: Store, archive: str | None = None,
                     query_name: str = "csv_load", trigger_seconds: int = 0,
                     max_files_per_trigger: int | None = None, block_bytes: int = BLOCK_BYTES):
    """Stream dropped CSV files from ``inbox`` into the store.

    Files are read in blocks, so one large file loads in many tasks. Each batch is
    signed by its sorted ``name:size:mtime`` file list, so a replayed batch of the
    same files is skipped. Records with the wrong number of fields are rejected
    with their file and line.
    """
    def handler(files: DataFrame, batch_id: int) -> None:
        # the list is one row per file
        signed_by = file_signature(files.select(
            F.element_at(F.split("path", "/"), -1).alias("file_name"), F.col("length").alias("file_size"),
            F.col("modificationTime").alias("file_modification_time"))).first()
        if signed_by is None or not signed_by["signature"]:
            return
        blocks = file_blocks(files, block_bytes)
        names = files.select(*file_listing())
        records = read_records(blocks).join(names.select("file_id", "file_name"), "file_id")
        load_csv_rows(records, store, batch_id, query_name, signed_by["signature"])

    stream = stream_event_csv(spark, inbox, archive, max_files_per_trigger)
    return drain_and_resume(stream, handler, store.checkpoint(query_name), trigger_seconds)


# ---- dry run ----------------------------------------------------------------------------

def dry_run_counts(env: DataFrame) -> DataFrame:
    """What a load of ``env`` would write, computed fully and written nowhere.

    ``valid`` counts rows left by ``dedup_batch``; ``duplicates`` the valid
    messages removed as repeats; ``total = valid + quarantined + duplicates``.
    """
    scored = score_events(env)
    totals = scored.agg(F.count(F.lit(1)).alias("total"),
                        F.count_if(F.col("reject_reason").isNotNull()).alias("quarantined"),
                        F.count_if(F.col("reject_reason").isNull()).alias("_valid_all"))
    kept = dedup_batch(valid_events(scored)).agg(F.count(F.lit(1)).alias("valid"))
    return totals.crossJoin(kept).select(
        "total", "valid", "quarantined",
        (F.col("_valid_all") - F.col("valid")).alias("duplicates"))


def dry_run(env: DataFrame) -> None:
    """Run the full cleaning into the no-op sink: valid (deduplicated) and rejected rows.

    The batch is scored once and persisted for both outputs, as a load does.
    """
    scored = score_events(env).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        position = ENVELOPE_POSITION[:2]
        valid = dedup_batch(fact_inputs(valid_events(scored), position))
        fact_rows(valid, position).write.format("noop").mode("overwrite").save()
        quarantined_events(scored).write.format("noop").mode("overwrite").save()
    finally:
        scored.unpersist()
