"""Streaming jobs over a stored log that is replayed slice by slice.

A stored log is one folder, which a file stream reads as one batch. Replayed in
slices, each written by many tasks, the jobs see it as it once arrived: watermarks
move, later batches correct earlier ones, and a load can stop in the middle.
"""

from __future__ import annotations

import os
import time
from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.rollup_state import rollup
from shoplens.plans.ingest import current_facts, ingest_event_log
from shoplens.plans.store import Store, read_back
from shoplens.schemas import ENVELOPE_SCHEMA
from shoplens.sources.files import read_event_log, read_table
from shoplens.streaming.hourly import newest_windows, start_hourly_funnel
from shoplens.streaming.progress import ProgressRecorder, progress_table
from shoplens.streaming.progress import throughput_report as throughput_of


#: Small enough that a batch's files make even tasks, however unevenly the log's own files cover a slice.
ROWS_PER_FILE = 100_000


def replay_log(spark: SparkSession, folder: str, inbox: str, drain: Callable[[DataFrame], object], slices: int = 4) -> None:
    """Write the log into ``inbox`` in slices of equal arrival time and ``drain`` its stream after each.

    Messages without an arrival time come first.
    """
    log = read_table(spark, folder, "event_log", ENVELOPE_SCHEMA)
    micros = F.unix_micros("source_timestamp")
    first, last = log.agg(F.min(micros), F.max(micros)).first()
    first = first or 0
    width = ((last or 0) - first) // slices + 1
    arrived = F.col("source_timestamp")
    for k in range(slices):
        # Plain bounds let the scan pass over files and row groups of other slices.
        since, until = (F.timestamp_micros(F.lit(first + i * width)) for i in (k, k + 1))
        inside = (arrived >= since) & (arrived < until)
        log.where(inside if k else inside | arrived.isNull()) \
           .write.mode("append").option("maxRecordsPerFile", ROWS_PER_FILE).parquet(inbox)
        drain(read_event_log(spark, inbox))


FIXED = ["event_time", "event_type", "product_id", "user_id", "user_session", "price",
         "source_partition", "source_offset"]


def hourly_window_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Every window of the log, those that are still open at its end too."""
    store = Store.create(spark, "hourly")
    sink = store.path("hourly_funnel")
    replay_log(spark, folder, store.path("inbox"), lambda stream: start_hourly_funnel(
        stream, sink, store.checkpoint("hourly"), sink="changes"))
    return newest_windows(read_back(
        spark, sink, "window_start timestamp, window_end timestamp, event_type string, "
        "events bigint, revenue decimal(38,2), batch_id bigint"))


def incremental_rollups(spark: SparkSession, folder: str) -> DataFrame:
    """The daily funnel as kept current by every batch, from merged partial rows."""
    store = Store.create(spark, "incremental")
    replay_log(spark, folder, store.path("inbox"), lambda stream: ingest_event_log(stream, store))
    return rollup("daily_funnel", store.rollup_state)


class _Crash(RuntimeError):
    pass


def reload_after_crash(spark: SparkSession, folder: str, crash_batch: int = 1) -> DataFrame:
    """Crash after batch ``crash_batch`` wrote its data, before its ledger row; restart."""
    store = Store.create(spark, "crash")
    inbox = store.path("inbox")
    state = {"crashed": False}

    def crash(batch_id: int, signature: str) -> None:
        if batch_id == crash_batch and not state["crashed"]:
            state["crashed"] = True
            raise _Crash(f"stopped before the ledger row of batch {batch_id}")

    def load(stream: DataFrame) -> None:
        crashed_before = state["crashed"]
        try:
            ingest_event_log(stream, store, before_ledger=crash)
        except (StreamingQueryException, _Crash):
            if crashed_before or not state["crashed"]:
                raise

    replay_log(spark, folder, inbox, load)
    ingest_event_log(read_event_log(spark, inbox), store)
    return current_facts(store).select(*FIXED)


def _recorded_run(spark: SparkSession, folder: str):
    store = Store.create(spark, "progress")
    recorder = ProgressRecorder()
    spark.streams.addListener(recorder)
    try:
        replay_log(spark, folder, store.path("inbox"),
                   lambda stream: ingest_event_log(stream, store))
        time.sleep(0.5)
    finally:
        spark.streams.removeListener(recorder)
    path = os.path.join(store.root, "progress")
    return store, progress_table(recorder, spark, path)


def stream_progress_log(spark: SparkSession, folder: str) -> DataFrame:
    _, progress = _recorded_run(spark, folder)
    return progress


def throughput_report(spark: SparkSession, folder: str) -> DataFrame:
    store, progress = _recorded_run(spark, folder)
    return throughput_of(progress, store.ledger())
