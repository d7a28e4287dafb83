"""Reads dropped files as they become complete, each once, and sets broken records aside."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.plans.ingest import drain_and_resume
from shoplens.plans.store import Store, read_back
from shoplens.schemas import RAW_FIELDS
from shoplens.sources.inbox import BLOCKS, finished_files, read_records

FINISHED = "file_name string, file_size long, modified_at timestamp, file_id long, batch_id long"

RECORDS = "file_id long, file_name string, line_number long, " + "".join(f"{name} string, " for name in RAW_FIELDS) + "problem string, batch_id int"


def read_batch(blocks: DataFrame, batch_id: int, store: Store) -> None:
    """Read the files that this batch completes.

    Blocks of files that still lack some wait for the next batch. Each table is
    written per batch, so a batch that is tried again replaces what it wrote; the
    names of finished files come last.
    """
    spark = blocks.sparkSession
    earlier = F.col("batch_id") < batch_id
    waiting = read_back(spark, store.path("waiting"), f"{BLOCKS}, batch_id long").where(F.col("batch_id") == batch_id - 1).drop("batch_id")
    done = read_back(spark, store.path("finished"), FINISHED).where(earlier)
    name = ["file_name", "file_size", "modified_at"]
    blocks = waiting.unionByName(blocks).join(done.select(*name), name, "left_anti")
    files = write(store, "finished-now", finished_files(blocks), batch_id)

    records = read_records(blocks.join(files.select("file_id"), "file_id", "left_semi"))
    records = write(store, "records", records.join(files.select("file_id", "file_name"), "file_id"), batch_id)
    broken = records.where("problem is not null").select("file_name", "line_number", F.col("problem").alias("reject_reason"))
    store.write_quarantine(broken.select("*", F.current_timestamp().alias("quarantined_at"), F.lit(f"inbox-{batch_id}").alias("batch_key")))
    write(store, "waiting", blocks.join(files.select(*name), name, "left_anti").where("not endswith(file_name, '.tmp')"), batch_id)
    write(store, "finished", files, batch_id)


def write(store: Store, table: str, rows: DataFrame, batch_id: int) -> DataFrame:
    """Write the rows of one batch into a table of the store; returns them as stored."""
    path = store.path(table, f"batch_id={batch_id}")
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def read_inbox(stream: DataFrame, store: Store, query_name: str = "inbox", trigger_seconds: int = 0):
    """Read a stream of file blocks into records until it is drained, or every few seconds."""
    def handler(blocks: DataFrame, batch_id: int) -> None:
        read_batch(blocks, batch_id, store)
    return drain_and_resume(stream, handler, store.checkpoint(query_name), trigger_seconds)


def inbox_records(store: Store) -> DataFrame:
    """All records read so far, broken ones too."""
    return read_back(store.spark, store.path("records"), RECORDS)
