"""Table maintenance: rebuild, backfill, compaction, retention, layout, reset.

Jobs that replace a table write a new location and then point readers at
it; none overwrites the files it is reading. Deleting folders is limited to
stores this process created itself (``Store.owned``).
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.operators import rollups as R
from shoplens.operators.rollup_state import ROLLUPS, rollup, signed
from shoplens.operators.sessions import match_sessions
from shoplens.operators.versions import latest_events
from shoplens.plans.ingest import ROWS_PER_FILE
from shoplens.plans.store import FACT_SORT, Store, _exists, batch_key, read_back


class Refused(RuntimeError):
    """A maintenance job declined to run (no confirmation, or a load is running)."""


def streaming_active(spark: SparkSession) -> bool:
    """True while any structured stream of this session is running."""
    return any(q.isActive for q in spark.streams.active)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                sort_by: list[str] | None = None, codec: str = "zstd",
                mode: str = "overwrite") -> DataFrame:
    """Write a Parquet table with an explicit layout (partitions, sort, codec).

    Returns the table as read back from ``path`` (an empty frame of the same
    columns when nothing was written, with partition columns last, as a
    partitioned read would give them).
    """
    if sort_by:
        # partition columns first: the writer then keeps this order instead of sorting again
        df = df.sortWithinPartitions(*dict.fromkeys([*(partition_by or []), *sort_by]))
    w = df.write.mode(mode).option("compression", codec)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    parts = list(partition_by or [])
    schema = T.StructType([f for f in df.schema.fields if f.name not in parts]
                          + [df.schema[p] for p in parts])
    return read_back(df.sparkSession, path, schema)


class VerificationFailed(RuntimeError):
    """Rebuilt rollups or loaded tables do not reconcile; names the failed checks."""


def new_version() -> str:
    """Names of later versions sort after those of earlier ones."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")


def write_version(store: Store, state: Callable[[str], DataFrame]) -> str:
    """Write the state of all seven rollups as a version that no reader sees yet.

    The batches committed before are written down with it; readers add only later ones.
    """
    version = new_version()
    store.committed().coalesce(1).write.parquet(store.path("versions", version, "covered"))
    for name in ROLLUPS:
        write_table(state(name), store.path("versions", version, name))
    return version


def rebuild_rollups(current: DataFrame, store: Store, confirm: bool = False, force: bool = False,
                    compact_first: bool = False, source_total: DataFrame | None = None) -> DataFrame:
    """Recompute all seven rollups from current facts, verify them, then let readers see them.

    Refuses without ``confirm``, or while a stream is loading unless ``force``. With
    ``compact_first`` the facts are first written as a compacted table, which the
    rollups then read. The new rollups must agree exactly with the facts and, if
    the store has a ledger, facts and quarantine with the ledger (and the
    ledger with ``source_total``, if given). Otherwise ``VerificationFailed`` names
    the failed checks, and readers keep the rollups that they had.
    Returns ``rollup, row_count``.
    """
    if not confirm:
        raise Refused("rebuild_rollups needs confirm=True; nothing was written")
    if streaming_active(current.sparkSession) and not force:
        raise Refused("a load is running; pass force=True to rebuild anyway")
    if compact_first:
        current = write_table(sized(current, current.count(), FACT_SORT), store.path("compacted", new_version()), ["event_date"], FACT_SORT)
    rows = signed(current).persist()
    try:
        version = write_version(store, lambda name: ROLLUPS[name].build(rows))
        failed = failed_checks(store, version, rows, source_total)
    finally:
        rows.unpersist()
    if failed:
        raise VerificationFailed("rebuilt rollups do not reconcile: " + ", ".join(failed))
    store.publish(version)
    counts = [rollup(name, store.rollup_state).agg(F.lit(name).alias("rollup"), F.count("*").alias("row_count")) for name in ROLLUPS]
    return reduce(DataFrame.unionByName, counts)


def restore_sessions(current: DataFrame, store: Store, max_gap: int = 1800) -> DataFrame:
    """Write current facts into a new store with lost sessions restored, and build its rollups from them.

    Events that turn out to be there with their session already are left out. Facts that
    have a session stay as they are, and so do those whose session can't be told.
    Returns the events that had no session, as ``match_sessions`` gives them.
    """
    # matching and the new store read the facts many times; written once, they are found once
    current = write_table(current, store.path("current"))
    found = write_table(match_sessions(current, max_gap), store.path("matched"))
    restored = found.where("outcome <> 'duplicate'").withColumn("user_session", F.coalesce("restored_session", "user_session"))
    adopt_facts(store, current.where("not user_session <=> ''").unionByName(restored.select(*current.columns)), "restored-sessions")
    rebuild_rollups(latest_events(store.facts()), store, confirm=True)
    return found


def failed_checks(store: Store, version: str, facts: DataFrame, source_total: DataFrame | None) -> list[str]:
    """Names of the checks that a version of the rollups fails."""
    from shoplens.operators import quality as Q
    from shoplens.operators.ledger import ledger_totals

    side = Q.rollup_totals(lambda name: store.version_state(name, version))
    checks = Q.reconcile_rollups(side, Q.reconcile_totals(facts), 0, 0, 0.0).select("check_name", "status")
    if store.exists("ledger"):
        ledger = store.ledger()
        source_total = ledger_totals(ledger).select(F.col("total_rows").alias("source_total")) if source_total is None else source_total
        conserved = Q.reconcile_conservation(source_total, ledger, facts, store.quarantine())
        checks = checks.unionByName(conserved.select("check_name", "status"))
    return [r[0] for r in checks.where("status = 'fail'").collect()]


def fold_partials(store: Store) -> str:
    """Merge what readers see of all rollups into a new version, so they need no older partials."""
    version = write_version(store, store.rollup_state)
    store.publish(version)
    return version


def backfill_revenue(rollup: DataFrame, current: DataFrame) -> DataFrame:
    """Add ``revenue`` to an events-only hourly rollup and fill it from all history.

    Revenue per key is computed from current facts and joined on the rollup
    key; existing event counts are kept as they are; keys without purchases
    get 0.
    """
    keys = ["event_date", "hour_of_day", "day_of_week", "event_type"]
    revenue = R.hourly_activity(current).select(*keys, "revenue")
    return rollup.join(revenue, keys, "left").select(
        *keys, "events", F.coalesce("revenue", F.lit(0)).cast("decimal(38,2)").alias("revenue"))


def backfill_new_rollup(store: Store, name: str, current: DataFrame) -> DataFrame:
    """Create a rollup that did not exist (for example ``daily_buyers``) from all history.

    The rollup is computed from current facts and written as a new table
    under ``backfilled/<name>``; returns it as read back.
    """
    rows = signed(current)
    return write_table(rollup(name, lambda part: ROLLUPS[part].build(rows)), store.path("backfilled", name))


def compact_facts(stored: DataFrame, target: str, dates: list[str] | None = None,
                  partition_by: str = "event_date") -> DataFrame:
    """Rewrite facts without superseded versions or repeats into ``target``.

    With ``dates`` only those days are deduplicated; other days are copied
    unchanged. The input is never overwritten; readers switch to
    ``target``. Returns the compacted table as read from ``target``.
    """
    if dates:
        lit_dates = [F.lit(d).cast("date") for d in dates]
        chosen = stored.filter(F.col("event_date").isin(*lit_dates))
        rest = stored.filter(~F.col("event_date").isin(*lit_dates))
        out = latest_events(chosen).unionByName(rest)
    else:
        out = latest_events(stored)
    return write_table(sized(out, stored.count(), [partition_by, *FACT_SORT]), target, [partition_by],
                       [c for c in FACT_SORT if c != partition_by])


def sized(rows: DataFrame, count: int, order: list[str]) -> DataFrame:
    """Rows cut into ranges of an order, one per ``ROWS_PER_FILE`` rows, so each task writes about one file.

    A day with a third of all rows is written by a third of the tasks.
    """
    return rows.repartitionByRange(max(1, -(-count // ROWS_PER_FILE)), *dict.fromkeys(order))


def relayout(stored: DataFrame, target: str, partition_by: str | None = "event_date",
             sort_by: list[str] | None = None, codec: str = "zstd") -> DataFrame:
    """Copy facts into another layout (monthly, filter-aligned sort, codec); same rows.

    ``partition_by='event_month'`` adds a ``yyyy-MM`` column for monthly
    partitions. Rows are range-partitioned on the sort key before the write,
    so files cover disjoint key ranges and their statistics prune well.
    """
    sort_by = sort_by or FACT_SORT
    df = stored
    if partition_by == "event_month":
        df = df.withColumn("event_month", F.date_format("event_date", "yyyy-MM"))
    df = sized(df, stored.count(), sort_by)
    out = write_table(df, target, [partition_by] if partition_by else None, sort_by, codec)
    return out.drop("event_month") if partition_by == "event_month" else out


def layout_report(spark: SparkSession, tables: dict[str, str], limit: int = 1000) -> DataFrame:
    """Rows, bytes and files per table, and the most files in one partition.

    Status is 'warn' at half of ``limit`` files in one partition and 'fail'
    at ``limit``. File sizes come from the scan's ``_metadata`` column, so
    the report is one distributed aggregate per table.
    """
    parts = []
    for name, path in tables.items():
        if not _exists(spark, path):
            parts.append(spark.createDataFrame(
                [(name, 0, 0, 0, 0, 0)], "table string, rows bigint, bytes bigint, files bigint, "
                "max_files_per_partition bigint, partitions bigint"))
            continue
        df = spark.read.parquet(path).select(
            F.col("_metadata.file_path").alias("f"), F.col("_metadata.file_size").alias("s"))
        per_file = df.groupBy("f").agg(F.count(F.lit(1)).alias("rows"), F.max("s").alias("bytes"))
        part_dir = F.regexp_replace("f", "/[^/]*$", "")
        per_part = per_file.groupBy(part_dir.alias("p")).agg(F.count(F.lit(1)).alias("files"))
        tot = per_file.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"),
                           F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes"),
                           F.count(F.lit(1)).alias("files"))
        mx = per_part.agg(F.coalesce(F.max("files"), F.lit(0)).alias("max_files_per_partition"),
                          F.count(F.lit(1)).alias("partitions"))
        parts.append(tot.crossJoin(mx).select(F.lit(name).alias("table"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    m = F.col("max_files_per_partition")
    return out.withColumn("status", F.when(m >= limit, "fail")
                          .when(m >= F.lit(limit / 2), "warn").otherwise("ok"))


def expire_rows(store: Store, table: str, time_col: str, days: int, now: str,
                month_col: str, schema: T.StructType | None = None) -> DataFrame:
    """Retention on a month-partitioned table of the store.

    Rows with ``time_col <= now - days`` are dropped. Months wholly before
    the cutoff are dropped as whole partitions (folders of an owned store);
    only the month containing the cutoff is rewritten, with the table's own
    partition columns; later months are not touched. Returns the table
    (empty, of ``schema``, when it holds no rows).
    """
    spark = store.spark
    path = store.path(table)
    cutoff = dt.datetime.fromisoformat(now) - dt.timedelta(days=days)
    boundary = cutoff.strftime("%Y-%m")
    if not store.exists(table):
        return spark.createDataFrame([], schema)
    df = spark.read.parquet(path)
    months = [r[0] for r in df.select(month_col).distinct().collect()]
    for m in months:
        if m < boundary:
            store.drop_partition(table, month_col, m)
    keep = df.filter((F.col(month_col) == boundary)
                     & (F.col(time_col) > F.lit(cutoff.strftime("%Y-%m-%d %H:%M:%S"))
                        .cast("timestamp")))
    staging = store.path("staging", f"{table}-{uuid.uuid4().hex[:12]}")
    keep.write.mode("overwrite").parquet(staging)
    boundary_rows = spark.read.parquet(staging).withColumn(month_col, F.lit(boundary))
    nested = [month_col, "batch_key"] if table == "quarantine" else [month_col]
    store.drop_partition(table, month_col, boundary)
    if not boundary_rows.isEmpty():
        boundary_rows.write.mode("append").partitionBy(*nested).parquet(path)
    store.drop(os.path.relpath(staging, store.root))
    if not store.exists(table):
        return spark.createDataFrame([], df.schema)
    return spark.read.parquet(path)


def reset_tables(store: Store, dates: list[str] | None = None) -> None:
    """Empty every managed table and the stream checkpoints, or clear some days.

    With ``dates`` the facts of these days and their part of every rollup are gone
    for all readers at once; sessions that reach into other days keep the rest.
    Nothing is deleted or rewritten, and batches loaded later may fill the days
    again. Without dates everything is removed, which only the run that made the
    store may do; the next load starts from the beginning.
    """
    if dates:
        store.clear_days(dates)
        return
    for name in ("facts", "quarantine", "ledger", "rollups", "versions", "published", "cleared", "checkpoints"):
        store.drop(name)


def adopt_facts(store: Store, stored: DataFrame, name: str = "adopted") -> None:
    """Take an existing fact table into a new store, as if it had been loaded as one batch."""
    key = batch_key(name, name)
    store.write_facts(stored.withColumn("batch_key", F.lit(key)))
    counts = stored.agg(F.count("*").alias("n")).crossJoin(latest_events(stored).agg(F.count("*").alias("kept"))).first()
    store.append_ledger({
        "query_name": name, "batch_id": 0, "batch_key": key, "signature": name, "total_rows": counts["n"], "valid_rows": counts["kept"],
        "quarantined_rows": 0, "duplicates_removed": counts["n"] - counts["kept"], "processed_at": dt.datetime.now(dt.timezone.utc)})
