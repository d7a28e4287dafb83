"""Audit jobs: run the checks, record them, then gate; supervised file loads."""

from __future__ import annotations

import datetime as dt
import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators import quality as Q
from shoplens.operators.ledger import ledger_totals
from shoplens.plans.ingest import current_facts, ingest_event_log
from shoplens.plans.store import Store
from shoplens.schemas import CHECK_RESULT_SCHEMA

log = logging.getLogger("shoplens.audit")

DETAIL_LIMIT = 500


def as_history(results: DataFrame, job: str, run_id: str, checked_at: dt.datetime | None = None
               ) -> DataFrame:
    """Check results as history rows: clock, job and run added, detail cut to 500 characters."""
    clock = (checked_at or dt.datetime.now(dt.timezone.utc)).replace(microsecond=0)
    return results.select(
        F.lit(clock).cast("timestamp").alias("checked_at"), F.lit(job).alias("job"),
        F.lit(run_id).alias("run_id"), "check_name", "category", "status",
        F.col("observed").cast("double").alias("observed"),
        F.coalesce(F.col("expected").cast("string"), F.lit("")).alias("expected"),
        F.coalesce(F.col("detail").cast("string"), F.lit("")).alias("detail"))


def record_checks(history_rows: DataFrame, path: str) -> tuple[DataFrame, Exception | None]:
    """Append history rows (detail cut to 500 code points) partitioned by month.

    A failed write is logged and returned, never raised, so recording can
    not stop the job that produced the checks.
    """
    rows = history_rows.withColumn("detail", F.substring("detail", 1, DETAIL_LIMIT)) \
        .withColumn("checked_month", F.date_format("checked_at", "yyyy-MM"))
    try:
        rows.write.mode("append").partitionBy("checked_month").parquet(path)
        return rows.drop("checked_month"), None
    except Exception as err:
        log.error("could not record checks to %s: %s", path, err)
        return rows.drop("checked_month"), err


def audit_checks(store: Store, source_total: DataFrame, lo: str, hi: str, strict_rollups: bool = True) -> DataFrame:
    """The 23 audit checks over one state of a store, in the common result shape.

    9 compare the rollups with the facts (exactly, or within the usual tolerances),
    7 are quality rules, 3 concern revenue and repeated rows, and 4 the number of
    messages: ``source_total`` (one row) against ledger, facts and quarantine.
    All read the tables as they are at one position of the ledger, so a load that
    runs meanwhile can't make them disagree.
    """
    seen = store.snapshot()
    stored, quarantine = seen.facts(), seen.quarantine()
    current = current_facts(seen).persist()
    try:
        tolerance = (0, 0, 0.0) if strict_rollups else ()
        found = [
            Q.reconcile_as_checks(Q.reconcile_rollups(Q.rollup_totals(seen.rollup_state), Q.reconcile_totals(current), *tolerance)),
            Q.check_quality_rules(stored, quarantine, lo, hi, loaded=current),
            Q.check_revenue_and_duplicates(stored, current, seen.rollup_state("daily_funnel")),
            Q.conservation_as_checks(Q.reconcile_conservation(source_total, seen.ledger(), current, quarantine))]
        rows = reduce(DataFrame.unionByName, [checks.select(*Q.CHECK_COLUMNS) for checks in found])
        # 23 rows, taken while the facts are still held
        return store.spark.createDataFrame(rows.collect(), CHECK_RESULT_SCHEMA)
    finally:
        current.unpersist()


def quality_audit(checks: DataFrame, history_path: str, job: str = "quality_audit",
                  run_id: str | None = None, strict: bool = False, enforce: bool = True
                  ) -> DataFrame:
    """Record the checks in the history first, then gate them.

    Returns the recorded rows with ``gated_status``; with ``enforce`` a
    failed check raises ``ChecksFailed`` naming every failed check, after
    the rows are recorded.
    """
    run_id = run_id or "manual-" + dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    rows = as_history(checks, job, run_id)
    recorded, err = record_checks(rows, history_path)
    if err is None:
        from shoplens.plans.store import read_back
        recorded = read_back(checks.sparkSession, history_path, rows.schema) \
            .filter((F.col("job") == job) & (F.col("run_id") == run_id)).drop("checked_month")
    gated = Q.gate(recorded, strict)
    if enforce:
        Q.enforce(gated)
    return gated


def gate_checks(latest: DataFrame, path: str, strict: bool = False) -> tuple[DataFrame, Q.ChecksFailed | None]:
    """Gated status per (job, check, category) of the latest results, recorded under ``path``.

    Comes with the error that names every failed check, or None. The rows are on
    record by then, so the job may raise it.
    """
    gated = Q.gate(latest, strict, status_col="latest_status") \
        .select("job", "check_name", "category", "gated_status")
    gated.write.mode("append").parquet(path)
    recorded = latest.sparkSession.read.schema(gated.schema).parquet(path)
    try:
        Q.enforce(recorded)
    except Q.ChecksFailed as failed:
        log.error("%s", failed)
        return recorded, failed
    return recorded, None


def supervised_file_load(file_rows: DataFrame, store: Store, log_path: str,
                         query_name: str = "clean") -> DataFrame:
    """Publish one file's rows to the log, load them, and prove every row is accounted for.

    Snapshots source size and ledger totals, publishes the file as keyed
    messages (``to_envelope``) to the log folder, drains the loader, takes
    the snapshots again and compares the deltas with the file's row count.
    Returns ``check_name, status, observed, expected``.
    """
    from shoplens.plans.store import _exists
    from shoplens.sources.envelope import to_envelope
    from shoplens.sources.files import read_event_log

    spark = file_rows.sparkSession

    def source_count() -> int:
        return spark.read.parquet(log_path).count() if _exists(spark, log_path) else 0

    def ledger_snapshot() -> dict:
        return ledger_totals(store.ledger()).first().asDict()

    file_total = file_rows.count()
    src_before, led_before = source_count(), ledger_snapshot()
    publish_rows(to_envelope(file_rows), log_path)
    ingest_event_log(read_event_log(spark, log_path), store, query_name)
    src_after, led_after = source_count(), ledger_snapshot()
    check_rollups(store, job="file_load")
    d = {k: led_after[k] - led_before[k] for k in led_after}
    parts = d["valid_rows"] + d["quarantined_rows"] + d["duplicates_removed"]
    checks = [
        ("file_vs_source_delta", float(src_after - src_before)),
        ("file_vs_ledger_delta", float(d["total_rows"])),
        ("ledger_delta_balance", float(parts)),
    ]
    rows = [(name, "ok" if obs == file_total else "fail", obs, str(file_total))
            for name, obs in checks]
    return spark.createDataFrame(rows, "check_name string, status string, observed double, "
                                       "expected string")


def check_rollups(store: Store, job: str) -> None:
    """Record whether the rollups agree exactly with the facts; raise if they don't."""
    seen = store.snapshot()
    checks = Q.reconcile_rollups(Q.rollup_totals(seen.rollup_state), Q.reconcile_totals(current_facts(seen)), 0, 0, 0.0)
    quality_audit(Q.reconcile_as_checks(checks), store.history_path, job)


def publish_rows(envelopes: DataFrame, log_path: str) -> None:
    """Append keyed messages to a log folder, continuing each partition's offsets."""
    from shoplens.plans.store import _exists

    spark = envelopes.sparkSession
    if _exists(spark, log_path):
        base = spark.read.parquet(log_path).groupBy("source_partition") \
            .agg((F.max("source_offset") + 1).alias("_base"))
        envelopes = envelopes.join(F.broadcast(base), "source_partition", "left")
    else:
        envelopes = envelopes.withColumn("_base", F.lit(0).cast("bigint"))
    out = envelopes.select(
        "source_partition",
        (F.col("source_offset") + F.coalesce("_base", F.lit(0))).cast("bigint")
        .alias("source_offset"),
        F.current_timestamp().alias("source_timestamp"), "message_key",
        F.col("message_value").cast("binary").alias("message_value"))
    out.write.mode("append").parquet(log_path)
