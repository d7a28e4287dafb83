"""Rebuild, compaction, retention, reset, backfill, relayout and the audit gate."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from shoplens.operators import quality as Q
from shoplens.operators.rollup_state import  rollup
from shoplens.operators.versions import latest_events
from shoplens.plans import audit as A
from shoplens.plans import maintenance as M
from shoplens.plans.ingest import load_batch
from shoplens.plans.store import Store
from shoplens.schemas import CHECK_SCHEMA

from helpers import envelopes, event


def _history(spark):
    # Made-up check results: one row per week from October to April.
    start = dt.datetime(2025, 10, 1)
    rows = [(start + dt.timedelta(days=7 * i), "quality_audit", f"sched-{i}", "events_not_empty",
             "quality", "ok", float(i), "> 0", "é" * 600) for i in range(28)]
    rows.append((dt.datetime(2026, 4, 1) - dt.timedelta(days=180), "quality_audit", "manual-x",
                 "events_not_empty", "quality", "fail", float("nan"), "", ""))
    return spark.createDataFrame(rows, CHECK_SCHEMA)


def test_retention_drops_months_and_rewrites_boundary(spark):
    store = Store.create(spark, "t-retention")
    h = _history(spark).withColumn("checked_month", F.date_format("checked_at", "yyyy-MM"))
    h.write.partitionBy("checked_month").parquet(store.history_path)
    out = M.expire_rows(store, "history", "checked_at", 180, "2026-04-01 00:00:00",
                        "checked_month")
    cutoff = dt.datetime(2026, 4, 1) - dt.timedelta(days=180)
    want = [r for r in _history(spark).collect() if r["checked_at"] > cutoff]
    assert out.count() == len(want)
    assert out.filter("run_id = 'manual-x'").count() == 0      # exactly 180 days old: dropped
    months = {r[0] for r in out.select("checked_month").distinct().collect()}
    assert min(months) == cutoff.strftime("%Y-%m")


def test_record_checks_cuts_detail_and_survives_a_bad_path(spark):
    path = tempfile.mkdtemp(prefix="run-hist-") + "/history"
    rows, err = A.record_checks(_history(spark), path)
    assert err is None
    stored = spark.read.parquet(path)
    assert stored.agg(F.max(F.length("detail"))).first()[0] == 500
    assert stored.count() == 29
    blocker = tempfile.mkstemp(prefix="run-file-")[1]
    _, err = A.record_checks(_history(spark), blocker + "/history")
    assert err is not None


def test_audit_records_then_fails_naming_checks(spark):
    checks = spark.createDataFrame(
        [("events_not_empty", "quality", "ok", 8.0, "> 0", ""),
         ("quarantine_ratio", "quality", "warn", 0.2, "<= 0.01", ""),
         ("negative_price_in_clean_table", "quality", "fail", 1.0, "0", "")],
        "check_name string, category string, status string, observed double, expected string, "
        "detail string")
    path = tempfile.mkdtemp(prefix="run-audit-") + "/history"
    with pytest.raises(Q.ChecksFailed) as err:
        A.quality_audit(checks, path, run_id="manual-1")
    assert err.value.names == ["negative_price_in_clean_table"]
    assert spark.read.parquet(path).count() == 3                # recorded before the gate
    with pytest.raises(Q.ChecksFailed) as strict:
        A.quality_audit(checks, path, run_id="manual-2", strict=True)
    assert strict.value.names == ["negative_price_in_clean_table", "quarantine_ratio"]
    gated = A.quality_audit(checks, path, run_id="manual-3", enforce=False)
    assert {r["check_name"]: r["gated_status"] for r in gated.collect()}["quarantine_ratio"] == \
        "warn"


def test_audit_of_one_load_passes_until_a_fault_is_planted(spark):
    store = Store.create(spark, "t-audit")
    rows = [event(f"2026-03-0{d} 10:00:00 UTC", t, product_id=str(d), user_session=f"s{d}", price="4.00") for d in range(1, 5) for t in ("view", "purchase")]
    log = envelopes(spark, rows + rows[:2] + ["{}"])
    load_batch(log, 0, store)
    source = log.agg(F.count("*").alias("source_total"))

    def audit(run_id):
        return A.quality_audit(A.audit_checks(store, source, "2026-03-01", "2026-03-31"), store.history_path, run_id=run_id).collect()

    passed = audit("manual-1")
    assert len(passed) == 23 and {r["check_name"] for r in passed if r["gated_status"] != "ok"} == {"quarantine_ratio"}

    # a snapshot doesn't see later batches
    seen = store.snapshot()
    more = envelopes(spark, [event("2026-03-09 10:00:00 UTC", product_id="9")], start_offset=100)
    load_batch(more, 1, store)
    assert seen.facts().count() == 8 and store.facts().count() == 9
    assert seen.rollup_state("daily_funnel").agg(F.sum("events")).first()[0] == 8

    # made-up fault: a stored sale with a negative price that no load counted
    fault = store.facts().where("event_type = 'purchase'").limit(1).withColumn("price", F.lit("-1.00").cast("decimal(10,2)")).withColumn("user_id", F.lit(77).cast("bigint"))
    fault.write.mode("append").partitionBy("event_date", "batch_key").parquet(store.facts_path)
    with pytest.raises(Q.ChecksFailed) as failed:
        audit("manual-2")
    assert {"negative_price_in_clean_table", "agg_events_total", "agg_unique_users", "source_vs_ledger"} <= set(failed.value.names)
    assert spark.read.parquet(store.history_path).where("run_id = 'manual-2'").count() == 23


def test_gates_record_before_they_fail(spark):
    latest = spark.createDataFrame([("j", "a", "g", "ok"), ("j", "b", "g", "warn"), ("j", "c", "g", "fail")], "job string, check_name string, category string, latest_status string")
    path = tempfile.mkdtemp(prefix="run-gate-") + "/gated"
    rows, failed = A.gate_checks(latest, path, strict=True)
    assert failed.names == ["b", "c"] and rows.count() == 3
    assert A.gate_checks(latest.where("latest_status = 'ok'"), path + "-2")[1] is None


def test_latest_checks_prefers_later_run_and_keeps_nan(spark):
    t = dt.datetime(2026, 3, 1, 12)
    rows = [(t, "j", "sched-1", "c", "g", "ok", 1.0, "", "a"),
            (t, "j", "sched-2", "c", "g", "warn", float("nan"), "", "b"),
            (t - dt.timedelta(hours=1), "j", "sched-9", "c", "g", "fail", 3.0, "", "c")]
    latest = Q.latest_checks(spark.createDataFrame(rows, CHECK_SCHEMA)).first()
    assert latest["latest_status"] == "warn" and latest["latest_observed"] != \
        latest["latest_observed"] and latest["last_checked"] == t
