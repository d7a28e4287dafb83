"""Stream sinks, windowed aggregates with a watermark, and the rebuild options."""

import datetime as dt
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from shoplens.operators import rollups as R
from shoplens.operators.rollup_state import changes
from shoplens.plans import maintenance as M
from shoplens.plans.ingest import clean_stream, current_facts
from shoplens.plans.store import Store
from shoplens.sources.files import read_event_log
from shoplens.streaming import replay
from shoplens.streaming.hourly import newest_windows, start_hourly_funnel
from shoplens.streaming.progress import ProgressRecorder, progress_table, throughput_report

from helpers import envelopes, event


def _inbox(spark, batches):
    inbox = tempfile.mkdtemp(prefix="run-inbox-")
    start = 0
    for rows, arrival in batches:
        envelopes(spark, rows, start_offset=start, arrival=arrival).coalesce(1) \
            .write.mode("append").parquet(inbox)
        start += len(rows)
        time.sleep(0.02)
    return inbox


def test_debug_and_noop_sinks_write_no_facts(spark):
    rows = [event(product_id=str(i)) for i in range(5)] + ["{}", event(price="-1")]
    inbox = _inbox(spark, [(rows, dt.datetime(2026, 3, 10))])
    store = Store.create(spark, "t-sinks")
    summary = store.path("summary")
    clean_stream(read_event_log(spark, inbox), "debug", store, summary_path=summary)
    s = {r["reject_reason"]: r for r in spark.read.parquet(summary).collect()}
    assert s[None]["reason_count"] == 5 and s["malformed_json"]["reason_count"] == 1
    assert s[None]["total"] == 7 and s[None]["balanced"] is True
    clean_stream(read_event_log(spark, inbox), "noop", store)
    assert not store.has_facts()
    clean_stream(read_event_log(spark, inbox), "load", store)
    assert current_facts(store).count() == 5
    with pytest.raises(ValueError):
        clean_stream(read_event_log(spark, inbox), "load")


def test_watermark_drops_rows_of_closed_windows(spark):
    t = dt.datetime(2026, 3, 10, 12, 0)
    on_time = [event("2026-03-10 12:05:00 UTC", "purchase", price="1.00", product_id="1")]
    later = [event("2026-03-10 14:30:00 UTC", "view", product_id="2")]
    late = [event("2026-03-10 12:20:00 UTC", "purchase", price="7.00", product_id="3")]
    closer = [event("2026-03-10 16:30:00 UTC", "view", product_id="4")]
    inbox = _inbox(spark, [(on_time, t), (later, t), (late, t), (late, t), (closer, t)])
    out = tempfile.mkdtemp(prefix="run-hourly-")
    recorder = ProgressRecorder()
    spark.streams.addListener(recorder)
    try:
        start_hourly_funnel(read_event_log(spark, inbox, max_files_per_trigger=1),
                            out + "/sink", out + "/ck")
        time.sleep(0.5)
    finally:
        spark.streams.removeListener(recorder)
    rows = {(r["window_start"].hour, r["event_type"]): (r["events"], float(r["revenue"]))
            for r in spark.read.parquet(out + "/sink").collect()}
    # The watermark passes 12:00-13:00 once 14:30 has been seen; Spark applies
    # the moved watermark one batch later, so the first late copy of the
    # 12:20 purchase still counts and the second copy is dropped.
    assert rows[(12, "purchase")] == (2, 8.0)
    assert rows[(14, "view")] == (1, 0.0)
    progress = progress_table(recorder, spark)
    assert progress.filter("event = 'progress'").agg(F.sum("rows_dropped_by_watermark")) \
        .first()[0] >= 1
    report = throughput_report(progress).first()
    assert (report["batches"], report["rows"]) == (5, 5)
    report = throughput_report(progress, warmup=2).first()
    assert (report["batches"], report["rows"]) == (3, 3)


def test_changed_windows_include_open_ones(spark):
    t = dt.datetime(2026, 3, 10, 12, 0)
    first = [event("2026-03-10 12:05:00 UTC", "purchase", price="1.00", product_id="1")]
    more = [event("2026-03-10 12:50:00 UTC", "purchase", price="2.50", product_id="2"),
            event("2026-03-10 14:30:00 UTC", "view", product_id="3")]
    out = tempfile.mkdtemp(prefix="run-changes-")
    start_hourly_funnel(read_event_log(spark, _inbox(spark, [(first, t), (more, t)]),
                                       max_files_per_trigger=1),
                        out + "/sink", out + "/ck", sink="changes")
    rows = newest_windows(spark.read.parquet(out + "/sink")).collect()
    assert sorted((r["window_start"].hour, r["event_type"], r["events"], float(r["revenue"]))
                  for r in rows) == [(12, "purchase", 2, 3.5), (14, "view", 1, 0.0)]


def test_hourly_updates_to_memory(spark):
    t = dt.datetime(2026, 3, 10, 12, 0)
    rows = [event("2026-03-10 12:05:00 UTC", "purchase", price="2.00", product_id="1"),
            event("2026-03-10 12:06:00 UTC", "view", product_id="2")]
    inbox = _inbox(spark, [(rows, t)])
    ck = tempfile.mkdtemp(prefix="run-ck-")
    start_hourly_funnel(read_event_log(spark, inbox), None, ck, sink="memory",
                        query_name="hourly_updates")
    got = {r["event_type"]: (r["events"], float(r["revenue"]))
           for r in spark.sql("SELECT * FROM hourly_updates").collect()}
    assert got == {"purchase": (1, 2.0), "view": (1, 0.0)}


def test_rebuild_compact_first_and_backfills(spark):
    rows = [event(f"2026-03-0{d} 10:00:0{i} UTC", t, product_id=str(i), user_id=str(d + i),
                  user_session=f"s{d}", price="2.00")
            for d in (1, 2) for i, t in enumerate(["view", "purchase", "purchase"])]
    inbox = _inbox(spark, [(rows, dt.datetime(2026, 3, 3))])
    store = Store.create(spark, "t-rebuild2")
    clean_stream(read_event_log(spark, inbox), "load", store)
    cur = current_facts(store)
    counts = {r["rollup"]: r["row_count"] for r in
              M.rebuild_rollups(cur, store, confirm=True, compact_first=True).collect()}
    assert counts["daily_buyers"] == 2 and counts["brand_sales"] == 2
    buyers = M.backfill_new_rollup(store, "daily_buyers", cur)
    assert buyers.agg(F.sum("buyers")).first()[0] == 4
    M.fold_partials(store)
    folded = store.rollup_state("daily_funnel")
    assert sorted(map(tuple, folded.select("event_date", "event_type", "events").collect())) == \
        sorted(map(tuple, R.daily_funnel(cur).select("event_date", "event_type", "events")
                   .collect()))


def test_replayed_slices_come_in_small_files(spark, monkeypatch):
    monkeypatch.setattr(replay, "ROWS_PER_FILE", 3)
    folder = tempfile.mkdtemp(prefix="run-log-")
    log = envelopes(spark, [event(product_id=str(i)) for i in range(16)])
    log = log.withColumn("source_timestamp", F.when(F.col("source_offset") != 15, F.col("source_timestamp")))
    log.coalesce(1).write.parquet(folder + "/event_log.parquet")
    seen = []
    replay.replay_log(spark, folder, folder + "/inbox", lambda stream: seen.append(spark.read.parquet(folder + "/inbox").count()))
    assert seen == [5, 9, 12, 16]
    files = spark.read.parquet(folder + "/inbox").groupBy(F.input_file_name()).count()
    assert files.agg(F.max("count")).first()[0] == 3
