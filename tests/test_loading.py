"""Streaming loads: replay, restart, injected crashes and batch splits change nothing."""

import os
import random
import tempfile
import time

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from shoplens.operators.rollup_state import ROLLUPS, rollup, signed
from shoplens.plans.ingest import current_facts, ingest_event_log, load_batch, load_csv_rows, load_dropped_csv
from shoplens.plans.maintenance import fold_partials
from shoplens.plans.store import Store
from shoplens.sources.files import read_event_log

from helpers import csv_rows, envelopes, event

KEY = ["event_time", "event_type", "product_id", "user_id", "user_session", "source_partition",
       "source_offset"]


def _log_files(spark, n_files=3):
    """A made-up log of 3 x 4 messages with an in-batch and a cross-batch repeat."""
    inbox = tempfile.mkdtemp(prefix="run-inbox-")
    for b in range(n_files):
        rows = [event(f"2026-03-0{b + 1} 10:00:0{i} UTC", product_id=str(i), user_id=str(b),
                      user_session=f"s{b}") for i in range(3)]
        rows.append(rows[0])                                       # repeat inside the batch
        if b == 2:
            rows[3] = event("2026-03-01 10:00:00 UTC", product_id="0", user_id="0",
                            user_session="s0")                    # repeat of batch 0
        envelopes(spark, rows, partition=b % 2, start_offset=100 * b).coalesce(1) \
            .write.mode("append").parquet(inbox)
        time.sleep(0.02)
    return inbox


def _stream(spark, inbox):
    return read_event_log(spark, inbox, max_files_per_trigger=1)


def _facts(store):
    return sorted(tuple(r) for r in current_facts(store).select(*KEY).collect())


def test_load_replay_and_restart(spark):
    inbox = _log_files(spark)
    store = Store.create(spark, "t-load")
    ingest_event_log(_stream(spark, inbox), store)
    first = _facts(store)
    led = store.ledger().orderBy("batch_id").collect()
    assert len(led) == 3
    for r in led:
        assert r["total_rows"] == r["valid_rows"] + r["quarantined_rows"] + r["duplicates_removed"]
    assert sum(r["duplicates_removed"] for r in led) == 2
    assert len(first) == 9                      # 10 loaded rows, one repeats an earlier batch
    # Restarting from the checkpoint finds nothing new.
    ingest_event_log(_stream(spark, inbox), store)
    assert store.ledger().count() == 3 and _facts(store) == first
    # A replay under a new checkpoint re-reads everything; every signature is skipped.
    from shoplens.plans.ingest import load_batch, drain_and_resume
    drain_and_resume(_stream(spark, inbox), lambda df, i: load_batch(df, i, store),
                     store.path("checkpoints", "again"))
    assert store.ledger().count() == 3 and _facts(store) == first


def test_crash_before_ledger_then_restart(spark):
    inbox = _log_files(spark)
    clean = Store.create(spark, "t-clean")
    ingest_event_log(_stream(spark, inbox), clean)
    crashed = Store.create(spark, "t-crash")
    state = {"done": False}

    def crash(batch_id, signature):
        if batch_id == 1 and not state["done"]:
            state["done"] = True
            raise RuntimeError("injected crash after the data writes")

    with pytest.raises(StreamingQueryException):
        ingest_event_log(_stream(spark, inbox), crashed, before_ledger=crash)
    # Batch 1 wrote facts but no ledger row: readers do not see it yet.
    assert crashed.ledger().count() == 1
    ingest_event_log(_stream(spark, inbox), crashed)
    assert _facts(crashed) == _facts(clean)
    tot = lambda s: sorted(tuple(r) for r in s.ledger().select(
        "signature", "total_rows", "valid_rows", "quarantined_rows",
        "duplicates_removed").collect())
    assert tot(crashed) == tot(clean)
    part = lambda s: sorted(tuple(r) for r in s.rollup_partials("daily_funnel")
                            .drop("batch_key").collect())
    assert part(crashed) == part(clean)


def test_rollups_are_right_after_every_batch_of_any_split(spark):
    """Events sent again with another price or brand, in random batches; some batches are tried twice."""
    rng = random.Random(7)
    rows = [event(f"2026-03-0{rng.randrange(1, 4)} 1{rng.randrange(4)}:00:00 UTC", rng.choice(["view", "cart", "purchase"]), product_id=str(rng.randrange(4)),
                  user_id=str(rng.randrange(3)), user_session=rng.choice(["", "s1", "s2", "S2"]), price=f"{rng.randrange(9)}.50",
                  brand=rng.choice(["acme", "", "zeta"]), category_code=rng.choice(["home.lamp", "garden", ""])) for _ in range(250)]
    log = envelopes(spark, rows[:120], partition=0).unionByName(envelopes(spark, rows[120:], partition=1)).cache()
    seen = []
    for seed, batches in ((1, 1), (2, 3), (3, 4)):
        store = Store.create(spark, "t-split")
        part = F.pmod(F.xxhash64("source_partition", "source_offset", F.lit(seed)), F.lit(batches))
        for k in range(batches):
            def stop(batch_id, signature):
                raise KeyboardInterrupt
            if k == 1:  # stopped before its ledger row, then tried again
                with pytest.raises(KeyboardInterrupt):
                    load_batch(log.where(part == k), k, store, before_ledger=stop)
            load_batch(log.where(part == k), k, store)
            load_batch(log.where(part == k), k, store)      # replayed
            if k == 1:
                fold_partials(store)
        fresh = signed(current_facts(store))
        for name in ROLLUPS:
            kept = sorted(map(str, rollup(name, store.rollup_state).collect()))
            assert kept == sorted(map(str, rollup(name, lambda state: ROLLUPS[state].build(fresh)).collect())), (name, batches)
            seen.append((name, kept))
    assert all(seen[k] == seen[k % len(ROLLUPS)] for k in range(len(seen)))


def test_csv_rows_skip_unfinished_and_resent_files(spark):
    # Made-up file rows: a finished file, its unfinished upload and a resent copy.
    rows = [event(f"2026-03-05 10:00:0{i} UTC", product_id=str(i)) for i in range(4)]
    rows.append({**rows[0], "event_time": "event_time"})            # repeated header line
    df = csv_rows(spark, "a.csv", rows).unionByName(csv_rows(spark, "a.csv.tmp", rows[:2])) \
        .unionByName(csv_rows(spark, "a-resent.csv", rows))
    store = Store.create(spark, "t-csv")
    row = load_csv_rows(df, store)
    assert row["total_rows"] == 10 and row["quarantined_rows"] == 2
    assert row["valid_rows"] == 4 and row["duplicates_removed"] == 4
    got = current_facts(store).select("file_name", "line_number").collect()
    # "a-resent.csv" sorts before "a.csv", so its lines survive.
    assert sorted(tuple(r) for r in got) == [("a-resent.csv", i) for i in range(2, 6)]
    q = store.quarantine().select("reject_reason").distinct().collect()
    assert [r[0] for r in q] == ["invalid_timestamp"]
    assert load_csv_rows(df, store) is None                         # same files: skipped


def test_csv_inbox_stream(spark):
    # Made-up dropped files: quoted line breaks, a short record, an unfinished upload.
    inbox = tempfile.mkdtemp(prefix="run-csv-")
    archive = tempfile.mkdtemp(prefix="run-archive-")
    header = "event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session"
    lines = [header, "2026-03-05 10:00:00 UTC,view,1,7,home.lamp,\"ac\nme, \"\"é\"\"\",3.00,1,s1",
             "2026-03-05 10:01:00 UTC,cart,1,7,home.lamp,acme,3.00,1,s1",
             "2026-03-05 10:01:00 UTC,cart,1,7,home.lamp,acme,3.00,1,s1",
             "not a time,view,1,7,,,1.00,1,s1", "2026-03-05 10:02:00 UTC,cart,1"]
    with open(os.path.join(inbox, "day1.csv"), "w", newline="") as f:
        f.write("\ufeff" + "\r\n".join(lines))
    with open(os.path.join(inbox, "day2.csv.tmp"), "w") as f:
        f.write("\n".join(lines[:2]))
    store = Store.create(spark, "t-inbox")
    for _ in range(2):
        load_dropped_csv(spark, inbox, store, archive=archive, block_bytes=50)
    led = store.ledger().collect()
    assert [(r["total_rows"], r["valid_rows"], r["quarantined_rows"], r["duplicates_removed"]) for r in led] == [(5, 2, 2, 1)]
    got = sorted((r["line_number"], r["event_type"], r["brand"]) for r in current_facts(store).collect())
    assert got == [(2, "view", "ac\nme, \"é\""), (4, "cart", "acme")]
    assert sorted((r["line_number"], r["reject_reason"]) for r in store.quarantine().collect()) == [(6, "invalid_timestamp"), (7, "invalid_timestamp")]
