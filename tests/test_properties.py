"""Operators against brute-force versions on generated inputs."""

import datetime as dt
import json

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoplens.operators.funnels import funnel_levels
from shoplens.operators.ordinal import with_ordinal
from shoplens.sources.envelope import to_envelope
from shoplens.sources.sampling import sample_chunks

from helpers import csv_rows, envelopes, event

DAY = 86400
T0 = dt.datetime(2026, 3, 1)


def brute_level(events, window=DAY):
    """Highest level of the ordered view -> cart -> purchase chain, by trying all triples."""
    v = [t for t, e in events if e == "view"]
    c = [t for t, e in events if e == "cart"]
    p = [t for t, e in events if e == "purchase"]
    if any(tv <= tc <= tp and tp - tv <= window for tv in v for tc in c for tp in p):
        return 3
    if any(tv <= tc <= tv + window for tv in v for tc in c):
        return 2
    return 1 if v else 0


events_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]),
              st.one_of(st.integers(0, 3 * DAY), st.sampled_from([0, DAY, DAY + 1, 2 * DAY])),
              st.sampled_from(["view", "cart", "purchase"])),
    min_size=0, max_size=25)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(events_strategy, st.sampled_from([7, 3600, 50000, 3 * DAY]))
def test_funnel_levels_match_brute_force(spark, evs, block):
    rows = [(k, T0 + dt.timedelta(seconds=t), e) for k, t, e in evs]
    df = spark.createDataFrame(rows, "user_session string, event_time timestamp, event_type string")
    got = {r["user_session"]: r["level"] for r in funnel_levels(df, block_seconds=block).collect()}
    for key in {k for k, _, _ in evs}:
        mine = [(t, e) for k, t, e in evs if k == key]
        assert got.get(key, 0) == brute_level(mine), (key, mine)


@pytest.mark.parametrize("block", [1, 5, 3600])
def test_funnel_window_edges(spark, block):
    cases = {
        "edge": [(0, "view"), (DAY, "cart"), (DAY, "purchase")],        # exactly 24 h: counts
        "late": [(0, "view"), (DAY, "cart"), (DAY + 1, "purchase")],
        "same_second": [(5, "view"), (5, "cart"), (5, "purchase")],
        "reversed": [(9, "purchase"), (8, "cart"), (7, "view")],
        "wrong_order": [(7, "purchase"), (8, "cart"), (9, "view")],
        "restart": [(0, "view"), (2 * DAY, "view"), (2 * DAY + 5, "cart"), (3 * DAY, "purchase")],
    }
    rows = [(k, T0 + dt.timedelta(seconds=t), e) for k, evs in cases.items() for t, e in evs]
    df = spark.createDataFrame(rows, "user_session string, event_time timestamp, event_type string")
    got = {r["user_session"]: r["level"] for r in funnel_levels(df, block_seconds=block).collect()}
    assert got == {k: brute_level(v) for k, v in cases.items()}
    assert got["edge"] == 3 and got["late"] == 2 and got["wrong_order"] == 1


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 60)), min_size=0, max_size=60,
                unique=True), st.integers(1, 7))
def test_ordinal_equals_global_row_number(spark, keys, block):
    df = spark.createDataFrame(keys, "p int, o int") if keys else \
        spark.createDataFrame([], "p int, o int")
    got = sorted((r["p"], r["o"], r["ordinal"]) for r in
                 with_ordinal(df, ["p", "o"], block=block).collect())
    want = [(p, o, i) for i, (p, o) in enumerate(sorted(keys))]
    assert got == want
    per = sorted((r["p"], r["o"], r["ordinal"]) for r in
                 with_ordinal(df, ["o"], partition_by=["p"], block=block).collect())
    want_per = []
    for p in sorted({p for p, _ in keys}):
        os_ = sorted(o for q, o in keys if q == p)
        want_per += [(p, o, i) for i, o in enumerate(os_)]
    assert per == want_per


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]),
                          st.one_of(st.integers(0, 5), st.integers(-1000, 1000))),
                min_size=1, max_size=80), st.sampled_from([1.0, 0.001, 1e9]))
def test_exact_median_matches_sorting(spark, rows, scale):
    from statistics import median
    from shoplens.operators.profiling import exact_median
    df = spark.createDataFrame([(g, v * scale) for g, v in rows], "g string, v double")
    got = {r["g"]: r["median"] for r in exact_median(df, "g", "v").collect()}
    want = {g: median([v * scale for h, v in rows if h == g]) for g in {g for g, _ in rows}}
    assert got == pytest.approx(want)


def test_exact_median_on_a_dominant_group(spark):
    from shoplens.operators.profiling import exact_median
    df = spark.range(200_000).select(
        F.when(F.col("id") % 10 == 0, "rare").otherwise("hot").alias("g"),
        (F.col("id") % 997).cast("double").alias("v"))
    got = {r["g"]: r["median"] for r in exact_median(df, "g", "v").collect()}
    want = {r["g"]: r["m"] for r in df.groupBy("g").agg(F.median("v").alias("m")).collect()}
    assert got == pytest.approx(want)


def test_sample_chunks_are_contiguous_slices(spark):
    msgs = envelopes(spark, [event(product_id=str(i)) for i in range(50)], partition=1) \
        .unionByName(envelopes(spark, [event(product_id=str(i)) for i in range(30)], partition=0,
                               start_offset=1000))
    got = sample_chunks(msgs, block=7).orderBy("ordinal").collect()
    # 80 rows: starts 0, 8, 16, 24, 32; size 1 (2 % of 80, rounded down).
    assert [r["ordinal"] for r in got] == [0, 8, 16, 24, 32]
    assert [(r["source_partition"], r["source_offset"]) for r in got] == \
        [(0, 1000), (0, 1008), (0, 1016), (0, 1024), (1, 2)]
    overlap = sample_chunks(msgs, starts=[0, 2], size=5, block=3).orderBy("ordinal").collect()
    assert [r["ordinal"] for r in overlap] == list(range(7))


def test_envelope_round_trip(spark):
    # Made-up file rows with blank and null fields.
    rows = [event(product_id=str(i), user_session=s)
            for i, s in enumerate(["s1", "s2", "s1", "", None, "s3", "s2"])]
    df = csv_rows(spark, "b.csv", rows).unionByName(csv_rows(spark, "a.csv", rows[:3])) \
        .unionByName(csv_rows(spark, "c.csv.tmp", rows))
    env = to_envelope(df, n_partitions=3).collect()
    assert len(env) == 10 and all(not r["file_name"].endswith(".tmp") for r in env)
    by_key = {}
    for r in env:
        if r["message_key"] is not None:
            assert by_key.setdefault(r["message_key"], r["source_partition"]) == \
                r["source_partition"]
    back = {(r["file_name"], r["line_number"]): json.loads(r["message_value"]) for r in env}
    src = {(r["file_name"], r["line_number"]): r.asDict() for r in df.collect()}
    for k, v in back.items():
        assert set(v) == {"event_time", "event_type", "product_id", "category_id",
                          "category_code", "brand", "price", "user_id", "user_session"}
        assert all(v[f] == src[k][f] for f in v)
    blank = [r for r in env if json.loads(r["message_value"])["user_session"] in ("", None)]
    assert all(r["message_key"] is None for r in blank)
    for p in {r["source_partition"] for r in env}:
        mine = sorted((r["file_name"], r["line_number"], r["source_offset"])
                      for r in env if r["source_partition"] == p)
        assert [o for _, _, o in mine] == list(range(len(mine)))
