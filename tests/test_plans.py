"""Physical plans: partition pruning, pushed filters, column pruning, no Python UDFs."""

import os
import tempfile

import pytest

from shoplens import run
from shoplens.operators import analytics as K
from shoplens.operators.versions import latest_events
from shoplens.sources.files import read_table

from helpers import envelopes, event


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString() + \
        df._jdf.queryExecution().optimizedPlan().toString()


@pytest.fixture(scope="module")
def by_day(spark, sf01):
    path = os.path.join(tempfile.mkdtemp(prefix="run-plan-"), "facts")
    read_table(spark, sf01, "stored_facts").write.partitionBy("event_date").parquet(path)
    return spark.read.parquet(path)


def test_count_events_reads_one_partition(spark, by_day):
    q = K.count_events(latest_events(by_day), "purchase", "2026-03-15")
    p = plan(q)
    assert "PartitionFilters: [isnotnull(event_date" in p and "2026-03-15" in p
    assert "PushedFilters: [IsNotNull(event_type), EqualTo(event_type,purchase)]" in p
    n = q.first()[0]
    full = K.count_events(latest_events(by_day.filter("event_date >= '2026-03-01'")),
                          "purchase", "2026-03-15").first()[0]
    assert n == full


def test_rollups_scan_only_needed_columns(spark, sf01):
    p = plan(run.brand_sales(spark, sf01))
    read = p[p.index("FileScan parquet ["):].split("]", 1)[0]
    assert "brand" in read and "price" in read
    for unused in ("dq_flags", "category_code", "sub_category", "hour_of_day", "event_hour"):
        assert unused not in read


def test_hot_keys_are_combined_before_the_shuffle(spark, sf01):
    for name in ("session_state", "latest_checks", "brand_sales"):
        p = getattr(run, name)(spark, sf01)._jdf.queryExecution().executedPlan().toString()
        assert "partial_" in p, name                # map-side partial aggregate
    funnel = plan(run.ordered_funnel(spark, sf01))
    # Sessions are summed up by the hour before they are shuffled.
    assert "partial_collect_set" in funnel and "hashpartitioning(key" in funnel and "Join" not in funnel


def test_one_row_totals_are_broadcast(spark, sf01):
    p = plan(run.profile_event_types(spark, sf01))
    assert "BroadcastNestedLoopJoin" in p or "BroadcastExchange" in p
    assert "WindowExec" not in p and "Window [" not in p


NO_SIDE_EFFECTS = [
    "daily_funnel", "hourly_activity", "category_sales", "brand_sales", "daily_uniques",
    "daily_buyers", "session_state", "approx_uniques", "daily_uniques_range",
    "merge_rollup_partials", "funnel_daily", "revenue_daily", "hourly_profile",
    "cart_abandonment_daily", "session_funnel", "kpi_summary", "funnel_overall",
    "ordered_funnel", "top_brands", "category_share", "category_conversion", "repeat_buyers",
    "top_customers", "user_cart_abandonment", "bounce_rate", "hourly_velocity", "count_events",
    "segment_users", "distinct_totals", "user_journey", "cart_abandonment_total",
    "revenue_in_range", "approx_distinct_totals", "kpi_cards", "events_over_time",
    "conversion_stages", "category_tree", "activity_heatmap", "event_type_mix",
    "profile_quality", "profile_prices", "profile_raw_file", "score_events",
    "dedup_batch_report", "latest_events", "batch_signature", "ledger_entry", "to_envelope",
    "late_arrivals", "reject_reasons_by_day", "reconcile_rollups", "check_quality_rules",
    "reconcile_conservation", "latest_checks", "dry_run_ingest",
]


@pytest.mark.parametrize("name", NO_SIDE_EFFECTS)
def test_no_python_udf_in_plan(spark, sf01, name):
    p = plan(getattr(run, name)(spark, sf01))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert marker not in p


def test_report_filters_reach_the_scan(spark, sf01):
    assert "EqualTo(user_id,300000001)" in plan(run.user_journey(spark, sf01, user_id=300000001))
    cards = run.kpi_cards(spark, sf01, date_from="2026-03-10", date_to="2026-03-12")
    assert "GreaterThanOrEqual(event_date,2026-03-10)" in plan(cards)


def test_conservation_scores_the_log_once(spark, tmp_path):
    envelopes(spark, [event(), event(), event(price="x")]).write.parquet(str(tmp_path / "event_log.parquet"))
    report = run.reconcile_conservation(spark, str(tmp_path))
    leaves = report._jdf.queryExecution().withCachedData().collectLeaves()
    scans = [leaves.apply(i).nodeName() for i in range(leaves.size())]
    assert len([s for s in scans if not s.startswith("InMemoryRelation")]) == 1
    assert {r["check_name"]: (r["observed"], r["status"]) for r in report.collect()} == {
        "source_vs_ledger": (3, "ok"), "ledger_internal_balance": (3, "ok"), "events_vs_ledger": (1, "ok"), "quarantine_vs_ledger": (1, "ok")}
