"""Data-quality checks and reconciliation.

Every check yields ``check_name, category, status, observed, expected,
detail`` with status ``ok``, ``warn`` or ``fail``. Each check family is one
aggregate pass per input, unpivoted into check rows, so a check never pulls
rows to the driver.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.schemas import EVENT_TYPES

CHECK_COLUMNS = ["check_name", "category", "status", "observed", "expected", "detail"]


def _check(name: str, category: str, observed: Column, status: Column,
           expected: Column | str = "", detail: Column | str = "") -> Column:
    as_col = (lambda v: F.lit(v) if isinstance(v, str) else v)
    return F.struct(F.lit(name).alias("check_name"), F.lit(category).alias("category"),
                    status.alias("status"), observed.cast("double").alias("observed"),
                    as_col(expected).cast("string").alias("expected"),
                    as_col(detail).cast("string").alias("detail"))


def _rows(one_row: DataFrame, checks: list[Column]) -> DataFrame:
    return one_row.select(F.explode(F.array(*checks)).alias("c")).select("c.*")


def _status(bad: Column, level: str) -> Column:
    return F.when(bad, F.lit(level)).otherwise(F.lit("ok"))


def check_quality_rules(ev: DataFrame, quarantine: DataFrame, lo: str = "2026-03-01",
                        hi: str = "2026-03-31", max_null: float = 0.01,
                        max_quarantine: float = 0.01, loaded: DataFrame | None = None) -> DataFrame:
    """Seven rule checks on stored facts and the quarantine.

    The share of rejected rows is taken of one load: ``loaded`` are the facts it
    kept (default: all of ``ev``), ``quarantine`` what it rejected.
    """
    c = F.col
    f = ev.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(c("user_session") == "").alias("empty_sessions"),
        F.count_if(~c("event_type").isin(*EVENT_TYPES)).alias("bad_types"),
        F.count_if(c("price") < 0).alias("negative"),
        F.count_if(~c("event_date").between(F.lit(lo).cast("date"), F.lit(hi).cast("date")))
        .alias("outside"),
        F.count_if((c("user_id") == 0) | (c("product_id") == 0)).alias("zero_ids"))
    q = quarantine.agg(F.count(F.lit(1)).alias("quarantined"))
    kept = (ev if loaded is None else loaded).agg(F.count(F.lit(1)).alias("loaded"))
    row = f.crossJoin(q).crossJoin(kept)
    null_ratio = F.when(c("rows") > 0, c("empty_sessions") / c("rows")).otherwise(F.lit(0.0))
    denom = c("loaded") + c("quarantined")
    q_ratio = F.when(denom > 0, c("quarantined") / denom).otherwise(F.lit(0.0))
    checks = [
        _check("events_not_empty", "quality", c("rows"), _status(c("rows") == 0, "fail"), "> 0"),
        _check("null_user_session_ratio", "quality", null_ratio,
               _status(null_ratio > F.lit(max_null), "warn"), f"<= {max_null}"),
        _check("invalid_event_type_in_clean_table", "quality", c("bad_types"),
               _status(c("bad_types") > 0, "fail"), "0"),
        _check("negative_price_in_clean_table", "quality", c("negative"),
               _status(c("negative") > 0, "fail"), "0"),
        _check("dates_outside_range", "quality", c("outside"),
               _status(c("outside") > 0, "fail"), f"0 outside [{lo}, {hi}]"),
        _check("missing_ids_in_clean_table", "quality", c("zero_ids"),
               _status(c("zero_ids") > 0, "fail"), "0"),
        _check("quarantine_ratio", "quality", q_ratio,
               _status(q_ratio > F.lit(max_quarantine), "warn"), f"<= {max_quarantine}"),
    ]
    return _rows(row, checks)


def check_revenue_and_duplicates(stored: DataFrame, current: DataFrame,
                                 daily_funnel: DataFrame) -> DataFrame:
    """Revenue only from purchases, zero-priced purchases, rows awaiting merge."""
    c = F.col
    r = daily_funnel.agg(F.coalesce(F.sum(F.when(c("event_type") != "purchase", c("revenue"))),
                                    F.lit(0)).alias("non_purchase_revenue"))
    s = stored.agg(F.count(F.lit(1)).alias("stored_rows"),
                   F.count_if((c("event_type") == "purchase") & (c("price") == 0))
                   .alias("zero_price"))
    n = current.agg(F.count(F.lit(1)).alias("current_rows"))
    row = r.crossJoin(s).crossJoin(n)
    pending = c("stored_rows") - c("current_rows")
    checks = [
        _check("revenue_only_from_purchases", "revenue", c("non_purchase_revenue"),
               _status(c("non_purchase_revenue") != 0, "fail"), "0"),
        _check("zero_price_purchases", "revenue", c("zero_price"),
               _status(c("zero_price") > 0, "warn"), "0"),
        _check("duplicate_rows_pending_merge", "duplicates", pending,
               _status(pending > 0, "warn"), "0"),
    ]
    return _rows(row, checks)


# The nine totals compared between insert-time rollups and current facts.
RECONCILED_MEASURES = [
    "events_total", "hourly_events_total", "revenue_daily_funnel", "revenue_by_category",
    "revenue_by_brand", "unique_users", "unique_sessions", "buyers", "session_state_events",
]


def reconcile_totals(ev: DataFrame) -> DataFrame:
    """The nine reconciled totals of one fact table, in one aggregate pass."""
    c = F.col
    purchase = c("event_type") == "purchase"
    revenue = F.coalesce(F.sum(F.when(purchase, c("price"))), F.lit(0)).cast("double")
    return ev.agg(
        F.count(F.lit(1)).cast("double").alias("events_total"),
        F.count(F.lit(1)).cast("double").alias("hourly_events_total"),
        revenue.alias("revenue_daily_funnel"),
        revenue.alias("revenue_by_category"),
        revenue.alias("revenue_by_brand"),
        F.count_distinct("user_id").cast("double").alias("unique_users"),
        F.count_distinct(F.when(c("user_session") != "", c("user_session"))).cast("double")
        .alias("unique_sessions"),
        F.count_distinct(F.when(purchase, c("user_id"))).cast("double").alias("buyers"),
        F.count_if(c("user_session") != "").cast("double").alias("session_state_events"))


def rollup_totals(state: Callable[[str], DataFrame]) -> DataFrame:
    """The same nine totals read from the rollups' state, given by name."""
    from shoplens.operators.rollups import bitmap_count_of

    def users(name: str) -> DataFrame:
        return bitmap_count_of(state(name).withColumn("all", F.lit(1)), ["all"])

    totals = {
        "events_total": (state("daily_funnel"), F.sum("events")),
        "hourly_events_total": (state("hourly_activity"), F.sum("events")),
        "revenue_daily_funnel": (state("daily_funnel"), F.sum("revenue")),
        "revenue_by_category": (state("category_sales"), F.sum("revenue")),
        "revenue_by_brand": (state("brand_sales"), F.sum("revenue")),
        "unique_users": (users("daily_uniques"), F.sum("n")),
        "unique_sessions": (state("session_state"), F.count_distinct("user_session")),
        "buyers": (users("daily_buyers"), F.sum("n")),
        "session_state_events": (state("session_state"), F.sum("events")),
    }
    rows = [df.agg(F.coalesce(value, F.lit(0)).cast("double").alias(name)) for name, (df, value) in totals.items()]
    return reduce(DataFrame.crossJoin, rows)


def reconcile_rollups(rollup_side: DataFrame, fact_side: DataFrame, abs_tol_revenue: float = 100,
                      abs_tol_other: float = 10, rel_tol: float = 0.005) -> DataFrame:
    """Compare two one-row frames of the nine totals; ``agg_<measure>`` per row.

    A measure passes if the absolute difference is within its tolerance or
    the difference relative to ``max(fact, 1)`` is below ``rel_tol``.
    """
    r = rollup_side.select(*[F.col(m).alias(f"r_{m}") for m in RECONCILED_MEASURES])
    f = fact_side.select(*[F.col(m).alias(f"f_{m}") for m in RECONCILED_MEASURES])
    row = r.crossJoin(f)
    entries = []
    for m in RECONCILED_MEASURES:
        rv, fv = F.col(f"r_{m}"), F.col(f"f_{m}")
        tol = abs_tol_revenue if m.startswith("revenue") else abs_tol_other
        diff = F.abs(rv - fv)
        ok = (diff <= F.lit(float(tol))) | (diff / F.greatest(fv, F.lit(1.0)) < F.lit(rel_tol))
        entries.append(F.struct(F.lit(f"agg_{m}").alias("check_name"),
                                rv.alias("rollup_value"), fv.alias("fact_value"),
                                F.when(ok, "ok").otherwise("fail").alias("status")))
    return row.select(F.explode(F.array(*entries)).alias("c")).select("c.*")


def reconcile_as_checks(recon: DataFrame) -> DataFrame:
    """Reconciliation rows in the common check-result shape."""
    return recon.select(
        "check_name", F.lit("reconcile").alias("category"), "status",
        F.col("rollup_value").alias("observed"),
        F.col("fact_value").cast("string").alias("expected"),
        F.format_string("rollup=%s facts=%s", F.col("rollup_value"), F.col("fact_value"))
        .alias("detail"))


def reconcile_conservation(source_total: DataFrame, ledger: DataFrame, facts: DataFrame,
                           quarantine: DataFrame) -> DataFrame:
    """Source vs ledger, ledger balance, facts vs ledger, quarantine vs ledger.

    ``source_total`` is a one-row frame with column ``source_total``.
    Facts below the ledger by more than one row only warn (compaction
    removes cross-batch repeats); above by more than one row fails.
    """
    from shoplens.operators.ledger import ledger_totals

    c = F.col
    lt = ledger_totals(ledger)
    row = source_total.crossJoin(lt) \
        .crossJoin(facts.agg(F.count(F.lit(1)).alias("fact_rows"))) \
        .crossJoin(quarantine.agg(F.count(F.lit(1)).alias("quarantine_rows")))
    parts = c("valid_rows") + c("quarantined_rows") + c("duplicates_removed")
    diff = c("fact_rows") - c("valid_rows")

    def entry(name, observed, expected, status):
        return F.struct(F.lit(name).alias("check_name"), observed.cast("double").alias("observed"),
                        expected.cast("double").alias("expected"), status.alias("status"))

    eq = (lambda a, b: F.when(a == b, "ok").otherwise("fail"))
    checks = [
        entry("source_vs_ledger", c("source_total"), c("total_rows"),
              eq(c("source_total"), c("total_rows"))),
        entry("ledger_internal_balance", parts, c("total_rows"), eq(parts, c("total_rows"))),
        entry("events_vs_ledger", c("fact_rows"), c("valid_rows"),
              F.when(diff > 1, "fail").when(diff < -1, "warn").otherwise("ok")),
        entry("quarantine_vs_ledger", c("quarantine_rows"), c("quarantined_rows"),
              eq(c("quarantine_rows"), c("quarantined_rows"))),
    ]
    return row.select(F.explode(F.array(*checks)).alias("c")).select("c.*")


def conservation_as_checks(cons: DataFrame) -> DataFrame:
    return cons.select("check_name", F.lit("conservation").alias("category"), "status",
                       "observed", F.col("expected").cast("string").alias("expected"),
                       F.lit("").alias("detail"))


def source_lag(source_total: DataFrame, ledger: DataFrame, running: bool = False) -> DataFrame:
    """Messages not yet in the ledger; warns only when positive and no load runs."""
    from shoplens.operators.ledger import ledger_totals

    lt = ledger_totals(ledger).select(F.col("total_rows").alias("ledger_total"))
    row = source_total.crossJoin(lt)
    lag = F.col("source_total") - F.col("ledger_total")
    return row.select("source_total", "ledger_total", lag.alias("lag"),
                      F.when((lag > 0) & F.lit(not running), "warn").otherwise("ok")
                      .alias("status"))


def latest_checks(history: DataFrame) -> DataFrame:
    """Most recent result per (job, check, category).

    Latest = greatest (checked_at, run_id, status, observed, expected,
    detail); ``max_by`` over a struct ordering is a partial aggregate, so
    the history is combined map-side.
    """
    order = F.struct("checked_at", "run_id", "status", "observed", "expected", "detail")
    latest = F.max_by(F.struct("status", "observed", "expected", "detail", "checked_at"), order)
    return history.groupBy("job", "check_name", "category").agg(latest.alias("l")).select(
        "job", "check_name", "category",
        F.col("l.status").alias("latest_status"), F.col("l.observed").alias("latest_observed"),
        F.col("l.expected").alias("latest_expected"), F.col("l.detail").alias("latest_detail"),
        F.col("l.checked_at").alias("last_checked"))


def quarantine_summary(quarantine: DataFrame, now: str = "2026-03-31 12:00:00",
                       time_col: str = "quarantined_at") -> DataFrame:
    """Rejects per reason within the last day (``now - 1 day < t <= now``) and a total."""
    t = F.col(time_col)
    clock = F.lit(now).cast("timestamp")
    recent = quarantine.filter((t > clock - F.expr("INTERVAL 1 DAY")) & (t <= clock))
    per = recent.groupBy("reject_reason").agg(F.count(F.lit(1)).alias("n"))
    total = per.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n")) \
        .select(F.lit("total").alias("reject_reason"), "n")
    return per.unionByName(total).orderBy(F.col("n").desc(), "reject_reason")


def gate(results: DataFrame, strict: bool = False, status_col: str = "status") -> DataFrame:
    """Gated status per check: strict mode turns 'warn' into 'fail'."""
    s = F.col(status_col)
    gated = F.when(s == "fail", "fail").when(F.lit(strict) & (s == "warn"), "fail").otherwise(s)
    return results.withColumn("gated_status", gated)


class ChecksFailed(RuntimeError):
    """Raised by ``enforce`` when any check failed; names every failed check."""

    def __init__(self, names: list[str]):
        super().__init__("failed checks: " + ", ".join(names))
        self.names = names


def enforce(gated: DataFrame, name_col: str = "check_name") -> None:
    """Raise ``ChecksFailed`` naming every check whose gated status is 'fail'.

    Only the failed checks' names are collected (bounded by the number of
    distinct checks), never the data that was checked.
    """
    failed = [r[0] for r in gated.filter(F.col("gated_status") == "fail")
              .select(name_col).distinct().orderBy(name_col).collect()]
    if failed:
        raise ChecksFailed(failed)
