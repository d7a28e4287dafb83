"""One function per named report or job, each taking ``(spark, folder)``.

``folder`` holds the input tables as Parquet: ``event_log`` (the message
log), ``csv_rows`` (rows of dropped CSV files), ``stored_facts`` (the fact
table as earlier loads left it) and ``check_history``. Every function reads
those tables, runs the job with its default parameters, and returns the
result as a DataFrame. Jobs that write (loads, rebuilds, compaction) write
into a new folder inside the session's shared folder
(``spark.checkpoint.dir``) and return what they wrote.
"""

from __future__ import annotations

import weakref
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import analytics as K
from shoplens.operators import customers as C
from shoplens.operators import dashboard as B
from shoplens.operators import profiling as P
from shoplens.operators import quality as Q
from shoplens.operators import rollups as R
from shoplens.operators.cleaning import (
    dedup_batch,
    quarantined_events as quarantine_rows,
    score_events as score,
    valid_events,
)
from shoplens.operators.funnels import ordered_funnel as ordered_funnel_of
from shoplens.operators.ledger import (
    batch_signature as signature_of,
    ledger_entry as ledger_of,
    ledger_totals as totals_of,
    skip_replayed as skip_of,
)
from shoplens.operators.monitoring import late_arrivals as late_of
from shoplens.operators.monitoring import load_runs as runs_of
from shoplens.operators.monitoring import reject_reasons_by_day as reasons_of
from shoplens.operators.rollup_state import rollups_by_day
from shoplens.operators.versions import latest_events as latest_of
from shoplens.plans import audit as A
from shoplens.plans import maintenance as M
from shoplens.plans.ingest import batch_summary, current_facts, dry_run_counts
from shoplens.plans.ingest import ingest_event_log as ingest
from shoplens.plans.inbox import inbox_records, read_inbox
from shoplens.plans.ingest import drain_and_resume, load_csv_rows
from shoplens.plans.store import Store, read_back
from shoplens.schemas import CHECK_SCHEMA, CSV_ROW_SCHEMA, ENVELOPE_SCHEMA, IDENTITY_KEYS, RAW_FIELDS
from shoplens.session import use_utc
from shoplens.sources.envelope import to_envelope as envelope_of
from shoplens.sources.files import read_event_log, read_table, spread
from shoplens.sources.inbox import BLOCKS
from shoplens.sources.sampling import sample_chunks as sample_of

# Default month of the data and clocks used by time-dependent reports.
MONTH_START, MONTH_END = "2026-03-01", "2026-03-31"


# ---- inputs ------------------------------------------------------------------------------

def log(spark, folder) -> DataFrame:
    return spread(read_table(spark, folder, "event_log", ENVELOPE_SCHEMA))


def scored(spark, folder) -> DataFrame:
    return score(log(spark, folder))


def stored(spark, folder) -> DataFrame:
    return read_table(spark, folder, "stored_facts")


def current(spark, folder) -> DataFrame:
    """Current facts: the latest stored version of each event identity."""
    return latest_of(stored(spark, folder))


# Columns the multi-branch reports read from current facts.
SHARED_COLUMNS = ["event_date", "event_time", "event_type", "product_id", "primary_category",
                  "sub_category", "brand", "price", "user_id", "user_session"]


def sharing(facts: DataFrame, report: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """A report that reads facts in several branches; filter them first.

    Each branch would prune a different set of columns, so Spark could not
    reuse one dedup shuffle and would repeat it per branch. Persisting the
    needed columns (memory, then local disk) makes every branch read the same
    partitions. They are released once the report's DataFrame is no longer used.
    """
    shared = facts.select(*SHARED_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    result = report(shared)
    weakref.finalize(result, shared.unpersist).atexit = False
    return result


def csv(spark, folder) -> DataFrame:
    return read_table(spark, folder, "csv_rows")


def history(spark, folder) -> DataFrame:
    return read_table(spark, folder, "check_history", CHECK_SCHEMA)


def _batches(messages: DataFrame) -> DataFrame:
    """Messages grouped into batches by UTC date of arrival."""
    return messages.withColumn("batch_date", F.to_date("source_timestamp"))


# ---- rollups -----------------------------------------------------------------------------

def daily_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return R.daily_funnel(current(spark, folder))


def hourly_activity(spark: SparkSession, folder: str) -> DataFrame:
    return R.hourly_activity(current(spark, folder))


def category_sales(spark: SparkSession, folder: str) -> DataFrame:
    return R.category_sales(current(spark, folder))


def brand_sales(spark: SparkSession, folder: str) -> DataFrame:
    return R.brand_sales(current(spark, folder))


def daily_uniques(spark: SparkSession, folder: str) -> DataFrame:
    return sharing(current(spark, folder), R.daily_uniques)


def daily_buyers(spark: SparkSession, folder: str) -> DataFrame:
    return R.daily_buyers(current(spark, folder))


def session_state(spark: SparkSession, folder: str) -> DataFrame:
    return R.session_state(current(spark, folder))


def approx_uniques(spark: SparkSession, folder: str) -> DataFrame:
    return R.approx_uniques(current(spark, folder))


def daily_uniques_range(spark: SparkSession, folder: str, lo=None, hi=None) -> DataFrame:
    return sharing(current(spark, folder), lambda ev: R.merge_uniques(R.user_bitmaps(ev), R.session_keys(ev), lo, hi))


def merge_rollup_partials(spark: SparkSession, folder: str) -> DataFrame:
    """Session state computed per log partition, then folded by session."""
    partials = R.session_state(current(spark, folder), by=["source_partition"])
    return R.merge_session_state(partials)


# ---- KPIs --------------------------------------------------------------------------------

def funnel_daily(spark: SparkSession, folder: str) -> DataFrame:
    return K.funnel_daily(R.daily_funnel(current(spark, folder)))


def revenue_daily(spark: SparkSession, folder: str) -> DataFrame:
    return K.revenue_daily(R.daily_funnel(current(spark, folder)))


def hourly_profile(spark: SparkSession, folder: str) -> DataFrame:
    return K.hourly_profile(R.hourly_activity(current(spark, folder)))


def cart_abandonment_daily(spark: SparkSession, folder: str) -> DataFrame:
    return K.cart_abandonment_daily(R.session_state(current(spark, folder)))


def session_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return K.session_funnel(R.session_state(current(spark, folder)))


def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    return sharing(current(spark, folder), K.kpi_summary)


def funnel_overall(spark: SparkSession, folder: str) -> DataFrame:
    return K.funnel_overall(current(spark, folder))


def ordered_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return ordered_funnel_of(current(spark, folder))


def revenue_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return K.revenue_by_hour(K.hourly_profile(R.hourly_activity(current(spark, folder))))


def revenue_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    return K.revenue_by_weekday(K.hourly_profile(R.hourly_activity(current(spark, folder))))


def top_brands(spark: SparkSession, folder: str, n: int = 10, include_unknown: bool = True
               ) -> DataFrame:
    return K.top_brands(R.brand_sales(current(spark, folder)), n, include_unknown)


def category_share(spark: SparkSession, folder: str) -> DataFrame:
    return K.category_share(R.category_sales(current(spark, folder)))


def category_conversion(spark: SparkSession, folder: str, min_views: int = 100, n: int = 15
                        ) -> DataFrame:
    return K.category_conversion(R.daily_funnel(current(spark, folder)), min_views, n)


def user_engagement(spark: SparkSession, folder: str) -> DataFrame:
    return sharing(current(spark, folder), lambda ev: K.user_engagement(K.kpi_summary(ev)))


def brand_conversion(spark: SparkSession, folder: str, min_views: int = 100, n: int = 15
                     ) -> DataFrame:
    return K.brand_conversion(current(spark, folder), min_views, n)


def session_duration_daily(spark: SparkSession, folder: str) -> DataFrame:
    return K.session_duration_daily(R.session_state(current(spark, folder)))


def session_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return C.session_duration_quantiles(R.session_state(current(spark, folder)))


def cart_recovery(spark: SparkSession, folder: str) -> DataFrame:
    return C.cart_recovery(current(spark, folder))


def user_retention(spark: SparkSession, folder: str) -> DataFrame:
    return C.user_retention(current(spark, folder))


def repeat_buyers(spark: SparkSession, folder: str) -> DataFrame:
    return K.repeat_buyers(current(spark, folder))


def top_customers(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return K.top_customers(current(spark, folder), n)


def user_cart_abandonment(spark: SparkSession, folder: str) -> DataFrame:
    return K.user_cart_abandonment(current(spark, folder))


def bounce_rate(spark: SparkSession, folder: str) -> DataFrame:
    return K.bounce_rate(R.session_state(current(spark, folder)))


def hourly_velocity(spark: SparkSession, folder: str) -> DataFrame:
    return K.hourly_velocity(current(spark, folder))


def count_events(spark: SparkSession, folder: str, event_type: str = "purchase",
                 event_date: str = "2026-03-15") -> DataFrame:
    """Answered from one day: the date filter is pushed into the scan and the window."""
    return K.count_events(current(spark, folder), event_type, event_date)


def segment_users(spark: SparkSession, folder: str, primary_category: str | None = None,
                  brand: str | None = None) -> DataFrame:
    return K.segment_users(current(spark, folder), primary_category, brand)


def distinct_totals(spark: SparkSession, folder: str) -> DataFrame:
    return K.distinct_totals(current(spark, folder))


def user_journey(spark: SparkSession, folder: str, user_id: int | None = None, n: int = 100
                 ) -> DataFrame:
    """A user's first events; without a user id, those of the user with the most events.

    The id is looked up first, so that it reaches the scan as a plain filter.
    """
    ev = current(spark, folder)
    if user_id is None:
        busiest = K.most_common(ev, "user_id").first()
        user_id = busiest["user_id"] if busiest else None
    return K.user_journey(ev, F.lit(user_id), n)


def cart_abandonment_total(spark: SparkSession, folder: str) -> DataFrame:
    return K.cart_abandonment_total(current(spark, folder))


def revenue_in_range(spark: SparkSession, folder: str, lo: str = "2026-03-08",
                     hi: str = "2026-03-14") -> DataFrame:
    return K.revenue_in_range(current(spark, folder), lo, hi)


def approx_distinct_totals(spark: SparkSession, folder: str) -> DataFrame:
    return K.approx_distinct_totals(current(spark, folder))


# ---- dashboard ---------------------------------------------------------------------------

def kpi_cards(spark: SparkSession, folder: str, **filters) -> DataFrame:
    return sharing(B.apply_filters(current(spark, folder), **filters), B.kpi_cards)


def events_over_time(spark: SparkSession, folder: str) -> DataFrame:
    return B.events_over_time(R.daily_funnel(current(spark, folder)))


def conversion_stages(spark: SparkSession, folder: str) -> DataFrame:
    return B.conversion_stages(R.daily_funnel(current(spark, folder)))


def category_tree(spark: SparkSession, folder: str) -> DataFrame:
    return B.category_tree(R.category_sales(current(spark, folder)))


def activity_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return B.activity_by_hour(K.hourly_profile(R.hourly_activity(current(spark, folder))))


def activity_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    return B.activity_heatmap(K.hourly_profile(R.hourly_activity(current(spark, folder))))


def activity_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    return B.activity_by_weekday(K.hourly_profile(R.hourly_activity(current(spark, folder))))


def event_type_mix(spark: SparkSession, folder: str) -> DataFrame:
    return B.event_type_mix(R.daily_funnel(current(spark, folder)))


# ---- raw-file profiles -------------------------------------------------------------------

def profile_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    return P.profile_cardinality(csv(spark, folder))


def profile_event_types(spark: SparkSession, folder: str) -> DataFrame:
    return P.profile_event_types(csv(spark, folder))


def profile_time_range(spark: SparkSession, folder: str) -> DataFrame:
    return P.profile_time_range(csv(spark, folder))


def profile_quality(spark: SparkSession, folder: str) -> DataFrame:
    return P.profile_quality(csv(spark, folder))


def profile_prices(spark: SparkSession, folder: str) -> DataFrame:
    return P.profile_prices(csv(spark, folder))


def profile_category_depth(spark: SparkSession, folder: str) -> DataFrame:
    return P.profile_category_depth(csv(spark, folder))


def profile_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return P.profile_duplicates(csv(spark, folder))


def profile_raw_file(spark: SparkSession, folder: str) -> DataFrame:
    return P.profile_raw_file(csv(spark, folder))


# ---- cleaning and the ledger -------------------------------------------------------------

SCORE_COLUMNS = ["source_partition", "source_offset", "event_time", "event_type", "product_id",
                 "category_id", "category_code", "brand", "price", "user_id", "user_session",
                 "reject_reason", "dq_flags"]


def score_events(spark: SparkSession, folder: str) -> DataFrame:
    return scored(spark, folder).select(*SCORE_COLUMNS)


def quarantined_events(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected messages, appended to a month-partitioned quarantine and read back."""
    store = Store.create(spark, "quarantine")
    rows = quarantine_rows(scored(spark, folder)).withColumn("batch_key", F.lit("all"))
    store.write_quarantine(rows)
    schema = rows.withColumn("quarantined_month", F.lit("")).schema
    return read_back(spark, store.quarantine_path, schema).select(
        "source_partition", "source_offset", "source_timestamp", "reject_reason", "raw_value",
        "quarantined_at")


def dedup_batch_report(spark: SparkSession, folder: str) -> DataFrame:
    kept = dedup_batch(valid_events(scored(spark, folder)))
    return kept.select("event_time", "event_type", "product_id", "user_id", "user_session",
                       "price", "source_partition", "source_offset")


def latest_events(spark: SparkSession, folder: str) -> DataFrame:
    return current(spark, folder).select(
        "event_time", "event_type", "product_id", "user_id", "user_session", "category_id",
        "price", "source_offset", "ingested_at")


def batch_signature(spark: SparkSession, folder: str) -> DataFrame:
    return signature_of(_batches(log(spark, folder)), ["batch_date"])


def ledger_entry(spark: SparkSession, folder: str) -> DataFrame:
    return ledger_of(_batches(scored(spark, folder)), ["batch_date"])


def ledger_totals(spark: SparkSession, folder: str) -> DataFrame:
    return totals_of(ledger_entry(spark, folder))


def skip_replayed(spark: SparkSession, folder: str, loaded_before: str = "2026-03-16"
                  ) -> DataFrame:
    msgs = _batches(log(spark, folder))
    sig = signature_of(msgs, ["batch_date"])
    counts = msgs.groupBy("batch_date").agg(F.count(F.lit(1)).alias("messages"))
    batches = sig.join(counts, "batch_date")
    ledger = sig.filter(F.col("batch_date") < F.lit(loaded_before).cast("date"))
    return skip_of(batches, ledger).select("batch_date", "signature", "messages")


def to_envelope(spark: SparkSession, folder: str, n_partitions: int = 3) -> DataFrame:
    return envelope_of(csv(spark, folder), n_partitions)


def sample_chunks(spark: SparkSession, folder: str) -> DataFrame:
    return sample_of(log(spark, folder))


def batch_summary_debug(spark: SparkSession, folder: str) -> DataFrame:
    """Totals of the whole log as one batch, repeated on each reject-reason row."""
    return batch_summary(scored(spark, folder))


def dry_run_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return dry_run_counts(log(spark, folder))


def late_arrivals(spark: SparkSession, folder: str, threshold_seconds: int = 600) -> DataFrame:
    return late_of(scored(spark, folder), threshold_seconds)


def load_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Rate and lag of every past streaming load, from its progress reports."""
    return runs_of(read_table(spark, folder, "load_progress"))


def reject_reasons_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return reasons_of(scored(spark, folder))


# ---- loads -------------------------------------------------------------------------------

FACT_OUT = ["event_time", "event_date", "event_hour", "hour_of_day", "day_of_week",
            "event_type", "product_id", "category_id", "category_code", "primary_category",
            "sub_category", "category_depth", "brand", "price", "user_id", "user_session",
            "dq_flags"]


def ingest_event_log(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the whole log into a new store; return the merged fact table."""
    store = Store.create(spark, "ingest")
    stream = read_event_log(spark, folder, glob="event_log.parquet")
    ingest(stream, store)
    return current_facts(store).select(*FACT_OUT, "source_partition", "source_offset",
                                       "ingested_at")


def load_with_rollups(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the whole log into a new store; return what its rollups hold per day."""
    store = Store.create(spark, "rollups")
    ingest(read_event_log(spark, folder, glob="event_log.parquet"), store)
    return rollups_by_day(store.rollup_state)


def read_inbox_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the blocks of raw CSV files (``inbox_blocks``); return every record of the finished ones."""
    store = Store.create(spark, "inbox")
    use_utc(spark)
    read_inbox(spark.readStream.schema(BLOCKS).option("pathGlobFilter", "inbox_blocks.parquet").parquet(folder), store)
    return inbox_records(store).select("file_id", "file_name", "line_number", *RAW_FIELDS, "problem")


def load_dropped_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the rows of all finished files (``csv_rows``) into a new store."""
    store = Store.create(spark, "csv-load")
    use_utc(spark)
    rows = spark.readStream.schema(CSV_ROW_SCHEMA).option("pathGlobFilter", "csv_rows.parquet").parquet(folder)
    drain_and_resume(rows, lambda batch, batch_id: load_csv_rows(batch, store, batch_id), store.checkpoint("csv-load"))
    return current_facts(store, ["file_name", "line_number"]).select(
        "event_time", "event_date", "event_type", "product_id", "category_id", "category_code",
        "primary_category", "sub_category", "category_depth", "brand", "price", "user_id",
        "user_session", "dq_flags", "file_name", "line_number")


def supervised_file_load(spark: SparkSession, folder: str, file_name: str | None = None
                         ) -> DataFrame:
    """Publish and load one finished file into an empty store; compare the deltas."""
    rows = csv(spark, folder).filter(~F.col("file_name").endswith(".tmp"))
    if file_name is None:
        file_name = rows.agg(F.min("file_name")).first()[0]
    one = rows.filter(F.col("file_name") == file_name)
    store = Store.create(spark, "supervised")
    return A.supervised_file_load(one, store, store.path("log"))


# ---- checks ------------------------------------------------------------------------------

def check_quality_rules(spark: SparkSession, folder: str, lo: str = MONTH_START,
                        hi: str = MONTH_END) -> DataFrame:
    messages = scored(spark, folder)
    return Q.check_quality_rules(stored(spark, folder), quarantine_rows(messages), lo, hi, loaded=dedup_batch(valid_events(messages))) \
        .select("check_name", "observed", "status")


def check_revenue_and_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    def checks(cur: DataFrame) -> DataFrame:
        found = Q.check_revenue_and_duplicates(stored(spark, folder), cur, R.daily_funnel(cur))
        return found.select("check_name", "observed", "status")
    return sharing(current(spark, folder), checks)


def reconcile_rollups(spark: SparkSession, folder: str) -> DataFrame:
    """Insert-time totals (all stored rows) against totals of current facts."""
    return Q.reconcile_rollups(Q.reconcile_totals(stored(spark, folder)),
                               Q.reconcile_totals(current(spark, folder)))


def reconcile_conservation(spark: SparkSession, folder: str) -> DataFrame:
    """Conservation of the log loaded in daily batches (ledger as ``ledger_entry``).

    Ledger, facts and quarantine read the same scored messages, so these are kept, without
    their payload, until the report is no longer used.
    """
    s = _batches(scored(spark, folder)).select("batch_date", "source_partition", "source_offset", "reject_reason", *IDENTITY_KEYS)
    s = s.persist(StorageLevel.MEMORY_AND_DISK)
    source = log(spark, folder).agg(F.count(F.lit(1)).alias("source_total"))
    quarantine = s.filter(F.col("reject_reason").isNotNull())
    result = Q.reconcile_conservation(source, ledger_of(s, ["batch_date"]), dedup_batch(valid_events(s)), quarantine)
    weakref.finalize(result, s.unpersist).atexit = False
    return result


def source_lag_check(spark: SparkSession, folder: str, cutoff: str = "2026-03-20 00:00:00",
                     running: bool = False) -> DataFrame:
    msgs = log(spark, folder)
    source = msgs.agg(F.count(F.lit(1)).alias("source_total"))
    before = msgs.filter(F.col("source_timestamp") < F.lit(cutoff).cast("timestamp"))
    ledger = ledger_of(_batches(score(before)), ["batch_date"])
    return Q.source_lag(source, ledger, running)


def latest_checks(spark: SparkSession, folder: str) -> DataFrame:
    return Q.latest_checks(history(spark, folder))


def quarantine_summary(spark: SparkSession, folder: str, now: str = "2026-03-31 12:00:00"
                       ) -> DataFrame:
    q = quarantine_rows(scored(spark, folder))
    return Q.quarantine_summary(q, now, time_col="source_timestamp")


def gate_checks(spark: SparkSession, folder: str, strict: bool = False, enforce: bool = False) -> DataFrame:
    """Gated status of the latest checks, recorded first; ``enforce`` then raises if any failed."""
    store = Store.create(spark, "gate")
    gated, failed = A.gate_checks(Q.latest_checks(history(spark, folder)), store.path("gated"), strict)
    if enforce and failed:
        raise failed
    return gated


def record_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Append the history rows to a new month-partitioned history; read them back.

    If it can't be written, the error is logged and the rows are returned as they would have been stored.
    """
    store = Store.create(spark, "history")
    rows, err = A.record_checks(history(spark, folder), store.history_path)
    return rows if err else read_back(spark, store.history_path, CHECK_SCHEMA).drop("checked_month")


def quality_audit(spark: SparkSession, folder: str, enforce: bool = False) -> DataFrame:
    """Load the log into a new store and run the 23 checks over that load.

    Results are recorded in the store's history, then gated; the returned rows carry
    ``gated_status``. With ``enforce``, as in a scheduled run, a failed check then raises
    an error that names it.
    """
    store = Store.create(spark, "audit")
    ingest(read_event_log(spark, folder, glob="event_log.parquet"), store)
    source = log(spark, folder).agg(F.count(F.lit(1)).alias("source_total"))
    checks = A.audit_checks(store, source, MONTH_START, MONTH_END)
    return A.quality_audit(checks, store.history_path, enforce=enforce)


# ---- maintenance -------------------------------------------------------------------------

def rebuild_rollups(spark: SparkSession, folder: str) -> DataFrame:
    """Take the stored facts into a new store and rebuild all rollups there."""
    store = Store.create(spark, "rebuild")
    M.adopt_facts(store, stored(spark, folder))
    return M.rebuild_rollups(current(spark, folder), store, confirm=True)


def restore_sessions(spark: SparkSession, folder: str, max_gap: int = 1800) -> DataFrame:
    """Give facts without a session the one their user was in, in a new store with its own rollups."""
    found = M.restore_sessions(current(spark, folder), Store.create(spark, "sessions"), max_gap)
    return found.select("event_time", "event_type", "product_id", "user_id", "restored_session", "gap_seconds", "outcome")


def compact_facts(spark: SparkSession, folder: str) -> DataFrame:
    store = Store.create(spark, "compact")
    out = M.compact_facts(stored(spark, folder), store.path("facts"))
    return out.select("event_time", "event_date", "event_type", "product_id", "category_id",
                      "brand", "price", "user_id", "user_session", "source_partition",
                      "source_offset", "ingested_at")


def relayout_facts(spark: SparkSession, folder: str) -> DataFrame:
    store = Store.create(spark, "relayout")
    out = M.relayout(stored(spark, folder), store.path("facts"))
    return out.select("event_time", "event_date", "event_type", "category_id", "product_id",
                      "user_id", "user_session", "price", "ingested_at")


def layout_report(spark: SparkSession, folder: str, limit: int = 1000) -> DataFrame:
    """Layout of the stored facts and of a copy partitioned by day."""
    from shoplens.sources.files import table_path
    store = Store.create(spark, "layout")
    M.relayout(stored(spark, folder), store.path("facts"))
    return M.layout_report(spark, {"stored_facts": table_path(folder, "stored_facts"),
                                   "facts_by_day": store.path("facts")}, limit)


def backfill_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Add revenue to an events-only hourly rollup and fill it from history."""
    store = Store.create(spark, "backfill")
    cur = current(spark, folder)
    path = store.path("hourly_activity")
    events_only = M.write_table(R.hourly_activity(cur).drop("revenue"), path)
    return M.write_table(M.backfill_revenue(events_only, cur), store.path("hourly_activity_v2"))


def expire_check_history(spark: SparkSession, folder: str, now: str = "2026-04-01 00:00:00",
                         days: int = 180) -> DataFrame:
    store = Store.create(spark, "retention")
    h = history(spark, folder).withColumn("checked_month", F.date_format("checked_at", "yyyy-MM"))
    h.write.partitionBy("checked_month").parquet(store.history_path)
    out = M.expire_rows(store, "history", "checked_at", days, now, "checked_month", h.schema)
    return out.drop("checked_month")


def reset_tables(spark: SparkSession, folder: str, dates: list[str] | None = None
                 ) -> DataFrame:
    """Copy the facts into a new store, then reset it (all, or only ``dates``)."""
    store = Store.create(spark, "reset")
    st = stored(spark, folder)
    M.adopt_facts(store, st)
    M.rebuild_rollups(latest_of(st), store, confirm=True)
    M.reset_tables(store, dates)
    cols = ["event_time", "event_date", "event_type", "product_id", "user_id", "user_session",
            "price", "ingested_at"]
    return store.facts().select(*cols)
