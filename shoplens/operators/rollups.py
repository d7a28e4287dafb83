"""Maintained rollups over the fact table and their incremental upkeep.

Additive rollups (counts and revenue) are plain partial aggregates: Spark
computes them with a map-side partial aggregate, a small shuffle of partial
rows, and a final aggregate, so a hot key never reaches one task whole.
Distinct counts are not additive, so their per-day state is kept in a
mergeable exact form: user ids as 32K-bit bitmaps per (day, bucket), string
sessions as distinct (day, session) rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import MONEY, money

def _purchase():
    return F.col("event_type") == "purchase"


def _revenue():
    """Revenue counts purchase prices only; other event types contribute 0."""
    return money(F.sum(F.when(_purchase(), F.col("price")).otherwise(F.lit(0)))).alias("revenue")


def daily_funnel(ev: DataFrame) -> DataFrame:
    """Events and purchase revenue by date, event type and primary category."""
    return ev.groupBy("event_date", "event_type", "primary_category").agg(
        F.count(F.lit(1)).alias("events"), _revenue())


def hourly_activity(ev: DataFrame) -> DataFrame:
    """Events and purchase revenue by date, hour of day, ISO weekday and type."""
    return ev.groupBy("event_date", "hour_of_day", "day_of_week", "event_type").agg(
        F.count(F.lit(1)).alias("events"), _revenue())


def category_sales(ev: DataFrame) -> DataFrame:
    """Purchases and revenue by date, primary and sub category."""
    return ev.filter(_purchase()).groupBy("event_date", "primary_category", "sub_category").agg(
        F.count(F.lit(1)).alias("purchases"), money(F.sum("price")).alias("revenue"))


def brand_sales(ev: DataFrame) -> DataFrame:
    """Purchases and revenue by date and brand (as stored, 'unknown' included)."""
    return ev.filter(_purchase()).groupBy("event_date", "brand").agg(
        F.count(F.lit(1)).alias("purchases"), money(F.sum("price")).alias("revenue"))


def user_bitmaps(ev: DataFrame, id_col: str = "user_id") -> DataFrame:
    """Mergeable exact per-day id sets: one bitmap per (event_date, bucket).

    Bitmaps are built with a partial aggregate per bucket; the state is about
    one bit per id and day, far smaller than a collected set.
    """
    return (ev.select("event_date", F.col(id_col).alias("_id"))
            .groupBy("event_date", F.bitmap_bucket_number("_id").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_id")).alias("bitmap")))


def session_keys(ev: DataFrame) -> DataFrame:
    """Mergeable exact per-day session sets: distinct non-empty (date, session) rows."""
    return (ev.filter(F.col("user_session") != "")
            .select("event_date", "user_session").distinct())


def bitmap_count_of(bitmaps: DataFrame, by: list[str]) -> DataFrame:
    """Exact distinct ids per ``by`` from bitmaps, OR-merging buckets first."""
    return (bitmaps.groupBy(*by, "bucket")
            .agg(F.bitmap_or_agg("bitmap").alias("bitmap"))
            .groupBy(*by).agg(F.sum(F.bitmap_count("bitmap")).cast("bigint").alias("n")))


def daily_uniques(ev: DataFrame) -> DataFrame:
    """Exact distinct users (id 0 included) and non-empty sessions per day."""
    users = bitmap_count_of(user_bitmaps(ev), ["event_date"]).withColumnRenamed("n", "users")
    sessions = session_keys(ev).groupBy("event_date").agg(F.count(F.lit(1)).alias("sessions"))
    return (users.join(sessions, "event_date", "full")
            .select("event_date", F.coalesce("users", F.lit(0)).cast("bigint").alias("users"),
                    F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions")))


def merge_uniques(bitmaps: DataFrame, sessions: DataFrame, lo=None, hi=None) -> DataFrame:
    """Exact distinct users and sessions over a date range of the per-day state."""
    def in_range(df):
        if lo is not None:
            df = df.filter(F.col("event_date") >= F.lit(lo).cast("date"))
        if hi is not None:
            df = df.filter(F.col("event_date") <= F.lit(hi).cast("date"))
        return df
    b = in_range(bitmaps).groupBy("bucket").agg(F.bitmap_or_agg("bitmap").alias("bitmap"))
    users = b.agg(F.coalesce(F.sum(F.bitmap_count("bitmap")), F.lit(0)).cast("bigint")
                  .alias("users"))
    n_sessions = in_range(sessions).select("user_session").distinct() \
        .agg(F.count(F.lit(1)).alias("sessions"))
    return users.crossJoin(n_sessions)


def daily_buyers(ev: DataFrame) -> DataFrame:
    """Exact distinct purchasing users per day, from mergeable bitmaps."""
    return bitmap_count_of(user_bitmaps(ev.filter(_purchase())), ["event_date"]) \
        .withColumnRenamed("n", "buyers")


def session_state(ev: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per non-empty session: user, first and last event, counts by type, revenue.

    A session is a given id, never inferred from gaps; it may span days and
    batches. The aggregate is partial-then-final, so a hot session is
    combined map-side before the shuffle. With ``by`` the result is one
    partial row per (group, session), to be folded by ``merge_session_state``.
    """
    t = F.col("event_type")
    keys = [*(by or []), "user_session"]
    return ev.filter(F.col("user_session") != "").groupBy(*keys).agg(
        F.max("user_id").alias("user_id"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(t == "view").alias("views"),
        F.count_if(t == "cart").alias("carts"),
        F.count_if(t == "purchase").alias("purchases"),
        _revenue())


def merge_session_state(partials: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Fold session-state partials: user and last event by max, first by min, rest by sum."""
    return partials.groupBy(*(by or ["user_session"])).agg(
        F.max("user_id").alias("user_id"),
        F.min("first_event").alias("first_event"),
        F.max("last_event").alias("last_event"),
        F.sum("events").cast("bigint").alias("events"),
        F.sum("views").cast("bigint").alias("views"),
        F.sum("carts").cast("bigint").alias("carts"),
        F.sum("purchases").cast("bigint").alias("purchases"),
        F.sum("revenue").cast(MONEY).alias("revenue"))


# How each additive rollup is keyed and which measures it sums.
ADDITIVE_ROLLUPS = {
    "daily_funnel": (["event_date", "event_type", "primary_category"], ["events", "revenue"]),
    "hourly_activity": (["event_date", "hour_of_day", "day_of_week", "event_type"],
                        ["events", "revenue"]),
    "category_sales": (["event_date", "primary_category", "sub_category"],
                       ["purchases", "revenue"]),
    "brand_sales": (["event_date", "brand"], ["purchases", "revenue"]),
}


def merge_rollup(partials: DataFrame, keys: list[str], sums: list[str],
                 mins: list[str] = (), maxes: list[str] = ()) -> DataFrame:
    """Fold partial rollup rows into one row per key by sum, min or max."""
    aggs = []
    for c in sums:
        dt = partials.schema[c].dataType.simpleString()
        target = MONEY if dt.startswith("decimal") else "bigint"
        aggs.append(F.sum(c).cast(target).alias(c))
    aggs += [F.min(c).alias(c) for c in mins]
    aggs += [F.max(c).alias(c) for c in maxes]
    return partials.groupBy(*keys).agg(*aggs)


def approx_uniques(ev: DataFrame, by: list[str] | None = None, lg_config_k: int = 16
                   ) -> DataFrame:
    """Approximate distinct users per group from mergeable HLL sketches.

    The sketches (``lg_config_k`` 16: about 0.4 % standard error, 32 KiB
    each) are exact in their sparse mode for small groups and can be unioned
    over any set of groups with ``hll_union_agg``.
    """
    by = by or ["event_date"]
    return (ev.groupBy(*by).agg(F.hll_sketch_agg("user_id", lg_config_k).alias("sketch"))
            .select(*by, F.hll_sketch_estimate("sketch").cast("bigint").alias("approx_users")))


def hll_state(ev: DataFrame, value: str, by: list[str], lg_config_k: int = 16) -> DataFrame:
    """Per-group HLL sketches of ``value``, to be merged with ``hll_union_agg``."""
    return ev.groupBy(*by).agg(F.hll_sketch_agg(value, lg_config_k).alias("sketch"))


def approx_users_in_range(day_sketches: DataFrame, lo=None, hi=None) -> DataFrame:
    """Approximate distinct users over a date range by unioning per-day sketches.

    ``day_sketches`` is ``hll_state(ev, "user_id", ["event_date"])``; the
    union of sketches has the same error bound as one sketch of the range.
    """
    df = day_sketches
    if lo is not None:
        df = df.filter(F.col("event_date") >= F.lit(lo).cast("date"))
    if hi is not None:
        df = df.filter(F.col("event_date") <= F.lit(hi).cast("date"))
    return df.agg(F.hll_union_agg("sketch").alias("_u")).select(
        F.coalesce(F.hll_sketch_estimate("_u"), F.lit(0)).cast("bigint").alias("approx_users"))
