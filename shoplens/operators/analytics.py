"""KPIs and analyses over rollups, session state and current facts.

Functions whose input is a rollup read only the small rollup; functions
over facts say so. One-row results combine one-row aggregates with a cross
join, which Spark plans as a broadcast nested loop of single rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import MONEY, money, ratio, ratio_decimal

def _purchase():
    return F.col("event_type") == "purchase"


def _type_sum(col: str, t: str, name: str):
    return F.coalesce(F.sum(F.when(F.col("event_type") == t, F.col(col))), F.lit(0)) \
        .cast("bigint").alias(name)


def funnel_daily(daily_funnel: DataFrame) -> DataFrame:
    """Per day: views, carts, purchases and the three event-count rates (4 dp)."""
    d = daily_funnel.groupBy("event_date").agg(
        _type_sum("events", "view", "views"),
        _type_sum("events", "cart", "carts"),
        _type_sum("events", "purchase", "purchases"))
    return d.select(
        "event_date", "views", "carts", "purchases",
        ratio(F.col("carts"), F.col("views"), 4).alias("view_to_cart"),
        ratio(F.col("purchases"), F.col("carts"), 4).alias("cart_to_purchase"),
        ratio(F.col("purchases"), F.col("views"), 4).alias("view_to_purchase"))


def revenue_daily(daily_funnel: DataFrame) -> DataFrame:
    """Per day with a purchase: purchases, revenue and average value (2 dp)."""
    d = daily_funnel.filter(_purchase()).groupBy("event_date").agg(
        F.sum("events").cast("bigint").alias("purchases"),
        money(F.sum("revenue")).alias("purchase_revenue"))
    return d.select(
        "event_date", "purchases", "purchase_revenue",
        ratio_decimal(F.col("purchase_revenue"), F.col("purchases"), 2)
        .cast(MONEY).alias("avg_purchase_value")).orderBy("event_date")


def hourly_profile(hourly_activity: DataFrame) -> DataFrame:
    """Per date, hour and weekday: counts by type, total events, purchase revenue."""
    return hourly_activity.groupBy("event_date", "hour_of_day", "day_of_week").agg(
        _type_sum("events", "view", "views"),
        _type_sum("events", "cart", "carts"),
        _type_sum("events", "purchase", "purchases"),
        F.sum("events").cast("bigint").alias("total_events"),
        money(F.sum(F.when(_purchase(), F.col("revenue")))).alias("purchase_revenue"))


def cart_abandonment_daily(sessions: DataFrame) -> DataFrame:
    """Per day of a session's first event: cart sessions, abandoned ones, rate."""
    d = sessions.groupBy(F.to_date("first_event").alias("event_date")).agg(
        F.count_if(F.col("carts") > 0).alias("cart_sessions"),
        F.count_if((F.col("carts") > 0) & (F.col("purchases") == 0)).alias("abandoned_sessions"))
    return d.select("event_date", "cart_sessions", "abandoned_sessions",
                    ratio(F.col("abandoned_sessions"), F.col("cart_sessions"), 4)
                    .alias("abandonment_rate"))


def session_funnel(sessions: DataFrame) -> DataFrame:
    """Sessions with any view, cart and purchase; order inside a session is ignored."""
    d = sessions.agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("views") > 0).alias("view_sessions"),
        F.count_if(F.col("carts") > 0).alias("cart_sessions"),
        F.count_if(F.col("purchases") > 0).alias("purchase_sessions"))
    return d.select(
        "sessions", "view_sessions", "cart_sessions", "purchase_sessions",
        ratio(F.col("cart_sessions"), F.col("view_sessions"), 4).alias("view_to_cart_sessions"),
        ratio(F.col("purchase_sessions"), F.col("cart_sessions"), 4)
        .alias("cart_to_purchase_sessions"))


def cart_abandonment_total(ev: DataFrame) -> DataFrame:
    """Whole-period session-level cart abandonment straight from facts."""
    per_session = ev.filter(F.col("user_session") != "").groupBy("user_session").agg(
        F.max(F.when(F.col("event_type") == "cart", 1).otherwise(0)).alias("has_cart"),
        F.max(F.when(_purchase(), 1).otherwise(0)).alias("has_purchase"))
    return _abandonment(per_session)


def _abandonment(per_session: DataFrame) -> DataFrame:
    d = per_session.agg(
        F.count_if(F.col("has_cart") == 1).alias("cart_sessions"),
        F.count_if((F.col("has_cart") == 1) & (F.col("has_purchase") == 0))
        .alias("abandoned_sessions"))
    return d.select("cart_sessions", "abandoned_sessions",
                    ratio(F.col("abandoned_sessions"), F.col("cart_sessions"), 4)
                    .alias("cart_abandonment_rate"))


def kpi_summary(ev: DataFrame, bitmaps: DataFrame | None = None,
                buyer_bitmaps: DataFrame | None = None,
                sessions: DataFrame | None = None) -> DataFrame:
    """One row of whole-period KPIs.

    Volumes and revenue are one aggregate over facts. Distinct users and
    buyers merge per-day bitmaps (built from ``ev`` when not given); sessions
    and abandonment come from session state.
    """
    from shoplens.operators.rollups import bitmap_count_of, session_state, user_bitmaps

    t = F.col("event_type")
    volumes = ev.agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_if(t == "view").alias("views"),
        F.count_if(t == "cart").alias("carts"),
        F.count_if(t == "purchase").alias("purchases"),
        money(F.sum(F.when(_purchase(), F.col("price")))).alias("total_revenue"),
        F.count_if(F.col("user_session") != "").alias("session_events"))
    bitmaps = user_bitmaps(ev) if bitmaps is None else bitmaps
    buyer_bitmaps = user_bitmaps(ev.filter(_purchase())) if buyer_bitmaps is None else buyer_bitmaps
    sessions = session_state(ev) if sessions is None else sessions

    def total(bm, name):
        per_bucket = bitmap_count_of(bm.withColumn("_all", F.lit(1)), ["_all"])
        return per_bucket.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias(name))

    sess = sessions.agg(
        F.count(F.lit(1)).alias("unique_sessions"),
        F.count_if(F.col("carts") > 0).alias("cart_sessions"),
        F.count_if((F.col("carts") > 0) & (F.col("purchases") == 0)).alias("abandoned_sessions"))
    row = volumes.crossJoin(total(bitmaps, "unique_users")) \
        .crossJoin(total(buyer_bitmaps, "buyers")).crossJoin(sess)
    c = F.col
    return row.select(
        "total_events", "views", "carts", "purchases", "total_revenue",
        "unique_users", "unique_sessions", "buyers",
        ratio(c("carts"), c("views"), 4).alias("view_to_cart"),
        ratio(c("purchases"), c("carts"), 4).alias("cart_to_purchase"),
        ratio(c("purchases"), c("views"), 4).alias("view_to_purchase"),
        ratio(c("session_events"), c("unique_sessions"), 2).alias("events_per_session"),
        ratio(c("purchases"), c("unique_users"), 4).alias("purchases_per_user"),
        ratio(c("purchases"), c("buyers"), 2).alias("purchases_per_buyer"),
        "cart_sessions", "abandoned_sessions",
        ratio(c("abandoned_sessions"), c("cart_sessions"), 4).alias("cart_abandonment_rate"))


def funnel_overall(ev: DataFrame) -> DataFrame:
    """Whole-period counts, the three rates and total revenue, in one aggregate over facts."""
    t = F.col("event_type")
    d = ev.agg(F.count_if(t == "view").alias("views"), F.count_if(t == "cart").alias("carts"),
               F.count_if(t == "purchase").alias("purchases"),
               money(F.sum(F.when(_purchase(), F.col("price")))).alias("total_revenue"))
    c = F.col
    return d.select("views", "carts", "purchases",
                    ratio(c("carts"), c("views"), 4).alias("view_to_cart"),
                    ratio(c("purchases"), c("carts"), 4).alias("cart_to_purchase"),
                    ratio(c("purchases"), c("views"), 4).alias("view_to_purchase"),
                    "total_revenue")


def user_engagement(kpis: DataFrame) -> DataFrame:
    """Users, sessions, buyers and intensity ratios of the KPI row."""
    return kpis.select("unique_users", "unique_sessions", "buyers", "events_per_session",
                       "purchases_per_user", "purchases_per_buyer")


def revenue_by_hour(hourly_profile: DataFrame) -> DataFrame:
    """Purchases and revenue per hour of day."""
    return hourly_profile.groupBy("hour_of_day").agg(
        F.sum("purchases").cast("bigint").alias("purchases"),
        money(F.sum("purchase_revenue")).alias("hourly_revenue")).orderBy("hour_of_day")


def revenue_by_weekday(hourly_profile: DataFrame) -> DataFrame:
    """All events and revenue per ISO weekday."""
    return hourly_profile.groupBy("day_of_week").agg(
        F.sum("total_events").cast("bigint").alias("all_events"),
        money(F.sum("purchase_revenue")).alias("weekday_revenue")).orderBy("day_of_week")


def top_brands(brand_sales: DataFrame, n: int = 10, include_unknown: bool = True) -> DataFrame:
    """The ``n`` brands with the most revenue; ties by brand (binary order)."""
    df = brand_sales if include_unknown else brand_sales.filter(F.col("brand") != "unknown")
    per = df.groupBy("brand").agg(F.sum("purchases").cast("bigint").alias("purchases"),
                                  money(F.sum("revenue")).alias("brand_revenue"))
    return _top(per, [F.col("brand_revenue").desc(), F.col("brand").asc()], n) \
        .select("rank", "brand", "purchases", "brand_revenue")


def _top(df: DataFrame, order, n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` with a 1-based rank.

    ``orderBy().limit()`` is planned as a distributed top-k
    (TakeOrderedAndProject): each task keeps its own n best and only those
    reach the final merge, so no task sees the whole input.
    """
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def category_share(category_sales: DataFrame) -> DataFrame:
    """Revenue per primary category and its percent of the total (2 dp)."""
    per = category_sales.groupBy("primary_category").agg(
        money(F.sum("revenue")).alias("cat_revenue"))
    total = per.agg(F.sum("cat_revenue").alias("_total"))
    return per.crossJoin(total).select(
        "primary_category", "cat_revenue",
        ratio_decimal(F.col("cat_revenue") * 100, F.col("_total"), 2).cast("double")
        .alias("share_pct")).orderBy(F.col("cat_revenue").desc(), "primary_category")


def category_conversion(daily_funnel: DataFrame, min_views: int = 100, n: int = 15
                        ) -> DataFrame:
    """Best view-to-purchase categories among those with enough views."""
    per = daily_funnel.groupBy("primary_category").agg(
        _type_sum("events", "view", "views"), _type_sum("events", "purchase", "purchases"))
    per = per.filter(F.col("views") >= min_views) \
        .withColumn("view_to_purchase", ratio(F.col("purchases"), F.col("views"), 4))
    return _top(per, [F.col("view_to_purchase").desc(), F.col("primary_category").asc()], n) \
        .select("rank", "primary_category", "views", "purchases", "view_to_purchase")


def brand_conversion(ev: DataFrame, min_views: int = 100, n: int = 15) -> DataFrame:
    """Best view-to-purchase brands among those with enough views.

    Per brand (as stored, 'unknown' included): views, carts, purchases and
    ``view_to_purchase`` (4 dp); brands with ``views >= min_views``; the
    ``n`` best by rate, ties by brand, with a rank.
    """
    t = F.col("event_type")
    per = ev.groupBy("brand").agg(F.count_if(t == "view").alias("views"),
                                  F.count_if(t == "cart").alias("carts"),
                                  F.count_if(t == "purchase").alias("purchases"))
    per = per.filter(F.col("views") >= min_views) \
        .withColumn("view_to_purchase", ratio(F.col("purchases"), F.col("views"), 4))
    return _top(per, [F.col("view_to_purchase").desc(), F.col("brand").asc()], n) \
        .select("rank", "brand", "views", "carts", "purchases", "view_to_purchase")


def session_duration_daily(sessions: DataFrame) -> DataFrame:
    """Per day of a session's first event: sessions, mean and longest duration, mean events.

    Duration is ``last_event - first_event`` in whole seconds; the means are
    rounded half up to 2 decimals.
    """
    dur = F.unix_seconds("last_event") - F.unix_seconds("first_event")
    d = sessions.groupBy(F.to_date("first_event").alias("event_date")).agg(
        F.count(F.lit(1)).alias("sessions"), F.sum(dur).alias("_dur"),
        F.max(dur).alias("max_duration_seconds"), F.sum("events").alias("_events"))
    return d.select("event_date", "sessions",
                    ratio(F.col("_dur"), F.col("sessions"), 2).alias("avg_duration_seconds"),
                    F.col("max_duration_seconds").cast("bigint").alias("max_duration_seconds"),
                    ratio(F.col("_events"), F.col("sessions"), 2).alias("avg_events"))


def repeat_buyers(ev: DataFrame) -> DataFrame:
    """Buyers, buyers with two or more purchase events, rate, mean and max."""
    per = ev.filter(_purchase()).groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    d = per.agg(F.count(F.lit(1)).alias("buyers"),
                F.count_if(F.col("n") >= 2).alias("repeat_buyers"),
                F.sum("n").alias("_purchases"),
                F.coalesce(F.max("n"), F.lit(0)).cast("bigint").alias("max_purchases"))
    return d.select("buyers", "repeat_buyers",
                    ratio(F.col("repeat_buyers"), F.col("buyers"), 4).alias("repeat_rate"),
                    ratio(F.col("_purchases"), F.col("buyers"), 2).alias("avg_purchases"),
                    "max_purchases")


def top_customers(ev: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` buyers with the highest spend; ties by user id."""
    per = ev.filter(_purchase()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("purchases"), money(F.sum("price")).alias("spent"),
        F.min("event_time").alias("first_purchase"), F.max("event_time").alias("last_purchase"))
    return _top(per, [F.col("spent").desc(), F.col("user_id").asc()], n) \
        .select("rank", "user_id", "purchases", "spent", "first_purchase", "last_purchase")


def user_cart_abandonment(ev: DataFrame) -> DataFrame:
    """Users who ever carted, those who never purchased, and the rate."""
    per = ev.groupBy("user_id").agg(
        F.max(F.when(F.col("event_type") == "cart", 1).otherwise(0)).alias("has_cart"),
        F.max(F.when(_purchase(), 1).otherwise(0)).alias("has_purchase"))
    d = per.agg(F.count_if(F.col("has_cart") == 1).alias("cart_users"),
                F.count_if((F.col("has_cart") == 1) & (F.col("has_purchase") == 0))
                .alias("abandoned_users"))
    return d.select("cart_users", "abandoned_users",
                    ratio(F.col("abandoned_users"), F.col("cart_users"), 4)
                    .alias("user_level_rate"))


def bounce_rate(sessions: DataFrame) -> DataFrame:
    """Sessions, single-event sessions, and their share (4 dp)."""
    d = sessions.agg(F.count(F.lit(1)).alias("sessions"),
                     F.count_if(F.col("events") == 1).alias("single_event_sessions"))
    return d.select("sessions", "single_event_sessions",
                    ratio(F.col("single_event_sessions"), F.col("sessions"), 4)
                    .alias("bounce_rate"))


def hourly_velocity(ev: DataFrame) -> DataFrame:
    """Events per clock hour with the mean of this and up to two earlier active hours.

    The per-hour series is tiny (one row per hour with events), so the
    global ordered window runs over that aggregate, never over facts.
    """
    per = ev.groupBy("event_hour").agg(F.count(F.lit(1)).alias("n_events"))
    w = Window.orderBy("event_hour").rowsBetween(-2, 0)
    mean = F.avg(F.col("n_events").cast("decimal(20,0)")).over(w)
    return per.select("event_hour", "n_events",
                      F.round(mean, 1).cast("double").alias("rolling_3h")).orderBy("event_hour")


def count_events(ev: DataFrame, event_type: str = "purchase", event_date: str = "2026-03-15"
                 ) -> DataFrame:
    """Rows of one type on one day; the date filter prunes to that partition."""
    return ev.filter((F.col("event_date") == F.lit(event_date).cast("date"))
                     & (F.col("event_type") == event_type)) \
        .agg(F.count(F.lit(1)).alias("events"))


def segment_users(ev: DataFrame, primary_category: str | None = None,
                  brand: str | None = None) -> DataFrame:
    """Exact distinct users of one category and brand segment.

    A missing parameter defaults to the value with the most rows (ties by
    value). Facts are reduced once to distinct (category, brand, user) rows
    with their row counts; the defaults and the answer all come from that
    reduced frame, whose shuffle Spark reuses, so facts are scanned once.
    """
    m = ev.groupBy("primary_category", "brand", "user_id").agg(F.count(F.lit(1)).alias("_n"))
    seg = m
    if primary_category is None:
        top = m.groupBy("primary_category").agg(F.sum("_n").alias("_c")) \
            .orderBy(F.col("_c").desc(), F.col("primary_category").asc()).limit(1)
        seg = seg.join(top.select("primary_category"), "primary_category", "left_semi")
    else:
        seg = seg.filter(F.col("primary_category") == primary_category)
    if brand is None:
        topb = m.groupBy("brand").agg(F.sum("_n").alias("_c")) \
            .orderBy(F.col("_c").desc(), F.col("brand").asc()).limit(1)
        seg = seg.join(topb.select("brand"), "brand", "left_semi")
    else:
        seg = seg.filter(F.col("brand") == brand)
    return seg.agg(F.count_distinct("user_id").alias("users"))


def most_common(ev: DataFrame, col: str) -> DataFrame:
    """The value of ``col`` with the most rows, ties by value ascending (one row)."""
    return ev.groupBy(col).agg(F.count(F.lit(1)).alias("_n")) \
        .orderBy(F.col("_n").desc(), F.col(col).asc()).limit(1).select(col)


def distinct_totals(ev: DataFrame) -> DataFrame:
    """Exact distinct users and non-empty sessions."""
    return ev.agg(F.count_distinct("user_id").alias("users"),
                  F.count_distinct(F.when(F.col("user_session") != "", F.col("user_session")))
                  .alias("sessions"))


def user_journey(ev: DataFrame, user_id, n: int = 100) -> DataFrame:
    """A user's earliest ``n`` events in time order, numbered from 1."""
    order = [F.col("event_time").asc(), F.col("event_type").asc(), F.col("product_id").asc(),
             F.col("user_session").asc()]
    mine = ev.filter(F.col("user_id") == user_id) if not isinstance(user_id, DataFrame) else \
        ev.join(user_id.select(F.col(user_id.columns[0]).alias("user_id")), "user_id",
                "left_semi")
    top = mine.orderBy(*order).limit(n)
    return top.withColumn("step", F.row_number().over(Window.orderBy(*order)).cast("int")) \
        .select("step", "event_time", "event_type", "product_id", "price")


def revenue_in_range(ev: DataFrame, lo: str = "2026-03-08", hi: str = "2026-03-14"
                     ) -> DataFrame:
    """Daily purchase revenue, both bounds inclusive."""
    return ev.filter(_purchase() & F.col("event_date").between(F.lit(lo).cast("date"),
                                                             F.lit(hi).cast("date"))) \
        .groupBy("event_date").agg(money(F.sum("price")).alias("revenue")).orderBy("event_date")


def approx_distinct_totals(ev: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Approximate users, sessions and buyers from HLL sketches, for dashboards."""
    sess = F.when(F.col("user_session") != "", F.col("user_session"))
    buyer = F.when(_purchase(), F.col("user_id"))
    d = ev.agg(F.hll_sketch_agg("user_id", lg_config_k).alias("u"),
               F.hll_sketch_agg(sess, lg_config_k).alias("s"),
               F.hll_sketch_agg(buyer, lg_config_k).alias("b"))
    return d.select(F.hll_sketch_estimate("u").cast("bigint").alias("approx_users"),
                    F.hll_sketch_estimate("s").cast("bigint").alias("approx_sessions"),
                    F.hll_sketch_estimate("b").cast("bigint").alias("approx_buyers"))
