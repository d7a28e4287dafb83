"""What customers do beyond one session: carts they come back for, weeks they come back in, time they stay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import MONEY, ratio


def cart_recovery(ev: DataFrame) -> DataFrame:
    """Per day, what became of products put in a cart: bought in that session, in another one later, or never.

    An item is a product in the cart of a non-empty session; its first cart event gives
    its day and price. Events are summed up per user, session and product first, so
    only one row of each is compared with the user's other sessions.
    """
    when, kind = F.col("event_time"), F.col("event_type")
    items = ev.where("event_type in ('cart', 'purchase')").groupBy("user_id", "product_id", "user_session").agg(
        F.min(F.when(kind == "cart", F.struct("event_time", "price"))).alias("cart"), F.max(F.when(kind == "purchase", when)).alias("bought"))
    # the last purchase in any other session is one of the two last of all sessions
    others = Window.partitionBy("user_id", "product_id")
    place = F.row_number().over(others.orderBy(F.col("bought").desc_nulls_last(), "user_session"))
    items = items.withColumn("place", place)
    last, next_to_last = [F.max(F.when(F.col("place") == n, F.col("bought"))).over(others) for n in (1, 2)]
    items = items.withColumn("elsewhere", F.when(F.col("place") == 1, next_to_last).otherwise(last))

    carted = F.col("cart.event_time")
    outcome = F.when(F.col("bought") >= carted, "bought_in_session").when(F.col("elsewhere") >= carted, "bought_later").otherwise("abandoned")
    found = items.where("cart is not null and user_session <> ''").select(F.to_date(carted).alias("event_date"), F.col("cart.price").alias("price"), outcome.alias("outcome"))
    counts = [F.count_if(F.col("outcome") == o).alias(o) for o in ("bought_in_session", "bought_later", "abandoned")]
    lost = F.coalesce(F.sum(F.when(F.col("outcome") == "abandoned", F.col("price"))), F.lit(0)).cast(MONEY)
    return found.groupBy("event_date").agg(F.count("*").alias("items"), *counts, lost.alias("lost_value"))


def user_retention(ev: DataFrame) -> DataFrame:
    """Of the users first seen in a week, how many come back in each later week.

    A user is summed up as the set of their weeks, however many events they have.
    """
    week = F.date_trunc("week", "event_date").cast("date")
    users = ev.groupBy("user_id").agg(F.collect_set(week).alias("weeks"))
    active = users.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    later = (F.date_diff("week", "cohort_week") / 7).cast("int")
    counts = active.groupBy("cohort_week", later.alias("weeks_later")).agg(F.count("*").alias("active_users"))
    # all of a cohort are active in their first week; there is one row per pair of weeks here
    cohort = F.max(F.when(F.col("weeks_later") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_week"))
    counts = counts.withColumn("cohort_users", cohort)
    return counts.select("cohort_week", "weeks_later", "cohort_users", "active_users", ratio(F.col("active_users"), F.col("cohort_users"), 4).alias("retention"))


def session_duration_quantiles(sessions: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per day of their first event: sessions, and the median and 90th percentile of their duration in seconds.

    Both are durations that occur. They come from mergeable summaries, off by at most
    a share of 1/accuracy of the day's sessions in rank.
    """
    seconds: Column = F.unix_seconds("last_event") - F.unix_seconds("first_event")
    quantiles = F.percentile_approx(seconds, [0.5, 0.9], accuracy)
    days = sessions.groupBy(F.to_date("first_event").alias("event_date")).agg(F.count("*").alias("sessions"), quantiles.alias("q"))
    return days.select("event_date", "sessions", F.col("q")[0].alias("median_seconds"), F.col("q")[1].alias("p90_seconds"))
