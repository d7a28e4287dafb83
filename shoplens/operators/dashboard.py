"""Datasets behind the dashboard charts, and dashboard slicing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import money, ratio
from shoplens.schemas import EVENT_TYPES


def apply_filters(df: DataFrame, date_from=None, date_to=None, event_types=None,
                  primary_categories=None, sub_categories=None, brands=None) -> DataFrame:
    """Dashboard slicing: each filter applies only if the dataset has that column.

    The date range is ``[date_from, date_to)``. On the fact table a date
    filter prunes ``event_date`` partitions.
    """
    cols = set(df.columns)
    if "event_date" in cols:
        if date_from is not None:
            df = df.filter(F.col("event_date") >= F.lit(date_from).cast("date"))
        if date_to is not None:
            df = df.filter(F.col("event_date") < F.lit(date_to).cast("date"))
    for name, values in (("event_type", event_types), ("primary_category", primary_categories),
                         ("sub_category", sub_categories), ("brand", brands)):
        if values is not None and name in cols:
            df = df.filter(F.col(name).isin(*list(values)))
    return df


def kpi_cards(ev: DataFrame, **filters) -> DataFrame:
    """The eleven cards for a slice of current facts; rates of summed counts."""
    from shoplens.operators.analytics import kpi_summary

    k = kpi_summary(apply_filters(ev, **filters))
    return k.select("total_events", "total_revenue", "unique_users", "unique_sessions",
                    "views", "carts", "purchases", "view_to_cart", "cart_to_purchase",
                    "view_to_purchase", "cart_abandonment_rate")


def events_over_time(daily_funnel: DataFrame) -> DataFrame:
    """Events per day and event type."""
    return daily_funnel.groupBy("event_date", "event_type").agg(
        F.sum("events").cast("bigint").alias("events"))


def conversion_stages(daily_funnel: DataFrame, steps: list[str] | None = None) -> DataFrame:
    """Total view, cart and purchase counts, one row per stage in stage order."""
    steps = steps or EVENT_TYPES
    spark = daily_funnel.sparkSession
    stages = spark.createDataFrame([(i + 1, s) for i, s in enumerate(steps)],
                                   "stage int, event_type string")
    totals = daily_funnel.groupBy("event_type").agg(F.sum("events").alias("events"))
    return stages.join(totals, "event_type", "left") \
        .select("stage", "event_type", F.coalesce("events", F.lit(0)).cast("bigint")
                .alias("events")).orderBy("stage")


def category_tree(category_sales: DataFrame) -> DataFrame:
    """Revenue by primary and sub category, with per-primary and grand totals."""
    return category_sales.rollup("primary_category", "sub_category").agg(
        money(F.sum("revenue")).alias("revenue"))


def activity_by_hour(hourly_profile: DataFrame) -> DataFrame:
    """Events per hour of day."""
    return hourly_profile.groupBy("hour_of_day").agg(
        F.sum("total_events").cast("bigint").alias("events"))


def activity_heatmap(hourly_profile: DataFrame) -> DataFrame:
    """Weekday x hour: events divided by the distinct dates of that cell."""
    return hourly_profile.groupBy("day_of_week", "hour_of_day").agg(
        (F.sum("total_events") / F.count_distinct("event_date")).cast("double")
        .alias("avg_events"))


def activity_by_weekday(hourly_profile: DataFrame) -> DataFrame:
    """Events per weekday divided by the distinct dates of that weekday."""
    return hourly_profile.groupBy("day_of_week").agg(
        (F.sum("total_events") / F.count_distinct("event_date")).cast("double")
        .alias("avg_events"))


def event_type_mix(daily_funnel: DataFrame) -> DataFrame:
    """Share of each event type among all events (percent, 2 dp)."""
    per = daily_funnel.groupBy("event_type").agg(F.sum("events").cast("bigint").alias("events"))
    total = daily_funnel.agg(F.sum("events").cast("bigint").alias("_total"))
    return per.crossJoin(F.broadcast(total)).select(
        "event_type", "events", ratio(F.col("events") * 100, F.col("_total"), 2).alias("share_pct"))
