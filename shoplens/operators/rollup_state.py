"""The seven rollups as state that can be kept current instead of recomputed.

A load gives each rollup a few partial rows. Partials of any loads merge into the
rollup that one pass over all facts would give, so a rollup is brought up to date by
the new rows alone. For that to hold when an event is sent again in a later load,
partials carry signs: if the later copy is the one that counts, its row adds, and
the row of the earlier copy takes away what that one had added. Copies of an event share
time, type, product, user and session, so sets of users and sessions only ever grow.

Every state has ``event_date``: one day can be cleared or rebuilt without the others.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import MONEY
from shoplens.operators import rollups as R
from shoplens.schemas import IDENTITY_KEYS

#: What a fact adds to any rollup, besides the fields that all its copies share.
MEASURED = ["hour_of_day", "day_of_week", "primary_category", "sub_category", "brand", "price"]


@dataclass(frozen=True)
class RollupState:
    """How a rollup's state is built from signed facts, merged, and read as the rollup."""

    build: Callable[[DataFrame], DataFrame]
    merge: Callable[[DataFrame], DataFrame]
    view: Callable[[DataFrame], DataFrame] = lambda state: state


def signed(facts: DataFrame) -> DataFrame:
    """Facts of which each counts once."""
    return facts.select("event_date", *IDENTITY_KEYS, F.lit(1).alias("sign"), *MEASURED)


#: An event, whatever differs between its copies.
EVENT_KEYS = ["event_date", *IDENTITY_KEYS]


def marked(facts: DataFrame) -> DataFrame:
    return facts.withColumn("mark", F.xxhash64(*EVENT_KEYS))


def repeated_marks(facts: DataFrame, earlier: DataFrame) -> DataFrame:
    """Hashes that events of a load share with stored ones; only hashes are shuffled.

    Different events may share one: a mark says where to look for copies, not that there are any.
    """
    return marked(earlier).select("mark").join(marked(facts).select("mark"), "mark", "left_semi").distinct()


def changes(facts: DataFrame, earlier: DataFrame, position: list[str], marks: DataFrame | None = None) -> DataFrame:
    """What a load changes: ``sign`` 1 for rows that count from now on, -1 for those that no longer do.

    ``facts`` holds one row per event, ``earlier`` all stored copies of the same days. Of
    all copies of an event the one with the lowest position counts. Only events with one of
    the ``marks`` (see ``repeated_marks``) are compared with their copies; all others are new.
    """
    marks = repeated_marks(facts, earlier) if marks is None else marks
    new = marked(facts).join(marks, "mark", "left_anti")
    return signed(new).unionByName(compared(marked(facts).join(marks, "mark", "left_semi"),
                                            marked(earlier).join(marks, "mark", "left_semi"), position))


def compared(facts: DataFrame, earlier: DataFrame, position: list[str]) -> DataFrame:
    """The changes by events of which copies may be stored."""
    copy = F.struct(*position, *MEASURED)
    came = facts.select(*EVENT_KEYS, copy.alias("came"), F.lit(None).cast(facts.select(copy.alias("c")).schema["c"].dataType).alias("had"))
    had = earlier.select(*EVENT_KEYS, F.lit(None).cast(came.schema["came"].dataType).alias("came"), copy.alias("had"))
    best = came.unionByName(had).groupBy(*EVENT_KEYS).agg(F.min("came").alias("came"), F.min("had").alias("had")).where("came is not null")
    best = best.where(F.col("had").isNull() | (F.struct(*[F.col("came")[p] for p in position]) < F.struct(*[F.col("had")[p] for p in position])))
    rows = F.array_compact(F.array(F.struct(F.lit(1).alias("sign"), F.col("came").alias("copy")),
                                   F.when(F.col("had").isNotNull(), F.struct(F.lit(-1).alias("sign"), F.col("had").alias("copy")))))
    return best.select(*EVENT_KEYS, F.explode(rows).alias("row")).select(*EVENT_KEYS, "row.sign", *[f"row.copy.{c}" for c in MEASURED])


def total(condition: Column | None = None, value: Column | None = None) -> Column:
    """Signed sum of a value (default: 1) over the rows that meet a condition."""
    amount = F.col("sign") if value is None else F.col("sign") * value
    return F.coalesce(F.sum(amount if condition is None else F.when(condition, amount)), F.lit(0)).cast("bigint" if value is None else MONEY)


def additive(name: str, only_purchases: bool = False) -> RollupState:
    """State that is summed by key; a key whose events were all taken back is gone."""
    keys, sums = R.ADDITIVE_ROLLUPS[name]
    count = sums[0]

    def build(rows: DataFrame) -> DataFrame:
        bought = F.col("event_type") == "purchase"
        rows = rows.where(bought) if only_purchases else rows
        return rows.groupBy(*keys).agg(total().alias(count), total(bought, F.col("price")).alias("revenue"))

    return RollupState(build, lambda parts: R.merge_rollup(parts, keys, sums).where(f"{count} <> 0"))


def merge_bitmaps(parts: DataFrame) -> DataFrame:
    return parts.groupBy("event_date", "bucket").agg(F.bitmap_or_agg("bitmap").alias("bitmap"))


def users_per_day(name: str) -> Callable[[DataFrame], DataFrame]:
    return lambda bitmaps: R.bitmap_count_of(bitmaps, ["event_date"]).withColumnRenamed("n", name)


def session_days(rows: DataFrame) -> DataFrame:
    """Per day and session: user, first and last event, counts by type, revenue."""
    kind = F.col("event_type")
    return rows.where("user_session <> ''").groupBy("event_date", "user_session").agg(
        F.max("user_id").alias("user_id"), F.min("event_time").alias("first_event"), F.max("event_time").alias("last_event"),
        total().alias("events"), total(kind == "view").alias("views"), total(kind == "cart").alias("carts"),
        total(kind == "purchase").alias("purchases"), total(kind == "purchase", F.col("price")).alias("revenue"))


#: Users of ``daily_uniques`` are kept here; its sessions are those of ``session_state``.
ROLLUPS = {
    "daily_funnel": additive("daily_funnel"),
    "hourly_activity": additive("hourly_activity"),
    "category_sales": additive("category_sales", only_purchases=True),
    "brand_sales": additive("brand_sales", only_purchases=True),
    "daily_uniques": RollupState(lambda rows: R.user_bitmaps(rows.where("sign > 0")), merge_bitmaps, users_per_day("users")),
    "daily_buyers": RollupState(lambda rows: R.user_bitmaps(rows.where("sign > 0 and event_type = 'purchase'")), merge_bitmaps, users_per_day("buyers")),
    "session_state": RollupState(session_days, lambda parts: R.merge_session_state(parts, ["event_date", "user_session"]), R.merge_session_state),
}


def rollup(name: str, state: Callable[[str], DataFrame]) -> DataFrame:
    """A rollup as its reports read it, from the merged state of any rollup by name."""
    found = ROLLUPS[name].view(state(name))
    if name != "daily_uniques":
        return found
    sessions = state("session_state").groupBy("event_date").agg(F.count("*").alias("sessions"))
    return found.join(sessions, "event_date", "left").select("event_date", "users", F.coalesce("sessions", F.lit(0)).alias("sessions"))


#: What sums up a day of each rollup.
COUNTED = {
    "daily_funnel": "events", "hourly_activity": "events", "category_sales": "purchases", "brand_sales": "purchases",
    "daily_uniques": "users", "daily_buyers": "buyers", "session_state": "events",
}


def rollups_by_day(state: Callable[[str], DataFrame]) -> DataFrame:
    """Rows, events or users, and revenue of every rollup and day; a session counts on the day of its first event."""
    days = None
    for name, counted in COUNTED.items():
        rows = rollup(name, state)
        date = F.to_date("first_event") if name == "session_state" else F.col("event_date")
        revenue = F.sum("revenue") if "revenue" in rows.columns else F.lit(None)
        found = rows.groupBy(date.alias("event_date")).agg(F.count("*").alias("row_count"), F.sum(counted).cast("bigint").alias("counted"), revenue.cast(MONEY).alias("revenue"))
        found = found.select(F.lit(name).alias("rollup"), "*")
        days = found if days is None else days.unionByName(found)
    return days
