"""Ordered funnel: how far a view -> cart -> purchase chain gets within a window.

A session reaches step m if it has events of steps 1 to m in this order, the last
at most a window after the first; other events may come between, and equal times
count. What a stretch of time adds to that can be summed up in a few numbers, and
the sums of two neighbouring stretches give the sum of both:

    s_m     latest start of a chain of steps 1..m in the stretch
    e_i_m   earliest end of a chain of steps i..m
    g_m     shortest chain of steps 1..m

So one aggregate sums up every session's hours, a second folds its hours in order.
An hour has few distinct seconds, however many events a bot sends, so no task ever
holds a session's events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.schemas import EVENT_TYPES

Summary = dict[str, Column]


def nothing() -> Column:
    return F.lit(None).cast("long")


def fields(steps: int) -> list[str]:
    every = range(1, steps + 1)
    return [f"s_{m}" for m in every] + [f"e_{i}_{m}" for m in every for i in range(2, m + 1)] + [f"g_{m}" for m in every]


def one_event(step: Column, time: Column, steps: int) -> Summary:
    """The summary of a single event; ``step`` counts from 1."""
    found = dict.fromkeys(fields(steps), nothing())
    found |= {"s_1": F.when(step == 1, time), "g_1": F.when(step == 1, F.lit(0).cast("long"))}
    return found | {f"e_{m}_{m}": F.when(step == m, time) for m in range(2, steps + 1)}


def followed_by(a: Summary, b: Summary, steps: int) -> Column:
    """The summary of a stretch and the one after it: a chain lies in one of them, or is cut after some step."""
    joined = {}
    for m in range(1, steps + 1):
        cuts = range(1, m)
        joined[f"s_{m}"] = F.greatest(a[f"s_{m}"], b[f"s_{m}"], *[F.when(b[f"e_{c + 1}_{m}"].isNotNull(), a[f"s_{c}"]) for c in cuts])
        joined[f"g_{m}"] = F.least(a[f"g_{m}"], b[f"g_{m}"], *[b[f"e_{c + 1}_{m}"] - a[f"s_{c}"] for c in cuts])
        for i in range(2, m + 1):
            later = [F.when(a[f"e_{i}_{c}"].isNotNull(), b[f"e_{c + 1}_{m}"]) for c in range(i, m)]
            joined[f"e_{i}_{m}"] = F.least(a[f"e_{i}_{m}"], b[f"e_{i}_{m}"], *later)
    return F.struct(*[joined[name].alias(name) for name in fields(steps)])


def funnel_levels(ev: DataFrame, key: str = "user_session", steps: list[str] | None = None,
                  window_seconds: int = 86400, time_col: str = "event_time",
                  type_col: str = "event_type", block_seconds: int = 3600) -> DataFrame:
    """Per key, the highest funnel level reached (0 .. number of steps); NULL keys are skipped."""
    steps = steps or EVENT_TYPES
    count, names = len(steps), fields(len(steps))
    time = F.unix_seconds(time_col) if dict(ev.dtypes)[time_col].startswith("timestamp") else F.col(time_col).cast("bigint")
    step = F.array_position(F.array(*[F.lit(s) for s in steps]), F.col(type_col))
    # time and step in one number: in its order, steps of one second follow each other
    events = ev.where(F.col(type_col).isin(*steps) & F.col(key).isNotNull()).select(
        F.col(key).alias("key"), F.floor(time / block_seconds).alias("block"), (time * count + step - 1).alias("event"))
    empty = F.struct(*[nothing().alias(name) for name in names])

    def parts(summary: Column) -> Summary:
        return {name: summary[name] for name in names}

    def add_event(seen: Column, event: Column) -> Column:
        return followed_by(parts(seen), one_event(F.pmod(event, F.lit(count)) + 1, F.floor(event / count), count), count)

    blocks = events.groupBy("key", "block").agg(F.sort_array(F.collect_set("event")).alias("events"))
    blocks = blocks.select("key", "block", F.aggregate("events", empty, add_event).alias("summary"))
    whole = blocks.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("block", "summary"))).alias("blocks"))
    whole = whole.select("key", F.aggregate("blocks", empty, lambda seen, block: followed_by(parts(seen), parts(block["summary"]), count)).alias("summary"))
    level = F.greatest(F.lit(0), *[F.when(F.col(f"summary.g_{m}") <= window_seconds, m) for m in range(1, count + 1)])
    return whole.select(F.col("key").alias(key), level.alias("level"))


def ordered_funnel(ev: DataFrame, key: str = "user_session", steps: list[str] | None = None,
                   window_seconds: int = 86400, block_seconds: int = 3600) -> DataFrame:
    """Counts of keys reaching the first, second and third step in order.

    Sessions are the non-empty ``user_session`` values of current facts.
    """
    if key == "user_session":
        ev = ev.filter(F.col("user_session") != "")
    levels = funnel_levels(ev, key, steps, window_seconds, block_seconds=block_seconds)
    return levels.agg(
        F.count_if(F.col("level") >= 1).alias("reached_view"),
        F.count_if(F.col("level") >= 2).alias("then_cart"),
        F.count_if(F.col("level") >= 3).alias("then_purchase"))
