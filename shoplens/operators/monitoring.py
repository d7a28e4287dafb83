"""Source-quality monitors over scored messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def late_arrivals(scored: DataFrame, threshold_seconds: int = 600) -> DataFrame:
    """Per event day: valid messages, those arriving over the threshold late, max delay.

    Delay is ``source_timestamp - event_time``; the maximum is in whole
    seconds rounded down and is negative when every message came early.
    """
    v = scored.filter(F.col("reject_reason").isNull())
    delay_us = F.unix_micros("source_timestamp") - F.unix_micros("event_time")
    return v.groupBy(F.to_date("event_time").alias("event_date")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(delay_us > F.lit(threshold_seconds * 1_000_000)).alias("late"),
        F.floor(F.max(delay_us) / F.lit(1_000_000)).cast("bigint").alias("max_delay_seconds"))


def reject_reasons_by_day(scored: DataFrame) -> DataFrame:
    """Per arrival day: rejected messages per reason and soft flags of kept rows."""
    day = F.to_date("source_timestamp").alias("day")
    rejects = scored.filter(F.col("reject_reason").isNotNull()).select(
        day, F.lit("reject").alias("kind"), F.col("reject_reason").alias("issue"))
    flags = scored.filter(F.col("reject_reason").isNull()).select(
        day, F.lit("flag").alias("kind"), F.explode(F.array_distinct("dq_flags")).alias("issue"))
    return rejects.unionByName(flags).groupBy("day", "kind", "issue") \
        .agg(F.count(F.lit(1)).alias("n"))


def load_runs(progress: DataFrame, warmup: int = 1) -> DataFrame:
    """One row per run of a streaming load, from what it reported while it ran.

    ``batches`` are the batches reported, once each however often; ``missing`` those
    never reported between them. ``rows_per_second`` divides rows by the time of
    batches that had any; ``median_rate`` is the middle rate of such batches after the
    first ``warmup`` ones. ``lag`` is what the ledger lacked of the source when it was
    last readable. ``finished`` is false for runs that broke off; these end with their
    last report. ``running`` counts the runs that were active when this one began,
    itself included.
    """
    rows, took = F.col("num_input_rows"), F.col("batch_duration_ms") / 1000
    batches = progress.where("event = 'progress'").groupBy("run_id", "batch_id").agg(
        *[F.max_by(c, "reported_at").alias(c) for c in ("num_input_rows", "batch_duration_ms")])
    busy = (rows > 0) & (took > 0)
    rates = batches.groupBy("run_id").agg(
        F.count("*").alias("batches"), (F.max("batch_id") + 1 - F.count("*")).alias("missing"), F.sum(rows).alias("rows"),
        (F.sum(F.when(busy, rows)) / F.sum(F.when(busy, took))).alias("rows_per_second"),
        F.percentile_approx(F.when(busy & (F.col("batch_id") >= warmup), rows / took), 0.5).alias("median_rate"))
    known = F.when(F.col("ledger_total").isNotNull(), F.col("reported_at"))
    runs = progress.groupBy("run_id").agg(
        F.min("reported_at").alias("began"), F.max("reported_at").alias("ended"), F.max(F.col("event") == "terminated").alias("finished"),
        F.max_by(F.col("source_total") - F.col("ledger_total"), known).alias("lag"))
    return runs.join(rates, "run_id", "left").join(active_runs(runs), "run_id")


def active_runs(runs: DataFrame) -> DataFrame:
    """How many runs were active when each began: starts so far less ends before.

    Starts and ends are summed by the hour first, so only one hour at a time is put in order.
    """
    begins = runs.select("run_id", F.col("began").alias("at"), F.lit(1).alias("change"))
    ends = runs.select(F.lit(None).cast("long").alias("run_id"), F.col("ended").alias("at"), F.lit(-1).alias("change"))
    changes = begins.unionByName(ends).withColumn("hour", F.date_trunc("hour", "at"))
    hours = changes.groupBy("hour").agg(F.sum("change").alias("change"))
    before = hours.select("hour", (F.sum("change").over(Window.orderBy("hour")) - F.col("change")).alias("before"))
    # at one instant, runs begin before others end
    within = Window.partitionBy("hour").orderBy("at", F.desc("change"))
    running = F.col("before") + F.sum("change").over(within)
    return changes.join(before, "hour").select("run_id", running.alias("running")).where("run_id is not null")
