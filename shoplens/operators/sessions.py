"""Find the session of events that came without one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.schemas import IDENTITY_KEYS


def match_sessions(ev: DataFrame, max_gap: int = 1800) -> DataFrame:
    """Events with an empty session, and the session their user was in at that time.

    That is the session of the user's event nearest in time, at most ``max_gap`` seconds
    away; of two as near, the earlier one's, then the smaller session. Adds
    ``restored_session``, ``gap_seconds`` and ``outcome``: restored, unknown (no such
    event, or user 0, who is nobody in particular), or duplicate (the event is also
    there with that session).

    Time is cut into blocks as long as the gap. An event is compared with its own block and
    with the ends of the two beside it, so a user with very many events is spread
    over many tasks.
    """
    width = max(1, max_gap) * 1_000_000
    at, block = F.unix_micros("event_time"), F.expr(f"unix_micros(event_time) div {width}")
    sessions = ev.where("user_session <> '' and user_id <> 0")
    known = sessions.groupBy("user_id", at.alias("at")).agg(F.min("user_session").alias("session"))
    known = known.select("user_id", F.expr(f"at div {width}").alias("block"), F.struct("at", "session").alias("known"))
    ends = known.groupBy("user_id", "block").agg(F.min("known").alias("first"), F.max("known").alias("last"))
    beside = F.array(F.struct((F.col("block") + 1).alias("block"), F.col("last").alias("known")),
                     F.struct((F.col("block") - 1).alias("block"), F.col("first").alias("known")))
    known = known.unionByName(ends.select("user_id", F.explode(beside).alias("end")).select("user_id", "end.block", "end.known"))

    blank = ev.where("user_session = ''")
    somebody = F.coalesce(F.col("user_id") != 0, F.lit(False))
    rows = blank.where(somebody).select("user_id", block.alias("block"), at.alias("at"), F.struct(*ev.columns).alias("event"))
    rows = rows.unionByName(known.withColumn("at", F.col("known.at")), allowMissingColumns=True)
    near = Window.partitionBy("user_id", "block")
    until = Window.unboundedPreceding, Window.currentRow
    rows = rows.withColumn("before", F.max("known").over(near.orderBy("at").rangeBetween(*until)))
    rows = rows.withColumn("after", F.min("known").over(near.orderBy(F.desc("at")).rangeBetween(*until)))
    since, to = F.col("at") - F.col("before.at"), F.col("after.at") - F.col("at")
    nearest = F.when(F.col("after").isNull() | (since <= to), F.col("before")).otherwise(F.col("after"))
    gap = F.abs(F.col("at") - nearest["at"])
    found = rows.where("event is not null").select("event.*", F.when(gap <= max_gap * 1_000_000, F.struct(nearest["session"].alias("session"), gap.alias("gap"))).alias("found"))
    found = found.select(*ev.columns, F.col("found.session").alias("restored_session"), F.expr("found.gap div 1000000").alias("gap_seconds"))
    found = found.unionByName(blank.where(~somebody), allowMissingColumns=True)

    keys = [k for k in IDENTITY_KEYS if k != "user_session"]
    stored = sessions.select(*keys, F.col("user_session").alias("restored_session"), F.lit(True).alias("stored"))
    outcome = F.when(F.col("restored_session").isNull(), "unknown").when(F.col("stored"), "duplicate").otherwise("restored")
    return found.join(stored, [*keys, "restored_session"], "left").select(*ev.columns, "restored_session", "gap_seconds", outcome.alias("outcome"))
