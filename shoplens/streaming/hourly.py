"""Event-time windows over the scored stream, with a watermark for late rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import MONEY
from shoplens.operators.cleaning import score_events, valid_events


def late_event_handling(valid: DataFrame, delay: str = "10 minutes") -> DataFrame:
    """Declare how late an event may arrive; later rows of closed windows are dropped.

    Spark keeps window state until the watermark (max event time seen minus
    ``delay``) passes the window end, then emits and evicts it, so state
    stays bounded by the delay, not by the stream length.
    """
    return valid.withWatermark("event_time", delay)


def hourly_funnel(valid: DataFrame, window: str = "1 hour", delay: str = "10 minutes"
                  ) -> DataFrame:
    """Valid events and purchase revenue per event-time window and event type.

    Rows are not deduplicated here (a window view of the stream as it
    arrives); revenue is summed as an exact decimal.
    """
    w = late_event_handling(valid, delay)
    revenue = F.sum(F.when(F.col("event_type") == "purchase", F.col("price_decimal"))
                    .otherwise(F.lit(0)))
    return (w.groupBy(F.window("event_time", window).alias("w"), "event_type")
            .agg(F.count(F.lit(1)).alias("events"), F.coalesce(revenue, F.lit(0)).cast(MONEY)
                 .alias("revenue"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "event_type", "events", "revenue"))


def hourly_funnel_stream(envelopes: DataFrame, window: str = "1 hour",
                         delay: str = "10 minutes") -> DataFrame:
    """Score a stream of log envelopes and aggregate valid rows per hour window."""
    return hourly_funnel(valid_events(score_events(envelopes)), window, delay)


def newest_windows(changes: DataFrame) -> DataFrame:
    """Each window as the last batch that changed it left it."""
    keys = ["window_start", "window_end", "event_type"]
    last = F.max_by(F.struct("events", "revenue"), "batch_id").alias("last")
    return changes.groupBy(*keys).agg(last).select(*keys, "last.events", "last.revenue")


def start_hourly_funnel(envelopes: DataFrame, path: str | None, checkpoint: str,
                        trigger_seconds: int = 0, window: str = "1 hour",
                        delay: str = "10 minutes", sink: str = "parquet",
                        query_name: str = "hourly_funnel"):
    """Run the hourly window stream.

    With ``sink='parquet'`` (append mode) each window is written once, when
    the watermark closes it. With ``sink='changes'`` every batch writes the
    windows it changed to ``path``, and ``newest_windows`` gives each window as
    it stands, open ones included. With ``sink='console'`` or ``'memory'`` (update
    mode) every trigger emits the windows it changed, the memory sink as the
    table ``query_name``. In all modes rows arriving later than ``delay``
    for a closed window are dropped and show up in the query progress as
    ``numRowsDroppedByWatermark``.
    """
    agg = hourly_funnel_stream(envelopes, window, delay)
    if sink == "parquet":
        writer = (agg.writeStream.format("parquet").outputMode("append")
                  .option("path", path).option("checkpointLocation", checkpoint))
    elif sink == "changes":
        def write_changes(batch: DataFrame, batch_id: int) -> None:
            (batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))

        writer = (agg.writeStream.outputMode("update").foreachBatch(write_changes)
                  .option("checkpointLocation", checkpoint))
    else:
        writer = (agg.writeStream.format(sink).outputMode("update").queryName(query_name)
                  .option("checkpointLocation", checkpoint))
    if trigger_seconds:
        return writer.trigger(processingTime=f"{int(trigger_seconds)} seconds").start()
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    return q
