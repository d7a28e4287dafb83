"""Per-batch progress of streaming loads, and throughput between snapshots."""

from __future__ import annotations

import json
import threading

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQueryListener

PROGRESS_SCHEMA = T.StructType([
    T.StructField("event", T.StringType()),
    T.StructField("query_id", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("trigger_time", T.StringType()),
    T.StructField("num_input_rows", T.LongType()),
    T.StructField("input_rows_per_second", T.DoubleType()),
    T.StructField("processed_rows_per_second", T.DoubleType()),
    T.StructField("batch_duration_ms", T.LongType()),
    T.StructField("rows_dropped_by_watermark", T.LongType()),
    T.StructField("detail", T.StringType()),
])


def _f(v):
    return None if v is None else float(v)


class ProgressRecorder(StreamingQueryListener):
    """Collects start, progress and termination events of the session's streams.

    Events are small (one per trigger) and kept in memory until
    ``to_frame`` turns them into a DataFrame to append to a table.
    """

    def __init__(self):
        self._rows: list[tuple] = []
        self._lock = threading.Lock()

    def _add(self, row: tuple) -> None:
        with self._lock:
            self._rows.append(row)

    def onQueryStarted(self, event):
        self._add(("start", str(event.id), str(event.runId), event.name, None, event.timestamp,
                   None, None, None, None, None, ""))

    def onQueryProgress(self, event):
        p = event.progress
        dropped = 0
        for op in p.stateOperators or []:
            dropped += int(getattr(op, "numRowsDroppedByWatermark", 0) or 0)
        dur = (p.durationMs or {}).get("triggerExecution")
        self._add(("progress", str(p.id), str(p.runId), p.name, int(p.batchId), p.timestamp,
                   int(p.numInputRows), _f(p.inputRowsPerSecond),
                   _f(p.processedRowsPerSecond), None if dur is None else int(dur), dropped,
                   json.dumps(p.durationMs or {})))

    def onQueryIdle(self, event):
        pass

    def onQueryTerminated(self, event):
        self._add(("terminated", str(event.id), str(event.runId), None, None, None, None, None,
                   None, None, None, event.exception or ""))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        with self._lock:
            rows = list(self._rows)
        return spark.createDataFrame(rows, PROGRESS_SCHEMA) \
            .withColumn("trigger_time", F.to_timestamp("trigger_time"))


def progress_table(recorder: ProgressRecorder, spark: SparkSession, path: str | None = None
                   ) -> DataFrame:
    """The recorded events; appended to ``path`` when given."""
    df = recorder.to_frame(spark)
    if path:
        df.coalesce(1).write.mode("append").parquet(path)
    return df


def _lower_median(col: str):
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {col})")


def throughput_report(progress: DataFrame, ledger: DataFrame | None = None,
                      warmup: int = 0) -> DataFrame:
    """Busy rate and lag between progress snapshots, per query.

    Over non-empty batches without each query's first ``warmup``: busy rate = sum of rows / sum of batch time,
    with lower medians of per-batch rows, duration and rate. With a ledger,
    rows loaded per second of wall time between consecutive ledger rows are
    given as ``ledger_rows_per_second``.
    """
    p = progress.filter((F.col("event") == "progress") & (F.col("num_input_rows") > 0))
    w = Window.partitionBy("query_id").orderBy("batch_id")
    p = p.withColumn("_i", F.row_number().over(w)).filter(F.col("_i") > warmup)
    p = p.withColumn("_rate", F.col("num_input_rows") * 1000.0 / F.col("batch_duration_ms"))
    report = p.groupBy("query_id").agg(
        F.count(F.lit(1)).alias("batches"),
        F.sum("num_input_rows").alias("rows"),
        (F.sum("num_input_rows") * 1000.0 / F.sum("batch_duration_ms")).alias("busy_rows_per_second"),
        _lower_median("num_input_rows").alias("median_rows"),
        _lower_median("batch_duration_ms").alias("median_batch_ms"),
        _lower_median("_rate").alias("median_rows_per_second"))
    if ledger is not None:
        lw = Window.partitionBy("query_name").orderBy("processed_at", "batch_id")
        lag = ledger.withColumn("_dt", F.unix_micros("processed_at")
                                - F.lag(F.unix_micros("processed_at")).over(lw))
        lr = lag.agg((F.sum(F.when(F.col("_dt").isNotNull(), F.col("total_rows"))) * 1e6
                      / F.sum("_dt")).alias("ledger_rows_per_second"))
        report = report.crossJoin(lr)
    return report
