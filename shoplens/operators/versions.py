"""Merge-on-read over the fact table: the current version of each event."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.schemas import IDENTITY_KEYS


def latest_first() -> list[Column]:
    """Which stored copy of an event wins: the newest load, then the latest log
    position, then the lowest price; the log partition settles exact ties."""
    return [F.col("ingested_at").desc(), F.col("source_offset").desc(), F.col("price").asc(),
            F.col("source_partition").asc()]


def latest_events(facts: DataFrame, keys: list[str] | None = None,
                  order: list[Column] | None = None) -> DataFrame:
    """One row per event identity: the latest stored version.

    The window is partitioned by ``event_date`` as well as the identity; the
    date is a function of ``event_time``, so the result is unchanged, but a
    filter on ``event_date`` above this operator is pushed below the window
    and prunes partitions of the fact table. Whole-row repeats collapse too.
    The ordering reads only the version columns, so a report that needs two
    columns scans only those, the key and the version columns.
    """
    keys = list(keys or IDENTITY_KEYS)
    order = list(order or latest_first())
    part = keys if "event_date" not in facts.columns or "event_date" in keys else \
        ["event_date", *keys]
    w = Window.partitionBy(*part).orderBy(*order)
    return facts.withColumn("_v", F.row_number().over(w)).filter("_v = 1").drop("_v")
