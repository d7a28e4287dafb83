"""Turning dropped CSV rows into keyed log messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.ordinal import with_ordinal
from shoplens.schemas import RAW_FIELDS


def to_envelope(rows: DataFrame, n_partitions: int = 3) -> DataFrame:
    """CSV rows of finished files as JSON messages keyed by session.

    The key is the session id as given (NULL when blank), the value a JSON
    object of the nine fields as strings with NULLs written as JSON null.
    The log partition is a fixed hash of the key modulo ``n_partitions``, so
    a session always lands in one partition. Offsets number each partition's
    rows from 0 in (file_name, line_number) order, computed block-wise
    (``with_ordinal``), never by a single global sort.
    """
    done = rows.filter(~F.col("file_name").endswith(".tmp"))
    key = F.when(F.length(F.trim(F.col("user_session"))) > 0, F.col("user_session"))
    value = F.to_json(F.struct(*[F.col(n).cast("string").alias(n) for n in RAW_FIELDS]),
                      {"ignoreNullFields": "false"})
    msgs = done.select("file_name", "line_number", key.alias("message_key"),
                       value.alias("message_value"))
    msgs = msgs.withColumn("source_partition",
                           F.pmod(F.xxhash64("message_key"), F.lit(n_partitions)).cast("int"))
    return with_ordinal(msgs, ["file_name", "line_number"], name="source_offset",
                        partition_by=["source_partition"]) \
        .select("file_name", "line_number", "message_key", "message_value",
                "source_partition", "source_offset")
