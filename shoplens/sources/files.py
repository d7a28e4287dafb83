"""Batch and stream readers for the event log, CSV inboxes and stored tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.schemas import ENVELOPE_SCHEMA, RAW_SCHEMA
from shoplens.session import use_utc


def table_path(folder: str, name: str) -> str:
    """Location of a named table inside a folder of Parquet tables."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Scan a stored Parquet table by name; a declared schema skips inference."""
    use_utc(spark)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over at least ``min_partitions`` tasks when it has fewer.

    A source with few splits (one large Parquet row group, a topic with
    three partitions) would otherwise parse every message in a handful of
    tasks. Large inputs already have many splits and are returned as they
    are, so this never adds a shuffle at scale.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def read_event_csv(spark: SparkSession, path: str) -> DataFrame:
    """A headered CSV of shop events as nine nullable strings.

    A UTF-8 byte order mark is tolerated, empty fields become NULL, and rows
    that do not fit are kept (PERMISSIVE) so the rules can reject them.
    """
    use_utc(spark)
    return (spark.read.schema(RAW_SCHEMA)
            .option("header", True).option("mode", "PERMISSIVE")
            .option("encoding", "UTF-8")
            .csv(path))


def align_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Order and cast to the target columns; extras are dropped.

    A target column missing from ``df`` raises, naming it.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"columns missing from the frame: {', '.join(missing)}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_event_log(spark: SparkSession, path: str | None = None, *,
                   glob: str | None = None, max_files_per_trigger: int | None = None,
                   kafka_servers: str | None = None, topic: str | None = None,
                   starting_offsets: str = "earliest", max_offsets_per_trigger: int = 20000,
                   min_partitions: int | None = None) -> DataFrame:
    """The message log as a stream of envelopes.

    With ``kafka_servers`` the log is a Kafka topic (needs the Kafka
    connector on the classpath); it fails on data loss. Otherwise ``path`` is
    a folder of Parquet envelope files, read with the declared schema.
    Both give ``source_partition, source_offset, source_timestamp,
    message_key, message_value``.
    """
    use_utc(spark)
    if kafka_servers:
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", kafka_servers)
                  .option("subscribe", topic)
                  .option("startingOffsets", starting_offsets)
                  .option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
                  .option("failOnDataLoss", "true"))
        if min_partitions:
            reader = reader.option("minPartitions", str(min_partitions))
        raw = reader.load()
        return raw.select(
            F.col("partition").alias("source_partition"),
            F.col("offset").alias("source_offset"),
            F.col("timestamp").alias("source_timestamp"),
            F.col("key").cast("string").alias("message_key"),
            F.col("value").alias("message_value"))
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
