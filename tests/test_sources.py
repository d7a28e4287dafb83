"""Readers and schema alignment."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplens.schemas import FACT_SCHEMA
from shoplens.sources.files import align_to_schema, read_event_csv, spread


def test_read_event_csv_tolerates_bom_and_blanks(spark):
    # A made-up dropped file with a byte order mark, blank fields and a short row.
    folder = tempfile.mkdtemp(prefix="run-csv-")
    with open(os.path.join(folder, "f.csv"), "w", encoding="utf-8") as f:
        f.write("﻿event_time,event_type,product_id,category_id,category_code,brand,price,"
                "user_id,user_session\n"
                "2026-03-01 10:00:00 UTC,view,1,,,,5.00,7,s\n"
                "2026-03-01 10:00:01 UTC,cart\n")
    rows = read_event_csv(spark, folder).collect()
    assert len(rows) == 2
    assert rows[0]["event_time"] == "2026-03-01 10:00:00 UTC"
    assert rows[0]["category_id"] is None and rows[0]["brand"] is None
    assert rows[1]["event_type"] == "cart" and rows[1]["user_id"] is None


def test_align_to_schema_orders_casts_and_names_missing(spark):
    df = spark.range(1).select(F.lit("3").alias("category_id"), F.lit(1).alias("extra"))
    with pytest.raises(ValueError, match="event_time"):
        align_to_schema(df, FACT_SCHEMA)
    small = align_to_schema(df, StructType([FACT_SCHEMA["category_id"]]))
    assert small.dtypes == [("category_id", "bigint")]


def test_spread_only_when_few_splits(spark):
    one = spark.range(10).coalesce(1)
    assert spread(one, 4).rdd.getNumPartitions() == 4
    many = spark.range(10).repartition(6)
    assert spread(many, 4).rdd.getNumPartitions() == 6
