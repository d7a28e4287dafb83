"""Helpers shared by the text operators: intermediate tables, group joins, labelled samples."""

from __future__ import annotations

import os

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.session import new_work_dir

#: Groups above 1/HEAVY_SHARES of all rows are heavy; there can't be more of them than this.
HEAVY_SHARES = 10_000


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a table to the shared folder and read it back, which cuts its lineage."""
    path = f"{new_work_dir(df.sparkSession, label)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Left join of rows with a table of one row per key that knows each key's size.

    Keys holding more than 1/10,000 of the counted rows number fewer than 10,000
    whatever the input, so these are broadcast; all others are shuffled and small.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    heavy = F.col(size) > total // HEAVY_SHARES
    hot = F.broadcast(groups.where(heavy))
    rest = rows.join(hot.select(key), key, "left_anti").join(groups.where(~heavy), key, "left")
    return rows.join(hot, key).unionByName(rest)


def hash_fraction(key: Column, fraction: Column) -> Column:
    """True for a fixed pseudo-random fraction of the keys."""
    return F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1_000_000)) < fraction * 1_000_000


def labelled_sample(rows: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """At most about ``per_label`` rows of each label, chosen by a hash of the key.

    The labels must be few (languages, classes): their counts go to the driver.
    """
    rows = rows.where(F.col(label).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    if not counts:
        return rows
    fractions = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, per_label / n))])
    return rows.where(hash_fraction(F.col(key), fractions[F.col(label)]))


def token_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The Arrow file system of a path or URI, and the path inside it."""
    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), os.path.normpath(path)
