"""The managed tables of one deployment: facts, quarantine, ledger, rollups, history.

All tables are Parquet folders under one root. Writes of a batch are keyed
by a ``batch_key`` derived from the batch signature and overwrite only their
own partitions (dynamic partition overwrite), so a retried batch replaces
its earlier attempt instead of adding to it. The ledger row is written
last; readers see only rows of batches present in the ledger.

Layout under ``root``::

    facts/event_date=D/batch_key=K/         fact rows, sorted for pruning
    quarantine/quarantined_month=M/batch_key=K/
    ledger/                                  one small file per batch
    rollups/<name>/batch_key=K/              per-batch rollup partials
    versions/V/<name>/                       rollups folded or rebuilt, with the batches they cover
    published/                               names of the versions that readers may see
    cleared/                                 days taken out of batches
    history/checked_month=M/                 check results
    checkpoints/<query>/                     stream checkpoints
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.operators.rollup_state import ROLLUPS, signed
from shoplens.schemas import CHECK_SCHEMA, FACT_SCHEMA, LEDGER_SCHEMA, QUARANTINE_SCHEMA

# Sort order of fact files: type first, then date, category, product, user,
# time, session, so Parquet min/max statistics prune the common filters.
FACT_SORT = ["event_type", "event_date", "category_id", "product_id", "user_id", "event_time",
             "user_session"]


def batch_key(query_name: str, signature: str) -> str:
    """A stable key of a batch: the same batch always gets the same key.

    The leading letter keeps partition discovery from reading an all-digit
    key as a number.
    """
    return "b" + hashlib.sha1(f"{query_name}|{signature}".encode()).hexdigest()


_POSITION_TYPES = {"source_partition": T.IntegerType(), "source_offset": T.LongType(),
                   "file_name": T.StringType(), "line_number": T.LongType()}


def empty_fact_schema(position: list[str] | None = None) -> T.StructType:
    """Fact columns with the given position columns, plus the batch key."""
    position = position or ["source_partition", "source_offset"]
    fields = [f for f in FACT_SCHEMA.fields if f.name not in _POSITION_TYPES]
    at = [f.name for f in fields].index("dq_flags") + 1
    fields = fields[:at] + [T.StructField(p, _POSITION_TYPES[p]) for p in position] + fields[at:]
    return T.StructType(fields + [T.StructField("batch_key", T.StringType())])


def read_back(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table this process just wrote; an empty write gives an empty frame."""
    if _exists(spark, path):
        return spark.read.parquet(path)
    return spark.createDataFrame([], schema)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return False
    it = fs.listFiles(p, True)
    while it.hasNext():
        name = it.next().getPath().getName()
        if name.endswith(".parquet"):
            return True
    return False


class Store:
    """Paths and readers of the managed tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str, owned: bool = False):
        self.spark = spark
        self.root = root
        # Only a store created by this process may have folders deleted.
        self.owned = owned
        self._seen: tuple[DataFrame, str | None] | None = None

    @classmethod
    def create(cls, spark: SparkSession, label: str = "store") -> "Store":
        """A new, empty store in the session's shared folder, owned by this run."""
        from shoplens.session import new_work_dir
        return cls(spark, new_work_dir(spark, label), owned=True)

    def snapshot(self) -> "Store":
        """All tables as they are now, whatever loads add while they are read.

        The version of the rollups is taken first: it covers no batch that the ledger lacks.
        """
        from shoplens.session import new_work_dir
        version, path = self.current_version(), new_work_dir(self.spark, "ledger-now") + "/table"
        self.ledger().write.parquet(path)
        seen = Store(self.spark, self.root)
        seen._seen = (self.spark.read.schema(LEDGER_SCHEMA).parquet(path), version)
        return seen

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(conf), p

    def exists(self, name: str) -> bool:
        return _exists(self.spark, self.path(name))

    def drop(self, name: str) -> None:
        """Delete one table folder of an owned store (no-op when absent)."""
        if not self.owned:
            raise PermissionError("only a store created by this run may delete folders")
        fs, p = self._fs(self.path(name))
        if fs.exists(p):
            fs.delete(p, True)

    def drop_partition(self, table: str, column: str, value) -> None:
        """Delete one partition folder ``column=value`` of a table of an owned store."""
        self.drop(os.path.join(table, f"{column}={value}"))

    def path(self, *parts: str) -> str:
        return os.path.join(self.root, *parts)

    @property
    def facts_path(self) -> str:
        return self.path("facts")

    @property
    def quarantine_path(self) -> str:
        return self.path("quarantine")

    @property
    def ledger_path(self) -> str:
        return self.path("ledger")

    @property
    def history_path(self) -> str:
        return self.path("history")

    def rollup_path(self, name: str) -> str:
        return self.path("rollups", name)

    def checkpoint(self, query_name: str) -> str:
        return self.path("checkpoints", query_name)

    def _read(self, path: str, schema: T.StructType | None) -> DataFrame:
        if _exists(self.spark, path):
            return self.spark.read.parquet(path)
        if schema is None:
            raise FileNotFoundError(path)
        return self.spark.createDataFrame([], schema)

    # ---- raw tables -------------------------------------------------------------------

    def ledger(self) -> DataFrame:
        if self._seen:
            return self._seen[0]
        return self._read(self.ledger_path, LEDGER_SCHEMA)

    def committed(self) -> DataFrame:
        """Batch keys present in the ledger."""
        return self.ledger().select("batch_key").distinct()

    def facts(self, position: list[str] | None = None) -> DataFrame:
        """Fact rows of committed batches only.

        The semi join is on the ``batch_key`` partition column; Spark can
        use the small ledger side for dynamic partition pruning. A store
        with no facts yet gives an empty frame of the fact schema, with
        ``position`` (default the log position) as its position columns.
        """
        if not _exists(self.spark, self.facts_path):
            return self.spark.createDataFrame([], empty_fact_schema(position))
        facts = self.spark.read.parquet(self.facts_path).join(self.committed(), "batch_key", "left_semi")
        return self.without_cleared_days(facts)

    def has_facts(self) -> bool:
        return _exists(self.spark, self.facts_path)

    def quarantine(self) -> DataFrame:
        """Quarantine rows of committed batches, one per batch and position."""
        if not _exists(self.spark, self.quarantine_path):
            schema = QUARANTINE_SCHEMA.add("quarantined_month", T.StringType()) \
                .add("batch_key", T.StringType())
            return self.spark.createDataFrame([], schema)
        q = self.spark.read.parquet(self.quarantine_path) \
            .join(self.committed(), "batch_key", "left_semi")
        pos = [c for c in ("source_partition", "source_offset", "file_name", "line_number")
               if c in q.columns]
        return q.dropDuplicates(["batch_key", *pos])

    def without_cleared_days(self, rows: DataFrame) -> DataFrame:
        """Rows of a table with ``event_date`` and ``batch_key``, but for days cleared after their load."""
        if not self.exists("cleared"):
            return rows
        return rows.join(self.spark.read.parquet(self.path("cleared")), ["event_date", "batch_key"], "left_anti")

    def clear_days(self, dates: list[str]) -> None:
        """Take days out of every batch loaded so far; facts and rollups lose them at once.

        Nothing is deleted. Batches loaded later may bring the days back.
        """
        days = [F.lit(d).cast("date") for d in dates]
        holding = self.facts().where(F.col("event_date").isin(days)).select("event_date", "batch_key").distinct()
        version = self.current_version()
        if version:
            holding = holding.unionByName(self.spark.range(1).select(F.explode(F.array(*days)).alias("event_date"), F.lit(version).alias("batch_key")))
        holding.coalesce(1).write.mode("append").parquet(self.path("cleared"))

    def empty_state(self, name: str) -> DataFrame:
        facts = self.spark.createDataFrame([], empty_fact_schema())
        return ROLLUPS[name].build(signed(facts))

    def rollup_partials(self, name: str) -> DataFrame:
        """Partial rows of a rollup from committed batches (empty before the first load)."""
        if not _exists(self.spark, self.rollup_path(name)):
            return self.empty_state(name).withColumn("batch_key", F.lit(""))
        partials = self.spark.read.parquet(self.rollup_path(name)).join(self.committed(), "batch_key", "left_semi")
        return self.without_cleared_days(partials)

    def current_version(self) -> str | None:
        """The newest published version of the rollups; versions are named by time."""
        if self._seen:
            return self._seen[1]
        if not self.exists("published"):
            return None
        return self.spark.read.parquet(self.path("published")).agg(F.max("version")).first()[0]

    def publish(self, version: str) -> None:
        """Let readers see a version. One small file is added, so they see the old or the new one."""
        self.spark.createDataFrame([(version,)], "version string").coalesce(1).write.mode("append").parquet(self.path("published"))

    def version_state(self, name: str, version: str) -> DataFrame:
        """The state of a rollup in one version, published or not."""
        state = read_back(self.spark, self.path("versions", version, name), self.empty_state(name).schema)
        return self.without_cleared_days(state.withColumn("batch_key", F.lit(version))).drop("batch_key")

    def rollup_state(self, name: str) -> DataFrame:
        """The merged state of a rollup: the published version, and batches loaded since."""
        partials, version = self.rollup_partials(name), self.current_version()
        if version is None:
            return ROLLUPS[name].merge(partials.drop("batch_key"))
        covered = read_back(self.spark, self.path("versions", version, "covered"), self.committed().schema)
        newer = partials.join(covered, "batch_key", "left_anti").drop("batch_key")
        return ROLLUPS[name].merge(self.version_state(name, version).unionByName(newer))

    def history(self) -> DataFrame:
        return self._read(self.history_path, CHECK_SCHEMA)

    # ---- writers ----------------------------------------------------------------------

    def write_facts(self, facts: DataFrame) -> None:
        """Write a batch's fact rows by day, replacing only its own partitions."""
        (facts.sortWithinPartitions("event_date", "batch_key", *FACT_SORT)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .option("compression", "zstd")
         .partitionBy("event_date", "batch_key").parquet(self.facts_path))

    def write_quarantine(self, rejected: DataFrame) -> None:
        """Write a batch's rejects by month of ``quarantined_at``, sorted by reason and time."""
        (rejected.withColumn("quarantined_month", F.date_format("quarantined_at", "yyyy-MM"))
         .sortWithinPartitions("quarantined_month", "batch_key", "reject_reason", "quarantined_at")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("quarantined_month", "batch_key").parquet(self.quarantine_path))

    def write_partial(self, name: str, partial: DataFrame) -> None:
        """Write a batch's rollup partial rows, replacing its earlier attempt."""
        (partial.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_key").parquet(self.rollup_path(name)))

    def append_ledger(self, row: dict) -> None:
        """Append one ledger row (after the batch's data is durable).

        Rows are partitioned by the first two hex digits of the batch key, so
        the replay check of a batch lists one of 256 folders, not every
        ledger file ever written.
        """
        df = self.spark.createDataFrame([tuple(row[f.name] for f in LEDGER_SCHEMA.fields)],
                                        LEDGER_SCHEMA)
        df.withColumn("key_prefix", F.substring("batch_key", 1, 3)).coalesce(1) \
            .write.mode("append").partitionBy("key_prefix").parquet(self.ledger_path)

    def is_replayed(self, query_name: str, signature: str) -> bool:
        """True when the ledger already holds this exact batch signature."""
        if not _exists(self.spark, self.ledger_path):
            return False
        prefix = batch_key(query_name, signature)[:3]
        led = self.spark.read.parquet(self.ledger_path)
        return not led.filter((F.col("key_prefix") == prefix)
                              & (F.col("query_name") == query_name)
                              & (F.col("signature") == signature)).limit(1).isEmpty()
