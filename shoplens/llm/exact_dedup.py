"""Exact deduplication by an exchange of Golomb-coded fingerprints.

Each sender sorts the 64-bit fingerprints of its rows, codes the gaps and sends
one compressed message to every owner of a fingerprint range. Owners answer with
a bitmap of the fingerprints that another sender also holds. Only texts behind
such fingerprints are shuffled, and grouping them by their bytes settles what
is a copy.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.common import join_groups, materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ROWS_PER_SHARE = 2_000_000
MESSAGE = "sender int, owner int, n int, width int, unary binary, low binary"


def golomb_encode(values: np.ndarray, base: int) -> tuple[int, bytes, bytes]:
    """Code sorted distinct 64-bit values from ``base`` on: unary quotients and fixed-width remainders of the gaps."""
    gaps = np.diff(values, prepend=np.uint64(base))
    width = max(0, int((int(values[-1]) - base) // len(values)).bit_length() - 1)
    ends = np.cumsum((gaps >> np.uint64(width)).astype(np.int64) + 1) - 1
    unary = np.zeros(int(ends[-1]) + 1, np.uint8)
    unary[ends] = 1
    shifts = np.arange(width, dtype=np.uint64)
    low = ((gaps[:, None] >> shifts) & np.uint64(1)).astype(np.uint8)
    return width, np.packbits(unary).tobytes(), np.packbits(low).tobytes()


def golomb_decode(n: int, width: int, unary: bytes, low: bytes, base: int) -> np.ndarray:
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(unary, np.uint8)))[:n]
    gaps = (np.diff(ends, prepend=-1) - 1).astype(np.uint64) << np.uint64(width)
    bits = np.unpackbits(np.frombuffer(low, np.uint8))[: n * width].reshape(n, width)
    for k in range(width):
        gaps |= bits[:, k].astype(np.uint64) << np.uint64(k)
    return np.cumsum(gaps, dtype=np.uint64) + np.uint64(base)


def owner_of(values: np.ndarray, owners: int) -> np.ndarray:
    """Equal ranges of the fingerprint space, in order."""
    return (((values >> np.uint64(32)) * np.uint64(owners)) >> np.uint64(32)).astype(np.int32)


def range_start(owner: int, owners: int) -> int:
    return -(-(owner << 32) // owners) << 32


def digests(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Row number, id, SHA-256 of the text with A-Z lower-cased, and its first 64 bits."""

    def digest(batches):
        for b in batches:
            sha = [hashlib.sha256((t or b"").lower()).digest() for t in b.column(1).cast(pa.binary()).to_pylist()]
            head = np.frombuffer(b"".join(h[:8] for h in sha), ">i8").astype(np.int64)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(sha, pa.binary()), pa.array(head)], names=["id", "sha", "head"])

    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), T.StructField("sha", T.BinaryType()), T.StructField("head", T.LongType())])
    rows = docs.select(F.col(id_col), F.col(text_col)).mapInArrow(digest, schema)
    return rows.select("*", F.monotonically_increasing_id().alias("row"), F.spark_partition_id().alias("part"))


def suspects(rows: DataFrame) -> DataFrame:
    """The rows whose fingerprint occurs more than once anywhere, found by the exchange."""
    shares = max(32, math.ceil(rows.count() / ROWS_PER_SHARE))
    sent = rows.select(F.pmod("part", F.lit(shares)).cast("int").alias("sender"), "id", "row", "sha", "head")

    def send(key, own: pd.DataFrame) -> pd.DataFrame:
        values = np.unique(own["head"].to_numpy().view(np.uint64))
        owners, starts = np.unique(owner_of(values, shares), return_index=True)
        out = []
        for owner, part in zip(owners, np.split(values, starts[1:])):
            out.append((key[0], owner, len(part), *golomb_encode(part, range_start(int(owner), shares))))
        return pd.DataFrame(out, columns=["sender", "owner", "n", "width", "unary", "low"])

    def answer(key, messages: pd.DataFrame) -> pd.DataFrame:
        base = range_start(int(key[0]), shares)
        lists = [golomb_decode(m.n, m.width, m.unary, m.low, base) for m in messages.itertuples()]
        values, counts = np.unique(np.concatenate(lists), return_counts=True)
        shared = values[counts > 1]
        bitmaps = [np.packbits(np.isin(x, shared, assume_unique=True)).tobytes() for x in lists]
        return pd.DataFrame({"sender": messages["sender"], "owner": key[0], "bitmap": bitmaps})

    def pick(own: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        values, at, counts = np.unique(own["head"].to_numpy().view(np.uint64), return_inverse=True, return_counts=True)
        marked, owners = counts > 1, owner_of(values, shares)
        for owner, bitmap in zip(answers["owner"], answers["bitmap"]):
            first, last = np.searchsorted(owners, [owner, owner + 1])
            marked[first:last] |= np.unpackbits(np.frombuffer(bitmap, np.uint8))[: last - first].astype(bool)
        return own.loc[marked[at], ["id", "row", "sha"]]

    messages = sent.select("sender", "head").groupBy("sender").applyInPandas(send, MESSAGE)
    answers = messages.groupBy("owner").applyInPandas(answer, "sender int, owner int, bitmap binary")
    return sent.groupBy("sender").cogroup(answers.groupBy("sender")).applyInPandas(pick, rows.select("id", "row", "sha").schema)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id, the id of the copy that stays, the group's size, whether it stays, the text's SHA-256.

    Texts are equal when identical after lower-casing A-Z; null counts as empty.
    The row with the largest id stays, exactly one even if rows repeat; null ids
    rank lowest. An empty table gives an empty result; other columns are ignored.
    """
    rows = materialize(digests(docs, id_col, text_col), "digests")
    doubtful = materialize(suspects(rows), "suspects")
    text = F.translate(F.coalesce(F.col(text_col), F.lit("")), UPPER, LOWER)
    ids = doubtful.select(F.col("id").alias("suspect")).distinct()
    copies = (
        docs.join(ids, F.col(id_col).eqNullSafe(F.col("suspect")), "left_semi")
        .groupBy(text.alias("bytes")).count().where("count > 1")
        .select(F.unhex(F.sha2("bytes", 256)).alias("sha"))
    )
    kept = doubtful.groupBy("sha").agg(F.max(F.struct("id", "row")).alias("keep"), F.count("*").alias("size"))
    groups = materialize(kept.join(copies, "sha", "left_semi"), "copies")
    return join_groups(rows.drop("head", "part"), groups, "sha", "size").select(
        F.col("id").alias(id_col),
        F.when(F.col("size").isNull(), F.col("id")).otherwise(F.col("keep.id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("keep.row") == F.col("row"), F.lit(True)).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The input without copies; columns as they were."""
    sha = F.sha2(F.translate(F.coalesce(F.col(text_col), F.lit("")), UPPER, LOWER), 256)
    stay = exact_duplicates(docs, id_col, text_col).where("kept").select(F.col(id_col).alias("_id"), F.col("text_sha256").alias("_stay"))
    keyed = docs.withColumn("_sha", sha)
    return (
        keyed.join(stay, keyed[id_col].eqNullSafe(stay["_id"]) & (keyed["_sha"] == stay["_stay"]), "left_semi")
        .dropDuplicates([id_col, "_sha"]).drop("_sha")
    )
