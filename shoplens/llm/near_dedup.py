"""Near-duplicate groups by min-max hashing.

Every permutation of a document's shingle hashes gives two signature values, its
smallest and its largest hash, so half as many permutations make a signature.
Bands of the signature put similar documents into common buckets. In each bucket
documents are compared with a few members first, which joins most of a group of
copies. The few that are then still apart are compared with all whose buckets
they reach, in blocks, so no link within a bucket is lost and no task makes all
pairs of a group. Links are confirmed on the whole sets of shingles.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.common import join_groups, materialize

#: Two permutations, thus four values, make a band. Documents of similarity 0.8 share none of 26 bands once in a million times.
BANDS = 26
#: Members that all others of a bucket are compared with, round by round.
PIVOTS = (2, 12)
#: Documents of a block in the last comparison.
BLOCK = 1000
#: Hashes of words a worker remembers before it starts anew; more cost memory and gain no time.
REMEMBERED = 50_000
#: Odd multipliers and offsets of the permutations, from a fixed seed.
FACTORS, OFFSETS = np.random.default_rng(20).integers(0, 2**63, (2, 2 * BANDS), np.uint64) * np.uint64(2) + np.uint64(1)
_words: dict[bytes, int] = {}


def shingles(text: bytes | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``width`` words; fewer words count as one run."""
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    if len(_words) > REMEMBERED:
        _words.clear()
    for w in set(words).difference(_words):
        _words[w] = xxhash.xxh3_64_intdigest(w)
    coded = np.array([_words[w] for w in words], np.uint64)
    n = max(1, len(coded) - width + 1)
    mixed = np.full(n, len(words) if len(words) < width else width, np.uint64)
    for k in range(min(width, len(coded))):
        mixed = (mixed ^ coded[k : k + n]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def bands(hashes: np.ndarray) -> np.ndarray:
    """A key per band from the smallest and largest hashes of two permutations."""
    low, high = np.full(2 * BANDS, np.uint64(2**64 - 1)), np.zeros(2 * BANDS, np.uint64)
    for start in range(0, len(hashes), 4096):
        permuted = hashes[start : start + 4096, None] * FACTORS + OFFSETS
        low, high = np.minimum(low, permuted.min(0)), np.maximum(high, permuted.max(0))
    key = np.arange(BANDS, dtype=np.uint64)
    for part in (low[::2], high[::2], low[1::2], high[1::2]):
        key = (key ^ part) * np.uint64(0xD6E8FEB86659FD93)
        key ^= key >> np.uint64(32)
    return key.view(np.int64)


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, number of shingles, a digest of the set, and the band keys (none for an empty set)."""

    def sign(batches):
        for b in batches:
            sets = [shingles(t, width) for t in b.column(1).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array(map(len, sets), pa.int64()),
                 pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                 pa.array([bands(s) if len(s) else [] for s in sets], pa.list_(pa.int64()))],
                names=["id", "n_shingles", "set", "bands"])

    return docs.mapInArrow(sign, "id long, n_shingles long, set binary, bands array<long>")


def shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    def pack(batches):
        for b in batches:
            sets = [shingles(t, width).tobytes() for t in b.column(1).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(sets, pa.binary())], names=["id", "hashes"])

    return docs.mapInArrow(pack, "id long, hashes binary")


def similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets' intersection is at least ``percent`` of their union."""

    def compare(batches):
        for b in batches:
            keep = []
            for x, y in zip(b.column(2), b.column(3)):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                union = len(x) + len(y)
                if 100 * min(len(x), len(y)) >= percent * max(len(x), len(y)):
                    both = np.sort(np.concatenate([x, y]), kind="stable")
                    common = int(np.count_nonzero(both[1:] == both[:-1]))
                    keep.append(100 * common >= percent * (union - common))
                else:
                    keep.append(False)
            yield b.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left, right = (sets.select(F.col("id").alias(c), F.col("hashes").alias(f"{c}_set")) for c in "ab")
    return pairs.join(left, "a").join(right, "b").select("a", "b", "a_set", "b_set").mapInArrow(compare, "a long, b long")


def are_stars(edges: DataFrame) -> bool:
    """Whether every id hangs under one other id, which itself hangs under none."""
    ends = edges.select(F.col("a").alias("id"), F.lit(1).alias("above"), F.lit(0).alias("below")).union(edges.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("id").agg(F.sum("above").alias("above"), F.max("below").alias("below")).where("above > 1 or above = 1 and below = 1").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """id and the smallest id reachable over the links, for all ids that can reach a smaller one.

    Alternates between hanging larger and smaller neighbours under each id's least
    neighbour until only stars are left, which takes few rounds even for long chains.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    while not are_stars(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        edges = materialize(
            small.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least).where("a != b").distinct(), "links")
    return edges.select(F.col("a").alias("id"), F.col("b").alias("root"))


def pivot_pairs(members: DataFrame, pivots: int) -> DataFrame:
    """Pairs of the members of a bucket with ``pivots`` of them that belong to other groups.

    Pivots are the first in the same hash order in every bucket, so a large group meets the same few in each band.
    """
    chosen = members.groupBy("bucket").agg(*[F.min_by(F.struct("id", "root"), F.xxhash64("id", F.lit(k))).alias(f"p{k}") for k in range(pivots)])
    others = chosen.select("bucket", F.explode(F.array_distinct(F.array(*[f"p{k}" for k in range(pivots)]))).alias("p"))
    found = members.join(others, "bucket").where(F.col("root") != F.col("p.root"))
    return found.select(F.least("id", "p.id").alias("a"), F.greatest("id", "p.id").alias("b")).distinct()


def links_between(asked: pd.DataFrame, held: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links of the asked documents with those held, by an index from shingles to holders."""
    sets = [np.frombuffer(h, np.uint64) for h in held["hashes"]]
    sizes, ids = np.array(list(map(len, sets))), held["id"].to_numpy()
    flat = np.concatenate(sets)
    order = np.argsort(flat, kind="stable")
    flat, owner = flat[order], np.repeat(np.arange(len(sets)), sizes)[order]
    out = []
    for name, hashes in zip(asked["id"], asked["hashes"]):
        own = np.frombuffer(hashes, np.uint64)
        first, last = np.searchsorted(flat, own, "left"), np.searchsorted(flat, own, "right")
        n = last - first
        at = np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)
        common = np.bincount(owner[at], minlength=len(sets))
        near = ids[(100 * common >= percent * (sizes + len(own) - common)) & (ids != name)]
        out.append(pd.DataFrame({"a": name, "b": near}))
    return pd.concat(out)


def remaining_links(apart: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All links between documents that share buckets, directly or over others, but belong to different groups.

    Each such family has a largest group; everything outside it is compared with the whole family.
    """
    heads = apart.groupBy("bucket").agg(F.min("id").alias("b"))
    families = components(apart.join(heads, "bucket").select(F.col("id").alias("a"), "b"))
    members = apart.select("id", "root").distinct().join(families.withColumnRenamed("root", "family"), "id", "left")
    members = materialize(members.withColumn("family", F.coalesce("family", "id")), "families")
    groups = members.groupBy("family", "root").agg(F.count("*").alias("n")).groupBy("family").agg(
        F.max_by("root", F.struct("n", "root")).alias("main"), F.sum("n").alias("all"), F.max("n").alias("most"))
    groups = groups.select("family", "main", F.ceil(F.col("all") / BLOCK).alias("blocks"), F.ceil((F.col("all") - F.col("most")) / BLOCK).alias("parts"))
    placed = members.join(groups, "family").join(sets, "id")

    def spread(rows: DataFrame, own: str, n_own: str, other: str, n_other: str) -> DataFrame:
        rows = rows.withColumn(own, F.pmod(F.xxhash64("id"), n_own)).withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(n_other) - 1)))
        return rows.select(*[F.col(c).alias(c) for c in ("family", "block", "part", "id", "hashes")]).groupBy("family", "block", "part")

    def compare(held: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        return links_between(asked, held, percent) if len(held) and len(asked) else pd.DataFrame({"a": [], "b": []})

    held = spread(placed.where("parts > 0"), "block", "blocks", "part", "parts")
    return held.cogroup(spread(placed.where("root != main"), "part", "parts", "block", "blocks")).applyInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, number of distinct shingles, smallest id reachable over links, whether it stays.

    Words are what ASCII white space separates, A-Z lower-cased. Documents with
    ``percent`` or more of their joint shingles in common are linked. Empty and null
    texts link with nothing. Rows with the same id count as one document when
    linking; a null id links with nothing and stays. Empty tables give an empty result.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = materialize(signatures(texts, width), "signatures")
    known = signed.where("id is not null and set is not null")
    same = known.groupBy("set").agg(F.min("id").alias("first"), F.count("*").alias("size"), F.first("bands").alias("bands"))
    same = materialize(same, "sets")

    listed = same.select(F.col("first").alias("id"), F.explode("bands").alias("bucket")).distinct()
    shared = listed.groupBy("bucket").count().where("count > 1").select("bucket")
    members = materialize(listed.join(shared, "bucket"), "buckets")
    sets = materialize(shingle_sets(texts.join(members.select("id").distinct(), "id", "left_semi"), width), "shingles")

    # copies under one id or set are links from the start
    copies = join_groups(known.select("id", "set"), same.where("size > 1").select("set", "first", "size"), "set", "size")
    groups = components(copies.select(F.col("id").alias("a"), F.col("first").alias("b")))
    for pivots in (*PIVOTS, None):
        placed = members.join(groups, "id", "left").select("bucket", "id", F.coalesce("root", "id").alias("root"))
        split = placed.groupBy("bucket").agg(F.min("root").alias("x"), F.max("root").alias("y")).where("x != y").select("bucket")
        apart = materialize(placed.join(split, "bucket"), "apart")
        new = similar(materialize(pivot_pairs(apart, pivots), "pairs"), sets, percent) if pivots else remaining_links(apart, sets, percent)
        groups = components(groups.select(F.col("id").alias("a"), F.col("root").alias("b")).unionByName(new))
    roots = signed.join(groups, "id", "left")
    root = F.coalesce("root", "id")
    return roots.select(F.col("id").alias(id_col), "n_shingles", root.alias("component_id"), F.coalesce(F.col("id") == root, F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The input with one document of each group of near duplicates; columns as they were."""
    dropped = near_duplicates(docs, width, percent, id_col, text_col).where("not kept").select(id_col).distinct()
    return docs.join(materialize(dropped, "dropped"), id_col, "left_anti").select(*docs.columns)
