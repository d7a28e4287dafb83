"""Approximate nearest neighbours with a forest of hash prefixes.

Every tree gives each vector a 64-bit hash string and keeps the strings sorted, so
the vectors that share a prefix of any length are one slice. A query descends to
its longest matching prefixes, then ascends in all trees at once, one bit at a
time, until the slices hold enough candidates. These are ranked by their exact
inner product. The rows are searched in blocks of bounded size.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.common import materialize

BITS = 64
BLOCK_ROWS, QUERY_ROWS = 20_000, 20_000


class PrefixForest:
    """Sorted hash strings of the rows of ``vectors``, a tree per random rotation."""

    def __init__(self, vectors: np.ndarray, trees: int, seed: int = 11):
        self.vectors = vectors
        norms = (vectors**2).sum(1)
        self.centre = vectors.mean(0)
        # an added dimension gives all rows the same length, so a large inner product is a small angle
        self.longest = norms.max()
        lifted = np.hstack([vectors - self.centre, np.sqrt(self.longest - norms)[:, None]])
        rng = np.random.default_rng(seed)
        self.planes = rng.standard_normal((trees, lifted.shape[1], BITS))
        hashes = self.hash(lifted)
        self.orders = np.argsort(hashes, axis=1)
        self.strings = np.take_along_axis(hashes, self.orders, 1)

    def hash(self, rows: np.ndarray) -> np.ndarray:
        return np.stack([np.packbits(rows @ p > 0, axis=1).view(">u8")[:, 0].astype(np.uint64) for p in self.planes])

    def slices(self, hashes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each tree holds the strings that share the given number of bits with each query."""
        tail = np.where(lengths > 0, np.uint64(2**64 - 1) >> np.minimum(lengths, 63).astype(np.uint64), np.uint64(2**64 - 1))
        tail = np.where(lengths >= BITS, np.uint64(0), tail)
        first = np.stack([np.searchsorted(s, h & ~tail, "left") for s, h in zip(self.strings, hashes)])
        last = np.stack([np.searchsorted(s, h | tail, "right") for s, h in zip(self.strings, hashes)])
        return first, last

    def search(self, queries: np.ndarray, wanted: int, candidates: int):
        """For each query the rows of the best candidates and their inner products, unordered."""
        hashes = self.hash(np.hstack([queries - self.centre, np.zeros((len(queries), 1))]))
        low, high = np.zeros(len(queries), np.int64), np.full(len(queries), BITS)
        while (low < high).any():  # the longest prefix whose slices together hold enough
            middle = (low + high + 1) // 2
            first, last = self.slices(hashes, middle)
            enough = (last - first).sum(0) >= candidates
            low, high = np.where(enough, middle, low), np.where(enough, high, middle - 1)
        first, last = self.slices(hashes, low)
        for k, query in enumerate(queries):
            rows = np.unique(np.concatenate([o[a:b] for o, a, b in zip(self.orders, first[:, k], last[:, k])]))
            if len(rows) < wanted:
                rows = np.arange(len(self.vectors))
            scores = (self.vectors[rows] * query).sum(1)
            if len(rows) > wanted:
                keep = scores >= np.partition(scores, -wanted)[-wanted]
                rows, scores = rows[keep], scores[keep]
            yield rows, scores


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, trees: int, candidates: int) -> pd.DataFrame:
    """The k best rows of a block for each query, never the query itself; ties go to smaller ids.

    Equal vectors are searched once. Of the rows that share one, only the smallest k + 1 ids can be among the best.
    """
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    points, at = np.unique(vectors, axis=0, return_inverse=True)
    by_point = np.split(ids[np.argsort(at, kind="stable")], np.cumsum(np.bincount(at))[:-1])
    asked, who = np.unique(queries, axis=0, return_inverse=True)
    askers = np.split(query_ids[np.argsort(who, kind="stable")], np.cumsum(np.bincount(who))[:-1])
    out = []
    for (rows, scores), same in zip(PrefixForest(points, trees).search(asked, k + 1, candidates), askers):
        found = [by_point[r][: k + 1] for r in rows]
        near, score = np.concatenate(found), np.repeat(scores, list(map(len, found)))
        best = np.lexsort((near, -score))[: k + 1]
        near, score = near[best], score[best]
        for query in same:
            own = near != query
            out.append((np.full(own.sum(), query)[:k], near[own][:k], score[own][:k]))
    return pd.DataFrame({c: np.concatenate([o[i] for o in out]) for i, c in enumerate(("query_id", "near_id", "score"))})


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Ids and vectors in double precision, without those that are null, zero, or have a null or non-finite part."""
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return rows.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def nearest(vectors: DataFrame, is_query, k: int = 20, trees: int = 96, candidates: int = 8000,
            id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The k nearest rows by inner product for each row that ``is_query`` (a condition on ``id``) selects.

    Returns query_id, rank from 1, the id and the score. Vectors that are null, zero
    or hold null or non-finite parts take no part; vectors of another length than
    the query's are not compared with it. Fewer than k rows give as many as there are.
    Repeated rows count once. An empty table gives an empty result.
    """
    rows = materialize(usable(vectors, id_col, vector_col).dropDuplicates(["id"]), "vectors")
    asked = rows.where(is_query)
    blocks, parts = (max(1, math.ceil(df.count() / size)) for df, size in ((rows, BLOCK_ROWS), (asked, QUERY_ROWS)))

    def place(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        """Give each row its own block, and copy it to all blocks of the other side."""
        spread = df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n_own))).withColumn("size", F.size("vector"))
        return spread.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_other - 1).cast("long"))))

    keys = ["size", "block", "part"]

    def search(points, queries):
        if not len(points) or not len(queries):
            return pd.DataFrame({"query_id": [], "near_id": [], "score": []})
        return search_block(points["id"].to_numpy(), np.stack(points["vector"]), queries["id"].to_numpy(), np.stack(queries["vector"]), k, trees, candidates)

    found = (
        place(rows, "block", blocks, "part", parts).groupBy(keys)
        .cogroup(place(asked, "part", parts, "block", blocks).groupBy(keys))
        .applyInPandas(search, "query_id long, near_id long, score double")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "near_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("near_id").alias(id_col), "score")
