"""A Merkle manifest of a table: one root hash for all rows, and a proof for each.

The rows of each group, in key order, are the leaves of a binary hash tree; the
trees' roots, in group order, are the leaves of one more tree. Whoever knows its
root can check any single row with the few hashes of that row's proof.

A tree is cut into blocks of neighbouring nodes, by default 4096, each a whole subtree. First
every block is reduced to its top, and the tops are treated in the same way until
each tree has one node left. Then each block meets the hashes above it that its
proofs need: one cogrouped call reduces the block again, joins its proofs with the
outer ones, and folds the presented hashes up to the root. No task sees more than
one block and its path to the root, however large a group is.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.common import materialize

TOPS = "tree string, rank long, size long, digest string, presented string, key string"
PROOFS = "tree string, rank long, key string, digest string, proof array<string>, subroot string, root string, folded_root string"


def record_digest(*columns: str | Column) -> Column:
    """SHA-256 of a row's values, each as its length in bytes, ``:`` and the value, or ``-`` if null."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts), 256)


def combine(*digests: str) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def reduce_block(digests: list[str], size: int, depth: int) -> list[list[str]]:
    """The levels of a block, from its nodes to its top.

    The block of a tree with one block ends at its root. Any other block goes up
    by all levels, even with few nodes: an odd node at the end is hashed alone.
    """
    levels = [digests]
    while len(levels[-1]) > 1 or size > 1 << depth and len(levels) <= depth:
        below = levels[-1]
        levels.append([combine(*below[k:k + 2]) for k in range(0, len(below), 2)])
    return levels


def proof_in(levels: list[list[str]], place: int) -> list[str]:
    """The hashes beside a node's path, each with a ``+`` where the path's own hash goes."""
    steps = []
    for level in levels[:-1]:
        beside = place ^ 1
        steps.append(level[beside] + "+" if place % 2 else "+" + (level[beside] if beside < len(level) else ""))
        place //= 2
    return steps


def fold_proof(digest: str, proof: list[str]) -> str:
    """The root that a leaf and its proof lead to."""
    for step in proof:
        digest = combine(step.replace("+", digest))
    return digest


def block_top(key: tuple, nodes: pd.DataFrame, depth: int) -> pd.DataFrame:
    tree, block = key
    nodes = nodes.sort_values("rank")
    size = int(nodes["size"].iloc[0])
    top = reduce_block(list(nodes["digest"]), size, depth)[-1][0]
    return pd.DataFrame([(tree, block, -(-size >> depth), top, top, None)], columns=["tree", "rank", "size", "digest", "presented", "key"])


def finish_block(nodes: pd.DataFrame, above: pd.DataFrame, depth: int) -> pd.DataFrame:
    nodes = nodes.sort_values("rank", ignore_index=True)
    outer = above.iloc[0]
    levels = reduce_block(list(nodes["digest"]), int(nodes["size"].iloc[0]), depth)
    proofs = [proof_in(levels, place) + list(outer["proof"]) for place in range(len(nodes))]
    folded = [fold_proof(d, p) for d, p in zip(nodes["presented"], proofs)]
    return nodes[["tree", "rank", "key", "digest"]].assign(proof=proofs, subroot=outer["subroot"], root=outer["root"], folded_root=folded)


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Rows with their ``rank`` in their tree, from 0, and the tree's ``size``.

    The sorted table is written down, so that a lost task can't number rows anew.
    Only one count per partition and tree is put in order.
    """
    by = [F.col(c).asc_nulls_first() for c in ("tree", *order)]
    placed = rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("at", F.monotonically_increasing_id())
    placed = materialize(placed, "tree-leaves").withColumn("part", F.shiftright("at", 33))
    tree = Window.partitionBy("tree")
    parts = placed.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    parts = parts.select("tree", "part", (F.sum("rows").over(tree.orderBy("part")) - F.col("rows") - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("size"))
    return placed.join(parts, ["tree", "part"]).select("tree", (F.col("at") + F.col("shift")).alias("rank"), "size", "digest", "presented", "key")


def prove(nodes: DataFrame, groups: bool, depth: int) -> DataFrame:
    """The proof of every node up to the last root, block by block."""
    block = F.shiftright("rank", depth).alias("block")

    def top(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        return block_top(key, block, depth)

    def finish(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        return finish_block(block, outer, depth)

    tops = materialize(nodes.groupBy("tree", block).applyInPandas(top, TOPS), "tree-tops")
    above = prove_tops(tops, groups, depth).withColumnRenamed("rank", "block")
    return nodes.groupBy("tree", block).cogroup(above.groupBy("tree", "block")).applyInPandas(finish, PROOFS)


def prove_tops(tops: DataFrame, groups: bool, depth: int) -> DataFrame:
    """What leads from the tops of blocks to the last root.

    With ``groups`` the trees' roots are the leaves of one more tree.
    """
    if (tops.agg(F.max("size")).first()[0] or 0) > 1:
        return prove(tops, groups, depth)
    if not groups:
        return tops.select("tree", "rank", F.array().cast("array<string>").alias("proof"), F.col("digest").alias("subroot"), F.col("digest").alias("root"))
    roots = tops.select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest", "presented")
    above = prove(numbered(roots, ["key"]), False, depth)
    return above.select(F.col("key").alias("tree"), F.lit(0).cast("long").alias("rank"), "proof", F.col("digest").alias("subroot"), "root")


def build_manifest(rows: DataFrame, key: str, group: str, digest: Column, presented: Column | None = None, depth: int = 12) -> DataFrame:
    """Every row's hash, its proof and the roots above it.

    Returns ``key`` (named as in the input), ``leaf``, ``proof``, ``subroot`` (of its
    group), ``root``, and ``folded_root``: where the ``presented`` hash (default: the
    leaf itself) leads with the row's proof. A row is as it was if that is the root.

    A block holds ``2**depth`` neighbouring rows.

    ``digest`` is the hash of a row, such as ``record_digest("id", "text")``. Groups are
    ordered by the bytes of their text, null first; a null key comes first in its
    group. Rows of one key go by their hash; repeated rows are leaves of their
    own. An empty table gives an empty manifest.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), F.col(key).alias("order"), F.col(key).cast("string").alias("key"), digest.alias("digest"),
                         (digest if presented is None else presented).alias("presented"))
    found = prove(numbered(leaves, ["order", "digest"]), True, depth)
    return found.select(F.col("key").cast(rows.schema[key].dataType).alias(key), F.col("digest").alias("leaf"), "proof", "subroot", "root", "folded_root")
