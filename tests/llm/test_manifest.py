"""Manifests against trees built in plain Python, on invented rows."""

import hashlib

import pytest
from pyspark.sql import functions as F

from shoplens.llm import manifest

SCHEMA = "id long, part string, text string, tree string, digest string, rank int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(*values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def grow(nodes):
    """Root and, for each leaf, the text before and after it at every level."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, place in enumerate(places):
            pair = nodes[place // 2 * 2:][:2]
            paths[leaf].append("".join(pair[:place % 2]) + "+" + "".join(pair[place % 2 + 1:]))
        places = [p // 2 for p in places]
        nodes = [sha("".join(nodes[k:k + 2])) for k in range(0, len(nodes), 2)]
    return nodes[0], paths


@pytest.mark.parametrize("groups", [[21, 1, 4, 5, 0], [1], [17], [64, 65]])
def test_every_proof_leads_to_the_root(spark, groups):
    names = ["en", None, "é", "", "zz"]
    rows = [(k * 3 - 7, name, None if k % 5 == 0 else f"text {k}é", "clash", "clash", 1) for name, size in zip(names, groups) for k in range(size)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    changed = F.when(F.col("id") % 2 == 0, F.concat("text", F.lit("!"))).otherwise(F.col("text"))
    found = manifest.build_manifest(table, "id", "part", manifest.record_digest("id", "text"), manifest.record_digest("id", changed), depth=2)
    found = {(r["id"], r["leaf"], r["subroot"]): r for r in found.collect()}
    assert len(found) == len(rows)

    by_part = {}
    for r in rows:
        by_part.setdefault(r[1], []).append(r)
    order = sorted(by_part, key=lambda p: (p is not None, (p or "").encode()))
    trees = [grow([leaf_of(r[0], r[2]) for r in by_part[p]]) for p in order]
    root, tops = grow([t[0] for t in trees])
    for part, (subroot, paths), top in zip(order, trees, tops):
        for r, path in zip(by_part[part], paths):
            one = found[r[0], leaf_of(r[0], r[2]), subroot]
            assert one["root"] == root and one["proof"] == path + top
            assert manifest.fold_proof(one["leaf"], one["proof"]) == root
            assert (one["folded_root"] == root) == (r[0] % 2 != 0 or r[2] is None)


def test_repeated_rows_null_keys_and_empty_tables(spark):
    rows = [(None, "en", "a", "", "", 1), (3, "en", "b", "", "", 1), (3, "en", "b", "", "", 1), (3, "en", None, "", "", 1)]
    found = manifest.build_manifest(spark.createDataFrame(rows, SCHEMA), "id", "part", manifest.record_digest("id", "text")).collect()
    root, _ = grow([leaf_of(None, "a"), *sorted([leaf_of(3, "b"), leaf_of(3, "b"), leaf_of(3, None)])])
    assert len(found) == 4 and {r["root"] for r in found} == {root} == {r["folded_root"] for r in found}
    assert manifest.build_manifest(spark.createDataFrame([], SCHEMA), "id", "part", manifest.record_digest("id")).count() == 0
