"""Repairs against an exhaustive search, on invented turns that are damaged on purpose."""

import random
import re

import pytest
from pyspark.sql import functions as F

from shoplens.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, line int, edit string"
FOLLOWS = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}


def search(turns):
    """Counts, cost, edits and lines of the best repair, keeping every reachable ending."""
    seen, faults = set(), []
    for role, text in turns:
        bare = re.sub(r"[\x20\x09-\x0D]", "", text)
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "" if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))

    def put(table, key, way):
        if key not in table or way < table[key]:
            table[key] = way

    def with_inserted(best):
        for _ in range(3):
            for last, (cost, edits, lines) in list(best.items()):
                for role in ("user", "assistant"):
                    if (last, role[0]) in FOLLOWS:
                        put(best, role[0], (cost + 5, edits + "I", [*lines, f"{role}:"]))
        return best

    best = {"": (0, "", [])}
    for (role, text), fault in zip(turns, faults):
        after = {}
        for last, (cost, edits, lines) in with_inserted(best).items():
            put(after, last, (cost + 2, edits + "D", lines))
            if fault in ("blank", "duplicate"):
                continue
            extra = 5 if fault == "truncated" else 0
            for new, price, letter in ((role, 0, "K"), ("user", 1, "R"), ("assistant", 1, "R")):
                if (last, new[:1]) in FOLLOWS:
                    put(after, new[0], (cost + price + extra, edits + letter, [*lines, f"{new}:{text}"]))
        best = after
    cost, edits, lines = min(way for last, way in with_inserted(best).items() if last in ("", "a"))
    pairs = sum(a[:1] + b[:1] not in ("su", "ua", "au") for (a, _), (b, _) in zip(turns, turns[1:]))
    return [*[faults.count(f) for f in ("blank", "duplicate", "truncated")], pairs, cost, edits], lines


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(3)
    texts = ["Yes.", "No!", "Why?", "and then", " \t", "", "Fine. \n", "é日本", "x" * 50_000 + "."]
    roles = ["user", "assistant", "system", "tool", ""]
    found = {}
    for k in range(150):
        found[k] = [(rng.choices(roles, [8, 8, 3, 1, 1])[0], rng.choice(texts) if rng.random() < 0.5 else f"Turn {rng.random()}.") for _ in range(rng.randrange(1, 14))]
    found[None] = [("user", "Hello."), ("assistant", "Hi.")]
    return found


def test_repairs_equal_an_exhaustive_search(spark, conversations):
    rows = [(k, 2 * n, *turn, 0, "clash") for k, turns in conversations.items() for n, turn in enumerate(turns)]
    report, lines = repair.repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(5))
    found = {r["conversation"]: r for r in report.collect()}
    kept = lines.where("edit <> 'D'").withColumn("said", F.concat("role", F.lit(":"), "text"))
    said = {}
    for r in kept.orderBy("line").collect():
        said.setdefault(r["conversation"], []).append(r["said"])
    digests = {r[0]: r[1] for r in repair.digest_lines(kept, "conversation", "line", "said").collect()}
    assert found.keys() == conversations.keys() and digests.keys() == said.keys()
    for k, turns in conversations.items():
        expected, repaired = search(turns)
        assert list(found[k])[2:] == expected, turns
        assert found[k]["gaps"] == len(turns) - 1
        assert said.get(k, []) == repaired
        assert k not in digests or digests[k] == repair.hashlib.sha256("\n".join(repaired).encode()).hexdigest()


def test_cut_conversations_are_repaired_as_one(conversations):
    rng = random.Random(4)
    for _ in range(300):
        codes = "".join(rng.choice("0120123456789abcdef") for _ in range(rng.randrange(2, 25)))
        cut = sorted(rng.sample(range(1, len(codes)), min(3, len(codes) - 1)))
        pieces = [codes[a:b] for a, b in zip([0, *cut], [*cut, len(codes)])]

        def solve(pieces):
            cost, states = repair.cross_pieces([repair.piece_costs(p) for p in pieces])
            return cost, "".join(repair.edits_between(p, *s) for p, s in zip(pieces, states)) + repair.CLOSING[states[-1][1]]
        assert solve(pieces) == solve([codes])


def test_turns_without_numbers_roles_or_texts(spark):
    rows = [(1, None, None, None, 0, ""), (1, None, "user", "First.", 0, ""), (1, 5, "user", "First.", 0, ""), (1, 7, "assistant", "Then.", 0, ""), (2, None, None, None, 0, "")]
    report, _ = repair.repair_conversations(spark.createDataFrame(rows, SCHEMA))
    found = {r["conversation"]: tuple(r)[1:] for r in report.collect()}
    assert found[1][:4] == (1, 1, 1, 0) and sorted(found[1][-1]) == ["D", "D", "K", "K"]
    assert found[2] == (0, 1, 0, 0, 0, 2, "D")
    for table in repair.repair_conversations(spark.createDataFrame([], SCHEMA)):
        assert table.count() == 0
