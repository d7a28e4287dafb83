"""Repairs the structure of conversations with the fewest edits, and says which.

A repaired conversation is empty, or an optional system turn followed by pairs
of a user and an assistant turn. Blank turns and repeats must go; every other
turn may be kept, given to the user or the assistant, or deleted, and empty turns
may be put in. Of equally cheap repairs the one whose edits, written as letters,
come first in the alphabet is taken.

The last role seen is all that a repair has to remember, so four costs describe
everything before a turn and four everything after it. The edits are found by
divide and conquer: both cost vectors meet in the middle of the conversation,
the cheapest crossing is taken there, and each half is solved alone. No table of
all turns times all states is kept. Conversations too long for one task are cut
where the sorted input is cut; each piece then gives its costs between any two
states, and the crossings between pieces are chosen from these.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.common import materialize

SPACES = "\t\n\x0b\x0c\r "
#: What may be wrong with a turn; its first fault counts.
FAULTS = ["none", "blank", "duplicate", "truncated"]
#: First letters of roles that a repaired conversation may hold; any other letter is the last of the four.
INITIALS = "sua"
#: One digit per turn: fault * 4 + initial.
CODES = "0123456789abcdef"

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
#: Start, after system, after user, after assistant.
STATES = range(4)
FOLLOWS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
#: The user or assistant turn that may follow each state.
NEEDED = "uuau"
ROLES = {"u": "user", "a": "assistant"}
NEVER = 1 << 40
#: What has to be put in at the end, by the state that the last turn leaves.
CLOSING = ["", "II", "I", ""]

CROSSINGS = "cost long, states array<array<int>>"
EDITS = "audit string, lines array<struct<turn: long, edit: string, role: string>>"


def role_initial(code: str) -> str:
    return (INITIALS + "-")[int(code, 16) % 4]


@cache
def edits_of(code: str) -> dict[tuple[int, int], tuple[int, str]]:
    """The cheapest edits that lead over a turn from one state to another, as cost and letters."""
    fault = FAULTS[int(code, 16) // 4]
    found = {(state, state): (DELETE, "D") for state in STATES}
    if fault in ("blank", "duplicate"):
        return found
    extra = TRUNCATED if fault == "truncated" else 0
    for state in STATES:
        for before, cost, put_in in ((state, 0, ""), (FOLLOWS[state, NEEDED[state]], INSERT, "I")):
            ways = [(FOLLOWS[before, NEEDED[before]], REROLE, "R")]
            if (before, role_initial(code)) in FOLLOWS:
                ways.append((FOLLOWS[before, role_initial(code)], KEEP, "K"))
            for after, price, letter in ways:
                way = (cost + price + extra, put_in + letter)
                found[state, after] = min(found.get((state, after), (NEVER, "")), way)
    return found


@cache
def step_forward(costs: tuple, ranks: tuple, code: str) -> tuple[int, tuple, tuple]:
    """Costs and alphabetical ranks of the cheapest edits up to and with a turn, by the state it leaves.

    Costs are kept relative to the least one, which is returned beside them, so
    that few different vectors occur and each step is computed once.
    """
    best = [(NEVER, 9, "")] * 4
    for (before, after), (cost, letters) in edits_of(code).items():
        best[after] = min(best[after], (min(costs[before] + cost, NEVER), ranks[before], letters))
    least = min(cost for cost, _, _ in best)
    order = sorted(STATES, key=lambda state: best[state][1:])
    return least, tuple(min(cost - least, NEVER) if cost < NEVER else NEVER for cost, _, _ in best), tuple(order.index(s) for s in STATES)


@cache
def step_back(costs: tuple, code: str) -> tuple[int, tuple]:
    """Costs of the cheapest edits from a turn to the end, by the state before the turn."""
    best = [NEVER] * 4
    for (before, after), (cost, _) in edits_of(code).items():
        best[before] = min(best[before], costs[after] + cost)
    least = min(best)
    return least, tuple(cost - least if cost < NEVER else NEVER for cost in best)


def only(state: int) -> tuple:
    return tuple(0 if s == state else NEVER for s in STATES)


def costs_from(codes: str, start: int) -> tuple[list[int], tuple]:
    total, costs, ranks = 0, only(start), tuple(STATES)
    for code in codes:
        least, costs, ranks = step_forward(costs, ranks, code)
        total += least
    return [min(total + cost, NEVER) for cost in costs], ranks


def costs_to(codes: str, end: int) -> tuple:
    """Relative costs are enough to compare crossings."""
    costs = only(end)
    for code in reversed(codes):
        _, costs = step_back(costs, code)
    return costs


def edits_between(codes: str, start: int, end: int) -> str:
    """Letters of the cheapest edits that lead over all turns from one state to another."""
    if not codes:
        return ""
    if len(codes) == 1:
        return edits_of(codes)[start, end][1]
    middle = len(codes) // 2
    before, ranks = costs_from(codes[:middle], start)
    after = costs_to(codes[middle:], end)
    crossing = min(STATES, key=lambda state: (before[state] + after[state], ranks[state]))
    return edits_between(codes[:middle], start, crossing) + edits_between(codes[middle:], crossing, end)


def piece_costs(codes: str) -> list[int]:
    """Cost and rank from every state to every state, four costs then four ranks per starting state."""
    return [number for start in STATES for part in costs_from(codes, start) for number in part]


def cross_pieces(pieces: list[list[int]]) -> tuple[int, list[tuple[int, int]]]:
    """The least cost of a conversation, and the states in which its cheapest edits enter and leave each piece."""
    after = [[INSERT * len(letters) for letters in CLOSING]]
    for costs in reversed(pieces):
        after.append([min(costs[8 * s + e] + after[-1][e] for e in STATES) for s in STATES])
    cost, state, crossings = after[-1][0], 0, []
    for costs, rest in zip(pieces, after[-2::-1]):
        leave = min(STATES, key=lambda e: (costs[8 * state + e] + rest[e], costs[8 * state + 4 + e]))
        crossings.append((state, leave))
        state = leave
    return cost, crossings


def repaired_lines(codes: str, start: int, audit: str) -> list[tuple[int, str, str | None]]:
    """Each edit with the turn that it is made at, and the role it gives (null: the turn's own)."""
    lines, state, turn = [], start, 0
    for letter in audit:
        role = None
        if letter in "IR":
            role = NEEDED[state]
            state = FOLLOWS[state, role]
        elif letter == "K":
            state = FOLLOWS[state, role_initial(codes[turn])]
        lines.append((turn, letter, ROLES.get(role)))
        turn += letter != "I"
    return lines


def piece_costs_of(codes: pd.Series) -> pd.Series:
    return codes.map(piece_costs)


def crossings_of(pieces: pd.Series) -> pd.DataFrame:
    found = [cross_pieces(list(p)) for p in pieces]
    return pd.DataFrame({"cost": [c for c, _ in found], "states": [[list(s) for s in states] for _, states in found]})


def edits_in(codes: pd.Series, enter: pd.Series, leave: pd.Series, last: pd.Series) -> pd.DataFrame:
    audits = [edits_between(c, s, e) + (CLOSING[e] if end else "") for c, s, e, end in zip(codes, enter, leave, last)]
    return pd.DataFrame({"audit": audits, "lines": [repaired_lines(c, s, a) for c, s, a in zip(codes, enter, audits)]})


def sorted_turns(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """Turns in order, numbered by ``at``; turns of one number go by a hash of role and text."""
    columns = [F.col(conversation).alias("conversation"), F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
               F.coalesce(F.col(text), F.lit("")).alias("text")]
    rows = turns.select(*columns).withColumn("tie", F.xxhash64("role", "text"))
    order = [F.col(c).asc_nulls_first() for c in ("conversation", "turn", "tie")]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(rows.drop("tie").withColumn("at", F.monotonically_increasing_id()), "turns")


def turn_codes(rows: DataFrame) -> DataFrame:
    """One digit per turn for its first fault and its role."""
    digest = F.sha2("text", 256).alias("digest")
    first = rows.groupBy("conversation", "role", digest).agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    ending = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    narrow = rows.select("at", "conversation", "turn", F.left("role", F.lit(1)).alias("initial"), ending.alias("ending"))
    fault = F.when(F.col("ending") == "", 1).when(F.col("first").isNull(), 2).when(~F.col("ending").isin(*".!?"), 3).otherwise(0)
    initial = F.when(F.col("initial") == "", 3).otherwise((F.instr(F.lit(INITIALS), F.col("initial")) + 3) % 4)
    code = F.substring(F.lit(CODES), (fault * 4 + initial + 1).cast("int"), F.lit(1))
    return narrow.join(first, "at", "left").select("at", "conversation", "turn", code.alias("code"))


def count_codes(codes: Column, fault: str) -> Column:
    digits = CODES[4 * FAULTS.index(fault):][:4]
    return F.length(F.regexp_replace(codes, f"[^{digits}]", "")).cast("long")


def illegal_pairs(codes: Column) -> Column:
    """Neighbouring turns that aren't system and user, user and assistant, or assistant and user."""
    roles = F.translate(codes, CODES, (INITIALS + "-") * 4)
    return (F.length(codes) - 1 - F.regexp_count(roles, F.lit("s(?=u)|u(?=a)|a(?=u)"))).cast("long")


def repair_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """A report on each conversation, and the repaired turns.

    The report has ``conversation``; ``gaps``, turn numbers missing between the least
    and the greatest; ``blank``, ``duplicate`` and ``truncated``, turns by their first
    fault (only white space; role and text seen earlier; no final ``.``, ``!`` or
    ``?``); ``illegal``, neighbours whose roles don't follow each other; ``cost`` and
    ``audit``, the edits: K keep, R give to user or assistant, D delete, I insert.

    The turns have ``conversation``, ``line`` (their order), ``edit``, ``turn``, ``role``
    and ``text``, deleted ones too; inserted ones have no ``turn`` and an empty text.

    Null roles and texts count as empty. A role that starts with none of s, u and
    a can't be kept. Turns without a number come first; turns of one number go by a
    hash of role and text, so repeats are neighbours. Rows without a conversation
    form one. Other columns are ignored. No turns give two empty tables.
    """
    rows = sorted_turns(turns, conversation, turn, role, text)
    codes = turn_codes(rows)
    joined = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "code"))), lambda t: t.code), "")
    pieces = codes.groupBy("conversation", F.shiftright("at", 33).alias("piece")).agg(F.min("at").alias("start"), joined.alias("codes"))
    pieces = materialize(pieces.withColumn("costs", F.pandas_udf(piece_costs_of, "array<long>")("codes")), "conversation-pieces")

    # a conversation has at most as many pieces as the sorted table has partitions
    parts = F.array_sort(F.collect_list(F.struct("start", "costs")))
    whole = pieces.groupBy("conversation").agg(parts.alias("parts"))
    whole = whole.select("parts.start", F.pandas_udf(crossings_of, CROSSINGS)("parts.costs").alias("found"))
    crossed = whole.select(F.size("start").alias("count"), "found.cost", F.posexplode(F.arrays_zip("start", F.col("found.states").alias("states"))))
    crossed = crossed.select(F.col("col.start").alias("start"), F.col("col.states")[0].alias("enter"), F.col("col.states")[1].alias("leave"),
                             (F.col("pos") == F.col("count") - 1).alias("last"), F.when(F.col("pos") == 0, F.col("cost")).alias("cost"))
    solved = pieces.drop("costs").join(crossed, "start").withColumn("edits", F.pandas_udf(edits_in, EDITS)("codes", "enter", "leave", "last"))
    solved = materialize(solved.select("conversation", "start", "codes", "cost", "edits.audit", "edits.lines"), "conversation-edits")
    return report(codes, solved), repaired_turns(rows, solved)


def report(codes: DataFrame, solved: DataFrame) -> DataFrame:
    """Counts of turns and edits, one row per conversation."""
    span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    gaps = codes.groupBy("conversation").agg(F.coalesce(span, F.lit(0)).alias("gaps"))
    by_start = Window.partitionBy("conversation").orderBy("start")
    # the pair across a cut belongs to the later piece
    seen = F.concat(F.coalesce(F.right(F.lag("codes").over(by_start), F.lit(1)), F.lit("")), F.col("codes"))
    pieces = solved.withColumn("illegal", illegal_pairs(seen))
    audit = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("start", "audit"))), lambda p: p.audit), "")
    edits = pieces.groupBy("conversation").agg(
        *[F.sum(count_codes(F.col("codes"), fault)).alias(fault) for fault in FAULTS[1:]],
        F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"), audit.alias("audit"))
    return gaps.withColumnRenamed("conversation", "id").join(edits, F.col("id").eqNullSafe(F.col("conversation"))).select(
        "conversation", "gaps", *FAULTS[1:], "illegal", "cost", "audit")


def repaired_turns(rows: DataFrame, solved: DataFrame) -> DataFrame:
    """Every turn with its edit, and the inserted ones between them."""
    lines = solved.select("conversation", "start", F.posexplode("lines"))
    lines = lines.select("conversation", (F.col("start") + F.col("col.turn")).alias("at"), "pos", F.col("col.edit").alias("edit"), F.col("col.role").alias("new_role"))
    inserted = lines.where("edit = 'I'").select(
        "conversation", F.struct("at", "pos").alias("line"), "edit", F.lit(None).cast("long").alias("turn"), F.col("new_role").alias("role"), F.lit("").alias("text"))
    edited = lines.where("edit <> 'I'").drop("conversation").join(rows, "at").select(
        "conversation", F.struct("at", "pos").alias("line"), "edit", F.col("turn").cast("long"), F.coalesce("new_role", "role").alias("role"), "text")
    return edited.unionByName(inserted)


def digest_lines(lines: DataFrame, group: str, order: str, line: str) -> DataFrame:
    """SHA-256 of each group's lines, joined by line breaks in their order.

    Rows pass through sorted, so a group of any length takes the memory of one batch.
    """
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, hashed = None, None
        for batch in batches:
            done = []
            for key, text in zip(batch["key"], batch["line"]):
                if hashed is not None and key == current:
                    hashed.update(b"\n")
                else:
                    if hashed is not None:
                        done.append((current, hashed.hexdigest()))
                    current, hashed = key, hashlib.sha256()
                hashed.update(text.encode())
            yield pd.DataFrame(done, columns=["key", "sha256"])
        if hashed is not None:
            yield pd.DataFrame([(current, hashed.hexdigest())], columns=["key", "sha256"])

    # the key as text, with a null of its own
    key = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("key")
    rows = lines.select(key, F.col(order).alias("order"), F.col(line).alias("line"))
    rows = rows.repartition("key").sortWithinPartitions("key", "order").drop("order")
    found = rows.mapInPandas(digest, "key string, sha256 string")
    return found.select(F.when(F.col("key") != "", F.substring("key", 2, 1 << 30)).cast(lines.schema[group].dataType).alias(group), "sha256")
