"""Finds secrets in texts: by pattern, and random strings by how their characters follow each other.

Two Markov models of characters are learned from labelled strings: one of random
strings, one of ordinary identifiers. A long run of characters without a gap is a
secret if the first model explains it far better. All of it is built from
DataFrame functions.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.common import hash_fraction, materialize

#: Known forms of secrets. An assignment counts if its value, the second group, has at least 6 characters.
PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}+",
    "hex": r"(?<![0-9a-f])[0-9a-f]{24,}+",
}
LEAST_VALUE = 6
#: Runs of these characters may be random strings.
LEAST_RUN = 20
RUN = rf"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{LEAST_RUN},}}+"
WORD = r"[A-Za-z0-9+/_=-]+"
RANDOM = "random"
KINDS = [*PATTERNS, RANDOM]

ASCII = 128
ALPHABET = 66
#: Weight of a character's overall share beside the pairs seen.
BACKED = 10


@dataclass(frozen=True)
class CharacterModel:
    """Log-likelihood ratios of character pairs, random against ordinary, at first * 128 + second."""

    ratios: tuple[float, ...]


def learn_characters(samples: DataFrame) -> CharacterModel:
    """Both models from strings (``text``) that are labelled (``random``: true or false).

    What may follow a rare character is judged by how common each character is at all.
    Null, empty and one-letter strings teach nothing; without any samples every ratio is 0.
    """
    letters = F.split("text", "")
    pairs = samples.where((F.length("text") > 1) & F.col("random").isNotNull()).select(
        "random", F.explode(F.transform(F.arrays_zip(letters.alias("a"), F.slice(letters, 2, F.length("text") - 1).alias("b")), lambda p: F.concat(p.a, p.b))).alias("pair"))
    pairs = pairs.where(F.col("pair").rlike(r"\A[\x21-\x7e]{2}\z"))
    # at most two rows per pair of printable characters
    counts = {(r[0], r[1]): r[2] for r in pairs.groupBy("random", "pair").count().collect()}
    after: dict = defaultdict(int)
    alone: dict = defaultdict(int)
    for (label, pair), n in counts.items():
        after[label, pair[0]] += n
        alone[label, pair[1]] += n
        alone[label] += n

    def log_chance(label: bool, pair: str) -> float:
        common = (alone[label, pair[1]] + 0.5) / (alone[label] + 0.5 * ALPHABET)
        return math.log((counts.get((label, pair), 0) + BACKED * common) / (after[label, pair[0]] + BACKED))

    ratios = [0.0] * (ASCII * ASCII)
    for a in range(0x21, 0x7F):
        for b in range(0x21, 0x7F):
            ratios[a * ASCII + b] = log_chance(True, chr(a) + chr(b)) - log_chance(False, chr(a) + chr(b))
    return CharacterModel(tuple(ratios))


def randomness(text: Column, model: CharacterModel) -> Column:
    """How much better the model of random strings explains a text, as a log-likelihood ratio."""
    table = F.split(F.lit(",".join(f"{r:.4f}" for r in model.ratios)), ",").cast("array<double>")
    start = F.struct(F.lit(0).alias("last"), F.lit(0.0).alias("sum"))

    def add(seen: Column, letter: Column) -> Column:
        code = F.ascii(letter)
        step = F.when(code < ASCII, F.get(table, seen["last"] * ASCII + code)).otherwise(0.0)
        return F.struct(F.when(code < ASCII, code).otherwise(0).alias("last"), (seen["sum"] + step).alias("sum"))

    return F.aggregate(F.split(text, ""), start, add, lambda seen: seen["sum"])


def labelled_strings(docs: DataFrame, text: str = "text", documents: int = 5_000) -> DataFrame:
    """Strings to learn from, out of about ``documents`` documents chosen by a hash of their text.

    Random are values found by pattern, and each document's SHA-256 in base64, which
    covers letters that the found values lack. Ordinary are all words of
    documents without such a value, but for the long runs that are yet to be judged.
    """
    total = docs.count()
    chosen = docs.select(F.col(text).alias("text")).where(hash_fraction(F.col("text"), F.lit(min(1.0, documents / max(total, 1)))))
    value = {"assign": 2, "access": 0, "hex": 0}
    found = F.flatten(F.array(*[F.regexp_extract_all("text", F.lit(p), F.lit(value[kind])) for kind, p in PATTERNS.items()]))
    found = chosen.select("text", F.filter(found, lambda v: F.length(v) >= LEAST_VALUE).alias("found"))
    digest = F.regexp_replace(F.base64(F.unhex(F.sha2("text", 256))), "=", "")
    ordinary = found.where(F.size("found") == 0).select(F.lit(False).alias("random"), F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("text"))
    ordinary = ordinary.where(F.length("text") < LEAST_RUN)
    return ordinary.unionByName(found.select(F.lit(True).alias("random"), F.explode(F.array_append("found", digest)).alias("text")))


def matches(text: Column, pattern: str, value: int = 0) -> Column:
    """All matches in order, each with the number of characters since the last one, and one of its groups."""
    between = F.transform(F.split(text, pattern, -1), F.length)
    zipped = F.arrays_zip(between.alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"),
                          F.regexp_extract_all(text, F.lit(pattern), F.lit(value)).alias("value"))
    return F.when(text.rlike(pattern), zipped)


def find_secrets(docs: DataFrame, model: CharacterModel, text: str = "text", least: float = 12.0) -> DataFrame:
    """Every document with its ``secrets``, an array of ``start``, ``kind``, ``end`` and ``found``.

    ``kind`` is the place of the kind in ``KINDS``. Positions count characters from 0; the
    end is exclusive. Matches of one pattern don't overlap, those of several may. Runs
    of at least 20 characters that no pattern touches are ``random`` if their
    log-likelihood ratio is ``least`` or more.

    A null or empty text has no secrets. Repeated rows stay, each with its
    secrets; all columns but the text are kept, also one named ``secrets`` if
    renamed before.
    """
    searched = {**PATTERNS, RANDOM: RUN}
    parts = [F.struct(F.lit(k).alias("kind"), matches(F.col(text), p, 2 if name == "assign" else 0).alias("parts")) for k, (name, p) in enumerate(searched.items())]
    # numbered when written, so every later step sees the same numbers
    rows = docs.select(F.struct(*[c for c in docs.columns if c != text]).alias("document"), F.monotonically_increasing_id().alias("row"),
                       F.filter(F.array(*parts), lambda p: p.parts.isNotNull()).alias("matches"))
    rows = materialize(rows, "secret-matches")

    by_kind = Window.partitionBy("row", "kind").orderBy("pos")
    spans = rows.select("row", F.explode("matches").alias("m")).select("row", "m.kind", F.posexplode("m.parts")).where("col.found is not null")
    spans = spans.repartition("row").select("row", "kind", "col.found", "col.value", F.sum(F.col("col.gap") + F.length("col.found")).over(by_kind).alias("end"))
    spans = spans.withColumn("start", F.col("end") - F.length("found"))
    spans = spans.where((F.col("kind") != KINDS.index("assign")) | (F.length("value") >= LEAST_VALUE))

    base = F.col("kind") != KINDS.index(RANDOM)
    ordered = Window.partitionBy("row").orderBy("start", "kind")
    before = F.max(F.when(base, F.col("end"))).over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    after = F.min(F.when(base, F.col("start"))).over(Window.partitionBy("row").orderBy(F.desc("start"), F.desc("kind")).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    free = (F.coalesce(before, F.lit(0)) <= F.col("start")) & (F.coalesce(after, F.col("end")) >= F.col("end"))
    spans = spans.withColumn("free", free).where(base | (F.col("free") & (randomness(F.col("found"), model) >= least)))

    secrets = spans.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end", "found"))).alias("secrets"))
    none = F.array().cast(secrets.schema["secrets"].dataType)
    return rows.select("row", "document").join(secrets, "row", "left").select("document.*", F.coalesce("secrets", none).alias("secrets"))


def span_list(secrets: Column) -> Column:
    """``kind:start:end`` of each secret, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", F.get(names, s.kind), s.start, s.end)), ",")
