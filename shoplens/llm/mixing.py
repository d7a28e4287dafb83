"""Mixing sources by temperature.

A source's weight is its share of all tokens raised to an exponent between 0 (all
sources alike) and 1 (as found). The exponent is bisected until the mix reaches a
wanted entropy or keeps to a limit of repetitions. Each source then gets a budget
of tokens, filled by passes over its blocks of documents, every pass in another
order. Everything is expressed with built-in functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.common import join_groups, materialize

#: Blocks per source; a budget is met to within half a block.
BLOCKS = 512
#: Scripts written without spaces between words, and what counts as a token.
UNSPACED = "".join(rf"\p{{Is{s}}}" for s in ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar"))
#: The ranges in front hold neither these nor white space, and spare most characters the slow look-up of scripts.
TOKEN = rf"[!-~\u00A1-\u0DFF[^\s\p{{Z}}{UNSPACED}]]++|[{UNSPACED}]"
#: Each pass over the sources' totals settles four halvings of the interval.
HALVINGS, PASSES = 4, 6


def words(text: Column) -> Column:
    """Tokens of a text: runs of characters that are no white space, and at least one.

    In scripts written without spaces between words, each character is a token.
    """
    return F.greatest(F.regexp_count(F.coalesce(text, F.lit("")), F.lit(TOKEN)), F.lit(1))


def block_key(source: Column, key: Column) -> tuple[Column, Column]:
    """The source as a name that is never null, and the document's block in it."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit("none")), F.pmod(F.xxhash64(key), F.lit(BLOCKS))


def mix_measures(sources: DataFrame, exponents: list[float]) -> list[tuple[float, float, float]]:
    """For each exponent: sum of the powers, entropy of the mix, largest weight relative to the share."""
    columns = []
    for k, a in enumerate(exponents):
        power = F.pow("share", F.lit(a))
        columns += [F.sum(power).alias(f"z{k}"), F.sum(power * F.log(power)).alias(f"h{k}"), F.max(F.pow("share", F.lit(a - 1))).alias(f"r{k}")]
    row = sources.agg(*columns).first()
    return [(row[f"z{k}"], math.log(row[f"z{k}"]) - row[f"h{k}"] / row[f"z{k}"], row[f"r{k}"]) for k in range(len(exponents))]


def solve_exponent(sources: DataFrame, entropy: float | None, repeats: float | None, budget_share: float | None, least: float) -> float:
    """The exponent nearest to the wanted entropy that keeps to the limit of repetitions.

    ``least`` is the smallest ratio of weight to share at exponent 0 and 1 alike: that of the largest source.
    """

    def flat_enough(a: float, measure: tuple[float, float, float]) -> bool:
        """Whether the exponent can grow no further: the entropy is not above the target, the repetitions are within the limit."""
        z, h, ratio = measure
        passes = ratio / z * budget_share if budget_share else ratio / least ** (a - 1)
        return (entropy is None or h <= entropy) and (repeats is None or passes <= repeats)

    low, high = 0.0, 1.0
    if flat_enough(low, mix_measures(sources, [low])[0]):
        return low
    for _ in range(PASSES):
        inner = [low + (high - low) * k / 2**HALVINGS for k in range(1, 2**HALVINGS)]
        measured = mix_measures(sources, inner)
        first, last = 0, len(inner)
        while first < last:
            middle = (first + last) // 2
            if flat_enough(inner[middle], measured[middle]):
                last = middle
            else:
                first = middle + 1
        edges = [low, *inner, high]
        low, high = edges[first], edges[first + 1]
    return high


def mix_sources(docs: DataFrame, entropy: float | None = None, repeats: float | None = 2.0, budget: float | None = None, seed: int = 1,
                source_col: str = "source", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents in their mixed proportions, with the columns ``mix_pass`` and ``mix_position`` added.

    A document appears once per pass over its source. Ordering by ``mix_position``
    (0 to 1) interleaves all sources at their weights. Without a ``budget`` in tokens
    the largest source gets one whole pass, so no document is left out, and
    ``repeats`` bounds the passes over any other. With a budget, sources are cut or
    repeated to meet it. Documents without a source form a source of their own, null
    texts count as one token, repeated rows are separate documents, and an empty
    table stays empty.
    """
    name, block = block_key(F.col(source_col).cast("string"), F.col(id_col))
    keyed = docs.withColumn("_key", F.concat_ws(":", block, name))
    sized = docs.select(name.alias("source"), block.alias("block"), words(F.col(text_col)).alias("tokens"))
    blocks = materialize(sized.groupBy("source", "block").agg(F.sum("tokens").alias("tokens"), F.count("*").alias("rows")), "blocks")
    totals = blocks.groupBy("source").agg(F.sum("tokens").alias("all_tokens"))
    total, largest = totals.agg(F.sum("all_tokens"), F.max("all_tokens")).first()
    sources = totals.withColumn("share", F.col("all_tokens") / F.lit(total or 1))
    quota: Column = F.col("all_tokens").cast("double")
    if total:
        top = largest / total
        a = solve_exponent(sources, entropy, repeats, budget / total if budget else None, top)
        scale = budget / mix_measures(sources, [a])[0][0] if budget else total * top ** (1 - a)
        quota = F.pow("share", F.lit(a)) * scale
    sources = sources.select("source", "all_tokens", quota.alias("quota"))

    passes = F.sequence(F.lit(0), F.greatest(F.ceil(F.col("quota") / F.col("all_tokens") - 1e-9) - 1, F.lit(0)).cast("int"))
    placed = blocks.join(sources, "source").withColumn("turn", F.explode(passes))
    order = Window.partitionBy("source", "turn").orderBy(F.xxhash64("source", "block", "turn", F.lit(seed)), "block")
    start = F.col("turn") * F.col("all_tokens") + F.sum("tokens").over(order) - F.col("tokens")
    chosen = placed.withColumn("start", start).where(F.col("start") + F.col("tokens") / 2 <= F.col("quota") * (1 + 1e-9))
    plan = chosen.groupBy("source", "block", "rows").agg(F.collect_list(F.struct("turn", (F.col("start") / F.col("quota")).alias("position"))).alias("turns"))
    plan = materialize(plan.select(F.concat_ws(":", "block", "source").alias("_key"), F.col("rows").alias("_rows"), F.col("turns").alias("_turns")), "plan")
    mixed = join_groups(keyed, plan, "_key", "_rows").withColumn("_turn", F.explode("_turns"))
    return mixed.select(*docs.columns, (F.col("_turn.turn") + 1).alias("mix_pass"), F.col("_turn.position").alias("mix_position"))
