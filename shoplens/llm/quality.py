"""Quality scores learned from preferences between documents.

The Bradley-Terry model gives each document a score such that the logistic of the
difference of two scores is the chance that the first is preferred. It is fitted
on pairs of a good and a poor document, in which every labelled document takes part.
The threshold is the score quantile that keeps the share of good documents found
among the labels.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.common import materialize

#: Labelled documents are paired in groups of about this many, with at least about so many of each class.
GROUP, LEAST = 2000, 50
#: Partners of each document of a group's larger class.
PARTNERS = 4
#: The threshold is narrowed down by counts of so many bins.
BINS = 4096
#: The score at the threshold.
CUT = 0.3


def features(text: str) -> list[float]:
    """Length, variety, repetition and the kinds of characters of a text."""
    words, data = text.split(), text.encode()
    n, size = max(1, len(words)), max(1, len(data))
    kinds = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    upper, lower, digits = kinds[65:91].sum(), kinds[97:123].sum(), kinds[48:58].sum()
    stops = kinds[44] + kinds[46]
    signs = kinds[33:127].sum() - upper - lower - digits - stops
    return [
        np.log(n), len(text) / n, len(set(words)) / n, upper / (upper + lower + 1), signs / size, digits / size, stops / n,
        Counter(words).most_common(1)[0][1] / n if words else 0.0, kinds[10] / n, len({*zip(words, words[1:], words[2:])}) / n,
    ]


@dataclass
class PreferenceModel:
    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    threshold: float = 0.0

    def terms(self, rows: np.ndarray) -> np.ndarray:
        z = (rows - self.mean) / self.spread
        return np.hstack([z, np.minimum(z**2, 20)])

    def strength(self, rows: np.ndarray) -> np.ndarray:
        return self.terms(rows) @ self.weights

    def score(self, rows: np.ndarray) -> np.ndarray:
        """0 to 1, and ``CUT`` at the threshold."""
        return 1 / (1 + (1 - CUT) / CUT * np.exp(np.clip(self.threshold - self.strength(rows), -500, 500)))


def slopes(model: PreferenceModel, good: np.ndarray, poor: np.ndarray, seed: int) -> np.ndarray:
    """Number of pairs, and first and second derivatives of their logistic loss, in one row.

    Every document is in at least ``PARTNERS`` pairs, if there are both good and poor ones.
    """
    size = max(len(good), len(poor)) if len(good) and len(poor) else 0
    rng = np.random.default_rng(seed)
    draw = lambda n: np.concatenate([np.resize(rng.permutation(n), size) for _ in range(PARTNERS)])
    pairs = model.terms(good)[draw(len(good))] - model.terms(poor)[draw(len(poor))]
    wrong = 1 / (1 + np.exp(np.clip(pairs @ model.weights, -500, 500)))
    return np.concatenate([[len(pairs)], pairs.T @ wrong, ((pairs * (wrong * (1 - wrong))[:, None]).T @ pairs).ravel()])


def climb(model: PreferenceModel, total: Callable[[PreferenceModel], np.ndarray]) -> None:
    """Newton steps on the logistic loss, from the sums of ``slopes`` over all pairs."""
    size = len(model.weights)
    for _ in range(40):
        found = total(model)
        pull, bend = found[1 : size + 1] / found[0], found[size + 1 :].reshape(size, size) / found[0]
        step = np.linalg.solve(bend + 1e-4 * np.eye(size), pull - 1e-4 * model.weights)
        model.weights = model.weights + step
        if np.abs(step).max() < 1e-6:
            break


def untaught(size: int, n_good: int, n_poor: int) -> PreferenceModel:
    """Without both classes, all documents reach the threshold, or none if only poor ones are known."""
    return PreferenceModel(np.zeros(size), np.ones(size), np.zeros(2 * size), np.inf if n_poor and not n_good else -np.inf)


def fit(good: np.ndarray, poor: np.ndarray, share: float, seed: int = 3) -> PreferenceModel:
    """Fit on features held in memory; ``share`` of all documents are good."""
    both = np.vstack([good, poor])
    if not len(good) or not len(poor):
        return untaught(both.shape[1], len(good), len(poor))
    model = PreferenceModel(both.mean(0), both.std(0) + 1e-9, np.zeros(2 * both.shape[1]))
    climb(model, lambda m: slopes(m, good, poor, seed))
    strengths = model.strength(both)
    weight = np.concatenate([np.full(len(good), share / len(good)), np.full(len(poor), (1 - share) / len(poor))])
    order = np.argsort(strengths)
    below = np.searchsorted(np.cumsum(weight[order]), 1 - share + 1e-12, side="right")
    below = min(max(below, 1), len(order) - 1)
    model.threshold = strengths[order[below - 1 : below + 1]].mean()
    return model


def measure(docs: DataFrame, columns: list[str], text_col: str) -> DataFrame:
    """The given columns and each text's features."""

    def run(batches):
        for b in batches:
            found = [features(t or "") for t in b.column(len(columns)).to_pylist()]
            yield pa.RecordBatch.from_arrays([*b.columns[:-1], pa.array(found, pa.list_(pa.float64()))], names=[*columns, "features"])

    schema = T.StructType([*[docs.schema[c] for c in columns], T.StructField("features", T.ArrayType(T.DoubleType()))])
    return docs.select(*columns, text_col).mapInArrow(run, schema)


def pairing_groups(found: DataFrame, counts: dict[int, int], id_col: str, label: str) -> DataFrame:
    """Labelled features in groups of bounded size, chosen by a hash of the id.

    Documents of a rare class are in several groups, so every group has good and poor ones.
    """
    groups = -(-sum(counts.values()) // GROUP)
    copies = {k: min(groups, -(-LEAST * groups // n)) for k, n in counts.items()}
    copy = F.explode(F.sequence(F.lit(1), F.when(F.col(label) == 1, copies[1]).otherwise(copies[0])))
    rows = found.select(id_col, F.col(label).alias("good"), "features", copy.alias("copy"))
    group = (F.pmod(F.xxhash64(id_col), F.lit(groups)) + F.col("copy")) % groups
    return rows.groupBy(group.alias("group")).agg(F.sort_array(F.collect_list(F.struct(id_col, "good", "features"))).alias("documents"))


def total_slopes(groups: DataFrame, model: PreferenceModel) -> np.ndarray:
    """The sum of ``slopes`` over all groups; each task sends one row of fixed length."""

    def run(batches):
        total = 0.0
        for b in batches:
            for seed, documents in zip(b.column(0).to_pylist(), b.column(1)):
                good = documents.values.field("good").to_numpy(zero_copy_only=False) == 1
                rows = documents.values.field("features").flatten().to_numpy().reshape(len(good), -1)
                total = total + slopes(model, rows[good], rows[~good], seed)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array([total], pa.list_(pa.float64()))], names=["total"])

    return np.sum([r["total"] for r in groups.mapInArrow(run, "total array<double>").collect()], axis=0)


def smallest(values: DataFrame, column: str, rank: int) -> float:
    """The value of a rank, from 1, in ascending order; counts per bin narrow it down."""
    while True:
        n, low, high = values.agg(F.count("*"), F.min(column), F.max(column)).first()
        if low == high:
            return low
        if n <= BINS:
            return sorted(r[0] for r in values.select(column).collect())[rank - 1]
        place = F.floor((F.col(column) - low) / (high - low) * BINS)
        for bin_, count in sorted(tuple(r) for r in values.groupBy(place.alias("bin")).count().collect()):
            if rank <= count:
                break
            rank -= count
        values = values.where(place == bin_)


def learn_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", id_col: str = "doc_id", text_col: str = "text") -> PreferenceModel:
    """Fit on all labelled documents; label 1 is good, 0 is poor.

    Only features are shuffled to the labels, never texts. Other labels, and labels without
    a document, teach nothing; without any label every document reaches the threshold.
    """
    labels = labels.where(F.col(label).isin(0, 1) & F.col(id_col).isNotNull()).select(id_col, F.col(label).cast("int").alias(label)).dropDuplicates([id_col])
    found = materialize(measure(docs, [id_col], text_col).join(labels, id_col), "labelled-features")
    counts = {r[0]: r[1] for r in found.groupBy(label).count().collect()}
    size = len(features(""))
    if len(counts) < 2:
        return untaught(size, counts.get(1, 0), counts.get(0, 0))
    columns = [F.col("features")[k] for k in range(size)]
    facts = np.array(found.agg(*[F.avg(c) for c in columns], *[F.stddev_pop(c) for c in columns]).first())
    model = PreferenceModel(facts[:size], facts[size:] + 1e-9, np.zeros(2 * size))
    groups = materialize(pairing_groups(found, counts, id_col, label), "pairing-groups")
    climb(model, lambda m: total_slopes(groups, m))

    def strengths(batches):
        for b in batches:
            if b.num_rows:
                yield pa.RecordBatch.from_arrays([pa.array(model.strength(b.column(0).flatten().to_numpy().reshape(b.num_rows, -1)))], names=["strength"])

    ranked = materialize(found.select("features").mapInArrow(strengths, "strength double"), "strengths")
    model.threshold = (smallest(ranked, "strength", counts[0]) + smallest(ranked, "strength", counts[0] + 1)) / 2
    return model


def score_quality(docs: DataFrame, model: PreferenceModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's id, score and whether it reaches the threshold.

    Null text counts as empty and is scored like any other. Repeated rows stay
    repeated, equal texts get equal scores, empty tables give no rows.
    """

    def run(batches):
        for b in batches:
            rows = np.array([features(t or "") for t in b.column(1).to_pylist()]).reshape(b.num_rows, -1)
            scores = model.score(rows) if b.num_rows else np.empty(0)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(scores), pa.array((scores >= CUT).astype(np.int32))], names=["id", "score", "predicted"])

    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())])
    return docs.select(id_col, text_col).mapInArrow(run, schema)


def keep_good(docs: DataFrame, model: PreferenceModel, text_col: str = "text") -> DataFrame:
    """The documents that reach the threshold; columns as they were."""
    at = docs.columns.index(text_col)

    def run(batches):
        for b in batches:
            if b.num_rows:
                yield b.filter(pa.array(model.score(np.array([features(t or "") for t in b.column(at).to_pylist()])) >= CUT))

    return docs.mapInArrow(run, docs.schema)
