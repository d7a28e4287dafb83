"""Language identification with a linear-chain conditional random field over words.

Affixes, letter n-grams, whole words and a learned lexicon give each word a
potential per language, and learned transitions say how readily a text switches.
Forward-backward labels every word of a mixed text; the language with the largest
expected share of words names the document.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.common import labelled_sample

WORD = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"
FEATURES = 1 << 17
#: Training is bounded: documents per language, passages per language, and characters per passage.
DOCUMENTS, PASSAGES, PASSAGE = 400, 500, 1500
RUN, RUNS, STEPS = 16, 4, 25
REMEMBERED, CELLS = 300_000, 1_000_000


@dataclass
class LanguageModel:
    labels: list[str]
    lexicon: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray
    known: dict[str, int] = field(default_factory=dict)
    potentials: np.ndarray | None = None

    def features(self, word: str) -> list[int]:
        """Hashed features of a word; the first places are for its language in the lexicon."""
        n = len(word)
        marked = f"<{word}>"
        found = [word, *(f"{word[:k]}-" for k in range(1, min(n, 5))), *(f"-{word[-k:]}" for k in range(1, min(n, 5)))]
        found += [marked[i : i + 3] + "." for i in range(len(marked) - 2)]
        ids = [len(self.labels) + crc32(x.encode()) % (FEATURES - len(self.labels)) for x in found]
        return ids + [self.lexicon[word]] if word in self.lexicon else ids

    def emit(self, words: list[str]) -> np.ndarray:
        """Potentials of words; each distinct word is worked out once."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = [w for w in dict.fromkeys(words) if w not in self.known]
        if new:
            rows = np.array([self.weights[self.features(w)].sum(0) for w in new])
            rows = np.exp(rows - rows.max(1, keepdims=True)) + 1e-6
            kept = self.potentials[: len(self.known)] if self.known else rows[:0]
            self.potentials = np.concatenate([kept, rows])
            self.known.update((w, i) for i, w in enumerate(new, len(self.known)))
        return self.potentials[[self.known[w] for w in words]]

    def label(self, texts: list[str]) -> list[tuple[str, float]]:
        """Language and its expected share of words, for each text."""
        out = [(UNKNOWN, 0.0)] * len(texts)
        words = [WORD.findall(t.lower()) if any(map(str.isalpha, t)) else [] for t in texts]
        order = sorted((i for i, w in enumerate(words) if w and self.labels), key=lambda i: -len(words[i]))
        while order:  # texts of like length go together
            longest = len(words[order[0]])
            size = next((k for k, i in enumerate(order) if 2 * len(words[i]) < longest or k * longest > CELLS), len(order))
            group, order = order[: max(1, size)], order[max(1, size) :]
            shares = posteriors([self.emit(words[i]) for i in group], np.exp(self.transitions))
            for i, share in zip(group, shares):
                best = int(share.argmax())
                out[i] = self.labels[best], float(min(1.0, share[best]))
        return out


def posteriors(chains: list[np.ndarray], step: np.ndarray) -> np.ndarray:
    """Mean posterior of each label over each chain; chains come longest first."""
    n_labels = step.shape[0]
    lengths = np.array([len(c) for c in chains])
    active = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")  # chains longer than t
    emitted = np.ones((lengths[0], len(chains), n_labels), np.float32)
    for k, chain in enumerate(chains):
        emitted[: len(chain), k] = chain
    ahead = np.empty_like(emitted)
    state = np.full((len(chains), n_labels), 1 / n_labels)
    for t, k in enumerate(active):
        state = (state[:k] @ step if t else state[:k]) * emitted[t, :k]
        state /= state.sum(1, keepdims=True)
        ahead[t, :k] = state
    total = np.zeros((len(chains), n_labels))
    back = np.ones((len(chains), n_labels))
    for t in range(lengths[0] - 1, -1, -1):
        k = active[t]
        if t + 1 < lengths[0] and (after := active[t + 1]):
            back[:after] = (back[:after] * emitted[t + 1, :after]) @ step.T
            back[:after] /= back[:after].sum(1, keepdims=True)
        both = ahead[t, :k] * back[:k]
        total[:k] += both / both.sum(1, keepdims=True)
    return total / lengths[:, None]


def fit(passages: list[tuple[str, str]], seed: int = 7) -> LanguageModel:
    """Learn weights and transitions by maximum likelihood.

    Passages of known language are cut into short runs and joined at random, which
    gives mixed sequences whose every word is labelled.
    """
    labels = sorted({label for _, label in passages})
    runs, counts = [], {label: Counter() for label in labels}
    for text, label in passages:
        words = WORD.findall(text.lower())
        counts[label].update(words)
        short = words * -(-RUN // len(words)) if 0 < len(words) < RUN else words  # a short passage is repeated to a whole run
        starts = [*range(0, len(short) - RUN, RUN), len(short) - RUN] if short else []  # the last run may overlap the one before
        runs += [(short[i : i + RUN], labels.index(label)) for i in starts]
    total = sum(counts.values(), Counter())
    lexicon = {w: k for k, label in enumerate(labels) for w, n in counts[label].most_common(300) if n >= 5 and n > 0.8 * total[w]}
    model = LanguageModel(labels, lexicon, np.zeros((FEATURES, len(labels)), np.float32), np.zeros((len(labels), len(labels))))
    rng = np.random.default_rng(seed)
    runs = [runs[i] for i in np.resize(rng.permutation(len(runs)), -(-len(runs) // RUNS) * RUNS)]
    if len(labels) < 2 or not runs:
        return model

    vocabulary = {w: i for i, w in enumerate(dict.fromkeys(w for words, _ in runs for w in words))}
    listed = [model.features(w) for w in vocabulary]
    sizes = np.array(list(map(len, listed)))
    feature, owner = np.concatenate(listed), np.repeat(np.arange(len(listed)), sizes)
    starts = np.cumsum(sizes) - sizes
    words = np.array([[vocabulary[w] for w in r] for r, _ in runs]).reshape(-1, RUN * RUNS).T
    truth = np.repeat([k for _, k in runs], RUN).reshape(-1, RUN * RUNS).T
    hot = np.eye(len(labels))[truth]
    pairs = np.einsum("tbi,tbj->ij", hot[:-1], hot[1:])
    moments = [np.zeros_like(model.weights), np.zeros_like(model.weights), np.zeros_like(pairs), np.zeros_like(pairs)]
    for k in range(1, STEPS + 1):
        score = np.add.reduceat(model.weights[feature], starts, axis=0)
        emitted = np.exp(score - score.max(1, keepdims=True))[words] + 1e-9
        step = np.exp(model.transitions)
        ahead, back = np.empty_like(emitted), np.ones_like(emitted)
        for t in range(len(words)):
            state = (ahead[t - 1] @ step if t else 1) * emitted[t]
            ahead[t] = state / state.sum(1, keepdims=True)
        for t in range(len(words) - 2, -1, -1):
            state = (back[t + 1] * emitted[t + 1]) @ step.T
            back[t] = state / state.sum(1, keepdims=True)
        expected = ahead * back
        expected /= expected.sum(2, keepdims=True)
        edge = ahead[:-1, :, :, None] * step * (emitted[1:] * back[1:])[:, :, None, :]
        edge /= edge.sum((2, 3), keepdims=True)
        miss = (hot - expected).reshape(-1, len(labels))
        at = words.ravel()
        by_word = np.stack([np.bincount(at, m, len(listed)) for m in miss.T], 1)
        by_feature = np.stack([np.bincount(feature, m[owner], FEATURES) for m in by_word.T], 1) / len(runs)
        slopes = by_feature - 1e-6 * model.weights, (pairs - edge.sum((0, 1))) / len(runs) - 1e-4 * model.transitions
        for part, slope, (i, j), rate in zip((model.weights, model.transitions), slopes, ((0, 1), (2, 3)), (0.1, 0.2)):
            moments[i] = 0.9 * moments[i] + 0.1 * slope
            moments[j] = 0.99 * moments[j] + 0.01 * slope**2
            part += (rate * (moments[i] / (1 - 0.9**k)) / (np.sqrt(moments[j] / (1 - 0.99**k)) + 1e-8)).astype(part.dtype)
    return model


def training_passages(rows: DataFrame, label: str, key: str, text: str) -> list[tuple[str, str]]:
    """A bounded set of passages of each language, from all over the sampled texts.

    Each document's first choice comes before any document's second, so that long
    documents don't crowd out others.
    """
    sample = labelled_sample(rows.where(F.col(text).isNotNull()), label, key, DOCUMENTS)
    starts = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)), F.lit(PASSAGE))
    cut = sample.select(F.col(key).alias("key"), F.col(label).alias("label"), F.posexplode(F.transform(starts, lambda at: F.substring(F.col(text), at, F.lit(PASSAGE)))).alias("at", "passage"))
    mixed = F.xxhash64("key", "at")
    turn = F.row_number().over(Window.partitionBy("label", "key").orderBy(mixed, "at"))
    place = F.row_number().over(Window.partitionBy("label").orderBy("turn", mixed, "at"))
    chosen = cut.withColumn("turn", turn).withColumn("place", place).where(F.col("place") <= PASSAGES)
    return [tuple(r) for r in chosen.orderBy("label", "place").select("passage", "label").collect()]


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's id, language and confidence.

    A text that is null or has no letter is ``und`` with score 0. Repeated rows stay
    repeated, ties go to the first language in order, empty tables give no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches):
        for whole in batches:
            for start in range(0, whole.num_rows, 4000):
                b = whole.slice(start, 4000)
                found = shared.value.label([t or "" for t in b.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [b.column(0), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                    names=["id", "lang_pred", "score"])

    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(label, schema)


def learn_language(docs: DataFrame, label: str = "lang", id_col: str = "doc_id", text_col: str = "text") -> LanguageModel:
    """Fit the model on a bounded sample of the labelled documents."""
    return fit(training_passages(docs, label, id_col, text_col))
