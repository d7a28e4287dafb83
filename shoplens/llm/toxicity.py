"""Toxicity scores from a grammar of weighted finite-state transducers.

Words are read as insults, threats, targets, negations, reports or anything else.
One small transducer follows each of these through a sentence, and their composition
reads a sentence in one pass: an insult counts differently when it is aimed at
someone, negated or reported from others. Targets and negations hold within a clause,
reported speech up to the end of the sentence. Terms of abuse and the weight of each
reading are learned from labelled documents.
"""

from __future__ import annotations

import functools
import math
import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.common import labelled_sample, materialize

#: Function words of English, German, Spanish and French that steer a clause.
TARGETS = set("you your they he she du dich ihr euch sie tú usted ustedes ellos tu toi vous ils are bist seid eres son es".split())
NEGATIONS = set("not never nobody nicht kein keine niemals nunca jamás jamais aucun".split())
REPORTS = set("said says wrote claimed quoted sagte schrieb behauptete dijo escribió disait écrit prétend".split())
THREATS = set("kill hurt destroy beat töten umbringen verletzen matar destruir tuer détruire frapper".split())
TOKEN = re.compile(r"[^\W\d_]+|[.,;:!?\n]")
#: What ends a clause, and what ends a sentence with its last clause.
BREAKS, ENDS = frozenset(",;:"), frozenset(".!?\n")
#: The class of every word and mark that steers a sentence. All others are insults or "other".
CLASSES = {w: c for c, words in (("break", BREAKS), ("end", ENDS), ("threat", THREATS), ("report", REPORTS), ("negation", NEGATIONS), ("target", TARGETS)) for w in words}
READINGS = ("plain", "aimed", "negated", "reported", "threat")
#: Weight of each reading before any label is seen; learning starts here and is drawn back to it.
PRIOR = np.array([1.0, 1.5, 0.3, 0.3, 2.0])
#: Labelled documents per class that the weights of the readings are fitted to; terms are counted in all of them.
DOCUMENTS = 1500
#: A term of abuse is this many times as common in toxic texts, and this share of the terms may be there by chance.
RATIO, BY_CHANCE = 20, 0.1
#: Evidence beyond this is not told apart: chance gives it to no term of any vocabulary.
CERTAIN = 60.0
STEMS = (4, 5, 6)
#: Terms that a task counts before it passes their counts on.
HELD = 500_000


@dataclass(frozen=True)
class Transducer:
    """Moves from state to state with each word class; what it holds to be true of the word just read is its output."""

    moves: dict[tuple[int, str], int]
    output: dict[int, frozenset[str]] = field(default_factory=dict)

    def then(self, other: Transducer) -> Transducer:
        """Both at once, as one transducer over the states that can be reached."""
        classes = {c for _, c in (*self.moves, *other.moves)}
        states, todo, moves, output = {(0, 0): 0}, [(0, 0)], {}, {}
        while todo:
            a, b = pair = todo.pop()
            output[states[pair]] = self.output.get(a, frozenset()) | other.output.get(b, frozenset())
            for c in classes:
                reached = self.moves.get((a, c), a), other.moves.get((b, c), b)
                if reached not in states:
                    states[reached] = len(states)
                    todo.append(reached)
                moves[states[pair], c] = states[reached]
        return Transducer(moves, output)


def single(word_class: str) -> Transducer:
    """True of words of the class only."""
    others = {"insult", "other", *CLASSES.values()} - {word_class}
    return Transducer({(0, word_class): 1} | {(1, c): 0 for c in others}, {1: frozenset([word_class])})


def lasting(word_class: str, meaning: str, *until: str) -> Transducer:
    """True from the word on until a mark of the given classes."""
    return Transducer({(0, word_class): 1} | {(1, c): 0 for c in until}, {1: frozenset([meaning])})


def fading(word_class: str, meaning: str, *until: str, words: int = 3) -> Transducer:
    """True of the next few words only, and not beyond a mark of the given classes."""
    states = range(1, words + 2)
    moves = {(k, c): (k + 1) % (words + 2) for k in states for c in ("other", "insult", "threat")}
    moves |= {(k, c): 0 for k in states for c in until} | {(k, word_class): 1 for k in (0, *states)}
    return Transducer(moves, {k: frozenset([meaning]) for k in states})


GRAMMAR = functools.reduce(Transducer.then, (
    single("insult"), single("threat"), lasting("target", "aimed", "break", "end"),
    fading("negation", "negated", "break", "end"), lasting("report", "reported", "end")))


def reading(held: frozenset[str]) -> str | None:
    """How the grammar's output for a hit reads; a threat to nobody is none."""
    if "threat" in held and "aimed" not in held:
        return None
    return next((r for r in ("reported", "negated", "threat", "aimed") if r in held), "plain")


@dataclass
class ToxicityModel:
    terms: dict[str, float]
    weights: np.ndarray = field(default_factory=PRIOR.copy)
    bias: float = -3.0

    def strength(self, word: str) -> float:
        """How strongly a word, or the stem it starts with, speaks for abuse."""
        return max(self.terms.get(word, 0.0), *(self.terms.get(word[:k] + "-", 0.0) for k in STEMS))

    def read(self, text: str) -> list[float]:
        """Strength of abuse found in a text under each reading, as logarithms."""
        tokens = TOKEN.findall(text.lower())
        weights = {w: 1.0 if w in THREATS else s for w in set(tokens) if w in THREATS or w not in CLASSES and (s := self.strength(w))}
        found = dict.fromkeys(READINGS, 0.0)
        if weights:
            sentence: list[str] = []
            for token in [*tokens, "."]:
                sentence.append(token)
                if token in ENDS:
                    if not weights.keys().isdisjoint(sentence):
                        self.read_sentence(sentence, weights, found)
                    sentence = []
        return [float(np.log1p(found[r])) for r in READINGS]

    def read_sentence(self, sentence: list[str], weights: dict[str, float], found: dict[str, float]) -> None:
        """Add the weight of each hit to its reading, once its clause is over and a target after it is known too."""
        state, hits = 0, []
        for word in sentence:
            kind = CLASSES.get(word) or ("insult" if word in weights else "other")
            if kind in ("break", "end"):
                aimed = GRAMMAR.output[state] & {"aimed"}
                for held, weight in hits:
                    if r := reading(held | aimed):
                        found[r] += weight
                hits = []
            state = GRAMMAR.moves.get((state, kind), state)
            if not GRAMMAR.output[state].isdisjoint(("insult", "threat")):
                hits.append((GRAMMAR.output[state], weights[word]))

    def score(self, readings: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(readings @ self.weights + self.bias, -500, 500)))


def evidence(clean: Column, toxic: Column, share: float) -> Column:
    """How surely a term prefers toxic texts, which make up ``share`` of all.

    A term without preference reaches the evidence e with a chance of at most exp(-e).
    """
    found = toxic / (clean + toxic)
    sure = toxic * F.log(found / share) + F.coalesce(clean * F.log((1 - found) / (1 - share)), F.lit(0.0))
    return F.when(found > share, F.least(sure, F.lit(CERTAIN))).otherwise(0.0)


def least_evidence(counted: DataFrame, share: float) -> float:
    """The evidence from which on at most BY_CHANCE of the terms are expected to be there by chance.

    Only terms frequent enough to reach an evidence at all can reach it by chance.
    """
    reach = F.least((F.col("clean") + F.col("toxic")) * -math.log(share), F.lit(CERTAIN))
    bins = F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), F.round(c, 3).alias("value")) for k, c in enumerate((F.col("sure"), reach))])).alias("bin")
    steps = counted.select(bins).groupBy("bin.kind", "bin.value").count().orderBy("kind", "value").collect()
    (sure, n), (reach, m) = (np.array([(r["value"], r["count"]) for r in steps if r["kind"] == k], float).reshape(-1, 2).T for k in (0, 1))
    chosen = np.cumsum(n[::-1])[::-1]
    able = m.sum() - np.append(0, np.cumsum(m))[np.searchsorted(reach, sure)]
    enough = sure[able * np.exp(-sure) <= BY_CHANCE * chosen]
    return float(enough.min()) - 0.001 if len(enough) else math.inf


def distinct_texts(docs: DataFrame, labels: DataFrame, label: str, id_col: str, text_col: str) -> DataFrame:
    """One row per labelled text and label: text, toxic.

    Copies are found by their digests, so each text is moved once, to its label.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).withColumn("digest", F.md5("text"))
    known = labels.select(F.col(id_col).alias("id"), F.col(label).cast("int").alias("toxic"))
    first = texts.select("id", "digest").join(known.hint("merge"), "id").groupBy("digest", "toxic").agg(F.min("id").alias("id"))
    chosen = texts.join(first.hint("merge"), ["id", "digest"])
    return chosen.groupBy("id", "digest", "toxic").agg(F.first("text").alias("text")).select("text", "toxic")


def term_counts(texts: DataFrame) -> DataFrame:
    """Parts of the counts of each term, and a row with the text itself for each toxic text."""

    def rows(seen, texts):
        terms, nothing = list(seen), [None] * len(seen)
        clean, toxic = ([n[k] for n in seen.values()] + [None] * len(texts) for k in (0, 1))
        return pa.RecordBatch.from_arrays(
            [pa.array(terms + [None] * len(texts), pa.string()), pa.array(clean, pa.int64()), pa.array(toxic, pa.int64()), pa.array(nothing + texts, pa.string())],
            names=["term", "clean", "toxic", "text"])

    def count(batches):
        seen: dict[str, list[int]] = {}
        for b in batches:
            kept = []
            for text, toxic in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                words = {w for w in TOKEN.findall(text.lower()) if len(w) > 2}
                for term in words | {w[:k] + "-" for w in words for k in STEMS if len(w) > k}:
                    seen.setdefault(term, [0, 0])[toxic] += 1
                seen.setdefault("", [0, 0])[toxic] += 1  # counts the texts
                if toxic:
                    kept.append(text)
                if len(seen) > HELD:
                    yield rows(seen, [])
                    seen = {}
            yield rows({}, kept)
        yield rows(seen, [])

    return texts.mapInArrow(count, "term string, clean long, toxic long, text string")


def abusive_terms(docs: DataFrame, labels: DataFrame, label: str, id_col: str, text_col: str) -> dict[str, float]:
    """Words and stems far more common in toxic documents, with the logarithm of how much more.

    All labelled rows count, and how often a term must occur follows from their number.
    It must do so between different words, so that what copies of one text have in
    common isn't taken for abuse.
    """
    parts = materialize(term_counts(distinct_texts(docs, labels, label, id_col, text_col)), "labelled")
    counted = parts.where("term is not null").groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    totals = counted.where("term = ''").first()
    if not totals or not totals["clean"] or not totals["toxic"]:
        return {}
    share = totals["toxic"] / (totals["clean"] + totals["toxic"])
    counted = materialize(counted.where("term != ''").withColumn("sure", evidence(F.col("clean"), F.col("toxic"), share)), "terms")
    least = least_evidence(counted, share)
    common = F.col("toxic") * float(totals["clean"]) > F.col("clean") * float(RATIO * totals["toxic"])
    found = {r["term"]: (r["clean"], r["toxic"]) for r in counted.where(common & (F.col("sure") >= least)).collect()}

    def surround(batches):
        for b in batches:
            places = set()
            for text in b.column(0).to_pylist():
                words = TOKEN.findall(text.lower())
                terms = {w: t for w in set(words) if (t := [t for t in (w, *(w[:k] + "-" for k in STEMS if len(w) > k)) if t in found])}
                for before, word, after in zip(["", *words], words, [*words[1:], ""]):
                    places |= {(t, f"{before} {after}") for t in terms.get(word, ())}
            yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in places], pa.string()) for k in (0, 1)], names=["term", "place"])

    varied = parts.where("text is not null").select("text").mapInArrow(surround, "term string, place string").groupBy("term").agg(F.countDistinct("place").alias("places"))
    varied = varied.join(counted, "term").withColumn("toxic", F.least("toxic", "places"))
    kept = varied.where(common & (evidence(F.col("clean"), F.col("toxic"), share) >= least)).select("term").collect()
    clean, toxic = totals["clean"] + 1, totals["toxic"] + 1
    odds = {t: math.log((found[t][1] + 0.5) / toxic) - math.log((found[t][0] + 0.5) / clean) for (t,) in kept}
    return {t: x for t, x in odds.items() if x > 0}


def readings(docs: DataFrame, model: ToxicityModel, columns: list[str], text_col: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for b in batches:
            found = [shared.value.read(t or "") for t in b.column(len(columns)).to_pylist()]
            score = shared.value.score(np.array(found).reshape(-1, len(READINGS)))
            yield pa.RecordBatch.from_arrays([*b.columns[:-1], pa.array(found, pa.list_(pa.float64())), pa.array(score)], names=[*columns, "readings", "score"])

    schema = T.StructType([*[docs.schema[c] for c in columns], T.StructField("readings", T.ArrayType(T.DoubleType())), T.StructField("score", T.DoubleType())])
    return docs.select(*columns, text_col).mapInArrow(run, schema)


def learn_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Learn terms from all labelled documents and the few weights of readings from a sample.

    Label 1 is toxic, 0 is not; other labels, and labels without a document, teach
    nothing. The sample is drawn from the labels and its ids, about ``DOCUMENTS`` per
    class, go to the texts.
    """
    labels = labels.where(F.col(label).isin(0, 1) & F.col(id_col).isNotNull()).select(id_col, label).dropDuplicates([id_col])
    counts = {r[0]: r[1] for r in labels.groupBy(label).count().collect()}
    model = ToxicityModel(abusive_terms(docs, labels, label, id_col, text_col))
    sample = docs.select(id_col, text_col).join(F.broadcast(labelled_sample(labels, label, id_col, DOCUMENTS)), id_col)
    found = readings(sample, model, [id_col, label], text_col).orderBy(id_col).collect()
    if not found:
        return model
    x = np.array([[*r["readings"], 1.0] for r in found])
    y = np.array([r[label] for r in found], float)
    prior = np.append(PRIOR, model.bias)
    w = prior.copy()

    def loss(w):
        return np.logaddexp(0, x @ w).sum() - y @ x @ w + 0.05 * ((w - prior) ** 2).sum()

    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -500, 500)))
        bend = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w))
        step = np.linalg.solve(bend, x.T @ (y - p) - 0.1 * (w - prior))
        while np.abs(step).max() > 1e-9 and loss(w + step) > loss(w):  # a whole step can overshoot
            step /= 2
        w += step
    model.weights, model.bias = w[:-1], float(w[-1])
    if 0 < y.mean() < 1:  # the sample holds more toxic documents than the whole
        model.bias += float(np.log(counts[1] / counts[0]) - np.log(y.mean() / (1 - y.mean())))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's id, score, prediction, and the strength found under each reading.

    Null text counts as empty, which has no abuse and so the lowest score. Repeated
    rows stay repeated, equal texts get equal scores, empty tables give no rows.
    """
    found = readings(docs, model, [id_col], text_col)
    return found.select(id_col, "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "readings")
