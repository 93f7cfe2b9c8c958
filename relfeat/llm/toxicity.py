"""Toxicity by a weighted finite-state pattern grammar.

Three transducers are composed. The first turns words into classes: insult,
threat, target, negation, reported speech. The second reads the classes of one
clause and tells in which role each insult or threat stands: direct, aimed at
somebody, negated or only reported. The third weighs the roles found in a text
and gives its score. Insults and weights are learned from labelled texts; the
closed word classes are lists.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relfeat.llm.simhash import near_duplicate_components
from relfeat.session import checkpoint_root

# Labelled texts that are learned from, on average; they are drawn by a hash of the text.
SAMPLE_TEXTS = 12_000
WORD = re.compile(r"[^\W\d_]+")
CLAUSE = re.compile(r"[.;:!?\n]+")
# An insult is known by its first letters, so that its endings need not all be seen.
SHORTEST_STEM, LONGEST_STEM = 4, 8
# A stem must occur in so many toxic texts, and so many times more often in them than in others.
LEAST_TOXIC_TEXTS, LEAST_RATIO = 5, 40.0
# Words after a negation that it still covers.
NEGATION_REACH = 3

# Frequent words of each closed class in English, German, French and Spanish.
THREATS = {"kill", "hurt", "destroy", "shoot", "stab", "töten", "umbringen", "erschießen", "tuer", "frapper", "matar", "golpear"}
TARGETS = {"you", "your", "they", "them", "he", "she", "him", "her", "du", "dich", "dir", "ihr", "euch", "tu", "toi", "vous",
           "tú", "ti", "usted", "ustedes"}
NEGATIONS = {"not", "never", "no", "nobody", "nicht", "nie", "kein", "keine", "pas", "jamais", "nunca", "jamás"}
REPORTS = {"said", "says", "called", "quoted", "wrote", "sagte", "nannte", "schrieb", "dit", "appelé", "écrit", "dijo", "llamó"}

ROLES = ("direct", "aimed", "negated", "reported", "threat")


class Grammar(NamedTuple):
    stems: dict[str, frozenset[str]]  # first letters of the insults -> their stems
    weights: np.ndarray               # of an intercept, each role and the number of words
    prior: float                      # score if nothing could be learned


def word_class(word: str, stems: dict[str, frozenset[str]]) -> str:
    """First transducer: a word's class, as one letter; ``o`` for any other word."""
    known = stems.get(word[:SHORTEST_STEM])
    if known and any(word.startswith(s) for s in known):
        return "i"
    for name, words in (("h", THREATS), ("t", TARGETS), ("n", NEGATIONS), ("r", REPORTS)):
        if word in words:
            return name
    return "o"


def clause_roles(classes: str) -> list[str]:
    """Second transducer: the role of each insult and of an aimed threat in one clause.

    Its state is whether speech is reported and how many words a negation still covers.
    """
    reported, covered, roles = False, 0, []
    aimed = "t" in classes
    for symbol in classes:
        if symbol == "r":
            reported = True
        elif symbol == "n":
            covered = NEGATION_REACH + 1
        elif symbol == "i" or symbol == "h" and aimed:
            roles.append("reported" if reported else "negated" if covered else "threat" if symbol == "h"
                         else "aimed" if aimed else "direct")
        covered = max(0, covered - 1)
    return roles


def text_roles(text: str, stems: dict[str, frozenset[str]]) -> list[float]:
    """How often each role occurs in a text, and its number of words, on a logarithmic scale."""
    text = text.lower()
    words = WORD.findall(text)
    found: Counter[str] = Counter()
    if any(w[:SHORTEST_STEM] in stems for w in words) or not THREATS.isdisjoint(words):
        for clause in CLAUSE.split(text):
            found.update(clause_roles("".join(word_class(w, stems) for w in WORD.findall(clause))))
    return [float(np.log1p(found[r])) for r in ROLES] + [float(np.log1p(len(words)))]


def _stems(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts of each label that hold each possible stem."""
    for batch in batches:
        toxic, other = Counter(), Counter()
        for text, label in zip(batch["text"], batch["toxic"], strict=True):
            (toxic if label else other).update(
                {w[:n] for w in set(WORD.findall(text.lower())) for n in range(SHORTEST_STEM, min(len(w), LONGEST_STEM) + 1)})
        yield pd.DataFrame([(s, toxic[s], other[s]) for s in {**toxic, **other}], columns=["stem", "toxic", "other"])


def _learn_stems(sample: DataFrame) -> dict[str, frozenset[str]]:
    sizes = dict(sample.groupBy("toxic").count().collect())
    ratio = ((F.col("toxic") + 0.5) / (sizes.get(1, 0) + 1)) / ((F.col("other") + 0.5) / (sizes.get(0, 0) + 1))
    found = (sample.mapInPandas(_stems, "stem string, toxic bigint, other bigint")
             .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
             .where((F.col("toxic") >= LEAST_TOXIC_TEXTS) & (ratio >= LEAST_RATIO)).select("stem").collect())
    stems: dict[str, set[str]] = {}
    for stem in sorted((r["stem"] for r in found), key=len):
        own = stems.setdefault(stem[:SHORTEST_STEM], set())
        if not any(stem.startswith(s) for s in own):
            own.add(stem)
    return {k: frozenset(v) for k, v in stems.items()}


def _fit(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression with a small penalty, by Newton's method."""
    x = np.column_stack([np.ones(len(features)), features])
    weights, penalty = np.zeros(x.shape[1]), np.diag([1e-6, *np.full(x.shape[1] - 1, 0.05)])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (labels - p) - penalty @ weights
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, slope)
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def train(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic") -> Grammar:
    """Learn insults and weights from about SAMPLE_TEXTS whole labelled texts.

    Of near copies by SimHash with one label, that with the smallest digest counts, since many copies would make
    any of their words look toxic. Rows with a null text or label are left out.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("toxic")).where(
        "text is not null and toxic is not null")
    share = SAMPLE_TEXTS / max(1, rows.count())
    checkpoint_root(labelled.sparkSession)
    texts = (rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1e6 < share)
             .dropDuplicates(["toxic", "text"]).withColumn("id", F.md5("text")).checkpoint())
    alike = near_duplicate_components(texts.select("id", "text"), "id").select("id", "component_id").distinct()
    first = texts.select("id", "toxic").join(alike, "id").groupBy("component_id", "toxic").agg(F.min("id").alias("id"))
    sample = texts.join(first.select("id", "toxic"), ["id", "toxic"]).select("text", "toxic").checkpoint()
    stems = _learn_stems(sample)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"], "x": [text_roles(t, stems) for t in batch["text"]]})

    found = sample.mapInPandas(measure, "toxic int, x array<double>").toPandas()
    prior = float(found["toxic"].mean()) if len(found) else 0.0
    if found["toxic"].nunique() < 2:
        return Grammar(stems, np.zeros(0), prior)
    return Grammar(stems, _fit(np.stack(found["x"].to_list()), found["toxic"].to_numpy(float)), prior)


def with_toxicity(docs: DataFrame, grammar: Grammar, text_col: str = "text") -> DataFrame:
    """Replace the text by ``score``, the probability that it is toxic.

    Null and empty texts count as texts without words. If the labels had one
    value only, its share is every text's score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(grammar)
    own = [c for c in docs.columns if c not in (text_col, "score")]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stems, weights, prior = shared.value
        for batch in batches:
            scores = np.full(len(batch), prior)
            if len(weights) and len(batch):
                x = np.array([text_roles(t.as_py() or "", stems) for t in batch.column(len(own))])
                scores = 1 / (1 + np.exp(-np.clip(weights[0] + x @ weights[1:], -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(own)], pa.array(scores, pa.float64())], [*own, "score"])

    kinds = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in own)
    return docs.select(*own, F.col(text_col)).mapInArrow(score, kinds + "score double")
