"""Language identification by prediction by partial matching.

For each language, counts of which byte follows which context form trees of
contexts of up to three bytes. A byte's code length comes from the longest
context in which it was seen; each shorter step costs the escape probability
of the context that is left. The counts are frozen after training, so a text's
exact code length under every language is a sum of table entries, and the
language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relfeat.llm.words import text_slices

# Texts each language is learned from, on average; they are drawn by a hash of the text.
TEXTS_PER_LANGUAGE = 1_500
ORDER = 3
UNKNOWN = "und"

# Letters without case and all non-ASCII bytes are symbols of their own; any other byte is a gap.
_BYTES = np.arange(256)
_FOLDED = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES)
SYMBOL = np.select([(_FOLDED >= 97) & (_FOLDED <= 122), _BYTES >= 128], [_FOLDED - 96, _BYTES - 101], 0).astype(np.int64)
SYMBOLS = 155


class ContextTrees(NamedTuple):
    languages: list[str]
    symbol: np.ndarray  # byte -> symbol that was seen in training (others share the gap)
    width: int          # number of such symbols
    node: np.ndarray    # code of three symbols -> row of ``bits``
    bits: np.ndarray    # row * width + next symbol -> code length under each language


def _counts(texts: DataFrame) -> DataFrame:
    """How often each run of four symbols occurs in each language (columns ``lang``, ``text``)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), object)
            for lang in dict.fromkeys(langs):
                chosen = batch.column(1).filter(pa.array(langs == lang))
                for _, data, at in text_slices(chosen):
                    runs, times = np.unique(_runs(SYMBOL[data], at, SYMBOLS), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(runs), pa.string()), pa.array(runs),
                                                      pa.array(times)], ["lang", "run", "times"])

    return (texts.select("lang", "text").mapInArrow(count, "lang string, run bigint, times bigint")
            .groupBy("lang", "run").agg(F.sum("times").alias("times")))


def _runs(symbols: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
    """Code of each symbol after its three predecessors; before a text's start there are gaps."""
    run, shifted = symbols.copy(), symbols
    for k in range(1, ORDER + 1):
        shifted = np.concatenate([[0], shifted[:-1]])
        shifted[at[:-1][at[:-1] < len(shifted)]] = 0
        run += shifted * width ** k
    return run


def build_trees(lang: np.ndarray, run: np.ndarray, times: np.ndarray) -> ContextTrees:
    """Turn four-symbol counts into code lengths, by method C: a context escapes as often as it saw new symbols."""
    languages = sorted(set(lang))
    digits = np.stack([run // SYMBOLS ** k % SYMBOLS for k in range(ORDER, -1, -1)])
    seen = np.union1d([0], digits)
    width = len(seen)
    digits = np.searchsorted(seen, digits)
    contexts = digits[0] * width * width + digits[1] * width + digits[2]
    long_contexts = np.unique(contexts)
    node = np.arange(width ** 3) % (width * width)  # unseen contexts fall back to their last two symbols
    node[long_contexts] = width * width + np.arange(len(long_contexts))
    bits = np.zeros(((width * width + len(long_contexts)) * width, len(languages)), np.float32)
    for k, name in enumerate(languages):
        own = lang == name
        next_symbol, n = digits[3][own], times[own]
        chance = np.full((1, width), 1 / width)
        for order, context in enumerate((np.zeros(own.sum(), int), digits[2][own],
                                         digits[1][own] * width + digits[2][own],
                                         np.searchsorted(long_contexts, contexts[own]))):
            rows = (1, width, width * width, len(long_contexts))[order]
            count = np.bincount(context * width + next_symbol, n, rows * width).reshape(rows, width)
            shorter = chance[np.zeros(rows, int) if order < 2 else np.arange(rows) % width if order == 2
                             else long_contexts % (width * width)]
            total, new = count.sum(1, keepdims=True), (count > 0).sum(1, keepdims=True)
            escaped = np.where(new > 0, new / np.maximum(total + new, 1), 1.0)
            chance = np.where(count > 0, count / np.maximum(total + new, 1), escaped * shorter)
            if order == 2:
                bits[:rows * width, k] = -np.log2(chance).ravel()
        bits[width ** 3:, k] = -np.log2(chance).ravel()
    to_seen = np.where(np.isin(SYMBOL, seen), np.searchsorted(seen, SYMBOL), 0)
    return ContextTrees(languages, to_seen, width, node, bits)


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> ContextTrees:
    """Learn from about TEXTS_PER_LANGUAGE whole texts of each language; null languages and texts are left out."""
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where(
        "lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}  # one row for each language
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1e6
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, TEXTS_PER_LANGUAGE / n)]) if sizes else None
    if share is None:
        return build_trees(np.zeros(0, object), np.zeros(0, np.int64), np.zeros(0))
    found = _counts(rows.where(draw < share[F.col("lang")])).toPandas()
    return build_trees(found["lang"].to_numpy(object), found["run"].to_numpy(np.int64), found["times"].to_numpy(float))


def code_lengths(trees: ContextTrees, texts: pa.Array) -> np.ndarray:
    """Bits that each text takes under each language."""
    out = [np.zeros((0, len(trees.languages)))]
    for _, data, at in text_slices(texts):
        runs = _runs(trees.symbol[data], at, trees.width)
        bits = trees.bits[trees.node[runs // trees.width] * trees.width + runs % trees.width]
        total = np.zeros((len(at) - 1, len(trees.languages)))
        full = np.flatnonzero(np.diff(at))
        if len(full):
            total[full] = np.add.reduceat(bits, at[:-1][full], axis=0, dtype=np.float64)
        out.append(total)
    return np.concatenate(out)


def has_letter(text: str) -> Column:
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def with_language(docs: DataFrame, trees: ContextTrees, text_col: str = "text") -> DataFrame:
    """Replace the text by ``lang_pred`` and ``score``.

    ``score`` is the probability of the language given the text if all are
    equally likely before. Null texts and texts without a letter are ``und``
    with score 0, as is every text if no language was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)
    own = [c for c in docs.columns if c not in (text_col, "lang_pred", "score")]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            lengths = code_lengths(known, batch.column(len(own)))
            best, names = np.zeros(len(lengths), int), np.array([*known.languages, UNKNOWN], object)
            score = np.zeros(len(lengths))
            if known.languages:
                best = lengths.argmin(1)
                score = 1 / np.exp2(np.maximum(lengths.min(1, keepdims=True) - lengths, -500)).sum(1)
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(own)], batch.column(len(own) + 1),
                                              pa.array(names[best], pa.string()), pa.array(score)],
                                             [*own, "_letter", "lang_pred", "score"])

    kinds = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in own)
    found = docs.select(*own, F.col(text_col), has_letter(text_col).alias("_letter")).mapInArrow(
        predict, kinds + "_letter boolean, lang_pred string, score double")
    return found.select(*own, F.when(F.col("_letter"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
                        F.when(F.col("_letter"), F.col("score")).otherwise(0.0).alias("score"))
