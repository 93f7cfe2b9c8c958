"""The strongest collocations of each language: phrases of two or three words that keep together.

A phrase that occurs ``a`` times is cut into a first part that occurs ``l`` times
and a rest that occurs ``r`` times; its score is a million times ``a * a / (l * r)``
at the cut where that is lowest.

Phrases grow best first. No phrase is more frequent than the pair that begins it,
so that pair's share among the occurrences of its first word is a bound on every longer
phrase's score. Only pairs whose bound reaches the present level are grown, and
the level falls until as many phrases as asked for, ties included, have survived
above it; nothing below can then change the result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from relfeat.session import checkpoint_root

TOP = 2000
LEAST = 10
# A phrase gives way to a longer one that makes up this share of its occurrences, in hundredths.
ABSORBED = 50
SCALE = 1_000_000
# The first level lets this many times the wanted phrases in; each further round takes as many times more.
WIDER = 2, 8
# Words a task counts before it hands on the sums.
WORDS_AT_ONCE = 1 << 20
# Cells of the table that tells tasks which pairs to grow; its size does not depend on the corpus.
CELLS = 1 << 26
SEED = 42

_ENDS = b".,;:!?\n\x0b\x0c\r"
_UPPER = bytes(range(65, 91))
_FOLD = bytes.maketrans(_UPPER + _ENDS + b"\t", _UPPER.lower() + b"." * len(_ENDS) + b" ")

Held = tuple[str, np.ndarray, list[bytes]]


def _windows(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[Held]:
    """Yield (language, word numbers, words) of texts with ``size`` words; number 0 stands where a phrase must end."""
    def numbered() -> dict[bytes, int]:
        return defaultdict(count(1).__next__, {b".": 0})

    held, names, held_words = defaultdict(list), numbered(), 0
    for batch in batches:
        for lang, text in zip(batch.column(0), batch.column(1), strict=True):
            words = [*(text.as_py() or "").encode().translate(_FOLD).replace(b".", b" . ").split(), b"."]
            held[lang.as_py()].append(np.fromiter(map(names.__getitem__, words), np.int64, len(words)))
            held_words += len(words)
            if held_words >= size:
                yield from ((lang, np.concatenate(parts), list(names)) for lang, parts in held.items())
                held, names, held_words = defaultdict(list), numbered(), 0
    yield from ((lang, np.concatenate(parts), list(names)) for lang, parts in held.items())


def _phrases(lang: str, names: pa.Array, parts: list[np.ndarray], counts: np.ndarray) -> pa.RecordBatch:
    joined = pc.binary_join_element_wise(*[names.take(pa.array(p)) for p in parts], " ") if len(parts) > 1 else names.take(pa.array(parts[0]))
    return pa.RecordBatch.from_arrays([pa.array([lang] * len(joined), pa.string()), joined, pa.array(counts, pa.int64())],
                                      ["lang", "phrase", "n"])


def _count_short(held: Held) -> Iterator[pa.RecordBatch]:
    """Single words and pairs; a row without a phrase has the number of all words."""
    lang, at, words = held
    names, single = pa.array(words, pa.string()), np.bincount(at)
    single[0] = 0
    yield pa.RecordBatch.from_arrays([pa.array([lang]), pa.array([None], pa.string()), pa.array([int(single.sum())], pa.int64())],
                                     ["lang", "phrase", "n"])
    used = np.flatnonzero(single)
    yield _phrases(lang, names, [used], single[used])
    codes, counts = np.unique((at[:-1] << 32 | at[1:])[(at[:-1] > 0) & (at[1:] > 0)], return_counts=True)
    yield _phrases(lang, names, [codes >> 32, codes & (2**32 - 1)], counts)


def _count_triples(held: Held, grown: np.ndarray, strong: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Runs of three words whose first pair is to be grown or whose last pair is strong itself."""
    lang, at, words = held
    own = np.uint64(xxh64_intdigest(lang.encode(), SEED))
    hashes = np.fromiter((xxh64_intdigest(w, SEED) for w in words), np.uint64, len(words))[at]
    cell = (own ^ (hashes[:-1] << np.uint64(1)) ^ hashes[1:]) & np.uint64(CELLS - 1)
    begin = np.flatnonzero((at[:-2] > 0) & (at[1:-1] > 0) & (at[2:] > 0) & (_holds(grown, cell[:-1]) | _holds(strong, cell[1:])))
    pairs, pair = np.unique(at[begin] << 32 | at[begin + 1], return_inverse=True)
    codes, counts = np.unique(pair.astype(np.int64) << 32 | at[begin + 2], return_counts=True)
    first = pairs[codes >> 32]
    yield _phrases(lang, pa.array(words, pa.string()), [first >> 32, first & (2**32 - 1), codes & (2**32 - 1)], counts)


def _holds(table: np.ndarray, cell: np.ndarray) -> np.ndarray:
    return (table[cell >> np.uint64(6)] >> (cell & np.uint64(63))) & np.uint64(1) > 0


def _summed(texts: DataFrame, tally: Callable[[Held], Iterator[pa.RecordBatch]]) -> DataFrame:
    size = WORDS_AT_ONCE

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in _windows(batches, size):
            yield from tally(held)

    return texts.mapInArrow(run, "lang string, phrase string, n bigint").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _table(pairs: DataFrame) -> np.ndarray:
    """A bit for each pair, in a table of fixed size; other pairs may share a bit, and are sorted out after counting."""
    cell = F.xxhash64("lang").bitwiseXOR(F.shiftleft(F.xxhash64("first"), 1)).bitwiseXOR(F.xxhash64("last")).bitwiseAND(F.lit(CELLS - 1))
    bits = pairs.select(cell.alias("cell")).groupBy(F.expr("cell div 64").alias("at")).agg(
        F.expr("bit_or(shiftleft(1L, cast(cell % 64 as int)))").alias("bits")).toArrow()
    table = np.zeros(CELLS // 64, np.uint64)
    table[bits["at"].to_numpy()] = bits["bits"].to_numpy().view(np.uint64)
    return table


def score(a: str, left: str, right: str) -> Column:
    """``SCALE * a * a / (left * right)`` without its fraction, exact up to 10**15 occurrences."""
    wide = "cast({} as decimal(19,0))".format
    return F.expr(f"({wide(a)} * {wide(a)} * {SCALE}) div ({wide(left)} * {wide(right)})")


def _levels(pairs: DataFrame, wanted: int) -> DataFrame:
    """For each language the highest score that ``wanted`` pairs reach, 0 if there are fewer."""
    each = pairs.groupBy("lang", "score").agg(F.count("*").alias("n"))
    reached = each.withColumn("n", F.sum("n").over(Window.partitionBy("lang").orderBy(F.desc("score"))))
    return reached.groupBy("lang").agg(F.coalesce(F.max(F.when(F.col("n") >= wanted, F.col("score"))), F.lit(0)).alias("level"))


def _scored_triples(counted: DataFrame, known: DataFrame) -> DataFrame:
    """Triples with their weaker cut; parts are at least as frequent as the whole, so ``known`` has them all."""
    words = F.split("phrase", " ")
    parts = {"l1": words[0], "r1": F.concat_ws(" ", words[1], words[2]), "l2": F.concat_ws(" ", words[0], words[1]), "r2": words[2]}
    found = counted.withColumnRenamed("n", "a")
    for name, part in parts.items():
        found = found.withColumn("_part", part).join(
            known.select("lang", F.col("phrase").alias("_part"), F.col("n").alias(name)), ["lang", "_part"]).drop("_part")
    found = found.withColumn("s1", score("a", "l1", "r1")).withColumn("s2", score("a", "l2", "r2"))
    first = F.col("s1") <= F.col("s2")
    return found.select("lang", "phrase", "a", *[F.when(first, F.col(f"{c}1")).otherwise(F.col(f"{c}2")).alias(n)
                                                 for c, n in (("l", "l"), ("r", "r"), ("s", "score"))])


def strongest_collocations(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", top: int = TOP,
                           least: int = LEAST) -> DataFrame:
    """The first ``top`` phrases of each language by score, then frequency, then spelling.

    Words end at spaces and tabs, phrases at ``.,;:!?`` and line ends; A-Z count
    as a-z. Candidates occur ``least`` times or more, overlaps included, and
    give way to a longer candidate with half of their occurrences. Returns ``lang`` (null: ``und``),
    ``rank`` from 1, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language) and
    ``score``. Null and empty texts hold no words; a table without phrases gives no rows.
    Repeated rows count each time, and other columns are not looked at.
    """
    checkpoint_root(docs.sparkSession)
    context = docs.sparkSession.sparkContext
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).cast("string").alias("text"))
    known = _summed(texts, _count_short).where(f"n >= {least} or phrase is null").checkpoint()
    words = known.where("instr(phrase, ' ') = 0")
    pairs = (known.where("instr(phrase, ' ') > 0").withColumnRenamed("n", "a")
             .withColumn("first", F.substring_index("phrase", " ", 1)).withColumn("last", F.substring_index("phrase", " ", -1))
             .join(words.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
             .join(words.select("lang", F.col("phrase").alias("last"), F.col("n").alias("r")), ["lang", "last"])
             .withColumn("score", score("a", "l", "r")).withColumn("bound", F.expr(f"cast(a as decimal(19,0)) * {SCALE} div l"))
             .checkpoint())
    wanted, settled, open_pairs = top * WIDER[0], None, pairs
    while True:
        levels = _levels(open_pairs, wanted).checkpoint()
        near = open_pairs.join(levels, "lang")
        strong = near.where("score >= level").checkpoint()
        tables = context.broadcast((_table(near.where("bound >= level")), _table(strong)))
        triples = _scored_triples(_summed(
            texts, lambda held, tables=tables: _count_triples(held, *tables.value)).where(f"n >= {least}"), known).checkpoint()
        inside = F.split("phrase", " ")
        longer = (triples.select("lang", "a", F.explode(F.array(F.concat_ws(" ", inside[0], inside[1]), F.concat_ws(" ", inside[1], inside[2]))).alias("phrase"))
                  .groupBy("lang", "phrase").agg(F.max("a").alias("most")))
        columns = ["lang", "phrase", "a", "l", "r", "score"]
        alive = (strong.join(longer, ["lang", "phrase"], "left").where(f"most is null or 100 * most < {ABSORBED} * a").select(*columns)
                 .union(triples.join(levels, "lang").where("score >= level").select(*columns))).checkpoint()
        done = (levels.join(alive.groupBy("lang").agg(F.count("*").alias("n")), "lang", "left")
                .where(f"level = 0 or n >= {top}").select("lang").checkpoint())
        found = alive.join(done, "lang", "left_semi")
        settled = found if settled is None else settled.union(found)
        open_pairs = open_pairs.join(done, "lang", "left_anti").checkpoint()
        if open_pairs.isEmpty():
            break
        wanted *= WIDER[1]
    totals = known.where("phrase is null").select("lang", "n")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = settled.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
