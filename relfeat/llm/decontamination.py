"""Benchmark decontamination by winnowing.

Of each run of consecutive word k-grams the one with the smallest hash is kept
as a fingerprint. Two texts that share a span of ``WINDOW_WORDS`` words keep
the same fingerprint inside it, so joining fingerprints finds every such span.
A hit is then extended word by word, which settles the exact shared words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relfeat.llm.columns import carried
from relfeat.llm.words import ABSENT, Words, gram_hashes, mix, plain_words, split_words, text_slices
from relfeat.session import checkpoint_root

WINDOW_WORDS = 13
GRAM_WORDS = 5
# Share of a document's words inside benchmark windows from which it counts as contaminated.
CONTAMINATED_SHARE = 0.05
# Size of the filter of benchmark fingerprints that every task receives (4 MB, whatever the benchmark's size).
FILTER_BITS = 1 << 25

RESULTS = ("n_words", "n_hit", "item_ids", "contaminated")
PRINT = "struct<hash:bigint,span:int,gram:int,before:int,at:int,context:string>"


def _sliding(values: np.ndarray, width: int, pick: np.ufunc, fill: np.uint64) -> np.ndarray:
    """``pick`` over each run of ``width`` values, by doubling."""
    out, done = values, 1
    while done < width:
        step = min(done, width - done)
        out = pick(out, np.concatenate([out[step:], np.full(min(step, len(out)), fill)])[:len(out)])
        done += step
    return out


def winnow(words: Words, span: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of the k-grams that are smallest in a window of a ``span`` of words."""
    hashes, real = gram_hashes(words, gram)
    hashes = np.where(real, np.minimum(mix(hashes + np.uint64(span)), ABSENT - np.uint64(1)), ABSENT)
    width = span - gram + 1
    lowest = _sliding(hashes, width, np.minimum, ABSENT)
    # A k-gram is kept if it equals the minimum of some window that holds it.
    highest = _sliding(np.concatenate([np.zeros(width - 1, np.uint64), lowest]), width, np.maximum, np.uint64(0))
    kept = np.flatnonzero(real & (hashes == highest[:len(hashes)]))
    return kept, hashes[kept]


def _prints(words: Words, spans: list[tuple[int, int]], known: np.ndarray | None) -> list[list[dict]]:
    """Each text's fingerprints with the words around them; ``known`` leaves out those no item can have."""
    out: list[list[dict]] = [[] for _ in range(len(words.first) - 1)]
    for span, gram in spans:
        kept, hashes = winnow(words, span, gram)
        if known is not None:
            slot = hashes & np.uint64(FILTER_BITS - 1)
            may = known[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1
            kept, hashes = kept[may > 0], hashes[may > 0]
        texts = np.searchsorted(words.first, kept, "right") - 1
        for at, value, text in zip(kept.tolist(), hashes.view(np.int64).tolist(), texts.tolist(), strict=True):
            low = max(int(words.first[text]), at - (span - gram))
            high = min(int(words.first[text + 1]), at + span)
            raw = words.data[words.start[low]:words.end[high - 1]].tobytes()
            out[text].append({"hash": value, "span": span, "gram": gram, "before": at - low,
                              "at": at - int(words.first[text]), "context": raw.decode("utf-8", "replace")})
    return out


def _scan(frame: DataFrame, text_col: str, spans: list[tuple[int, int]] | None, known: np.ndarray | None) -> DataFrame:
    """Replace the text by ``n_words`` and ``prints``. Without ``spans``, each text is an item with its own."""
    shared = None if known is None else frame.sparkSession.sparkContext.broadcast(known)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.schema.names
            counts, prints = [], []
            for _, data, at in text_slices(batch.column(names.index(text_col))):
                words = split_words(data, at)
                size = np.diff(words.first)
                counts.append(size)
                if spans is not None:
                    prints += _prints(words, spans, shared.value if shared else None)
                    continue
                found = _prints(words, [(WINDOW_WORDS, GRAM_WORDS)], None)
                short = {n: _prints(words, [(n, n)], None) for n in {int(n) for n in size if 0 < n < WINDOW_WORDS}}
                prints += [short[n][k] if n in short else found[k] for k, n in enumerate(size.tolist())]
            rest = [n for n in names if n != text_col]
            kind = pa.list_(pa.struct([("hash", pa.int64()), *((n, pa.int32()) for n in ("span", "gram", "before", "at")),
                                       ("context", pa.string())]))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(names.index(n)) for n in rest), pa.array(np.concatenate(counts or [[]]), pa.int64()),
                 pa.array(prints, kind)], [*rest, "n_words", "prints"])

    rest = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in frame.schema if f.name != text_col)
    return frame.mapInArrow(scan, f"{rest}, n_words bigint, prints array<{PRINT}>")


def _filter(spark: SparkSession, prints: DataFrame) -> np.ndarray:
    """A bit for each fingerprint's slot. At most FILTER_BITS / 64 rows reach the driver."""
    slots = prints.select((F.col("hash").bitwiseAND(F.lit(FILTER_BITS - 1))).alias("slot"))
    parts = slots.groupBy(F.expr("cast(slot div 64 as int)").alias("part")).agg(
        F.expr("bit_or(shiftleft(1L, cast(slot % 64 as int)))").alias("bits")).toPandas()
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[parts["part"].to_numpy(int)] = parts["bits"].to_numpy(np.int64)
    return bits.view(np.uint8)


def _extended(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Extend each joined fingerprint to both sides while the words agree; keep spans that are long enough."""
    for pairs in batches:
        rows = []
        for p in pairs.itertuples(index=False):
            own, item = plain_words(p.context.encode()), plain_words(p.item_context.encode())
            own, item = [w for w in own if w], [w for w in item if w]
            a, b, n = p.before, p.item_before, p.gram
            if own[a:a + n] != item[b:b + n]:
                continue
            left = 0
            while left < min(a, b) and own[a - left - 1] == item[b - left - 1]:
                left += 1
            while a + n < len(own) and b + n < len(item) and own[a + n] == item[b + n]:
                n += 1
            if left + n >= p.span:
                rows.append((p.row, p.item, p.at - left, p.at + n))
        yield pd.DataFrame(rows, columns=["row", "item", "low", "high"])


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id: str = "item_id",
                      item_text: str = "text") -> DataFrame:
    """Measure how much of each document lies inside benchmark passages.

    A passage is any ``WINDOW_WORDS`` consecutive words of an item, or a whole
    shorter item. Returns the columns of ``docs`` but the text, row by row,
    with ``n_words``, ``n_hit`` (words inside a passage), ``item_ids`` (items
    with a passage here, sorted as strings) and ``contaminated`` (at least
    ``CONTAMINATED_SHARE`` of the words are hit); columns of these names are replaced. Null, empty and wordless
    texts have no words and no hits, on either side; rows and ids may repeat
    or be null.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    named = benchmark.select(F.col(item_id).cast("string").alias("item_id"), F.col(item_text).alias("text")).where(
        "text is not null").withColumn("item", F.md5("text"))
    items = _scan(named.select("item", "text").distinct(), "text", None, None).select(
        "item", F.explode("prints").alias("p")).select("item", "p.*").checkpoint()
    spans = [(r.span, r.gram) for r in items.select("span", "gram").distinct().collect()]  # at most WINDOW_WORDS rows
    own, back = carried(docs, (text_col, *RESULTS))
    keyed = docs.select(F.monotonically_increasing_id().alias("_row"), *own, F.col(text_col).alias("text"))
    scanned = _scan(keyed, "text", spans, _filter(spark, items)).checkpoint()

    hits = scanned.select(F.col("_row").alias("row"), F.explode("prints").alias("p")).select("row", "p.*")
    sides = items.select(F.col("hash").alias("_hash"), "item", F.col("before").alias("item_before"),
                         F.col("context").alias("item_context")).distinct()
    found = (hits.join(sides, F.col("hash") == F.col("_hash"))
             .select("row", "item", "at", "before", "gram", "span", "context", "item_before", "item_context")
             .mapInPandas(_extended, "row bigint, item string, low bigint, high bigint").distinct().checkpoint())
    # Words covered by overlapping spans count once: each span adds what lies past the spans before it.
    covered = found.select("row", "low", "high").distinct().selectExpr(
        "row", "high", "greatest(low, coalesce(max(high) over (partition by row order by low, high "
        "rows between unbounded preceding and 1 preceding), 0)) as low")
    words = covered.groupBy("row").agg(F.sum(F.greatest(F.col("high") - F.col("low"), F.lit(0))).alias("_hit"))
    ids = (found.select("row", "item").distinct().join(named.select("item", "item_id").distinct(), "item")
           .groupBy("row").agg(F.sort_array(F.collect_set("item_id")).alias("_items")))
    both = words.join(ids, "row", "left")
    return (scanned.join(both, F.col("_row") == F.col("row"), "left")
            .select(*back, "n_words", F.coalesce("_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("_items", F.array().cast("array<string>")).alias("item_ids"))
            .withColumn("contaminated", F.expr(f"n_hit > 0 and n_hit >= {CONTAMINATED_SHARE}D * n_words")))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """Drop the documents that :func:`benchmark_overlap` calls contaminated; keep all other rows as they are."""
    keys = docs.select(F.md5(text_col).alias("_digest"), text_col)
    bad = benchmark_overlap(keys, benchmark, text_col).where("contaminated").select("_digest").distinct().checkpoint()
    return docs.join(bad, F.md5(docs[text_col]) == bad["_digest"], "left_anti")
