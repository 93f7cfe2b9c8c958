"""Near duplicates by SimHash fingerprints that differ in at most two bits.

A fingerprint has 64 bits, so two of them that differ in two bits or fewer agree
in one half but for at most one bit. Each fingerprint is filed under both halves,
once for each bit left out; fingerprints filed under one variant are candidates,
and their distance is verified. Variants that very many fingerprints share are
not paired: there, fingerprints are linked through the values one bit away from
them, which two fingerprints share exactly if they differ in two bits or fewer.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from relfeat.llm.components import connected_components
from relfeat.session import checkpoint_root

SHINGLE_WORDS = 3
SEED = 42
DISTANCE = 2
# Variants shared by more fingerprints than this are linked without pairs.
CROWDED = 32
# Hashes whose bits are counted at once.
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """The bits that are set in more than half of the hashes of all runs of ``size`` words.

    Words end at white space, and A-Z count as a-z. A text of fewer words is one
    run; without words the fingerprint is 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, size = b" ".join(words), min(size, len(words))
    ends = np.fromiter(accumulate(len(w) + 1 for w in words), np.int64, len(words)) - 1
    starts = np.concatenate([[0], ends[:len(words) - size] + 1])
    runs = map(slice, starts.tolist(), ends[size - 1:].tolist())
    hashes = np.fromiter(map(xxh64_intdigest, map(joined.__getitem__, runs), repeat(SEED)), "<u8", len(starts))
    ones = np.zeros(64, np.int64)
    for low in range(0, len(hashes), HASHES_AT_ONCE):
        octets = hashes[low:low + HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ids (``id``) and fingerprints (``print``, a signed 64-bit number) of all rows."""
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py()) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["id", "print"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(mark, f"id {rows.schema['id'].dataType.simpleString()}, print bigint")


def _bits(column: str, values: list[int]) -> Column:
    return F.array(*[F.lit(int(np.uint64(v).astype(np.int64))) for v in values]).alias(column)


def _variants(prints: DataFrame) -> DataFrame:
    """Each fingerprint under each half with one bit left out (``place`` tells which)."""
    low_half, masks = 2**32 - 1, []
    for bit in range(64):
        masks.append((low_half if bit < 32 else low_half << 32) & ~(1 << bit))
    return prints.select("print", F.posexplode(_bits("masks", masks)).alias("place", "mask")).select(
        "print", "place", F.col("print").bitwiseAND(F.col("mask")).alias("rest"))


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect all different fingerprints at most two bits apart.

    Every such pair is in the result or connected by other links in it. ``prints``
    has one row for each different value of ``print``.
    """
    filed = _variants(prints)
    shared = filed.groupBy("place", "rest").agg(F.count("*").alias("n")).where("n > 1").checkpoint()
    members = filed.join(shared, ["place", "rest"]).checkpoint()
    few = members.where(F.col("n") <= CROWDED).select("place", "rest", F.col("print").alias("a"))
    pairs = (few.join(few.withColumnRenamed("a", "b"), ["place", "rest"]).where("a < b")
             .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= DISTANCE).select("a", "b").distinct())
    crowd = members.where(F.col("n") > CROWDED).select("print").distinct()
    near = crowd.select(F.col("print").alias("a"), F.explode(_bits("flips", [0, *(1 << k for k in range(64))])).alias("flip")) \
        .select("a", F.col("a").bitwiseXOR(F.col("flip")).alias("value"))
    lowest = near.groupBy("value").agg(F.min("a").alias("b"), F.count("*").alias("n")).where("n > 1")
    return pairs.union(near.join(lowest, "value").where("a <> b").select("a", "b").distinct())


def near_duplicate_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint and component of every row: ``id_col``, ``fingerprint`` and ``component_id``.

    The fingerprint is written as 16 hexadecimal digits. Documents are linked if their fingerprints differ in at most two
    bits, and ``component_id`` is the smallest id that a document reaches by
    links, its own included. Null, empty and wordless texts have fingerprint 0 and are linked like any other.
    Rows may repeat; null ids count only where a component has no other. Other columns are not looked at.
    """
    checkpoint_root(docs.sparkSession)
    marked = with_fingerprint(docs, id_col, text_col).checkpoint()
    prints = marked.groupBy("print").agg(F.min("id").alias("first_id")).checkpoint()
    roots = connected_components(fingerprint_links(prints.select("print")))
    rooted = (prints.join(roots, F.col("print") == F.col("node"), "left")
              .select("print", "first_id", F.coalesce("root", "print").alias("root")).checkpoint())
    first = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(first, "root").select("print", "component_id").checkpoint()
    return marked.join(named, "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
