"""Near-duplicate documents: an n-gram Jaccard join over banded MinHash signatures.

A text's features are its runs of five words (all its words if it has fewer).
Each tree gives a text a label made of a few MinHash values, and texts that
share a label in some tree are candidates. A label has as many values as
possible while pairs at the similarity threshold are still found with the target
recall. Every candidate pair is then verified on the complete feature sets.

Equal texts are one text from the start, so a group of copies of any size costs
one row. Candidates that hang together form a group; a large group is verified
in pairs of blocks, and only counts and group labels leave a block, never pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relfeat.llm.components import connected_components
from relfeat.llm.words import gram_hashes, mix, split_words, text_slices
from relfeat.session import checkpoint_root

SHINGLE_WORDS = 5
SIMILARITY = 0.8
TREES = 24
DEEPEST = 12
RECALL = 0.9999
# Texts on each side of a verification; larger groups are cut into blocks of about this size.
BLOCK_TEXTS = 512
# Features compared at once, which bounds the memory of a verification.
FEATURES_AT_ONCE = 4096


def prefix_depth(similarity: float = SIMILARITY, trees: int = TREES, deepest: int = DEEPEST,
                 recall: float = RECALL) -> int:
    """The longest prefix by which the forest finds pairs of that similarity with the recall."""
    depth = deepest
    while depth > 1 and 1 - (1 - similarity ** depth) ** trees < recall:
        depth -= 1
    return depth


def shingle_hashes(data: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``size`` words; also return where each text's hashes begin."""
    words = split_words(data, at)
    count = np.diff(words.first)
    hashes, real = gram_hashes(words, size)
    for text in np.flatnonzero((count > 0) & (count < size)):
        low, high = words.first[text], words.first[text + 1]
        total = np.full(1, high - low, np.uint64)
        for k in range(low, high):
            total = mix(total + words.hashes[k:k + 1])
        hashes[low], real[low] = total[0], True
    return hashes[real], np.concatenate([[0], np.cumsum(real)])[words.first]


def forest_labels(texts: pa.Array, size: int, trees: int, depth: int) -> Iterator[list[int] | None]:
    """Yield each text's prefix label in every tree, or None for a text without words."""
    random = np.random.default_rng(7_919)
    flips, factors = random.integers(1, 2**32, (2, trees * depth), dtype=np.uint32)
    for _, data, at in text_slices(texts):
        hashes, first = shingle_hashes(data, at, size)
        full = np.diff(first) > 0
        labels = np.zeros((int(full.sum()), trees), np.uint64)
        if len(labels):
            short, starts = hashes.astype(np.uint32), first[:-1][full]
            for k in range(trees * depth):
                lowest = np.minimum.reduceat((short ^ flips[k]) * (factors[k] | np.uint32(1)), starts)
                labels[:, k // depth] = mix(labels[:, k // depth] + lowest)
        found = iter(labels.view(np.int64).tolist())
        yield from (next(found) if has else None for has in full)


def _texts(docs: DataFrame, id_col: str, text_col: str, size: int, trees: int, depth: int) -> DataFrame:
    """One stored row for each different text with words: its digest, copies, smallest id and labels."""
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array(forest_labels(batch.column(2), size, trees, depth), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), found], ["id", "digest", "labels"])

    rows = docs.select(F.col(id_col).alias("id"), F.md5(text_col).alias("digest"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    labelled = rows.where("text is not null").mapInArrow(label, f"id {kind}, digest string, labels array<bigint>")
    return (labelled.where("labels is not null").groupBy("digest")
            .agg(F.min("id").alias("first_id"), F.count("*").alias("copies"), F.first("labels").alias("labels"))
            .withColumn("node", F.monotonically_increasing_id()).checkpoint())


def _candidate_groups(texts: DataFrame) -> DataFrame:
    """Groups (``node``, ``root``) of texts that hang together by shared prefixes."""
    leaves = texts.select("node", F.posexplode("labels").alias("tree", "label"))
    shared = leaves.groupBy("tree", "label").agg(F.min("node").alias("low"), F.count("*").alias("n")).where("n > 1")
    edges = leaves.join(shared, ["tree", "label"]).where("node <> low")
    return connected_components(edges.selectExpr("node as a", "low as b"))


def verify_group(texts: pd.DataFrame, size: int, similarity: float, across: bool) -> pd.DataFrame:
    """Compare texts by their features: all with all, or ``across`` the two blocks only.

    ``texts`` has ``node``, ``block``, ``copies`` and ``text``. Returns for each
    node how many documents it is linked to here, and the smallest node it
    hangs together with.
    """
    texts = texts.drop_duplicates("node").sort_values("node", ignore_index=True)
    n, features, owner = len(texts), [], []
    row = 0
    for _, data, at in text_slices(pa.array(texts["text"], pa.string())):
        hashes, first = shingle_hashes(data, at, size)
        for low, high in zip(first[:-1], first[1:], strict=True):
            features.append(np.unique(hashes[low:high]))
            owner.append(np.full(len(features[-1]), row))
            row += 1
    sizes = np.array([len(x) for x in features])
    _, place, count = np.unique(np.concatenate(features), return_inverse=True, return_counts=True)
    owners, common = np.concatenate(owner), np.cumsum(count > 1) - 1
    keep = count[place] > 1
    owners, place = owners[keep], common[place[keep]]
    order = np.argsort(place, kind="stable")
    owners, place = owners[order], place[order]
    both = np.zeros((n, n), np.float32)
    for low in range(0, int(place[-1]) + 1 if len(place) else 0, FEATURES_AT_ONCE):
        a, b = np.searchsorted(place, (low, low + FEATURES_AT_ONCE))
        has = np.zeros((n, min(FEATURES_AT_ONCE, int(place[-1]) + 1 - low)), np.float32)
        has[owners[a:b], place[a:b] - low] = 1
        both += has @ has.T
    near = both >= similarity * (sizes[:, None] + sizes[None, :] - both) - 1e-6
    block = texts["block"].to_numpy()
    if across:
        near &= block[:, None] != block[None, :]
    np.fill_diagonal(near, False)
    links = near @ texts["copies"].to_numpy()
    np.fill_diagonal(near, True)
    root = np.arange(n)
    while True:
        lower = np.where(near, root, n).min(axis=1)
        if (lower == root).all():
            break
        root = lower
    return pd.DataFrame({"node": texts["node"], "root": texts["node"].to_numpy()[root], "links": links})


def _verified(docs: DataFrame, texts: DataFrame, groups: DataFrame, id_col: str, text_col: str,
              size: int, similarity: float) -> DataFrame:
    sizes = groups.groupBy("root").agg(F.ceil(F.count("*") / BLOCK_TEXTS).cast("int").alias("blocks"))
    members = (texts.select("node", "digest", "first_id", "copies").join(groups, "node").join(sizes, "root")
               .checkpoint())
    # The id is part of the key, so that copies of one text do not meet in one task.
    own = docs.select(F.col(id_col).alias("id"), F.md5(text_col).alias("_digest"), F.col(text_col).alias("text"))
    found = members.join(own, (F.col("digest") == F.col("_digest")) & F.col("first_id").eqNullSafe(F.col("id")))
    placed = (found.withColumn("block", F.expr("cast(pmod(xxhash64(node), blocks) as int)"))
              .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
              .selectExpr("root", "least(block, other) as i", "greatest(block, other) as j",
                          "node", "block", "copies", "text"))

    def verify(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        return verify_group(group, size, similarity, across=key[1] != key[2])

    return (placed.groupBy("root", "i", "j")
            .applyInPandas(verify, "node bigint, root bigint, links bigint").checkpoint())


def duplicate_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    size: int = SHINGLE_WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """Classes of near-duplicate texts, one row for each different text that has words.

    Returns ``digest`` (MD5 of the text), ``first_id`` (smallest id of its
    copies), ``copies``, ``links`` (other documents at least as similar as
    ``similarity``, copies included), ``class_id`` (smallest id of the texts
    that hang together by such links) and ``is_first`` (true for one text of
    each class). Null, empty and wordless texts are not in the result; a table
    without texts gives an empty one. Rows may repeat and ids may be null.
    """
    checkpoint_root(docs.sparkSession)
    texts = _texts(docs, id_col, text_col, size, TREES, prefix_depth(similarity))
    checked = _verified(docs, texts, _candidate_groups(texts), id_col, text_col, size, similarity)
    links = checked.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(checked.selectExpr("node as a", "root as b"))
    classed = (texts.select("node", "digest", "first_id", "copies").join(links, "node", "left")
               .join(roots, "node", "left")
               .select("digest", "first_id", "copies", "node", F.coalesce("root", "node").alias("root"),
                       (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")).checkpoint())
    first = classed.groupBy("root").agg(F.min(F.struct(F.col("first_id").isNull(), "first_id", "node")).alias("low"))
    return (classed.join(first, "root")
            .select("digest", "first_id", "copies", "links", F.col("low.first_id").alias("class_id"),
                    (F.col("node") == F.col("low.node")).alias("is_first")))


def with_duplicate_class(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add ``class_id`` and ``links`` to every row; a text without words is its own class with no link."""
    found = duplicate_texts(docs, id_col, text_col).select(
        F.col("digest").alias("_digest"), F.col("class_id").alias("_class"), F.col("links").alias("_links")).checkpoint()
    own = [c for c in docs.columns if c not in ("class_id", "links")]
    # The digest is a column of its own, so that a text nobody asks for is not shuffled.
    return docs.withColumn("_own", F.md5(text_col)).join(found, F.col("_own") == F.col("_digest"), "left").select(
        *own, F.when(F.col("_digest").isNull(), F.col(id_col)).otherwise(F.col("_class")).alias("class_id"),
        F.coalesce("_links", F.lit(0)).alias("links"))


def keep_one_of_each_class(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep one document of each class of near duplicates, and every text without words."""
    found = duplicate_texts(docs, id_col, text_col)
    first = found.where("is_first").select(F.col("digest").alias("_digest"), F.col("first_id").alias("_first")).checkpoint()
    keyed = docs.withColumn("_own", F.md5(text_col))
    kept = keyed.join(first, (F.col("_own") == F.col("_digest")) & F.col(id_col).eqNullSafe(F.col("_first")))
    wordless = keyed.where(F.coalesce(~F.col(text_col).rlike(r"[0-9A-Za-z\x{80}-\x{10FFFF}]"), F.lit(True)))
    return kept.dropDuplicates(["_own", id_col]).select(*docs.columns).union(wordless.select(*docs.columns))
