"""How the tokens of two tokenizers line up over a corpus.

Both tokenizers cut the same bytes. Where a token of each ends at one byte, the
two are linked, and a pair of token ids counts how often the corpus links it.

Of two linked tokens, one's bytes end with the other's, so the two vocabularies
alone tell all pairs that can occur: a few for each token, however large the
corpus. A minimal perfect hash gives each pair its place in a dense vector of
counts. Tasks add up a vector each, the vectors are summed as a tree, and a
second pass aligns the documents again and looks the counts up.

No token of either kind goes on over a space that follows another character, so
texts are cut there, and a task aligns each different piece of text once.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding

from relfeat.llm.token_counts import byte_of_character
from relfeat.llm.words import mix

# White space before a space, or a space at the end, belongs to the piece before it; most texts have neither.
UNEVEN = re.compile(r"\s | \Z")
PIECES = re.compile(r" ((?:[^ ]+|(?<=\s) | \Z)*)")
# How the byte-level BPE splits texts before it joins bytes: English clitics, letters, numbers and signs with a space before them, white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Different pieces that a task remembers before it starts anew.
REMEMBERED = 1 << 18
# Characters of text that are cut at once.
SLICE_CHARACTERS = 1 << 21
DEPTH = 4


class PairHash:
    """Places 0, 1, ... without gaps for a fixed set of 64-bit keys.

    Keys that alone hash to a cell of the first table have their place there,
    the others go on to the next, smaller table. Keys outside the set raise an error.
    """

    def __init__(self, keys: np.ndarray):
        self.keys, self.tables = np.zeros(len(keys), np.uint64), []
        left, placed = keys.astype(np.uint64), 0
        while len(left):
            table = np.full(2 * len(left), -1, np.int32)
            cell = self._cells(left, len(self.tables), len(table))
            alone = np.bincount(cell, minlength=len(table))[cell] == 1
            table[cell[alone]] = np.arange(placed, placed + alone.sum())
            self.keys[table[cell[alone]]] = left[alone]
            left, placed = left[~alone], placed + int(alone.sum())
            self.tables.append(table)

    @staticmethod
    def _cells(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys * np.uint64(2 * level + 1) + np.uint64(level)) % np.uint64(size)).astype(np.int64)

    def places(self, keys: np.ndarray) -> np.ndarray:
        found, left = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, table in enumerate(self.tables):
            found[left] = table[self._cells(keys[left], level, len(table))]
            left = left[found[left] < 0]
        if len(left) or (self.keys[found] != keys).any():
            raise KeyError("a pair of tokens that the vocabularies rule out")
        return found


class Aligned(NamedTuple):
    """Pieces of text under both tokenizers. A piece that a tokenizer changes has no tokens."""
    n_a: np.ndarray      # tokens of each piece
    n_b: np.ndarray
    n_links: np.ndarray
    pairs: np.ndarray    # linked ids of all pieces in order, the first in the upper 32 bits
    groups: pa.Array     # ids between common ends, for each piece: a1,a2|b1;a3|b2,b3;


class Tokenizers:
    """A byte-level BPE (``a``) and a piece BPE that puts a space before the text (``b``), by their files' contents."""

    def __init__(self, a_file: bytes, b_file: bytes):
        byte_of, model = byte_of_character(), json.loads(a_file)["model"]
        self.a_bytes = [b""] * (max(model["vocab"].values()) + 1)
        for name, n in model["vocab"].items():
            self.a_bytes[n] = bytes(byte_of.get(c, 0) for c in name)
        merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError("the ids of the byte-level BPE do not follow its merges")
        ranks = {self.a_bytes[n]: n for n in [*merged, *(model["vocab"][c] for c in byte_of)]}
        self.a, self.b = Encoding("a", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), SentencePieceProcessor(model_proto=b_file)
        self.b_bytes = [b"" if self.b.is_control(n) else bytes([int(name[3:5], 16)]) if self.b.is_byte(n)
                        else name.replace("▁", " ").encode() for n, name in enumerate(map(self.b.id_to_piece, range(self.b.vocab_size())))]
        self.a_size, self.b_size = (np.array([len(x) for x in side]) for side in (self.a_bytes, self.b_bytes))
        self.n_ids = max(len(self.a_bytes), len(self.b_bytes))
        self.written = pa.array([f"{n}{end}" for end in ",|;" for n in range(self.n_ids)])

    def possible_pairs(self) -> np.ndarray:
        """All pairs of ids of which one's bytes end with the other's."""
        with_a, with_b = defaultdict(list), defaultdict(list)
        for names, of in ((self.a_bytes, with_a), (self.b_bytes, with_b)):
            for n, name in enumerate(names):
                of[name].append(n)
        found = {a << 32 | b for a, name in enumerate(self.a_bytes) for k in range(len(name)) for b in with_b.get(name[k:], ())}
        found |= {a << 32 | b for b, name in enumerate(self.b_bytes) for k in range(len(name)) for a in with_a.get(name[k:], ())}
        return np.array(sorted(found), np.uint64)

    def align(self, even: list[str], uneven: list[str]) -> Aligned:
        """Align pieces of text, each with a space before it. Those that are empty or have white space at an end are ``uneven``."""
        pieces = even + uneven
        b_ids = self.b.encode(pieces, num_threads=1)
        texts = [" ".join(["", *even]), *(f" {p}" for p in uneven)]
        a = np.concatenate([self.a.encode_to_numpy(t) for t in texts]).astype(np.int64)
        b = np.fromiter(chain.from_iterable(b_ids), np.int64)
        n_b = np.fromiter(map(len, b_ids), np.int64, len(pieces))
        size = pc.binary_length(pa.array(pieces, pa.string())).to_numpy().astype(np.int64) + 1
        n_a = np.diff(np.searchsorted(np.cumsum(self.a_size[a]), np.cumsum(size), "right"), prepend=0)
        if b"".join(map(self.b_bytes.__getitem__, b.tolist())) != "".join(texts).encode():
            kept = np.array([b"".join(map(self.b_bytes.__getitem__, ids)) == f" {p}".encode() for p, ids in zip(pieces, b_ids, strict=True)])
            a, b = a[np.repeat(kept, n_a)], b[np.repeat(kept, n_b)]
            n_a, n_b = n_a * kept, n_b * kept
        # Both sides have the same bytes, so ends agree over all pieces at once.
        a_end, b_end = np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b])
        at = np.searchsorted(b_end, a_end)
        a_last = np.flatnonzero(b_end[at] == a_end) if len(b) else np.zeros(0, np.int64)
        b_last = at[a_last]
        # Written in order: the first ids of a group, then the second ones.
        a_group, b_group = np.searchsorted(a_last, np.arange(len(a))), np.searchsorted(b_last, np.arange(len(b)))
        tokens = np.zeros(len(a) + len(b), np.int64)
        a_mark, b_mark = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        a_mark[a_last], b_mark[b_last] = self.n_ids, 2 * self.n_ids
        tokens[np.arange(len(a)) + np.concatenate([[0], b_last + 1])[a_group]] = a + a_mark
        tokens[np.arange(len(b)) + a_last[b_group] + 1] = b + b_mark
        n_links = np.bincount(np.repeat(np.arange(len(pieces)), n_a)[a_last], minlength=len(pieces))
        return Aligned(n_a, n_b, n_links, (a[a_last] << 32 | b[b_last]).astype(np.uint64), _joined(self.written.take(pa.array(tokens)), n_a + n_b))


def _joined(parts: pa.Array, sizes: np.ndarray) -> pa.Array:
    """Join runs of ``sizes`` strings each."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), parts), "")


@lru_cache(maxsize=1)
def _loaded(a_file: bytes, b_file: bytes) -> Tokenizers:
    """Loading takes longer than many a task, so a worker keeps the tokenizers for its next one."""
    return Tokenizers(a_file, b_file)


def _cut_texts(texts: Iterable[str | None]) -> Iterator[list[list[str]]]:
    """Cut texts into pieces; yields some texts at a time, so that few pieces are held at once."""
    cut, size = [], 0
    for text in texts:
        spaced = f" {text or ''}"
        cut.append([] if not text else PIECES.findall(spaced) if UNEVEN.search(spaced) else text.split(" "))
        size += len(spaced)
        if size >= SLICE_CHARACTERS:
            yield cut
            cut, size = [], 0
    yield cut


class Remembered:
    """Numbers different pieces (0, 1, ...) and aligns each once."""

    def __init__(self, tokenizers: Tokenizers):
        self.tokenizers, self.numbers = tokenizers, {}

    def learn(self, cut: list[list[str]]) -> tuple[np.ndarray, Aligned]:
        """The pieces' numbers, and the alignment of those that are new, in the order of their numbers."""
        new = set(chain.from_iterable(cut)).difference(self.numbers)
        uneven = [p for p in new if not p or p != p.strip()]
        fresh = [*new.difference(uneven), *uneven]
        self.numbers.update(zip(fresh, range(len(self.numbers), len(self.numbers) + len(fresh)), strict=True))
        return np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(cut)), np.int64), self.tokenizers.align(fresh[:len(fresh) - len(uneven)], uneven)


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of runs of ``sizes`` values each."""
    until = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    ends = np.cumsum(sizes)
    return until[ends] - until[ends - sizes]


def align_tokens(docs: DataFrame, a_path: str, b_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align each text's tokens under two tokenizers and weigh the links by the whole corpus.

    ``a_path`` is a byte-level BPE in JSON, which gets a space before the text;
    ``b_path`` a piece model that adds this space itself. Returns for each row ``id_col``, the
    numbers of tokens ``n_a`` and ``n_b``, ``n_groups`` (spans between common
    ends), ``n_links``, ``n_best`` (links whose pair is the most frequent one of its second id,
    ties included), ``count_sum`` (the sum of the links' corpus counts) and
    ``groups_sha256`` (hash of the groups as ``a1,a2|b1;a3|b2,b3``). Texts that are null, empty
    or changed by a tokenizer have zeros and an empty hash, and link nothing.
    The files are read by the caller's process; rows may repeat, and other columns are not looked at.
    """
    context = docs.sparkSession.sparkContext
    files = []
    for path in (a_path, b_path):
        with open(path, "rb") as file:
            files.append(file.read())
    index = PairHash(_loaded(*files).possible_pairs())
    sent, n_pairs = context.broadcast((files, index)), len(index.keys)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, index = sent.value
        total = np.zeros(n_pairs, np.int64)
        known, pairs, links, uses = Remembered(_loaded(*files)), [], np.zeros(0, np.int64), np.zeros(0, np.int64)

        def add() -> None:
            np.add.at(total, index.places(np.concatenate([*pairs, np.zeros(0, np.uint64)])), np.repeat(uses, links))

        for batch in batches:
            for cut in _cut_texts(batch.column(0).to_pylist()):
                numbers, fresh = known.learn(cut)
                pairs.append(fresh.pairs)
                links = np.concatenate([links, fresh.n_links])
                # A text with a changed piece, which has no links, counts nothing.
                sizes = np.fromiter(map(len, cut), np.int64)
                whole = np.repeat(_sums(links[numbers] == 0, sizes) == 0, sizes)
                uses = np.pad(uses, (0, len(links) - len(uses))) + np.bincount(numbers[whole], minlength=len(links))
                if len(links) > REMEMBERED:
                    add()
                    known, pairs, links, uses = Remembered(_loaded(*files)), [], np.zeros(0, np.int64), np.zeros(0, np.int64)
        add()
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["counts"])

    vectors = rows.select("text").mapInArrow(count, "counts binary").rdd.map(lambda row: np.frombuffer(row[0], np.int64))
    counts = vectors.treeAggregate(np.zeros(n_pairs, np.int64), np.add, np.add, DEPTH)
    second = (index.keys & np.uint64(2**32 - 1)).astype(np.int64)
    highest = np.zeros(int(second.max(initial=0)) + 1, np.int64)
    np.maximum.at(highest, second, counts)
    weights = context.broadcast((counts, counts == highest[second]))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, index = sent.value
        counts, best = weights.value

        def none() -> tuple[Remembered, np.ndarray, pa.Array]:
            return Remembered(_loaded(*files)), np.zeros((0, 5), np.int64), pa.array([], pa.string())

        known, figures, groups = none()
        for batch in batches:
            found, digests = [np.zeros((0, 5), np.int64)], []
            for cut in _cut_texts(batch.column(1).to_pylist()):
                numbers, fresh = known.learn(cut)
                places = index.places(fresh.pairs)
                figures = np.concatenate([figures, np.stack([
                    fresh.n_a, fresh.n_b, fresh.n_links, _sums(best[places], fresh.n_links), _sums(counts[places], fresh.n_links)], axis=1)])
                groups = pa.concat_arrays([groups, fresh.groups])
                sizes = np.fromiter(map(len, cut), np.int64)
                whole = (sizes > 0) & (_sums(figures[numbers, 2] == 0, sizes) == 0)
                found.append(np.stack([_sums(figures[numbers, k], sizes) for k in range(5)], axis=1) * whole[:, None])
                written = _joined(groups.take(pa.array(numbers)), sizes).cast(pa.binary())
                digests += [hashlib.sha256(x.as_py()[:-1]).hexdigest() if ok else "" for x, ok in zip(written, whole, strict=True)]
                if len(figures) > REMEMBERED:
                    known, figures, groups = none()
            n_a, n_b, n_links, n_best, total = np.concatenate(found).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, (n_a, n_b, n_links, n_links, n_best, total)), pa.array(digests, pa.string())], names)

    names = ["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    kinds = "".join(f", {name} bigint" for name in names[1:-1])
    return rows.mapInArrow(look_up, f"id {rows.schema['id'].dataType.simpleString()}{kinds}, groups_sha256 string") \
        .withColumnRenamed("id", id_col)
