"""Token counts by a linear longest-match automaton.

Greedy longest-match tokenization takes, again and again, the longest piece of
the vocabulary that starts the rest of a word. The automaton counts these
pieces without building them: it walks a trie of the vocabulary, and where no
edge fits, a failure link leads to the state of what is left after the pieces
that are now certain. How many pieces those are is stored with the link, so a
word takes time in proportion to its length.
"""

from __future__ import annotations

import json
import re
from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

END = 256  # the symbol after a word's last byte
# English clitics, runs of letters, single digits, and runs of anything else but white space.
PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\w\s]|_)+")
# Words whose count a task remembers before it starts anew.
REMEMBERED = 1 << 19


class LongestMatch(dict):
    """Counts the pieces of a word (a tuple or bytes-like run of symbols); also a cache of words by text.

    ``vocabulary`` holds pieces as tuples of symbols. A word that cannot be
    cut into pieces counts as one unknown token.
    """

    def __init__(self, vocabulary: Iterable[tuple[int, ...]]):
        super().__init__()
        self.edges: dict[int, int] = {}  # state * 257 + symbol -> state
        ends = [False]
        for piece in vocabulary:
            state = 0
            for symbol in piece:
                state = self.edges.setdefault(state * 257 + symbol, len(ends))
                if state == len(ends):
                    ends.append(False)
            ends[state] = state > 0
        self._link(ends)

    def _link(self, ends: list[bool]) -> None:
        children: list[list[tuple[int, int]]] = [[] for _ in ends]
        for key, state in self.edges.items():
            children[key // 257].append((key % 257, state))
        # For each state: where to go on without a fitting edge, the pieces that are then certain,
        # and the pieces of the state's own text if the word ends here (-1: impossible).
        self.fail, self.popped, self.whole = [-1] * len(ends), [0] * len(ends), [-1] * len(ends)
        self.whole[0] = 0
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for symbol, state in children[parent]:
                queue.append(state)
                if ends[state]:
                    self.fail[state], self.popped[state] = 0, 1
                else:
                    back, popped = self.fail[parent], self.popped[parent]
                    while back >= 0 and back * 257 + symbol not in self.edges:
                        popped += self.popped[back]
                        back = self.fail[back]
                    if back >= 0:
                        self.fail[state], self.popped[state] = self.edges[back * 257 + symbol], popped
                rest = self.fail[state]
                if rest >= 0 and self.whole[rest] >= 0:
                    self.whole[state] = self.popped[state] + self.whole[rest]

    def count(self, symbols: Iterable[int]) -> int:
        edges, state, total = self.edges, 0, 0
        for symbol in symbols:
            while (following := edges.get(state * 257 + symbol)) is None:
                total += self.popped[state]
                state = self.fail[state]
                if state < 0:
                    return 1
            state = following
        return total + self.whole[state] if self.whole[state] >= 0 else 1

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = found = self.count([*word.encode(), END])
        return found


def byte_of_character() -> dict[str, int]:
    """The printable characters by which byte-level vocabulary files write bytes.

    Bytes that print in Latin-1 stand for themselves, the others follow in order from code point 256.
    """
    prints = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    byte_of = {chr(b): b for b in prints}
    return byte_of | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in prints)}


def read_vocabulary(path: str) -> list[tuple[int, ...]]:
    """Pieces of a byte-level vocabulary file whose word-final pieces end in ``</w>``."""
    byte_of = byte_of_character()
    with open(path, encoding="utf-8") as file:
        names = json.load(file)["model"]["vocab"]
    pieces = []
    for name in names:
        stem = name.removesuffix("</w>")
        if all(c in byte_of for c in stem):
            pieces.append((*(byte_of[c] for c in stem), *[END] * (stem != name)))
    return pieces


def with_token_counts(docs: DataFrame, vocabulary_path: str, text_col: str = "text") -> DataFrame:
    """Replace the text by ``n_pieces`` (its words and other runs) and ``n_tokens``.

    Texts are lower-cased, and white space belongs to no token. Null and empty
    texts have 0 tokens. The vocabulary is read once, by the caller's process,
    and its automaton is sent to each worker; its size is that of the file.
    """
    automaton = docs.sparkSession.sparkContext.broadcast(LongestMatch(read_vocabulary(vocabulary_path)))
    own = [c for c in docs.columns if c not in (text_col, "n_pieces", "n_tokens")]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_of = automaton.value.__getitem__
        for batch in batches:
            pieces, tokens = [], []
            for text in batch.column(len(own)):
                found = PIECES.findall((text.as_py() or "").lower())
                pieces.append(len(found))
                tokens.append(sum(map(tokens_of, found)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(own)], pa.array(pieces, pa.int64()), pa.array(tokens, pa.int64())],
                [*own, "n_pieces", "n_tokens"])

    kinds = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in own)
    return docs.select(*own, F.col(text_col)).mapInArrow(count, kinds + "n_pieces bigint, n_tokens bigint")
