"""Words of whole Arrow text columns as NumPy arrays.

A word is a run of ASCII letters or digits and of any non-ASCII characters;
``A-Z`` count as ``a-z``. Texts are taken in slices of about a megabyte, so
memory follows the longest single text, not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_BYTES = np.arange(256)
_FOLDED = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES)
IS_WORD = ((_FOLDED >= 48) & (_FOLDED <= 57)) | ((_FOLDED >= 97) & (_FOLDED <= 122)) | (_BYTES >= 128)
_RANDOM = np.random.default_rng(20_011)
BYTE_HASH = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)[_FOLDED]
# One odd weight for each place in a word; longer words use them again.
PLACES = 1 << 12
PLACE_HASH = _RANDOM.integers(1, 2**63, PLACES, dtype=np.uint64) | np.uint64(1)
ABSENT = np.uint64(2**64 - 1)


class Words(NamedTuple):
    data: np.ndarray    # the bytes of the slice
    start: np.ndarray   # first byte of each word
    end: np.ndarray     # byte after each word
    hashes: np.ndarray  # one 64-bit hash for each word
    first: np.ndarray   # for each text its first word, then the number of words


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) of consecutive texts; null counts as empty."""
    if not pa.types.is_string(column.type):
        column = column.cast(pa.string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(at, at[row] + SLICE_BYTES, "right")) - 1)
        yield row, raw[at[row]:at[stop]], at[row:stop + 1] - at[row]
        row = stop


def split_words(data: np.ndarray, at: np.ndarray) -> Words:
    """Find and hash the words of the texts that ``at`` cuts ``data`` into."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = IS_WORD[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    # Texts lie next to each other, so a word also ends where its text does.
    edges = at[1:-1][(at[1:-1] > 0) & (at[1:-1] < len(data))]
    opens[edges] |= inside[edges]
    closes[edges - 1] |= inside[edges - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    length = end - start
    if len(start):
        begins = np.cumsum(length) - length
        place = np.arange(begins[-1] + length[-1]) - np.repeat(begins, length)
        values = BYTE_HASH[data[inside[:-1]]] * PLACE_HASH[place & (PLACES - 1)]
        hashes = mix(np.add.reduceat(values, begins) + length.astype(np.uint64))
    else:
        hashes = np.zeros(0, np.uint64)
    return Words(data, start, end, hashes, np.searchsorted(start, at))


def gram_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash each run of ``size`` words of one text.

    Returns a value for each word, ABSENT where its text has no full run from
    there, and the mask of real runs.
    """
    n = len(words.hashes)
    left = np.repeat(words.first[1:], np.diff(words.first)) - np.arange(n)
    real = left >= size
    total = np.full(n, size, np.uint64)
    for k in range(min(size, n)):
        total[:n - k] = total[:n - k] * np.uint64(0x9E3779B97F4A7C15) + words.hashes[k:]
    return np.where(real, np.minimum(mix(total), ABSENT - np.uint64(1)), ABSENT), real


def plain_words(raw: bytes) -> list[str]:
    """The folded words of a short piece of text, for exact comparison."""
    kept = bytes(b if IS_WORD[b] else 32 for b in raw.lower())
    return kept.decode("utf-8", "replace").split(" ") if kept else []
