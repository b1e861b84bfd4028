"""Words of many texts at once, as arrays.

A word is a run of bytes other than the ASCII white space (space, tab, line
feed, vertical tab, form feed, carriage return).  `word_blocks` walks an Arrow
batch of texts in blocks of whole texts and gives every word's place and a
64-bit hash, with all per-byte work in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True

# Everything in ASCII but letters and digits, for words without punctuation.
MARKS = np.ones(256, bool)
MARKS[128:] = False
for _first, _last in ("09", "AZ", "az"):
    MARKS[ord(_first):ord(_last) + 1] = False

BLOCK_BYTES = 4 << 20
_HASH_BYTES = 1 << 16


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit (the splitmix64 finaliser)."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257))
_BYTE_CODES[WHITE] = 0
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[65:91] = _BYTE_CODES[97:123]


def _place_codes(n: int) -> np.ndarray:
    return mix(np.arange(1, n + 1, dtype=np.uint64) << np.uint64(20)) | np.uint64(1)


@dataclass
class WordBlock:
    """Words of the texts ``first <= row < last`` of a batch, in reading order."""

    first: int
    last: int
    data: np.ndarray      # the block's bytes
    start: np.ndarray     # of each word, in ``data``
    end: np.ndarray
    ptr: np.ndarray       # words of text i: ptr[i] .. ptr[i + 1]
    codes: np.ndarray     # 64-bit hash of each word

    @property
    def row(self) -> np.ndarray:
        """The text, counted from 0 in this block, that each word belongs to."""
        return np.repeat(np.arange(self.last - self.first), np.diff(self.ptr))


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(offsets, bytes) of a string column; a null counts as an empty text."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return offsets, np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)


def hash_words(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
    """64-bit hashes of the words ``data[start:end]``; ``lower`` reads A-Z as a-z."""
    table = _LOWER_CODES if lower else _BYTE_CODES
    out = np.empty(len(start), np.uint64)
    longest = int((end - start).max()) if len(start) else 0
    places = _place_codes(longest)
    i = 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(end, start[i] + _HASH_BYTES, "right")))
        lengths = end[i:j] - start[i:j]
        first = np.cumsum(lengths) - lengths
        within = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
        at = within + np.repeat(start[i:j], lengths)
        out[i:j] = np.add.reduceat(table[data[at]] * places[within], first)
        i = j
    return mix(out)


def word_blocks(column: pa.Array, lower: bool = False, between: np.ndarray = WHITE) -> Iterator[WordBlock]:
    """Blocks of whole texts of about ``BLOCK_BYTES`` each; a longer text is a block of its own.

    ``between`` marks the bytes that separate words.
    """
    offsets, everything = text_buffers(column)
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1)
        bounds = offsets[first:last + 1] - offsets[first]
        data = everything[offsets[first]:offsets[last]]
        word = ~between[data]
        before = np.empty(len(data), bool)
        before[:1] = False
        before[1:] = word[:-1]
        before[bounds[:-1][bounds[:-1] < len(data)]] = False
        start = np.flatnonzero(word & ~before)
        after = np.empty(len(data), bool)
        after[-1:] = False
        after[:-1] = before[1:] & word[1:]
        end = np.flatnonzero(word & ~after) + 1
        codes = hash_words(data, start, end, lower)
        yield WordBlock(first, last, data, start, end, np.searchsorted(start, bounds), codes)
        first = last
