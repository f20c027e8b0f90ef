"""Words and word hashes of whole Arrow text columns, without a Python loop.

A column's texts lie end to end in one UTF-8 buffer. Words are runs of bytes
of one class, so their borders and hashes are array operations over that
buffer. Non-ASCII characters consist of bytes from 0x80 on, which is why byte
classes are exact for patterns that treat all non-ASCII characters alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Texts are worked on in blocks of about this many bytes, which bounds the
# memory of a task; one longer text makes a block of its own.
BLOCK_BYTES = 2_000_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)


def byte_class(allowed: bytes | range | set[int]) -> np.ndarray:
    """Lookup table that is True for the given byte values."""
    table = np.zeros(256, dtype=bool)
    table[list(allowed)] = True
    return table


WHITESPACE = {0x20, *range(0x09, 0x0E)}
# Anything but ASCII white space.
NON_SPACE = byte_class(set(range(256)) - WHITESPACE)
# ASCII letters and digits, and every non-ASCII character.
ALPHANUMERIC = byte_class(
    {*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)}
)
# A-Z to a-z, everything else unchanged.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, BLOCK_BYTES + 1)
            factors = np.full(size, _BASE, dtype=np.uint64)
            factors[0] = 1
            self.up = np.multiply.accumulate(factors)
            factors[1:] = _BASE_INVERSE
            self.down = np.multiply.accumulate(factors)
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


@dataclass
class TextBlock:
    """Consecutive texts of a column: rows ``first`` to ``first + len(offsets) - 1``."""

    first: int
    data: np.ndarray  # uint8
    offsets: np.ndarray  # int64, one more than texts

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Words of a block: byte spans, and the first word of each text."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # one more than texts

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """The column's UTF-8 bytes in blocks of whole texts; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if n == 0:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < n:
        end = int(np.searchsorted(offsets, offsets[row] + block_bytes, side="right")) - 1
        end = min(max(end, row + 1), n)
        low, high = offsets[row], offsets[end]
        yield TextBlock(row, data[low:high], offsets[row : end + 1] - low)
        row = end


def find_words(block: TextBlock, word_bytes: np.ndarray) -> Words:
    """Maximal runs of ``word_bytes``; no word crosses from one text to the next."""
    inside = np.zeros(len(block.data) + 2, dtype=bool)
    inside[1:-1] = word_bytes[block.data]
    begins = inside[1:] & ~inside[:-1]
    stops = inside[:-1] & ~inside[1:]
    borders = block.offsets[(block.offsets > 0) & (block.offsets < len(block.data))]
    joined = borders[inside[borders] & inside[borders + 1]]
    begins[joined] = True
    stops[joined] = True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    return Words(starts, ends, np.searchsorted(starts, block.offsets))


class SpanHashes:
    """64-bit hashes of any byte spans of a block, after mapping through ``fold``.

    Polynomial hashes over random byte codes: one running sum serves all spans.
    """

    def __init__(self, block: TextBlock, fold: np.ndarray | None = None) -> None:
        codes = _BYTE_CODES if fold is None else _BYTE_CODES[fold]
        up, self._down = _POWERS.upto(len(block.data) + 1)
        self._sums = np.zeros(len(block.data) + 1, dtype=np.uint64)
        np.cumsum(codes[block.data] * up[:-1], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])


def word_hashes(block: TextBlock, words: Words, fold: np.ndarray | None = None) -> np.ndarray:
    """A hash of every word, after mapping its bytes through ``fold``."""
    return SpanHashes(block, fold)(words.starts, words.ends)


def gram_hashes(hashes: np.ndarray, n: int, salt: int = 0) -> np.ndarray:
    """Hash of every run of ``n`` consecutive words, by its first word.

    Runs over the border between texts are included; callers leave them out
    with ``gram_starts``. ``salt`` gives independent hashes of the same runs.
    """
    count = len(hashes) - n + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    factor = np.uint64((0xD6E8FEB86659FD93 + 2 * salt * 0xA0761D6478BD642F) % (1 << 64) | 1)
    total = np.zeros(count, dtype=np.uint64)
    for i in range(n):
        total *= factor
        total += hashes[i : i + count]
    return mix(total + np.uint64(n))


def gram_starts(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """First words of the runs of ``n`` words that lie in one text, and their texts."""
    counts = np.maximum(words.counts() - n + 1, 0)
    texts = np.repeat(np.arange(len(counts)), counts)
    before = np.cumsum(counts) - counts
    return np.arange(len(texts)) - before[texts] + words.first[:-1][texts], texts


def window_minima(hashes: np.ndarray, window: int, gram: int) -> np.ndarray:
    """Smallest hash of ``gram`` words inside every run of ``window`` words.

    Neighbouring runs mostly share their minimum, so few values stand for all
    runs, and equal runs have equal minima wherever they occur.
    """
    grams = gram_hashes(hashes, gram)
    count = len(hashes) - window + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    least = grams[:count].copy()
    for i in range(1, window - gram + 1):
        np.minimum(least, grams[i : i + count], out=least)
    return least


def run_borders(*columns: np.ndarray) -> np.ndarray:
    """Positions where any column changes, with 0 and the length as the ends."""
    n = len(columns[0])
    if n == 0:
        return np.zeros(1, dtype=np.int64)
    change = np.zeros(n - 1, dtype=bool)
    for c in columns:
        change |= c[1:] != c[:-1]
    return np.concatenate(([0], np.flatnonzero(change) + 1, [n]))


def joined_words(block: TextBlock, words: Words, keep: np.ndarray) -> pa.Array:
    """Each text's kept words, joined by single spaces."""
    owner = np.repeat(np.arange(len(block)), words.counts())[keep]
    starts, sizes = words.starts[keep], words.ends[keep] - words.starts[keep]
    follows = np.ones(len(owner), dtype=np.int64)
    follows[run_borders(owner)[:-1]] = 0
    places = np.cumsum(sizes + follows) - sizes
    total = int(places[-1] + sizes[-1]) if len(sizes) else 0
    out = np.full(total, 0x20, dtype=np.uint8)
    shift = np.repeat(starts - places, sizes)
    inner = np.arange(len(shift)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    target = np.repeat(places, sizes) + inner
    out[target] = block.data[target + shift]
    offsets = np.zeros(len(block) + 1, dtype=np.int64)
    np.add.at(offsets, owner + 1, sizes + follows)
    return pa.Array.from_buffers(
        pa.large_string(), len(block), [None, pa.py_buffer(np.cumsum(offsets)), pa.py_buffer(out)]
    )


def signed(hashes: np.ndarray) -> np.ndarray:
    """The same bits as Spark's long."""
    return hashes.view(np.int64)


def list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Lists of the given lengths over consecutive values."""
    offsets = np.zeros(len(counts) + 1, dtype=np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values) if isinstance(values, np.ndarray) else values)
