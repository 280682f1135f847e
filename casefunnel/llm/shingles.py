"""Word and shingle hashes of many texts at once, with numpy.

Texts arrive as Arrow string arrays.  Their UTF-8 bytes are hashed word by
word with a polynomial over random byte values, all texts of a block in one
pass, so the cost per word is a few array operations rather than Python calls.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
ORDER_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)

WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """A fixed one-to-one scrambling of 64-bit values (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_POWERS = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse; only the usual block size is kept."""
    if n > BLOCK_BYTES:
        return _powers(BASE, n), _powers(BASE_INVERSE, n)
    if not _POWERS:
        _POWERS["both"] = _powers(BASE, BLOCK_BYTES), _powers(BASE_INVERSE, BLOCK_BYTES)
    return _POWERS["both"]


def text_blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, text starts with the end last) for runs of whole texts.

    A run holds about BLOCK_BYTES; a longer text is a run of its own.  A null
    text counts as empty.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        own = offsets[first : last + 1]
        yield first, data[own[0] : own[-1]], own - own[0]
        first = last


def word_starts(data: np.ndarray, bounds: np.ndarray, gap: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions where words start, and the number of words before each text.

    ``gap`` marks the byte values between words; ``bounds`` are the text
    starts with the end last, so a word never crosses from text to text.
    """
    inside = ~gap[data]
    start = inside.copy()
    start[1:] &= ~inside[:-1]
    edges = bounds[:-1][bounds[:-1] < len(data)]
    start[edges] = inside[edges]
    starts = np.flatnonzero(start)
    return starts, np.searchsorted(starts, bounds)


def word_hashes(
    data: np.ndarray, bounds: np.ndarray, gap: np.ndarray = WHITE_SPACE
) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash per word with A-Z lower-cased, and words before each text."""
    starts, before = word_starts(data, bounds, gap)
    if not len(starts):
        return np.empty(0, np.uint64), before
    power, inverse = _power_tables(len(data))
    values = np.where(gap, np.uint64(0), BYTE_VALUES[LOWER])[data]
    values *= power[: len(data)]
    return mix(np.add.reduceat(values, starts) * inverse[starts]), before


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash per run of ``size`` words; fewer words count as one run, no words as none."""
    size = min(size, len(words))
    if not size:
        return words
    runs = len(words) - size + 1
    total = np.full(runs, np.uint64(size), dtype=np.uint64)
    for k in range(size):
        total += words[k : k + runs] * ORDER_VALUES[k]
    return mix(total)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    if len(values) < 2:
        return values
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))]


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in order."""
    for _, data, bounds in text_blocks(texts):
        words, before = word_hashes(data, bounds)
        for a, b in zip(before[:-1].tolist(), before[1:].tolist()):
            yield distinct(shingle_hashes(words[a:b], size))
