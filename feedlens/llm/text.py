"""Word and shingle hashes of whole Arrow text columns, computed with numpy.

Words are runs of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return, with A-Z lower-cased. Equal words have equal 64-bit hashes wherever they
stand; a text is never cut, however long it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
BLOCK_BYTES = 1 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
LOWER_BYTES = LOWER.tobytes()
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Every ASCII character that is neither a letter nor a digit.
IS_SYMBOL = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    steps = np.full((2, size), BASE, dtype=np.uint64)
    steps[1] = np.uint64(INVERSE)
    steps[:, 0] = 1
    return np.multiply.accumulate(steps[0]), np.multiply.accumulate(steps[1])


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, for positions up to `size`."""
    up, down = _powers(1 << max(21, int(size).bit_length()))
    return up[:size], down[:size]


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of rows (first, end, bytes, row bounds within them) of about `size` bytes.

    A longer text makes a block of its own. Null counts as empty.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, side="right")) - 1)
        yield first, end, data[bounds[first]:bounds[end]], bounds[first:end + 1] - bounds[first]
        first = end


def words(data: np.ndarray, bounds: np.ndarray, gaps: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of a block: start and end byte, 64-bit hash, and each row's range of words.

    `gaps` tells for each byte value whether it separates words.
    """
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return none, none, none.astype(np.uint64), np.zeros(len(bounds), dtype=np.int64)
    gap = gaps[data]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[bounds] = True
    before = np.concatenate(([True], gap[:-1])) | cut[:-1]
    after = np.concatenate((gap[1:], [True])) | cut[1:]
    starts, ends = np.flatnonzero(~gap & before), np.flatnonzero(~gap & after) + 1
    return starts, ends, span_hashes(data, starts, ends), np.searchsorted(starts, bounds)


def span_hashes(data: np.ndarray, starts: np.ndarray, *ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the lower-cased bytes from each start to its end, for one or more
    arrays of ends, one after another."""
    up, down = powers(len(data))
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((LOWER[data].astype(np.uint64) + np.uint64(1)) * up, out=total[1:])
    return np.concatenate([mix((total[x] - total[starts]) * down[starts]) for x in ends])


def shingles(hashes: np.ndarray, rows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of `width` words within a row, and each row's range of them.

    A row with fewer words has its whole sequence as one shingle; without words, none.
    """
    count = np.diff(rows)
    sizes = np.where(count >= width, count - width + 1, np.minimum(count, 1))
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    first = np.repeat(rows[:-1] - bounds[:-1], sizes) + np.arange(bounds[-1])
    length = np.repeat(np.minimum(count, width), sizes)
    out = length.astype(np.uint64)
    for k in range(width):
        here = length > k
        word = hashes[np.where(here, first + k, 0)] if len(hashes) else out
        out = np.where(here, mix(out * np.uint64(BASE) + word), out)
    return out, bounds


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order (by sorting, which beats hashing on long arrays)."""
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))[:len(values)]]
