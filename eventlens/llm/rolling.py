"""Word positions and rolling hashes of Arrow text columns, computed with numpy.

Texts are read as UTF-8 bytes in blocks of whole texts.  A hash of a stretch is
the difference of two running sums of ``value * P**position``, moved back to
position 0 by the inverse power, so every window of any length costs the same.
All arithmetic wraps at 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Blocks small enough for their arrays to stay in the processor's cache.
BLOCK_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15

_POWERS = {"up": np.ones(1, dtype=np.uint64), "down": np.ones(1, dtype=np.uint64)}


def powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """``BASE**i`` and ``BASE**-i`` for i below count."""
    if len(_POWERS["up"]) < count:
        length = max(count, BLOCK_BYTES + 1)
        for name, base in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
            steps = np.full(length, base, dtype=np.uint64)
            steps[0] = 1
            _POWERS[name] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS["up"][:count], _POWERS["down"][:count]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers; different inputs stay different."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def windows(values: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` consecutive values."""
    count = len(values) - size + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    up, down = powers(len(values))
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up, out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * down[:count])


#: A hash value for each byte; the second maps A-Z to the values of a-z.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[65:91] = BYTE_VALUES[97:123]

#: Bytes that words consist of: all but white space, or letters and digits alone.
NOT_BLANK = np.ones(256, dtype=bool)
NOT_BLANK[[9, 10, 11, 12, 13, 32]] = False
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True


def text_blocks(
    texts: pa.Array, limit: int = BLOCK_BYTES
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into ``(first row, bytes, bounds)`` of about ``limit`` bytes.

    Text i of a block lies in ``bytes[bounds[i]:bounds[i + 1]]``.  A text is
    never cut, so a longer one is a block of its own.  Null reads as empty.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    if not len(texts):
        return
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.empty(0, dtype=np.uint8)
    row = 0
    while row < len(texts):
        last = int(np.searchsorted(bounds, bounds[row] + limit, side="right")) - 1
        last = min(max(last, row + 1), len(texts))
        yield row, data[bounds[row]:bounds[last]], bounds[row:last + 1] - bounds[row]
        row = last


@dataclass
class Words:
    """The words of a block: byte ranges, hashes, and the first word of each text."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def left(self) -> np.ndarray:
        """For each word, the number of words from it to the end of its text."""
        return np.repeat(self.first[1:], self.counts) - np.arange(len(self.starts))


def words(
    data: np.ndarray, bounds: np.ndarray, alphabet: np.ndarray, values: np.ndarray = BYTE_VALUES
) -> Words:
    """Maximal runs of the alphabet's bytes in each text."""
    size = len(data)
    if not size:
        none = np.empty(0, dtype=np.int64)
        return Words(none, none, none.astype(np.uint64), np.zeros(len(bounds), dtype=np.int64))
    inside = alphabet[data]
    edge = np.zeros(size + 1, dtype=bool)
    edge[bounds] = True
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1] | edge[1:size]
    closes[:-1] &= ~inside[1:] | edge[1:size]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    up, down = powers(size)
    sums = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum(values[data] * up, out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    return Words(starts, ends, hashes, np.searchsorted(starts, bounds))
