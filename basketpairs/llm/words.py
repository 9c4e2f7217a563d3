"""64-bit hashes of the words of many texts at once.

A word is a maximal run of chosen UTF-8 bytes; A to Z count as a to z.  Works
on Arrow columns with numpy, a slice of about a megabyte at a time, so memory
does not depend on the batch.  Two different words share a hash with a
probability of about 2**-60.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_STEP = 0x9E3779B97F4A7C15
_BYTE = np.random.default_rng(20_240_229).integers(1, 2**64, 256, np.uint64)
_BYTE[65:91] = _BYTE[97:123]

#: Words between white space: every byte but the space and 0x09 to 0x0D.
BETWEEN_SPACES = np.ones(256, bool)
BETWEEN_SPACES[[0x20, *range(0x09, 0x0E)]] = False
#: Words of digits, letters and all characters beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all bits; one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(size: int) -> list[np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64."""
    if len(_powers[0]) < size:
        for i, base in enumerate((_STEP, pow(_STEP, -1, 2**64))):
            steps = np.full(max(size, SLICE_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers


def _slice(raw: np.ndarray, bounds: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    size = len(raw)
    if not size:
        return np.empty(0, np.uint64), np.zeros(len(bounds), np.int64)
    edge = np.zeros(size + 1, bool)
    edge[bounds] = True
    inside = is_word[raw]
    starts = inside & edge[:-1]
    starts[1:] |= inside[1:] & ~inside[:-1]
    ends = inside & edge[1:]
    ends[:-1] |= inside[:-1] & ~inside[1:]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    power, inverse = _power_tables(size)
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(_BYTE[raw] * power[:size], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverse[starts]), np.searchsorted(starts, bounds)


def word_hashes(texts: pa.Array, is_word: np.ndarray) -> Iterator[np.ndarray]:
    """For each text, the hashes of its words in order; none for a null."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        hashes, bounds = _slice(data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row], is_word)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            yield hashes[a:b]
        row = end
