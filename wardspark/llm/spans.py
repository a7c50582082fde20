"""Words of many texts at once, as byte ranges with 64-bit hashes.

Texts arrive as Arrow strings, whose UTF-8 bytes lie end to end.  NumPy finds
all words of a slice in a few passes and hashes each without making a Python
object for it.  Hashes take in eight bytes at a time and mix all bits in between,
so no pattern of letters makes different words collide.  Long words add up one random
number per byte value times another per place instead, in a single pass.
``WordMemory`` then computes something once per distinct word (its token ids,
its score) and lays the results out in text order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa

_SPREAD = 0xD6E8FEB86659FD93
#: One odd 64-bit number for each byte value.
_BYTE = np.random.default_rng(64).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Byte ranges up to this size are hashed eight bytes at a time.
_SHORT = 64
_STEPS = np.random.default_rng(66).integers(0, 2**64, _SHORT // 8, np.uint64) | np.uint64(1)
#: Keeps the first 0 to 8 bytes of a little-endian number.
_FIRST = np.array([2 ** (8 * k) - 1 for k in range(9)], np.uint64)

#: The six ASCII white-space characters.
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Lower-cases A-Z and leaves every other byte.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_places = np.zeros(0, np.uint64)


def _place_numbers(longest: int) -> np.ndarray:
    """One random odd number for each place in a word; the same ones however many were asked for before."""
    global _places
    if len(_places) < longest:
        _places = np.random.default_rng(65).integers(0, 2**64, max(2 * longest, 1 << 12), np.uint64) | np.uint64(1)
    return _places


def mixed(h: np.ndarray) -> np.ndarray:
    """``h`` with every bit spread over the whole number (a one-to-one mapping)."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(_SPREAD)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(_SPREAD)
    return h ^ (h >> np.uint64(32))


def unmixed(h: np.ndarray) -> np.ndarray:
    """What ``mixed`` made ``h`` of."""
    back = np.uint64(pow(_SPREAD, -1, 2**64))
    h = (h ^ (h >> np.uint64(32))) * back
    h = (h ^ (h >> np.uint64(32))) * back
    return h ^ (h >> np.uint64(32))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of ``texts`` end to end, and the n + 1 positions at which texts begin; null counts as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", np.uint8)[at[0] : at[-1]], at - at[0]


def words(data: np.ndarray, at: np.ndarray, space: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end of every word (maximal run of bytes that ``space`` doesn't mark), and the first word of each text."""
    solid = np.zeros(len(data) + 1, bool)
    solid[:-1] = ~space[data]
    begins = solid[:-1].copy()
    begins[1:] &= ~solid[:-2]
    ends = solid[:-1] & ~solid[1:]
    edges = at[(at > 0) & (at < len(data))]
    begins[edges] = solid[edges]
    ends[edges - 1] = solid[edges - 1]
    begin = np.flatnonzero(begins)
    return begin, np.flatnonzero(ends) + 1, np.searchsorted(begin, at)


def _long_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of byte ranges of any size, one random number for each byte and place."""
    size = end - begin
    starts = np.zeros(len(size) + 1, np.int64)
    np.cumsum(size, out=starts[1:])
    place = np.arange(starts[-1]) - np.repeat(starts[:-1], size)
    total = np.zeros(starts[-1] + 1, np.uint64)
    np.cumsum(_BYTE[data[place + np.repeat(begin, size)]] * _place_numbers(int(size.max(initial=0)))[place], out=total[1:])
    return mixed(total[starts[1:]] - total[starts[:-1]] + size.astype(np.uint64))


def hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range."""
    size = end - begin
    eight = np.ndarray(len(data) + 1, "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,))
    h = mixed((eight[begin] & _FIRST[np.minimum(size, 8)]) ^ _STEPS[0])
    more = np.flatnonzero((size > 8) & (size <= _SHORT))
    for k, step in enumerate(_STEPS[1:], 1):
        more = more[size[more] > 8 * k]
        h[more] = mixed(h[more] * step + (eight[begin[more] + 8 * k] & _FIRST[np.minimum(size[more] - 8 * k, 8)]))
    h = mixed(h + size.astype(np.uint64))
    long = np.flatnonzero(size > _SHORT)
    if len(long):
        h[long] = _long_hashes(data, begin[long], end[long])
    return h


def gathered(pool: np.ndarray, at: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``pool[at : at + size]`` of every entry, end to end, and the n + 1 positions at which they begin."""
    bounds = np.zeros(len(size) + 1, np.int64)
    np.cumsum(size, out=bounds[1:])
    return pool[np.repeat(at - bounds[:-1], size) + np.arange(bounds[-1])], bounds


def byte_ranges(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> pa.Array:
    """The ranges, which must be in order and apart, as binary values."""
    edges = np.zeros(2 * len(begin) + 1, np.int64)
    edges[:-1:2], edges[1::2] = begin, end
    edges[-1] = end[-1] if len(end) else 0
    parts = pa.Array.from_buffers(pa.large_binary(), 2 * len(begin), [None, pa.py_buffer(edges), pa.py_buffer(np.ascontiguousarray(data))])
    return parts.take(pa.array(np.arange(0, 2 * len(begin), 2)))


class WordMemory:
    """Remembers an array for each distinct word.

    ``learn`` gets words as bytes and returns an array for each.  After
    ``most`` words the memory starts afresh, so it stays bounded on any corpus.
    """

    def __init__(self, learn: Callable[[list[bytes]], Sequence[np.ndarray]], dtype: str, most: int = 500_000):
        self._learn, self._most, self._dtype = learn, most, np.dtype(dtype)
        self._clear()

    def _clear(self) -> None:
        self._slot: dict[int, int] = {}
        self._pool, self._used = np.zeros(1 << 16, self._dtype), 0
        self._at = np.zeros(0, np.int64)
        self._size = np.zeros(0, np.int64)

    def _add(self, keys: list[int], found: Sequence[np.ndarray]) -> None:
        self._slot.update(zip(keys, range(len(self._size), len(self._size) + len(keys))))
        size = np.fromiter(map(len, found), np.int64, len(found))
        more = np.concatenate(found) if len(found) else self._pool[:0]
        while self._used + len(more) > len(self._pool):
            self._pool = np.concatenate([self._pool, np.zeros_like(self._pool)])
        self._pool[self._used : self._used + len(more)] = more
        self._at = np.concatenate([self._at, self._used + np.cumsum(size) - size])
        self._size = np.concatenate([self._size, size])
        self._used += len(more)

    def lookup(self, data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What ``learn`` gave for every range, end to end, and where each begins."""
        if len(self._slot) > self._most:
            self._clear()
        which, keys = pd.factorize(hashes(data, begin, end))
        slots = np.fromiter(map(self._slot.get, keys.tolist(), repeat(-1)), np.int64, len(keys))
        new = np.flatnonzero(slots < 0)
        if len(new):
            raw = data.tobytes()
            found = np.zeros(len(keys), np.int64)
            found[which] = np.arange(len(which))
            spans = zip(begin[found[new]].tolist(), end[found[new]].tolist())
            slots[new] = np.arange(len(self._size), len(self._size) + len(new))
            self._add(keys[new].tolist(), self._learn([raw[a:b] for a, b in spans]))
        slots = slots[which]
        return gathered(self._pool, self._at[slots], self._size[slots])
