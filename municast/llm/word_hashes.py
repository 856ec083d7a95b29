"""Hashes of the words of many texts at once, straight from Arrow buffers."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_draw = np.random.default_rng(20220527)
#: A random odd number for each byte, capital letters A-Z like small ones.
BYTE = _draw.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BYTE[65:91] = BYTE[97:123]
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
IS_WORD = np.ones(256, bool)
IS_WORD[[32, *range(9, 14)]] = False

#: Bytes hashed together, which bounds the memory for their 64-bit values.
SPAN = 1 << 19
_powers: dict[str, np.ndarray] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, modulo 2**64."""
    if len(_powers.get("up", ())) < n:
        for key, base in (("up", BASE), ("down", BASE_INVERSE)):
            _powers[key] = np.cumprod(np.append(np.uint64(1), np.full(max(n, SPAN), base)))
    return _powers["up"][:n], _powers["down"][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits, reversibly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and each text's bounds; null
    counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    wide = np.int64 if pa.types.is_large_string(column.type) else np.int32
    at = np.frombuffer(offsets, wide)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    held = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return held[at[0] : at[-1]], at - at[0]


@dataclass
class Words:
    """Words in order: ``hashes``, byte ``starts`` and ``ends``, and where each
    text's words begin (``bounds``, with the total at the end)."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def words_of(column: pa.Array, is_word: np.ndarray = IS_WORD) -> Words:
    """Find and hash the words of each text, A-Z counting as a-z; ``is_word``
    tells for each byte whether it belongs to one."""
    data, at = text_bytes(column)
    n = len(data)
    inside = is_word[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = at[(at > 0) & (at < n)]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + SPAN, "right")))
        low, high = int(starts[i]), int(ends[j - 1])
        up, down = powers(high - low)
        sums = np.append(np.uint64(0), np.cumsum(BYTE[data[low:high]] * up))
        a, b = starts[i:j] - low, ends[i:j] - low
        hashes[i:j] = mix((sums[b] - sums[a]) * down[a] + (b - a).astype(np.uint64))
        i = j
    return Words(hashes, starts, ends, np.searchsorted(starts, at))


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; of the whole text if it is
    shorter; none if it has no word."""
    n = len(words)
    if not n:
        return words
    size = min(size, n)
    total = np.full(n - size + 1, np.uint64(size), np.uint64)
    for k in range(size):
        total = total * BASE + words[k : n - size + 1 + k]
    return mix(total)
