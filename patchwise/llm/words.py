"""Words of a text and 64-bit names for them, computed on whole byte arrays.

Words are maximal runs of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return, so a word equals its UTF-8 bytes. A word's name
depends on its bytes alone: every task gives equal words equal names.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np

#: Longer words (in bytes) are named by a cryptographic hash. The sums that name all others
#: are taken modulo 2**64, where regular patterns of many hundred bytes can meet.
LONG_WORD = 128

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20

# Odd multipliers of the two independent lanes, for bytes within a word.
_BYTE_BASE = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
# Odd multipliers for words within a sequence.
_WORD_BASE = (0xC2B2AE3D27D4EB4F, 0xFF51AFD7ED558CCD)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


_BYTE_VALUES = [mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(base)) for base in _BYTE_BASE]
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, 1 << 14), base, dtype=np.uint64)
        steps[0] = 1
        known = _powers[base] = np.multiply.accumulate(steps)
    return known[:n]


def inverse(base: int) -> int:
    """The inverse of an odd number modulo 2**64."""
    return pow(base, -1, 1 << 64)


def word_bounds(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word."""
    edges = np.diff(_SPACE[np.frombuffer(data, np.uint8)].view(np.int8), prepend=1, append=1)
    return np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)


def word_names(data: bytes, lane: int = 0, lower: bool = False, bounds=None) -> np.ndarray:
    """A 64-bit name for each word of the UTF-8 text; `lower` folds A-Z first."""
    starts, ends = bounds if bounds is not None else word_bounds(data)
    if not len(starts):
        return np.empty(0, np.uint64)
    raw = np.frombuffer(data, np.uint8)
    base = _BYTE_BASE[lane]
    values = _BYTE_VALUES[lane][_LOWER[raw] if lower else raw] * powers(base, len(raw))
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)))
    names = mix((total[ends] - total[starts]) * powers(inverse(base), len(raw))[starts])
    for at in np.flatnonzero(ends - starts > LONG_WORD):
        word = data[starts[at] : ends[at]]
        digest = blake2b(word.lower() if lower else word, digest_size=8, salt=bytes([lane]))
        names[at] = int.from_bytes(digest.digest(), "little")
    return names


def window_names(names: np.ndarray, width: int, lane: int = 0) -> np.ndarray:
    """A 64-bit name for every run of `width` consecutive names."""
    count = len(names) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    base = _WORD_BASE[lane]
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(names * powers(base, len(names)), dtype=np.uint64)))
    return mix((total[width:] - total[:count]) * powers(inverse(base), count))
