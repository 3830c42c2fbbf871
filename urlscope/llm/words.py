"""Vectorised hashing of the words and word n-grams of whole texts, for use inside tasks.

Words are maximal runs of bytes other than ASCII white space, with A-Z lower-cased; texts are read as UTF-8.
Every function is deterministic, so hashes from different tasks and runs agree.
"""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.default_rng(20240229)
#: A random odd 64-bit value for each byte value.
BYTE_VALUES = _RANDOM.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
BLOCK = 1 << 16


def powers(base: np.uint64, n: int) -> np.ndarray:
    """The first n powers of a number, from 1."""
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


UP, DOWN = powers(BASE, BLOCK), powers(INVERSE, BLOCK)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def word_hashes(text: str | None) -> np.ndarray:
    """One 64-bit hash per word, in order; none for a null text."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass").lower(), np.uint8)
    if not len(data):
        return np.zeros(0, np.uint64)
    edges = np.flatnonzero(np.diff(~WHITE[data], prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = (UP, DOWN) if len(data) <= BLOCK else (powers(BASE, len(data)), powers(INVERSE, len(data)))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """One hash per run of n neighbouring words; one for all of them if there are fewer, none if there are none."""
    if not len(words):
        return words
    n = min(n, len(words))
    out = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        out = out * BASE + words[i : len(words) - n + 1 + i]
    return mix(out)


def distinct(hashes: np.ndarray) -> np.ndarray:
    """The different values among ``hashes``, ascending."""
    out = np.sort(hashes)
    return out[np.concatenate([[True], out[1:] != out[:-1]])] if len(out) else out
