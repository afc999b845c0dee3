"""Hashes of the words of many texts at once, with numpy over their joined bytes.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

_ODD_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_ODD_BASE), -1, 1 << 64))
_CHUNK_BYTES = 1 << 16
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))
_powers = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finishing step of the splitmix64 generator)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _ODD_BASE)


def _powers_of(base: np.uint64, n: int) -> np.ndarray:
    """1, base, base squared ... modulo 2^64, at least n of them; kept for the next call."""
    known = _powers.get(int(base))
    if known is None or len(known) < n:
        factors = np.full(max(n, _CHUNK_BYTES + 1), base, dtype=np.uint64)
        factors[0] = 1
        known = np.multiply.accumulate(factors)
        if n <= 4 * _CHUNK_BYTES:
            _powers[int(base)] = known
    return known


def _hash_joined(texts: list[bytes]) -> Iterator[np.ndarray]:
    data = np.frombuffer(b" ".join(texts).lower() + b" ", dtype=np.uint8)
    space = _IS_SPACE[data]
    edges = np.flatnonzero(np.diff(space, prepend=True))
    starts, ends = edges[::2], edges[1::2]
    terms = _BYTE_VALUES[data] * _powers_of(_ODD_BASE, len(data))[: len(data)]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])
    # a polynomial in the odd base, shifted back so that it doesn't depend on the word's place
    hashes = mix((sums[ends] - sums[starts]) * _powers_of(_INVERSE, len(data))[starts])
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    return iter(np.split(hashes, np.searchsorted(starts, text_ends[:-1])))


def word_hashes(texts: Iterable[str | None]) -> Iterator[np.ndarray]:
    """For each text, the 64-bit hashes of its words in order; a missing text has none."""
    waiting: list[bytes] = []
    size = 0
    for text in texts:
        data = (text or "").encode()
        if waiting and size + len(data) > _CHUNK_BYTES:
            yield from _hash_joined(waiting)
            waiting, size = [], 0
        waiting.append(data)
        size += len(data) + 1
    if waiting:
        yield from _hash_joined(waiting)


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words; a shorter text is one run."""
    if not len(words):
        return words
    n = max(len(words) - size + 1, 1)
    runs = words[:n].copy()
    for i in range(1, min(size, len(words))):
        runs = mix(runs * _ODD_BASE + words[i : i + n])
    return np.unique(runs)
