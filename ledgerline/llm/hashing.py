"""64-bit hashes of the words and word windows of a text, computed on whole byte arrays."""

from __future__ import annotations

import re

import numpy as np
import xxhash

#: Words are runs of bytes other than ASCII white space; no byte of a longer UTF-8 sequence is among these.
SPACES = b" \t\n\x0b\x0c\r"
_IS_SPACE = np.isin(np.arange(256), np.frombuffer(SPACES, np.uint8))
_SPACE = re.compile(rb"[ \t-\r]")
_BYTES = np.array([xxhash.xxh64_intdigest(bytes([b])) for b in range(256)], np.uint64)
_FOLDED = _BYTES.copy()
_FOLDED[ord("A"):ord("Z") + 1] = _BYTES[ord("a"):ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_PART = 1 << 20
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


def _powers_to(n: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            row = np.full(max(n, 1 << 16), base, np.uint64)
            row[0] = 1
            _powers[k] = np.cumprod(row)
    return _powers


def word_hashes(data: bytes, fold_case: bool = False) -> np.ndarray:
    """One hash per word of a UTF-8 text; ``fold_case`` reads A-Z as a-z."""
    found, start = [], 0
    while start < len(data):
        cut = _SPACE.search(data, start + _PART)
        end = cut.start() if cut else len(data)
        part = np.frombuffer(data, np.uint8, end - start, start)
        space = np.ones(len(part) + 2, bool)
        space[1:-1] = _IS_SPACE[part]
        edges = np.flatnonzero(space[1:] != space[:-1])
        up, down = _powers_to(len(part) + 1)
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((_FOLDED if fold_case else _BYTES)[part] * up[:len(part)], out=total[1:])
        first, last = edges[::2], edges[1::2]
        found.append(_mixed((total[last] - total[first]) * down[first]))
        start = end
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of ``size`` words; fewer words count as one run, no words as none."""
    if not len(words):
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    out = np.full(n, size, np.uint64)
    for k in range(size):
        out = out * np.uint64(_BASE) + words[k:k + n]
    return _mixed(out)
