"""Hashes of words and of runs of words, for use inside tasks.

Words are what ``bytes.split`` makes of a text: runs without ASCII white space. Hashes are 64 bits
wide and the same on every executor.
"""

from __future__ import annotations

import numpy as np
import xxhash

FACTOR = 0x9E3779B97F4A7C15
MASK = 2**64 - 1


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def run_hashes(values: np.ndarray, size: int, factor: int = FACTOR) -> np.ndarray:
    """The hash of every run of ``size`` neighbouring values, by its start: runs of 1, 2, 4, ...
    are put together as the binary digits of ``size`` ask for. Empty for fewer values."""
    n = len(values) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    done, length = None, 0
    part, width = values, 1
    while True:
        if size & width:
            if done is None:
                done, length = part, width
            else:
                stop = len(values) - length - width + 1
                done = done[:stop] * np.uint64(pow(factor, width, 2**64)) + part[length : length + stop]
                length += width
        if 2 * width > size:
            return done[:n]
        part = part[:-width] * np.uint64(pow(factor, width, 2**64)) + part[width:]
        width *= 2


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64, so that any part of a hash is as good as another."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))
