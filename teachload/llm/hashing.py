"""64-bit hashes of the words of a text and of runs of words, computed with numpy.

A word is a run of bytes other than space and ``\\t \\n \\v \\f \\r``. Equal words
have equal hashes in every process; arithmetic wraps at 64 bits throughout.
"""

from __future__ import annotations

import re

import numpy as np

SPACE = re.compile(rb"[ \t-\r]")
PIECE = 1 << 20
BASE = 0x9E3779B97F4A7C15
RUN = 0xC2B2AE3D27D4EB4F


def _tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2**64."""
    up = np.full(length, BASE, np.uint64)
    down = np.full(length, pow(BASE, -1, 2**64), np.uint64)
    up[:1] = down[:1] = 1
    return np.cumprod(up), np.cumprod(down)


class WordHasher:
    """Hashes the words of one text after another; keeps its tables between calls."""

    def __init__(self) -> None:
        self.letters = np.random.default_rng(7).integers(1, 2**64, 256, np.uint64)
        self.is_word = np.array([not SPACE.match(bytes([b])) for b in range(256)])
        self.up, self.down = _tables(1 << 16)

    def __call__(self, data: bytes) -> np.ndarray:
        """One hash a word, in order. Long texts go piece by piece, cut at white space."""
        if len(data) <= PIECE:
            return self._piece(data)
        parts, at = [], 0
        while at < len(data):
            cut = SPACE.search(data, at + PIECE)
            end = cut.start() if cut else len(data)
            parts.append(self._piece(data[at:end]))
            at = end
        return np.concatenate(parts)

    def _piece(self, data: bytes) -> np.ndarray:
        if len(data) > len(self.up):
            self.up, self.down = _tables(2 * len(data))
        codes = np.frombuffer(data, np.uint8)
        edges = np.flatnonzero(np.diff(self.is_word[codes], prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(self.letters[codes] * self.up[: len(codes)], out=sums[1:])
        h = (sums[ends] - sums[starts]) * self.down[starts]
        h ^= h >> np.uint64(32)
        h *= np.uint64(0xD6E8FEB86659FD93)
        return h ^ (h >> np.uint64(32))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` consecutive words; empty if there are fewer."""
    if len(words) < length:
        return np.zeros(0, np.uint64)
    out, done = None, 0
    block, width, factor = words, 1, RUN
    while True:
        if length & width:
            if out is None:
                out = block
            else:
                n = len(words) - done - width + 1
                out = out[:n] * np.uint64(factor) + block[done : done + n]
            done += width
        if done == length:
            return out[: len(words) - length + 1]
        block = block[:-width] * np.uint64(factor) + block[width:]
        width, factor = 2 * width, factor * factor % 2**64


def sliding(reduce, values: np.ndarray, width: int) -> np.ndarray:
    """``reduce`` (np.minimum or np.maximum) over every ``width`` consecutive values."""
    size = 1
    while 2 * size <= width:
        values = reduce(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return reduce(values[:-rest], values[rest:]) if rest else values
