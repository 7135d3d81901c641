"""Hashes of words and word shingles, computed for many texts at once with numpy.

Words are runs of non-white-space bytes (ASCII white space splits, ``A``-``Z``
are lower-cased, every other character stays as it is). All hashes are stable
64-bit values: the same word gives the same hash in every process.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Every ASCII character but letters and digits; splits words from their punctuation.
PUNCTUATION_AND_SPACE = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: Texts are hashed together up to this many bytes; a longer text is hashed alone.
CHUNK_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (splitmix finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse, extended on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, CHUNK_BYTES + 2)
            steps = np.full(size, _BASE & _MASK, dtype=np.uint64)
            steps[0] = 1
            self.up = np.cumprod(steps, dtype=np.uint64)
            steps[1:] = np.uint64(_INVERSE)
            self.down = np.cumprod(steps, dtype=np.uint64)
        return self.up, self.down


_POWERS = _Powers()


def _chunks(texts: Iterable[str | None]) -> Iterator[list[bytes]]:
    chunk, size = [], 0
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass")
        if chunk and size + len(data) > CHUNK_BYTES:
            yield chunk
            chunk, size = [], 0
        chunk.append(data)
        size += len(data) + 1
    if chunk:
        yield chunk


def word_hashes(texts: Iterable[str | None], breaks: np.ndarray = _SPACE) -> Iterator[np.ndarray]:
    """One array of word hashes per text, in text order; empty for no words.

    ``breaks`` says for each of the 256 byte values whether it separates words;
    the space must be one of them.
    """
    for chunk in _chunks(texts):
        data = np.frombuffer(b" " + b" ".join(chunk) + b" ", dtype=np.uint8)
        space = breaks[data]
        edges = np.flatnonzero(space[1:] != space[:-1]) + 1
        starts, ends = edges[::2], edges[1::2]
        up, down = _POWERS.upto(len(data))
        sums = np.cumsum(_BYTE_VALUES[_LOWER[data]] * up[: len(data)], dtype=np.uint64)
        hashes = mix((sums[ends - 1] - sums[starts - 1]) * down[starts])
        bounds = np.cumsum([1] + [len(x) + 1 for x in chunk])
        cuts = np.searchsorted(starts, bounds)
        for i in range(len(chunk)):
            yield hashes[cuts[i] : cuts[i + 1]]


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words; a shorter text is one run by itself."""
    if len(words) == 0:
        return words
    width = min(size, len(words))
    total = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for i in range(width):
        total = mix(total * np.uint64(_BASE) + words[i : len(words) - width + 1 + i])
    return total


def shingle_sets(texts: Iterable[str | None], size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for words in word_hashes(texts):
        yield np.unique(shingles(words, size))
