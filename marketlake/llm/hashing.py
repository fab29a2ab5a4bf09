"""Hashing all words of many texts at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

#: Odd multipliers; arithmetic is modulo 2^64.
STEP, INVERSE = 0x9E3779B97F4A7C13, pow(0x9E3779B97F4A7C13, -1, 1 << 64)
SCRAMBLE = np.uint64(0xBF58476D1CE4E5B9)


def scramble(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(31))) * SCRAMBLE
    values = (values ^ (values >> np.uint64(29))) * np.uint64(STEP)
    return values ^ (values >> np.uint64(32))


def text_groups(texts: Iterable[bytes], most_bytes: int = 1 << 21) -> Iterator[list[bytes]]:
    """Consecutive texts in groups of about ``most_bytes``, at least one text each."""
    group, size = [], 0
    for text in texts:
        if group and size + len(text) > most_bytes:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


class WordHasher:
    """Hashes runs of non-blank bytes: the sum of a random value per byte times a power of its place."""

    def __init__(self, blanks: bytes = b" \t\n\v\f\r"):
        self.values = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
        self.values[list(blanks)] = 0
        self.powers = self.inverses = np.ones(1, dtype=np.uint64)

    def hash(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The hash of every word, and for each text where its words begin (one more entry ends them)."""
        joined = np.frombuffer(b" ".join([b"", *texts, b""]), dtype=np.uint8)
        if len(joined) > len(self.powers):
            size = 1 << len(joined).bit_length()
            steps = np.ones((2, size), dtype=np.uint64)
            steps[0, 1:], steps[1, 1:] = np.uint64(STEP), np.uint64(INVERSE)
            self.powers, self.inverses = np.cumprod(steps, axis=1, dtype=np.uint64)
        terms = self.values[joined]
        filled = terms != 0
        starts = np.flatnonzero(filled[1:] & ~filled[:-1]) + 1
        begins = np.cumsum([1, *(len(t) + 1 for t in texts)])
        if not len(starts):
            return np.zeros(0, dtype=np.uint64), np.zeros(len(begins), dtype=np.int64)
        terms *= self.powers[:len(terms)]
        hashes = scramble(np.add.reduceat(terms, starts) * self.inverses[starts])
        return hashes, np.searchsorted(starts, begins)
