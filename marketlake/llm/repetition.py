"""Stretches of text that repeat with a period, found by matching blocks of words inside each text."""

from __future__ import annotations

import hashlib
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.hashing import WordHasher, scramble, text_groups

#: A run has at least so many words, and at least so many times its period.
LEAST_WORDS, LEAST_PERIODS = 24, 3
#: Words in the smallest block; every run holds one whose next copy also lies in the run.
BLOCK = 8

RUN_SCHEMA = ("n_runs long, start long, length long, period long, exponent_milli long, "
              "runs_sha256 string, collapsed_sha256 string")
RUN_FIELDS = [part.split()[0] for part in RUN_SCHEMA.split(", ")]


class WaveletMatrix:
    """Answers, for many ranges of an integer array at once, which value comes next."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in reversed(range(max(1, int(values.max()).bit_length()))):
            ones = (values >> bit & 1).astype(bool)
            before = np.concatenate([[0], np.cumsum(~ones)])
            self.levels.append((bit, before))
            values = np.concatenate([values[~ones], values[ones]])

    def smaller(self, low: np.ndarray, high: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many values in ``[low, high)`` are below ``limit``."""
        count = np.where(limit >> (self.levels[0][0] + 1) > 0, high - low, 0)
        for bit, before in self.levels:
            one = (limit >> bit & 1).astype(bool)
            low0, high0 = before[low], before[high]
            count += np.where(one, high0 - low0, 0)
            low = np.where(one, low - low0 + before[-1], low0)
            high = np.where(one, high - high0 + before[-1], high0)
        return count

    def ordered(self, low: np.ndarray, high: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The value at ``place`` (from 0) when those in ``[low, high)`` are sorted."""
        value = np.zeros(len(low), dtype=np.int64)
        for bit, before in self.levels:
            low0, high0 = before[low], before[high]
            one = place >= high0 - low0
            place = np.where(one, place - (high0 - low0), place)
            value += one.astype(np.int64) << bit
            low = np.where(one, low - low0 + before[-1], low0)
            high = np.where(one, high - high0 + before[-1], high0)
        return value

    def successor(self, low: np.ndarray, high: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The smallest value of at least ``least`` in each range, or -1."""
        place = self.smaller(low, high, least)
        found = np.full(len(low), -1, dtype=np.int64)
        some = np.flatnonzero(place < high - low)
        found[some] = self.ordered(low[some], high[some], place[some])
        return found


def sorted_suffixes(words: np.ndarray) -> tuple[np.ndarray, dict[int, tuple[np.ndarray, np.ndarray]]]:
    """The suffix array, and for each block size which part of it begins with the block at each grid place.

    Suffixes are sorted by ever longer beginnings. Sizes are powers of two
    from ``BLOCK`` on, as long as any block of that size occurs twice.
    """
    n, size, parts, rank = len(words), 1, {}, words
    order = np.argsort(rank, kind="stable")
    while True:
        key = rank[order]
        first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        ends = np.concatenate([first[1:], [n]])
        group = np.repeat(np.arange(len(first)), ends - first)
        rank = np.empty(n, dtype=np.int64)
        rank[order] = group
        if size >= BLOCK:
            grid = rank[:n - size + 1:size]
            parts[size] = first[grid], ends[grid]
        if len(first) == n:
            return order, parts
        behind = np.zeros(n, dtype=np.int64)
        behind[:n - size] = rank[size:] + 1
        rank, size = rank * (n + 1) + behind, 2 * size
        order = np.argsort(rank, kind="stable")


class Stretches:
    """The longest stretches whose words equal those a given period further on.

    Of each period the last one is remembered, so places asked for in
    ascending order cost no more than the stretches are long.
    """

    def __init__(self, words: np.ndarray):
        self.words, self.last = words, {}

    def around(self, place: int, period: int) -> tuple[int, int]:
        """Start and end of the stretch around ``place``."""
        start, end = self.last.get(period, (0, -1))
        if not start <= place < end:
            self.last[period] = start, end = self.edge(place, period, -1), self.edge(place, period, 1)
        return start, end

    def edge(self, place: int, period: int, way: int) -> int:
        words, step = self.words, 32
        most = len(words) - period if way > 0 else 0
        while place != most:
            other = min(place + step, most) if way > 0 else max(place - step, most)
            a, b = min(place, other), max(place, other)
            same = words[a:b] == words[a + period:b + period]
            if not same.all():
                return a + int(np.argmin(same)) if way > 0 else b - int(np.argmin(same[::-1]))
            place, step = other, 2 * step
        return place


def first_of_chains(pairs: np.ndarray, size: int) -> np.ndarray:
    """Places and periods without those that follow one block behind another of the same period."""
    pairs = pairs[np.lexsort(pairs.T)]
    follows = (np.diff(pairs[:, 1]) == 0) & (np.diff(pairs[:, 0]) <= size)
    return pairs[np.concatenate([[True], ~follows])] if len(pairs) else pairs


def candidates(words: np.ndarray) -> np.ndarray:
    """Places and periods that include one of every run, as two columns.

    A block on a grid of its own size looks for its copies in the window
    behind it. The smallest blocks take every copy within twice their size.
    A larger block starts looking one size further on, where it has at most two
    copies or a progression of them. Then it lies in a stretch of a short
    period, as its copies do, and the run's period sets these stretches apart.
    """
    order, parts = sorted_suffixes(words)
    tree, found = WaveletMatrix(order), [np.zeros((0, 2), dtype=np.int64)]
    own, behind = Stretches(words), Stretches(words)
    for size, (low, high) in parts.items():
        repeated = np.flatnonzero(high - low > 1)
        start, low, high = repeated * size, low[repeated], high[repeated]
        at = start + (1 if size == BLOCK else size) - 1
        copies = []
        while len(start) and (size == BLOCK or len(copies) < 2):
            at = tree.successor(low, high, at + 1)
            near = (at > 0) & (at < start + 2 * size)
            start, low, high, at = start[near], low[near], high[near], at[near]
            copies.append(np.stack([start, at - start], axis=1))
        if copies:
            found.append(first_of_chains(np.concatenate(copies), size))
        if size > BLOCK and len(start):
            first = copies[0][np.searchsorted(copies[0][:, 0], start), 1]
            short = at - start - first
            for s, distance, period in np.stack([start, first, short])[:, 2 * short <= size].T.tolist():
                edges = zip(own.around(s, period), behind.around(s + distance, period))
                found += [np.array([[s, theirs - mine]]) for mine, theirs in edges if theirs > mine]
    pairs = np.concatenate(found)
    pairs = pairs[pairs.sum(axis=1) < len(words)]
    return pairs[np.lexsort(pairs.T)]


def periodic_runs(texts: list[np.ndarray]) -> list[list[tuple[int, int, int]]]:
    """For each text, an array of integers, the start, length and smallest period of its runs, sorted.

    A run cannot be extended without breaking its period.
    """
    if not texts:
        return []
    # Each text ends with a word of its own, so nothing repeats across texts.
    _, words = np.unique(np.concatenate(texts), return_inverse=True)
    ends = np.cumsum([len(t) for t in texts])
    words = np.insert(words, ends, len(words) + np.arange(len(texts)))
    begins = ends + np.arange(len(texts)) - [len(t) for t in texts]
    stretches, runs = Stretches(words), {}
    for place, period in candidates(words).tolist():
        start, end = stretches.around(place, period)
        length = end - start + period
        if end > start and length >= max(LEAST_WORDS, LEAST_PERIODS * period):
            runs[start, length] = min(period, runs.get((start, length), period))
    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for (start, length), period in sorted(runs.items()):
        text = int(np.searchsorted(begins, start, side="right")) - 1
        out[text].append((start - int(begins[text]), length, period))
    return out


def repeats_a_block(words: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """For each text, whether some block of words occurs twice in it; a text with a run has one."""
    n = len(words) - BLOCK + 1
    out = np.zeros(len(begins) - 1, dtype=bool)
    if n < 1:
        return out
    text = np.repeat(np.arange(len(out)), np.diff(begins))
    block = scramble(text[:n].astype(np.uint64))
    for i in range(BLOCK):
        block = scramble(block + words[i:i + n])
    order = np.argsort(block)
    twice = order[1:][block[order[1:]] == block[order[:-1]]]
    out[text[twice]] = True
    return out


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words left when each run keeps its first period only."""
    if not runs:
        return words
    edge = np.zeros(len(words) + 1, dtype=np.int64)
    for start, length, period in runs:
        edge[start + period] += 1
        edge[start + length] -= 1
    return [w for w, inside in zip(words, edge.cumsum()) if not inside]


def summary(words: list[bytes], runs: list[tuple[int, int, int]]) -> tuple:
    best = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=(None,) * 3)
    listed = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
    return (len(runs), *best, 1000 * best[1] // best[2] if runs else None,
            hashlib.sha256(listed.encode()).hexdigest(),
            hashlib.sha256(b" ".join(collapsed(words, runs))).hexdigest())


def describe_repetition(texts: pd.Series) -> pd.DataFrame:
    hasher, rows = WordHasher(), []
    for group in text_groups((t or "").encode() for t in texts):
        hashes, begins = hasher.hash(group)
        some = np.flatnonzero(repeats_a_block(hashes, begins)).tolist()
        runs = dict(zip(some, periodic_runs([hashes[begins[i]:begins[i + 1]] for i in some])))
        rows += [summary(text.split(), runs.get(i, [])) for i, text in enumerate(group)]
    return pd.DataFrame(rows, columns=RUN_FIELDS).astype({c: "Int64" for c in RUN_FIELDS[:5]})


def repetition_report(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Per document: its periodic runs, the one repeated most, and the text with each run collapsed.

    Words are runs of characters other than ASCII blanks, compared exactly. A
    run is a stretch of at least 24 words and three periods that cannot be
    extended. Of runs with the same number of periods, the first counts as
    repeated most.

    Every input row gives one row; NULL texts, like empty ones, have no words
    and no run. Only the id and the text are read, so other columns cannot
    clash. Texts are worked on in groups of about 2 MB, longer ones alone.
    """
    found = F.pandas_udf(describe_repetition, RUN_SCHEMA)
    return (docs.select(F.col(id_col), found(F.col(text_col)).alias("_found"))
                .select(id_col, "_found.*"))
