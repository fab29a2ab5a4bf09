"""Periodic runs against a direct comparison of every word with those behind it."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from marketlake.llm import repetition


def plain_runs(words):
    runs = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(24, 3 * period):
                runs.setdefault((start, length), period)
            start = max(end, start + 1)
    return sorted((start, length, period) for (start, length), period in runs.items())


@pytest.mark.parametrize("seed", range(4))
def test_runs_equal_plain_comparison(seed):
    rng, texts = random.Random(seed), []
    for _ in range(150):
        words = [rng.randrange(rng.choice([1, 2, 3, 50])) for _ in range(rng.randrange(1, 200))]
        for _ in range(rng.randrange(4)):
            start = rng.randrange(len(words))
            period = rng.randint(1, (len(words) - start) // 3 + 1)
            for i in range(start, min(len(words), start + rng.randint(3, 8) * period)):
                words[i] = words[start + (i - start) % period]
        texts.append(words)
    found = repetition.periodic_runs([np.array(t, dtype=np.uint64) for t in texts])
    assert found == [plain_runs(t) for t in texts]


def test_odd_texts(spark):
    texts = [None, "", "a b", "no no " * 20_000, "x y z " * 8 + "end", "a b"]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, start int")
    got = {r["doc_id"]: r for r in repetition.repetition_report(docs).collect()}
    assert [got[i]["n_runs"] for i in range(6)] == [0, 0, 0, 1, 1, 0]
    assert tuple(got[3])[2:6] == (0, 40_000, 1, 40_000_000)
    assert got[4]["collapsed_sha256"] == hashlib.sha256(b"x y z end").hexdigest()
    assert repetition.repetition_report(docs.limit(0)).count() == 0
