"""Distributed running totals and previous-row scans against brute force,
with one key holding most rows so that it spans many partitions."""

from __future__ import annotations

import random

from pyspark.sql import functions as F
from marketlake.operators.ordering import running_total
from marketlake.operators.sequence import previous_in_order


def _rows(n=3000, seed=5):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if rng.random() < 0.6 else f"k{rng.randint(0, 40)}"
        rows.append((key, rng.randint(0, 500), f"id{i:05d}", rng.choice([None, 1, 2, 3])))
    return rows


def test_running_total_matches_python(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "key string, t int, id string, v int")
    got = running_total(df, [F.col("t").desc(), F.col("id")], {"v": "run"}, partitions=8)
    ordered = sorted(rows, key=lambda r: (-r[1], r[2]))
    acc, expected = 0, {}
    for r in ordered:
        acc += r[3] or 0
        expected[r[2]] = acc
    assert {r["id"]: r["run"] for r in got.collect()} == expected


def test_previous_in_order_matches_python(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "key string, t int, id string, v int")
    got = previous_in_order(df, key="key", order=["t", "id"], carry=["id", "v"], partitions=8)
    by_key = {}
    for r in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        by_key.setdefault(r[0], []).append(r)
    expected = {}
    for seq in by_key.values():
        prev = None
        for r in seq:
            expected[r[2]] = (prev[2], prev[3]) if prev else (None, None)
            prev = r
    assert {r["id"]: (r["previous_id"], r["previous_v"]) for r in got.collect()} == expected
