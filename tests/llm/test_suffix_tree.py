"""Scores of the suffix tree against the same tree built from plain dictionaries."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from marketlake.llm import suffix_tree

SETTINGS = suffix_tree.Settings()
#: Odd texts, made up for the test.
ODD = [None, "", " \n ", "A", "a b \x0b c", "x " * 3000]


def tokens(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), None]


def plain_scores(texts, held_out):
    """Base and tree scores of each text."""
    words = Counter(w for t, out in zip(texts, held_out) if not out for w in tokens(t))
    everything = sum(words.values()) + len(words) + 1
    follow = defaultdict(Counter)
    for text, out in zip(texts, held_out):
        line = [None, *tokens(text)]
        for i in range(1, 0 if out else len(line)):
            for n in range(1, SETTINGS.longest + 1):
                if i >= n:
                    follow[tuple(line[i - n:i])][line[i]] += 1
    states = {}

    def chance(context, word):
        if not context:
            return (words[word] + 1) / everything
        shorter = chance(context[1:], word)
        if not states.get(context):
            return shorter
        weight = len(follow[context])
        return (follow[context][word] + weight * shorter) / (follow[context].total() + weight)

    for context in sorted(follow, key=len):
        seen, gain = follow[context].total(), 0
        if seen < SETTINGS.least:
            continue
        for word, n in follow[context].items():
            shorter = 2 ** (round(-4 * math.log2(chance(context[1:], word))) / -4)
            weight = len(follow[context]) - (n == 1)
            gain += n * math.log((n - 1 + weight * shorter) / (seen - 1 + weight) / shorter)
        states[context] = gain >= SETTINGS.gain
    assert any(len(c) == 2 for c, state in states.items() if state)
    for text in texts:
        line = [None, *tokens(text)]
        yield (sum(math.log10(chance((), w)) for w in line[1:]),
               sum(math.log10(chance(tuple(line[max(0, i - SETTINGS.longest):i]), line[i])) for i in range(1, len(line))))


def test_scores_equal_a_plain_tree(spark):
    rng = random.Random(3)
    phrases = [[f"w{rng.randrange(60)}" for _ in range(6)] for _ in range(8)]
    texts = [" ".join(w for _ in range(rng.randrange(12)) for w in (rng.choice(phrases) if rng.random() < 0.6
                                                                     else [f"W{rng.randrange(60)}"]))
             for _ in range(300)] + ODD
    rows = [(i, t, i % 5 == 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id boolean")
    got = {r["doc_id"]: r for r in suffix_tree.scored_documents(docs, F.col("id"), block_tokens=2000).collect()}
    assert len(got) == len(texts)
    for (i, text, out), (base, tree) in zip(rows, plain_scores(texts, [r[2] for r in rows])):
        assert (got[i]["held_out"], got[i]["n_tokens"]) == (out, len(tokens(text)))
        assert math.isclose(got[i]["base_score"], base, rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(got[i]["score"], tree, rel_tol=1e-9, abs_tol=1e-9)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, None)], "doc_id long, text string")
    rows = suffix_tree.scored_documents(docs, F.lit(True)).collect()
    assert sorted(r["n_tokens"] for r in rows) == [1, 3] and all(r["score"] == r["base_score"] == 0 for r in rows)
    assert suffix_tree.scored_documents(docs.limit(0), F.lit(None).cast("boolean")).count() == 0


def test_frequent_contexts_are_tested_like_others(spark):
    """Their next words lie in many places, which must not change what the tree learns. The texts are made up."""
    rng = random.Random(5)
    texts = [" ".join(rng.choice(["a b c", "a b d", f"a w{rng.randrange(40)}", f"w{rng.randrange(40)} b"])
                      for _ in range(rng.randrange(12))) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    usual, spread = ({r["doc_id"]: r["score"] for r in suffix_tree.scored_documents(
        docs, F.col("doc_id") % 5 == 0, SETTINGS._replace(hot=hot), block_tokens=500).collect()} for hot in (10**9, 20))
    assert len(usual) == len(texts) and all(math.isclose(usual[i], spread[i], rel_tol=1e-9) for i in usual)
