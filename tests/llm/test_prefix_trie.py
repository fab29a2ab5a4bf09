"""The conversation trie against one built from whole rebuilt conversations."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from marketlake.llm import prefix_trie


def plain_trie(turns, branches):
    own = defaultdict(list)
    for conv, turn, role, text in turns:
        if conv is not None:
            own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(rows)] for c, rows in own.items()}
    rebuilt = {c: tuple(own.get(branches[c][0], [])[:branches[c][1]] + rows[branches[c][1]:]) for c, rows in own.items()}
    members, children, out = defaultdict(list), defaultdict(set), {}
    for conv, sequence in rebuilt.items():
        for depth in range(len(sequence) + 1):
            members[sequence[:depth]].append(conv)
            if depth:
                children[sequence[:depth - 1]].add(sequence[:depth])

    def walk(node):
        below = [walk(child) for child in children[node]]
        leaves = sum(b[0] for b in below) or 1
        saved = sum(b[1] for b in below) + (len(members[node]) - 1) * (len(node[-1][1].encode()) if node else 0)
        ends = ",".join(str(c) for c in sorted(members[node]) if rebuilt[c] == node)
        out[min(members[node]), len(node)] = (
            min(members[node[:-1]]) if node else None, len(members[node]), len(below), leaves, saved,
            hashlib.sha256(ends.encode()).hexdigest())
        return leaves, saved

    walk(())
    return out


def test_trie_equals_rebuilt_conversations(spark):
    # Made-up chat turns: many alike, one conversation of a third of all rows, NULLs in every column.
    rng = random.Random(5)
    turns = [(c, t, rng.choice(["user", "assistant", None]), rng.choice(["hi", "é", "", None, f"t{t}"]))
             for c in range(-3, 60) for t in range(rng.randrange(1, 7))]
    turns += [(7, 10 + t, "user", f"long {t % 3}") for t in range(120)] + [(None, 1, "user", "x"), (8, None, "user", "first")]
    branches = {c: (c - c % 5, rng.randrange(6)) for c in {t[0] for t in turns} - {None}}
    got = prefix_trie.conversation_trie(
        spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"),
        spark.createDataFrame([(c, *b) for c, b in branches.items()], "conv_id long, base_id long, head_turns int"))
    assert {(r[0], r[1]): tuple(r)[2:] for r in got.collect()} == plain_trie(turns, branches)
    assert prefix_trie.conversation_trie(
        spark.createDataFrame([], "conv_id long, turn long, role string, text string"),
        spark.createDataFrame([], "conv_id long, base_id long, head_turns int")).count() == 0
