"""Scoring texts with a probabilistic suffix tree over words, whose counts stay spread over the cluster."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.hashing import WordHasher, scramble, text_groups

#: Stands for the end of a text, which also precedes the next one.
END = np.uint64(1)

QUESTION_SCHEMA = "block int, bucket int, upper binary, lower binary, shorter binary, counts binary"
ANSWER_SCHEMA = "block int, depth int, bucket int, counts binary, followers binary"
TALLY_SCHEMA = "context long, n long, shorter int, words long"
#: Stands in place of a bucket where an answer names a spread context and its next words.
SPREAD = -1
SCORE_SCHEMA = "id string, held_out boolean, n_tokens long, n_known long, base_score double, score double"


class Settings(NamedTuple):
    """How the tree grows and how its distributions are smoothed."""
    longest: int = 2          #: words in the longest context
    least: int = 16           #: a context seen less often is not looked at
    gain: float = 1.0         #: nats by which a context must predict better than the next shorter one
    hot: int = 2_000_000      #: the next words of a context seen so often are spread over all buckets


class Corpus(NamedTuple):
    """Sizes of the training texts and of the parts that the work is split into."""
    tokens: int
    words: int
    blocks: int


def tokens_of(texts: pd.Series, hasher: WordHasher) -> np.ndarray:
    """Hashes of the words of all texts, with ``END`` behind each text."""
    out = []
    for group in text_groups(((t or "").encode().lower() for t in texts), 1 << 19):
        words, begins = hasher.hash(group)
        out.append(np.insert(words, begins[1:], END))
    return np.concatenate(out)


def packed(values: np.ndarray, starts: np.ndarray) -> list[bytes]:
    """The parts of an array that begin at ``starts``, each with all first bytes first, which compresses well."""
    return [part.view(np.uint8).reshape(len(part), -1).T.tobytes()
            for part in np.split(values, starts[1:])] if len(starts) else []


def unpacked(parts: pd.Series, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.concatenate([np.frombuffer(part, dtype=np.uint8).reshape(size, -1).T.copy().view(kind).ravel()
                           for part in parts])


def measured(docs: DataFrame, block_tokens: int) -> Corpus:
    """Count the training tokens, the distinct ones among them, and how many blocks hold all tokens.

    There are at least as many blocks as the session has shuffle partitions.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = WordHasher()
        for frame in frames:
            tokens = tokens_of(frame["text"], hasher)
            train = np.repeat(frame["train"].to_numpy(), np.diff(np.flatnonzero(tokens == END), prepend=-1))
            word, inverse = np.unique(tokens, return_inverse=True)
            yield pd.DataFrame({"word": word.view(np.int64), "n": np.bincount(inverse, train).astype(np.int64)})
            yield pd.DataFrame({"word": [None], "n": [len(tokens)]}).astype("Int64")

    counts = docs.select("text", "train").mapInPandas(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    all_tokens, tokens, words = counts.selectExpr(
        "coalesce(sum(n) FILTER (WHERE word IS NULL), 0)", "coalesce(sum(n) FILTER (WHERE word IS NOT NULL), 0)",
        "count_if(word IS NOT NULL AND n > 0)").first()
    least = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return Corpus(tokens, words, max(least, 1 + all_tokens // block_tokens))


class Walk:
    """All tokens of a block of texts, taken down the tree one word of context at a time.

    At each depth the block asks for every distinct context with its next word,
    once, how often it occurs in training and whether the context is a state of
    the tree. Questions are put in a fixed order, so answers need no keys.
    """

    def __init__(self, frame: pd.DataFrame, corpus: Corpus, settings: Settings):
        self.corpus, self.settings = corpus, settings
        self.tokens = tokens_of(frame["text"], WordHasher())
        self.ends = np.flatnonzero(self.tokens == END)
        self.train = np.repeat(frame["train"].to_numpy(), np.diff(self.ends, prepend=-1))
        self.depth, self.grams = 0, self.tokens
        self.context = np.zeros(len(self.tokens), dtype=np.uint64)
        self.seen = np.zeros(len(self.tokens), dtype=np.int64)
        self.active = np.arange(len(self.tokens))
        self.probability = np.ones(len(self.tokens))

    def ask(self) -> pd.DataFrame:
        """This depth's questions, one row for each bucket that answers some of them."""
        grams, context = self.grams[self.active], self.context[self.active]
        _, first, self.inverse = np.unique(grams, return_index=True, return_inverse=True)
        grams, context = grams[first], scramble(context[first])
        self.hot = (self.seen[self.active] >= self.settings.hot) & (self.depth > 0)
        hot = self.hot[first]
        bucket = (np.where(hot | (self.depth == 0), grams, context) % np.uint64(self.corpus.blocks)).astype(np.int32)
        # Spread contexts have buckets of their own, behind the others.
        bucket += hot * np.int32(self.corpus.blocks)
        upper = (context if self.depth else grams) >> np.uint64(32)
        self.order = np.lexsort((grams, upper, bucket))
        columns = {"upper": upper.astype(np.uint32), "lower": grams.astype(np.uint32),
                   "shorter": np.rint(-4 * np.log2(self.probability[self.active][first])).astype(np.uint8),
                   "counts": np.bincount(self.inverse, self.train[self.active]).astype(np.uint32)}
        bucket = bucket[self.order]
        starts = np.flatnonzero(np.diff(bucket, prepend=-1))
        return pd.DataFrame({"bucket": bucket[starts],
                             **{name: packed(values[self.order], starts) for name, values in columns.items()}})

    def hear(self, counts: np.ndarray, followers: np.ndarray, spread: dict[int, int]) -> None:
        """Take in the answers to the last questions and move on to contexts of one more word.

        ``spread`` holds the numbers of next words of spread contexts, of which each bucket knows only a share.
        """
        back = np.empty(len(counts), dtype=np.int64)
        back[self.order] = np.arange(len(counts))
        back = back[self.inverse]
        found, followers = np.zeros(len(self.tokens), dtype=np.int64), followers[back].astype(np.float64)
        found[self.active] = counts[back]
        if self.depth == 0:
            self.known = found
            self.probability = (found + 1) / (self.corpus.tokens + self.corpus.words + 1)
        else:
            name, same = np.unique(context_name(scramble(self.context[self.active[self.hot]])), return_inverse=True)
            followers[self.hot] = np.array([spread[n] for n in name.tolist()], dtype=np.float64)[same]
            state, weight = self.active[followers > 0], followers[followers > 0]
            self.probability[state] = ((found[state] + weight * self.probability[state])
                                       / (self.seen[state] + weight))
        # What now ends with a word is the context of the one behind it; the block's last token is an END.
        self.depth, self.context, self.seen = self.depth + 1, np.roll(self.grams, 1), np.roll(found, 1)
        deep = self.seen >= self.settings.least
        if self.depth > 1:
            deep &= np.roll(self.tokens, 1) != END
        self.active = np.flatnonzero(deep)
        self.grams = scramble(self.context * np.uint64(3) + self.tokens)


def context_name(context: np.ndarray) -> np.ndarray:
    """The half of a context's hash that questions carry."""
    return context >> np.uint64(32)


def totals(questions: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each different question's context, its count in all blocks and its word's rarity without it; and who asked."""
    upper, lower, counts = (unpacked(questions[c], np.uint32).astype(np.uint64) for c in ("upper", "lower", "counts"))
    key, first, inverse = np.unique(upper << np.uint64(32) | lower, return_index=True, return_inverse=True)
    return context_name(key), np.bincount(inverse, counts), unpacked(questions["shorter"], np.uint8)[first], inverse


def tested(context: np.ndarray, total: np.ndarray, shorter: np.ndarray, words: np.ndarray | int,
           settings: Settings) -> np.ndarray:
    """Of each context, numbered from 0: how many next words it has, below zero if it isn't a state.

    Each training occurrence is predicted from the others of its context; the
    context is a state if that is better than without it. ``words`` tells how
    many next words an entry stands for.
    """
    words = np.broadcast_to(words, total.shape)
    seen, followers = np.bincount(context, total * words), np.bincount(context, (total > 0) * words)
    some = np.flatnonzero((total > 0) & (seen[context] > 1))
    # Quarters of a binary digit are exact enough for a test.
    n, shorter = total[some], np.exp2(shorter[some] / -4)
    weight = followers[context[some]] - (n == 1)
    gains = n * np.log((n - 1 + weight * shorter) / (seen[context[some]] - 1 + weight) / shorter) * words[some]
    state = np.bincount(context[some], gains, len(seen)) >= settings.gain
    return np.where(state, followers, -followers).astype(np.int32)


def answered(questions: pd.DataFrame, depth: int, settings: Settings) -> pd.DataFrame:
    """Add up the counts of all blocks and test each context on its training occurrences.

    A context's distribution gives the next shorter one as much weight as it
    has different next words.
    """
    context, total, shorter, inverse = totals(questions)
    context = np.cumsum(np.diff(context, prepend=context[:1]) != 0)
    followers = tested(context, total, shorter, 1, settings)[context]
    starts = np.cumsum(questions["shorter"].map(len).to_numpy()) - questions["shorter"].map(len).to_numpy()
    return pd.DataFrame({"block": questions["block"].to_numpy(), "depth": depth, "bucket": questions["bucket"].to_numpy(),
                         "counts": packed(total.astype(np.int64)[inverse], starts),
                         "followers": packed(followers[inverse], starts)})


def spread_states(asked: DataFrame, depth: int, blocks: int, settings: Settings) -> DataFrame:
    """Test the spread contexts and tell every block how many next words each has.

    A test depends only on how many next words share a count and a rarity, so
    each bucket tallies its own, and no next word leaves it.
    """

    def tally(questions: pd.DataFrame) -> pd.DataFrame:
        if questions["bucket"].iat[0] < blocks:
            return pd.DataFrame({"context": [], "n": [], "shorter": [], "words": []}, dtype=np.int64)
        context, total, shorter, _ = totals(questions)
        rows = pd.DataFrame({"context": context.astype(np.int64), "n": total.astype(np.int64), "shorter": shorter})
        return rows[rows["n"] > 0].value_counts().rename("words").reset_index()

    def test(rows: pd.DataFrame) -> pd.DataFrame:
        total, words = rows["n"].to_numpy().astype(np.float64), rows["words"].to_numpy()
        followers = tested(np.zeros(len(rows), dtype=np.int64), total, rows["shorter"].to_numpy(), words, settings)
        return pd.DataFrame({"counts": [rows["context"].to_numpy()[:1].tobytes()], "followers": [followers.tobytes()]})

    tallies = asked.groupBy("bucket").applyInPandas(tally, TALLY_SCHEMA)
    states = (tallies.groupBy("context", "n", "shorter").agg(F.sum("words").alias("words"))
                     .groupBy("context").applyInPandas(test, "counts binary, followers binary"))
    return states.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(depth).alias("depth"),
                         F.lit(SPREAD).alias("bucket"), "counts", "followers")


def answering(depth: int, settings: Settings) -> Callable[[pd.DataFrame], pd.DataFrame]:
    return lambda questions: answered(questions, depth, settings)


def after_walk(corpus: Corpus, settings: Settings, finish: Callable[[pd.DataFrame, Walk], pd.DataFrame]):
    """A function of a block's texts and its answers so far that applies ``finish`` at the place reached."""

    def run(frame: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        walk = Walk(frame, corpus, settings)
        for _, part in answers.sort_values(["depth", "bucket"]).groupby("depth"):
            walk.ask()
            named, part = part[part["bucket"] == SPREAD], part[part["bucket"] != SPREAD]
            spread = dict(zip(np.frombuffer(b"".join(named["counts"]), dtype=np.int64).tolist(),
                              np.frombuffer(b"".join(named["followers"]), dtype=np.int32).tolist()))
            walk.hear(unpacked(part["counts"], np.int64), unpacked(part["followers"], np.int32), spread)
        return finish(frame, walk)

    return run


def questions(frame: pd.DataFrame, walk: Walk) -> pd.DataFrame:
    rows = walk.ask()
    rows.insert(0, "block", frame["block"].iloc[0] if len(frame) else 0)
    return rows


def scores(frame: pd.DataFrame, walk: Walk) -> pd.DataFrame:
    starts = np.concatenate([[0], walk.ends[:-1] + 1])
    base = np.log10((walk.known + 1) / (walk.corpus.tokens + walk.corpus.words + 1))
    return pd.DataFrame({"id": frame["id"], "held_out": ~frame["train"], "n_tokens": np.diff(walk.ends, prepend=-1),
                         "n_known": np.add.reduceat((walk.known > 0).astype(np.int64), starts),
                         "base_score": np.add.reduceat(base, starts),
                         "score": np.add.reduceat(np.log10(walk.probability), starts)})


def scored_documents(docs: DataFrame, held_out: Column, settings: Settings = Settings(),
                     block_tokens: int = 1_600_000, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """The log10 probability of each text, by single words and by a probabilistic suffix tree.

    Tokens are words, runs of characters other than ASCII blanks with A-Z in
    lower case, and an end behind each text. Texts for which ``held_out`` is
    true teach the model nothing; all are scored. ``base_score`` uses the
    tokens' own counts plus one. In the tree a context of up to
    ``settings.longest`` tokens is a state if it predicts better than the next
    shorter one, with which its distribution is smoothed; each token is scored
    in the longest state that its predecessors end with.

    Texts are dealt into blocks of about ``block_tokens``. Each asks once for
    every distinct context and next word in it, so no word, however frequent,
    makes more than one row per block, and counts are never gathered in one
    place. Every input row gives one row. A NULL text is an empty one, of one
    token; a NULL ``held_out`` is false. Extra columns are not read. Without
    training texts every token has probability 1 in the base, and in the tree.
    """
    kind = docs.schema[id_col].dataType
    docs = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"),
                       (~F.coalesce(held_out, F.lit(False))).alias("train"))
    corpus = measured(docs, block_tokens)
    block = F.pmod(F.xxhash64("id"), F.lit(corpus.blocks)).cast("int")
    texts = docs.withColumn("block", block).repartition(corpus.blocks, "block").groupBy("block")
    answers = docs.sparkSession.createDataFrame([], ANSWER_SCHEMA).repartition(corpus.blocks, "block")
    for depth in range(settings.longest + 1):
        asked = (texts.cogroup(answers.groupBy("block"))
                      .applyInPandas(after_walk(corpus, settings, questions), QUESTION_SCHEMA))
        # Dealt out before they are put together, so the answers of each depth are shuffled once.
        answers = answers.unionByName(asked.groupBy("bucket").applyInPandas(answering(depth, settings), ANSWER_SCHEMA)
                                           .repartition(corpus.blocks, "block"))
        if depth and corpus.tokens >= settings.hot:
            answers = answers.unionByName(spread_states(asked, depth, corpus.blocks, settings)
                                          .repartition(corpus.blocks, "block"))
    return (texts.cogroup(answers.groupBy("block")).applyInPandas(after_walk(corpus, settings, scores), SCORE_SCHEMA)
                 .select(F.col("id").cast(kind).alias(id_col), "held_out", "n_tokens", "n_known",
                         F.lit(corpus.tokens).cast("long").alias("train_tokens"), "base_score", "score"))
