"""Keeping documents that are mostly content, by labelling their sequence of lines."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.columns import bounded_sample, per_document

BLANKS = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
UPPER = bytes(range(65, 91))
LETTERS = UPPER + bytes(range(97, 123)) + bytes(range(128, 256))
DIGITS = bytes(range(48, 58))
MARKS = b"!?" + SYMBOLS.encode()

WINDOW = 8
BOILERPLATE, CONTENT = 0, 1
FEATURES = 8

SCHEMA = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "content_share double")


class LineModel(NamedTuple):
    """Weights of a linear-chain conditional random field with two states."""
    emission: np.ndarray    # features x states
    transition: np.ndarray  # state before x state after


def line_features(lines: list[bytes]) -> np.ndarray:
    """One row of features per line that has a word."""
    rows, seen = [], set()
    for line in lines:
        words = line.split()
        size = sum(map(len, words))
        letters = size - len(line.translate(None, b" \t\n\v\f\r" + LETTERS))
        upper = len(line) - len(line.translate(None, UPPER))
        digits = len(line) - len(line.translate(None, DIGITS))
        marks = len(line) - len(line.translate(None, MARKS))
        rows.append((1.0, min(len(words), 40) / 40, upper / max(letters, 1), digits / size,
                     min(marks / len(words), 1.0), 1 - letters / size, line in seen,
                     1 - len(set(words)) / len(words)))
        seen.add(line)
    return np.array(rows, dtype=np.float64).reshape(-1, FEATURES)


def lines_with_words(data: bytes) -> list[bytes]:
    return [line for line in data.split(b"\n") if line.split()]


def content_lines(features: np.ndarray, model: LineModel) -> list[bool]:
    """Viterbi decoding: whether each line is content in the likeliest sequence of states."""
    scores = (features @ model.emission).tolist()
    (bb, bc), (cb, cc) = model.transition.tolist()
    back, (boiler, content) = [], scores[0]
    for to_boiler, to_content in scores[1:]:
        stay_b, from_c, from_b, stay_c = boiler + bb, content + cb, boiler + bc, content + cc
        back.append((from_c > stay_b, stay_c >= from_b))
        boiler, content = max(stay_b, from_c) + to_boiler, max(from_b, stay_c) + to_content
    states = [content >= boiler]
    for into_boiler, into_content in reversed(back):
        states.append(into_content if states[-1] else into_boiler)
    return states[::-1]


def repeated_words(words: list[bytes]) -> int:
    """Words inside a run of WINDOW words that occurs at least twice in the text."""
    if len(words) <= WINDOW:
        return 0
    codes = np.fromiter(map(hash, words), dtype=np.int64, count=len(words)).view(np.uint64)
    runs = np.zeros(len(words) - WINDOW + 1, dtype=np.uint64)
    for i in range(WINDOW):
        runs = (runs ^ codes[i:i + len(runs)]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(29)
    _, inverse, counts = np.unique(runs, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(counts[inverse] > 1)
    edge = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + WINDOW, -1)
    return int((edge.cumsum() > 0).sum())


def scan_text(text: str, model: LineModel | None) -> dict:
    data = text.encode()
    words, lines = data.split(), lines_with_words(data)
    share = 0.0
    if lines:
        states = content_lines(line_features(lines), model) if model else [True] * len(lines)
        share = sum(len(line.split()) for line, kept in zip(lines, states) if kept) / len(words)
    return {"n_words": len(words), "word_chars": len(text) - sum(map(text.count, BLANKS)),
            "n_symbols": sum(map(text.count, SYMBOLS)), "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": repeated_words(words), "content_share": share}


def mixed_sequences(documents: list[np.ndarray], content: list[bool],
                    length: int = 24) -> list[tuple[np.ndarray, np.ndarray]]:
    """Sequences of at most ``length`` lines in which a passage of content meets one of boilerplate.

    Every passage of the commoner label stands beside one of the other, before
    or after it, so the field sees borders as well as long runs, and both
    labels equally often. Returns the lines' features and labels.
    """
    half = length // 2
    passages = [[d[i:i + half] for d, c in zip(documents, content) if c == label for i in range(0, len(d), half)]
                for label in (False, True)]
    out = []
    for i in range(max(map(len, passages))):
        pair = [(p[i % len(p)], label) for label, p in enumerate(passages)][::1 if i % 2 else -1]
        out.append((np.concatenate([p for p, _ in pair]), np.repeat([c for _, c in pair], [len(p) for p, _ in pair])))
    return out


def fit_lines(sequences: list[tuple[np.ndarray, np.ndarray]], steps: int = 150, rate: float = 0.05,
              decay: float = 3e-3) -> LineModel:
    """Fit the field by gradient ascent on the conditional likelihood of each line's label."""
    n, length = len(sequences), max(2, *(len(y) for _, y in sequences))
    x, mask, gold = np.zeros((n, length, FEATURES)), np.zeros((n, length)), np.zeros((n, length, 2))
    for i, (s, y) in enumerate(sequences):
        x[i, :len(s)], mask[i, :len(s)], gold[i, :len(s)] = s, 1, np.eye(2)[y]
    emission, transition = np.zeros((FEATURES, 2)), np.zeros((2, 2))
    moments = [np.zeros_like(emission), np.zeros_like(transition)]
    moves = np.einsum("nta,ntb->ab", gold[:, :-1], gold[:, 1:])
    for _ in range(steps):
        scores = x @ emission
        ahead, behind = np.zeros((n, length, 2)), np.zeros((n, length, 2))
        ahead[:, 0] = scores[:, 0]
        for t in range(1, length):
            step = np.logaddexp.reduce(ahead[:, t - 1, :, None] + transition, axis=1) + scores[:, t]
            ahead[:, t] = np.where(mask[:, t, None] > 0, step, ahead[:, t - 1])
        for t in range(length - 2, -1, -1):
            step = np.logaddexp.reduce(transition + (scores[:, t + 1] + behind[:, t + 1])[:, None], axis=2)
            behind[:, t] = np.where(mask[:, t + 1, None] > 0, step, 0)
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)
        marginal = np.exp(ahead + behind - total[:, None, None]) * mask[..., None]
        pair = np.exp(ahead[:, :-1, :, None] + transition + (scores + behind)[:, 1:, None]
                      - total[:, None, None, None]) * mask[:, 1:, None, None]
        toward_emission = np.einsum("ntf,nts->fs", x, gold - marginal) / n
        toward_transition = (moves - pair.sum(axis=(0, 1))) / n
        for i, (w, g) in enumerate(((emission, toward_emission), (transition, toward_transition))):
            moments[i] = 0.9 * moments[i] + g - decay * w
            w += rate * moments[i]
    return LineModel(emission, transition)


def learn_lines(docs: DataFrame, good: Column, text_col: str = "text", id_col: str = "doc_id",
                training_documents: int = 1_500) -> LineModel | None:
    """Learn from about ``training_documents`` documents, whose lines are content where ``good`` is true.

    Passages of both labels are put together, so that the model learns to tell
    the lines of one document apart.

    Without documents of both labels nothing can be learned and the result is None.
    """

    @F.pandas_udf("binary")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: line_features(lines_with_words((t or "").encode())).tobytes())

    rows = (bounded_sample(docs.select(id_col, text_col, good.alias("good")).where("good IS NOT NULL"),
                           id_col, training_documents)
            .select("good", features(F.col(text_col)).alias("lines")).toPandas())
    rows = rows[rows["lines"].map(len) > 0]
    if rows["good"].nunique() < 2:
        return None
    return fit_lines(mixed_sequences([np.frombuffer(b).reshape(-1, FEATURES) for b in rows["lines"]],
                                     rows["good"].astype(bool).tolist()))


def filter_lines(docs: DataFrame, model: LineModel | None, least_content: float = 0.5,
                 text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Measures of each whole text, and whether it is worth keeping.

    Words are runs of characters other than ASCII blanks. ``base_failed`` marks
    texts under 20 words and those with over 30 % of their words in repeated
    runs of eight. Other texts are kept if lines labelled as content hold at
    least ``least_content`` of their words. A NULL text has no words; every
    input row gives one output row.
    """
    measured = per_document(docs, text_col, id_col, SCHEMA, lambda text: scan_text(text, model))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (measured.withColumn("base_failed", failed)
                    .withColumn("kept", ~failed & (F.col("content_share") >= least_content))
                    .select(id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines",
                            "n_repeat_words", "base_failed", "kept", "content_share"))


def filtered_documents(docs: DataFrame, labels: DataFrame, training_documents: int = 1_500) -> DataFrame:
    """Line-level filtering with a model learned from the quality labels of about ``training_documents``.

    Labels that are NULL or belong to no document teach nothing. Without labels
    of both kinds every line counts as content. Each row of ``docs`` gives one
    row, repeated ones too; a NULL or empty text is never kept.
    """
    rated = docs.select("doc_id", "text").join(
        bounded_sample(labels, "doc_id", training_documents).select("doc_id", "quality"), "doc_id")
    return filter_lines(docs, learn_lines(rated, F.col("quality") == 1, training_documents=training_documents))
