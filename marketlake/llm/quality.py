"""Grading documents with ordinal regression on hashed text features."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.columns import bounded_sample, keep_where
from marketlake.llm.hashing import WordHasher, scramble, text_groups

BUCKETS = 1 << 18

#: Characters whose share of a text is a feature; shares are hashed in ``STEPS`` bands each.
GROUPS = {
    "upper": bytes(range(65, 91)),
    "digit": bytes(range(48, 58)),
    "blank": b" \t\n\v\f\r",
    "symbol": b"#*$%&|<>{}[]\\^~_=+@",
    "mark": b"!?",
    "stop": b".,;:",
}
STEPS = np.array([0.002, 0.01, 0.03, 0.08, 0.2, 0.5])


class GradeModel(NamedTuple):
    """P(grade <= k) = logistic(thresholds[k] - score), the score being a sum of weights."""
    weights: np.ndarray
    thresholds: np.ndarray


def text_columns(texts: list[bytes], hasher: WordHasher) -> list[np.ndarray]:
    """The distinct hashed features of each text: its words in lower case, and its make-up."""
    hashes, begins = hasher.hash([t.lower() for t in texts])
    words = (hashes % np.uint64(BUCKETS - 1024)).astype(np.int64)
    out = []
    for text, start, end in zip(texts, begins, begins[1:]):
        own = np.unique(words[start:end])
        size = max(len(text), 1)
        shares = [1 - len(text.translate(None, group)) / size for group in GROUPS.values()]
        shares.append(1 - len(own) / max(end - start, 1))
        bands = np.searchsorted(STEPS, shares, side="right")
        length = min(int(end - start).bit_length(), 15)
        style = BUCKETS - 1024 + np.array([*(16 * i + b for i, b in enumerate(bands)), 1000 + length])
        out.append(np.concatenate([own, style]))
    return out


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def telling(row: np.ndarray, place: np.ndarray, grades: np.ndarray, n_grades: int, least: float) -> np.ndarray:
    """Which features occur unusually often on one side of some threshold between grades.

    Compares the share of texts that hold a feature below and above each
    threshold, in standard errors, and asks for at least ``least`` of them.
    """
    strongest = np.zeros(place.max() + 1)
    share = np.bincount(place) / len(grades)
    for k in range(1, n_grades):
        above = grades >= k
        n_above, n_below = above.sum(), (~above).sum()
        if not n_above or not n_below:
            continue
        high = np.bincount(place, weights=above[row])
        error = np.sqrt(share * (1 - share) * (1 / n_above + 1 / n_below)) + 1e-9
        strongest = np.maximum(strongest, np.abs(high / n_above - (share * len(grades) - high) / n_below) / error)
    return strongest >= least


def fit_grades(features: list[np.ndarray], grades: np.ndarray, n_grades: int, least_telling: float = 6.0,
               epochs: int = 600, rate: float = 0.1, decay: float = 1e-3) -> GradeModel:
    """Maximum likelihood of the cumulative-link model by adaptive gradient steps.

    All grades share the weights; only the thresholds between grades differ,
    and a positive step from each to the next keeps them in order. Features
    that do not tell grades apart (see :func:`telling`) get no weight.
    """
    column = np.concatenate(features)
    row = np.repeat(np.arange(len(features)), [len(f) for f in features])
    used, place = np.unique(column, return_inverse=True)
    chosen = telling(row, place, grades, n_grades, least_telling)
    row, place = row[chosen[place]], (np.cumsum(chosen) - 1)[place[chosen[place]]]
    used = used[chosen]
    share = np.bincount(grades, minlength=n_grades) / len(grades)
    below = np.clip(share.cumsum()[:-1], 0.01, 0.99)
    cuts = np.log(below / (1 - below))
    first, steps = cuts[:1], np.log(np.maximum(np.diff(cuts), 0.1))
    weights = np.zeros(len(used))
    size = [np.full_like(p, 1e-8) for p in (weights, first, steps)]
    for _ in range(epochs):
        cuts = np.concatenate([first, first + np.exp(steps).cumsum()])
        edges = np.concatenate([[-np.inf], cuts, [np.inf]])
        score = np.bincount(row, weights=weights[place], minlength=len(features))
        high, low = logistic(edges[grades + 1] - score), logistic(edges[grades] - score)
        # For the logistic link, d log(high - low) / d score = high + low - 1, whatever the edges.
        toward = high + low - 1
        slope = high * (1 - high) / np.maximum(high - low, 1e-9), low * (1 - low) / np.maximum(high - low, 1e-9)
        to_cut = np.array([slope[0][grades == k].sum() - slope[1][grades == k + 1].sum()
                           for k in range(n_grades - 1)]) / len(grades)
        to_weights = np.bincount(place, weights=toward[row], minlength=len(used)) / len(grades) - decay * weights
        to_steps = to_cut[::-1].cumsum()[::-1][1:] * np.exp(steps)
        for i, (p, g) in enumerate(((weights, to_weights), (first, to_cut.sum(keepdims=True)), (steps, to_steps))):
            size[i] += g * g
            p += rate * g / np.sqrt(size[i])
    table = np.zeros(BUCKETS, dtype=np.float32)
    table[used] = weights
    return GradeModel(table, np.concatenate([first, first + np.exp(steps).cumsum()]))


def learn_grades(docs: DataFrame, grade: Column, n_grades: int, text_col: str = "text",
                 id_col: str = "doc_id", training_documents: int = 8_000) -> GradeModel | None:
    """Learn from about ``training_documents`` rated documents; ``grade`` runs from 0 to n_grades - 1.

    The driver receives the hashed features of these documents only. Rows
    without a grade teach nothing; with fewer than two grades there is no model.
    """

    @F.pandas_udf("binary")
    def features(texts: pd.Series) -> pd.Series:
        hasher = WordHasher()
        return pd.Series([f.astype("<i4").tobytes()
                          for group in text_groups((t or "").encode() for t in texts)
                          for f in text_columns(group, hasher)], dtype=object)

    rated = docs.select(id_col, text_col, grade.cast("int").alias("grade")).where("grade IS NOT NULL")
    rows = (bounded_sample(rated, id_col, training_documents)
            .select("grade", features(F.col(text_col)).alias("features")).toPandas())
    if rows["grade"].nunique() < 2:
        return None
    return fit_grades([np.frombuffer(f, dtype="<i4") for f in rows["features"]],
                      rows["grade"].to_numpy(dtype=int), n_grades)


def grades(text: Column, model: GradeModel | None) -> Column:
    """Expected grade and probability of the best grade of each text, as a struct.

    A NULL or empty text is given the lowest grade. Without a model every
    other text is given the best.
    """

    @F.pandas_udf("expected_grade double, top_probability double")
    def score(texts: pd.Series) -> pd.DataFrame:
        hasher, out = WordHasher(), []
        for group in text_groups((t or "").encode() for t in texts):
            if model is None:
                out += [(1.0, 1.0)] * len(group)
                continue
            sums = np.array([model.weights[f].sum(dtype=np.float64) for f in text_columns(group, hasher)])
            above = 1 - logistic(model.thresholds - sums[:, None])
            out += zip(above.sum(axis=1), above[:, -1])
        filled = np.array([bool(t) and not t.isspace() for t in texts], dtype=bool)
        return pd.DataFrame(np.array(out, dtype=float).reshape(-1, 2) * filled[:, None],
                            columns=["expected_grade", "top_probability"])

    return score(text)


def label_grade() -> Column:
    """Labels as grades: 0 for poor text, 1 for readable but toxic text, 2 for good text."""
    return F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(
        (F.col("quality") == 1) & (F.col("toxic") == 0), 2)


def learn_from_labels(docs: DataFrame, labels: DataFrame) -> GradeModel | None:
    rated = bounded_sample(labels.where(label_grade().isNotNull()), "doc_id", 8_000)
    return learn_grades(docs.select("doc_id", "text").join(
        rated.select("doc_id", label_grade().alias("grade")), "doc_id"), F.col("grade"), 3)


def graded_documents(docs: DataFrame, labels: DataFrame, least_probability: float = 0.5) -> DataFrame:
    """Expected grade of every document, its probability of being good, and whether it is kept."""
    model = learn_from_labels(docs, labels)
    return (docs.select("doc_id", grades(F.col("text"), model).alias("g"))
                .select("doc_id", "g.expected_grade", "g.top_probability",
                        (F.col("g.top_probability") >= least_probability).alias("kept")))


def good_documents(docs: DataFrame, labels: DataFrame, least_probability: float = 0.5) -> DataFrame:
    """The documents that are probably good, with the columns of ``docs`` unchanged."""
    model = learn_from_labels(docs, labels)
    return keep_where(docs, grades(F.col("text"), model)["top_probability"] >= least_probability)
