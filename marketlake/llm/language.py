"""Language identification with naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.columns import bounded_sample
from marketlake.llm.hashing import text_groups

#: N-grams are hashed into this many columns of the model.
BUCKETS = 1 << 15
LENGTHS = (2, 3, 4)
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")

#: ASCII other than letters as blanks: digits and punctuation tell little about a language.
LETTERS_ONLY = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


class LanguageModel(NamedTuple):
    languages: list[str]
    #: Log-probability of each n-gram column (rows) in each language.
    log_likelihood: np.ndarray
    log_prior: np.ndarray


def ngram_columns(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of all lengths of some texts, and the text that each belongs to.

    N-grams are taken over the bytes of a lower-case text, words set apart by
    one blank; none spans two texts or starts at a blank.
    """
    plain = [b" ".join(t.translate(LETTERS_ONLY).split()) for t in texts]
    data = np.frombuffer(b"\n".join([*plain, b"\n" * max(LENGTHS)]), dtype=np.uint8).astype(np.uint32)
    owner = np.repeat(np.arange(len(plain)), [len(t) + 1 for t in plain])
    size = len(owner)
    gram, inside, columns, owners = np.zeros(size, np.uint32), data[:size] > 32, [], []
    for n in range(max(LENGTHS)):
        gram = (gram + data[n:n + size] + 1) * np.uint32(2654435761)
        gram ^= gram >> np.uint32(15)
        inside &= data[n:n + size] != 10
        if n + 1 in LENGTHS:
            columns.append(gram[inside] % np.uint32(BUCKETS))
            owners.append(owner[inside])
    return np.concatenate(columns), np.concatenate(owners)


def prepared(texts: pd.Series) -> list[bytes]:
    return [(t or "").lower().encode() for t in texts]


def learn_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                    id_col: str = "doc_id", training_documents: int = 50_000) -> LanguageModel:
    """Count n-grams per language over about ``training_documents`` labelled documents.

    Rows without a text or a language teach nothing. Counts are summed per
    task before they are shuffled; the driver receives one row per language
    and n-gram column.
    """
    rows = bounded_sample(docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
                              .select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), id_col),
                          id_col, training_documents).select("lang", "text")

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for frame in frames:
            for lang, part in frame.groupby("lang"):
                for group in text_groups(prepared(part["text"])):
                    counts = np.bincount(ngram_columns(group)[0], minlength=BUCKETS)
                    totals[lang] = totals.get(lang, 0) + counts
        for lang, counts in totals.items():
            seen = np.flatnonzero(counts)
            yield pd.DataFrame({"lang": lang, "bucket": seen, "n": counts[seen]})

    counted = (rows.mapInPandas(count, "lang string, bucket int, n long")
                   .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counted["lang"].unique())
    table = np.full((BUCKETS, len(languages)), 0.5)
    place = {lang: i for i, lang in enumerate(languages)}
    table[counted["bucket"].astype(int), counted["lang"].map(place).astype(int)] += counted["n"].astype(float)
    sums = table.sum(axis=0, keepdims=True)
    # Hashed n-grams of one word depend on each other, so long texts decide by evidence, not by priors.
    prior = np.full(len(languages), -np.log(max(len(languages), 1)))
    return LanguageModel(languages, np.log(table / sums).astype(np.float32), prior)


def predict_language(text: Column, model: LanguageModel) -> Column:
    """The likeliest language of each text and its posterior probability, as a struct.

    ``lang_pred`` is ``und`` with score 0 where a text is NULL or has no
    letter, or nothing was learned.
    """
    shared = model

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        out_lang, out_score = [], []
        for group in text_groups(prepared(texts)):
            columns, owner = ngram_columns(group)
            evidence = np.stack([np.bincount(owner, weights=shared.log_likelihood[columns, k],
                                             minlength=len(group))
                                 for k in range(len(shared.languages))], axis=1) + shared.log_prior \
                if shared.languages else np.zeros((len(group), 1))
            best = evidence.argmax(axis=1)
            share = 1 / np.exp(evidence - evidence.max(axis=1, keepdims=True)).sum(axis=1)
            out_lang += [shared.languages[b] if shared.languages else UNKNOWN for b in best]
            out_score += share.tolist()
        known = np.array([bool(t) and bool(LETTER.search(t)) for t in texts], dtype=bool) \
            & bool(shared.languages)
        return pd.DataFrame({"lang_pred": np.where(known, np.array(out_lang, dtype=object), UNKNOWN),
                             "score": np.where(known, out_score, 0.0)})

    return predict(text)


def identify_languages(docs: DataFrame, training_documents: int = 50_000) -> DataFrame:
    """Predict every document's language from a model that never saw a quarter of them.

    Documents whose CRC-32 of the id, written as text, leaves 2 when divided by
    4 are held out of training; ``held_out`` marks them, so that accuracy can
    be measured on the result. Every input row gives one output row.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = learn_languages(docs.where(~held_out), training_documents=training_documents)
    return (docs.select("doc_id", held_out.alias("held_out"),
                        predict_language(F.col("text"), model).alias("p"))
                .select("doc_id", "held_out", "p.lang_pred", "p.score"))
