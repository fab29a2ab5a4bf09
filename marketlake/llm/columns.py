"""Small column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Separates fields of a span (``kind:start:end``) and spans of a document.
SPAN_FIELD, SPAN_LIST = ":", ","


def per_document(docs: DataFrame, text_col: str, id_col: str, schema: str,
                 scan: Callable[[str], dict]) -> DataFrame:
    """One output row per input row: the id and the fields ``scan`` returns for its text.

    A NULL text is scanned as an empty one. ``schema`` declares the fields.
    Only the id and the text are read, so other columns cannot clash.
    """

    @F.pandas_udf(schema)
    def scanned(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([scan(t or "") for t in texts], columns=names)

    names = [part.split()[0] for part in schema.split(", ")]
    return (docs.select(F.col(id_col), scanned(F.col(text_col)).alias("_scan"))
                .select(id_col, "_scan.*"))


def in_batches(frames: Iterator[pd.DataFrame], rows: int) -> Iterator[pd.DataFrame]:
    """Cut incoming frames into frames of at most ``rows`` rows, to bound working memory."""
    for frame in frames:
        for start in range(0, len(frame), rows):
            yield frame.iloc[start:start + rows]


def unused_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores appended until no column of ``docs`` is called that."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def keep_where(docs: DataFrame, verdict: Column) -> DataFrame:
    """The rows whose ``verdict`` is true, with the columns of ``docs`` unchanged."""
    name = unused_name(docs, "_keep")
    return docs.withColumn(name, verdict).where(F.col(name)).drop(name)


def bounded_sample(docs: DataFrame, id_col: str, rows: int) -> DataFrame:
    """About ``rows`` rows picked by a hash of their id, or all when there are fewer."""
    total = docs.count()
    if total <= rows:
        return docs
    return docs.where(F.pmod(F.xxhash64(id_col), F.lit(1 << 30)) < int((1 << 30) * rows / total))
