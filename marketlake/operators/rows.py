"""Row selection: deduplication by key and latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dedupe_by_key(df: DataFrame, keys: Sequence[str],
                  prefer: Sequence[Column | str] | None = None) -> DataFrame:
    """Keep one whole row per key; a NULL key is one key.

    The survivor is the row with the smallest ``prefer`` values (by default
    the remaining columns in order), so the result does not depend on how
    rows fall into partitions. Runs as one aggregation with map-side
    combining, so a key shared by many rows is reduced before the shuffle.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.select(*keys).distinct()
    order = [F.col(c) if isinstance(c, str) else c for c in (prefer or [])]
    packed = F.struct(*order, F.struct(*[F.col(c) for c in rest]).alias("_row")) \
        if order else F.struct(*[F.col(c) for c in rest]).alias("_row")
    agg = df.groupBy(*keys).agg(F.min(packed).alias("_best"))
    row = F.col("_best._row") if order else F.col("_best")
    return agg.select(*keys, *[row.getField(c).alias(c) for c in rest]).select(*df.columns)


def latest_per_key(df: DataFrame, keys: Sequence[str], by: Column,
                   tie_break: Sequence[Column] = (),
                   keep: Sequence[str] | None = None) -> DataFrame:
    """Keep the row with the largest ``by`` per key; NULL ``by`` loses to any value.

    Ties on ``by`` go to the largest ``tie_break`` values. Runs as a max over a
    struct with map-side combining, so many rows on one key are reduced
    before they are shuffled.
    """
    keys = list(keys)
    keep = list(keep) if keep is not None else [c for c in df.columns if c not in keys]
    packed = F.struct(by.alias("_by"), *[t.alias(f"_t{i}") for i, t in enumerate(tie_break)],
                      *[F.col(c) for c in keep])
    agg = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return agg.select(*keys, *[F.col("_best").getField(c).alias(c) for c in keep])
