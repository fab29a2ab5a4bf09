"""Many-to-one lookups that never multiply or drop the rows they enrich."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup_with_default(df: DataFrame, mapping: DataFrame, key: str, value: str,
                        output: str, default: object) -> DataFrame:
    """Translate ``key`` through ``mapping``; missing or NULL results become ``default``.

    The mapping is reduced to one value per key first, so repeated mapping rows
    cannot multiply the rows of ``df``. Keys match exactly; a NULL key has no
    translation.
    """
    one_per_key = mapping.where(F.col(key).isNotNull()) \
        .groupBy(key).agg(F.max(value).alias("_value"))
    return (df.join(one_per_key, on=key, how="left")
              .withColumn(output, F.coalesce(F.col("_value"), F.lit(default)))
              .drop("_value"))


def enrich(fact: DataFrame, lookups: Sequence[tuple[DataFrame, str, Sequence[str]]]) -> DataFrame:
    """Chain left lookups ``(dimension, key, columns)`` onto ``fact``.

    Each dimension must hold one row per key; every fact row is kept and a
    missing match gives NULLs. A later key may come from an earlier lookup.
    """
    out = fact
    for dim, key, cols in lookups:
        out = out.join(dim.select(key, *cols), on=key, how="left")
    return out


def hot_keys(df: DataFrame, key: str, min_share: float = 0.01) -> Column:
    """Keys holding at least ``min_share`` of the rows of ``df``, as an array (at most 1/min_share keys).

    The array is a scalar subquery: one aggregation that combines on the map
    side, run as part of the query that uses it and not while it is planned.
    """
    total = df.agg(F.count(F.lit(1)).alias("_total"))
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return (counts.where(F.col("_n") >= F.lit(min_share) * total.scalar())
                  .agg(F.collect_list(key).alias("_hot")).scalar())


def salted_lookup(fact: DataFrame, dim: DataFrame, key: str, columns: Sequence[str],
                  hot: Column, salt_by: Sequence[str], salts: int = 32) -> DataFrame:
    """Left lookup of ``columns`` from ``dim`` (one row per key) that spreads hot keys.

    Fact rows with a key in the array ``hot`` get a salt 0..salts-1 from a
    hash of ``salt_by``; the dimension rows of those keys are repeated once
    per salt and the join runs on (key, salt). A hot key is thereby split over
    ``salts`` tasks in a single scan and shuffle; other keys keep salt 0.
    Every fact row is kept.
    """
    is_hot = F.coalesce(F.array_contains(hot, F.col(key)), F.lit(False))
    salted_fact = fact.withColumn(
        "_salt", F.when(is_hot, F.pmod(F.xxhash64(*salt_by), F.lit(salts)).cast("int")).otherwise(F.lit(0)))
    salted_dim = (dim.select(key, *columns)
                     .withColumn("_salts", F.when(is_hot, F.sequence(F.lit(0), F.lit(salts - 1)))
                                            .otherwise(F.array(F.lit(0))))
                     .withColumn("_salt", F.explode("_salts")).drop("_salts"))
    return salted_fact.join(salted_dim, [key, "_salt"], "left").select(*fact.columns, *columns)
