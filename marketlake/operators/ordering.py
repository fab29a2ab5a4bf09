"""Ordering operators: top-k, top-k per group and distributed running totals."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.window import Window

from marketlake.session import checkpoint_dir


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows by ``order``; give a total order to make ties fixed.

    Planned as a per-partition top-k followed by one merge of at most
    ``k`` rows per partition.
    """
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (``row_number``, no gaps).

    The rank filter lets Spark cut each group to ``k`` rows on the map side
    before the shuffle, so a group with many rows ships at most ``k`` rows per
    input partition.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def running_total(df: DataFrame, order: Sequence[Column], values: dict[str, str],
                  partitions: int | None = None) -> DataFrame:
    """Add running sums of integer columns in ``order``: ``values`` maps input to output.

    ``order`` must be a total order. A global window would pull every row into
    one task, so the rows are range-partitioned by ``order`` instead, each
    partition's totals are computed, and every partition adds the totals of
    the partitions before it to its own running sums. Only one row per
    partition reaches the driver. The ranged rows are checkpointed so that
    both passes see the same partitions.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order) \
               .withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in values]
    totals = {r["pid"]: r for r in
              ranged.groupBy(F.col("_part").alias("pid")).agg(*sums).collect()}
    offsets: dict[int, dict[str, int]] = {}
    acc = {c: 0 for c in values}
    for pid in range(ranged.rdd.getNumPartitions()):
        offsets[pid] = dict(acc)
        if pid in totals:
            for c in values:
                acc[c] += int(totals[pid][c])

    schema = StructType(df.schema.fields
                        + [StructField(out, LongType(), True) for out in values.values()])

    def add_running(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry: dict[str, int] = {}
        for pdf in batches:
            if len(pdf) and not carry:
                carry = dict(offsets[int(pdf["_part"].iloc[0])])
            pdf, extra = pdf.drop(columns="_part"), {}
            for c, out in values.items():
                sums = pdf[c].fillna(0).astype("int64").cumsum() + carry.get(c, 0)
                if len(sums):
                    carry[c] = int(sums.iloc[-1])
                extra[out] = sums
            yield pdf.assign(**extra)

    return ranged.mapInPandas(add_running, schema)
