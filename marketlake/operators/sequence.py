"""Previous row within a key, over a distributed sort."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from marketlake.session import checkpoint_dir


def previous_in_order(df: DataFrame, key: str, order: Sequence[str], carry: Sequence[str],
                      prefix: str = "previous_", partitions: int | None = None) -> DataFrame:
    """Add ``prefix + c`` for each ``carry`` column: its value on the previous row of the same key.

    Rows are ordered by ``key`` then ``order`` (a total order). Instead of a
    window partitioned by ``key`` (which sends all rows of a key to one task),
    the rows are range-partitioned on the full sort key, so a key with very
    many rows spans several partitions. Each partition takes the previous row
    of its first row from the last row of the partitions before it; only one
    row per partition reaches the driver. The ranged rows are checkpointed so
    both passes see the same partitions.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort = [F.col(key).asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in order]
    # Times pass through the driver as whole microseconds, whatever its time zone.
    times = [c for c in carry if df.schema[c].dataType == TimestampType()]
    sources = {c: f"_micros_{c}" if c in times else c for c in carry}
    ranged = (df.repartitionByRange(n, *sort).sortWithinPartitions(*sort)
                .withColumns({"_part": F.spark_partition_id()}
                             | {sources[c]: F.unix_micros(c) for c in times}).checkpoint(eager=True))
    last_cols = list(dict.fromkeys([key, *sources.values()]))
    pos = F.struct(*[F.col(c) for c in [key, *order]])
    lasts = (ranged.groupBy(F.col("_part").alias("pid"))
                   .agg(F.max_by(F.struct(*[F.col(c) for c in last_cols]), pos).alias("last"))
                   .collect())
    last_by_pid = {r["pid"]: r["last"].asDict() for r in lasts}
    carry_in: dict[int, dict | None] = {}
    previous = None
    for pid in range(ranged.rdd.getNumPartitions()):
        carry_in[pid] = previous
        if pid in last_by_pid:
            previous = last_by_pid[pid]

    fields = {f.name: f for f in ranged.schema.fields}
    schema = StructType(ranged.schema.fields
                        + [StructField(prefix + c, fields[sources[c]].dataType, True) for c in carry])

    def add_previous(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, begun = None, False
        for pdf in batches:
            if len(pdf) and not begun:
                last, begun = carry_in[int(pdf["_part"].iloc[0])], True
            if pdf.empty:
                yield pdf.assign(**{prefix + c: pd.Series(dtype=object) for c in carry})
                continue
            head = pd.DataFrame([last if last is not None else {c: None for c in last_cols}])
            ext = pd.concat([head[last_cols], pdf[last_cols]], ignore_index=True)
            shifted = ext.iloc[:-1].reset_index(drop=True)
            same = shifted[key].to_numpy() == pdf[key].to_numpy()
            if last is None:
                same[0] = False
            extra = {}
            for c in carry:
                col = shifted[sources[c]].astype(object).where(same, None)
                extra[prefix + c] = col.to_numpy()
            tail = pdf.iloc[-1]
            last = {c: tail[c] for c in last_cols}
            yield pdf.assign(**extra)

    out = ranged.mapInPandas(add_previous, schema)
    return (out.withColumns({prefix + c: F.timestamp_micros(prefix + c) for c in times})
               .drop("_part", *[sources[c] for c in times]))
