"""Batch-partitioned tables with per-partition versions and a log of committed batches.

Each batch of an incremental table lives in its own partition. A partition
is written to a fresh folder and the catalog entry of that one partition is
then pointed at it, so a batch is swapped in whole or not at all, rewriting a
batch replaces it instead of doubling it, and the other partitions are not
touched. A small log table records which batches have committed; a restart
skips those and redoes any batch that had not.
"""

from __future__ import annotations

import time
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from marketlake.sources import catalog

#: Name of the partition column holding the batch id.
BATCH_COLUMN = "_batch"

_LOG_SCHEMA = StructType([StructField("batch", StringType(), False),
                          StructField("committed_at", TimestampType(), False)])


def _q(namespace: str, name: str) -> str:
    return f"`{namespace}`.`{name}`"


def _lit(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ensure_table(spark: SparkSession, namespace: str, name: str, schema: StructType) -> None:
    """Create the partitioned table (data columns plus ``_batch``) if it does not exist."""
    root = catalog.ensure_namespace(spark, namespace)
    if spark.catalog.tableExists(f"{namespace}.{name}"):
        return
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE {_q(namespace, name)} ({cols}, `{BATCH_COLUMN}` STRING) USING parquet "
              f"PARTITIONED BY (`{BATCH_COLUMN}`) LOCATION '{root}/_tables/{name}/root'")


def partitions(spark: SparkSession, namespace: str, name: str) -> set[str]:
    """Batch ids that have a partition, from the catalog (no data is read)."""
    rows = spark.sql(f"SHOW PARTITIONS {_q(namespace, name)}").collect()
    return {unquote(r[0].split("=", 1)[1]) for r in rows}


def read_batch(spark: SparkSession, namespace: str, name: str, batch: str) -> DataFrame:
    return spark.table(_q(namespace, name)).where(F.col(BATCH_COLUMN) == batch).drop(BATCH_COLUMN)


def write_batch(df: DataFrame, namespace: str, name: str, batch: str, exists: bool) -> None:
    """Write ``df`` as the new content of partition ``batch`` and swap it in."""
    spark = df.sparkSession
    root = catalog.ensure_namespace(spark, namespace)
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    path = f"{root}/_tables/{name}/parts/{uuid.uuid4().hex}-{stamp}"
    df.write.mode("errorifexists").parquet(path)
    spec = f"PARTITION (`{BATCH_COLUMN}` = {_lit(batch)})"
    if exists:
        spark.sql(f"ALTER TABLE {_q(namespace, name)} {spec} SET LOCATION '{path}'")
    else:
        spark.sql(f"ALTER TABLE {_q(namespace, name)} ADD {spec} LOCATION '{path}'")
    spark.catalog.refreshTable(f"{namespace}.{name}")


def _log_dir(spark: SparkSession, namespace: str, log: str) -> str:
    return f"{catalog.ensure_namespace(spark, namespace)}/_logs/{log}"


def write_batches(df: DataFrame, namespace: str, name: str, batches: set[str],
                  present: set[str]) -> None:
    """Write new contents for several partitions in one job and swap each in.

    ``df`` carries the batch column. Each listed batch becomes the rows of
    ``df`` with that batch id; a listed batch with no rows is detached from
    the table (its files stay where they are). Every partition is swapped by
    its own catalog update once the single write has committed.
    """
    spark = df.sparkSession
    if not batches:
        return
    root = catalog.ensure_namespace(spark, namespace)
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    path = f"{root}/_tables/{name}/parts/{uuid.uuid4().hex}-{stamp}"
    df.where(F.col(BATCH_COLUMN).isin(sorted(batches))).write.mode("errorifexists") \
      .partitionBy(BATCH_COLUMN).parquet(path)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    listed = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    names = [f.getPath().getName() for f in listed if f.isDirectory()]
    folders = {unquote(n.split("=", 1)[1]): f"{path}/{n}" for n in names if n.startswith(f"{BATCH_COLUMN}=")}
    table = _q(namespace, name)
    for batch in sorted(batches):
        spec = f"PARTITION (`{BATCH_COLUMN}` = {_lit(batch)})"
        if batch in folders:
            verb = "SET LOCATION" if batch in present else None
            if verb:
                spark.sql(f"ALTER TABLE {table} {spec} SET LOCATION '{folders[batch]}'")
            else:
                spark.sql(f"ALTER TABLE {table} ADD {spec} LOCATION '{folders[batch]}'")
        elif batch in present:
            spark.sql(f"ALTER TABLE {table} DROP {spec}")
    spark.catalog.refreshTable(f"{namespace}.{name}")


def committed(spark: SparkSession, namespace: str, log: str) -> set[str]:
    """Batch ids recorded as committed in ``log``."""
    path = _log_dir(spark, namespace, log)
    try:
        log_rows = spark.read.schema(_LOG_SCHEMA).option("recursiveFileLookup", "true").parquet(path)
        return {r[0] for r in log_rows.select("batch").collect()}
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return set()
        raise


def record(spark: SparkSession, namespace: str, log: str, batch: str | list[str]) -> None:
    """Record one or more batches as committed: one new small file in the log folder.

    Writing the file is the commit point. Readers take the set of batch ids,
    so recording a batch again is harmless and no earlier file is touched.
    """
    batches = [batch] if isinstance(batch, str) else list(batch)
    row = (spark.range(1).select(F.explode(F.array(*map(F.lit, batches))).alias("batch"))
                .withColumn("committed_at", F.current_timestamp()))
    row.coalesce(1).write.mode("errorifexists").parquet(
        f"{_log_dir(spark, namespace, log)}/{uuid.uuid4().hex}")


def read_table(spark: SparkSession, namespace: str, name: str, batches: set[str]) -> DataFrame:
    """The table restricted to committed batches, without the batch column."""
    spark.catalog.refreshTable(f"{namespace}.{name}")
    df = spark.table(_q(namespace, name))
    return df.where(F.col(BATCH_COLUMN).isin(sorted(batches))).drop(BATCH_COLUMN)
