"""Taking in CSV files whose columns change from one delivery to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from marketlake.sources import partitioned as parts
from marketlake.sources.raw import CSV_READ_OPTIONS, add_lineage

BROKEN = "_broken_record"


def quarantine_of(table: str) -> str:
    return f"{table}_quarantine"


def add_new_columns(spark: SparkSession, namespace: str, table: str, columns: list[str]) -> None:
    """Give a stored table the columns it lacks; rows stored before hold NULL in them."""
    known = {c.lower() for c in spark.table(f"`{namespace}`.`{table}`").columns}
    new = [c for c in columns if c.lower() not in known]
    if new:
        listed = ", ".join("`" + c.replace("`", "``") + "` STRING" for c in new)
        spark.sql(f"ALTER TABLE `{namespace}`.`{table}` ADD COLUMNS ({listed})")


def take_in(spark: SparkSession, namespace: str, table: str, path: str) -> bool:
    """Add the records of a CSV file, or a folder of such files, to ``table``; False if it was taken in before.

    Values go to the column their header names, whatever its place; all are
    kept as text. Records with more or fewer fields than the header go, as they
    stand, to the table's quarantine with the name of the file. The last part
    of ``path`` names the delivery for good. A run that stopped is repeated:
    both tables hold a file's rows in a partition that is replaced whole.
    """
    name = path.rstrip("/").rsplit("/", 1)[-1]
    if name in parts.committed(spark, namespace, table):
        return False
    header = spark.read.options(**CSV_READ_OPTIONS).csv(path).columns
    schema = StructType([StructField(c, StringType()) for c in [*header, BROKEN]])
    records = (spark.read.options(**CSV_READ_OPTIONS, mode="PERMISSIVE", columnNameOfCorruptRecord=BROKEN)
                    .schema(schema).csv(path).persist())
    whole = add_lineage(records.where(F.col(BROKEN).isNull()).drop(BROKEN), name)
    broken = add_lineage(records.where(F.col(BROKEN).isNotNull()).select(F.col(BROKEN).alias("record")), name)
    for target, rows in ((table, whole), (quarantine_of(table), broken)):
        parts.ensure_table(spark, namespace, target, rows.schema)
        add_new_columns(spark, namespace, target, rows.columns)
        parts.write_batch(rows, namespace, target, name, name in parts.partitions(spark, namespace, target))
    records.unpersist()
    parts.record(spark, namespace, table, name)
    return True


def taken_in(spark: SparkSession, namespace: str, table: str) -> DataFrame:
    """The rows of all files taken in so far."""
    return parts.read_table(spark, namespace, table, parts.committed(spark, namespace, table))


def set_aside(spark: SparkSession, namespace: str, table: str) -> DataFrame:
    """The broken records of all files taken in so far."""
    return parts.read_table(spark, namespace, quarantine_of(table), parts.committed(spark, namespace, table))
