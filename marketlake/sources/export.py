"""CSV landings and exports: multi-line, quote-safe, readable back unchanged."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from marketlake.sources import catalog
from marketlake.sources.raw import read_csv, write_csv


def run_folder(spark: SparkSession, namespace: str, kind: str) -> str:
    """A fresh folder for one run's CSV output, under the namespace's storage."""
    root = catalog.ensure_namespace(spark, namespace)
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{root}/_{kind}/{stamp}-{uuid.uuid4().hex[:8]}"


def write_counted_csv(df: DataFrame, path: str) -> int:
    """Write ``df`` as a CSV folder with a header; return the records written."""
    obs = Observation(f"csv_{uuid.uuid4().hex[:8]}")
    write_csv(df.observe(obs, F.count(F.lit(1)).alias("rows")), path)
    return int(obs.get["rows"])


def export_tables(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Export each table to ``out_dir/<name>`` as CSV; return (table_name, rows)."""
    counts = [(name, write_counted_csv(df, f"{out_dir.rstrip('/')}/{name}"))
              for name, df in tables.items()]
    schema = StructType([StructField("table_name", StringType(), False),
                         StructField("rows", LongType(), False)])
    return spark.createDataFrame(counts, schema)


def read_export(spark: SparkSession, out_dir: str, name: str, schema: StructType) -> DataFrame:
    """Read an exported table back with its schema."""
    return read_csv(spark, f"{out_dir.rstrip('/')}/{name}", schema)
