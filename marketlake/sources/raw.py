"""Reading raw extracts, and CSV landings of them.

Raw extracts are read with their declared schema (no inference pass, no
surprise types). Each source is one Parquet file or folder named
``<source>.parquet`` under a landing folder; CSV landings are folders of
header-first CSV files whose values may span lines.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlake.sources.schemas import RAW_SCHEMAS

#: CSV options that keep any text value exact: quotes are escaped by doubling,
#: values may hold line breaks, blanks at either end are kept and only an
#: unquoted empty field means NULL.
CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "\"\"",
    "quoteAll": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
    "lineSep": "\n",
}

#: Read-side counterparts of :data:`CSV_OPTIONS`. On read, a quoted empty
#: field is the empty string and an unquoted empty field is NULL. The NULL
#: marker is set to a NUL character so that it never equals the empty string;
#: a text consisting of exactly one NUL character is the only value that does
#: not survive a round trip.
CSV_READ_OPTIONS = {k: v for k, v in CSV_OPTIONS.items()
                    if k not in ("quoteAll", "lineSep", "emptyValue", "nullValue")}
CSV_READ_OPTIONS["emptyValue"] = ""
CSV_READ_OPTIONS["nullValue"] = "\u0000"


def source_path(base_dir: str, name: str) -> str:
    """Location of raw source ``name`` under a landing folder."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_file(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a raw extract as CSV if its name ends in ``.csv``, else as Parquet."""
    if path.lower().endswith(".csv"):
        return read_csv(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


def read_source(spark: SparkSession, base_dir: str, name: str,
                schema: StructType | None = None) -> DataFrame:
    """Read raw source ``name`` with its declared schema."""
    return spark.read.schema(schema or RAW_SCHEMAS[name]).parquet(source_path(base_dir, name))


class RawTables:
    """Lazy access to the nine raw sources of one landing folder.

    ``RawTables(spark, path).order_items`` reads ``order_items`` with its
    declared schema; each source is read at most once per instance.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in RAW_SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_source(self.spark, self.base_dir, name)
        return self._cache[name]

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


def add_lineage(df: DataFrame, source_file: str | Column,
                at: datetime | None = None) -> DataFrame:
    """Append ``_ingest_timestamp`` (one instant for all rows) and ``_source_file``."""
    ts = F.lit(at).cast("timestamp") if at is not None else F.current_timestamp()
    src = source_file if isinstance(source_file, Column) else F.lit(source_file)
    return df.withColumns({"_ingest_timestamp": ts, "_source_file": src})


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as a folder of header-first CSV files that read back exactly."""
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a CSV landing written by :func:`write_csv` or by a source system.

    With a ``schema`` no inference pass runs; without one, column types are
    inferred, which costs an extra scan and turns texts such as ``"01037"``
    into numbers.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)
