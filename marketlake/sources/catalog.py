"""Publishing tables into a namespace of the session catalog.

A published table is a Parquet folder registered under a name. Each write
goes to a fresh version folder and the name is pointed at it only after the
write has committed, so a failed or interrupted write leaves the previous
table readable, a rerun replaces rather than appends, and a table can be
rebuilt from itself. Earlier version folders are kept; removing them is a
retention decision for whoever operates the storage.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


#: Endings of the entries that stand beside a table while its schema changes.
COMING, LEAVING = "__coming", "__leaving"


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> str:
    """Create the namespace if missing and return its storage location."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(namespace)}{loc}")
    info = spark.sql(f"DESCRIBE DATABASE {_quote(namespace)}").collect()
    return next(r[1] for r in info if r[0] == "Location").rstrip("/")


def table_exists(spark: SparkSession, namespace: str, name: str) -> bool:
    return spark.catalog.tableExists(f"{namespace}.{name}")


def new_version_path(spark: SparkSession, namespace: str, name: str) -> str:
    """A fresh folder for the next version of table ``name``."""
    root = ensure_namespace(spark, namespace)
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{root}/_tables/{name}/v{stamp}-{uuid.uuid4().hex[:8]}"


def _loose(schema) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def register(spark: SparkSession, namespace: str, name: str, path: str, schema=None) -> None:
    """Point table ``name`` at the committed folder ``path``.

    With an unchanged schema this is a single catalog update. For a changed one
    the new entry is created beside the old before the two exchange names, so
    that :func:`read_table` finds a whole table at any moment, also after a stop.
    """
    full, coming, leaving = (f"{_quote(namespace)}.{_quote(name + end)}" for end in ("", COMING, LEAVING))
    if table_exists(spark, namespace, name):
        new_schema = schema if schema is not None else spark.read.parquet(path).schema
        if _loose(spark.table(full).schema) == _loose(new_schema):
            spark.sql(f"ALTER TABLE {full} SET LOCATION '{path}'")
            spark.catalog.refreshTable(f"{namespace}.{name}")
            return
        for entry in (coming, leaving):
            spark.sql(f"DROP TABLE IF EXISTS {entry}")
        spark.catalog.createTable(f"{namespace}.{name}{COMING}", path=path, source="parquet")
        spark.sql(f"ALTER TABLE {full} RENAME TO {leaving}")
        spark.sql(f"ALTER TABLE {coming} RENAME TO {full}")
    else:
        spark.catalog.createTable(f"{namespace}.{name}", path=path, source="parquet")
    for entry in (coming, leaving):
        spark.sql(f"DROP TABLE IF EXISTS {entry}")


def restore(spark: SparkSession, namespace: str, name: str) -> bool:
    """Register the last committed version of a table that the catalog lacks; False if there is none."""
    if table_exists(spark, namespace, name):
        return True
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(f"{ensure_namespace(spark, namespace)}/_tables/{name}")
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done = fs.globStatus(jvm.org.apache.hadoop.fs.Path(folder, "v*/_SUCCESS")) if fs.exists(folder) else []
    versions = [(f.getModificationTime(), f.getPath().getParent().toString()) for f in done or []]
    if versions:
        register(spark, namespace, name, max(versions)[1])
    return bool(versions)


def publish(df: DataFrame, namespace: str, name: str) -> tuple[DataFrame, int]:
    """Write ``df`` as the new version of ``namespace.name``; return it and its row count.

    The count is observed while writing, so the data is computed once.
    """
    spark = df.sparkSession
    path = new_version_path(spark, namespace, name)
    obs = Observation(f"rows_{name}_{uuid.uuid4().hex[:6]}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
    rows = int(obs.get["rows"])
    register(spark, namespace, name, path, df.schema)
    return read_table(spark, namespace, name), rows


def publish_all(tables: dict[str, DataFrame], namespace: str,
                threads: int = 8) -> dict[str, tuple[DataFrame, int]]:
    """Publish independent tables concurrently; return each one's table and row count.

    Spark runs the jobs of several threads side by side, so small tables do
    not wait for each other and the cluster stays busy.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, min(threads, len(tables)))) as pool:
        futures = {name: pool.submit(publish, df, namespace, name) for name, df in tables.items()}
        return {name: f.result() for name, f in futures.items()}


def read_table(spark: SparkSession, namespace: str, name: str) -> DataFrame:
    """The current version of a published table.

    The session's cached entry is refreshed first: a table may have been
    re-pointed from another session, such as the one a streaming query runs
    its batches in. A table whose entry is just being exchanged is read from
    the new one.
    """
    if not table_exists(spark, namespace, name) and table_exists(spark, namespace, name + COMING):
        name += COMING
    spark.catalog.refreshTable(f"{namespace}.{name}")
    return spark.table(f"{_quote(namespace)}.{_quote(name)}")


def list_tables(spark: SparkSession, namespace: str) -> DataFrame:
    """Names (lower case) of the persistent tables in ``namespace``."""
    ensure_namespace(spark, namespace)
    return (spark.sql(f"SHOW TABLES IN {_quote(namespace)}")
                 .where(~F.col("isTemporary") & ~F.col("tableName").rlike(f"({COMING}|{LEAVING})$"))
                 .select(F.lower("tableName").alias("table_name")))


def query_published(spark: SparkSession, namespace: str, sql: str) -> DataFrame:
    """Run ad-hoc SQL in which unqualified table names mean tables of ``namespace``.

    Each published table is exposed under its bare name as a temporary view,
    so the session's current database is left unchanged.
    """
    ensure_namespace(spark, namespace)
    for row in spark.sql(f"SHOW TABLES IN {_quote(namespace)}").where(~F.col("isTemporary")).collect():
        read_table(spark, namespace, row["tableName"]).createOrReplaceTempView(row["tableName"])
    return spark.sql(sql)
