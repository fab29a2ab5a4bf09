"""Session settings that the jobs of this library are tuned for."""

from __future__ import annotations

from pyspark.sql import SparkSession

#: Settings applied by :func:`build_session`. Adaptive execution re-plans joins
#: and aggregations from runtime sizes: small sides are broadcast only when
#: their measured size is under the threshold, hot join keys are split across
#: tasks and shuffle partitions are coalesced to their real size.
#: For very large inputs, start with many shuffle partitions (for example
#: total shuffle bytes / 128 MB) and let adaptive execution coalesce them;
#: ``advisoryPartitionSizeInBytes`` is the target it coalesces and splits to.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "marketlake",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names, set on the context.

    The folder comes from ``spark.checkpoint.dir``. When the session has none,
    a folder under the session's warehouse is used, so checkpoints always land
    on the storage shared by all executors and never on a machine-local path.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def materialize(df, tag: str):
    """Write ``df`` under the shared checkpoint folder and read it back.

    Used by iterative jobs to cut lineage between rounds: the result is a
    plain Parquet scan that carries no history of earlier rounds.
    """
    import uuid

    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/{tag}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)
