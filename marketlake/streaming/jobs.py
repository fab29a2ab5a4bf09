"""Streaming plans: bronze landing, live aggregates, visits, alerts and late-arrival flags."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.streaming.state import GroupState

from marketlake.functions.money import SCALE, money_units
from marketlake.plans.silver import type_orders
from marketlake.sources import catalog
from marketlake.sources import partitioned as parts
from marketlake.sources.raw import source_path
from marketlake.sources.schemas import ORDER_HEADERS, RAW_SCHEMAS

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_namespace(base: str, landing_dir: str) -> str:
    """One output namespace per landing folder, so two landings never mix."""
    return f"{base}_{hashlib.sha1(landing_dir.encode()).hexdigest()[:8]}"


def checkpoint_location(spark: SparkSession, namespace: str, name: str) -> str:
    """Where a stream keeps its progress: beside its output, in shared storage."""
    return f"{catalog.ensure_namespace(spark, namespace)}/_streams/{name}/checkpoint"


def read_source_stream(spark: SparkSession, landing_dir: str, source: str,
                       files_per_trigger: int | None = None,
                       file_glob: str | None = None, schema: str | None = None) -> DataFrame:
    """Stream the files ``<source>*.parquet`` (or ``file_glob``) arriving in ``landing_dir``.

    Where ``<source>.parquet`` is itself a folder, as Spark writes it, the
    files arriving in that folder are streamed.
    """
    path = source_path(landing_dir, source)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if file_glob is None and files.exists(folder) and files.getFileStatus(folder).isDirectory():
        landing_dir, file_glob = path, "*.parquet"
    reader: DataStreamReader = (spark.readStream.schema(schema or RAW_SCHEMAS[source])
                                .option("pathGlobFilter", file_glob or f"{source}*.parquet"))
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing_dir)


def _use_rocksdb(spark: SparkSession) -> None:
    """Keep large streaming state in RocksDB unless a provider is configured."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def land_orders(spark: SparkSession, landing_dir: str, namespace: str,
                table: str = "bronze_orders", files_per_trigger: int | None = None) -> DataFrame:
    """Append arriving order files to ``table`` with ``_source_file`` and ``_ingest_timestamp``.

    The file sink commits each micro-batch through its own log, and the
    checkpoint records which files were taken, so a restart neither repeats
    nor loses rows. Runs until the files present have been taken.
    """
    stream = read_source_stream(spark, landing_dir, "order_headers", files_per_trigger)
    out = stream.select(*ORDER_HEADERS.fieldNames(),
                        F.col("_metadata.file_name").alias("_source_file"),
                        F.current_timestamp().alias("_ingest_timestamp"))
    return _append_to_table(out, namespace, table)


def _append_to_table(rows: DataFrame, namespace: str, name: str) -> DataFrame:
    """Append a stream's rows to table ``name``, each micro-batch exactly once."""
    spark = rows.sparkSession
    path = f"{catalog.ensure_namespace(spark, namespace)}/_streams/{name}/data"
    query = (rows.writeStream.format("parquet").outputMode("append")
                 .option("path", path)
                 .option("checkpointLocation", checkpoint_location(spark, namespace, name))
                 .trigger(availableNow=True).start())
    _run(query)
    if not spark.catalog.tableExists(f"{namespace}.{name}"):
        spark.catalog.createTable(f"{namespace}.{name}", path=path, source="parquet", schema=rows.schema)
    return catalog.read_table(spark, namespace, name)


def _complete_to_table(agg: DataFrame, namespace: str, name: str) -> DataFrame:
    """Run a complete-mode aggregate and store each micro-batch's full result as ``name``.

    Each batch replaces the stored table whole, so replaying a batch after a
    restart is harmless; the aggregation state lives in the checkpoint.
    """
    spark = agg.sparkSession
    _use_rocksdb(spark)

    def store(batch: DataFrame, batch_id: int) -> None:
        catalog.publish(batch, namespace, name)

    query = (agg.writeStream.outputMode("complete").foreachBatch(store)
                .option("checkpointLocation", checkpoint_location(spark, namespace, name))
                .trigger(availableNow=True).start())
    _run(query)
    if not catalog.restore(spark, namespace, name):
        catalog.publish(spark.createDataFrame([], agg.schema), namespace, name)
    return catalog.read_table(spark, namespace, name)


def revenue_by_hour(spark: SparkSession, landing_dir: str, orders: DataFrame, namespace: str,
                    files_per_trigger: int | None = None) -> DataFrame:
    """Streaming item revenue per purchase hour of the line's (static) order.

    Lines of unknown orders or without a purchase time are left out. No
    watermark is set, so no line is dropped for lateness; the state holds one
    row per hour, which grows with the calendar, not with the lines.
    """
    lines = read_source_stream(spark, landing_dir, "order_items", files_per_trigger)
    known = orders.where(F.col("order_purchase_timestamp").isNotNull()) \
                  .select("order_id", "order_purchase_timestamp")
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("order_purchase_timestamp") / 3600) * 3600)
    agg = (lines.join(known, "order_id", "inner")
                .groupBy(hour.alias("window_start"))
                .agg(F.coalesce(F.sum(money_units("price")), F.lit(0)).alias("_u"),
                     F.count(F.lit(1)).alias("items"))
                .select("window_start", (F.col("_u") / SCALE).alias("revenue"), "items"))
    return _complete_to_table(agg, namespace, "stream_revenue_by_hour")


def order_status_counts(spark: SparkSession, landing_dir: str, namespace: str,
                        files_per_trigger: int | None = None) -> DataFrame:
    """Live count of distinct orders per status (an order with two statuses counts in both)."""
    orders = read_source_stream(spark, landing_dir, "order_headers", files_per_trigger)
    agg = (orders.select("order_status", "order_id").dropDuplicates(["order_status", "order_id"])
                 .groupBy("order_status").agg(F.count(F.lit(1)).alias("orders")))
    return _complete_to_table(agg, namespace, "stream_order_status_counts")


def daily_delivery_kpis(spark: SparkSession, landing_dir: str, namespace: str,
                        files_per_trigger: int | None = None) -> DataFrame:
    """Per purchase day: orders, delivered orders and on-time deliveries, one row per order id.

    The first row seen of an order is kept across micro-batches (state keyed by
    order id); later snapshots and repeats are ignored.
    """
    orders = read_source_stream(spark, landing_dir, "order_headers", files_per_trigger)
    typed = type_orders(orders.dropDuplicates(["order_id"]))
    agg = (typed.where(F.col("purchase_date").isNotNull())
                .groupBy("purchase_date")
                .agg(F.count(F.lit(1)).alias("orders"),
                     F.count("delivery_days").alias("delivered"),
                     F.count(F.when(F.col("on_time_flag") == 1, 1)).alias("on_time")))
    return _complete_to_table(agg, namespace, "stream_daily_delivery_kpis")


def late_arrivals(spark: SparkSession, landing_dir: str, namespace: str,
                  delay_hours: int = 72, files_per_trigger: int | None = 1,
                  name: str = "stream_late_arrivals", file_glob: str | None = None) -> DataFrame:
    """Flag order rows that arrive behind the event-time watermark.

    As in a windowed stream with ``withWatermark(purchase, delay)``, the
    watermark of a micro-batch is the newest purchase time seen in earlier
    micro-batches minus the delay; a row whose purchase time is older would
    be dropped by such a stream. Every row is stored with its micro-batch,
    that batch's watermark and ``is_late``. A batch's output replaces any
    earlier attempt at the same batch, so restarts do not double rows.
    """
    orders = read_source_stream(spark, landing_dir, "order_headers", files_per_trigger, file_glob)
    ts = type_orders(orders).select("order_id", "order_status", "order_purchase_timestamp")
    marks = f"{name}_marks"
    out_schema = (ts.withColumn("micro_batch", F.lit(0).cast("long"))
                    .withColumn("watermark", F.lit(None).cast("timestamp"))
                    .withColumn("is_late", F.lit(False))).schema
    parts.ensure_table(spark, namespace, name, out_schema)

    def flag(batch: DataFrame, batch_id: int) -> None:
        seen = [b.split(":") for b in parts.committed(spark, namespace, marks)]
        earlier = [int(m) for k, m in seen if int(k) < batch_id and m != "none"]
        newest = max(earlier, default=None)
        mark = (F.timestamp_micros(F.lit(newest - delay_hours * 3_600_000_000))
                if newest is not None else F.lit(None).cast("timestamp"))
        flagged = batch.select(
            "*", F.lit(batch_id).cast("long").alias("micro_batch"), mark.alias("watermark"),
            F.coalesce(F.col("order_purchase_timestamp") < mark, F.lit(False)).alias("is_late"))
        key = f"{batch_id:012d}"
        present = parts.partitions(spark, namespace, name)
        parts.write_batch(flagged, namespace, name, key, exists=key in present)
        top = batch.agg(F.max(F.unix_micros("order_purchase_timestamp"))).first()[0]
        best = max([v for v in (top, newest) if v is not None], default=None)
        parts.record(spark, namespace, marks, f"{key}:{best if best is not None else 'none'}")

    query = (ts.writeStream.foreachBatch(flag)
               .option("checkpointLocation", checkpoint_location(spark, namespace, name))
               .trigger(availableNow=True).start())
    _run(query)
    done = {b.split(":")[0] for b in parts.committed(spark, namespace, marks)}
    return parts.read_table(spark, namespace, name, done)


#: Clicks of the shop's users, and steps of orders in the order in which they happen.
CLICK_SCHEMA = "event_id long, ts timestamp_ntz, user_id long, event_type string"
ORDER_EVENT_SCHEMA = "order_id string, step string, at timestamp, deadline timestamp, closed boolean"
#: Groups that waiting orders are kept in. A stream's stored state depends on it.
ORDER_GROUPS = 1024
#: Stands for the time of an order that isn't placed yet.
NOT_PLACED = 2**63 - 1


def visits(spark: SparkSession, landing_dir: str, namespace: str, pause_minutes: int = 30,
           files_per_trigger: int | None = None, name: str = "stream_visits") -> DataFrame:
    """Group each user's clicks into visits, which end with a pause of ``pause_minutes``.

    ``ts`` is read on the UTC clock. No click is dropped for lateness: a late
    one lengthens a visit or joins two, and the stored table is replaced after
    each micro-batch, so visits that were joined disappear. Rows without a user or time are left out.
    """
    clicks = read_source_stream(spark, landing_dir, "events", files_per_trigger, schema=CLICK_SCHEMA)
    at = F.concat(F.col("ts").cast("string"), F.lit("Z")).cast("timestamp")
    # Session windows that touch are merged, but a pause of the full length ends a visit.
    gap = f"{pause_minutes * 60_000_000 - 1} microseconds"
    sessions = (clicks.where("user_id IS NOT NULL AND ts IS NOT NULL").withColumn("at", at)
                      .groupBy("user_id", F.session_window("at", gap))
                      .agg(F.min("at").alias("visit_start"), F.max("at").alias("visit_end"),
                           F.size(F.collect_set("event_id")).cast("long").alias("events"),
                           F.max(F.coalesce(F.col("event_type") == "purchase", F.lit(False))).alias("purchased"))
                      .drop("session_window"))
    return _complete_to_table(sessions, namespace, name)


def overdue_handovers(spark: SparkSession, events_dir: str, namespace: str,
                      name: str = "stream_overdue_handovers") -> DataFrame:
    """Report each order not handed to the carrier by its deadline, once the stream has passed it.

    ``events_dir`` receives files of :data:`ORDER_EVENT_SCHEMA`, in time order
    from file to file, with times in whole seconds: an order is ``placed`` and
    ``handed over`` once each. Orders that are ``closed`` or have no deadline are never reported, but
    their events move the clock. An order waits in the state until it is handed
    over or reported; one handed over before it is placed stays there until
    then. The state holds groups of orders, each with a timer at its next
    deadline, so that Python is called once per group and not once per order.
    """
    _use_rocksdb(spark)
    events = (spark.readStream.schema(ORDER_EVENT_SCHEMA).parquet(events_dir)
                   # The clock stays behind the newest event, so that another one of that second isn't late.
                   .withWatermark("at", "1 millisecond"))
    # One condition on the time: Spark would move a separate one below the clock, which needs all events.
    due = F.when(~F.col("closed"), F.col("deadline"))
    placed = F.when(F.col("step") == "placed", F.unix_millis("at"))
    watched = (events.where((F.col("at") <= due) | ((F.col("step") == "placed") & (F.col("at") > due)))
                     .select(F.pmod(F.xxhash64("order_id"), F.lit(ORDER_GROUPS)).alias("group"), "at", "order_id",
                             F.coalesce(placed, F.lit(NOT_PLACED)).alias("placed"),
                             F.unix_millis("deadline").alias("deadline"), (F.col("step") == "handed over").alias("handed")))

    def watch(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        fields, now = ["order_id", "placed", "deadline", "handed"], state.getCurrentWatermarkMs()
        parts = [pd.DataFrame(dict(zip(fields, state.get)))] if state.exists else []
        if not state.hasTimedOut:
            parts += [frame[fields] for frame in frames]
        orders = pd.concat(parts).groupby("order_id", as_index=False).agg(
            {"placed": "min", "deadline": "min", "handed": "max"})
        overdue = ~orders["handed"] & ((orders["placed"] > orders["deadline"]) | (orders["deadline"] < now))
        waiting = orders[~overdue & ~(orders["handed"] & (orders["placed"] < NOT_PLACED))]
        if len(waiting):
            state.update(tuple(waiting[field].tolist() for field in fields))
            if not waiting["handed"].all():
                state.setTimeoutTimestamp(max(int(waiting.loc[~waiting["handed"], "deadline"].min()), now + 1))
        elif state.exists:
            state.remove()
        if overdue.any():
            yield orders.loc[overdue, ["order_id", "placed", "deadline"]]

    reports = watched.groupBy("group").applyInPandasWithState(
        watch, "order_id string, placed long, deadline long",
        "order_id array<string>, placed array<long>, deadline array<long>, handed array<boolean>",
        "append", "EventTimeTimeout")
    return _append_to_table(reports.select("order_id", F.timestamp_millis("placed").alias("purchased_at"),
                                           F.timestamp_millis("deadline").alias("deadline")), namespace, name)


# Reference SQL (DuckDB over the raw tables as views) for the final results.

STREAM_VISITS_SQL = """
WITH e AS (SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) < INTERVAL 30 MINUTE AS same
           FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
v AS (SELECT *, count(*) FILTER (WHERE same IS NOT TRUE) OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM e)
SELECT user_id, min(ts) AS visit_start, max(ts) AS visit_end, count(DISTINCT event_id) AS events,
       coalesce(bool_or(event_type = 'purchase'), false) AS purchased
FROM v GROUP BY user_id, visit
"""

STREAM_ORDER_STATUS_COUNTS_SQL = """
SELECT order_status, count(*) AS orders
FROM (SELECT DISTINCT order_status, order_id FROM order_headers) GROUP BY 1
"""


def _with_silver(body: str) -> str:
    from marketlake.plans.silver import SILVER_ORDERS_SQL
    from marketlake.plans.sqltext import with_views
    return with_views(body, silver_orders=SILVER_ORDERS_SQL)


STREAM_DAILY_DELIVERY_KPIS_SQL = _with_silver("""
SELECT purchase_date, count(*) AS orders, count(delivery_days) AS delivered,
       count(*) FILTER (WHERE on_time_flag = 1) AS on_time
FROM silver_orders WHERE purchase_date IS NOT NULL GROUP BY 1
""")

STREAM_REVENUE_BY_HOUR_SQL = _with_silver("""
SELECT time_bucket(INTERVAL 1 HOUR, o.order_purchase_timestamp) AS window_start,
       coalesce(sum(i.price), 0) AS revenue, count(*) AS items
FROM order_items i JOIN silver_orders o ON i.order_id = o.order_id
WHERE o.order_purchase_timestamp IS NOT NULL GROUP BY 1
""")
