"""Incremental maintenance of silver tables from monthly batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators.rows import dedupe_by_key, latest_per_key
from marketlake.plans.silver import silver_order_items, silver_orders, type_orders
from marketlake.sources import partitioned as parts

#: Batch id given to rows whose batch text is NULL; sorts after every month text.
NO_BATCH = "~none"


def batch_key(text_col: str) -> F.Column:
    """Batch id of a row from the first seven characters (month) of a time text.

    The id is ``h`` followed by the hex form of those characters: hex keeps
    the text order, uses only characters that are safe in folder names, and
    never leaves an id empty (an empty partition value would be stored as
    NULL). Rows without a text get :data:`NO_BATCH`, which sorts after every
    other id.
    """
    return F.coalesce(F.concat(F.lit("h"), F.hex(F.substring(F.col(text_col), 1, 7))),
                      F.lit(NO_BATCH))


def batch_contents(df: DataFrame, text_col: str) -> dict[str, str]:
    """Batch ids in ascending text order, the NULL batch last, each with a digest of its rows.

    The digest changes when rows are added to a month later on. One row per
    batch (a month) reaches the driver.
    """
    digest = F.concat_ws("-", F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")))
    rows = df.groupBy(batch_key(text_col).alias("batch")).agg(digest.alias("digest")).collect()
    return {r["batch"]: r["digest"] for r in sorted(rows, key=lambda r: (r["batch"] == NO_BATCH, r["batch"]))}


def pending_batches(spark, contents: dict[str, str], namespace: str, name: str, log: str,
                    stop_after: int | None) -> list[str]:
    """Batches whose present rows have not been applied, or whose partition the catalog lacks.

    A session catalog that was lost is thereby rebuilt from the landing.
    """
    done, present = parts.committed(spark, namespace, log), parts.partitions(spark, namespace, name)
    return [b for i, (b, digest) in enumerate(contents.items())
            if (f"{b}#{digest}" not in done or b not in present) and (stop_after is None or i < stop_after)]


def applied(spark, namespace: str, log: str) -> set[str]:
    """Ids of the batches that the log names."""
    return {entry.split("#")[0] for entry in parts.committed(spark, namespace, log)}


def upsert_orders(raw_orders: DataFrame, namespace: str, name: str = "orders_upserted",
                  stop_after: int | None = None) -> DataFrame:
    """Merge monthly order batches by ``order_id`` into a stored silver_orders table.

    Batches are applied in ascending order: an id takes the row of the last
    batch that holds it (within one batch, the silver_orders survivor), and an
    id already stored under another batch is removed there. All pending
    batches are merged in one pass: only partitions that gain or lose rows are
    rewritten, in one write, and each is swapped in by its own catalog update;
    the batches are then logged. Re-applying batches changes nothing, and a
    stop at any point is completed by running again. ``stop_after`` limits a
    run to the first batches (to resume later).
    """
    spark = raw_orders.sparkSession
    log = f"{name}_batches"
    b = parts.BATCH_COLUMN
    parts.ensure_table(spark, namespace, name, silver_orders(raw_orders.limit(0)).schema)
    contents = batch_contents(raw_orders, "order_purchase_timestamp")
    pending = pending_batches(spark, contents, namespace, name, log, stop_after)
    if pending:
        keyed = raw_orders.withColumn(b, batch_key("order_purchase_timestamp")) \
                          .where(F.col(b).isin(pending))
        cols = [c for c in raw_orders.columns if not c.startswith("_")]
        per_batch = dedupe_by_key(keyed.select(*cols, b), [b, "order_id"],
                                  prefer=[F.col("order_delivered_customer_date").isNull()])
        winners = latest_per_key(per_batch, ["order_id"], by=F.col(b),
                                 keep=[b] + [c for c in cols if c != "order_id"])
        incoming = type_orders(winners, keep=[b])
        stored = spark.table(f"`{namespace}`.`{name}`")
        # A month that is applied again doesn't take back orders from a later month.
        later = stored.select("order_id", F.col(b).alias("_stored"))
        incoming = (incoming.join(later, "order_id", "left")
                            .where(F.col("_stored").isNull() | (F.col("_stored") <= F.col(b))).drop("_stored"))
        present = parts.partitions(spark, namespace, name)
        touched = {r[0] for r in stored.join(incoming.select("order_id"), "order_id", "left_semi")
                                      .select(b).distinct().collect()}
        affected = touched | set(pending)
        kept = (stored.where(F.col(b).isin(sorted(affected)))
                      .join(incoming.select("order_id"), "order_id", "left_anti"))
        new_rows = kept.unionByName(incoming.select(*kept.columns))
        parts.write_batches(new_rows, namespace, name, affected, present)
        parts.record(spark, namespace, log, [f"{x}#{contents[x]}" for x in pending])
    return parts.read_table(spark, namespace, name, applied(spark, namespace, log))


def append_items(raw_items: DataFrame, namespace: str, name: str = "items_appended",
                 stop_after: int | None = None) -> DataFrame:
    """Append item lines to a stored silver_order_items table in monthly batches, exactly once.

    Batches are the months of ``shipping_limit_date``. All uncommitted
    batches are typed and written in one job, one partition each (replacing
    any half-done attempt), swapped in partition by partition and then
    logged; batches whose rows are unchanged are skipped and a month that gained
    lines is written anew, so reruns and restarts neither double nor lose lines. Readers see committed batches only.
    """
    spark = raw_items.sparkSession
    log = f"{name}_batches"
    b = parts.BATCH_COLUMN
    parts.ensure_table(spark, namespace, name, silver_order_items(raw_items.limit(0)).schema)
    contents = batch_contents(raw_items, "shipping_limit_date")
    pending = pending_batches(spark, contents, namespace, name, log, stop_after)
    if pending:
        keyed = raw_items.withColumn(b, batch_key("shipping_limit_date"))
        lines = silver_order_items(keyed, keep=[b])
        parts.write_batches(lines, namespace, name, set(pending),
                            parts.partitions(spark, namespace, name))
        parts.record(spark, namespace, log, [f"{x}#{contents[x]}" for x in pending])
    return parts.read_table(spark, namespace, name, applied(spark, namespace, log))
