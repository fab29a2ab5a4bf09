"""Incremental jobs: batch merges and appends that survive restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.jobs import DEFAULT_NAMESPACE
from marketlake.plans import incremental
from marketlake.session import checkpoint_dir
from marketlake.sources.raw import RawTables
from marketlake.streaming.jobs import stream_namespace


def _namespace(raw_dir: str) -> str:
    """One namespace per landing, so that two landings never share tables or logs."""
    return stream_namespace(DEFAULT_NAMESPACE + "_incremental", raw_dir)


def orders_upsert(spark: SparkSession, raw_dir: str, namespace: str | None = None) -> DataFrame:
    """Maintain silver_orders by merging monthly order batches by order_id."""
    checkpoint_dir(spark)
    return incremental.upsert_orders(RawTables(spark, raw_dir).order_headers,
                                     namespace or _namespace(raw_dir))


def items_incremental_append(spark: SparkSession, raw_dir: str,
                             namespace: str | None = None) -> DataFrame:
    """Append item lines to silver_order_items in monthly batches, exactly once."""
    return incremental.append_items(RawTables(spark, raw_dir).order_items,
                                    namespace or _namespace(raw_dir))
