"""Streaming jobs over a landing folder of arriving raw files.

Each job streams the files present in the landing folder to completion
(``availableNow``) and returns the resulting table. Outputs go to a
namespace derived from the landing folder, so separate landings never mix,
and running a job again only takes files that arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.jobs import DEFAULT_NAMESPACE
from marketlake.jobs.model import model_of
from marketlake.streaming import jobs as streaming


def _ns(raw_dir: str) -> str:
    return streaming.stream_namespace(DEFAULT_NAMESPACE + "_stream", raw_dir)


def stream_bronze_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Continuously land arriving order files into bronze_orders with lineage."""
    return streaming.land_orders(spark, raw_dir, _ns(raw_dir))


def stream_revenue_by_hour(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Streaming item revenue per purchase hour, joined to the known orders."""
    orders = model_of(spark, raw_dir).silver_orders
    return streaming.revenue_by_hour(spark, raw_dir, orders, _ns(raw_dir))


def stream_order_status_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Live count of distinct orders per order status."""
    return streaming.order_status_counts(spark, raw_dir, _ns(raw_dir))


def stream_daily_delivery_kpis(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Streaming per purchase day: orders, delivered and on-time, one row per order id."""
    return streaming.daily_delivery_kpis(spark, raw_dir, _ns(raw_dir))


def stream_late_arrivals(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Order rows flagged when they arrive behind the event-time watermark."""
    return streaming.late_arrivals(spark, raw_dir, _ns(raw_dir))


def stream_visits(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Users' visits to the shop, corrected as late clicks arrive."""
    return streaming.visits(spark, raw_dir, _ns(raw_dir))
