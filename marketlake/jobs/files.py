"""File jobs: CSV landings of raw sources and CSV exports of the gold model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.jobs import DEFAULT_NAMESPACE
from marketlake.jobs.model import full_refresh
from marketlake.plans.model import GOLD_TABLES
from marketlake.sources import catalog
from marketlake.sources.export import export_tables, run_folder
from marketlake.sources.raw import RawTables, read_csv, write_csv
from marketlake.sources.schemas import ORDER_REVIEWS


def raw_csv_roundtrip(spark: SparkSession, raw_dir: str, namespace: str = DEFAULT_NAMESPACE,
                      landing_dir: str | None = None) -> DataFrame:
    """Land the reviews as multi-line CSV and read them back with their declared schema."""
    landing = landing_dir or run_folder(spark, namespace, "landing") + "/order_reviews"
    write_csv(RawTables(spark, raw_dir).order_reviews, landing)
    return read_csv(spark, landing, ORDER_REVIEWS)


def export_gold_csv(spark: SparkSession, raw_dir: str, namespace: str = DEFAULT_NAMESPACE,
                    out_dir: str | None = None) -> DataFrame:
    """Refresh the model, then export the eight gold tables as CSV folders with a header.

    The export goes to a fresh folder under the namespace's storage (or
    ``out_dir``), never into the raw landing.
    """
    full_refresh(spark, raw_dir, namespace)
    out = out_dir or run_folder(spark, namespace, "exports")
    tables = {name: catalog.read_table(spark, namespace, name) for name in GOLD_TABLES}
    return export_tables(spark, tables, out)


#: Reference SQL (DuckDB): the round trip returns the reviews unchanged.
RAW_CSV_ROUNDTRIP_SQL = "SELECT * FROM order_reviews"
