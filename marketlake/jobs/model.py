"""Jobs that build and publish the medallion model and its two reports."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from marketlake.jobs import DEFAULT_NAMESPACE
from marketlake.plans import gold, reconciliation, reports
from marketlake.plans.model import GOLD_TABLES, SILVER_TABLES, MarketModel
from marketlake.sources import catalog
from marketlake.sources.raw import RawTables, add_lineage, read_file
from marketlake.sources.schemas import BRONZE_TABLES, RAW_SCHEMAS


def model_of(spark: SparkSession, raw_dir: str) -> MarketModel:
    return MarketModel(RawTables(spark, raw_dir))


def _publish_one(spark: SparkSession, raw_dir: str, name: str, namespace: str) -> DataFrame:
    df, _ = catalog.publish(model_of(spark, raw_dir).table(name), namespace, name)
    return df


def silver_orders(spark: SparkSession, raw_dir: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Publish and return ``silver_orders``: one typed row per order."""
    return _publish_one(spark, raw_dir, "silver_orders", namespace)


def silver_order_items(spark: SparkSession, raw_dir: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Publish and return ``silver_order_items``: every line, typed."""
    return _publish_one(spark, raw_dir, "silver_order_items", namespace)


def silver_products(spark: SparkSession, raw_dir: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Publish and return ``silver_products``: products with English categories."""
    return _publish_one(spark, raw_dir, "silver_products", namespace)


def silver_customers(spark: SparkSession, raw_dir: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Publish and return ``silver_customers``: one row per per-order customer id."""
    return _publish_one(spark, raw_dir, "silver_customers", namespace)


def silver_sellers(spark: SparkSession, raw_dir: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Publish and return ``silver_sellers``: one row per seller."""
    return _publish_one(spark, raw_dir, "silver_sellers", namespace)


def silver_payments(spark: SparkSession, raw_dir: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Publish and return ``silver_payments``: total paid and kinds per order."""
    return _publish_one(spark, raw_dir, "silver_payments", namespace)


def silver_reviews(spark: SparkSession, raw_dir: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Publish and return ``silver_reviews``: the latest review score per order."""
    return _publish_one(spark, raw_dir, "silver_reviews", namespace)


def gold_dim_date(spark: SparkSession, raw_dir: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Publish and return the calendar dimension over the purchase days."""
    return _publish_one(spark, raw_dir, "gold_dim_date", namespace)


def gold_dim_product(spark: SparkSession, raw_dir: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Publish and return the product dimension."""
    return _publish_one(spark, raw_dir, "gold_dim_product", namespace)


def gold_dim_customer(spark: SparkSession, raw_dir: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Publish and return the customer dimension."""
    return _publish_one(spark, raw_dir, "gold_dim_customer", namespace)


def gold_dim_seller(spark: SparkSession, raw_dir: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Publish and return the seller dimension."""
    return _publish_one(spark, raw_dir, "gold_dim_seller", namespace)


def gold_fact_order_items(spark: SparkSession, raw_dir: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Publish and return the item-grain fact."""
    return _publish_one(spark, raw_dir, "gold_fact_order_items", namespace)


def gold_orders_enriched(spark: SparkSession, raw_dir: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Publish and return the order-grain fact."""
    return _publish_one(spark, raw_dir, "gold_orders_enriched", namespace)


def gold_revenue_by_category_month(spark: SparkSession, raw_dir: str,
                                   namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Publish and return the revenue mart by purchase month and category."""
    return _publish_one(spark, raw_dir, "gold_revenue_by_category_month", namespace)


def gold_seller_performance(spark: SparkSession, raw_dir: str,
                            namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Publish and return the seller performance mart."""
    return _publish_one(spark, raw_dir, "gold_seller_performance", namespace)


def revenue_by_category_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The revenue mart planned lazily from raw sources, without publishing."""
    return model_of(spark, raw_dir).gold_revenue_by_category_month


def order_item_totals(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per order: item revenue, freight and line count (not stored)."""
    return gold.order_item_totals(model_of(spark, raw_dir).silver_order_items)


def top_categories(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Report: the 15 categories with the highest item revenue."""
    return reports.top_categories(model_of(spark, raw_dir).item_lines("category_english"))


def delivery_kpis(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Report: mean delivery days, on-time percentage and mean review of delivered orders."""
    return reports.delivery_kpis(model_of(spark, raw_dir).gold_orders_enriched)


_COUNTS = StructType([StructField("table_name", StringType(), False),
                      StructField("rows", LongType(), False)])


#: File names of a Parquet landing and the bronze table that each becomes.
PARQUET_FILES = {f"{source}.parquet": table for source, table in BRONZE_TABLES.items()}


def _ingest(spark: SparkSession, raw_dir: str, namespace: str, at: datetime,
            files: Mapping[str, str]) -> list[tuple[str, str, int]]:
    schemas = {table: RAW_SCHEMAS[source] for source, table in BRONZE_TABLES.items()}
    landed = {table: add_lineage(read_file(spark, f"{raw_dir.rstrip('/')}/{name}", schemas[table]), name, at)
              for name, table in files.items()}
    done = catalog.publish_all(landed, namespace)
    return [(name, table, done[table][1]) for name, table in files.items()]


def bronze_ingest(spark: SparkSession, raw_dir: str, namespace: str = DEFAULT_NAMESPACE,
                  files: Mapping[str, str] = PARQUET_FILES) -> DataFrame:
    """Land the nine raw sources unchanged as bronze tables with lineage; report row counts.

    ``files`` maps file names under ``raw_dir`` to bronze tables; names ending
    in ``.csv`` are read as CSV with a header, others as Parquet.
    """
    at = datetime.now(timezone.utc)
    rows = _ingest(spark, raw_dir, namespace, at, files)
    schema = StructType([StructField("source_file", StringType(), False)] + _COUNTS.fields)
    return spark.createDataFrame(rows, schema)


def full_refresh(spark: SparkSession, raw_dir: str, namespace: str = DEFAULT_NAMESPACE,
                 files: Mapping[str, str] = PARQUET_FILES) -> DataFrame:
    """Rebuild all 24 bronze, silver and gold tables in layer order; report row counts.

    ``files`` names the raw files as in :func:`bronze_ingest`. Silver is built
    from the bronze tables just written and gold from the stored silver
    tables, so each layer reads the one below it. Every table is swapped in
    only after its write commits: a run that stops partway leaves each table
    whole, and running again completes the set without appending.
    """
    at = datetime.now(timezone.utc)
    counts = [(table, rows) for _, table, rows in _ingest(spark, raw_dir, namespace, at, files)]

    bronze = _BronzeTables(spark, namespace)
    model = MarketModel(bronze)
    waves = [SILVER_TABLES,
             ["gold_dim_date", "gold_dim_product", "gold_dim_customer", "gold_dim_seller",
              "gold_fact_order_items", "gold_orders_enriched"],
             ["gold_revenue_by_category_month", "gold_seller_performance"]]
    for wave in waves:
        done = catalog.publish_all({name: model.table(name) for name in wave}, namespace)
        for name in wave:
            model.bind(name, done[name][0])
            counts.append((name, done[name][1]))
    return spark.createDataFrame(counts, _COUNTS)


class _BronzeTables(RawTables):
    """Raw sources read from the published bronze tables, lineage dropped."""

    def __init__(self, spark: SparkSession, namespace: str):
        super().__init__(spark, "")
        self.namespace = namespace

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in BRONZE_TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            df = catalog.read_table(self.spark, self.namespace, BRONZE_TABLES[name])
            self._cache[name] = df.select(*RAW_SCHEMAS[name].fieldNames())
        return self._cache[name]


def layer_reconciliation(spark: SparkSession, raw_dir: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Run the full refresh, then compare rows and money of its bronze, silver and gold tables."""
    full_refresh(spark, raw_dir, namespace)
    return reconciliation.compare_layers(lambda name: catalog.read_table(spark, namespace, name))


def published_tables(spark: SparkSession, raw_dir: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Run the full refresh, then list the tables it published in the namespace."""
    full_refresh(spark, raw_dir, namespace)
    return catalog.list_tables(spark, namespace)


def _counts_sql() -> tuple[str, str, str]:
    from marketlake.plans.gold import (_GOLD_DIM_DATE_BODY, _GOLD_REVENUE_BY_CATEGORY_MONTH_BODY,
                                       _GOLD_SELLER_PERFORMANCE_BODY, ENRICHED_VIEWS, FACT_VIEWS)
    from marketlake.plans.sqltext import with_views

    bronze = "\nUNION ALL\n".join(
        f"SELECT '{src}.parquet' AS source_file, '{tbl}' AS table_name, count(*) AS rows FROM {src}"
        for src, tbl in BRONZE_TABLES.items())
    views = {**FACT_VIEWS, **ENRICHED_VIEWS, "gold_dim_date": _GOLD_DIM_DATE_BODY,
             "gold_revenue_by_category_month": _GOLD_REVENUE_BY_CATEGORY_MONTH_BODY,
             "gold_seller_performance": _GOLD_SELLER_PERFORMANCE_BODY}
    sources = {**{tbl: src for src, tbl in BRONZE_TABLES.items()},
               **{t: t for t in SILVER_TABLES + GOLD_TABLES}}
    sources.update(gold_dim_product="silver_products", gold_dim_customer="silver_customers",
                   gold_dim_seller="silver_sellers")
    body = "\nUNION ALL\n".join(f"SELECT '{t}' AS table_name, count(*) AS rows FROM {src}"
                                for t, src in sources.items())
    listed = "\nUNION ALL\n".join(f"SELECT '{t}' AS table_name" for t in sources)
    return bronze, with_views(body, **views), listed


#: Reference SQL (DuckDB over the raw tables as views) for the reported counts.
BRONZE_INGEST_SQL, FULL_REFRESH_SQL, PUBLISHED_TABLES_SQL = _counts_sql()
