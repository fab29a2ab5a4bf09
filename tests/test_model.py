"""The medallion model and its reports against reference SQL in DuckDB."""

from __future__ import annotations

import pytest

from marketlake.jobs import model as jobs
from marketlake.plans import gold, reports, silver
from tests.oracle import compare

CASES = [
    ("silver_order_items", silver.SILVER_ORDER_ITEMS_SQL),
    ("silver_products", silver.SILVER_PRODUCTS_SQL),
    ("silver_customers", silver.SILVER_CUSTOMERS_SQL),
    ("silver_sellers", silver.SILVER_SELLERS_SQL),
    ("silver_payments", silver.SILVER_PAYMENTS_SQL),
    ("silver_reviews", silver.SILVER_REVIEWS_SQL),
    ("silver_orders", silver.SILVER_ORDERS_SQL),
    ("gold_dim_date", gold.GOLD_DIM_DATE_SQL),
    ("gold_fact_order_items", gold.GOLD_FACT_ORDER_ITEMS_SQL),
    ("gold_orders_enriched", gold.GOLD_ORDERS_ENRICHED_SQL),
    ("gold_revenue_by_category_month", gold.GOLD_REVENUE_BY_CATEGORY_MONTH_SQL),
    ("gold_seller_performance", gold.GOLD_SELLER_PERFORMANCE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_model_table_matches_reference(spark, medium, name, sql):
    compare(jobs.model_of(spark, medium).table(name), sql, medium)


def test_reports_match_reference(spark, medium):
    m = jobs.model_of(spark, medium)
    compare(reports.top_categories(m.gold_fact_order_items), reports.TOP_CATEGORIES_SQL, medium)
    compare(reports.delivery_kpis(m.gold_orders_enriched), reports.DELIVERY_KPIS_SQL, medium)
    compare(gold.order_item_totals(m.silver_order_items), gold.ORDER_ITEM_TOTALS_SQL, medium)


def test_odd_tables(spark):
    from tests.conftest import data_root
    import os
    odd = os.path.join(data_root(), "odd")
    m = jobs.model_of(spark, odd)
    for name, sql in CASES:
        compare(m.table(name), sql, odd)
