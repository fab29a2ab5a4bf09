"""Gold layer: calendar and dimensions, item- and order-grain facts, marts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.money import exact_mean, exact_sum
from marketlake.functions.times import year_month
from marketlake.operators.calendar import date_bounds, date_spine
from marketlake.operators.joins import enrich, hot_keys, salted_lookup
from marketlake.plans.silver import SILVER_VIEWS
from marketlake.plans.sqltext import with_views

FACT_COLUMNS = ["order_id", "order_item_id", "purchase_date", "product_id", "category_english",
                "seller_id", "seller_state", "customer_id", "customer_state", "price",
                "freight_value"]

#: Columns of the item fact that item lines carry themselves.
LINE_COLUMNS = ["order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value"]

ENRICHED_COLUMNS = ["customer_id", "order_id", "purchase_date", "order_status", "delivery_days",
                    "on_time_flag", "order_revenue", "order_freight", "item_count",
                    "payment_value", "payment_type_count", "review_score", "customer_state"]


def gold_dim_date(orders: DataFrame) -> DataFrame:
    """Every day from the first to the last purchase day with year, month and quarter labels."""
    days = date_spine(date_bounds(orders, "purchase_date"), "Date")
    return days.select(
        "Date",
        F.year("Date").alias("Year"),
        F.month("Date").alias("MonthNo"),
        F.date_format("Date", "MMM").alias("Month"),
        F.date_format("Date", "yyyy-MM").alias("YearMonth"),
        F.concat(F.lit("Q"), F.quarter("Date").cast("string")).alias("Quarter"))


def order_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders with the state of their customer, at order grain.

    Joining customers to orders (not to items) means the large item table is
    shuffled only on its own keys.
    """
    return enrich(orders, [(customers, "customer_id", ["customer_state"])])


def gold_fact_order_items(items: DataFrame, orders: DataFrame, products: DataFrame,
                          customers: DataFrame, sellers: DataFrame,
                          columns: Sequence[str] = FACT_COLUMNS) -> DataFrame:
    """Each item line with purchase day, customer, category and both states attached.

    Every line is kept; a lookup that finds nothing leaves NULLs. Only tables
    that ``columns`` need are joined. Products and sellers that hold a large
    share of the lines are spread over many tasks.
    """
    fact = items
    from_order = [c for c in ("purchase_date", "customer_id", "customer_state") if c in columns]
    if from_order:
        order_side = orders.select("order_id", "purchase_date", "customer_id")
        if "customer_state" in columns:
            order_side = order_customers(order_side, customers)
        fact = enrich(fact, [(order_side, "order_id", from_order)])
    for dimension, key, column in ((products, "product_id", "category_english"),
                                   (sellers, "seller_id", "seller_state")):
        if column in columns:
            fact = salted_lookup(fact, dimension, key, [column], hot_keys(items, key),
                                 salt_by=["order_id", "order_item_id"])
    return fact.select(*columns)


def order_item_totals(items: DataFrame) -> DataFrame:
    """Per order: item revenue, freight and number of lines (repeats count)."""
    return items.groupBy("order_id").agg(
        exact_sum("price").alias("order_revenue"),
        exact_sum("freight_value").alias("order_freight"),
        F.count(F.lit(1)).alias("item_count"))


def gold_orders_enriched(orders: DataFrame, items: DataFrame, payments: DataFrame,
                         reviews: DataFrame, customers: DataFrame) -> DataFrame:
    """Each order with delivery metrics, item totals, payments, review score and state.

    Children are reduced to order grain before the joins, so an order never
    fans out; orders without children keep NULL measures.
    """
    base = order_customers(
        orders.select("order_id", "purchase_date", "customer_id", "order_status",
                      "delivery_days", "on_time_flag"), customers)
    out = base.join(order_item_totals(items), "order_id", "left") \
              .join(payments, "order_id", "left") \
              .join(reviews, "order_id", "left")
    return out.select(*ENRICHED_COLUMNS)


def gold_revenue_by_category_month(fact: DataFrame) -> DataFrame:
    """Per purchase month and category: item revenue, distinct orders and lines."""
    return (fact.withColumn("year_month", year_month("purchase_date"))
                .groupBy("year_month", "category_english")
                .agg(exact_sum("price").alias("revenue"),
                     F.count_distinct("order_id").alias("orders"),
                     F.count(F.lit(1)).alias("items")))


def gold_seller_performance(fact: DataFrame) -> DataFrame:
    """Per seller and state: item revenue, distinct orders and mean item price.

    Sorted by revenue, largest first, as it is written; readers sort again.
    """
    return (fact.groupBy("seller_id", "seller_state")
                .agg(exact_sum("price").alias("revenue"),
                     F.count_distinct("order_id").alias("orders"),
                     exact_mean("price").alias("avg_item_price"))
                .orderBy(F.col("revenue").desc_nulls_last(), "seller_id", "seller_state"))


# Reference SQL (DuckDB over the raw tables as views). Bodies refer to the
# silver and gold tables by name; the published constants carry them along as
# common table expressions, so each one runs on its own.

_GOLD_DIM_DATE_BODY = """
WITH b AS (SELECT min(purchase_date) AS dmin, max(purchase_date) AS dmax FROM silver_orders)
SELECT CAST(d AS DATE) AS "Date", CAST(year(d) AS INTEGER) AS "Year",
       CAST(month(d) AS INTEGER) AS "MonthNo", strftime(d, '%b') AS "Month",
       strftime(d, '%Y-%m') AS "YearMonth", 'Q' || CAST(quarter(d) AS VARCHAR) AS "Quarter"
FROM b, unnest(generate_series(CAST(b.dmin AS TIMESTAMP), CAST(b.dmax AS TIMESTAMP),
                               INTERVAL 1 DAY)) AS t(d)
WHERE b.dmin IS NOT NULL
"""

_GOLD_FACT_ORDER_ITEMS_BODY = """
SELECT i.order_id, i.order_item_id, o.purchase_date, i.product_id, p.category_english,
       i.seller_id, s.seller_state, o.customer_id, c.customer_state, i.price, i.freight_value
FROM silver_order_items i
LEFT JOIN silver_orders o ON i.order_id = o.order_id
LEFT JOIN silver_products p ON i.product_id = p.product_id
LEFT JOIN silver_customers c ON o.customer_id = c.customer_id
LEFT JOIN silver_sellers s ON i.seller_id = s.seller_id
"""

_ORDER_ITEM_TOTALS_BODY = """
SELECT order_id, sum(price) AS order_revenue, sum(freight_value) AS order_freight,
       count(*) AS item_count
FROM order_items GROUP BY order_id
"""

_GOLD_ORDERS_ENRICHED_BODY = """
WITH t AS (SELECT order_id, sum(price) AS order_revenue, sum(freight_value) AS order_freight,
                  count(*) AS item_count FROM order_items GROUP BY order_id)
SELECT o.customer_id, o.order_id, o.purchase_date, o.order_status, o.delivery_days,
       o.on_time_flag, t.order_revenue, t.order_freight, t.item_count, p.payment_value,
       p.payment_type_count, r.review_score, c.customer_state
FROM silver_orders o
LEFT JOIN t ON o.order_id = t.order_id
LEFT JOIN silver_payments p ON o.order_id = p.order_id
LEFT JOIN silver_reviews r ON o.order_id = r.order_id
LEFT JOIN silver_customers c ON o.customer_id = c.customer_id
"""

_GOLD_REVENUE_BY_CATEGORY_MONTH_BODY = """
SELECT strftime(purchase_date, '%Y-%m') AS year_month, category_english,
       sum(price) AS revenue, count(DISTINCT order_id) AS orders, count(*) AS items
FROM gold_fact_order_items GROUP BY 1, 2
"""

_GOLD_SELLER_PERFORMANCE_BODY = """
SELECT seller_id, seller_state, sum(price) AS revenue, count(DISTINCT order_id) AS orders,
       avg(price) AS avg_item_price
FROM gold_fact_order_items GROUP BY 1, 2
"""


FACT_VIEWS = {**SILVER_VIEWS, "gold_fact_order_items": _GOLD_FACT_ORDER_ITEMS_BODY}
ENRICHED_VIEWS = {**SILVER_VIEWS, "gold_orders_enriched": _GOLD_ORDERS_ENRICHED_BODY}

GOLD_DIM_DATE_SQL = with_views(_GOLD_DIM_DATE_BODY, **SILVER_VIEWS)
GOLD_FACT_ORDER_ITEMS_SQL = with_views(_GOLD_FACT_ORDER_ITEMS_BODY, **SILVER_VIEWS)
ORDER_ITEM_TOTALS_SQL = with_views(_ORDER_ITEM_TOTALS_BODY)
GOLD_ORDERS_ENRICHED_SQL = with_views(_GOLD_ORDERS_ENRICHED_BODY, **SILVER_VIEWS)
GOLD_REVENUE_BY_CATEGORY_MONTH_SQL = with_views(_GOLD_REVENUE_BY_CATEGORY_MONTH_BODY, **FACT_VIEWS)
GOLD_SELLER_PERFORMANCE_SQL = with_views(_GOLD_SELLER_PERFORMANCE_BODY, **FACT_VIEWS)
