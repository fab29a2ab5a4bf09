"""Silver layer: typed, deduplicated tables at their natural grain."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.money import exact_sum
from marketlake.functions.times import calendar_day, parse_utc_time
from marketlake.operators.joins import lookup_with_default
from marketlake.operators.rows import dedupe_by_key, latest_per_key

#: Columns of silver_orders, in order.
SILVER_ORDERS_COLUMNS = [
    "order_id", "customer_id", "order_status", "order_purchase_timestamp",
    "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date",
    "order_estimated_delivery_date", "purchase_date", "delivery_days", "on_time_flag"]


def type_orders(orders: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Type the three order times and derive purchase day, delivery days and on-time flag.

    Times are read as UTC wall-clock texts; invalid texts become NULL.
    ``delivery_days`` counts calendar-day boundaries (negative when delivery
    precedes purchase). ``on_time_flag`` is 1 when delivered no later than the
    estimate, 0 when delivered otherwise (also without an estimate), else NULL.
    """
    purchase = parse_utc_time("order_purchase_timestamp")
    delivered = parse_utc_time("order_delivered_customer_date")
    estimate = parse_utc_time("order_estimated_delivery_date")
    return orders.select(
        "order_id", "customer_id", "order_status",
        purchase.alias("order_purchase_timestamp"),
        "order_approved_at", "order_delivered_carrier_date",
        delivered.alias("order_delivered_customer_date"),
        estimate.alias("order_estimated_delivery_date"),
        calendar_day("order_purchase_timestamp").alias("purchase_date"),
        F.datediff(calendar_day("order_delivered_customer_date"),
                   calendar_day("order_purchase_timestamp")).alias("delivery_days"),
        F.when(delivered <= estimate, F.lit(1))
         .when(delivered.isNotNull(), F.lit(0))
         .cast("int").alias("on_time_flag"),
        *keep,
    )


def silver_orders(orders: DataFrame) -> DataFrame:
    """One typed row per ``order_id``.

    Where an order has differing snapshots, the one carrying a delivery time
    survives (an order that reached the customer supersedes its shipped
    snapshot), then the smallest remaining values.
    """
    survivors = dedupe_by_key(
        orders.select(*[c for c in orders.columns if not c.startswith("_")]),
        ["order_id"], prefer=[F.col("order_delivered_customer_date").isNull()])
    return type_orders(survivors)


def silver_order_items(items: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every item line, repeats included, with price and freight as doubles."""
    return items.select(
        "order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date",
        F.col("price").cast("double").alias("price"),
        F.col("freight_value").cast("double").alias("freight_value"), *keep)


def silver_products(products: DataFrame, translation: DataFrame) -> DataFrame:
    """One row per product with its English category (``unknown`` by default)."""
    one = dedupe_by_key(
        products.select("product_id", "product_category_name",
                        F.col("product_weight_g").cast("double").alias("product_weight_g")),
        ["product_id"])
    mapping = translation.select("product_category_name", "product_category_name_english")
    return lookup_with_default(one, mapping, "product_category_name",
                               "product_category_name_english", "category_english", "unknown") \
        .select("product_id", "product_category_name", "category_english", "product_weight_g")


def silver_customers(customers: DataFrame) -> DataFrame:
    """One row per per-order ``customer_id`` with person, city and state as given."""
    return dedupe_by_key(
        customers.select("customer_id", "customer_unique_id", "customer_city", "customer_state"),
        ["customer_id"])


def silver_sellers(sellers: DataFrame) -> DataFrame:
    """One row per ``seller_id`` with city and state as given."""
    return dedupe_by_key(sellers.select("seller_id", "seller_city", "seller_state"), ["seller_id"])


def silver_payments(payments: DataFrame) -> DataFrame:
    """Per order: total paid (every row counts) and the number of distinct kinds."""
    return (payments.groupBy("order_id")
                    .agg(exact_sum(F.col("payment_value").cast("double")).alias("payment_value"),
                         F.count_distinct("payment_type").alias("payment_type_count")))


def silver_reviews(reviews: DataFrame) -> DataFrame:
    """Per order: the score of its most recently created review.

    Creation dates that are not valid times sort after every date; the latest
    review wins even with a NULL score; same-day ties go to the higher score.
    """
    return latest_per_key(
        reviews.select("order_id", F.col("review_score").cast("int").alias("review_score"),
                       parse_utc_time("review_creation_date").alias("_created")),
        ["order_id"], by=F.col("_created"), keep=["review_score"])


# Reference SQL (DuckDB, over the raw tables as views) for the silver tables.
# Survivors of deduplication follow the same preference as the code above.

_TIME_RE = r"'\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}'"


def _ts(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, {_TIME_RE}) "
            f"THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') END")


SILVER_ORDERS_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY order_id
    ORDER BY order_delivered_customer_date IS NULL, customer_id NULLS FIRST,
             order_status NULLS FIRST, order_purchase_timestamp NULLS FIRST,
             order_approved_at NULLS FIRST, order_delivered_carrier_date NULLS FIRST,
             order_delivered_customer_date NULLS FIRST,
             order_estimated_delivery_date NULLS FIRST) AS rn
  FROM order_headers
), typed AS (
  SELECT order_id, customer_id, order_status,
         {_ts('order_purchase_timestamp')} AS order_purchase_timestamp,
         order_approved_at, order_delivered_carrier_date,
         {_ts('order_delivered_customer_date')} AS order_delivered_customer_date,
         {_ts('order_estimated_delivery_date')} AS order_estimated_delivery_date
  FROM ranked WHERE rn = 1
)
SELECT *, CAST(order_purchase_timestamp AS DATE) AS purchase_date,
       CAST(date_diff('day', CAST(order_purchase_timestamp AS DATE),
                      CAST(order_delivered_customer_date AS DATE)) AS INTEGER) AS delivery_days,
       CAST(CASE WHEN order_delivered_customer_date <= order_estimated_delivery_date THEN 1
                 WHEN order_delivered_customer_date IS NOT NULL THEN 0 END AS INTEGER) AS on_time_flag
FROM typed
"""

SILVER_ORDER_ITEMS_SQL = """
SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date,
       CAST(price AS DOUBLE) AS price, CAST(freight_value AS DOUBLE) AS freight_value
FROM order_items
"""

SILVER_PRODUCTS_SQL = """
WITH p AS (
  SELECT product_id, product_category_name, CAST(product_weight_g AS DOUBLE) AS product_weight_g,
         row_number() OVER (PARTITION BY product_id
                            ORDER BY product_category_name NULLS FIRST,
                                     product_weight_g NULLS FIRST) AS rn
  FROM products
), t AS (
  SELECT product_category_name, max(product_category_name_english) AS en
  FROM category_translation WHERE product_category_name IS NOT NULL
  GROUP BY product_category_name
)
SELECT p.product_id, p.product_category_name, coalesce(t.en, 'unknown') AS category_english,
       p.product_weight_g
FROM p LEFT JOIN t ON p.product_category_name = t.product_category_name
WHERE p.rn = 1
"""

SILVER_CUSTOMERS_SQL = """
SELECT customer_id, customer_unique_id, customer_city, customer_state FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id
                               ORDER BY customer_unique_id NULLS FIRST, customer_city NULLS FIRST,
                                        customer_state NULLS FIRST) AS rn
  FROM customers) WHERE rn = 1
"""

SILVER_SELLERS_SQL = """
SELECT seller_id, seller_city, seller_state FROM (
  SELECT *, row_number() OVER (PARTITION BY seller_id
                               ORDER BY seller_city NULLS FIRST, seller_state NULLS FIRST) AS rn
  FROM sellers) WHERE rn = 1
"""

SILVER_PAYMENTS_SQL = """
SELECT order_id, sum(payment_value) AS payment_value,
       count(DISTINCT payment_type) AS payment_type_count
FROM order_payments GROUP BY order_id
"""

SILVER_REVIEWS_SQL = f"""
SELECT order_id, review_score FROM (
  SELECT order_id, CAST(review_score AS INTEGER) AS review_score,
         row_number() OVER (PARTITION BY order_id
                            ORDER BY {_ts('review_creation_date')} DESC NULLS LAST,
                                     review_score DESC NULLS LAST) AS rn
  FROM order_reviews) WHERE rn = 1
"""

#: Silver reference queries by table name, in dependency order.
SILVER_VIEWS = {
    "silver_orders": SILVER_ORDERS_SQL,
    "silver_order_items": SILVER_ORDER_ITEMS_SQL,
    "silver_products": SILVER_PRODUCTS_SQL,
    "silver_customers": SILVER_CUSTOMERS_SQL,
    "silver_sellers": SILVER_SELLERS_SQL,
    "silver_payments": SILVER_PAYMENTS_SQL,
    "silver_reviews": SILVER_REVIEWS_SQL,
}
