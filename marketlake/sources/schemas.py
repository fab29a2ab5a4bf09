"""Declared schemas of the nine raw marketplace extracts.

Every column is nullable and every time value is text ``yyyy-MM-dd HH:mm:ss``;
typing happens in the silver layer, never on read, so bronze keeps the values
exactly as they landed.
"""

from __future__ import annotations

from pyspark.sql.types import (DoubleType, IntegerType, StringType,
                               StructField, StructType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, D = StringType(), IntegerType(), DoubleType()

ORDER_HEADERS = _schema(
    ("order_id", S), ("customer_id", S), ("order_status", S),
    ("order_purchase_timestamp", S), ("order_approved_at", S),
    ("order_delivered_carrier_date", S), ("order_delivered_customer_date", S),
    ("order_estimated_delivery_date", S))

ORDER_ITEMS = _schema(
    ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
    ("shipping_limit_date", S), ("price", D), ("freight_value", D))

ORDER_PAYMENTS = _schema(
    ("order_id", S), ("payment_sequential", I), ("payment_type", S),
    ("payment_installments", I), ("payment_value", D))

ORDER_REVIEWS = _schema(
    ("review_id", S), ("order_id", S), ("review_score", I),
    ("review_comment_title", S), ("review_comment_message", S),
    ("review_creation_date", S), ("review_answer_timestamp", S))

CUSTOMERS = _schema(
    ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", S),
    ("customer_city", S), ("customer_state", S))

PRODUCTS = _schema(
    ("product_id", S), ("product_category_name", S), ("product_name_length", I),
    ("product_description_length", I), ("product_photos_qty", I),
    ("product_weight_g", D), ("product_length_cm", D), ("product_height_cm", D),
    ("product_width_cm", D))

SELLERS = _schema(
    ("seller_id", S), ("seller_zip_code_prefix", S), ("seller_city", S),
    ("seller_state", S))

GEOLOCATION = _schema(
    ("geolocation_zip_code_prefix", S), ("geolocation_lat", D), ("geolocation_lng", D),
    ("geolocation_city", S), ("geolocation_state", S))

CATEGORY_TRANSLATION = _schema(
    ("product_category_name", S), ("product_category_name_english", S))

#: How an order was sent; an extract beside the nine sources of the model.
ORDER_SHIPPING = _schema(("order_id", S), ("shipping_mode", S), ("carrier", S))

#: Raw source name -> declared schema, in landing order.
RAW_SCHEMAS: dict[str, StructType] = {
    "order_headers": ORDER_HEADERS,
    "order_items": ORDER_ITEMS,
    "order_payments": ORDER_PAYMENTS,
    "order_reviews": ORDER_REVIEWS,
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "sellers": SELLERS,
    "geolocation": GEOLOCATION,
    "category_translation": CATEGORY_TRANSLATION,
}

#: Raw source name -> bronze table name.
BRONZE_TABLES: dict[str, str] = {
    "order_headers": "bronze_orders",
    "order_items": "bronze_order_items",
    "order_payments": "bronze_payments",
    "order_reviews": "bronze_reviews",
    "customers": "bronze_customers",
    "products": "bronze_products",
    "sellers": "bronze_sellers",
    "geolocation": "bronze_geolocation",
    "category_translation": "bronze_category_translation",
}
