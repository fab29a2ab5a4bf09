"""Delivery and geography analyses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.geo import haversine_km
from marketlake.functions.times import parse_utc_time, utc_day_number
from marketlake.operators.rows import dedupe_by_key
from marketlake.plans.gold import ENRICHED_VIEWS
from marketlake.plans.silver import SILVER_VIEWS
from marketlake.plans.sqltext import with_views


def zip_centroids(geolocation: DataFrame) -> DataFrame:
    """Per postcode prefix: mean latitude and longitude of its sightings and their number."""
    return geolocation.groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix")).agg(
        F.avg("geolocation_lat").alias("lat"), F.avg("geolocation_lng").alias("lng"),
        F.count(F.lit(1)).alias("sightings"))


def customer_seller_distance(items: DataFrame, orders: DataFrame, customers: DataFrame,
                             sellers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Great-circle distance between customer and seller postcode centroids per item line.

    The customer side is resolved at order grain and the seller side at
    seller grain, so the item table is shuffled once per key it joins on.
    """
    cents = zip_centroids(geolocation).where(F.col("lat").isNotNull() & F.col("lng").isNotNull())
    cust_zip = dedupe_by_key(customers.select("customer_id", "customer_zip_code_prefix"),
                             ["customer_id"])
    order_side = (orders.select("order_id", "customer_id")
                        .join(cust_zip, "customer_id")
                        .join(cents.select(F.col("zip_code_prefix").alias("customer_zip_code_prefix"),
                                           F.col("lat").alias("_clat"), F.col("lng").alias("_clng")),
                              "customer_zip_code_prefix")
                        .select("order_id", F.col("customer_zip_code_prefix").alias("customer_zip"),
                                "_clat", "_clng"))
    sell_zip = dedupe_by_key(sellers.select("seller_id", "seller_zip_code_prefix"), ["seller_id"])
    seller_side = (sell_zip.join(cents.select(F.col("zip_code_prefix").alias("seller_zip_code_prefix"),
                                              F.col("lat").alias("_slat"), F.col("lng").alias("_slng")),
                                 "seller_zip_code_prefix")
                           .select("seller_id", F.col("seller_zip_code_prefix").alias("seller_zip"),
                                   "_slat", "_slng"))
    lines = (items.select("order_id", "order_item_id", "seller_id")
                  .join(order_side, "order_id")
                  .join(seller_side, "seller_id"))
    return lines.select("order_id", "order_item_id", "customer_zip", "seller_zip",
                        haversine_km(F.col("_clat"), F.col("_clng"),
                                     F.col("_slat"), F.col("_slng")).alias("distance_km"))


DISTANCE_BANDS = [(0, 50, "0-50"), (50, 200, "50-200"), (200, 500, "200-500"),
                  (500, 1000, "500-1000"), (1000, None, "1000+")]


def distance_band(km: F.Column) -> F.Column:
    expr = None
    for lo, hi, label in DISTANCE_BANDS:
        cond = (km >= lo) if hi is None else ((km >= lo) & (km < hi))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def delivery_days_by_distance_band(distances: DataFrame, orders: DataFrame) -> DataFrame:
    """Delivery time and on-time rate of orders by shipping distance band."""
    per_order = distances.groupBy("order_id").agg(F.avg("distance_km").alias("_km"))
    rows = (per_order.join(orders.where(F.col("delivery_days").isNotNull())
                                 .select("order_id", "delivery_days", "on_time_flag"), "order_id")
                     .withColumn("distance_band", distance_band(F.col("_km"))))
    return rows.groupBy("distance_band").agg(
        F.count(F.lit(1)).alias("orders"), F.avg("delivery_days").alias("avg_delivery_days"),
        (F.avg("on_time_flag") * 100).alias("on_time_pct"))


def delay_bucket(days_late: F.Column) -> F.Column:
    return (F.when(days_late <= 0, "early_or_on_day").when(days_late <= 3, "1-3")
             .when(days_late <= 7, "4-7").when(days_late <= 14, "8-14").otherwise("15+"))


def review_score_by_delay(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """How review scores fall as deliveries arrive later than estimated."""
    d, e = F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")
    rows = (orders.where(d.isNotNull() & e.isNotNull())
                  .select("order_id", delay_bucket(utc_day_number(d) - utc_day_number(e))
                          .alias("delay_bucket"))
                  .join(reviews, "order_id", "left"))
    score = F.col("review_score")
    return rows.groupBy("delay_bucket").agg(
        F.count(F.lit(1)).alias("orders"), F.count(score).alias("reviewed"),
        F.avg(score).alias("avg_score"),
        F.try_divide(F.count(F.when(score <= 2, 1)), F.count(score)).alias("low_share"))


def delivery_performance_by_state(enriched: DataFrame) -> DataFrame:
    """Delivered orders, mean days, on-time rate and mean review per customer state."""
    return (enriched.where(F.col("delivery_days").isNotNull())
                    .groupBy("customer_state")
                    .agg(F.count(F.lit(1)).alias("delivered_orders"),
                         F.avg("delivery_days").alias("avg_delivery_days"),
                         (F.avg("on_time_flag") * 100).alias("on_time_pct"),
                         F.avg("review_score").alias("avg_review")))


def late_delivery_by_seller(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller: delivered orders, late orders and the late rate."""
    pairs = (items.select("order_id", "seller_id").distinct()
                  .join(orders.where(F.col("on_time_flag").isNotNull())
                              .select("order_id", "on_time_flag"), "order_id"))
    return (pairs.groupBy("seller_id")
                 .agg(F.count(F.lit(1)).alias("delivered_orders"),
                      F.count(F.when(F.col("on_time_flag") == 0, 1)).alias("late_orders"))
                 .withColumn("late_rate", F.col("late_orders") / F.col("delivered_orders")))


def approx_delivery_days_quantiles(enriched: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of delivery days per customer state."""
    q = F.percentile_approx("delivery_days", [0.5, 0.9], accuracy)
    return (enriched.where(F.col("delivery_days").isNotNull())
                    .groupBy("customer_state")
                    .agg(F.count(F.lit(1)).alias("delivered_orders"), q.alias("_q"))
                    .select("customer_state", "delivered_orders",
                            F.col("_q")[0].cast("int").alias("p50"),
                            F.col("_q")[1].cast("int").alias("p90")))


def delivery_stage_times(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Per purchase month: mean days of approval, handling and transport, and missed shipping deadlines.

    Orders count once, and only with valid times for all four steps. An
    order's deadline is the earliest among its lines.
    """
    steps = {"purchase": "order_purchase_timestamp", "approval": "order_approved_at",
             "carrier": "order_delivered_carrier_date", "customer": "order_delivered_customer_date"}
    seconds = [F.unix_seconds(parse_utc_time(column)).alias(step) for step, column in steps.items()]
    orders = (headers.select("order_id", F.substring(steps["purchase"], 1, 7).alias("year_month"), *seconds)
                     .dropna(subset=list(steps)).groupBy("order_id")
                     .agg(F.min(F.struct(*steps, "year_month")).alias("t")).select("order_id", "t.*"))
    deadlines = items.groupBy("order_id").agg(
        F.min(F.unix_seconds(parse_utc_time("shipping_limit_date"))).alias("deadline"))

    def days(start: str, end: str) -> Column:
        return F.sum(F.col(end) - F.col(start)) / F.count(F.lit(1)) / 86400

    return orders.join(deadlines, "order_id", "left").groupBy("year_month").agg(
        F.count(F.lit(1)).alias("orders"),
        days("purchase", "approval").alias("approval_days"),
        days("approval", "carrier").alias("handling_days"),
        days("carrier", "customer").alias("transport_days"),
        F.avg((F.col("carrier") > F.col("deadline")).cast("int")).alias("missed_deadline_share"))


# Reference SQL (DuckDB over the raw tables as views).

ZIP_CENTROIDS_SQL = """
SELECT geolocation_zip_code_prefix AS zip_code_prefix, avg(geolocation_lat) AS lat,
       avg(geolocation_lng) AS lng, count(*) AS sightings
FROM geolocation GROUP BY 1
"""

_DISTANCE_BODY = """
WITH cents AS (SELECT geolocation_zip_code_prefix AS z, avg(geolocation_lat) AS lat,
                      avg(geolocation_lng) AS lng
               FROM geolocation GROUP BY 1 HAVING lat IS NOT NULL AND lng IS NOT NULL),
cz AS (SELECT customer_id, min(customer_zip_code_prefix) AS z FROM customers GROUP BY 1),
sz AS (SELECT seller_id, min(seller_zip_code_prefix) AS z FROM sellers GROUP BY 1)
SELECT i.order_id, i.order_item_id, cz.z AS customer_zip, sz.z AS seller_zip,
       2 * 6371.0 * asin(sqrt(least(1.0,
         pow(sin((radians(sc.lat) - radians(cc.lat)) / 2), 2)
         + cos(radians(cc.lat)) * cos(radians(sc.lat))
           * pow(sin((radians(sc.lng) - radians(cc.lng)) / 2), 2)))) AS distance_km
FROM order_items i
JOIN silver_orders o ON i.order_id = o.order_id
JOIN cz ON o.customer_id = cz.customer_id
JOIN cents cc ON cz.z = cc.z
JOIN sz ON i.seller_id = sz.seller_id
JOIN cents sc ON sz.z = sc.z
"""

CUSTOMER_SELLER_DISTANCE_SQL = with_views(_DISTANCE_BODY, silver_orders=SILVER_VIEWS["silver_orders"])

DELIVERY_DAYS_BY_DISTANCE_BAND_SQL = with_views("""
WITH d AS (SELECT order_id, avg(distance_km) AS km FROM dist GROUP BY 1),
b AS (SELECT CASE WHEN km < 50 THEN '0-50' WHEN km < 200 THEN '50-200' WHEN km < 500 THEN '200-500'
                  WHEN km < 1000 THEN '500-1000' ELSE '1000+' END AS distance_band,
             o.delivery_days, o.on_time_flag
      FROM d JOIN silver_orders o ON d.order_id = o.order_id WHERE o.delivery_days IS NOT NULL)
SELECT distance_band, count(*) AS orders, avg(delivery_days) AS avg_delivery_days,
       avg(on_time_flag) * 100 AS on_time_pct
FROM b GROUP BY 1
""", silver_orders=SILVER_VIEWS["silver_orders"], dist=_DISTANCE_BODY)

REVIEW_SCORE_BY_DELAY_SQL = with_views("""
WITH d AS (SELECT order_id,
                  date_diff('day', CAST(order_estimated_delivery_date AS DATE),
                            CAST(order_delivered_customer_date AS DATE)) AS late
           FROM silver_orders WHERE order_delivered_customer_date IS NOT NULL
                                AND order_estimated_delivery_date IS NOT NULL),
b AS (SELECT CASE WHEN late <= 0 THEN 'early_or_on_day' WHEN late <= 3 THEN '1-3'
                  WHEN late <= 7 THEN '4-7' WHEN late <= 14 THEN '8-14' ELSE '15+' END AS delay_bucket,
             r.review_score
      FROM d LEFT JOIN silver_reviews r ON d.order_id = r.order_id)
SELECT delay_bucket, count(*) AS orders, count(review_score) AS reviewed, avg(review_score) AS avg_score,
       CASE WHEN count(review_score) > 0
            THEN (count(*) FILTER (WHERE review_score <= 2)) / count(review_score) END AS low_share
FROM b GROUP BY 1
""", silver_orders=SILVER_VIEWS["silver_orders"], silver_reviews=SILVER_VIEWS["silver_reviews"])

DELIVERY_PERFORMANCE_BY_STATE_SQL = with_views("""
SELECT customer_state, count(*) AS delivered_orders, avg(delivery_days) AS avg_delivery_days,
       avg(on_time_flag) * 100 AS on_time_pct, avg(review_score) AS avg_review
FROM gold_orders_enriched WHERE delivery_days IS NOT NULL GROUP BY 1
""", **ENRICHED_VIEWS)

LATE_DELIVERY_BY_SELLER_SQL = with_views("""
WITH p AS (SELECT DISTINCT i.seller_id, i.order_id, o.on_time_flag
           FROM order_items i JOIN silver_orders o ON i.order_id = o.order_id
           WHERE o.on_time_flag IS NOT NULL)
SELECT seller_id, count(*) AS delivered_orders, count(*) FILTER (WHERE on_time_flag = 0) AS late_orders,
       (count(*) FILTER (WHERE on_time_flag = 0)) / count(*) AS late_rate
FROM p GROUP BY 1
""", silver_orders=SILVER_VIEWS["silver_orders"])


def seller_delivery_scorecard(items: DataFrame, orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per seller and purchase month: delivered orders, late orders, late rate and mean review.

    An order counts once per seller it has lines of; only delivered orders
    (non-NULL on-time flag) count, and the review mean covers those with a
    score. Tracks seller service month by month.
    """
    delivered = (orders.where(F.col("on_time_flag").isNotNull())
                       .select("order_id", "on_time_flag",
                               F.date_format("purchase_date", "yyyy-MM").alias("year_month")))
    pairs = (items.select("order_id", "seller_id").distinct()
                  .join(delivered, "order_id")
                  .join(reviews, "order_id", "left"))
    return (pairs.groupBy("seller_id", "year_month")
                 .agg(F.count(F.lit(1)).alias("delivered_orders"),
                      F.count(F.when(F.col("on_time_flag") == 0, 1)).alias("late_orders"),
                      F.avg("review_score").alias("avg_review"))
                 .withColumn("late_rate", F.col("late_orders") / F.col("delivered_orders"))
                 .select("seller_id", "year_month", "delivered_orders", "late_orders", "late_rate",
                         "avg_review"))


SELLER_DELIVERY_SCORECARD_SQL = with_views("""
WITH p AS (SELECT DISTINCT i.seller_id, i.order_id FROM order_items i),
d AS (SELECT p.seller_id, strftime(o.purchase_date, '%Y-%m') AS year_month, o.on_time_flag,
             r.review_score
      FROM p JOIN silver_orders o ON p.order_id = o.order_id
      LEFT JOIN silver_reviews r ON p.order_id = r.order_id
      WHERE o.on_time_flag IS NOT NULL)
SELECT seller_id, year_month, count(*) AS delivered_orders,
       count(*) FILTER (WHERE on_time_flag = 0) AS late_orders,
       (count(*) FILTER (WHERE on_time_flag = 0)) / count(*) AS late_rate,
       avg(review_score) AS avg_review
FROM d GROUP BY 1, 2
""", silver_orders=SILVER_VIEWS["silver_orders"], silver_reviews=SILVER_VIEWS["silver_reviews"])

DELIVERY_STAGE_TIMES_SQL = """
WITH h AS (SELECT order_id, try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS p,
                  try_strptime(order_approved_at, '%Y-%m-%d %H:%M:%S') AS a,
                  try_strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') AS s,
                  try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') AS c FROM order_headers),
o AS (SELECT DISTINCT * FROM h WHERE p IS NOT NULL AND a IS NOT NULL AND s IS NOT NULL AND c IS NOT NULL),
d AS (SELECT order_id, min(try_strptime(shipping_limit_date, '%Y-%m-%d %H:%M:%S')) AS due
      FROM order_items GROUP BY 1)
SELECT strftime(p, '%Y-%m') AS year_month, count(*) AS orders, avg(epoch(a) - epoch(p)) / 86400 AS approval_days,
       avg(epoch(s) - epoch(a)) / 86400 AS handling_days, avg(epoch(c) - epoch(s)) / 86400 AS transport_days,
       avg(CAST(s > due AS INTEGER)) AS missed_deadline_share
FROM o LEFT JOIN d USING (order_id) GROUP BY 1
"""
