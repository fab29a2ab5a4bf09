"""How carriers and sellers handle orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.times import parse_utc_time, utc_day_number
from marketlake.operators.ordering import running_total


def carrier_comparison(orders: DataFrame, shipping: DataFrame) -> DataFrame:
    """Per carrier, its mean delivery days against the mean of the shipping modes it is used for.

    Orders without a valid purchase and delivery time or without a carrier are
    left out. Everything after the first join works on one row per carrier,
    mode and number of days.
    """
    times = orders.groupBy("order_id").agg(
        F.min(parse_utc_time("order_purchase_timestamp")).alias("bought"),
        F.min(parse_utc_time("order_delivered_customer_date")).alias("delivered"))
    used = shipping.where("carrier IS NOT NULL").select(
        "order_id", F.upper(F.trim("carrier")).alias("carrier"), F.upper(F.trim("shipping_mode")).alias("mode")).distinct()
    rows = (times.where("bought IS NOT NULL AND delivered IS NOT NULL").join(used, "order_id")
                 .groupBy("carrier", "mode")
                 .agg(F.count(F.lit(1)).alias("n"),
                      F.sum(utc_day_number("delivered") - utc_day_number("bought")).alias("days")))
    modes = rows.groupBy(F.col("mode").alias("_mode")).agg((F.sum("days") / F.sum("n")).alias("expected"))
    out = (rows.join(F.broadcast(modes), F.col("mode").eqNullSafe(F.col("_mode"))).groupBy("carrier")
               .agg(F.sum("n").alias("orders"), (F.sum("days") / F.sum("n")).alias("avg_delivery_days"),
                    (F.sum(F.col("n") * F.col("expected")) / F.sum("n")).alias("expected_days")))
    return out.withColumn("difference_days", F.col("avg_delivery_days") - F.col("expected_days"))


def seller_backlog_peaks(orders: DataFrame, items: DataFrame) -> DataFrame:
    """The most orders each seller had in hand at one instant, and when that was first so.

    An order is in hand from its approval until its handover to the carrier, or
    for good if it has none and isn't closed. Starts and ends are netted per
    seller and instant, then summed in order over all partitions, so a seller
    with very many orders spans many tasks.
    """
    open_status = F.col("order_status").isin("approved", "invoiced", "processing")
    spans = (orders.groupBy("order_id")
                   .agg(F.min(parse_utc_time("order_approved_at")).alias("start"),
                        F.min(parse_utc_time("order_delivered_carrier_date")).alias("handed"),
                        F.max(open_status).alias("open"))
                   .where("start IS NOT NULL AND (handed > start OR handed IS NULL AND open)"))
    held = items.select("seller_id", "order_id").distinct().join(spans, "order_id")
    totals = held.groupBy("seller_id").agg(F.count(F.lit(1)).alias("orders"), F.count_if(F.isnull("handed")).alias("open_orders"))
    moves = (held.select("seller_id", F.explode(F.array(F.struct(F.unix_micros("start").alias("at"), F.lit(1).alias("step")),
                                                        F.struct(F.unix_micros("handed").alias("at"), F.lit(-1).alias("step")))).alias("m"))
                 .select("seller_id", "m.*").where("at IS NOT NULL").groupBy("seller_id", "at").agg(F.sum("step").alias("step")))
    levels = running_total(moves, [F.col("seller_id"), F.col("at")], {"step": "level"})
    # The running sum goes on from seller to seller; each seller's own starts at 0.
    peaks = levels.groupBy("seller_id").agg(F.max(F.struct("level", (-F.col("at")).alias("early"))).alias("top"),
                                            F.min_by(F.col("level") - F.col("step"), "at").alias("before"))
    return totals.join(peaks, "seller_id").select(
        "seller_id", "orders", "open_orders", (F.col("top.level") - F.col("before")).alias("peak_orders"),
        F.timestamp_micros(-F.col("top.early")).alias("peak_at"))


# Reference SQL (DuckDB over the raw tables as views).

CARRIER_COMPARISON_SQL = """
WITH t AS (SELECT order_id,
    min(CASE WHEN length(order_purchase_timestamp) = 19 THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END) AS b,
    min(CASE WHEN length(order_delivered_customer_date) = 19 THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END) AS d
  FROM order_headers GROUP BY 1),
u AS (SELECT DISTINCT order_id, upper(trim(carrier, ' ')) AS carrier, upper(trim(shipping_mode, ' ')) AS mode
      FROM order_shipping WHERE carrier IS NOT NULL),
r AS (SELECT carrier, mode, date_diff('day', CAST(b AS DATE), CAST(d AS DATE)) AS days FROM t JOIN u USING (order_id)
      WHERE b IS NOT NULL AND d IS NOT NULL),
e AS (SELECT *, avg(days) OVER (PARTITION BY mode) AS expected FROM r)
SELECT carrier, count(*) AS orders, avg(days) AS avg_delivery_days, avg(expected) AS expected_days,
       avg(days) - avg(expected) AS difference_days FROM e GROUP BY 1
"""

SELLER_BACKLOG_PEAKS_SQL = """
WITH t AS (SELECT order_id,
    min(CASE WHEN length(order_approved_at) = 19 THEN try_strptime(order_approved_at, '%Y-%m-%d %H:%M:%S') END) AS a,
    min(CASE WHEN length(order_delivered_carrier_date) = 19 THEN try_strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') END) AS h,
    bool_or(order_status IN ('approved', 'invoiced', 'processing')) AS o
  FROM order_headers GROUP BY 1),
held AS (SELECT DISTINCT seller_id, order_id, a, h FROM order_items JOIN t USING (order_id)
         WHERE a IS NOT NULL AND (h > a OR h IS NULL AND o)),
level AS (SELECT x.seller_id, x.a AS moment, count(*) AS n
          FROM (SELECT DISTINCT seller_id, a FROM held) x JOIN held y
          ON x.seller_id = y.seller_id AND y.a <= x.a AND (y.h IS NULL OR y.h > x.a) GROUP BY ALL),
top AS (SELECT seller_id, max(n) AS peak_orders, arg_max(moment, (n, -epoch_us(moment))) AS peak_at FROM level GROUP BY 1)
SELECT seller_id, count(*) AS orders, count(*) - count(h) AS open_orders, any_value(peak_orders) AS peak_orders,
       any_value(peak_at) AS peak_at
FROM held JOIN top USING (seller_id) GROUP BY 1
"""
