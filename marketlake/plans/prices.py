"""How the prices of products develop, per seller and against other sellers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlake.functions.times import parse_utc_time
from marketlake.operators.ordering import running_total
from marketlake.operators.sequence import previous_in_order
from marketlake.plans.silver import SILVER_VIEWS
from marketlake.plans.sqltext import with_views


def first_time(orders: DataFrame, column: str) -> DataFrame:
    """Per order, the earliest valid time that its raw rows give in ``column``, as ``sold_at``."""
    return (orders.groupBy("order_id").agg(F.min(parse_utc_time(column)).alias("sold_at"))
                  .where("sold_at IS NOT NULL"))


def offers(items: DataFrame, times: DataFrame) -> DataFrame:
    """Per product, seller and instant of sale: the lowest price and the number of lines sold."""
    return (items.where("price IS NOT NULL").join(times, "order_id")
                 .groupBy("product_id", "seller_id", "sold_at")
                 .agg(F.min("price").alias("price"), F.count(F.lit(1)).alias("items")))


def product_price_history(items: DataFrame, orders: DataFrame) -> DataFrame:
    """The periods during which a seller's price of a product stayed the same.

    ``orders`` are typed orders. Offers are scanned in the order of seller,
    product and time over all partitions, so an offer that is sold very often
    spans many tasks: one scan finds where the price changes, the next numbers
    the periods. Periods then are few enough to join.
    """
    times = orders.where("order_purchase_timestamp IS NOT NULL").select(
        "order_id", F.col("order_purchase_timestamp").alias("sold_at"))
    sold = (offers(items, times).withColumn("pair", F.concat_ws("/", "seller_id", "product_id"))
                                .withColumn("at", F.unix_micros("sold_at")))
    scanned = previous_in_order(sold, "pair", ["at"], ["price"])
    new = F.coalesce(F.col("previous_price") != F.col("price"), F.lit(True)).cast("int")
    numbered = running_total(scanned.withColumn("new", new), [F.col("pair"), F.col("at")], {"new": "period"})
    periods = numbered.groupBy("period").agg(
        F.first("seller_id").alias("seller_id"), F.first("product_id").alias("product_id"),
        F.min("sold_at").alias("valid_from"), F.first("price").alias("price"), F.sum("items").alias("items"))
    following = periods.select((F.col("period") - 1).alias("period"), F.col("seller_id").alias("_seller"),
                               F.col("product_id").alias("_product"), F.col("valid_from").alias("_next"))
    same = (F.col("seller_id") == F.col("_seller")) & (F.col("product_id") == F.col("_product"))
    return (periods.join(following, "period", "left")
                   .select("seller_id", "product_id", "valid_from", F.when(same, F.col("_next")).alias("valid_to"),
                           "price", "items"))


def rival_offer_prices(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Each offer with the latest earlier offer of the same product by another seller.

    ``orders`` are raw orders. Of earlier offers only two can be the answer: the
    latest one, and the latest one by any other seller. Offers are scanned
    month by month, so that a product sold very often is dealt over many tasks,
    and each month starts with what these two were at its beginning.
    """
    sold = (offers(items, first_time(orders, "order_purchase_timestamp")).drop("items")
            .withColumn("month", F.date_trunc("month", "sold_at")).withColumn("at", F.unix_micros("sold_at"))
            .withColumn("offer", F.struct("seller_id", "price", "sold_at")))
    # The best of several offers at one instant comes last: the cheapest, then the smallest seller.
    order = [F.col("at"), F.col("offer.price").desc(), F.col("offer.seller_id").desc()]

    def with_latest(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
        """Add each row's place, and the latest offer before it by another seller than its own."""
        by = Window.partitionBy(*keys).orderBy(*order)
        changes = F.lag("offer.seller_id").over(by) != F.col("offer.seller_id")
        return (df.withColumn("_before", F.when(changes, F.lag("offer").over(by)))
                  .withColumn("other", F.last("_before", ignorenulls=True).over(by))
                  .withColumn("place", F.row_number().over(by)).drop("_before"))

    month = ["product_id", "month"]
    scanned = with_latest(sold, month, order)
    latest = F.struct("place", "offer", "other")
    earlier = Window.partitionBy(*month).orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    scanned = scanned.withColumn("own_month", F.max(latest).over(earlier))

    ends = scanned.groupBy(*month).agg(F.max(latest).alias("end"))
    two = (ends.select(*month, F.explode(F.array(F.struct(F.lit(0).alias("n"), F.col("end.other").alias("offer")),
                                                 F.struct(F.lit(1).alias("n"), F.col("end.offer").alias("offer")))).alias("e"))
               .select(*month, "e.*").where("offer IS NOT NULL"))
    carried = with_latest(two, ["product_id"], [F.col("month"), F.col("n")]).where("n = 1")
    by_month = Window.partitionBy("product_id").orderBy("month")
    carried = carried.select(*month, F.lag(F.struct("offer", "other")).over(by_month).alias("months_before"))

    def rival(known: str) -> Column:
        """Of the two latest offers, the one by another seller."""
        return F.when(F.col(f"{known}.offer.seller_id") != F.col("seller_id"), F.col(f"{known}.offer")) \
                .otherwise(F.col(f"{known}.other"))

    return (scanned.join(carried, month).withColumn("rival", F.coalesce(rival("own_month"), rival("months_before")))
                   .select("product_id", "seller_id", "sold_at", "price",
                           *(F.col(f"rival.{c}").alias(f"rival_{c}") for c in ("seller_id", "price", "sold_at"))))


# Reference SQL (DuckDB over the raw tables as views).

PRODUCT_PRICE_HISTORY_SQL = with_views("""
WITH offer AS (
  SELECT seller_id, product_id, order_purchase_timestamp AS t, min(price) AS price, count(*) AS n
  FROM order_items JOIN silver_orders USING (order_id)
  WHERE price IS NOT NULL AND order_purchase_timestamp IS NOT NULL GROUP BY ALL),
marked AS (SELECT *, CASE WHEN lag(price) OVER w = price THEN 0 ELSE 1 END AS new FROM offer
           WINDOW w AS (PARTITION BY seller_id, product_id ORDER BY t)),
period AS (SELECT *, sum(new) OVER (PARTITION BY seller_id, product_id ORDER BY t) AS p FROM marked),
one AS (SELECT seller_id, product_id, p, min(t) AS valid_from, any_value(price) AS price, sum(n) AS items
        FROM period GROUP BY ALL)
SELECT seller_id, product_id, valid_from,
       lead(valid_from) OVER (PARTITION BY seller_id, product_id ORDER BY valid_from) AS valid_to, price, items
FROM one
""", silver_orders=SILVER_VIEWS["silver_orders"])

RIVAL_OFFER_PRICES_SQL = """
WITH o AS (SELECT order_id, min(try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S')) AS t FROM order_headers
           WHERE length(order_purchase_timestamp) = 19 GROUP BY 1),
offer AS (SELECT product_id, seller_id, t AS sold_at, min(price) AS price
          FROM order_items JOIN o USING (order_id) WHERE price IS NOT NULL AND t IS NOT NULL GROUP BY ALL),
pair AS (SELECT a.*, b.seller_id AS rival_seller_id, b.price AS rival_price, b.sold_at AS rival_sold_at
         FROM offer a LEFT JOIN offer b
         ON a.product_id = b.product_id AND a.seller_id <> b.seller_id AND b.sold_at < a.sold_at)
SELECT product_id, seller_id, sold_at, price, rival_seller_id, rival_price, rival_sold_at FROM pair
QUALIFY row_number() OVER (PARTITION BY product_id, seller_id, sold_at
                           ORDER BY rival_sold_at DESC NULLS LAST, rival_price, rival_seller_id) = 1
"""
