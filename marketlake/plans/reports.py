"""The two headline reports over the gold facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.money import rounded_money_sum, rounded_mean
from marketlake.operators.ordering import top_k
from marketlake.plans.gold import ENRICHED_VIEWS, FACT_VIEWS
from marketlake.plans.sqltext import with_views


#: The top-categories report as Spark SQL over the published item fact.
TOP_CATEGORIES_SPARK_SQL = """
SELECT category_english,
       CAST(ROUND(CAST(SUM(CAST(ROUND(price * 10000) AS BIGINT)) AS DECIMAL(38, 0)) / 10000, 2)
            AS DOUBLE) AS revenue,
       COUNT(DISTINCT order_id) AS orders
FROM gold_fact_order_items
GROUP BY category_english
ORDER BY revenue DESC NULLS LAST, category_english ASC NULLS LAST
LIMIT 15
"""


def top_categories(fact: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` English categories with the highest item revenue (2 places).

    Ranked by rounded revenue, NULL revenue last, ties by category name.
    """
    per_category = fact.groupBy("category_english").agg(
        rounded_money_sum("price", 2).alias("revenue"),
        F.count_distinct("order_id").alias("orders"))
    return top_k(per_category,
                 [F.col("revenue").desc_nulls_last(), F.col("category_english").asc_nulls_last()], k)


def delivery_kpis(orders_enriched: DataFrame) -> DataFrame:
    """One row: mean delivery days, on-time percentage and mean review of delivered orders.

    Only orders with delivery days count, for all three means; each mean skips
    its own NULLs and is rounded half up from the exact value.
    """
    delivered = orders_enriched.where(F.col("delivery_days").isNotNull())
    return delivered.agg(
        rounded_mean("delivery_days", 1).alias("avg_delivery_days"),
        rounded_mean("on_time_flag", 1, factor=100).alias("on_time_pct"),
        rounded_mean("review_score", 2).alias("avg_review"))


_TOP_CATEGORIES_BODY = """
SELECT category_english, CAST(round(CAST(sum(price) AS DECIMAL(38,4)), 2) AS DOUBLE) AS revenue,
       count(DISTINCT order_id) AS orders
FROM gold_fact_order_items GROUP BY category_english
ORDER BY revenue DESC NULLS LAST, category_english NULLS LAST LIMIT 15
"""

_DELIVERY_KPIS_BODY = """
SELECT CAST(round(CAST(sum(delivery_days) AS DECIMAL(38,0)) / count(delivery_days), 1) AS DOUBLE)
         AS avg_delivery_days,
       CAST(round(CAST(sum(on_time_flag) * 100 AS DECIMAL(38,0)) / count(on_time_flag), 1) AS DOUBLE)
         AS on_time_pct,
       CAST(round(CAST(sum(review_score) AS DECIMAL(38,0)) / count(review_score), 2) AS DOUBLE)
         AS avg_review
FROM gold_orders_enriched WHERE delivery_days IS NOT NULL
"""

TOP_CATEGORIES_SQL = with_views(_TOP_CATEGORIES_BODY, **FACT_VIEWS)
DELIVERY_KPIS_SQL = with_views(_DELIVERY_KPIS_BODY, **ENRICHED_VIEWS)
