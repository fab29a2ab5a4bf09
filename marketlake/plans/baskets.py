"""Market-basket analyses: products and categories bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators.scalars import attach_one_row
from marketlake.plans.gold import FACT_VIEWS
from marketlake.plans.sqltext import with_views


def basket_product_pairs(items: DataFrame, min_orders: int = 2) -> DataFrame:
    """Pairs of different products bought in the same order, by number of orders.

    A pair can reach ``min_orders`` only if each product does, so products in
    fewer orders are dropped before pairing (exact, as in Apriori), and orders
    left with a single product produce no pairs.
    """
    baskets = items.select("order_id", "product_id").where(F.col("product_id").isNotNull()).distinct()
    frequent = (baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
                       .where(F.col("_n") >= min_orders).select("product_id"))
    kept = baskets.join(frequent, "product_id", "left_semi")
    multi = (kept.groupBy("order_id").agg(F.count(F.lit(1)).alias("_k"))
                 .where(F.col("_k") >= 2).select("order_id"))
    kept = kept.join(multi, "order_id", "left_semi")
    a = kept.select("order_id", F.col("product_id").alias("product_a"))
    b = kept.select("order_id", F.col("product_id").alias("product_b"))
    pairs = a.join(b, "order_id").where(F.col("product_a") < F.col("product_b"))
    return (pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
                 .where(F.col("orders") >= min_orders))


def category_association_rules(fact: DataFrame, min_both: int = 2) -> DataFrame:
    """Association rules between categories bought in one order: support, confidence, lift."""
    sets = fact.select("order_id", "category_english") \
               .where(F.col("category_english").isNotNull()).distinct()
    n = sets.agg(F.count_distinct("order_id").alias("_N"))
    per_cat = sets.groupBy("category_english").agg(F.count(F.lit(1)).alias("_c"))
    a = sets.select("order_id", F.col("category_english").alias("antecedent"))
    c = sets.select("order_id", F.col("category_english").alias("consequent"))
    both = (a.join(c, "order_id").where(F.col("antecedent") != F.col("consequent"))
             .groupBy("antecedent", "consequent").agg(F.count(F.lit(1)).alias("both"))
             .where(F.col("both") >= min_both))
    rules = (both.join(per_cat.select(F.col("category_english").alias("antecedent"),
                                      F.col("_c").alias("_ca")), "antecedent")
                 .join(per_cat.select(F.col("category_english").alias("consequent"),
                                      F.col("_c").alias("_cc")), "consequent"))
    rules = attach_one_row(rules, n)
    conf = F.col("both") / F.col("_ca")
    return rules.select("antecedent", "consequent", "both",
                        (F.col("both") / F.col("_N")).alias("support"), conf.alias("confidence"),
                        (conf / (F.col("_cc") / F.col("_N"))).alias("lift"))


def approx_top_products(items: DataFrame, top: int = 20, counters: int = 10_000) -> DataFrame:
    """Approximate top products by item lines, in one pass with at most ``counters`` counts per task."""
    known = items.where(F.col("product_id").isNotNull())
    found = known.agg(F.call_function("approx_top_k", "product_id", F.lit(top), F.lit(counters)).alias("top"))
    return found.select(F.inline("top")).select(F.col("item").alias("product_id"), F.col("count").alias("lines"))


# Reference SQL (DuckDB over the raw tables as views).

BASKET_PRODUCT_PAIRS_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_items WHERE product_id IS NOT NULL)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
GROUP BY 1, 2 HAVING count(*) >= 2
"""

CATEGORY_ASSOCIATION_RULES_SQL = with_views("""
WITH s AS (SELECT DISTINCT order_id, category_english FROM gold_fact_order_items
           WHERE category_english IS NOT NULL),
n AS (SELECT count(DISTINCT order_id) AS n FROM s),
c AS (SELECT category_english, count(*) AS k FROM s GROUP BY 1),
p AS (SELECT x.category_english AS antecedent, y.category_english AS consequent, count(*) AS both
      FROM s x JOIN s y ON x.order_id = y.order_id AND x.category_english <> y.category_english
      GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT p.antecedent, p.consequent, p.both, p.both / n.n AS support, p.both / ca.k AS confidence,
       (p.both / ca.k) / (cc.k / n.n) AS lift
FROM p JOIN c ca ON p.antecedent = ca.category_english
       JOIN c cc ON p.consequent = cc.category_english, n
""", **FACT_VIEWS)
