"""Checks that rows and money carry over from raw to reporting tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.money import exact_sum_or_zero, round_half_up

LAYERS = ("bronze", "silver", "gold")


def compare_layers(table: Callable[[str], DataFrame]) -> DataFrame:
    """One row per measure with its value in each layer and how much gold differs from bronze.

    ``table`` returns a stored table by name. Each table is scanned once, for
    all of its measures; only one row per table is shuffled.
    """
    lines, orders = F.count(F.lit(1)), F.count_distinct("order_id")
    price, freight, paid = map(exact_sum_or_zero, ("price", "freight_value", "payment_value"))
    items = {"item_lines": lines, "item_revenue": price, "item_freight": freight}
    marts = {"category_mart_revenue": price, "seller_mart_revenue": price}
    measured = [
        ("bronze", "bronze_order_items", items | marts),
        ("silver", "silver_order_items", items | marts),
        ("gold", "gold_fact_order_items", items),
        ("bronze", "bronze_orders", {"orders": orders}),
        ("silver", "silver_orders", {"orders": orders}),
        ("gold", "gold_orders_enriched", {"orders": orders, "paid": paid}),
        ("bronze", "bronze_payments", {"paid": paid}),
        ("silver", "silver_payments", {"paid": paid}),
        ("gold", "gold_revenue_by_category_month", {"category_mart_revenue": exact_sum_or_zero("revenue")}),
        ("gold", "gold_seller_performance", {"seller_mart_revenue": exact_sum_or_zero("revenue")}),
    ]
    parts = [table(name).agg(*[value.cast("double").alias(measure) for measure, value in measures.items()])
                        .unpivot([], list(measures), "measure", "value").withColumn("layer", F.lit(layer))
             for layer, name, measures in measured]
    by_measure = reduce(DataFrame.unionByName, parts).groupBy("measure").agg(
        *[F.max(F.when(F.col("layer") == layer, F.col("value"))).alias(layer) for layer in LAYERS])
    exact = (F.col("gold").cast("decimal(30,4)") - F.col("bronze").cast("decimal(30,4)"))
    return by_measure.withColumn("difference", round_half_up(exact, 2))
