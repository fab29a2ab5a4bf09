"""Estimates from uniform samples of item lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.money import SCALE, money_units


def revenue_by_category_sample(items: DataFrame, products: DataFrame, fraction: float = 0.1,
                               seed: int = 11) -> DataFrame:
    """Item revenue per category estimated from a Bernoulli sample of item lines.

    Each line of the item fact is kept independently with probability
    ``fraction``. The fact has one row per item line and takes its category
    from the product alone, so sampling the lines before the product lookup
    samples the fact itself while joining only the sample.
    """
    sample = items.select("product_id", "price").sample(withReplacement=False,
                                                        fraction=fraction, seed=seed)
    tagged = sample.join(products.select("product_id", "category_english"), "product_id", "left")
    return tagged.groupBy("category_english").agg(
        (F.coalesce(F.sum(money_units("price")), F.lit(0)) / SCALE / F.lit(fraction))
        .alias("revenue_estimate"))
