"""One name for each city, however the raw tables spell it."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from pyspark.sql.window import Window


@F.pandas_udf(StringType())
def without_accents(texts: pd.Series) -> pd.Series:
    """Each text without combining marks (Spark has no built-in for it)."""
    return texts.map(lambda t: t and "".join(c for c in unicodedata.normalize("NFD", t)
                                             if not unicodedata.category(c).startswith("M")))


def standard_city_names(sightings: Sequence[tuple[DataFrame, str, str]]) -> DataFrame:
    """Map each stored spelling of a city to the commonest one in its state.

    ``sightings`` lists tables with their state and city columns. Spellings
    that differ only in case, accents and outer spaces name the same city; ties
    go to the smallest text. Rows are counted per spelling before anything
    else, so only distinct spellings are folded and compared.
    """
    rows = reduce(DataFrame.union, [df.select(F.upper(F.trim(state)).alias("state"), F.col(city).alias("city"))
                                    for df, state, city in sightings])
    spelt = (rows.where("city IS NOT NULL").groupBy("state", "city").agg(F.count(F.lit(1)).alias("sightings"))
                 .withColumn("_name", F.trim("city")).withColumn("_folded", without_accents(F.lower("_name"))))
    same_name, same_city = Window.partitionBy("state", "_name"), Window.partitionBy("state", "_folded")
    return (spelt.withColumn("_votes", F.sum("sightings").over(same_name))
                 .withColumn("_best", F.min(F.struct(-F.col("_votes"), "_name")).over(same_city))
                 .select("state", "city", F.col("_best._name").alias("standard_city"), "sightings"))


#: Reference SQL (DuckDB over the raw tables as views).
STANDARD_CITY_NAMES_SQL = """
WITH seen AS (SELECT customer_state AS s, customer_city AS city FROM customers
              UNION ALL SELECT seller_state, seller_city FROM sellers
              UNION ALL SELECT geolocation_state, geolocation_city FROM geolocation),
spelt AS (SELECT upper(trim(s, ' ')) AS state, city, count(*) AS sightings FROM seen WHERE city IS NOT NULL GROUP BY ALL),
named AS (SELECT state, trim(city, ' ') AS name, strip_accents(lower(trim(city, ' '))) AS folded, sum(sightings) AS votes
          FROM spelt GROUP BY ALL),
best AS (SELECT * FROM named QUALIFY row_number() OVER (PARTITION BY state, folded ORDER BY votes DESC, name) = 1)
SELECT spelt.state, city, best.name AS standard_city, sightings
FROM spelt JOIN best ON spelt.state IS NOT DISTINCT FROM best.state
                    AND strip_accents(lower(trim(city, ' '))) = folded
"""
