"""Marketplace graphs: people linked to the sellers they bought from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators.graph import connected_components, projected_pagerank


def person_seller_pairs(items: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct (person, seller) pairs of item lines whose order has a known person."""
    persons = (orders.select("order_id", "customer_id")
                     .join(customers.select("customer_id", "customer_unique_id"), "customer_id")
                     .where(F.col("customer_unique_id").isNotNull())
                     .select("order_id", "customer_unique_id"))
    return (items.select("order_id", "seller_id").where(F.col("seller_id").isNotNull())
                 .join(persons, "order_id")
                 .select("customer_unique_id", "seller_id").distinct())


def buyer_seller_components(pairs: DataFrame) -> DataFrame:
    """Connected components of the person-seller graph with their sizes.

    Nodes are ``p:<person>`` and ``s:<seller>``; a component is named by its
    smallest node text.
    """
    edges = pairs.select(F.concat(F.lit("p:"), "customer_unique_id").alias("src"),
                         F.concat(F.lit("s:"), "seller_id").alias("dst"))
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return (comp.join(sizes, "component")
                .select("node",
                        F.when(F.col("node").startswith("p:"), "person").otherwise("seller")
                         .alias("node_type"),
                        "component", "component_size"))


def seller_pagerank(pairs: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of sellers on the graph weighted by shared buyers."""
    return projected_pagerank(pairs, "customer_unique_id", "seller_id", damping)
