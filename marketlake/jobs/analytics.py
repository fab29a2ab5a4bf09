"""Analysis jobs over the marketplace model, each planned from a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.jobs import DEFAULT_NAMESPACE
from marketlake.jobs.model import model_of
from marketlake.plans import (activity, baskets, cities, customers, delivery, handling, prices, quality,
                              reviews, sales)
from marketlake.sources import catalog
from marketlake.sources.raw import RawTables, read_source
from marketlake.sources.schemas import ORDER_SHIPPING, RAW_SCHEMAS


# Revenue and orders

def freight_share_by_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per category: item revenue, freight and freight's share of what buyers pay."""
    return sales.freight_share_by_category(model_of(spark, raw_dir).item_lines("category_english"))


def payment_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders whose payments do not match item price plus freight."""
    m = model_of(spark, raw_dir)
    return sales.payment_reconciliation(m.silver_orders, m.silver_order_items, m.raw.order_payments)


def orders_without_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders that have no item line."""
    m = model_of(spark, raw_dir)
    return sales.orders_without_items(m.silver_orders, m.raw.order_items)


def top_sellers_per_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The ten sellers with the highest item revenue in each purchase month."""
    return sales.top_sellers_per_month(model_of(spark, raw_dir).item_lines("purchase_date"))


def product_abc_classes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Pareto classes of products by item revenue."""
    return sales.product_abc_classes(model_of(spark, raw_dir).silver_order_items)


def seller_customer_state_flows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Item lines and revenue from seller state to customer state."""
    return sales.seller_customer_state_flows(model_of(spark, raw_dir).item_lines("seller_state", "customer_state"))


def seller_concentration(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Top seller share and Herfindahl index of revenue per seller state."""
    return sales.seller_concentration(model_of(spark, raw_dir).item_lines("seller_state"))


def daily_revenue_calendar(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Daily item revenue, orders and lines for every calendar day."""
    m = model_of(spark, raw_dir)
    return sales.daily_revenue_calendar(m.item_lines("purchase_date"), m.gold_dim_date)


def monthly_revenue_growth(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Month-over-month item revenue growth."""
    return sales.monthly_revenue_growth(model_of(spark, raw_dir).item_lines("purchase_date"))


def cumulative_revenue_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Running total of item revenue by purchase month."""
    return sales.cumulative_revenue_by_month(model_of(spark, raw_dir).item_lines("purchase_date"))


def revenue_rollup_month_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Item revenue rolled up from month and category to grand total."""
    return sales.revenue_rollup_month_category(model_of(spark, raw_dir).item_lines("purchase_date", "category_english"))


def payment_type_mix_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Payment value per purchase month, one column per payment type."""
    m = model_of(spark, raw_dir)
    return sales.payment_type_mix_by_month(m.raw.order_payments, m.silver_orders)


def installment_distribution(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Payments per type and instalment count, with value and share."""
    return sales.installment_distribution(RawTables(spark, raw_dir).order_payments)


def purchase_hour_weekday_heatmap(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders by weekday and hour of purchase."""
    return sales.purchase_hour_weekday_heatmap(model_of(spark, raw_dir).silver_orders)


def purchase_date_bounds(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The first and last purchase day."""
    return sales.purchase_date_bounds(model_of(spark, raw_dir).silver_orders)


# Customers

def customer_rfm(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per person."""
    m = model_of(spark, raw_dir)
    return customers.customer_rfm(m.silver_orders, m.silver_customers, m.silver_order_items)


def cohort_retention(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly cohorts of first-time buyers and their retention."""
    m = model_of(spark, raw_dir)
    return customers.cohort_retention(m.silver_orders, m.silver_customers)


def repeat_purchase_rate(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Share of persons with more than one order."""
    m = model_of(spark, raw_dir)
    return customers.repeat_purchase_rate(m.silver_orders, m.silver_customers)


def time_between_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Days between consecutive orders of returning buyers."""
    m = model_of(spark, raw_dir)
    return customers.time_between_orders(m.silver_orders, m.silver_customers)


def customer_profile_consolidation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One profile per person across their per-order customer ids."""
    m = model_of(spark, raw_dir)
    return customers.customer_profile_consolidation(m.raw.customers, m.silver_orders)


def approx_distinct_buyers_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Estimated distinct buyers per purchase month."""
    m = model_of(spark, raw_dir)
    return customers.approx_distinct_buyers_by_month(m.silver_orders, m.silver_customers)


# Delivery and geography

def zip_centroids(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Mean position of each postcode prefix."""
    return delivery.zip_centroids(RawTables(spark, raw_dir).geolocation)


def _distances(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = model_of(spark, raw_dir)
    r = m.raw
    return delivery.customer_seller_distance(r.order_items, m.silver_orders, r.customers,
                                             r.sellers, r.geolocation)


def customer_seller_distance(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Great-circle distance between customer and seller for every item line."""
    return _distances(spark, raw_dir)


def delivery_days_by_distance_band(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Delivery time and on-time rate by distance band."""
    m = model_of(spark, raw_dir)
    return delivery.delivery_days_by_distance_band(_distances(spark, raw_dir), m.silver_orders)


def review_score_by_delay(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Review scores by how late deliveries arrive."""
    m = model_of(spark, raw_dir)
    return delivery.review_score_by_delay(m.silver_orders, m.silver_reviews)


def delivery_performance_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Delivery KPIs per customer state."""
    return delivery.delivery_performance_by_state(model_of(spark, raw_dir).gold_orders_enriched)


def late_delivery_by_seller(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Late deliveries per seller."""
    m = model_of(spark, raw_dir)
    return delivery.late_delivery_by_seller(m.silver_order_items, m.silver_orders)


def approx_delivery_days_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of delivery days per state."""
    return delivery.approx_delivery_days_quantiles(model_of(spark, raw_dir).gold_orders_enriched)


# Reviews

def review_word_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Word frequencies in review comments."""
    return reviews.review_word_counts(RawTables(spark, raw_dir).order_reviews)


def review_comment_stats(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Comment presence, length and line breaks per review score."""
    return reviews.review_comment_stats(RawTables(spark, raw_dir).order_reviews)


def review_score_by_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Review score distribution per category."""
    m = model_of(spark, raw_dir)
    return reviews.review_score_by_category(m.item_lines("category_english"), m.silver_reviews)


# Baskets

def basket_product_pairs(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Products bought together in at least two orders."""
    return baskets.basket_product_pairs(RawTables(spark, raw_dir).order_items)


def category_association_rules(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Association rules between categories bought together."""
    return baskets.category_association_rules(model_of(spark, raw_dir).item_lines("category_english"))


def approx_top_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Approximate top 20 products by item lines, in one bounded-memory pass."""
    return baskets.approx_top_products(RawTables(spark, raw_dir).order_items)


def approx_revenue_by_category_sample(spark: SparkSession, raw_dir: str,
                                      fraction: float = 0.1, seed: int = 11) -> DataFrame:
    """Item revenue per category estimated from a 10% Bernoulli sample of item lines."""
    from marketlake.plans.sampling import revenue_by_category_sample
    m = model_of(spark, raw_dir)
    return revenue_by_category_sample(m.silver_order_items, m.silver_products, fraction, seed)


# Quality

def _raw_tables(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    raw = RawTables(spark, raw_dir)
    return {name: raw.table(name) for name in RAW_SCHEMAS}


def order_time_validation(spark: SparkSession, raw_dir: str,
                          namespace: str = DEFAULT_NAMESPACE + "_quality") -> DataFrame:
    """Quarantine order rows with invalid times; publish the valid ones for silver.

    Writes ``quarantined_orders`` (failing rows with the first bad field) and
    ``validated_orders`` (the rest) and returns the quarantined rows.
    """
    checked = quality.order_time_check(RawTables(spark, raw_dir).order_headers)
    catalog.publish(quality.valid_orders(checked), namespace, "validated_orders")
    df, _ = catalog.publish(quality.quarantined_orders(checked), namespace, "quarantined_orders")
    return df


def raw_quality_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows, NULLs and distinct values of every raw column, and repeated rows per table."""
    return quality.raw_quality_report(_raw_tables(spark, raw_dir))


def referential_integrity_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """References that point nowhere across the raw tables."""
    return quality.referential_integrity_report(_raw_tables(spark, raw_dir))


def sampled_order_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One percent of the orders of every status, drawn at random."""
    return quality.sampled_order_audit(model_of(spark, raw_dir).silver_orders)


# Graphs

def _pairs(spark: SparkSession, raw_dir: str) -> DataFrame:
    from marketlake.plans.graph import person_seller_pairs
    m = model_of(spark, raw_dir)
    return person_seller_pairs(m.silver_order_items, m.silver_orders, m.silver_customers)


def buyer_seller_components(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Connected components of the graph of people and the sellers they bought from."""
    from marketlake.plans.graph import buyer_seller_components as components
    return components(_pairs(spark, raw_dir))


def seller_pagerank(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sellers ranked by PageRank on the graph of shared buyers."""
    from marketlake.plans.graph import seller_pagerank as pagerank
    return pagerank(_pairs(spark, raw_dir))


# Learning

def low_review_classifier(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Predicted chance of a 1-2 review score for orders from 2024 on."""
    from marketlake.plans import learning
    m = model_of(spark, raw_dir)
    return learning.low_review_classifier(m.silver_orders, m.gold_orders_enriched, m.silver_order_items)


def delivery_time_regression(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Predicted days to delivery, from facts known at purchase time."""
    from marketlake.plans import learning
    m = model_of(spark, raw_dir)
    r = m.raw
    return learning.delivery_time_regression(m.silver_orders, m.gold_orders_enriched, r.order_items,
                                             r.customers, r.sellers, m.silver_products, r.geolocation,
                                             read_source(spark, raw_dir, "order_shipping", ORDER_SHIPPING))


def category_demand_forecast(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Weekly item lines per category forecast for the next eight weeks."""
    from marketlake.plans import learning
    return learning.category_demand_forecast(model_of(spark, raw_dir).item_lines("purchase_date", "category_english"))


def product_recommendations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Ten recommended products per person by collaborative filtering."""
    from marketlake.plans import learning
    m = model_of(spark, raw_dir)
    return learning.product_recommendations(m.silver_order_items, m.silver_orders, m.silver_customers)


def customer_segments(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Persons grouped into segments by recency, frequency and monetary value."""
    from marketlake.plans import learning
    return learning.customer_segments(customer_rfm(spark, raw_dir))


def geo_clusters(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Postcodes grouped into regional delivery zones."""
    from marketlake.plans import learning
    return learning.geo_clusters(RawTables(spark, raw_dir).geolocation)


def review_topic_terms(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Complaint themes in low-score review comments, as groups of words."""
    from marketlake.plans import learning
    return learning.review_topic_terms(RawTables(spark, raw_dir).order_reviews)


def seller_delivery_scorecard(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per seller and purchase month: delivered orders, late rate and mean review."""
    m = model_of(spark, raw_dir)
    return delivery.seller_delivery_scorecard(m.silver_order_items, m.silver_orders, m.silver_reviews)


# Assortment and delivery stages

def category_price_bands(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per category: price quartiles and each quartile band's share of revenue."""
    return sales.category_price_bands(model_of(spark, raw_dir).item_lines("category_english"))


def delivery_stage_times(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per purchase month: where delivery time goes and how often sellers miss the shipping deadline."""
    raw = RawTables(spark, raw_dir)
    return delivery.delivery_stage_times(raw.order_headers, raw.order_items)


# Prices, cities, carriers and sellers

def product_price_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Periods during which a seller's price of a product stayed the same."""
    m = model_of(spark, raw_dir)
    return prices.product_price_history(m.silver_order_items, m.silver_orders)


def rival_offer_prices(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each offer with the latest earlier offer of the same product by another seller."""
    raw = RawTables(spark, raw_dir)
    return prices.rival_offer_prices(raw.order_items, raw.order_headers)


def standard_city_names(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One standard name for every stored spelling of a city."""
    raw = RawTables(spark, raw_dir)
    return cities.standard_city_names([
        (raw.customers, "customer_state", "customer_city"), (raw.sellers, "seller_state", "seller_city"),
        (raw.geolocation, "geolocation_state", "geolocation_city")])


def carrier_comparison(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Carriers' delivery days against what their mix of shipping modes explains."""
    shipping = read_source(spark, raw_dir, "order_shipping", ORDER_SHIPPING)
    return handling.carrier_comparison(RawTables(spark, raw_dir).order_headers, shipping)


def seller_backlog_peaks(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The most orders each seller ever had in hand at once, and when."""
    raw = RawTables(spark, raw_dir)
    return handling.seller_backlog_peaks(raw.order_headers, raw.order_items)


# Returning people and users

def repurchase_curve(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The share of people who have not bought again after so many days."""
    m = model_of(spark, raw_dir)
    return activity.repurchase_curve(customers.person_orders(m.silver_orders, m.silver_customers))


def rolling_active_buyers(spark: SparkSession, raw_dir: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Per day, about how many people bought in the last 7, 28 and 365 days.

    Stores one summary per purchase day as ``daily_buyers`` and answers from these.
    """
    m = model_of(spark, raw_dir)
    daily, _ = catalog.publish(activity.daily_buyers(customers.person_orders(m.silver_orders, m.silver_customers)),
                               namespace, "daily_buyers")
    week, month, year = (activity.buyers_in_span(daily, days) for days in (7, 28, 365))
    return week.join(month, "day").join(year, "day")


def error_paths(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How often an error follows each sequence of up to three events of a user."""
    return activity.error_paths(spark.read.parquet(f"{raw_dir.rstrip('/')}/events.parquet"))
