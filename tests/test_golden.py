"""Golden edge cases: duplicate orders, ties, orphans, NULL categories, a leap day.

All rows are made up for the test.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marketlake.operators.types import cast_columns
from marketlake.plans import gold, reports
from marketlake.plans.model import MarketModel
from marketlake.sources.schemas import RAW_SCHEMAS


class _Frames:
    def __init__(self, spark, rows):
        self._frames = {}
        for name, schema in RAW_SCHEMAS.items():
            data = [tuple(r.get(f.name) for f in schema.fields) for r in rows.get(name, [])]
            self._frames[name] = spark.createDataFrame(data, schema)

    def __getattr__(self, name):
        if name.startswith("_"):
            raise AttributeError(name)
        return self._frames[name]


def _orders():
    cols = ["order_id", "customer_id", "order_status", "order_purchase_timestamp",
            "order_delivered_customer_date", "order_estimated_delivery_date"]
    rows = [("o1", "c1", "delivered", "2020-01-30 23:59:00", "2020-01-31 00:01:00", "2020-02-05 00:00:00"),
            ("o1", "c1", "delivered", "2020-01-30 23:59:00", "2020-01-31 00:01:00", "2020-02-05 00:00:00"),
            ("o2", "c2", "delivered", "2020-01-31 10:00:00", "2020-02-10 09:00:00", "2020-02-10 00:00:00"),
            ("o3", "c1", "delivered", "2020-02-28 08:00:00", "2020-03-02 00:00:00", "2020-03-02 00:00:00"),
            ("o4", "c9", "canceled", "2020-02-29 12:00:00", None, "2020-03-10 00:00:00"),
            ("o5", "c2", "delivered", "2020-04-01 09:00:00", "2020-04-06 09:00:00", None)]
    return [dict(zip(cols, r)) for r in rows]


def _rows(cols, rows):
    return [dict(zip(cols, r)) for r in rows]


@pytest.fixture(scope="module")
def golden(spark):
    raw = _Frames(spark, {
        "order_headers": _orders(),
        "order_items": _rows(["order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value"], [
            ("o1", 1, "p1", "s1", 100.0, 10.0), ("o1", 2, "p1", "s1", 100.0, 10.0),
            ("o1", 3, "p2", "s2", 50.5, 5.25), ("o2", 1, "p3", "s2", 20.0, 2.0),
            ("o2", 1, "p3", "s2", 20.0, 2.0), ("o3", 1, "p9", "s1", 30.0, 3.0),
            ("o4", 1, "p1", "s9", 70.0, 7.0), ("o9", 1, "p1", "s1", None, 1.0)]),
        "order_payments": _rows(["order_id", "payment_type", "payment_value"], [
            ("o1", "card", 200.0), ("o1", "voucher", 50.0), ("o1", "voucher", 25.75),
            ("o2", "card", 44.0), ("o4", None, 77.0)]),
        "order_reviews": _rows(["order_id", "review_score", "review_creation_date", "review_comment_message"], [
            ("o1", 2, "2020-02-01 00:00:00", 'não chegou,\ndizia "amanhã"'), ("o1", 5, "2020-02-03 00:00:00", None),
            ("o2", 1, "2020-02-11 00:00:00", None), ("o2", 3, "2020-02-11 00:00:00", None),
            ("o3", 4, None, None), ("o3", 2, "2020-03-03 00:00:00", None), ("o4", 1, "2020-03-11 00:00:00", None)]),
        "customers": _rows(["customer_id", "customer_unique_id", "customer_city", "customer_state"], [
            ("c1", "u1", "city_z", "BA"), ("c1", "u1", "city_a", "SP"), ("c2", "u1", "city_b", "RJ")]),
        "products": _rows(["product_id", "product_category_name", "product_weight_g"], [
            ("p1", "livros", 500.0), ("p2", "raros", None), ("p3", None, 250.0)]),
        "sellers": _rows(["seller_id", "seller_city", "seller_state"], [
            ("s1", "city_a", "SP"), ("s2", "city_c", "MG"), ("s2", "city_c", "MG")]),
        "category_translation": _rows(["product_category_name", "product_category_name_english"], [
            ("livros", "books"), ("livros", "books")]),
    })
    return MarketModel(raw)


def _set(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_row_counts(golden):
    expected = {"silver_orders": 5, "silver_order_items": 8, "silver_products": 3, "silver_customers": 2,
                "silver_sellers": 2, "silver_payments": 3, "silver_reviews": 4, "gold_fact_order_items": 8,
                "gold_dim_date": 63}
    assert {k: golden.table(k).count() for k in expected} == expected


def test_orders_enriched(golden):
    import datetime as dt
    d = dt.date
    assert _set(golden.gold_orders_enriched) == sorted([
        ("c1", "o1", d(2020, 1, 30), "delivered", 1, 1, 250.5, 25.25, 3, 275.75, 2, 5, "SP"),
        ("c2", "o2", d(2020, 1, 31), "delivered", 10, 0, 40.0, 4.0, 2, 44.0, 1, 3, "RJ"),
        ("c1", "o3", d(2020, 2, 28), "delivered", 3, 1, 30.0, 3.0, 1, None, None, 2, "SP"),
        ("c9", "o4", d(2020, 2, 29), "canceled", None, None, 70.0, 7.0, 1, 77.0, 0, 1, None),
        ("c2", "o5", d(2020, 4, 1), "delivered", 5, 0, None, None, None, None, None, None, "RJ")], key=repr)


def test_marts_and_reports(golden):
    assert _set(golden.gold_revenue_by_category_month) == sorted([
        ("2020-01", "books", 200.0, 1, 2), ("2020-01", "unknown", 90.5, 2, 3),
        ("2020-02", "books", 70.0, 1, 1), ("2020-02", None, 30.0, 1, 1), (None, "books", None, 1, 1)], key=repr)
    perf = {r["seller_id"]: (r["seller_state"], r["revenue"], r["orders"], round(r["avg_item_price"], 6))
            for r in golden.gold_seller_performance.collect()}
    assert perf == {"s1": ("SP", 230.0, 3, 76.666667), "s2": ("MG", 90.5, 2, 30.166667), "s9": (None, 70.0, 1, 70.0)}
    assert _set(reports.top_categories(golden.gold_fact_order_items)) == sorted(
        [("books", 270.0, 3), ("unknown", 90.5, 2), (None, 30.0, 1)], key=repr)
    assert [tuple(r) for r in reports.delivery_kpis(golden.gold_orders_enriched).collect()] == [(4.8, 50.0, 3.33)]


def test_dim_date_spans_the_leap_day(golden):
    days = [r[0] for r in golden.gold_dim_date.orderBy("Date").collect()]
    import datetime as dt
    assert days[0] == dt.date(2020, 1, 30) and days[-1] == dt.date(2020, 4, 1)
    assert dt.date(2020, 2, 29) in days


def test_single_cases(spark):
    # Delivered two days before the purchase gives -2.
    raw = _Frames(spark, {"order_headers": [dict(order_id="x", customer_id="c", order_status="delivered",
                                                 order_purchase_timestamp="2021-05-03 10:00:00",
                                                 order_delivered_customer_date="2021-05-01 10:00:00")]})
    assert MarketModel(raw).silver_orders.first()["delivery_days"] == -2
    # No orders: empty calendar; no delivered orders: one row of NULLs.
    empty = MarketModel(_Frames(spark, {}))
    assert empty.gold_dim_date.count() == 0
    assert [tuple(r) for r in reports.delivery_kpis(empty.gold_orders_enriched).collect()] == [(None, None, None)]
    # Prices 0.10, 0.20 and 0.30 in any partitioning sum to exactly 0.6.
    items = spark.createDataFrame([(str(i), 0.1 * (1 + i % 3)) for i in range(3)], "order_id string, price double")
    fact = items.select(F.lit("o").alias("order_id"), F.lit("c").alias("category_english"), "price").repartition(3)
    assert reports.top_categories(fact).first()["revenue"] == 0.6
    assert gold.gold_seller_performance(fact.withColumn("seller_id", F.lit("s"))
                                        .withColumn("seller_state", F.lit("SP"))).first()["revenue"] == 0.6
    # Sixteen categories with equal revenue: the first fifteen by name.
    tied = spark.createDataFrame([(f"k{i:02d}", "o", 1.0) for i in range(16)],
                                 "category_english string, order_id string, price double")
    assert [r[0] for r in reports.top_categories(tied).collect()] == [f"k{i:02d}" for i in range(15)]
    # The latest review wins even with a NULL score.
    rv = _Frames(spark, {"order_reviews": [dict(review_id="r1", order_id="o", review_score=5,
                                                 review_creation_date="2020-01-01 00:00:00"),
                                            dict(review_id="r2", order_id="o", review_score=None,
                                                 review_creation_date="2020-02-01 00:00:00")]})
    assert MarketModel(rv).silver_reviews.first()["review_score"] is None
    # A NULL English name translates to unknown.
    pr = _Frames(spark, {"products": [dict(product_id="p", product_category_name="x")],
                         "category_translation": [dict(product_category_name="x")]})
    assert MarketModel(pr).silver_products.first()["category_english"] == "unknown"


def test_cast_columns_fails_or_nulls(spark):
    df = spark.createDataFrame([("abc", "junk"), ("1.5", "2020-01-01 00:00:00")], "price string, ts string")
    out = cast_columns(df, {"price": "double", "ts": "timestamp"}, on_error="null").collect()
    assert out[0]["price"] is None and out[0]["ts"] is None and out[1]["price"] == 1.5
    with pytest.raises(Exception):
        cast_columns(df, {"price": "double"}).collect()


def test_sql_over_published_tables(spark, small):
    from marketlake.jobs.model import full_refresh
    from marketlake.sources.catalog import query_published, read_table
    full_refresh(spark, small, "t_sql")
    by_sql = query_published(spark, "t_sql", reports.TOP_CATEGORIES_SPARK_SQL)
    by_api = reports.top_categories(read_table(spark, "t_sql", "gold_fact_order_items"))
    assert [tuple(r) for r in by_sql.collect()] == [tuple(r) for r in by_api.collect()]
