"""Queries without a fixed SQL answer: checked by brute force or by their error bounds."""

from __future__ import annotations

import math
import os
from collections import Counter

import pandas as pd
import pyarrow.parquet as pq
import regex
import unicodedata

from marketlake.jobs import analytics as jobs
from marketlake.plans import quality
from tests.conftest import data_root
from tests.oracle import compare, duck


def _table(raw_dir, name) -> pd.DataFrame:
    return pq.read_table(os.path.join(raw_dir, f"{name}.parquet")).to_pandas()


def test_order_time_validation_matches_reference(spark, medium):
    compare(jobs.order_time_validation(spark, medium, namespace="t_quality"),
            quality.ORDER_TIME_VALIDATION_SQL, medium)


def test_order_time_validation_on_odd_tables(spark):
    odd = os.path.join(data_root(), "odd")
    compare(jobs.order_time_validation(spark, odd, namespace="t_quality_odd"),
            quality.ORDER_TIME_VALIDATION_SQL, odd)


def _brute_words(messages):
    occ, rev = Counter(), Counter()
    for m in messages:
        if m is None:
            continue
        ws = regex.findall(r"\p{L}+", unicodedata.normalize("NFC", m).lower())
        occ.update(ws)
        rev.update(set(ws))
    return occ, rev


def test_review_word_counts_brute_force(spark, medium):
    occ, rev = _brute_words(_table(medium, "order_reviews")["review_comment_message"].tolist())
    got = {r["word"]: (r["occurrences"], r["reviews"])
           for r in jobs.review_word_counts(spark, medium).collect()}
    assert got == {w: (occ[w], rev[w]) for w in occ}


def test_review_word_counts_normalises_case_and_composition(spark):
    # Made-up comments for the test: one decomposed accent, mixed case, digits and quotes.
    df = spark.createDataFrame([("r1", "Não chegou! NÃO 123\"ok\""), ("r1", "não\r\nchegou"),
                                ("r2", None), ("r3", "   ")],
                               "review_id string, review_comment_message string")
    from marketlake.plans.reviews import review_word_counts
    got = {r["word"]: (r["occurrences"], r["reviews"]) for r in review_word_counts(df).collect()}
    assert got == {"não": (3, 2), "chegou": (2, 2), "ok": (1, 1)}


def test_raw_quality_report_brute_force(spark, medium):
    got = {(r["table_name"], r["column_name"]): tuple(r)[2:]
           for r in jobs.raw_quality_report(spark, medium).collect()}
    from marketlake.sources.schemas import RAW_SCHEMAS
    con = duck(medium)
    expected = {}
    for name, schema in RAW_SCHEMAS.items():
        rows = con.execute(f"SELECT count(*) FROM {name}").fetchone()[0]
        distinct_rows = con.execute(f"SELECT count(*) FROM (SELECT DISTINCT * FROM {name})").fetchone()[0]
        for col in schema.fieldNames():
            nulls, dv = con.execute(
                f"SELECT count(*) - count({col}), count(DISTINCT {col}) FROM {name}").fetchone()
            expected[(name, col)] = (rows, nulls, dv, rows - distinct_rows)
    assert got == expected


def test_approx_top_products_within_bound(spark, medium):
    items = _table(medium, "order_items")
    exact = items["product_id"].value_counts()
    n = len(items)
    got = {r["product_id"]: r["lines"] for r in jobs.approx_top_products(spark, medium).collect()}
    assert len(got) <= 20
    margin = 0.001 * n
    for pid, est in got.items():
        assert abs(est - exact[pid]) <= margin
    twentieth = exact.iloc[min(19, len(exact) - 1)]
    for pid, cnt in exact.items():
        if cnt > twentieth + margin:
            assert pid in got


def test_approx_distinct_buyers_within_five_percent(spark, medium):
    exact = duck(medium).execute("""
        WITH o AS (SELECT order_id, customer_id, min(order_purchase_timestamp) AS ts
                   FROM order_headers GROUP BY 1, 2)
        SELECT substr(s.year_month, 1, 7) AS ym, count(DISTINCT s.p) AS n FROM (
          SELECT strftime(CAST(o.purchase_date AS DATE), '%Y-%m') AS year_month, c.customer_unique_id AS p
          FROM (SELECT order_id, customer_id, purchase_date FROM silver) o
          JOIN (SELECT DISTINCT customer_id, customer_unique_id FROM customers) c
            ON o.customer_id = c.customer_id) s GROUP BY 1""".replace(
        "FROM silver", "FROM (" + __import__("marketlake.plans.silver", fromlist=["x"]).SILVER_ORDERS_SQL + ")"
        " WHERE purchase_date IS NOT NULL")).fetchall()
    got = {r["year_month"]: r["buyers"] for r in jobs.approx_distinct_buyers_by_month(spark, medium).collect()}
    exact_map = dict(exact)
    assert set(got) == set(exact_map)
    for ym, n in exact_map.items():
        assert abs(got[ym] - n) <= 0.05 * n


def test_approx_delivery_quantiles_by_rank(spark, medium):
    from marketlake.jobs.model import model_of
    enriched = model_of(spark, medium).gold_orders_enriched.toPandas()
    delivered = enriched[enriched["delivery_days"].notna()]
    got = jobs.approx_delivery_days_quantiles(spark, medium).toPandas()
    for _, row in got.iterrows():
        state = row["customer_state"]
        grp = delivered[delivered["customer_state"].isna()] if state is None \
            else delivered[delivered["customer_state"] == state]
        vals = sorted(grp["delivery_days"].astype(int))
        n = len(vals)
        assert row["delivered_orders"] == n
        for q, v in ((0.5, row["p50"]), (0.9, row["p90"])):
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            target = q * n
            assert v in vals
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_sampled_order_audit_counts_per_status(spark, medium):
    from marketlake.jobs.model import model_of
    orders = model_of(spark, medium).silver_orders.toPandas()
    got = jobs.sampled_order_audit(spark, medium).toPandas()
    assert got["order_id"].is_unique
    assert set(got["order_id"]) <= set(orders["order_id"])
    counts = orders.groupby("order_status", dropna=False).size()
    got_counts = got.groupby("order_status", dropna=False).size()
    for status, n in counts.items():
        assert got_counts.get(status, 0) == math.ceil(n / 100)


def test_revenue_sample_estimate_is_close_for_large_categories(spark, medium):
    from marketlake.jobs.model import model_of
    fact = model_of(spark, medium).gold_fact_order_items.toPandas()
    est = {r["category_english"]: r["revenue_estimate"]
           for r in jobs.approx_revenue_by_category_sample(spark, medium).collect()}
    exact = fact.groupby("category_english")["price"].sum()
    total_est, total = sum(est.values()), fact["price"].sum()
    assert abs(total_est - total) <= 0.15 * total
    big = fact["category_english"].value_counts()
    for cat, lines in big.items():
        if lines >= 10_000:
            assert abs(est[cat] - exact[cat]) <= 0.15 * exact[cat]
