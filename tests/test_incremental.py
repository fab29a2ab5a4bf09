"""Incremental merges and appends: equal to the full rebuild, idempotent and resumable."""

from __future__ import annotations

import os

from marketlake.jobs.model import model_of
from marketlake.plans import incremental
from marketlake.plans.silver import SILVER_ORDERS_SQL
from marketlake.sources.raw import RawTables
from tests.conftest import data_root
from tests.oracle import compare


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_orders_upsert_resumes_and_matches_silver(spark, small):
    raw = RawTables(spark, small).order_headers
    partial = incremental.upsert_orders(raw, "t_inc", stop_after=5)
    assert partial.count() > 0
    full = incremental.upsert_orders(raw, "t_inc")
    again = incremental.upsert_orders(raw, "t_inc")
    silver = model_of(spark, small).silver_orders
    assert full.columns == silver.columns
    assert _multiset(again) == _multiset(full)
    assert full.select("order_id").distinct().count() == full.count()
    assert set(r[0] for r in full.select("order_id").collect()) == \
        set(r[0] for r in silver.select("order_id").collect())


def test_orders_upsert_equals_silver_on_odd_tables(spark):
    odd = os.path.join(data_root(), "odd")
    raw = RawTables(spark, odd).order_headers
    got = incremental.upsert_orders(raw, "t_inc_odd")
    silver = model_of(spark, odd).silver_orders
    assert got.count() == silver.count()
    # Orders whose snapshots agree must equal their silver row.
    agreeing = raw.groupBy("order_id").agg(
        __import__("pyspark.sql.functions", fromlist=["x"]).count_distinct(*raw.columns).alias("n")) \
        .where("n = 1").select("order_id")
    assert _multiset(got.join(agreeing, "order_id", "left_semi")) == \
        _multiset(silver.join(agreeing, "order_id", "left_semi"))


def test_items_append_is_exactly_once(spark, small):
    raw = RawTables(spark, small).order_items
    incremental.append_items(raw, "t_inc", stop_after=3)
    incremental.append_items(raw, "t_inc")
    got = incremental.append_items(raw, "t_inc")
    assert _multiset(got) == _multiset(model_of(spark, small).silver_order_items)


def test_late_rows_of_an_applied_month_are_merged_once(spark, small):
    raw = RawTables(spark, small).order_items.where("shipping_limit_date IS NOT NULL").persist()
    early = raw.where("pmod(xxhash64(order_id), 10) > 0")
    assert incremental.append_items(early, "t_inc_late").count() == early.count()
    incremental.append_items(raw, "t_inc_late")
    assert incremental.append_items(raw, "t_inc_late").count() == raw.count()


def test_a_lost_catalog_is_rebuilt(spark, small):
    raw = RawTables(spark, small).order_headers
    before = _multiset(incremental.upsert_orders(raw, "t_inc_lost"))
    spark.sql("DROP TABLE t_inc_lost.orders_upserted")
    assert _multiset(incremental.upsert_orders(raw, "t_inc_lost")) == before
