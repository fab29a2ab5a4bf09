"""Plan checks: model queries stay in the JVM, never form cartesian products,
and keep results whole when one seller holds a third of all item lines."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from marketlake.jobs import analytics, model
from marketlake.plans import gold, reports
from marketlake.plans.model import MarketModel


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


JVM_ONLY = ["gold_fact_order_items", "gold_orders_enriched", "gold_revenue_by_category_month",
            "gold_seller_performance", "silver_orders", "silver_reviews", "silver_products"]


@pytest.mark.parametrize("name", JVM_ONLY)
def test_model_plans_have_no_python_or_cartesian_steps(spark, small, name):
    plan = _plan(model.model_of(spark, small).table(name))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, (name, bad)


def test_scans_read_only_needed_columns(spark, small):
    plan = _plan(reports.top_categories(model.model_of(spark, small).gold_fact_order_items))
    items_scan = [line for line in plan.splitlines() if "order_items.parquet" in line][0]
    read = items_scan.split("ReadSchema: ")[1]
    for unused in ("shipping_limit_date", "freight_value"):
        assert unused not in read


@pytest.mark.parametrize("name", ["top_categories", "revenue_by_category_month"])
def test_category_reports_never_read_sellers_and_are_planned_lazily(spark, small, name):
    spark.sparkContext.setJobGroup(f"planning-{name}", "planning only")
    try:
        plan = _plan(getattr(model, name)(spark, small))
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup(f"planning-{name}")
    finally:
        spark.sparkContext.setJobGroup("tests", "tests")
    assert "products.parquet" in plan and "sellers.parquet" not in plan


def test_hot_seller_keeps_every_line(spark, small):
    """One seller takes a third of all lines; joins split it, totals stay exact."""
    spark.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        m = model.model_of(spark, small)
        items = m.silver_order_items
        hot = items.select("seller_id").first()[0]
        skewed = items.withColumn(
            "seller_id", F.when(F.abs(F.xxhash64("order_id", "order_item_id")) % 3 == 0, F.lit(hot))
                          .otherwise(F.col("seller_id")))
        skewed_model = MarketModel(m.raw)
        skewed_model.bind("silver_order_items", skewed)
        fact = skewed_model.gold_fact_order_items
        assert fact.count() == items.count()
        perf = gold.gold_seller_performance(fact)
        total_fact = fact.agg(F.sum("price")).first()[0]
        total_perf = perf.agg(F.sum("revenue")).first()[0]
        assert abs(total_fact - total_perf) < 1e-6 * abs(total_fact)
        hot_lines = fact.where(F.col("seller_id") == hot).count()
        assert hot_lines >= items.count() // 3 - 50
    finally:
        for key in ("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes",
                    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
                    "spark.sql.autoBroadcastJoinThreshold"):
            spark.conf.unset(key)


def test_salted_lookup_equals_plain_join(spark):
    from marketlake.operators.joins import hot_keys, salted_lookup
    # Made-up lines: one seller holds a third of them, some sellers are unknown or NULL.
    lines = [(i, "hot" if i % 3 == 0 else (None if i % 17 == 0 else f"s{i % 50}")) for i in range(3000)]
    fact = spark.createDataFrame(lines, "line int, seller_id string")
    dim = spark.createDataFrame([(f"s{i}", f"st{i % 5}") for i in range(40)] + [("hot", "HOT")],
                                "seller_id string, seller_state string")
    hot = hot_keys(fact, "seller_id", min_share=0.05)
    assert spark.range(1).select(hot).first()[0] == ["hot"]
    got = salted_lookup(fact, dim, "seller_id", ["seller_state"], hot, salt_by=["line"], salts=8)
    plain = fact.join(dim, "seller_id", "left")
    assert sorted(map(tuple, got.select("line", "seller_id", "seller_state").collect()), key=repr) == \
        sorted(map(tuple, plain.select("line", "seller_id", "seller_state").collect()), key=repr)
