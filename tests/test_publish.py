"""Publishing: reruns replace, failed writes keep the previous table, refresh is complete."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marketlake.jobs import model as jobs
from marketlake.sources import catalog


def test_failed_write_keeps_previous_table(spark):
    catalog.publish(spark.range(5).withColumn("v", F.lit("old")), "t_pub", "t")
    bad = spark.range(100).withColumn(
        "v", F.when(F.col("id") == 77, F.raise_error(F.lit("boom"))).otherwise(F.lit("new")))
    with pytest.raises(Exception):
        catalog.publish(bad, "t_pub", "t")
    assert sorted(r["v"] for r in catalog.read_table(spark, "t_pub", "t").collect()) == ["old"] * 5


def test_rerun_replaces_and_schema_may_change(spark):
    catalog.publish(spark.range(3), "t_pub", "u")
    catalog.publish(spark.range(3), "t_pub", "u")
    assert catalog.read_table(spark, "t_pub", "u").count() == 3
    df, rows = catalog.publish(spark.range(4).withColumn("extra", F.lit(1)), "t_pub", "u")
    assert rows == 4 and df.columns == ["id", "extra"]


def test_table_stays_readable_when_a_schema_change_stops(spark, monkeypatch):
    """The job is stopped after each of the steps that exchange the catalog entries, then run again."""
    run = spark.sql
    for steps in range(6):
        name = f"s{steps}"
        catalog.publish(spark.range(3), "t_pub", name)
        left = [steps]

        def stopping(text, *args, **kwargs):
            if text.startswith(("ALTER", "DROP")):
                if not left[0]:
                    raise RuntimeError("stopped")
                left[0] -= 1
            return run(text, *args, **kwargs)

        monkeypatch.setattr(spark, "sql", stopping)
        with pytest.raises(RuntimeError):
            catalog.publish(spark.range(4).withColumn("extra", F.lit(1)), "t_pub", name)
        monkeypatch.setattr(spark, "sql", run)
        assert catalog.read_table(spark, "t_pub", name).count() in (3, 4)
        catalog.publish(spark.range(5).withColumn("extra", F.lit(1)), "t_pub", name)
        assert catalog.read_table(spark, "t_pub", name).count() == 5
        assert name in {r[0] for r in catalog.list_tables(spark, "t_pub").collect()}
    assert not [r for r in catalog.list_tables(spark, "t_pub").collect() if "__" in r["table_name"]]


def test_table_can_be_rebuilt_from_itself(spark):
    catalog.publish(spark.range(3), "t_pub", "w")
    current = catalog.read_table(spark, "t_pub", "w")
    catalog.publish(current.withColumn("id", F.col("id") * 10), "t_pub", "w")
    assert sorted(r[0] for r in catalog.read_table(spark, "t_pub", "w").collect()) == [0, 10, 20]


def test_full_refresh_twice_gives_same_counts_and_24_tables(spark, small):
    first = {r["table_name"]: r["rows"] for r in jobs.full_refresh(spark, small, "t_full").collect()}
    second = {r["table_name"]: r["rows"] for r in jobs.full_refresh(spark, small, "t_full").collect()}
    assert first == second and len(first) == 24
    listed = {r[0] for r in catalog.list_tables(spark, "t_full").collect()}
    assert listed == set(first)
    for name, rows in first.items():
        assert catalog.read_table(spark, "t_full", name).count() == rows


def test_bronze_keeps_rows_and_values(spark, small):
    out = {r["table_name"]: (r["source_file"], r["rows"])
           for r in jobs.bronze_ingest(spark, small, "t_bronze").collect()}
    assert out["bronze_orders"][0] == "order_headers.parquet"
    bronze = catalog.read_table(spark, "t_bronze", "bronze_reviews")
    raw = spark.read.parquet(f"{small}/order_reviews.parquet")
    assert sorted(map(tuple, bronze.drop("_ingest_timestamp", "_source_file").collect()), key=repr) == \
        sorted(map(tuple, raw.collect()), key=repr)
    assert bronze.select("_ingest_timestamp").distinct().count() == 1


def test_reported_counts_match_reference(spark, medium):
    from tests.oracle import compare
    compare(jobs.full_refresh(spark, medium, "t_full_m"), jobs.FULL_REFRESH_SQL, medium)
    compare(jobs.bronze_ingest(spark, medium, "t_full_m"), jobs.BRONZE_INGEST_SQL, medium)
    compare(catalog.list_tables(spark, "t_full_m"), jobs.PUBLISHED_TABLES_SQL, medium)
