"""Refreshing from CSV files, and checking that the layers agree."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marketlake.jobs import analytics, model
from marketlake.plans import delivery, sales
from marketlake.plans.reviews import review_word_counts
from marketlake.sources import catalog
from marketlake.sources.raw import RawTables, write_csv
from marketlake.sources.schemas import BRONZE_TABLES
from tests.conftest import sf_dir
from tests.oracle import compare


def test_csv_files_give_the_same_tables_as_parquet(spark, small, tmp_path):
    for source in BRONZE_TABLES:
        write_csv(RawTables(spark, small).table(source), f"{tmp_path}/{source}.csv")
    files = {f"{source}.csv": table for source, table in BRONZE_TABLES.items()}
    from_csv = model.full_refresh(spark, str(tmp_path), "t_from_csv", files)
    from_parquet = model.full_refresh(spark, small, "t_from_parquet")
    assert sorted(from_csv.collect()) == sorted(from_parquet.collect()) and from_csv.count() == 24
    lineage = ("_ingest_timestamp", "_source_file")
    for table in [*BRONZE_TABLES.values(), *model.SILVER_TABLES]:
        a, b = (catalog.read_table(spark, n, table).drop(*lineage) for n in ("t_from_csv", "t_from_parquet"))
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty(), table
    named = catalog.read_table(spark, "t_from_csv", "bronze_orders").select("_source_file").distinct().collect()
    assert [r[0] for r in named] == ["order_headers.csv"]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_layers_agree_but_for_payments_of_unknown_orders(spark, scale):
    rows = {r["measure"]: r for r in model.layer_reconciliation(spark, sf_dir(scale), "t_layers").collect()}
    assert len(rows) == 7
    assert {name for name, r in rows.items() if r["difference"] != 0} <= {"paid"}
    raw = RawTables(spark, sf_dir(scale))
    assert rows["item_lines"]["bronze"] == raw.order_items.count()
    unknown = raw.order_payments.join(raw.order_headers, "order_id", "left_anti").agg(F.sum("payment_value")).first()[0]
    assert rows["paid"]["difference"] == pytest.approx(-(unknown or 0), abs=0.005)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_price_bands_and_stage_times_match_sql(spark, scale):
    folder = sf_dir(scale)
    compare(analytics.category_price_bands(spark, folder), sales.CATEGORY_PRICE_BANDS_SQL, folder)
    compare(analytics.delivery_stage_times(spark, folder), delivery.DELIVERY_STAGE_TIMES_SQL, folder)


def test_word_counts_by_hand(spark):
    comments = spark.createDataFrame([("Bom bom, PRODUTO!",), ("bom",), ("bom",), ("",), (None,), ("e\u0301 \u00e9 12",)],
                                     "review_comment_message string")
    got = {r["word"]: (r["occurrences"], r["reviews"]) for r in review_word_counts(comments).collect()}
    assert got == {"bom": (4, 3), "produto": (1, 1), "\u00e9": (2, 1)}
