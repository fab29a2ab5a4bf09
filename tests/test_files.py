"""CSV landings and exports read back exactly."""

from __future__ import annotations

import os
import tempfile

from marketlake.jobs import files
from marketlake.sources import catalog
from marketlake.sources.export import read_export
from marketlake.sources.raw import RawTables, read_csv, write_csv
from tests.conftest import data_root


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_raw_csv_roundtrip_is_exact(spark, medium):
    back = files.raw_csv_roundtrip(spark, medium, namespace="t_files")
    source = RawTables(spark, medium).order_reviews
    assert back.schema == source.schema
    assert _multiset(back) == _multiset(source)


def test_raw_csv_roundtrip_on_odd_tables(spark):
    odd = os.path.join(data_root(), "odd")
    back = files.raw_csv_roundtrip(spark, odd, namespace="t_files")
    assert _multiset(back) == _multiset(RawTables(spark, odd).order_reviews)


def test_csv_keeps_awkward_text(spark):
    # Made-up texts for the test: line breaks, quotes, blanks, empty and NULL.
    rows = [("a", "line1\r\nline2", 1), ("b", "  padded  ", None), ("c", "", 2), ("d", None, 3),
            ("e", 'q "x", y\n', 4), ("f", "   ", 5), ("g", "\r", 6), ("h", "ação", 7),
            ("i", "\\", 8), ("j", '\\"', 9), ("k", ",", 10)]
    df = spark.createDataFrame(rows, "k string, v string, n int")
    path = os.path.join(tempfile.mkdtemp(prefix="csv-", dir="/tmp"), "out")
    write_csv(df, path)
    assert _multiset(read_csv(spark, path, df.schema)) == _multiset(df)


def test_export_gold_csv_reads_back(spark, small):
    out = os.path.join(tempfile.mkdtemp(prefix="export-", dir="/tmp"), "gold")
    counts = {r["table_name"]: r["rows"] for r in
              files.export_gold_csv(spark, small, namespace="t_export", out_dir=out).collect()}
    assert len(counts) == 8
    for name, rows in counts.items():
        table = catalog.read_table(spark, "t_export", name)
        back = read_export(spark, out, name, table.schema)
        assert rows == table.count()
        assert _multiset(back) == _multiset(table)
