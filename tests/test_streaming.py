"""Streaming jobs: results equal the batch answer, also across stops and restarts."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq

from marketlake.jobs.model import model_of
from marketlake.plans.silver import SILVER_ORDERS_SQL
from marketlake.plans.sqltext import with_views
from marketlake.streaming import jobs as streaming
from tests.oracle import compare


def _landing_with_parts(raw_dir: str, source: str, parts: int) -> tuple[str, list[str]]:
    """Split a raw source into part files; return the landing folder and the files."""
    table = pq.read_table(os.path.join(raw_dir, f"{source}.parquet"))
    landing = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    staged = os.path.join(landing, "_staged")
    os.makedirs(staged)
    size = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        path = os.path.join(staged, f"{source}-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        files.append(path)
    return landing, files


def _arrive(landing: str, path: str) -> None:
    os.rename(path, os.path.join(landing, os.path.basename(path)))


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_bronze_landing_is_exactly_once_across_restarts(spark, small):
    landing, files = _landing_with_parts(small, "order_headers", 4)
    for f in files[:2]:
        _arrive(landing, f)
    streaming.land_orders(spark, landing, "t_stream_a", files_per_trigger=1)
    for f in files[2:]:
        _arrive(landing, f)
    streaming.land_orders(spark, landing, "t_stream_a", files_per_trigger=1)
    got = streaming.land_orders(spark, landing, "t_stream_a")
    source = spark.read.parquet(os.path.join(small, "order_headers.parquet"))
    assert _multiset(got.drop("_source_file", "_ingest_timestamp")) == _multiset(source)
    assert got.select("_source_file").distinct().count() == 4


def test_stream_aggregates_match_batch_after_restart(spark, small):
    landing, files = _landing_with_parts(small, "order_headers", 3)
    _, item_files = _landing_with_parts(small, "order_items", 3)
    _arrive(landing, files[0])
    _arrive(landing, item_files[0])
    orders = model_of(spark, small).silver_orders
    streaming.order_status_counts(spark, landing, "t_stream_b")
    streaming.daily_delivery_kpis(spark, landing, "t_stream_b")
    streaming.revenue_by_hour(spark, landing, orders, "t_stream_b")
    for f in files[1:] + item_files[1:]:
        _arrive(landing, f)
    counts = streaming.order_status_counts(spark, landing, "t_stream_b")
    kpis = streaming.daily_delivery_kpis(spark, landing, "t_stream_b")
    hours = streaming.revenue_by_hour(spark, landing, orders, "t_stream_b")
    compare(counts, "SELECT order_status, count(DISTINCT order_id) AS orders FROM "
                    "(SELECT DISTINCT order_status, order_id FROM order_headers) GROUP BY 1", small)
    compare(kpis, with_views("""
        SELECT purchase_date, count(*) AS orders, count(delivery_days) AS delivered,
               count(*) FILTER (WHERE on_time_flag = 1) AS on_time
        FROM silver_orders WHERE purchase_date IS NOT NULL GROUP BY 1""",
        silver_orders=SILVER_ORDERS_SQL), small)
    compare(hours, with_views("""
        SELECT time_bucket(INTERVAL 1 HOUR, o.order_purchase_timestamp) AS window_start,
               coalesce(sum(i.price), 0) AS revenue, count(*) AS items
        FROM order_items i JOIN silver_orders o ON i.order_id = o.order_id
        WHERE o.order_purchase_timestamp IS NOT NULL GROUP BY 1""",
        silver_orders=SILVER_ORDERS_SQL), small, rel=1e-7)


def test_late_arrivals_flags_rows_behind_the_watermark(spark, small):
    landing, files = _landing_with_parts(small, "order_headers", 6)
    for f in files:
        _arrive(landing, f)
    got = streaming.late_arrivals(spark, landing, "t_stream_c", delay_hours=72).toPandas()
    assert len(got) == pq.read_metadata(os.path.join(small, "order_headers.parquet")).num_rows
    assert got["micro_batch"].nunique() == 6
    # Brute force: a row is late when older than (newest time of earlier batches - 72h).
    newest = None
    for b in sorted(got["micro_batch"].unique()):
        rows = got[got["micro_batch"] == b]
        if newest is None:
            assert not rows["is_late"].any()
        else:
            mark = newest - __import__("pandas").Timedelta(hours=72)
            expected = rows["order_purchase_timestamp"].notna() & (rows["order_purchase_timestamp"] < mark)
            assert (rows["is_late"] == expected).all()
        top = rows["order_purchase_timestamp"].max()
        if top is not None and not (top != top):
            newest = top if newest is None else max(newest, top)


def test_a_source_written_as_a_folder_is_streamed(spark, small):
    landing = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    source = spark.read.parquet(os.path.join(small, "order_headers.parquet"))
    source.repartition(3).write.parquet(os.path.join(landing, "order_headers.parquet"))
    got = streaming.land_orders(spark, landing, "t_stream_folder")
    assert _multiset(got.drop("_source_file", "_ingest_timestamp")) == _multiset(source)
    counts = streaming.order_status_counts(spark, landing, "t_stream_folder")
    assert sum(r["orders"] for r in counts.collect()) >= source.select("order_id").distinct().count()


def test_late_clicks_join_visits_already_stored(spark, small):
    landing, files = _landing_with_parts(small, "events", 3)
    for f in reversed(files):  # the newest clicks come first
        _arrive(landing, f)
        got = streaming.visits(spark, landing, "t_stream_visits")
    compare(got, streaming.STREAM_VISITS_SQL, small)


def test_a_pause_of_exactly_half_an_hour_ends_a_visit(spark):
    landing = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    rows = [(1, "2024-01-01 10:00:00", 7, "view"), (2, "2024-01-01 10:30:00", 7, "purchase"),
            (2, "2024-01-01 10:59:59.999999", 7, None), (3, None, 7, "view"), (4, "2024-01-01 10:00:00", None, "view")]
    (spark.createDataFrame(rows, "event_id long, ts string, user_id long, event_type string")
          .selectExpr("event_id", "CAST(ts AS timestamp_ntz) AS ts", "user_id", "event_type")
          .write.parquet(os.path.join(landing, "events.parquet")))
    got = streaming.visits(spark, landing, "t_stream_pause").orderBy("visit_start").collect()
    assert [(r["events"], r["purchased"]) for r in got] == [(1, False), (1, True)]


def test_orders_waiting_for_their_handover_share_groups_of_state(spark):
    landing = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    placed = spark.range(4000).selectExpr(
        "CAST(id AS string) AS order_id", "'placed' AS step", "TIMESTAMP '2024-01-01 00:00:00' AS at",
        "TIMESTAMP '2024-01-02 00:00:00' + make_interval(0, 0, 0, CAST(id % 2 AS int)) AS deadline", "false AS closed")
    placed.write.mode("append").parquet(landing)
    assert streaming.overdue_handovers(spark, landing, "t_stream_waiting").count() == 0
    state = streaming.checkpoint_location(spark, "t_stream_waiting", "stream_overdue_handovers")
    assert 0 < spark.read.format("statestore").load(state).count() <= streaming.ORDER_GROUPS
    (placed.limit(1).selectExpr("'next' AS order_id", "step", "at + INTERVAL 36 HOURS AS at", "deadline", "true AS closed")
           .write.mode("append").parquet(landing))
    late = streaming.overdue_handovers(spark, landing, "t_stream_waiting")
    assert {int(r["order_id"]) for r in late.collect()} == set(range(0, 4000, 2)) and late.count() == 2000


def test_overdue_handovers_are_reported_once_their_deadline_has_passed(spark):
    landing = tempfile.mkdtemp(prefix="landing-", dir="/tmp")

    def arrive(*events):
        rows = [(o, step, f"2024-01-{at:02d} 00:00:00", f"2024-01-{due:02d} 00:00:00" if due else None, closed)
                for o, step, at, due, closed in events]
        (spark.createDataFrame(rows, "order_id string, step string, at string, deadline string, closed boolean")
              .selectExpr("order_id", "step", "CAST(at AS timestamp) AS at", "CAST(deadline AS timestamp) AS deadline", "closed")
              .write.mode("append").parquet(landing))
        return sorted(r["order_id"] for r in streaming.overdue_handovers(spark, landing, "t_stream_overdue").collect())

    assert arrive(("early", "handed over", 1, 5, False), ("never", "placed", 2, 5, False),
                  ("in time", "placed", 2, 5, False), ("late", "placed", 2, 5, False),
                  ("closed", "placed", 2, 3, True), ("open end", "placed", 2, None, False)) == []
    assert arrive(("in time", "handed over", 5, 5, False), ("last", "placed", 5, 9, False)) == []
    assert arrive(("late", "handed over", 6, 5, False), ("early", "placed", 6, 5, False),
                  ("placed late", "placed", 7, 5, False)) == ["late", "never", "placed late"]
    assert arrive(("other", "placed", 9, 20, False)) == ["late", "never", "placed late"]
    assert arrive(("closed", "handed over", 10, 3, True)) == ["last", "late", "never", "placed late"]
