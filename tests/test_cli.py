"""The command-line runner lists every job and writes a job's result."""

from __future__ import annotations

import os
import tempfile

from marketlake.__main__ import available_jobs, main


def test_every_job_is_available():
    jobs = available_jobs()
    for name in ("full_refresh", "top_categories", "customer_rfm", "orders_upsert",
                 "stream_order_status_counts", "export_gold_csv"):
        assert name in jobs


def test_runs_a_job_to_parquet(spark, small):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-", dir="/tmp"), "top")
    main(["top_categories", small, "--output", out])
    assert spark.read.parquet(out).count() == 15
