"""Analysis jobs against reference SQL in DuckDB, on the sample and the odd tables."""

from __future__ import annotations

import os

import pytest

from marketlake.jobs import analytics as jobs
from marketlake.plans import (activity
                              )
from tests.oracle import duck


def test_active_buyers_are_close_to_exact_counts(spark, medium):
    got = {r["day"]: r for r in jobs.rolling_active_buyers(spark, medium, "t_active").collect()}
    exact = duck(medium).execute(activity.ROLLING_BUYERS_EXACT_SQL).fetchall()
    assert len(got) == len(exact)
    for day, *counts in exact:
        for estimate, count in zip(got[day][1:], counts):
            assert abs(estimate - count) <= 0.05 * count
