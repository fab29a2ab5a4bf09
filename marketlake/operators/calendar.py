"""Calendar spine: one row per day between two bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def date_bounds(df: DataFrame, column: str) -> DataFrame:
    """One row: ``dmin`` and ``dmax`` of a date column, NULL when it has none."""
    return df.agg(F.min(column).alias("dmin"), F.max(column).alias("dmax"))


def date_spine(bounds: DataFrame, name: str = "Date") -> DataFrame:
    """Every day from ``dmin`` to ``dmax``, both included; empty without bounds.

    The bounds stay a one-row DataFrame, so no value passes through the
    driver; the spine grows with the calendar span, not with the data.
    """
    return (bounds.where(F.col("dmin").isNotNull())
                  .select(F.explode(F.sequence("dmin", "dmax", F.expr("INTERVAL 1 DAY"))).alias(name)))
