"""Exact money arithmetic.

Prices and payments arrive as doubles with at most four decimal places.
Summing doubles gives results whose low digits depend on how rows fall into
partitions, so totals are summed as whole ten-thousandths in 64-bit integers
(exact, associative, cheap) and turned back into a double once. Means and
report rounding use decimals so that half-up rounding sees the exact value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Money is carried as whole units of 1/SCALE.
SCALE = 10_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_units(value: str | Column) -> Column:
    """A money value as a whole number of ten-thousandths."""
    return F.round(_col(value) * SCALE).cast("long")


def exact_sum(value: str | Column) -> Column:
    """Aggregate: the exact sum of money values as a double; NULL if all NULL."""
    return F.sum(money_units(value)) / F.lit(SCALE)


def exact_sum_or_zero(value: str | Column) -> Column:
    """Aggregate: like :func:`exact_sum` but 0.0 when no value is present."""
    return F.coalesce(exact_sum(value), F.lit(0.0))


def exact_mean(value: str | Column) -> Column:
    """Aggregate: exact sum over the count of non-NULL values; NULL if none."""
    return exact_sum(value) / F.count(_col(value))


def round_half_up(value: Column, places: int) -> Column:
    """Round a decimal-exact value half up and return it as a double."""
    return F.round(value, places).cast("double")


def rounded_money_sum(value: str | Column, places: int = 2) -> Column:
    """Aggregate: the exact money sum rounded half up to ``places``."""
    units = F.sum(money_units(value)).cast("decimal(38,0)")
    return F.round(units / F.lit(SCALE).cast("decimal(38,0)"), places).cast("double")


def rounded_mean(value: str | Column, places: int, factor: int = 1) -> Column:
    """Aggregate: ``factor`` times the exact mean of an integer column, rounded half up."""
    c = _col(value)
    num = (F.sum(c) * factor).cast("decimal(20,0)")
    den = F.count(c).cast("decimal(20,0)")
    return F.round(num / den, places).cast("double")
