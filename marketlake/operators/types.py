"""Typing columns from raw text or loosely typed values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cast_columns(df: DataFrame, types: Mapping[str, str], on_error: str = "fail") -> DataFrame:
    """Cast the named columns to the given SQL types; other columns pass through.

    With ``on_error="fail"`` a value that does not convert raises (ANSI
    casting); with ``on_error="null"`` it becomes NULL.
    """
    if on_error not in ("fail", "null"):
        raise ValueError("on_error must be 'fail' or 'null'")
    cast = (lambda c, t: F.col(c).cast(t)) if on_error == "fail" else (lambda c, t: F.col(c).try_cast(t))
    return df.withColumns({name: cast(name, t) for name, t in types.items()})
