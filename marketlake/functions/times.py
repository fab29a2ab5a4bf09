"""Strict parsing of the raw ``yyyy-MM-dd HH:mm:ss`` time texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The only accepted layout of a raw time text.
TIME_LAYOUT = "yyyy-MM-dd HH:mm:ss"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc_time(text: str | Column) -> Column:
    """Timestamp of a ``yyyy-MM-dd HH:mm:ss`` wall-clock text read in UTC.

    Any other text (blank, padded, other layout, impossible date such as
    30 February, zero date) gives NULL, whatever the session time zone.
    """
    return F.try_to_timestamp(F.concat(_col(text), F.lit(" +0000")),
                              F.lit(TIME_LAYOUT + " Z"))


def is_valid_time(text: str | Column) -> Column:
    """True when the text is NULL or a real time in the exact raw layout."""
    c = _col(text)
    return c.isNull() | parse_utc_time(c).isNotNull()


def calendar_day(text: str | Column) -> Column:
    """Calendar day of a valid raw time text; NULL when it is not valid.

    Taken from the text itself so the day never shifts with the session zone.
    """
    c = _col(text)
    return F.when(parse_utc_time(c).isNotNull(), F.to_date(F.substring(c, 1, 10)))


def year_month(day: str | Column) -> Column:
    """``yyyy-MM`` label of a date; NULL for NULL."""
    return F.date_format(_col(day), "yyyy-MM")


def month_index(label: str | Column) -> Column:
    """Months since year 0 of a ``yyyy-MM`` label, for month arithmetic."""
    c = _col(label)
    return F.substring(c, 1, 4).cast("int") * 12 + F.substring(c, 6, 2).cast("int") - 1


def utc_day_number(ts: str | Column) -> Column:
    """Days since 1970-01-01 of a timestamp's UTC calendar day."""
    return F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int")


def utc_hour(ts: str | Column) -> Column:
    """Hour of day (0-23) of a timestamp on the UTC clock."""
    return F.floor(F.pmod(F.unix_seconds(_col(ts)), F.lit(86400)) / 3600).cast("int")


def utc_weekday(ts: str | Column) -> Column:
    """ISO weekday (1 Monday ... 7 Sunday) of a timestamp's UTC calendar day."""
    return (F.pmod(utc_day_number(ts) + 3, F.lit(7)) + 1).cast("int")
