"""Normalization of ledger keys and enum columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_key(c="month_year") -> Column:
    """Month key with trailing spaces removed (months arrive as 'YYYY-MM' or 'YYYY-MM ')."""
    return F.rtrim(_col(c))


def norm_enum(c) -> Column:
    """Enum value lower-cased with trailing spaces removed; NULL stays NULL."""
    return F.lower(F.rtrim(_col(c)))


def status_is(value: str, c="status") -> Column:
    """True when the status equals ``value`` ignoring case and trailing spaces; NULL never matches."""
    return F.coalesce(norm_enum(c) == F.lit(value), F.lit(False))


def valid_month(c) -> Column:
    """True when ``c`` (already trimmed) is 'YYYY-MM' with month 01..12."""
    return F.coalesce(_col(c).rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])\z"), F.lit(False))


def month_index(c) -> Column:
    """Months since year 0 for a valid 'YYYY-MM' key, for consecutive-month arithmetic."""
    col = _col(c)
    return F.substring(col, 1, 4).cast("int") * 12 + F.substring(col, 6, 2).cast("int") - 1


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))
