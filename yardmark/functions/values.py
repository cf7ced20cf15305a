"""Helpers for rounding, timestamps and null checks."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMALS = 6


def round_for_comparison(value: Column | str) -> Column:
    """Round off floating-point error caused by summation order, so equal totals compare equal."""
    return F.round(value, DECIMALS)


def total(value: Column | str) -> Column:
    """Return the rounded sum of the non-null values, or null if there are none."""
    return round_for_comparison(F.sum(value))


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this predicate is pushed down to the Parquet scan."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def time_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal independent of the session time zone. Aware datetimes are converted to UTC."""
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(timezone.utc).replace(tzinfo=None)
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)
