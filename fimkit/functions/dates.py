"""Calendar days in UTC, whatever time zone the session shows times in."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(time: str | Column) -> Column:
    """The UTC day of a timestamp (null for null)."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))
