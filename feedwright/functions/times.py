"""Arithmetic on ``TIMESTAMP_NTZ`` values.

``date_trunc``, ``unix_micros`` and ``timestampdiff`` first convert to the session time zone, which shifts timestamps
that fall in a daylight saving gap. These expressions give the same result in every time zone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal."""
    return F.expr(f"TIMESTAMP_NTZ '{timestamp:%Y-%m-%d %H:%M:%S.%f}'")


def epoch_micros(column: str) -> Column:
    """Return the number of microseconds since 1970-01-01 00:00:00."""
    seconds = f"CAST({column} - TIMESTAMP_NTZ '1970-01-01 00:00:00' AS DECIMAL(18, 6))"
    return F.expr(f"CAST({seconds} * 1000000 AS BIGINT)")


def truncate_to_hour(column: str) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return F.expr(
        f"CAST(CAST({column} AS DATE) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour({column}))"
    )


def truncate_to_month(column: str) -> Column:
    """Return the first day of the timestamp's month as a date."""
    return F.expr(f"trunc(CAST({column} AS DATE), 'month')")
