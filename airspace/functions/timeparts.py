"""UTC calendar buckets that do not depend on the session time zone.

``date_trunc`` and ``to_date`` follow ``spark.sql.session.timeZone``; the
tables store UTC instants and every report is defined in UTC, so the buckets
are computed from epoch microseconds instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MINUTE_US = 60 * 1_000_000
_HOUR_US = 60 * _MINUTE_US


def _floor_us(c: Column, step: int) -> Column:
    us = F.unix_micros(c)
    return F.timestamp_micros(us - F.pmod(us, F.lit(step)))


def utc_minute(c) -> Column:
    """The instant truncated to its UTC minute."""
    return _floor_us(F.col(c) if isinstance(c, str) else c, _MINUTE_US)


def utc_hour(c) -> Column:
    """The instant truncated to its UTC hour."""
    return _floor_us(F.col(c) if isinstance(c, str) else c, _HOUR_US)


def utc_day(c) -> Column:
    """The UTC calendar date of the instant."""
    c = F.col(c) if isinstance(c, str) else c
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400 * 1_000_000)).cast("int"))


def seconds_between(later, earlier) -> Column:
    """Seconds from ``earlier`` to ``later`` as a double, to the microsecond."""
    later = F.col(later) if isinstance(later, str) else later
    earlier = F.col(earlier) if isinstance(earlier, str) else earlier
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
