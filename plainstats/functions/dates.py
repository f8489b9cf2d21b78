"""Calendar expressions in UTC, whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_US = 86_400_000_000


def monday(time: str | Column) -> Column:
    """The Monday of the week that ``time`` falls into, in days since 1970-01-01 (a Thursday)."""
    days = F.floor(F.unix_micros(F.col(time) if isinstance(time, str) else time) / F.lit(_DAY_US)).cast("bigint")
    return days - F.pmod(days + 3, F.lit(7))
