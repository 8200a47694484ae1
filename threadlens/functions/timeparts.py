"""Calendar parts and epoch conversions (UTC session time zone assumed)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CALENDAR_PARTS = {
    "year": F.year,
    "month": F.month,
    "day_month": F.dayofmonth,
    "day_week": F.dayofweek,  # Sunday = 1 ... Saturday = 7
    "hour": F.hour,
}


def calendar_part(ts: Column | str, part: str) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return CALENDAR_PARTS[part](c)


def epoch_to_timestamp(epoch: Column | str) -> Column:
    """Epoch seconds (any numeric) to a timestamp, fraction dropped; invalid -> null."""
    c = F.col(epoch) if isinstance(epoch, str) else epoch
    return F.timestamp_seconds(c.try_cast("double").try_cast("long"))


def epoch_seconds(ts: Column | str) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_seconds(c)
