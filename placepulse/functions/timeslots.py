"""Observation hours of the hourly weather service."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An hour's observations are published 40 minutes after the hour.
PUBLISH_DELAY_MINUTES = 40
SERVICE_TIME_ZONE = "Asia/Seoul"


def _c(x) -> Column:
    return x if isinstance(x, Column) else F.col(x)


def published_slot(local_ts) -> tuple[Column, Column]:
    """(YYYYMMDD, HH00) of the latest published hour at a wall-clock time.

    ``local_ts`` is a TIMESTAMP_NTZ in the service's time zone; NTZ arithmetic
    makes the result independent of the session time zone.  Minute 39 still
    belongs to the previous hour, minute 40 to the current one.
    """
    shifted = F.timestamp_add("MINUTE", F.lit(-PUBLISH_DELAY_MINUTES), _c(local_ts))
    slot_date = F.date_format(shifted, "yyyyMMdd")
    slot_time = F.concat(F.lpad(F.hour(shifted).cast("string"), 2, "0"), F.lit("00"))
    return slot_date, slot_time


def service_now() -> Column:
    """Current wall-clock time in the service's time zone, as TIMESTAMP_NTZ."""
    return F.convert_timezone(None, F.lit(SERVICE_TIME_ZONE), F.localtimestamp())


def hour_of_base_time(base_time) -> Column:
    """Hour from ``HHMM`` text: the integer divided by 100, remainder dropped; NULL if not an integer."""
    x = _c(base_time).try_cast("int")
    return ((x - x % 100) / 100).cast("int")
