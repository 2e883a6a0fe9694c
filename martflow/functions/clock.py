"""Wall-clock helpers that do not depend on the session time zone.

Epoch values and instants are turned into TIMESTAMP_NTZ wall-clock values of an
explicit zone; shop times (zone-less text) are read as UTC instants.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _in_zone(utc_wall: Column, zone: str) -> Column:
    if zone.upper() in ("UTC", "Z", "+00:00"):
        return utc_wall
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall)


# Epoch seconds of the years 1 to 9999. Other values have no date: they give null.
_FIRST_SECOND, _LAST_SECOND = -62_135_596_800, 253_402_300_799


def instant_from_seconds(epoch_s: Column) -> Column:
    """TIMESTAMP of epoch seconds."""
    return F.when(epoch_s.between(_FIRST_SECOND, _LAST_SECOND), F.timestamp_seconds(epoch_s))


def wall_clock_from_millis(epoch_ms: Column, zone: str = "UTC") -> Column:
    """TIMESTAMP_NTZ wall clock of epoch milliseconds in ``zone``."""
    dated = epoch_ms.between(_FIRST_SECOND * 1000, _LAST_SECOND * 1000 + 999)
    return F.when(dated, _in_zone(F.timestamp_add("MILLISECOND", epoch_ms, _epoch_ntz()), zone))


def wall_clock_from_seconds(epoch_s: Column, zone: str = "UTC") -> Column:
    """TIMESTAMP_NTZ wall clock of epoch seconds in ``zone``."""
    dated = epoch_s.between(_FIRST_SECOND, _LAST_SECOND)
    return F.when(dated, _in_zone(F.timestamp_add("SECOND", epoch_s, _epoch_ntz()), zone))


def wall_clock_of_instant(instant: Column, zone: str = "UTC") -> Column:
    """TIMESTAMP_NTZ wall clock of a TIMESTAMP instant in ``zone``."""
    return _in_zone(F.timestamp_add("MICROSECOND", F.unix_micros(instant), _epoch_ntz()), zone)


# Parts of a wall clock are cut from its text form ``yyyy-MM-dd HH:mm:ss``:
# formatting a TIMESTAMP_NTZ with a pattern goes through the session zone and
# would move wall clocks that fall in a daylight-saving gap of that zone.

def day_text(wall: Column) -> Column:
    """yyyy-MM-dd of a TIMESTAMP_NTZ wall clock."""
    return F.substring(wall.cast("string"), 1, 10)


def hour_text(wall: Column) -> Column:
    """HH of a TIMESTAMP_NTZ wall clock."""
    return F.substring(wall.cast("string"), 12, 2)


def minute_text(wall: Column) -> Column:
    """mm of a TIMESTAMP_NTZ wall clock."""
    return F.substring(wall.cast("string"), 15, 2)


def hour_bucket_text(wall: Column) -> Column:
    """yyyy-MM-dd--HH of a TIMESTAMP_NTZ wall clock."""
    return F.concat(day_text(wall), F.lit("--"), hour_text(wall))


SHOP_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def shop_time(text: Column) -> Column:
    """Instant of a zone-less ``yyyy-MM-dd HH:mm:ss`` text read as UTC; null if unparsable."""
    return F.when(text.rlike(SHOP_TIME_PATTERN),
                  F.try_to_timestamp(F.concat(text, F.lit("+0000")),
                                     F.lit("yyyy-MM-dd HH:mm:ssZ")))
