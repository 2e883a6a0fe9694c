"""Number-to-text rules shared by the text sinks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def double_text(x: Column) -> Column:
    """Shortest decimal text that reads back as the same double, with at least one
    digit after the point and no exponent (30.0, 35.8, -0.5, 0.0001)."""
    plain = x.cast("string")
    # Spark prints the shortest round-trip digits, but large and small numbers as d.dddEn:
    # move the point by n places.
    part = [F.regexp_extract(plain, r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$", i) for i in (1, 2, 3, 4)]
    sign, first, places = part[0], part[1], part[3].try_cast("int")
    rest = F.regexp_replace(part[2], "0+$", "")
    length = F.greatest(F.length(rest), places)
    digits = F.concat(rest, F.repeat(F.lit("0"), length - F.length(rest)))
    fraction = F.substring(digits, places + 1, F.length(digits))
    large = F.concat(sign, first, F.substring(digits, F.lit(1), places), F.lit("."),
                     F.when(fraction == "", F.lit("0")).otherwise(fraction))
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -places - 1), first, rest)
    return F.when(~plain.contains("E"), plain).when(places > 0, large).otherwise(small)


def sensor_reading_text(id_: Column, ts: Column, temperature: Column) -> Column:
    """``SensorReading(id,ts,temperature)``: the text form of one reading."""
    return F.concat(F.lit("SensorReading("), id_, F.lit(","), ts.cast("string"),
                    F.lit(","), double_text(temperature), F.lit(")"))
