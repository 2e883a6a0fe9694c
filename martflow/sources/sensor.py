"""Sensor readings: ``id,epoch_seconds,temperature`` CSV text lines -> typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.operators.barrier import compute_once

READING_COLUMNS = ["line_no", "id", "ts", "temperature"]

# A number as the reading format allows it: optional minus, digits, optional fraction.
_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"
_DIGITS = r"^[0-9]+\z"


def parse_sensor_lines(raw: DataFrame, keep: tuple[str, ...] = ("line_no",)) -> DataFrame:
    """``keep + (id, ts, temperature, ok)`` for every line.

    A line is valid when, split on ``,``, it has at least three fields (later ones
    are ignored), a non-empty id, an all-digit epoch second that fits a bigint and
    a finite decimal temperature. Fields are not trimmed. Invalid lines get null
    values and ``ok`` false.
    """
    parts = F.split(F.col("line"), ",", -1)
    id_, ts_text, t_text = F.get(parts, 0), F.get(parts, 1), F.get(parts, 2)
    ts = F.when(ts_text.rlike(_DIGITS), ts_text.try_cast("bigint"))
    temp = F.when(t_text.rlike(_DECIMAL), t_text.try_cast("double"))
    ok = ((F.size(parts) >= 3) & (F.length(id_) > 0) & ts.isNotNull() & temp.isNotNull()
          & ~F.isnan(temp) & (F.abs(temp) != F.lit(float("inf"))))
    ok = F.coalesce(ok, F.lit(False))
    staged = raw.select(*keep, "line", id_.alias("_id"), ts.alias("_ts"), temp.alias("_t"),
                        ok.alias("ok"))
    return compute_once(staged.select(
        *keep, "line",
        F.when(F.col("ok"), F.col("_id")).alias("id"),
        F.when(F.col("ok"), F.col("_ts")).alias("ts"),
        F.when(F.col("ok"), F.col("_t")).alias("temperature"),
        "ok"))


def valid_readings(raw: DataFrame) -> DataFrame:
    """``(line_no, id, ts, temperature)`` of the valid lines."""
    return parse_sensor_lines(raw).where("ok").select(*READING_COLUMNS)
