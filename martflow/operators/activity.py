"""Device activity: routing raw logs, flattening launches, first launch per day
and the daily/hourly active-device figures built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions import clock
from martflow.functions import json as J
from martflow.sources.applog import launch_logs

STARTUP_TOPIC = "startup"
EVENT_TOPIC = "event"
QUARANTINE_TOPIC = "quarantine"

DAILY_DEVICE_COLUMNS = ["dt", "mid", "uid", "ar", "ch", "vc", "hr", "mi", "ts"]


def route_app_log(raw: DataFrame, zone: str = "UTC") -> DataFrame:
    """``(msg_offset, topic, dt, body)``: launch logs to ``startup``, other JSON
    objects to ``event``, anything else to ``quarantine``; ``dt`` is the day of
    receipt (``arrived_at`` in ``zone``), the archive partition. Body unchanged."""
    v = J.json_object(F.col("body"))
    start = J.field(v, "$.start")
    topic = (F.when(v.isNull(), F.lit(QUARANTINE_TOPIC))
             .when(start.isNotNull() & (start != ""), F.lit(STARTUP_TOPIC))
             .otherwise(F.lit(EVENT_TOPIC)))
    dt = clock.day_text(clock.wall_clock_of_instant(F.col("arrived_at"), zone))
    return raw.select("msg_offset", topic.alias("topic"), dt.alias("dt"), "body")


def with_time_parts(df: DataFrame, zone: str = "UTC") -> DataFrame:
    """Add ``dt`` (yyyy-MM-dd), ``hr`` (HH), ``mi`` (mm) of epoch-ms ``ts`` in ``zone``."""
    wall = clock.wall_clock_from_millis(F.col("ts"), zone)
    return df.select("*", clock.day_text(wall).alias("dt"), clock.hour_text(wall).alias("hr"),
                     clock.minute_text(wall).alias("mi"))


def flatten_launches(raw: DataFrame, zone: str = "UTC") -> DataFrame:
    """One flat record per usable launch log (redelivered copies kept)."""
    launches = with_time_parts(launch_logs(raw), zone)
    return launches.select("msg_offset", "mid", "uid", "ar", "ch", "vc", "dt", "hr", "mi", "ts")


def first_launch_per_day(launches: DataFrame) -> DataFrame:
    """One row per ``(dt, mid)``: the launch with the smallest ``(ts, msg_offset)``.

    ``min_by`` is a declarative aggregate, so each task combines its rows before
    the shuffle; a device that sends a large share of all logs costs one partial
    row per task, not a hot partition.
    """
    first = F.min_by(F.struct("uid", "ar", "ch", "vc", "hr", "mi", "ts"),
                     F.struct("ts", "msg_offset"))
    return (launches.groupBy("dt", "mid").agg(first.alias("f"))
            .select("dt", "mid", "f.uid", "f.ar", "f.ch", "f.vc", "f.hr", "f.mi", "f.ts"))


def daily_devices(raw: DataFrame, zone: str = "UTC",
                  late_limit_hours: float | None = None) -> DataFrame:
    """Daily device rows from raw app logs.

    With ``late_limit_hours`` a log counts only when it arrived at most that long
    after its ``ts`` (the streaming job's rule); ``None`` counts every log.
    """
    launches = with_time_parts(launch_logs(raw, keep=("msg_offset", "arrived_at")), zone)
    if late_limit_hours is not None:
        limit_ms = int(late_limit_hours * 3600 * 1000)
        launches = launches.where(F.unix_millis("arrived_at") - F.col("ts") <= F.lit(limit_ms))
    return first_launch_per_day(launches)


def dau_total(devices: DataFrame, day: str) -> DataFrame:
    """``(dt, dau)``: devices active on ``day``; a single row, 0 when none."""
    n = devices.where(F.col("dt") == day).agg(F.count(F.lit(1)).alias("dau"))
    return n.select(F.lit(day).alias("dt"), F.col("dau").cast("bigint"))


def dau_by_hour(devices: DataFrame, day: str) -> DataFrame:
    """``(hr, dau)``: devices of ``day`` by hour of their first launch."""
    return (devices.where(F.col("dt") == day).groupBy("hr")
            .agg(F.count(F.lit(1)).alias("dau")))


def dau_hour_vs_yesterday(devices: DataFrame, day: str, metric: str = "dau") -> DataFrame:
    """``(hr, today, yesterday)`` over one scan of the two days; no rows unless
    ``metric`` is ``dau``. An invalid ``day`` raises ValueError."""
    import datetime as _dt

    try:
        today = _dt.date.fromisoformat(day)
        if len(day) != 10:
            raise ValueError
    except ValueError as exc:
        raise ValueError(f"not a yyyy-MM-dd date: {day!r}") from exc
    yesterday = (today - _dt.timedelta(days=1)).isoformat()
    two_days = devices.where(F.col("dt").isin(day, yesterday))
    if metric != "dau":
        two_days = two_days.where(F.lit(False))
    return two_days.groupBy("hr").agg(
        F.count_if(F.col("dt") == day).alias("today"),
        F.count_if(F.col("dt") == yesterday).alias("yesterday"))


def first_seen_day(devices: DataFrame) -> DataFrame:
    """``(mid, first_dt)``: each device's earliest active day."""
    return devices.groupBy("mid").agg(F.min("dt").alias("first_dt"))


def new_devices_by_day(devices: DataFrame) -> DataFrame:
    """``(dt, new_devices)``: devices whose first active day it is."""
    return (first_seen_day(devices).groupBy(F.col("first_dt").alias("dt"))
            .agg(F.count(F.lit(1)).alias("new_devices")))


def realtime_totals(devices: DataFrame, day: str) -> DataFrame:
    """Two labelled figures for ``day``: active devices and new devices."""
    per_device = devices.groupBy("mid").agg(
        F.min("dt").alias("first_dt"), F.max((F.col("dt") == day).cast("int")).alias("active"))
    totals = per_device.agg(
        F.coalesce(F.sum("active"), F.lit(0)).cast("bigint").alias("dau"),
        F.count_if(F.col("first_dt") == day).cast("bigint").alias("new_mid"))
    return totals.select(F.inline(F.array(
        F.struct(F.lit("dau").alias("id"), F.lit("Active devices").alias("name"),
                 F.col("dau").alias("value")),
        F.struct(F.lit("new_mid").alias("id"), F.lit("New devices").alias("name"),
                 F.col("new_mid").alias("value")))))


def dau_by_attribute(devices: DataFrame, attribute: str) -> DataFrame:
    """``(dt, attribute, dau)``; a null attribute forms its own group."""
    return devices.groupBy("dt", attribute).agg(F.count(F.lit(1)).alias("dau"))


def dau_by_province(devices: DataFrame, provinces: DataFrame) -> DataFrame:
    """``(dt, province_id, province_name, dau)`` matching ``ar`` to the
    province's area code (smallest id on a shared code); unmatched devices form
    the group with both null.

    ``provinces`` is the current province dimension ``(id, name, area_code)``;
    device rows are counted per day and area code first, so the join is small on
    both sides.
    """
    by_code = (provinces.where(F.col("area_code").isNotNull())
               .groupBy("area_code")
               .agg(F.min_by(F.struct(F.col("id").alias("province_id"),
                                      F.col("name").alias("province_name")),
                             F.col("id")).alias("p"))
               .select("area_code", "p.province_id", "p.province_name"))
    counts = devices.groupBy("dt", "ar").agg(F.count(F.lit(1)).alias("n"))
    joined = counts.join(by_code, counts["ar"] == by_code["area_code"], "left")
    return joined.groupBy("dt", "province_id", "province_name").agg(F.sum("n").alias("dau"))


def approx_distinct_devices_by_day(raw: DataFrame, zone: str = "UTC",
                                   relative_sd: float = 0.01) -> DataFrame:
    """``(dt, dau_estimate)`` by HyperLogLog++ (``approx_count_distinct``):
    a fixed-size sketch per day and task, merged after the shuffle."""
    launches = with_time_parts(launch_logs(raw), zone)
    return launches.groupBy("dt").agg(
        F.approx_count_distinct("mid", rsd=relative_sd).cast("double").alias("dau_estimate"))
