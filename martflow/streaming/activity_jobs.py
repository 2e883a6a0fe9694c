"""Stream jobs over the app log: routing/archiving and the daily first-launch table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.operators import activity as A
from martflow.streaming import runner
from martflow.streaming.sinks import (compact_keyed_store, read_batches, read_keyed_rows,
                                      write_batch)
from martflow.sources.tables import stream_table

ROUTED_SCHEMA = "msg_offset bigint, dt string, body string"
DAILY_SCHEMA = ("mid string, uid string, ar string, ch string, vc string, hr string, "
                "mi string, ts bigint, msg_offset bigint, dt string")


def run_applog_router(spark: SparkSession, source: str, out: str, checkpoint: str,
                      zone: str = "UTC", available_now: bool = True,
                      max_files_per_trigger: int | None = None):
    """Route raw logs to the launch/page topic outputs, quarantine what is not a
    JSON object and archive every raw body verbatim by day of receipt.

    Outputs under ``out``: ``topics/topic=<startup|event>/``,
    ``quarantine/`` and ``archive/dt=<day>/``, all written per micro-batch.
    """
    stream = stream_table(spark, source, "app_log", max_files_per_trigger)

    def sink(df: DataFrame, batch_id: int) -> None:
        # Routed once for all three outputs.
        routed = A.route_app_log(df, zone).persist()
        try:
            known = F.col("topic") != A.QUARANTINE_TOPIC
            write_batch(routed.where(known), batch_id, f"{out}/topics", ["topic"])
            write_batch(routed.where(~known).drop("topic"), batch_id, f"{out}/quarantine")
            write_batch(routed.drop("topic"), batch_id, f"{out}/archive", ["dt"])
        finally:
            routed.unpersist()

    if available_now:
        return runner.run_available(stream, checkpoint, sink, "applog_router",
                                    spread_key="msg_offset")
    return runner.start(stream, checkpoint, sink, "applog_router", spread_key="msg_offset")


def read_routed(spark: SparkSession, out: str) -> DataFrame:
    """``(msg_offset, topic, dt, body)`` of everything the router wrote."""
    topics = read_batches(spark, f"{out}/topics", f"{ROUTED_SCHEMA}, topic string")
    quarantine = read_batches(spark, f"{out}/quarantine", ROUTED_SCHEMA).withColumn(
        "topic", F.lit(A.QUARANTINE_TOPIC))
    return topics.unionByName(quarantine).select("msg_offset", "topic", "dt", "body")


def read_archive(spark: SparkSession, out: str, day: str | None = None) -> DataFrame:
    """Archived raw bodies; with ``day`` only that day's folder is read."""
    a = read_batches(spark, f"{out}/archive", ROUTED_SCHEMA)
    return a if day is None else a.where(F.col("dt") == day)


def run_daily_devices(spark: SparkSession, source: str, table: str, checkpoint: str,
                      zone: str = "UTC", late_limit_hours: float = 48,
                      available_now: bool = True, max_files_per_trigger: int | None = None):
    """Keep each device's first launch per event day in a table partitioned by day.

    A micro-batch reduces its launch logs to one candidate per ``(dt, mid)``
    and writes them into its own batch partition under the day's folder; the
    table's row for a key is the smallest ``(ts, msg_offset)`` among the
    candidates. Taking a minimum is order-free and idempotent, so the table does
    not depend on batch boundaries, replays or restarts, and no device set has
    to live in the state store.
    """
    stream = stream_table(spark, source, "app_log", max_files_per_trigger)

    def sink(df: DataFrame, batch_id: int) -> None:
        launches = A.with_time_parts(
            A.launch_logs(df, keep=("msg_offset", "arrived_at")), zone)
        limit_ms = int(late_limit_hours * 3600 * 1000)
        counted = launches.where(F.unix_millis("arrived_at") - F.col("ts") <= F.lit(limit_ms))
        first = F.min_by(F.struct("uid", "ar", "ch", "vc", "hr", "mi", "ts", "msg_offset"),
                         F.struct("ts", "msg_offset"))
        cand = (counted.groupBy("dt", "mid").agg(first.alias("f"))
                .select("mid", "f.uid", "f.ar", "f.ch", "f.vc", "f.hr", "f.mi", "f.ts",
                        "f.msg_offset", "dt"))
        write_batch(cand, batch_id, table, ["dt"])

    if available_now:
        return runner.run_available(stream, checkpoint, sink, "daily_devices",
                                    spread_key="msg_offset")
    return runner.start(stream, checkpoint, sink, "daily_devices", spread_key="msg_offset")


def _reduce_candidates(rows: DataFrame) -> DataFrame:
    first = F.min_by(F.struct("uid", "ar", "ch", "vc", "hr", "mi", "ts", "msg_offset"),
                     F.struct("ts", "msg_offset"))
    return (rows.groupBy("dt", "mid").agg(first.alias("f"))
            .select("mid", "f.uid", "f.ar", "f.ch", "f.vc", "f.hr", "f.mi", "f.ts",
                    "f.msg_offset", "dt"))


def read_daily_devices(spark: SparkSession, table: str, day: str | None = None) -> DataFrame:
    """Current daily first-launch rows; ``day`` prunes to one ``dt`` folder."""
    rows = read_keyed_rows(spark, table, DAILY_SCHEMA)
    if day is not None:
        rows = rows.where(F.col("dt") == day)
    return A.first_launch_per_day(rows).select(*A.DAILY_DEVICE_COLUMNS)


def compact_daily_devices(spark: SparkSession, table: str, upto: int) -> None:
    """Fold the table's batches up to ``upto`` into one row per day and device."""
    compact_keyed_store(spark, table, DAILY_SCHEMA, _reduce_candidates, upto)
