"""Visits of devices to the app, how far they get, and which devices return."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from martflow.functions import clock
from martflow.operators import scan
from martflow.sources.applog import parse_app_log

GAP_MINUTES = 30
PURCHASE_STEPS = ("good_detail", "cart", "trade", "payment")
_CHUNK_MS = 1 << 24  # a busy device's logs are scanned in ranges of about five hours


def numbered_logs(raw: DataFrame, gap_minutes: float = GAP_MINUTES, more: tuple[str, ...] = ()) -> DataFrame:
    """Launch and page logs with the number of their device's visit: ``(mid, visit_no, ts,
    msg_offset, is_start, page_id)`` and ``more`` fields of the log. Uploads of one body
    count once.

    A launch starts a visit, and so does a page after more than ``gap_minutes`` without
    logs. Both the time of the previous log and the running number come from chunked
    scans, so a device that sends a tenth of all logs is spread over many tasks.
    """
    logs = (parse_app_log(raw, keep=("msg_offset", "body")).where("ok AND (is_start OR page_id IS NOT NULL)")
            .groupBy(F.sha2("body", 256).alias("upload"))
            .agg(F.min("msg_offset").alias("msg_offset"), F.any_value(F.struct("mid", "ts", "is_start", "page_id", *more)).alias("r"))
            .select("msg_offset", "r.*"))
    order = ["ts", "msg_offset"]
    logs = scan.previous_value(logs, ["mid"], order, "ts", "_previous", "ts", _CHUNK_MS)
    starts = (F.col("is_start") | F.col("_previous").isNull()
              | (F.col("ts") - F.col("_previous") > int(gap_minutes * 60_000)))
    logs = logs.withColumn("_starts", starts.cast("long"))
    return scan.running_sum(logs, ["mid"], order, "_starts", "visit_no", "ts", _CHUNK_MS).drop("_starts", "_previous")


def visits(logs: DataFrame, zone: str = "UTC") -> DataFrame:
    """One row per visit of :func:`numbered_logs`, by the day it started."""
    place = F.struct("ts", "msg_offset")
    page = F.when(~F.col("is_start"), place)
    rows = logs.groupBy("mid", "visit_no").agg(
        F.min_by("is_start", place).alias("launched"), F.min("ts").alias("started_at"),
        F.count_if(~F.col("is_start")).alias("pages"), F.min_by("page_id", page).alias("entry_page"),
        F.max_by("page_id", page).alias("exit_page"), (F.max("ts") - F.min("ts")).alias("duration_ms"))
    day = clock.day_text(clock.wall_clock_from_millis(F.col("started_at"), zone))
    return rows.select("mid", "visit_no", "launched", day.alias("dt"), "started_at", "pages", "entry_page",
                       "exit_page", "duration_ms")


def conversion_by_day(logs: DataFrame, steps: tuple[str, ...] = PURCHASE_STEPS, zone: str = "UTC") -> DataFrame:
    """``(dt, step_no, page_id, visits, rate)``: how many of a day's visits see the pages of
    the first steps in this order, whatever lies between.

    Each step takes the earliest view of its page after the one that the step before
    has found, as a minimum per visit, so no visit's pages have to be gathered.
    """
    visit = ["mid", "visit_no"]
    days = visits(logs, zone).select(*visit, "dt")
    views = logs.where(~F.col("is_start")).select(*visit, "page_id", F.struct("ts", "msg_offset").alias("place"))
    reached, found = None, None
    for number, page in enumerate(steps, 1):
        seen = views.where(F.col("page_id") == page)
        if found is not None:
            seen = seen.join(found, visit).where(F.col("place") > F.col("after"))
        found = seen.groupBy(*visit).agg(F.min("place").alias("after"))
        step = found.select(*visit, F.lit(number).alias("step_no"))
        reached = step if reached is None else reached.union(step)
    counts = reached.join(days, visit).groupBy("dt", "step_no").agg(F.count(F.lit(1)).alias("visits"))
    grid = (days.groupBy("dt").agg(F.count(F.lit(1)).alias("all"))
            .select("dt", "all", F.posexplode(F.lit(list(steps))).alias("pos", "page_id"))
            .select("dt", "all", (F.col("pos") + 1).alias("step_no"), "page_id"))
    return (grid.join(counts, (grid["dt"].eqNullSafe(counts["dt"])) & (grid["step_no"] == counts["step_no"]), "left")
            .select(grid["dt"], grid["step_no"], "page_id", F.coalesce("visits", F.lit(0).cast("long")).alias("visits"),
                    (F.coalesce("visits", F.lit(0)) / F.col("all")).alias("rate")))


def retention(devices: DataFrame) -> DataFrame:
    """``(first_dt, day_no, devices, cohort, rate)`` from daily device rows ``(dt, mid)``: of
    the devices first seen on a day, how many are active so many days later."""
    seen = (devices.groupBy("mid").agg(F.min("dt").alias("first_dt"), F.collect_set("dt").alias("days"))
            .select("first_dt", F.explode("days").alias("dt")))
    day_no = F.date_diff(F.to_date("dt"), F.to_date("first_dt"))
    active = seen.groupBy("first_dt", day_no.alias("day_no")).agg(F.count(F.lit(1)).alias("devices"))
    cohort = F.max(F.when(F.col("day_no") == 0, F.col("devices"))).over(Window.partitionBy("first_dt"))
    return active.withColumn("cohort", cohort).withColumn("rate", F.col("devices") / F.col("cohort"))
