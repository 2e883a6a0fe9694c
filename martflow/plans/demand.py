"""What customers look at and put in their carts, by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions import clock
from martflow.functions import json as J
from martflow.sources.applog import parse_app_log
from martflow.sources.cdc import parse_single_row_envelope
from martflow.sources.tables import read_table


def page_views(logs: DataFrame, zone: str = "UTC") -> DataFrame:
    """``(dt, page_id, views, devices, during_time)`` of the page logs, by their own day.

    Uploads of the same body count once. Time on a page that is missing or not a whole
    number counts as none.
    """
    pages = (parse_app_log(logs, keep=("body",)).where("ok AND NOT is_start AND page_id IS NOT NULL")
             .select("mid", "ts", "page_id", F.xxhash64("body").alias("upload"),
                     J.integer(J.json_object(F.col("body")), "$.page.during_time").alias("during_time"))
             .distinct())
    day = clock.day_text(clock.wall_clock_from_millis(F.col("ts"), zone))
    return pages.groupBy(day.alias("dt"), "page_id").agg(
        F.count(F.lit(1)).alias("views"), F.count_distinct("mid").alias("devices"),
        F.sum(F.coalesce("during_time", F.lit(0))).cast("bigint").alias("during_time"))


def cart_adds(changes: DataFrame) -> DataFrame:
    """``(dt, sku_id, adds, units, customers)`` of the cart rows inserted each day.

    Each cart row counts once however often its message was delivered; later updates and
    deletes take nothing back. Rows without a readable day or a product keep groups of
    their own.
    """
    rows = parse_single_row_envelope(changes).where(
        F.col("ok") & (F.col("tab") == "cart_info") & (F.col("op") == "insert") & F.col("data_kind").startswith("OBJECT"))
    made = J.field(F.col("data"), "$.create_time")
    carts = rows.select(
        J.integer(F.col("data"), "$.id").alias("id"), J.integer(F.col("data"), "$.sku_id").alias("sku_id"),
        J.integer(F.col("data"), "$.sku_num").alias("sku_num"), J.integer(F.col("data"), "$.user_id").alias("user_id"),
        F.when(clock.shop_time(made).isNotNull(), F.substring(made, 1, 10)).alias("dt")
    ).where("id IS NOT NULL").dropDuplicates(["id"])
    return carts.groupBy("dt", "sku_id").agg(
        F.count(F.lit(1)).alias("adds"), F.sum(F.coalesce("sku_num", F.lit(0))).cast("bigint").alias("units"),
        F.count_distinct("user_id").alias("customers"))


def page_views_by_page_day(spark: SparkSession, folder: str, zone: str = "UTC") -> DataFrame:
    return page_views(read_table(spark, folder, "app_log"), zone)


def cart_adds_by_sku_day(spark: SparkSession, folder: str) -> DataFrame:
    return cart_adds(read_table(spark, folder, "maxwell_log"))
