"""The wide order table: orders joined to their lines, payments allocated to lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from martflow.functions.money import from_cents, half_up_quotient, to_cents

WIDE_COLUMNS = [
    "order_detail_id", "order_id", "order_status", "create_time", "user_id", "sku_id",
    "sku_price", "sku_num", "sku_name", "benefit_reduce_amount", "original_total_amount",
    "feight_fee", "final_total_amount", "final_detail_amount", "if_first_order",
    "province_name", "province_area_code", "user_age_group", "user_gender", "dt", "spu_id",
    "tm_id", "category3_id", "spu_name", "tm_name", "category3_name"]


def pair_orders_with_lines(orders: DataFrame, lines: DataFrame,
                           reach_seconds: float | None = None) -> DataFrame:
    """Inner join of lines to their order on ``order_id``; with ``reach_seconds``
    only pairs whose create times are at most that far apart (inclusive)."""
    o = orders.alias("o")
    li = lines.alias("l")
    cond = F.col("l.order_id") == F.col("o.id")
    if reach_seconds is not None:
        reach_us = int(round(reach_seconds * 1_000_000))
        diff = F.abs(F.unix_micros(F.col("l.create_time")) - F.unix_micros(F.col("o.create_time")))
        cond = cond & (diff <= F.lit(reach_us))
    return o.join(li, cond, "inner")


def order_line_kinds(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """``(order_id, order_detail_id, kind)``: matched lines, line-only rows and
    order-only rows, from one full outer join on the order id."""
    o = orders.select(F.col("id").alias("o_id"))
    li = lines.select(F.col("id").alias("order_detail_id"), F.col("order_id").alias("l_oid"))
    j = o.join(li, o["o_id"] == li["l_oid"], "full_outer")
    kind = (F.when(F.col("o_id").isNotNull() & F.col("order_detail_id").isNotNull(), "matched")
            .when(F.col("o_id").isNull(), "line_only").otherwise("order_only"))
    return j.select(F.coalesce("o_id", "l_oid").alias("order_id"), "order_detail_id",
                    kind.alias("kind"))


def allocate_payments(pairs: DataFrame) -> DataFrame:
    """Add ``final_detail_amount``: each order's amount paid split over its lines.

    Lines are taken by ascending line id. A line's share is
    ``final_total_amount * line / original_total_amount`` rounded half-up to the
    cent, exactly (integer cents). The closing line - the first at which the
    running line sum reaches ``original_total_amount`` - takes the amount paid
    minus the earlier shares, so a complete order sums exactly to what was paid.
    With a zero original total the first line takes everything.

    Needs ``order_id, order_detail_id, sku_price, sku_num, final_total_amount,
    original_total_amount``. The window is per order (a few dozen lines at most)
    and reuses the hash partitioning of the join on ``order_id``.
    """
    w = Window.partitionBy("order_id").orderBy("order_detail_id")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    x = pairs.select(
        "*",
        to_cents(F.col("sku_price") * F.col("sku_num")).alias("_line"),
        to_cents(F.col("final_total_amount")).alias("_paid"),
        to_cents(F.col("original_total_amount")).alias("_orig"))
    x = x.withColumn("_share", F.when(F.col("_orig") != 0,
                                      half_up_quotient("_paid * _line", "_orig")))
    x = (x.withColumn("_running", F.sum("_line").over(upto))
         .withColumn("_rn", F.row_number().over(w))
         .withColumn("_earlier", F.coalesce(F.sum("_share").over(before), F.lit(0))))
    x = x.withColumn("_hits", F.sum(F.when(F.col("_running") == F.col("_orig"), 1).otherwise(0))
                     .over(upto))
    closing = (F.col("_running") == F.col("_orig")) & (F.col("_hits") == 1)
    cents = (F.when(F.col("_orig") == 0,
                    F.when(F.col("_rn") == 1, F.col("_paid")).otherwise(F.lit(0)))
             .when(closing, F.col("_paid") - F.col("_earlier"))
             .otherwise(F.col("_share")))
    return (x.withColumn("final_detail_amount", from_cents(cents))
            .drop("_line", "_paid", "_orig", "_share", "_running", "_rn", "_earlier", "_hits"))


def wide_rows(enriched_orders: DataFrame, enriched_lines: DataFrame,
              reach_seconds: float | None = None) -> DataFrame:
    """The 26-column wide table from enriched orders and lines, payments allocated
    over the lines that joined."""
    o = enriched_orders.select(
        F.col("id").alias("o_id"), "order_status", F.col("create_time").alias("o_time"),
        "user_id", "benefit_reduce_amount", "original_total_amount", "feight_fee",
        "final_total_amount", "if_first_order", "province_name", "province_area_code",
        "user_age_group", "user_gender", F.col("create_date").alias("dt"))
    li = enriched_lines.select(
        F.col("id").alias("order_detail_id"), "order_id", "sku_id",
        F.col("order_price").alias("sku_price"), "sku_num", "sku_name",
        F.col("create_time").alias("l_time"), "spu_id", "tm_id", "category3_id", "spu_name",
        "tm_name", "category3_name")
    cond = li["order_id"] == o["o_id"]
    if reach_seconds is not None:
        reach_us = int(round(reach_seconds * 1_000_000))
        cond = cond & (F.abs(F.unix_micros(li["l_time"]) - F.unix_micros(o["o_time"]))
                       <= F.lit(reach_us))
    pairs = li.join(o, cond, "inner").withColumnRenamed("o_time", "create_time")
    return allocate_payments(pairs).select(*WIDE_COLUMNS)
