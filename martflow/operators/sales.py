"""What sells: best products of a time window, products bought together, and what the
streamed order table lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def in_windows(lines: DataFrame, length_minutes: int = 60, slide_minutes: int = 10) -> DataFrame:
    """Lines once per window that holds their ``create_time``, with its ``window_end``."""
    window = F.window("create_time", f"{length_minutes} minutes", f"{slide_minutes} minutes")
    return lines.select("*", window.alias("w")).withColumn("window_end", F.col("w.end")).drop("w")


def bestsellers(sold: DataFrame, best: int = 10) -> DataFrame:
    """``(window_end, rank, sku_id, units)``: the products with most units per window."""
    units = sold.groupBy("window_end", "sku_id").agg(F.coalesce(F.sum("sku_num"), F.lit(0)).alias("units"))
    order = Window.partitionBy("window_end").orderBy(F.desc("units"), "sku_id")
    return (units.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
            .select("window_end", "rank", "sku_id", "units"))


def bought_together(lines: DataFrame) -> DataFrame:
    """``(sku_id, other_sku_id, orders, sku_orders, other_orders, lift)`` for products that
    share an order. A product counts once per order, so repeated lines make no pairs."""
    held = lines.where("order_id is not null and sku_id is not null").select("order_id", "sku_id").distinct()
    total = held.agg(F.count_distinct("order_id")).first()[0]
    each = held.groupBy("sku_id").agg(F.count(F.lit(1)).alias("n"))
    other = held.select("order_id", F.col("sku_id").alias("other_sku_id"))
    pairs = (held.join(other, "order_id").where("sku_id < other_sku_id")
             .groupBy("sku_id", "other_sku_id").agg(F.count(F.lit(1)).alias("orders")))
    pairs = (pairs.join(each.withColumnRenamed("n", "sku_orders"), "sku_id")
             .join(each.select(F.col("sku_id").alias("other_sku_id"), F.col("n").alias("other_orders")), "other_sku_id"))
    lift = F.col("orders") * F.lit(float(total)) / (F.col("sku_orders").cast("double") * F.col("other_orders"))
    return pairs.select("sku_id", "other_sku_id", "orders", "sku_orders", "other_orders", lift.alias("lift"))


def gap_by_day(full: DataFrame, streamed: DataFrame) -> DataFrame:
    """Per day of the ``full`` order table: its lines and amount, and which of them the
    ``streamed`` one lacks or has with another amount."""
    money = "decimal(18,2)"
    there = streamed.select("order_detail_id", F.col("final_detail_amount").alias("held"), F.lit(True).alias("there"))
    both = full.select("dt", "order_detail_id", "final_detail_amount").join(there, "order_detail_id", "left")
    amount = F.coalesce(F.sum("final_detail_amount"), F.lit(0))
    return both.groupBy("dt").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("there").isNull()).alias("missing_lines"),
        F.count_if(F.col("there") & ~F.col("held").eqNullSafe(F.col("final_detail_amount"))).alias("changed_lines"),
        amount.cast(money).alias("amount"), (amount - F.coalesce(F.sum("held"), F.lit(0))).cast(money).alias("missing_amount"))
