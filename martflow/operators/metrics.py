"""Order dashboard figures over the wide order table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions import clock

MONEY = "decimal(18,2)"


def _money_sum(col: str = "final_detail_amount"):
    return F.coalesce(F.sum(col), F.lit(0)).cast(MONEY)


def amount_total(wide: DataFrame, day: str) -> DataFrame:
    """``(dt, sum_amount)`` for one day; 0.00 when there are no rows."""
    return (wide.where(F.col("dt") == day).agg(_money_sum().alias("sum_amount"))
            .select(F.lit(day).alias("dt"), "sum_amount"))


def amount_by_hour(wide: DataFrame, day: str) -> DataFrame:
    """``(hrm, am)``: the day's amount by integer hour of order creation (UTC)."""
    hour = F.hour(clock.wall_clock_of_instant(F.col("create_time")))
    return (wide.where(F.col("dt") == day).groupBy(hour.cast("int").alias("hrm"))
            .agg(_money_sum().alias("am")))


def amount_by_province_day(wide: DataFrame) -> DataFrame:
    return wide.groupBy("dt", "province_name").agg(
        _money_sum().alias("amount"), F.count_distinct("order_id").alias("orders"))


def amount_by_category_day(wide: DataFrame) -> DataFrame:
    return wide.groupBy("dt", "category3_id").agg(
        F.max("category3_name").alias("category3_name"), _money_sum().alias("amount"),
        F.coalesce(F.sum("sku_num"), F.lit(0)).cast("bigint").alias("units"),
        F.count(F.lit(1)).alias("lines"))


def amount_by_age_gender(wide: DataFrame) -> DataFrame:
    return wide.groupBy("dt", "user_age_group", "user_gender").agg(
        _money_sum().alias("amount"), F.count_distinct("order_id").alias("orders"))


def new_buyers_by_day(flagged_orders: DataFrame) -> DataFrame:
    """``(dt, new_buyers, orders)`` per creation day of the flagged orders."""
    return (flagged_orders.where(F.col("create_date").isNotNull())
            .groupBy(F.col("create_date").alias("dt"))
            .agg(F.count_if(F.col("if_first_order") == "1").alias("new_buyers"),
                 F.count(F.lit(1)).alias("orders")))
