"""Current state of fact tables (orders, payments) from their captured changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.functions import clock
from martflow.functions import json as J
from martflow.sources.cdc import parse_single_row_envelope

# Fields read from a change of each table: name -> how to take it from the row.
FIELDS = {
    "order_info": {
        "user_id": lambda row: J.integer(row, "$.user_id"),
        "order_status": lambda row: J.field(row, "$.order_status"),
        "create_time": lambda row: clock.shop_time(J.field(row, "$.create_time")),
        "final_total_amount": lambda row: J.money(row, "$.final_total_amount"),
        "expire_time": lambda row: clock.shop_time(J.field(row, "$.expire_time")),
    },
    "payment_info": {
        "order_id": lambda row: J.integer(row, "$.order_id"),
        "total_amount": lambda row: J.money(row, "$.total_amount"),
    },
}

# When an order reached a stage: its status code from then on.
STAGES = {"paid_at": "1002", "cancelled_at": "1003", "shipped_at": "1004", "received_at": "1005",
          "returned_at": "1006"}


def _usable(ops: tuple[str, ...]) -> Column:
    return (F.col("op").isin(*ops) & F.col("data_kind").startswith("OBJECT")
            & J.integer(F.col("data"), "$.id").isNotNull())


def fact_changes(raw: DataFrame, table: str, ops: tuple[str, ...]) -> DataFrame:
    """``(id, body_key, msg_offset, op, ts, <fields>)`` of the changes to one table: one row
    per distinct body, at the smallest offset of its copies."""
    p = parse_single_row_envelope(raw, keep=("msg_offset", "body"))
    rows = p.where(F.col("ok") & (F.col("tab") == table) & _usable(ops)).select(
        J.integer(F.col("data"), "$.id").alias("id"), F.sha2("body", 256).alias("body_key"), "msg_offset", "op", "ts",
        *[take(F.col("data")).alias(name) for name, take in FIELDS[table].items()])
    return distinct_changes(rows)


def distinct_changes(changes: DataFrame) -> DataFrame:
    """Copies of a change brought together at their smallest offset."""
    others = [c for c in changes.columns if c not in ("id", "body_key", "msg_offset")]
    return (changes.groupBy("id", "body_key")
            .agg(F.min("msg_offset").alias("msg_offset"), F.any_value(F.struct(*others)).alias("r"))
            .select("id", "body_key", "msg_offset", "r.*"))


def unusable_orders(raw: DataFrame) -> DataFrame:
    """``(msg_offset, body)`` of messages that are no JSON objects and of order inserts and
    updates without a row or an integer id."""
    p = parse_single_row_envelope(raw, keep=("msg_offset", "body"))
    order = (F.col("tab") == "order_info") & F.col("op").isin("insert", "update")
    return p.where(~F.col("ok") | (order & ~F.coalesce(_usable(("insert", "update")), F.lit(False)))).select("msg_offset", "body")


def current_rows(changes: DataFrame) -> DataFrame:
    """The row of each id after its latest change by ``(ts, msg_offset)``; none after a delete."""
    fields = [c for c in changes.columns if c not in ("id", "body_key", "msg_offset", "ts")]
    latest = F.max_by(F.struct(*fields), F.struct("ts", "msg_offset"))
    return (changes.groupBy("id").agg(latest.alias("r")).select("id", "r.*").where("op <> 'delete'").drop("op"))


def order_lifecycle(changes: DataFrame) -> DataFrame:
    """One row per order: customer, status, times and price from its latest change, and when
    it first reached each stage (null if it never did)."""
    latest = F.max_by(F.struct(*FIELDS["order_info"]), F.struct("ts", "msg_offset"))
    reached = [F.min(F.when(F.col("order_status") == code, F.col("ts"))).alias(name) for name, code in STAGES.items()]
    return (changes.groupBy(F.col("id").alias("order_id")).agg(latest.alias("r"), *reached)
            .select("order_id", "r.*", *[clock.instant_from_seconds(F.col(name)).alias(name) for name in STAGES]))


def overdue(clock_ts: Column) -> Column:
    """Whether an order's deadline has passed at ``clock_ts`` (epoch seconds) without a payment
    or a cancellation in time. Paying exactly at the deadline is in time."""
    due = F.col("expire_time")
    unpaid = F.col("paid_at").isNull() | (F.col("paid_at") > due)
    return F.coalesce((due < clock.instant_from_seconds(clock_ts)) & unpaid, F.lit(False)) & ~F.coalesce(
        F.col("cancelled_at") < due, F.lit(False))


def status_funnel(orders: DataFrame) -> DataFrame:
    """``(dt, order_status, orders)`` by day of creation."""
    day = clock.day_text(clock.wall_clock_of_instant(F.col("create_time")))
    return orders.groupBy(day.alias("dt"), "order_status").agg(F.count(F.lit(1)).alias("orders"))


def reconcile_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order what was paid against what it cost, to the cent.

    Takes the current rows of both tables. Payments are summed per order before the
    join, so neither side multiplies the other; refunds count negative.
    """
    paid = (payments.where("order_id is not null").groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("payments"), F.sum("total_amount").alias("paid")))
    both = orders.select(F.col("id").alias("order_id"), "final_total_amount").join(paid, "order_id", "full_outer")
    both = both.select("order_id", "final_total_amount", F.coalesce("payments", F.lit(0).cast("long")).alias("payments"),
                       F.coalesce("paid", F.lit(0)).cast("decimal(18,2)").alias("paid_amount"))
    difference = (F.col("paid_amount") - F.col("final_total_amount")).cast("decimal(18,2)")
    status = (F.when(F.col("difference").isNull(), "unknown").when(F.col("payments") == 0, "unpaid")
              .when(F.col("difference") == 0, "match").when(F.col("difference") < 0, "short").otherwise("over"))
    return both.withColumn("difference", difference).withColumn("status", status)


def brand_repurchase(pairs: DataFrame) -> DataFrame:
    """``(tm_id, tm_name, buyers, repeat_buyers, rate)`` from lines with ``order_id``,
    ``user_id``, ``tm_id`` and ``tm_name``: who ordered a brand in two orders or more.

    Comparing the smallest and largest order of a buyer tells whether there are two, in
    one pass that combines map-side.
    """
    buyers = pairs.where("user_id is not null and tm_id is not null").groupBy("tm_id", "user_id").agg(
        (F.min("order_id") < F.max("order_id")).alias("again"), F.max("tm_name").alias("tm_name"))
    return buyers.groupBy("tm_id").agg(
        F.max("tm_name").alias("tm_name"), F.count(F.lit(1)).alias("buyers"), F.count_if("again").alias("repeat_buyers"),
        (F.count_if("again") / F.count(F.lit(1))).alias("rate"))
