"""Customers as a whole: their summary, the visits that led to orders, and their erasure."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions import clock
from martflow.operators import cdc as C
from martflow.operators import customers as Cu
from martflow.operators import facts as Ft
from martflow.operators import orders as O
from martflow.operators import visits as V
from martflow.plans import commerce as P
from martflow.plans.activity import APPLOG_PARSE_SQL
from martflow.plans.backfill import overwrite_days, read_day_table, read_newest_version, write_version
from martflow.plans.browsing import NUMBERED_LOGS_SQL
from martflow.plans.fulfilment import ORDER_LIFECYCLE_BUILD_SQL, PAYMENT_VS_ORDER_RECONCILE_SQL, change_feed
from martflow.session import new_work_dir
from martflow.sources.applog import parse_app_log
from martflow.sources.tables import read_table

FEEDS = ("dim_bootstrap", "maxwell_log", "fulfil_log", "canal_log")
ATTRIBUTION_SCHEMA = ("order_id bigint, user_id bigint, create_time timestamp, final_total_amount decimal(18,2), "
                      "mid string, visit_no bigint, ch string, touch_ts bigint, dt string")


def _dimension_changes(spark: SparkSession, folder: str) -> DataFrame:
    return C.dimension_changes(read_table(spark, folder, "dim_bootstrap"), read_table(spark, folder, "maxwell_log"))


def customer_summary_build(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Write one row per customer for service and marketing, and read the table back. A
    rerun replaces it as a whole; until that is complete, readers see the old rows."""
    feed = change_feed(spark, folder)
    orders = Ft.order_lifecycle(Ft.fact_changes(feed, "order_info", ("insert", "update")))
    payments = Ft.current_rows(Ft.fact_changes(feed, "payment_info", ("insert", "update", "delete")))
    users = C.dimension_state(_dimension_changes(spark, folder)).where("tab = 'user_info'").select(F.col("id").alias("user_id"))
    logs = parse_app_log(read_table(spark, folder, "app_log")).where("ok").select(Cu.signed_in(F.col("uid")).alias("user_id"), "mid", "ts")
    table = table or f"{new_work_dir(spark, 'customer_summary_build')}/customers"
    write_version(Cu.customer_summary(orders, payments, users, logs), table)
    return read_newest_version(spark, table)


def order_attribution_build(spark: SparkSession, folder: str, days: list[str] | None = None,
                            table: str | None = None) -> DataFrame:
    """Credit each order to the customer's latest app visit before it, in a table by day of
    order creation. Only the ``days`` given are replaced (all computed ones without)."""
    orders = O.typed_orders(read_table(spark, folder, "maxwell_log")).select(
        F.col("id").alias("order_id"), "user_id", "create_time", "final_total_amount")
    logs = V.numbered_logs(read_table(spark, folder, "app_log"), more=("uid", "ch"))
    credited = Cu.attribute_orders(orders, logs.withColumn("user_id", Cu.signed_in(F.col("uid"))))
    table = table or f"{new_work_dir(spark, 'order_attribution_build')}/order_attribution"
    overwrite_days(credited.withColumn("dt", clock.day_text(clock.wall_clock_of_instant(F.col("create_time")))), table, days)
    return read_day_table(spark, table, ATTRIBUTION_SCHEMA).drop("dt")


def stored_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """The messages of all change feeds, with the ``feed`` each comes from."""
    return reduce(DataFrame.unionByName, [read_table(spark, folder, name).select(F.lit(name).alias("feed"), "*") for name in FEEDS])


def customer_erasure(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write a copy of every change feed without the personal data of deleted customers, and
    read the copies back. ``target`` has to be a new folder."""
    deleted = Cu.deleted_customers(_dimension_changes(spark, folder)).checkpoint(eager=True)
    cleaned = Cu.erase_customers(stored_feeds(spark, folder), deleted)
    target = target or f"{new_work_dir(spark, 'customer_erasure')}/feeds"
    cleaned.write.partitionBy("feed").parquet(target)
    return spark.read.schema(cleaned.schema).parquet(target).select("feed", "msg_offset", "body", "erased")


# --- DuckDB statements stating the same results (used by the tests) ---------

_UID_SQL = "CASE WHEN regexp_full_match(uid, '[0-9]+') THEN TRY_CAST(uid AS BIGINT) END"

CUSTOMER_SUMMARY_BUILD_SQL = f"""
WITH o AS (SELECT user_id, count(*) AS orders, count(returned_at) AS returned_orders, min(create_time) AS first_order_at,
                  max(create_time) AS last_order_at, sum(paid_amount) AS paid_amount
           FROM ({ORDER_LIFECYCLE_BUILD_SQL}) LEFT JOIN ({PAYMENT_VS_ORDER_RECONCILE_SQL}) USING (order_id)
           WHERE user_id IS NOT NULL GROUP BY user_id),
u AS (SELECT id AS user_id FROM ({P.DIMENSION_STATE_SQL}) WHERE tab = 'user_info'),
l AS (SELECT {_UID_SQL} AS user_id, count(DISTINCT mid) AS devices, max(ts) AS last_seen_ts
      FROM ({APPLOG_PARSE_SQL}) WHERE ok GROUP BY 1 HAVING user_id IS NOT NULL),
k AS (SELECT user_id FROM o UNION SELECT user_id FROM u UNION SELECT user_id FROM l)
SELECT user_id, user_id IN (SELECT user_id FROM u) AS registered, coalesce(orders, 0), coalesce(returned_orders, 0),
       first_order_at, last_order_at, coalesce(paid_amount, 0)::DECIMAL(18,2), coalesce(devices, 0), last_seen_ts
FROM k LEFT JOIN o USING (user_id) LEFT JOIN l USING (user_id)
"""

ORDER_ATTRIBUTION_BUILD_SQL = f"""
WITH t AS (SELECT {_UID_SQL} AS user_id, ts, msg_offset, mid, visit_no, ch FROM ({NUMBERED_LOGS_SQL})),
o AS (SELECT id AS order_id, user_id, create_time, final_total_amount FROM ({P.ORDERS_SQL}))
SELECT order_id, o.user_id, create_time, final_total_amount, mid, visit_no, ch, ts
FROM o LEFT JOIN t ON t.user_id = o.user_id AND t.ts <= epoch_ms(o.create_time)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ts DESC NULLS LAST, msg_offset DESC) = 1
"""
