"""What becomes of orders: their stages, their payments and who comes back for a brand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.operators import facts as Ft
from martflow.operators import orders as O
from martflow.operators import wide as Wd
from martflow.plans import commerce as P
from martflow.session import new_work_dir
from martflow.sources.tables import read_table, table_path
from martflow.streaming import history_jobs as HJ

_LOGS = ("maxwell_log", "fulfil_log")


def change_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, _LOGS[0]).unionByName(read_table(spark, folder, _LOGS[1]))


def order_lifecycle_build(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """The stored row of every order with its stages, kept by the stream job."""
    d = work_dir or new_work_dir(spark, "order_lifecycle_build")
    HJ.run_order_lifecycle(spark, [table_path(folder, log) for log in _LOGS], f"{d}/out", f"{d}/checkpoint")
    return HJ.read_order_lifecycle(spark, f"{d}/out")


def unpaid_order_alert(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Orders whose payment deadline has passed without payment, so that their goods can be
    released."""
    d = work_dir or new_work_dir(spark, "unpaid_order_alert")
    HJ.run_order_lifecycle(spark, [table_path(folder, log) for log in _LOGS], f"{d}/out", f"{d}/checkpoint", alerts=True)
    return HJ.read_unpaid_alerts(spark, f"{d}/out")


def dimension_history_build(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Every version of every dimension row with the time it was valid."""
    d = work_dir or new_work_dir(spark, "dimension_history_build")
    HJ.run_dimension_history(spark, table_path(folder, "dim_bootstrap"), table_path(folder, "maxwell_log"),
                             f"{d}/out", f"{d}/checkpoint")
    return HJ.read_dimension_history(spark, f"{d}/out")


def order_status_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per day of creation by their latest status."""
    changes = Ft.fact_changes(change_feed(spark, folder), "order_info", ("insert", "update"))
    return Ft.status_funnel(Ft.order_lifecycle(changes))


def payment_vs_order_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose payments do not add up to their price, and those where they do."""
    feed, ops = change_feed(spark, folder), ("insert", "update", "delete")
    return Ft.reconcile_payments(Ft.current_rows(Ft.fact_changes(feed, "order_info", ops)),
                                 Ft.current_rows(Ft.fact_changes(feed, "payment_info", ops)))


def brand_repurchase(spark: SparkSession, folder: str) -> DataFrame:
    """How many buyers of each brand ordered it more than once."""
    orders = O.typed_orders(read_table(spark, folder, "maxwell_log"))
    pairs = Wd.pair_orders_with_lines(orders, P.enriched_lines(spark, folder))
    return Ft.brand_repurchase(pairs.select("l.order_id", "o.user_id", F.col("l.tm_id"), F.col("l.tm_name")))


# --- DuckDB statements stating the same results (used by the tests) ---------

def _sql_changes(table: str, ops: str) -> str:
    """Changes of a table, copies at their smallest offset, with the parsed body as ``v``."""
    return f"""
  SELECT * FROM (
    SELECT msg_offset, v, json_extract_string(v, '$.type') AS op, {P._sql_int('$.data.id')} AS id, {P._sql_int('$.ts')} AS ts
    FROM (SELECT min(msg_offset) AS msg_offset,
                 CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT' THEN body::JSON END AS v
          FROM (SELECT * FROM maxwell_log UNION ALL SELECT * FROM fulfil_log) GROUP BY body)
    WHERE json_extract_string(v, '$.table') = '{table}' AND json_type(v, '$.data') = 'OBJECT')
  WHERE op IN ({ops}) AND id IS NOT NULL"""


_ORDER_CHANGES_SQL = f"""
SELECT id, msg_offset, ts, op, {P._sql_int('$.data.user_id')} AS user_id,
       json_extract_string(v, '$.data.order_status') AS order_status, {P._sql_time('$.data.create_time')} AS create_time,
       {P._sql_money('$.data.final_total_amount')} AS final_total_amount, {P._sql_time('$.data.expire_time')} AS expire_time
"""

_STAGES_SQL = ", ".join(f"make_timestamp(min(ts) FILTER (order_status = '{code}') * 1000000) AS {name}"
                        for name, code in Ft.STAGES.items())

_ORDERS_WITH_STAGES_SQL = f"""
WITH c AS ({_ORDER_CHANGES_SQL} FROM ({_sql_changes('order_info', "'insert', 'update'")})),
l AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts DESC, msg_offset DESC) = 1),
s AS (SELECT id, {_STAGES_SQL} FROM c GROUP BY id)
SELECT l.id AS order_id, user_id, order_status, create_time, {", ".join(Ft.STAGES)}, final_total_amount, expire_time,
       (SELECT max(ts) FROM c) AS clock FROM l JOIN s USING (id)
"""

ORDER_LIFECYCLE_BUILD_SQL = f"SELECT * EXCLUDE (final_total_amount, expire_time, clock) FROM ({_ORDERS_WITH_STAGES_SQL})"

UNPAID_ORDER_ALERT_SQL = f"""
SELECT order_id, user_id, final_total_amount, expire_time, paid_at FROM ({_ORDERS_WITH_STAGES_SQL})
WHERE expire_time < make_timestamp(clock * 1000000) AND (paid_at IS NULL OR paid_at > expire_time)
  AND (cancelled_at IS NULL OR cancelled_at >= expire_time)
"""

ORDER_STATUS_FUNNEL_SQL = f"""
SELECT strftime(create_time, '%Y-%m-%d') AS dt, order_status, count(*) AS orders
FROM ({ORDER_LIFECYCLE_BUILD_SQL}) GROUP BY 1, 2
"""

PAYMENT_VS_ORDER_RECONCILE_SQL = f"""
WITH oc AS ({_ORDER_CHANGES_SQL} FROM ({_sql_changes('order_info', "'insert', 'update', 'delete'")})),
o AS (SELECT * FROM (SELECT * FROM oc QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts DESC, msg_offset DESC) = 1)
      WHERE op <> 'delete'),
pc AS (SELECT id, msg_offset, ts, op, {P._sql_int('$.data.order_id')} AS order_id, {P._sql_money('$.data.total_amount')} AS amount
       FROM ({_sql_changes('payment_info', "'insert', 'update', 'delete'")})),
p AS (SELECT order_id, count(*) AS payments, coalesce(sum(amount), 0) AS paid
      FROM (SELECT * FROM pc QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts DESC, msg_offset DESC) = 1)
      WHERE op <> 'delete' AND order_id IS NOT NULL GROUP BY order_id),
j AS (SELECT coalesce(o.id, p.order_id) AS order_id, final_total_amount, coalesce(payments, 0) AS payments,
             coalesce(paid, 0)::DECIMAL(18,2) AS paid_amount FROM o FULL JOIN p ON o.id = p.order_id)
SELECT *, paid_amount - final_total_amount AS difference,
       CASE WHEN final_total_amount IS NULL THEN 'unknown' WHEN payments = 0 THEN 'unpaid'
            WHEN paid_amount = final_total_amount THEN 'match' WHEN paid_amount < final_total_amount THEN 'short'
            ELSE 'over' END AS status FROM j
"""

BRAND_REPURCHASE_SQL = f"""
SELECT tm_id, max(tm_name) AS tm_name, count(*) AS buyers, count(*) FILTER (orders > 1) AS repeat_buyers,
       count(*) FILTER (orders > 1) / count(*) AS rate
FROM (SELECT l.tm_id, o.user_id, max(l.tm_name) AS tm_name, count(DISTINCT o.id) AS orders
      FROM ({P.ORDERS_SQL}) o JOIN ({P.ENRICHED_LINES_SQL}) l ON l.order_id = o.id
      WHERE o.user_id IS NOT NULL AND l.tm_id IS NOT NULL GROUP BY l.tm_id, o.user_id) GROUP BY tm_id
"""

DIMENSION_HISTORY_BUILD_SQL = f"""
SELECT tab, id, ts AS valid_from, valid_to,
       json_extract_string(row, CASE tab WHEN 'sku_info' THEN '$.sku_name' WHEN 'spu_info' THEN '$.spu_name'
                                WHEN 'base_trademark' THEN '$.tm_name' ELSE '$.name' END) AS name, row
FROM (SELECT *, lead(ts) OVER (PARTITION BY tab, id ORDER BY ts, msg_offset) AS valid_to FROM ({P.DIMENSION_CHANGES_SQL}))
WHERE op <> 'delete' AND (valid_to IS NULL OR valid_to > ts)
"""
