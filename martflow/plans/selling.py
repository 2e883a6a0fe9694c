"""Sales reports for the shop's pages and for the upkeep of the order table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.operators import orders as O
from martflow.operators import sales as Sa
from martflow.operators import wide as Wd
from martflow.plans.commerce import LINES_SQL, ORDER_WIDE_BACKFILL_SQL, ORDER_WIDE_BUILD_SQL, WINDOW_JOIN_REACH_S
from martflow.session import new_work_dir
from martflow.sources.tables import read_table, table_path
from martflow.streaming import sales_jobs as SJ


def bestseller_stream(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """The ten products that sold most in the hour before every full ten minutes."""
    d = work_dir or new_work_dir(spark, "bestseller_stream")
    SJ.run_bestsellers(spark, table_path(folder, "maxwell_log"), f"{d}/out", f"{d}/checkpoint")
    return SJ.read_bestsellers(spark, f"{d}/out")


def sku_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Products that customers buy in one order, for suggestions on the product page."""
    # Read twice: once to count products, once to pair them.
    lines = O.typed_lines(read_table(spark, folder, "maxwell_log")).select("order_id", "sku_id").checkpoint(eager=True)
    return Sa.bought_together(lines)


def order_wide_gap_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Which days of the streamed order table to backfill."""
    raw = read_table(spark, folder, "maxwell_log")
    orders, lines = O.with_time_parts(O.typed_orders(raw)), O.typed_lines(raw)
    # Both tables hold the same rows but for their reach; what they are enriched with does not matter here.
    pairs = Wd.pair_orders_with_lines(orders, lines).select(
        F.col("o.create_date").alias("dt"), F.col("o.id").alias("order_id"), F.col("l.id").alias("order_detail_id"),
        F.col("l.order_price").alias("sku_price"), "l.sku_num", "o.final_total_amount", "o.original_total_amount",
        F.abs(F.unix_micros("l.create_time") - F.unix_micros("o.create_time")).alias("apart")).checkpoint(eager=True)
    near = pairs.where(F.col("apart") <= int(WINDOW_JOIN_REACH_S * 1_000_000))
    return Sa.gap_by_day(Wd.allocate_payments(pairs), Wd.allocate_payments(near))


# --- DuckDB statements stating the same results (used by the tests) ---------

BESTSELLER_STREAM_SQL = f"""
SELECT * FROM (
  SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY units DESC, sku_id)::INT AS rank, sku_id, units
  FROM (SELECT time_bucket(INTERVAL 10 MINUTE, create_time) + (k + 1) * INTERVAL 10 MINUTE AS window_end, sku_id,
               coalesce(sum(sku_num), 0)::BIGINT AS units
        FROM ({LINES_SQL}), range(6) t(k) WHERE create_time IS NOT NULL AND sku_id IS NOT NULL GROUP BY ALL))
WHERE rank <= 10
"""

SKU_BOUGHT_TOGETHER_SQL = f"""
WITH h AS (SELECT DISTINCT order_id, sku_id FROM ({LINES_SQL}) WHERE order_id IS NOT NULL AND sku_id IS NOT NULL),
e AS (SELECT sku_id, count(*) AS n FROM h GROUP BY sku_id),
p AS (SELECT a.sku_id, b.sku_id AS other_sku_id, count(*) AS orders
      FROM h a JOIN h b ON a.order_id = b.order_id AND a.sku_id < b.sku_id GROUP BY ALL)
SELECT p.sku_id, other_sku_id, orders, x.n AS sku_orders, y.n AS other_orders,
       orders * (SELECT count(DISTINCT order_id) FROM h)::DOUBLE / (x.n::DOUBLE * y.n) AS lift
FROM p JOIN e x ON x.sku_id = p.sku_id JOIN e y ON y.sku_id = other_sku_id
"""

ORDER_WIDE_GAP_BY_DAY_SQL = f"""
SELECT f.dt, count(*) AS lines, count(*) FILTER (s.order_detail_id IS NULL) AS missing_lines,
       count(*) FILTER (s.order_detail_id IS NOT NULL AND s.final_detail_amount IS DISTINCT FROM f.final_detail_amount) AS changed_lines,
       coalesce(sum(f.final_detail_amount), 0) AS amount,
       coalesce(sum(f.final_detail_amount), 0) - coalesce(sum(s.final_detail_amount), 0) AS missing_amount
FROM ({ORDER_WIDE_BACKFILL_SQL}) f LEFT JOIN ({ORDER_WIDE_BUILD_SQL}) s USING (order_detail_id) GROUP BY f.dt
"""
