"""Order/line pairs of the change feed, whichever side arrives first and however late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions import clock
from martflow.operators import orders as O
from martflow.operators import wide as Wd
from martflow.sources.tables import stream_table
from martflow.streaming import runner
from martflow.streaming.order_jobs import read_days
from martflow.streaming.sinks import multi_output, read_batches, write_batch

PAIR_SCHEMA = ("order_id bigint, order_detail_id bigint, order_create_time timestamp, "
               "line_create_time timestamp")
_SIDE_SCHEMA = "id bigint, order_id bigint, create_time timestamp, dt string"


def run_pair_join(spark: SparkSession, feed: str, out: str, checkpoint: str,
                  reach_seconds: float = 15.0, available_now: bool = True,
                  max_files_per_trigger: int | None = None):
    """Join order and line inserts of the change feed on the order id when their
    create times are at most ``reach_seconds`` apart.

    Each micro-batch adds its rows to the stored sides ``out/orders`` and ``out/lines`` and
    then joins the orders it touched from there. The sides lie by day of creation, so only
    days within reach are read. A partner waits in a file instead of a join buffer that
    event time empties: a backlog gives the same pairs in whatever portions it is read.
    """
    def sink(df: DataFrame, batch_id: int) -> None:
        day = clock.day_text(clock.wall_clock_of_instant(F.col("create_time"))).alias("dt")
        sides = {"orders": O.order_rows(df).select("id", F.col("id").alias("order_id"), "create_time", day),
                 "lines": O.line_rows(df).select("id", "order_id", "create_time", day)}
        for name, rows in sides.items():
            write_batch(rows.where("create_time is not null").distinct(), batch_id, f"{out}/{name}", ["dt"])
        new = [read_batches(spark, f"{out}/{name}", _SIDE_SCHEMA).where(F.col("batch_id") == batch_id) for name in sides]
        arrived = new[0].union(new[1]).select("order_id", "dt").distinct()
        days = [r["dt"] for r in arrived.select("dt").distinct().collect()]
        if days:
            orders, lines = (read_days(spark, f"{out}/{name}", _SIDE_SCHEMA, days, reach_seconds)
                             .join(arrived.select("order_id").distinct(), "order_id", "left_semi") for name in sides)
            pairs = Wd.pair_orders_with_lines(orders, lines, reach_seconds)
            write_batch(pairs.select(
                F.col("o.id").alias("order_id"), F.col("l.id").alias("order_detail_id"),
                F.col("o.create_time").alias("order_create_time"),
                F.col("l.create_time").alias("line_create_time")).distinct(), batch_id, f"{out}/pairs")

    run = runner.run_available if available_now else runner.start
    return run(stream_table(spark, feed, "maxwell_log", max_files_per_trigger), checkpoint,
               multi_output(sink), "pair_join", spread_key="msg_offset")


def read_pairs(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/pairs", PAIR_SCHEMA).drop("batch_id").distinct()
