"""Stream job that ranks what has sold lately."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.operators import orders as O
from martflow.operators import sales as Sa
from martflow.sources.tables import stream_table
from martflow.streaming import runner
from martflow.streaming.sinks import BATCH_COL, read_batches, write_batch

LINE_SCHEMA = "id bigint, sku_id bigint, sku_num bigint, create_time timestamp, hour bigint"
RANKING_SCHEMA = "window_end timestamp, ranking array<struct<rank:int,sku_id:bigint,units:bigint>>"


def run_bestsellers(spark: SparkSession, feed: str, out: str, checkpoint: str, length_minutes: int = 60,
                    slide_minutes: int = 10, best: int = 10, available_now: bool = True,
                    max_files_per_trigger: int | None = None):
    """Keep the ``best`` products of each window in ``out/rankings``, one ranking per window.

    Order lines are stored by hour of creation. A micro-batch ranks the windows that its
    lines fall into anew, from the hours around them, so a line corrects its windows
    however late it arrives.
    """
    hours = -(-length_minutes // 60)

    def sink(df: DataFrame, batch_id: int) -> None:
        new = O.typed_lines(df).where("create_time is not null and sku_id is not null").select(
            "id", "sku_id", "sku_num", "create_time", F.expr("unix_seconds(create_time) div 3600").alias("hour"))
        write_batch(new, batch_id, f"{out}/lines", ["hour"])
        stored = read_batches(df.sparkSession, f"{out}/lines", LINE_SCHEMA).where(F.col(BATCH_COL) <= batch_id)
        arrived = stored.where(F.col(BATCH_COL) == batch_id)
        touched = [r[0] for r in arrived.select("hour").distinct().collect()]
        near = sorted({h + i for h in touched for i in range(-hours, hours + 1)})
        # Redelivered lines are copies.
        lines = stored.where(F.col("hour").isin(near)).drop(BATCH_COL, "hour").dropDuplicates(["id"])
        changed = Sa.in_windows(arrived, length_minutes, slide_minutes).select("window_end").distinct()
        sold = Sa.in_windows(lines, length_minutes, slide_minutes).join(F.broadcast(changed), "window_end", "left_semi")
        ranked = Sa.bestsellers(sold, best).groupBy("window_end").agg(
            F.array_sort(F.collect_list(F.struct("rank", "sku_id", "units"))).alias("ranking"))
        write_batch(ranked, batch_id, f"{out}/rankings")

    run = runner.run_available if available_now else runner.start
    return run(stream_table(spark, feed, "maxwell_log", max_files_per_trigger), checkpoint, sink, "bestsellers",
               spread_key="msg_offset")


def read_bestsellers(spark: SparkSession, out: str) -> DataFrame:
    newest = read_batches(spark, f"{out}/rankings", RANKING_SCHEMA).groupBy("window_end").agg(
        F.max_by("ranking", BATCH_COL).alias("ranking"))
    return newest.select("window_end", F.inline("ranking"))
