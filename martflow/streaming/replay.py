"""Reading a partitioned message log from stored per-partition positions.

A consumer keeps, per log partition, the next offset to read. A run reads every
message at or after its partition's position, writes them, and only then stores
the new positions (the largest offset delivered per partition, plus one). A
run that fails before storing positions is simply repeated: its output folder
is replaced, so each message is delivered exactly once across stops and
restarts. Partitions without a position start at the latest offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.operators.joins import small_side
from martflow.streaming.sinks import read_batches, write_batch

POSITIONS_SCHEMA = "log_partition int, next_offset bigint"


def stored_positions(spark: SparkSession, store: str) -> DataFrame:
    """Latest stored next-offset per partition."""
    p = read_batches(spark, f"{store}/positions", POSITIONS_SCHEMA)
    return p.groupBy("log_partition").agg(F.max_by("next_offset", "batch_id").alias("next_offset"))


def consume(spark: SparkSession, log: DataFrame, start: dict[int, int], store: str,
            out: str) -> int:
    """One consumer run over ``log`` (``msg_offset, log_partition, body``).

    ``start`` maps partitions to their first offset; stored positions, when
    present, take precedence. Returns the run number.
    """
    runs = read_batches(spark, f"{store}/positions", POSITIONS_SCHEMA)
    run = (runs.agg(F.max("batch_id").alias("m")).collect()[0]["m"] or 0) + 1
    given = spark.createDataFrame([(int(k), int(v)) for k, v in start.items()], POSITIONS_SCHEMA)
    stored = stored_positions(spark, store)
    # Partitions that have no position anywhere start at the latest offset.
    latest = log.groupBy("log_partition").agg((F.max("msg_offset") + 1).alias("latest"))
    pos = (latest.join(given.withColumnRenamed("next_offset", "given"), "log_partition", "full")
           .join(stored.withColumnRenamed("next_offset", "stored"), "log_partition", "left")
           .select("log_partition",
                   F.coalesce("stored", "given", "latest").alias("next_offset")))
    pos = pos.persist()
    picked = log.join(small_side(pos), "log_partition").where(
        F.col("msg_offset") >= F.col("next_offset")).select("msg_offset", "log_partition", "body")
    write_batch(picked, run, f"{out}/messages")
    delivered = read_batches(spark, f"{out}/messages", "msg_offset bigint, log_partition int, "
                                                      "body string").where(F.col("batch_id") == run)
    reached = delivered.groupBy("log_partition").agg((F.max("msg_offset") + 1).alias("reached"))
    new_pos = (pos.join(reached, "log_partition", "left")
               .select("log_partition", F.greatest("next_offset", F.coalesce("reached", "next_offset"))
                       .alias("next_offset")))
    write_batch(new_pos, run, f"{store}/positions")
    pos.unpersist()
    return run


def read_delivered(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/messages",
                        "msg_offset bigint, log_partition int, body string").drop("batch_id")
