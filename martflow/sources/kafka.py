"""Message topics on Kafka, for deployments that ship the Kafka connector.

The jobs in this package read and write topics through ``stream_table`` and
per-topic folders; on a cluster with the connector, these two functions give
the same columns from and to real topics. Offsets are tracked by the stream's
checkpoint, so a restart resumes after the last committed micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def stream_topic(spark: SparkSession, servers: str, topic: str,
                 starting_offsets: str = "latest") -> DataFrame:
    """``(msg_offset, log_partition, arrived_at, body)`` from a topic.

    ``starting_offsets`` is ``latest``, ``earliest`` or a JSON map of
    per-partition offsets (used only when the checkpoint is new).
    """
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("startingOffsets", starting_offsets).load())
    return raw.select(F.col("offset").alias("msg_offset"),
                      F.col("partition").alias("log_partition"),
                      F.col("timestamp").alias("arrived_at"),
                      F.col("value").cast("string").alias("body"))


def write_topics(df: DataFrame, servers: str) -> None:
    """Write ``(topic, key?, value)`` rows of a batch DataFrame to their topics."""
    cols = [c for c in ("topic", "key", "value") if c in df.columns]
    (df.select(*cols).write.format("kafka").option("kafka.bootstrap.servers", servers)
     .save())
