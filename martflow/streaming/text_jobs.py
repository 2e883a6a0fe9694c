"""Stream jobs over text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.operators import text as T
from martflow.sources.tables import stream_table
from martflow.streaming import runner
from martflow.streaming.sinks import read_batches, write_batch


def run_word_count(spark: SparkSession, source: str, store: str, checkpoint: str,
                   available_now: bool = True, max_files_per_trigger: int | None = None):
    """Running word counts (empty tokens dropped). The streaming aggregate keeps
    one count per word in the state store and emits the words a batch changed
    (update mode); each batch's updates go into its own partition of ``store``."""
    stream = stream_table(spark, source, "word_lines", max_files_per_trigger)
    counts = T.word_counts(stream, drop_empty=True)

    def sink(df: DataFrame, batch_id: int) -> None:
        write_batch(df, batch_id, store)

    if available_now:
        return runner.run_available(counts, checkpoint, sink, "word_count", "update")
    return runner.start(counts, checkpoint, sink, "word_count", output_mode="update")


def read_word_counts(spark: SparkSession, store: str) -> DataFrame:
    """The latest running count of every word."""
    u = read_batches(spark, store, "word string, count bigint")
    return u.groupBy("word").agg(F.max_by("count", "batch_id").alias("count"))


def run_nonempty_lines(spark: SparkSession, source: str, out: str, checkpoint: str,
                       available_now: bool = True, max_files_per_trigger: int | None = None):
    stream = stream_table(spark, source, "word_lines", max_files_per_trigger)

    def sink(df: DataFrame, batch_id: int) -> None:
        write_batch(T.nonempty_lines(df), batch_id, out)

    if available_now:
        return runner.run_available(stream, checkpoint, sink, "nonempty_lines")
    return runner.start(stream, checkpoint, sink, "nonempty_lines")


def read_nonempty_lines(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, out, "line_id bigint, line string").select("line_id", "line")
