"""Plain text files as line tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(line_id, line)`` of text files; ids follow file order within each file
    (``monotonically_increasing_id`` is unique but not dense across files)."""
    return spark.read.text(path).select(F.monotonically_increasing_id().alias("line_id"),
                                        F.col("value").alias("line"))


def stream_text_lines(spark: SparkSession, path: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """New text files in ``path`` as a stream of ``line`` rows."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(path).select(F.col("value").alias("line"))
