"""Ordered per-key scans that stay parallel when one key holds much of the data.

A running aggregate "over all earlier rows of the key" written as one window
partitioned by the key puts a hot key's whole history into one task. Here the
order column is cut into fixed ranges (chunks): each ``(key, chunk)`` is scanned
by its own window, and what the earlier chunks contribute (their minimum, count,
last value, ...) comes from a per-chunk summary - one row per key and chunk - that
is scanned instead. The summary is an aggregate, so adaptive execution measures
it when its shuffle completes and broadcasts it when it is under the broadcast
threshold; otherwise the join stays a sort-merge join. No extra pass over the
input is spent on sizing it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


# Width of one chunk of the order column (line numbers or seconds).
DEFAULT_CHUNK = 1 << 20


def with_chunk(df: DataFrame, order_col: str, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    return df.withColumn("_chunk", F.floor(F.col(order_col) / F.lit(chunk)).cast("bigint"))


def _keys(key: list[str]) -> list[str]:
    return list(key)


def _join_carry(df: DataFrame, carry: DataFrame, key: list[str]) -> DataFrame:
    return df.join(carry, [*key, "_chunk"], "left")


def previous_value(df: DataFrame, key: list[str], order: list[str], value: str, out: str,
                   chunk_col: str, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Add ``out``: ``value`` of the previous row of the same key by ``order``
    (null on the key's first row)."""
    d = with_chunk(df, chunk_col, chunk)
    w = Window.partitionBy(*key, "_chunk").orderBy(*order)
    d = d.withColumn("_lag", F.lag(value).over(w)).withColumn("_rn", F.row_number().over(w))
    last = (d.groupBy(*key, "_chunk")
            .agg(F.max_by(F.col(value), F.struct(*order)).alias("_last")))
    wc = Window.partitionBy(*key).orderBy("_chunk")
    carry = last.select(*key, "_chunk", F.lag("_last").over(wc).alias("_carry"))
    d = _join_carry(d, carry, key)
    return (d.withColumn(out, F.when(F.col("_rn") == 1, F.col("_carry")).otherwise(F.col("_lag")))
            .drop("_lag", "_rn", "_carry", "_chunk"))


def _running_extreme(df: DataFrame, key: list[str], order: list[str], value: str, out: str,
                     chunk_col: str, chunk: int, extreme, pick) -> DataFrame:
    d = with_chunk(df, chunk_col, chunk)
    w = (Window.partitionBy(*key, "_chunk").orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    d = d.withColumn("_within", extreme(value).over(w))
    extremes = d.groupBy(*key, "_chunk").agg(extreme(value).alias("_m"))
    wc = (Window.partitionBy(*key).orderBy("_chunk")
          .rowsBetween(Window.unboundedPreceding, -1))
    carry = extremes.select(*key, "_chunk", extreme("_m").over(wc).alias("_carry"))
    d = _join_carry(d, carry, key)
    return (d.withColumn(out, pick(F.col("_within"), F.col("_carry")))
            .drop("_within", "_carry", "_chunk"))


def running_min(df: DataFrame, key: list[str], order: list[str], value: str, out: str,
                chunk_col: str, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Add ``out``: minimum of ``value`` over the key's rows up to this one."""
    return _running_extreme(df, key, order, value, out, chunk_col, chunk, F.min, F.least)


def running_max(df: DataFrame, key: list[str], order: list[str], value: str, out: str,
                chunk_col: str, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Add ``out``: maximum of ``value`` over the key's rows up to this one."""
    return _running_extreme(df, key, order, value, out, chunk_col, chunk, F.max, F.greatest)


def running_count(df: DataFrame, key: list[str], order: list[str], out: str,
                  chunk_col: str, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Add ``out``: 1-based position of the row among its key's rows."""
    d = with_chunk(df, chunk_col, chunk)
    w = Window.partitionBy(*key, "_chunk").orderBy(*order)
    d = d.withColumn("_rn", F.row_number().over(w))
    counts = d.groupBy(*key, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    wc = (Window.partitionBy(*key).orderBy("_chunk")
          .rowsBetween(Window.unboundedPreceding, -1))
    carry = counts.select(*key, "_chunk", F.coalesce(F.sum("_n").over(wc), F.lit(0))
                          .alias("_carry"))
    d = _join_carry(d, carry, key)
    return (d.withColumn(out, (F.col("_rn") + F.coalesce(F.col("_carry"), F.lit(0))).cast("bigint"))
            .drop("_rn", "_carry", "_chunk"))


def running_sum(df: DataFrame, key: list[str], order: list[str], value: str, out: str,
                chunk_col: str, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Add ``out``: sum of ``value`` over the key's rows up to this one."""
    d = with_chunk(df, chunk_col, chunk)
    w = (Window.partitionBy(*key, "_chunk").orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    d = d.withColumn("_within", F.sum(value).over(w))
    sums = d.groupBy(*key, "_chunk").agg(F.sum(value).alias("_s"))
    wc = (Window.partitionBy(*key).orderBy("_chunk")
          .rowsBetween(Window.unboundedPreceding, -1))
    carry = sums.select(*key, "_chunk", F.sum("_s").over(wc).alias("_carry"))
    d = _join_carry(d, carry, key)
    return (d.withColumn(out, F.col("_within") + F.coalesce(F.col("_carry"), F.lit(0)))
            .drop("_within", "_carry", "_chunk"))


def prior_max(df: DataFrame, order: str, value: str, out: str,
              chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Add ``out``: maximum of ``value`` over all rows with a smaller ``order``
    (a global scan; null for the first row). Chunks of the order column run in
    parallel; earlier chunks contribute their maximum through a summary with
    one row per chunk."""
    d = with_chunk(df, order, chunk)
    w = (Window.partitionBy("_chunk").orderBy(order)
         .rowsBetween(Window.unboundedPreceding, -1))
    d = d.withColumn("_within", F.max(value).over(w))
    maxes = d.groupBy("_chunk").agg(F.max(value).alias("_m"))
    wc = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = maxes.select("_chunk", F.max("_m").over(wc).alias("_carry"))
    d = d.join(carry, ["_chunk"], "left")
    return (d.withColumn(out, F.greatest(F.col("_within"), F.col("_carry")))
            .drop("_within", "_carry", "_chunk"))
