"""Replay-safe sinks for ``foreachBatch``.

Every micro-batch writes into its own ``batch_id=N`` partition with dynamic
partition overwrite. A replayed batch (after a failure between the write and the
checkpoint commit) recomputes the same rows from the same offsets and replaces
its own partitions, so nothing is lost or duplicated. Readers see the union of
all batch partitions; keyed tables are read as the latest row per key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COL = "batch_id"


def write_batch(df: DataFrame, batch_id: int, path: str, partition_by: Iterable[str] = (),
                fmt: str = "parquet") -> None:
    """Write one micro-batch's rows under ``path`` in partition ``batch_id=N``
    (below any ``partition_by`` folders), replacing what a replay wrote before."""
    (df.withColumn(BATCH_COL, F.lit(batch_id).cast("bigint"))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by, BATCH_COL).format(fmt).save(path))


def read_batches(spark: SparkSession, path: str, schema: str | None = None,
                 fmt: str = "parquet") -> DataFrame:
    """All rows written by :func:`write_batch` under ``path``; with a ``schema``,
    an output that has not been written yet reads as empty."""
    from pyspark.errors import AnalysisException

    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(f"{schema}, {BATCH_COL} bigint")
    try:
        return reader.load(path)
    except AnalysisException:
        if schema is None:
            raise
        return spark.createDataFrame([], f"{schema}, {BATCH_COL} bigint")


def multi_output(*writers: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """One ``foreachBatch`` function that feeds several outputs from one pass:
    the batch is persisted once, every writer runs, then it is released."""
    def run(df: DataFrame, batch_id: int) -> None:
        df.persist()
        try:
            for w in writers:
                w(df, batch_id)
        finally:
            df.unpersist()
    return run


BASE_DIR = "_base"
BASE_COL = "upto"


def _newest_base(spark: SparkSession, path: str, schema: str):
    """(rows of the newest compacted base, its ``upto``), or (None, None)."""
    from pyspark.errors import AnalysisException

    try:
        base = spark.read.schema(f"{schema}, {BASE_COL} bigint").parquet(f"{path}/{BASE_DIR}")
        upto = base.agg(F.max(BASE_COL)).collect()[0][0]
    except AnalysisException:
        return None, None
    if upto is None:
        return None, None
    return base.where(F.col(BASE_COL) == upto).drop(BASE_COL), upto


def read_keyed_rows(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows of a keyed store written by :func:`write_batch`, after compaction:
    the newest compacted base (``_base/upto=N``) plus the batches after ``N``.

    Readers apply the store's own reduction (latest row per key, minimum, ...)
    to these rows; since a base holds exactly that reduction over the batches
    up to ``N``, the answer is the same with or without compaction, while the
    batches folded into the base are pruned from the read.
    """
    base, upto = _newest_base(spark, path, schema)
    batches = read_batches(spark, path, schema)
    if base is None:
        return batches.drop(BATCH_COL)
    return base.unionByName(batches.where(F.col(BATCH_COL) > upto).drop(BATCH_COL))


def compact_keyed_store(spark: SparkSession, path: str, schema: str, reduce,
                        upto: int) -> None:
    """Fold the batches up to ``upto`` (onto the newest older base) into a new base.

    ``reduce`` maps the store's rows to their reduced form with the same
    columns (for example the latest row per key); it must be idempotent, as
    the readers' reduction is. Only batches already committed by the stream
    may be folded: pick ``upto`` below the last committed batch. Older batch
    folders are left in place for the retention policy to remove.
    """
    base, old = _newest_base(spark, path, schema)
    if old is not None and old >= upto:
        return
    batches = read_batches(spark, path, schema).where(F.col(BATCH_COL) <= upto)
    if old is not None:
        batches = batches.where(F.col(BATCH_COL) > old)
    folded = batches.drop(BATCH_COL)
    if base is not None:
        folded = base.unionByName(folded)
    reduced = reduce(folded).checkpoint(eager=True)
    (reduced.withColumn(BASE_COL, F.lit(upto).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BASE_COL).parquet(f"{path}/{BASE_DIR}"))
