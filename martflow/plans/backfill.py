"""Batch backfills that rewrite only the day partitions they recompute."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.operators import activity as A
from martflow.plans import commerce
from martflow.session import new_work_dir
from martflow.sources.tables import read_table


DAILY_DEVICE_SCHEMA = ("dt string, mid string, uid string, ar string, ch string, vc string, "
                       "hr string, mi string, ts bigint")


def read_day_table(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """A ``dt``-partitioned table with its declared schema (``dt`` stays text)."""
    return spark.read.schema(schema).parquet(table)


def overwrite_days(df: DataFrame, table: str, days: list[str] | None = None) -> None:
    """Write ``df`` partitioned by ``dt``, replacing only the ``dt`` partitions
    present in it (dynamic partition overwrite); with ``days``, only those."""
    if days is not None:
        df = df.where(F.col("dt").isin(days))
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("dt").parquet(table))


def _newest_version(spark: SparkSession, table: str, mark: str = "") -> int:
    """The highest version of ``table`` that holds a file ``mark``; 0 if there is none."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table}/version=*{mark}")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    paths = [f.getPath().toString() for f in found or []]
    return max((int(path.removesuffix(mark).rpartition("=")[2]) for path in paths), default=0)


def write_version(df: DataFrame, table: str) -> None:
    """Replace a table as a whole: readers see its old rows until all new ones are written.
    Older versions, and those that a failure left incomplete, stay for the retention
    policy to remove."""
    df.write.parquet(f"{table}/version={_newest_version(df.sparkSession, table) + 1}")


def read_newest_version(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(f"{table}/version={_newest_version(spark, table, '/_SUCCESS')}")


def backfill_daily_devices(spark: SparkSession, folder: str, table: str,
                           days: list[str] | None = None, zone: str = "UTC") -> None:
    """Recompute the daily first-launch table from the whole app log, late logs
    included, and replace the recomputed days of ``table``."""
    devices = A.daily_devices(read_table(spark, folder, "app_log"), zone)
    overwrite_days(devices.select(*A.DAILY_DEVICE_COLUMNS), table, days)


def backfill_order_wide(spark: SparkSession, folder: str, table: str,
                        days: list[str] | None = None) -> None:
    """Rebuild the wide order table (every captured line with its order) and
    replace the recomputed days of ``table``."""
    overwrite_days(commerce.order_wide_backfill(spark, folder), table, days)


def dau_backfill_table(spark: SparkSession, folder: str, zone: str = "UTC",
                       work_dir: str | None = None) -> DataFrame:
    """Run the daily-device backfill into a table and read it back."""
    table = f"{work_dir or new_work_dir(spark, 'dau_backfill')}/daily_devices"
    backfill_daily_devices(spark, folder, table, zone=zone)
    return read_day_table(spark, table, DAILY_DEVICE_SCHEMA).select(*A.DAILY_DEVICE_COLUMNS)


def order_wide_backfill_table(spark: SparkSession, folder: str,
                              work_dir: str | None = None) -> DataFrame:
    """Run the wide-table backfill into a ``dt``-partitioned table and read it back."""
    from martflow.operators.wide import WIDE_COLUMNS
    from martflow.streaming.order_jobs import WIDE_SCHEMA

    table = f"{work_dir or new_work_dir(spark, 'order_wide_backfill')}/order_wide"
    backfill_order_wide(spark, folder, table)
    return read_day_table(spark, table, WIDE_SCHEMA).select(*WIDE_COLUMNS)
