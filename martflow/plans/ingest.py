"""Jobs that bring raw logs onto their declared schema and set unusable ones aside.

Each parses its input once and writes one table with the folders ``ok=true`` and
``ok=false``: the typed rows, and the quarantine with the original text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.operators import orders as O
from martflow.session import new_work_dir
from martflow.sources.applog import PARSED_COLUMNS, parse_app_log
from martflow.sources.sensor import parse_sensor_lines
from martflow.sources.tables import read_table


def _store(spark: SparkSession, rows: DataFrame, text: str, job: str, table: str | None) -> DataFrame:
    table = table or f"{new_work_dir(spark, job)}/rows"
    (rows.withColumn(text, F.when(~F.col("ok"), F.col(text))).write.mode("overwrite")
     .partitionBy("ok").parquet(table))
    return spark.read.schema(rows.schema).parquet(table)


def applog_parse(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Every raw app log on the declared schema; ``ok`` is false for those set aside."""
    parsed = parse_app_log(read_table(spark, folder, "app_log"), keep=("msg_offset", "body"))
    return _store(spark, parsed, "body", "applog_parse", table).select(*PARSED_COLUMNS)


def sensor_csv_ingest(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Every sensor line as a typed reading; ``ok`` is false for those set aside."""
    parsed = parse_sensor_lines(read_table(spark, folder, "sensor_log"))
    return _store(spark, parsed, "line", "sensor_csv_ingest", table).select("line_no", "id", "ts", "temperature", "ok")


def order_info_typed(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Orders on the declared schema, one row per id. Order messages without an integer id
    are set aside."""
    rows = O.order_messages(read_table(spark, folder, "maxwell_log"), keep=("msg_offset", "body"))
    stored = _store(spark, rows.withColumn("ok", F.col("id").isNotNull()), "body", "order_info_typed", table)
    return O.one_per_id(stored.where("ok").drop("ok", "body")).select(*O.ORDER_COLUMNS)
