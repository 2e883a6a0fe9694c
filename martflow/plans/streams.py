"""Stream jobs run over a folder's raw tables, returning the table they maintain.

Each function runs its checkpointed job over everything available in the raw
table, in a fresh job folder below ``spark.checkpoint.dir`` (or ``work_dir``),
and returns the job's output read back - what a dashboard or a downstream job
reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martflow.plans.activity import DAILY_DEVICES_SQL, LAUNCH_LOGS_SQL
from martflow.plans.sensors import (LATENESS_SQL, READINGS_SQL, SENSOR_JUMP_ALERT_SQL,
                                    WINDOW_ALLOWED_LATENESS_SQL)
from martflow.plans.text import WORD_COUNT_FILE_SQL
from martflow.plans.commerce import (ORDER_DETAIL_ENRICH_SQL, ORDER_INFO_ENRICH_SQL,
                                     ORDER_WIDE_BUILD_SQL)
from martflow.session import new_work_dir
from martflow.sources.tables import read_table, table_path
from martflow.streaming import activity_jobs as AJ
from martflow.streaming import cdc_jobs as CJ
from martflow.streaming import replay as RP
from martflow.streaming import sensor_jobs as SJ
from martflow.streaming import text_jobs as TJ
from martflow.streaming import window_jobs as WJ


def _dir(spark, job, work_dir):
    return work_dir or new_work_dir(spark, job)


def applog_route_archive(spark: SparkSession, folder: str, zone: str = "UTC",
                         work_dir: str | None = None) -> DataFrame:
    d = _dir(spark, "applog_route_archive", work_dir)
    AJ.run_applog_router(spark, table_path(folder, "app_log"), f"{d}/out", f"{d}/checkpoint", zone)
    return AJ.read_routed(spark, f"{d}/out")


def dau_daily_stream(spark: SparkSession, folder: str, zone: str = "UTC",
                     late_limit_hours: float = 48, work_dir: str | None = None) -> DataFrame:
    d = _dir(spark, "dau_daily_stream", work_dir)
    AJ.run_daily_devices(spark, table_path(folder, "app_log"), f"{d}/table", f"{d}/checkpoint",
                         zone, late_limit_hours)
    return AJ.read_daily_devices(spark, f"{d}/table")


def maxwell_cdc_route_stream(spark: SparkSession, folder: str,
                             work_dir: str | None = None) -> DataFrame:
    d = _dir(spark, "maxwell_cdc_route", work_dir)
    CJ.run_single_row_router(spark, table_path(folder, "maxwell_log"), f"{d}/out",
                             f"{d}/checkpoint")
    return CJ.read_single_row_topics(spark, f"{d}/out")


def canal_cdc_route_stream(spark: SparkSession, folder: str,
                           work_dir: str | None = None) -> DataFrame:
    d = _dir(spark, "canal_cdc_route", work_dir)
    CJ.run_batched_router(spark, table_path(folder, "canal_log"), f"{d}/out", f"{d}/checkpoint")
    return CJ.read_batched_topics(spark, f"{d}/out")


def dimension_upsert_stream(spark: SparkSession, folder: str,
                            work_dir: str | None = None) -> DataFrame:
    d = _dir(spark, "dimension_upsert", work_dir)
    CJ.run_dimension_upsert(spark, table_path(folder, "dim_bootstrap"),
                            table_path(folder, "maxwell_log"), f"{d}/table", f"{d}/checkpoint")
    return CJ.read_dimension_state(spark, f"{d}/table")


def sensor_document_sink(spark: SparkSession, folder: str,
                         work_dir: str | None = None) -> DataFrame:
    d = _dir(spark, "sensor_document_sink", work_dir)
    SJ.run_document_sink(spark, table_path(folder, "sensor_log"), f"{d}/out", f"{d}/checkpoint")
    return SJ.read_documents(spark, f"{d}/out")


def sensor_rolling_files(spark: SparkSession, folder: str,
                         work_dir: str | None = None) -> DataFrame:
    d = _dir(spark, "sensor_rolling_files", work_dir)
    SJ.run_rolling_files(spark, table_path(folder, "sensor_log"), f"{d}/out", f"{d}/checkpoint")
    return SJ.read_rolling_files(spark, f"{d}/out")


def sensor_topic_relay(spark: SparkSession, folder: str,
                       work_dir: str | None = None) -> DataFrame:
    d = _dir(spark, "sensor_topic_relay", work_dir)
    SJ.run_topic_relay(spark, table_path(folder, "sensor_log"), f"{d}/out", f"{d}/checkpoint")
    return SJ.read_topic(spark, f"{d}/out")


def sensor_latest_value(spark: SparkSession, folder: str,
                        work_dir: str | None = None) -> DataFrame:
    d = _dir(spark, "sensor_latest_value", work_dir)
    SJ.run_latest_value_store(spark, table_path(folder, "sensor_log"), f"{d}/store",
                              f"{d}/checkpoint")
    return SJ.read_latest_value_store(spark, f"{d}/store")


def sensor_jump_alert_checkpointed(spark: SparkSession, folder: str, threshold: float = 10.0,
                                   work_dir: str | None = None) -> DataFrame:
    d = _dir(spark, "sensor_jump_alert_checkpointed", work_dir)
    SJ.run_jump_alerts(spark, table_path(folder, "sensor_log"), f"{d}/out", f"{d}/checkpoint",
                       threshold)
    return SJ.read_alerts(spark, f"{d}/out")


def sensor_window_min_job(spark: SparkSession, folder: str,
                          work_dir: str | None = None) -> DataFrame:
    """Window results (kind 'result') and too-late readings (kind 'late') of the
    lateness-aware window job, in one table."""
    from pyspark.sql import functions as F

    d = _dir(spark, "sensor_window_min_job", work_dir)
    SJ.run_window_min_job(spark, table_path(folder, "sensor_log"), f"{d}/out", f"{d}/checkpoint")
    res = SJ.read_window_results(spark, f"{d}/out").select(
        F.lit("result").alias("kind"), "id", "window_start", "min_temperature", "ts",
        F.lit(None).cast("bigint").alias("line_no"))
    late = SJ.read_late_readings(spark, f"{d}/out").select(
        F.lit("late").alias("kind"), "id", F.lit(None).cast("timestamp").alias("window_start"),
        F.col("temperature").alias("min_temperature"), "ts", "line_no")
    return res.unionByName(late)


def word_count_running(spark: SparkSession, folder: str,
                       work_dir: str | None = None) -> DataFrame:
    d = _dir(spark, "word_count_running", work_dir)
    TJ.run_word_count(spark, table_path(folder, "word_lines"), f"{d}/store", f"{d}/checkpoint")
    return TJ.read_word_counts(spark, f"{d}/store")


# Start positions used by the registered replay run: partitions 0 and 1 from
# offset 0, partition 2 from its 100th offset, partition 3 from the latest.
DEFAULT_REPLAY_START = {0: 0, 1: 0, 2: 100}


def source_topic_replay(spark: SparkSession, folder: str, start: dict | None = None,
                        work_dir: str | None = None) -> DataFrame:
    d = _dir(spark, "source_topic_replay", work_dir)
    log = read_table(spark, folder, "app_log").select("msg_offset", "log_partition", "body")
    RP.consume(spark, log, DEFAULT_REPLAY_START if start is None else start, f"{d}/store",
               f"{d}/out")
    return RP.read_delivered(spark, f"{d}/out")


# --- DuckDB statements stating the same results (used by the tests) ---------

APPLOG_ROUTE_ARCHIVE_SQL = """
SELECT msg_offset,
       CASE WHEN v IS NULL THEN 'quarantine'
            WHEN json_type(v, '$.start') IS NOT NULL AND json_type(v, '$.start') <> 'NULL'
                 AND NOT (json_type(v, '$.start') = 'VARCHAR' AND json_extract_string(v, '$.start') = '')
            THEN 'startup' ELSE 'event' END AS topic,
       strftime(arrived_at AT TIME ZONE 'UTC', '%Y-%m-%d') AS dt, body
FROM (SELECT *, CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT' THEN body::JSON END AS v
      FROM app_log)
"""

DAU_DAILY_STREAM_SQL = DAILY_DEVICES_SQL.replace(
    f"WITH l AS ({LAUNCH_LOGS_SQL})",
    f"WITH l AS (SELECT * FROM ({LAUNCH_LOGS_SQL}) "
    f"WHERE epoch_ms(arrived_at) - ts <= {48 * 3600 * 1000})")

SOURCE_TOPIC_REPLAY_SQL = """
SELECT msg_offset, log_partition, body FROM app_log
WHERE (log_partition IN (0, 1) AND msg_offset >= 0) OR (log_partition = 2 AND msg_offset >= 100)
"""

SENSOR_JUMP_ALERT_CHECKPOINTED_SQL = SENSOR_JUMP_ALERT_SQL

# Shortest round-trip text of a double with at least one digit after the point.
_DOUBLE_TEXT = ("CASE WHEN contains(temperature::VARCHAR, '.') THEN temperature::VARCHAR "
                "ELSE temperature::VARCHAR || '.0' END")

SENSOR_DOCUMENT_SINK_SQL = f"""
SELECT id, {_DOUBLE_TEXT} AS temperature, ts::VARCHAR AS timestamp FROM ({READINGS_SQL})
"""

SENSOR_ROLLING_FILES_SQL = f"""
SELECT strftime(make_timestamp(ts * 1000000), '%Y-%m-%d--%H') AS bucket,
       'SensorReading(' || id || ',' || ts::VARCHAR || ',' || {_DOUBLE_TEXT} || ')' AS line
FROM ({READINGS_SQL})
"""

SENSOR_TOPIC_RELAY_SQL = f"""
SELECT line_no, 'SensorReading(' || id || ',' || ts::VARCHAR || ',' || {_DOUBLE_TEXT} || ')' AS value
FROM ({READINGS_SQL})
"""

SENSOR_LATEST_VALUE_SQL = f"""
SELECT id, {_DOUBLE_TEXT.replace('temperature', 't')} AS temp
FROM (SELECT id, arg_max(temperature, line_no) AS t FROM ({READINGS_SQL}) GROUP BY id)
"""

SENSOR_WINDOW_MIN_JOB_SQL = f"""
SELECT 'result' AS kind, id, window_start, min_temperature, ts, NULL::BIGINT AS line_no
FROM ({WINDOW_ALLOWED_LATENESS_SQL})
UNION ALL
SELECT 'late', id, NULL::TIMESTAMP, temperature, ts, line_no FROM ({LATENESS_SQL}) WHERE class = 'too_late'
"""

WORD_COUNT_RUNNING_SQL = f"SELECT word, count FROM ({WORD_COUNT_FILE_SQL}) WHERE word <> ''"


def _derby_url(name: str) -> str:
    import uuid

    return f"jdbc:derby:memory:{name}_{uuid.uuid4().hex[:12]};create=true"


def sensor_sql_upsert(spark: SparkSession, folder: str, url: str | None = None,
                      work_dir: str | None = None) -> DataFrame:
    """Latest temperature per sensor in an external SQL table, read back.

    Without ``url`` the table lives in an in-memory Derby database inside the
    Spark JVM, which only this process can see.
    """
    d = _dir(spark, "sensor_sql_upsert", work_dir)
    url = url or _derby_url("sensors")
    SJ.run_sql_upsert(spark, table_path(folder, "sensor_log"), url, "sensor_latest",
                      f"{d}/checkpoint")
    return spark.read.jdbc(url, "sensor_latest").select("id", "temp")


SENSOR_SQL_UPSERT_SQL = f"""
SELECT id, arg_max(temperature, line_no) AS temp FROM ({READINGS_SQL}) GROUP BY id
"""


def _order_pipeline(spark, folder, d, jdbc_url=None):
    """Run the dimension upsert, the order/line enrichment and the wide build in order."""
    from martflow.streaming import order_jobs as OJ

    feed = table_path(folder, "maxwell_log")
    CJ.run_dimension_upsert(spark, table_path(folder, "dim_bootstrap"), feed, f"{d}/dims",
                            f"{d}/checkpoint/dims")
    OJ.run_fact_enrich(spark, feed, f"{d}/dims", f"{d}/topics/orders", f"{d}/topics/lines",
                       f"{d}/state/users", f"{d}/checkpoint/facts")
    OJ.run_wide_build(spark, f"{d}/topics/orders", f"{d}/topics/lines", f"{d}/wide",
                      f"{d}/checkpoint/wide", jdbc_url=jdbc_url)
    return OJ


def order_info_enrich_stream(spark: SparkSession, folder: str,
                             work_dir: str | None = None) -> DataFrame:
    from martflow.streaming import order_jobs as OJ

    d = _dir(spark, "order_info_enrich", work_dir)
    feed = table_path(folder, "maxwell_log")
    CJ.run_dimension_upsert(spark, table_path(folder, "dim_bootstrap"), feed, f"{d}/dims",
                            f"{d}/checkpoint/dims")
    OJ.run_order_enrich(spark, feed, f"{d}/dims", f"{d}/topics/orders", f"{d}/state/users",
                        f"{d}/checkpoint/orders")
    rows = OJ.read_topic_rows(spark, f"{d}/topics/orders", OJ.ENRICHED_ORDER_FIELDS)
    return rows.select("id", "user_id", "province_id", "create_time", "create_date",
                       "create_hour", "final_total_amount", "benefit_reduce_amount",
                       "original_total_amount", "feight_fee", "if_first_order", "province_name",
                       "province_area_code", "province_3166_2_code", "user_age_group",
                       "user_gender")


def order_detail_enrich_stream(spark: SparkSession, folder: str,
                               work_dir: str | None = None) -> DataFrame:
    from martflow.streaming import order_jobs as OJ

    d = _dir(spark, "order_detail_enrich", work_dir)
    feed = table_path(folder, "maxwell_log")
    CJ.run_dimension_upsert(spark, table_path(folder, "dim_bootstrap"), feed, f"{d}/dims",
                            f"{d}/checkpoint/dims")
    OJ.run_line_enrich(spark, feed, f"{d}/dims", f"{d}/topics/lines", f"{d}/checkpoint/lines")
    return OJ.read_topic_rows(spark, f"{d}/topics/lines", OJ.ENRICHED_LINE_FIELDS)


def order_wide_build_stream(spark: SparkSession, folder: str,
                            work_dir: str | None = None) -> DataFrame:
    d = _dir(spark, "order_wide_build", work_dir)
    OJ = _order_pipeline(spark, folder, d)
    return OJ.read_wide(spark, f"{d}/wide")


def order_wide_sql_append(spark: SparkSession, folder: str, url: str | None = None,
                          work_dir: str | None = None) -> DataFrame:
    """The wide rows delivered to an external SQL table, read back. Without
    ``url`` an in-memory Derby database inside the Spark JVM is used."""
    d = _dir(spark, "order_wide_sql_append", work_dir)
    url = url or _derby_url("wide")
    _order_pipeline(spark, folder, d, jdbc_url=url)
    return spark.read.jdbc(url, "order_wide").select(
        "order_detail_id", "order_id", "dt", "final_detail_amount")


ORDER_WIDE_SQL_APPEND_SQL = f"""
SELECT order_detail_id, order_id, dt, final_detail_amount FROM ({ORDER_WIDE_BUILD_SQL})
"""
ORDER_INFO_ENRICH_STREAM_SQL = ORDER_INFO_ENRICH_SQL
ORDER_DETAIL_ENRICH_STREAM_SQL = ORDER_DETAIL_ENRICH_SQL
ORDER_WIDE_BUILD_STREAM_SQL = ORDER_WIDE_BUILD_SQL


def user_consumed_state_stream(spark: SparkSession, folder: str,
                               work_dir: str | None = None) -> DataFrame:
    """The customers known to the state job, read back."""
    from pyspark.sql import functions as F

    from martflow.streaming import order_jobs as OJ

    d = _dir(spark, "user_consumed_state", work_dir)
    OJ.run_customer_state(spark, table_path(folder, "maxwell_log"), f"{d}/state", f"{d}/checkpoint")
    return OJ.read_customers(spark, f"{d}/state").select("user_id", F.lit("1").alias("if_consumed"))


def order_wide_window_join_stream(spark: SparkSession, folder: str, reach_seconds: float = 15.0,
                                  work_dir: str | None = None) -> DataFrame:
    """Order/line pairs within the reach, joined as two streams and read back."""
    from martflow.streaming import join_jobs as JJ

    d = _dir(spark, "order_pair_join", work_dir)
    JJ.run_pair_join(spark, table_path(folder, "maxwell_log"), f"{d}/out", f"{d}/checkpoint",
                     reach_seconds)
    return JJ.read_pairs(spark, f"{d}/out")


def order_wide_buffered_join_stream(spark: SparkSession, folder: str,
                                    work_dir: str | None = None) -> DataFrame:
    """As the window join with each side buffered for 600 seconds of event time."""
    return order_wide_window_join_stream(spark, folder, 600.0, work_dir)


def sensor_side_output_split_stream(spark: SparkSession, folder: str, threshold: float = 30.0,
                                    work_dir: str | None = None) -> DataFrame:
    """Main and side outputs of the split job, read back as one table."""
    d = _dir(spark, "sensor_side_output_split", work_dir)
    SJ.run_side_output_split(spark, table_path(folder, "sensor_log"), f"{d}/out",
                             f"{d}/checkpoint", threshold)
    return SJ.read_side_output_split(spark, f"{d}/out")


def order_detail_normalize_stream(spark: SparkSession, folder: str,
                                  work_dir: str | None = None) -> DataFrame:
    """Typed order lines published as JSON to the line topic, read back."""
    from martflow.streaming import order_jobs as OJ

    d = _dir(spark, "order_detail_normalize", work_dir)
    OJ.run_line_normalize(spark, table_path(folder, "maxwell_log"), f"{d}/topics/lines",
                          f"{d}/checkpoint")
    return OJ.read_topic_rows(spark, f"{d}/topics/lines", OJ.LINE_FIELDS)


def word_lines_nonempty_stream(spark: SparkSession, folder: str,
                               work_dir: str | None = None) -> DataFrame:
    """The text stream filtered to non-empty lines, read back from its output."""
    d = _dir(spark, "word_lines_nonempty", work_dir)
    TJ.run_nonempty_lines(spark, table_path(folder, "word_lines"), f"{d}/out", f"{d}/checkpoint")
    return TJ.read_nonempty_lines(spark, f"{d}/out")


def window_revision_feed(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Every value that the windows of the sensors have shown: the first when a window
    closes, then a corrected one per late reading."""
    d = _dir(spark, "window_revision_feed", work_dir)
    WJ.run_window_revisions(spark, table_path(folder, "sensor_log"), f"{d}/out", f"{d}/checkpoint")
    return WJ.read_window_revisions(spark, f"{d}/out", ended=True)


def window_count_stream(spark: SparkSession, folder: str, n: int = 10, work_dir: str | None = None) -> DataFrame:
    """The minimum of every ``n`` consecutive readings of a sensor, as the job emitted them."""
    d = _dir(spark, "window_count_stream", work_dir)
    WJ.run_count_windows(spark, table_path(folder, "sensor_log"), f"{d}/out", f"{d}/checkpoint", n)
    return WJ.read_count_windows(spark, f"{d}/out")


WINDOW_REVISION_FEED_SQL = f"""
WITH c AS (SELECT * FROM ({LATENESS_SQL}) WHERE class <> 'too_late'),
e AS (SELECT id, window_start, min(temperature) AS t, arg_max(ts, line_no) AS ts, max(line_no) AS line_no
      FROM c WHERE class = 'on_time' GROUP BY id, window_start
      UNION ALL SELECT id, window_start, temperature, ts, line_no FROM c WHERE class = 'late')
SELECT id, window_start, row_number() OVER w - 1 AS revision, min(t) OVER w AS min_temperature, ts, line_no
FROM e WINDOW w AS (PARTITION BY id, window_start ORDER BY line_no)
"""

WINDOW_COUNT_STREAM_SQL = f"""
SELECT id, grp AS group_no, min(temperature) AS min_temperature, arg_max(ts, line_no) AS ts, max(line_no) AS line_no
FROM (SELECT *, (row_number() OVER (PARTITION BY id ORDER BY line_no) - 1) // 10 AS grp FROM ({READINGS_SQL}))
GROUP BY id, grp HAVING count(*) = 10
"""
