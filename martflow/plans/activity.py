"""Device-activity reports and jobs over the raw app log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.operators import activity as A
from martflow.operators.cdc import dimension_changes, dimension_state, dimension_table
from martflow.sources.applog import parse_app_log
from martflow.sources.tables import read_table

DEFAULT_DAY = "2026-03-04"


def _devices(spark: SparkSession, folder: str, zone: str = "UTC") -> DataFrame:
    return A.daily_devices(read_table(spark, folder, "app_log"), zone)


def applog_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw log on the declared log schema with an ``ok`` flag."""
    return parse_app_log(read_table(spark, folder, "app_log"))


def applog_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Raw logs that are unusable (``ok`` false), body kept verbatim."""
    raw = read_table(spark, folder, "app_log")
    parsed = parse_app_log(raw, keep=("msg_offset", "body"))
    return parsed.where(~F.col("ok")).select("msg_offset", "body")


def startup_flatten(spark: SparkSession, folder: str, zone: str = "UTC") -> DataFrame:
    """One flat record per usable launch log."""
    return A.flatten_launches(read_table(spark, folder, "app_log"), zone)


def dau_backfill(spark: SparkSession, folder: str, zone: str = "UTC") -> DataFrame:
    """Daily first-launch rows recomputed from the whole log."""
    return _devices(spark, folder, zone).select(*A.DAILY_DEVICE_COLUMNS)


def dau_total(spark: SparkSession, folder: str, day: str = DEFAULT_DAY) -> DataFrame:
    return A.dau_total(_devices(spark, folder), day)


def dau_by_hour(spark: SparkSession, folder: str, day: str = DEFAULT_DAY) -> DataFrame:
    return A.dau_by_hour(_devices(spark, folder), day)


def dau_hour_vs_yesterday(spark: SparkSession, folder: str, day: str = DEFAULT_DAY,
                          metric: str = "dau") -> DataFrame:
    return A.dau_hour_vs_yesterday(_devices(spark, folder), day, metric)


def realtime_totals(spark: SparkSession, folder: str, day: str = DEFAULT_DAY) -> DataFrame:
    return A.realtime_totals(_devices(spark, folder), day)


def new_devices_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return A.new_devices_by_day(_devices(spark, folder))


def dau_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    return A.dau_by_attribute(_devices(spark, folder), "ch")


def dau_by_version(spark: SparkSession, folder: str) -> DataFrame:
    return A.dau_by_attribute(_devices(spark, folder), "vc")


def dau_by_province(spark: SparkSession, folder: str) -> DataFrame:
    changes = dimension_changes(read_table(spark, folder, "dim_bootstrap"), read_table(spark, folder, "maxwell_log"))
    provinces = dimension_table(dimension_state(changes.where(F.col("tab") == "base_province")), "base_province")
    return A.dau_by_province(_devices(spark, folder), provinces)


def dau_approx_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return A.approx_distinct_devices_by_day(read_table(spark, folder, "app_log"))


# --- DuckDB statements stating the same results (used by the tests) ---------

# Usable launch logs with their parsed fields, over a view named app_log.
LAUNCH_LOGS_SQL = """
WITH j AS (
  SELECT msg_offset, arrived_at,
         CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT' THEN body::JSON END AS v
  FROM app_log
), f AS (
  SELECT msg_offset, arrived_at,
         json_extract_string(v, '$.common.mid') AS mid,
         json_extract_string(v, '$.common.uid') AS uid,
         json_extract_string(v, '$.common.ar') AS ar,
         json_extract_string(v, '$.common.ch') AS ch,
         json_extract_string(v, '$.common.vc') AS vc,
         CASE WHEN json_type(v, '$.ts') IN ('UBIGINT', 'BIGINT') THEN json_extract(v, '$.ts')::BIGINT
              WHEN json_type(v, '$.ts') = 'VARCHAR' AND regexp_full_match(json_extract_string(v, '$.ts'), '[0-9]+')
              THEN TRY_CAST(json_extract_string(v, '$.ts') AS BIGINT) END AS ts,
         json_type(v, '$.start') AS start_type,
         json_extract_string(v, '$.start') AS start_text
  FROM j WHERE v IS NOT NULL
)
SELECT msg_offset, arrived_at, mid, uid, ar, ch, vc, ts,
       strftime(make_timestamp(ts * 1000), '%Y-%m-%d') AS dt,
       strftime(make_timestamp(ts * 1000), '%H') AS hr,
       strftime(make_timestamp(ts * 1000), '%M') AS mi
FROM f
WHERE length(mid) > 0 AND ts IS NOT NULL
  AND start_type IS NOT NULL AND start_type <> 'NULL'
  AND NOT (start_type = 'VARCHAR' AND start_text = '')
"""

DAILY_DEVICES_SQL = f"""
WITH l AS ({LAUNCH_LOGS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY dt, mid ORDER BY ts, msg_offset) AS rn FROM l)
SELECT dt, mid, uid, ar, ch, vc, hr, mi, ts FROM r WHERE rn = 1
"""

STARTUP_FLATTEN_SQL = f"""
SELECT msg_offset, mid, uid, ar, ch, vc, dt, hr, mi, ts FROM ({LAUNCH_LOGS_SQL})
"""

DAU_TOTAL_SQL = f"""
SELECT '{DEFAULT_DAY}' AS dt, count(*)::BIGINT AS dau FROM ({DAILY_DEVICES_SQL}) WHERE dt = '{DEFAULT_DAY}'
"""

DAU_BY_HOUR_SQL = f"""
SELECT hr, count(*)::BIGINT AS dau FROM ({DAILY_DEVICES_SQL}) WHERE dt = '{DEFAULT_DAY}' GROUP BY hr
"""

DAU_HOUR_VS_YESTERDAY_SQL = f"""
SELECT hr, count(*) FILTER (WHERE dt = '{DEFAULT_DAY}')::BIGINT AS today,
       count(*) FILTER (WHERE dt = strftime(DATE '{DEFAULT_DAY}' - 1, '%Y-%m-%d'))::BIGINT AS yesterday
FROM ({DAILY_DEVICES_SQL})
WHERE dt IN ('{DEFAULT_DAY}', strftime(DATE '{DEFAULT_DAY}' - 1, '%Y-%m-%d'))
GROUP BY hr
"""

REALTIME_TOTALS_SQL = f"""
WITH d AS ({DAILY_DEVICES_SQL}),
m AS (SELECT mid, min(dt) AS first_dt, max(CASE WHEN dt = '{DEFAULT_DAY}' THEN 1 ELSE 0 END) AS active FROM d GROUP BY mid)
SELECT 'dau' AS id, 'Active devices' AS name, coalesce(sum(active), 0)::BIGINT AS value FROM m
UNION ALL
SELECT 'new_mid', 'New devices', count(*) FILTER (WHERE first_dt = '{DEFAULT_DAY}')::BIGINT FROM m
"""

NEW_DEVICES_BY_DAY_SQL = f"""
SELECT first_dt AS dt, count(*)::BIGINT AS new_devices
FROM (SELECT mid, min(dt) AS first_dt FROM ({DAILY_DEVICES_SQL}) GROUP BY mid) GROUP BY first_dt
"""

DAU_BY_CHANNEL_SQL = f"SELECT dt, ch, count(*)::BIGINT AS dau FROM ({DAILY_DEVICES_SQL}) GROUP BY dt, ch"

DAU_BY_VERSION_SQL = f"SELECT dt, vc, count(*)::BIGINT AS dau FROM ({DAILY_DEVICES_SQL}) GROUP BY dt, vc"

APPLOG_PARSE_SQL = """
WITH j AS (
  SELECT msg_offset,
         CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT' THEN body::JSON END AS v
  FROM app_log
), f AS (
  SELECT msg_offset, v,
         json_extract_string(v, '$.common.mid') AS mid,
         json_extract_string(v, '$.common.uid') AS uid,
         json_extract_string(v, '$.common.ar') AS ar,
         json_extract_string(v, '$.common.ch') AS ch,
         json_extract_string(v, '$.common.vc') AS vc,
         json_extract_string(v, '$.common.os') AS os,
         json_extract_string(v, '$.common.md') AS md,
         json_extract_string(v, '$.common.ba') AS ba,
         CASE WHEN json_type(v, '$.ts') IN ('UBIGINT', 'BIGINT') THEN json_extract(v, '$.ts')::BIGINT
              WHEN json_type(v, '$.ts') = 'VARCHAR' AND regexp_full_match(json_extract_string(v, '$.ts'), '[0-9]+')
              THEN TRY_CAST(json_extract_string(v, '$.ts') AS BIGINT) END AS ts,
         CASE WHEN v IS NULL THEN NULL
              ELSE json_type(v, '$.start') IS NOT NULL AND json_type(v, '$.start') <> 'NULL'
                   AND NOT (json_type(v, '$.start') = 'VARCHAR' AND json_extract_string(v, '$.start') = '') END AS is_start,
         json_extract_string(v, '$.page.page_id') AS page_id
  FROM j
)
SELECT msg_offset, mid, uid, ar, ch, vc, os, md, ba, ts, is_start, page_id,
       coalesce(length(mid) > 0 AND ts IS NOT NULL, false) AS ok
FROM f
"""

DAU_BY_PROVINCE_SQL = f"""
WITH p AS (
  SELECT id, json_extract_string(row, '$.name') AS name, json_extract_string(row, '$.area_code') AS area_code
  FROM (SELECT tab, id, op, row, ts, msg_offset FROM (
          SELECT tab, id, body, min(msg_offset) AS msg_offset, any_value(op) AS op, any_value(ts) AS ts,
                 any_value(row) AS row
          FROM (SELECT msg_offset, body, json_extract_string(v, '$.table') AS tab,
                       json_extract_string(v, '$.type') AS op,
                       CASE WHEN json_type(v, '$.ts') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(v, '$.ts')::VARCHAR AS BIGINT)
                            WHEN json_type(v, '$.ts') = 'VARCHAR' AND regexp_full_match(json_extract_string(v, '$.ts'), '[0-9]+')
                            THEN TRY_CAST(json_extract_string(v, '$.ts') AS BIGINT) END AS ts,
                       CASE WHEN json_type(v, '$.data.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(v, '$.data.id')::VARCHAR AS BIGINT)
                            WHEN json_type(v, '$.data.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(v, '$.data.id'), '[0-9]+')
                            THEN TRY_CAST(json_extract_string(v, '$.data.id') AS BIGINT) END AS id,
                       json_extract(v, '$.data')::VARCHAR AS row
                FROM (SELECT msg_offset, body,
                             CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT' THEN body::JSON END AS v
                      FROM (SELECT msg_offset, body FROM dim_bootstrap UNION ALL SELECT msg_offset, body FROM maxwell_log))
                WHERE json_type(v, '$.data') = 'OBJECT')
          WHERE tab = 'base_province' AND op IN ('insert', 'update', 'delete', 'bootstrap-insert') AND id IS NOT NULL
          GROUP BY tab, id, body)
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts DESC NULLS LAST, msg_offset DESC) = 1)
  WHERE op <> 'delete'),
c AS (SELECT area_code, arg_min(id, id) AS province_id, arg_min(name, id) AS province_name
      FROM p WHERE area_code IS NOT NULL GROUP BY area_code)
SELECT d.dt, c.province_id, c.province_name, count(*)::BIGINT AS dau
FROM ({DAILY_DEVICES_SQL}) d LEFT JOIN c ON c.area_code = d.ar
GROUP BY d.dt, c.province_id, c.province_name
"""

APPLOG_QUARANTINE_SQL = f"""
SELECT a.msg_offset, a.body FROM app_log a
JOIN ({APPLOG_PARSE_SQL}) p ON p.msg_offset = a.msg_offset WHERE NOT p.ok
"""
